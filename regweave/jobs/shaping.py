"""Named jobs for scans, column shaping and scalar derivations: ``job(spark, root) -> DataFrame``.

Each job runs one operator of the library over the input tables, as a data team would to
inspect or reuse that step on its own. Reference SQL (DuckDB) for each sits beside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regweave.functions.codes import decode, derive_code, flag_by_prefix, status_from_presence
from regweave.functions.dates import parse_timestamp, stamp_version
from regweave.functions.numbers import days_to_years, parse_decimal, round_half_even
from regweave.functions.text import format_digits, null_sentinel, prefixed_id
from regweave.jobs import _sql
from regweave.jobs._inputs import DEFAULT_RUN_DATE, core_patients, registry_spec, table
from regweave.operators.columns import (conform, exclude_value, rename_columns, select_listed, stack, strip_all,
                                        union_by_name)
from regweave.operators.mapping import recode_values
from regweave.operators.quality import cast_failures, table_summary
from regweave.plans.osteosarcoma import base_days, offset_ages
from regweave.sources.text import raw_text

_GCT_COLS = ["PatientID", "OldPatientID", "Gender", "Race", "AgeAtDiagnosis_year"]


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN {_sql.TOKENS} THEN NULL ELSE {c} END"


def gct_patient_text(spark: SparkSession, root: str) -> DataFrame:
    """Germ-cell patients with every column as text and missing-value tokens as nulls."""
    return raw_text(table(spark, root, "gct_patient"))


GCT_PATIENT_TEXT_SQL = "SELECT " + ", ".join(f"{_tok(c)} AS {c}" for c in _GCT_COLS) + " FROM gct_patient"


def gct_patient_typed(spark: SparkSession, root: str) -> DataFrame:
    """Germ-cell patients with the age text read as a double; failed conversions flagged, not fatal."""
    text = raw_text(table(spark, root, "gct_patient"))
    age = parse_decimal("AgeAtDiagnosis_year")
    return text.select("PatientID", "Gender", "Race", age.alias("age_years"),
                       (~(F.col("AgeAtDiagnosis_year").isNotNull() & age.isNull())).alias("cast_ok"))


GCT_PATIENT_TYPED_SQL = f"""
SELECT {_tok('PatientID')} AS PatientID, {_tok('Gender')} AS Gender, {_tok('Race')} AS Race,
  {_sql.decimal('AgeAtDiagnosis_year')} AS age_years,
  NOT ({_tok('AgeAtDiagnosis_year')} IS NOT NULL AND {_sql.decimal('AgeAtDiagnosis_year')} IS NULL) AS cast_ok
FROM gct_patient
"""


def gct_patient_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Germ-cell patients with the text sentinel 'Null' turned into a true null in every column."""
    df = table(spark, root, "gct_patient")
    return df.select(*[null_sentinel(c).alias(c) for c in df.columns])


GCT_PATIENT_SENTINELS_SQL = "SELECT " + ", ".join(f"nullif({c}, 'Null') AS {c}" for c in _GCT_COLS) + " FROM gct_patient"


def core_data_versions(spark: SparkSession, root: str) -> DataFrame:
    """Core records labelled with the name of the folder their input file was read from."""
    return core_patients(spark, root).select("patient_record_id", "data_version")


CORE_DATA_VERSIONS_SQL = "SELECT patient_record_id, 'sf0.01' AS data_version FROM core_patient"


def germ_cell_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Present values of the germ-cell age and date columns that fail to convert, per column."""
    parts = [cast_failures("gct_patient", table(spark, root, "gct_patient"), "AgeAtDiagnosis_year", "double"),
             cast_failures("gct_followup", table(spark, root, "gct_followup"), "DateFollowup", "timestamp"),
             cast_failures("gct_diagnosis", table(spark, root, "gct_diagnosis"), "DateDiagnosis", "timestamp")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _cast_sql(tab: str, col: str, conv: str) -> str:
    return (f"SELECT '{tab}' AS table_name, '{col}' AS column_name, count(*) AS n_rows, "
            f"count({_tok(col)}) AS n_present, "
            f"count(*) FILTER (WHERE ({_tok(col)}) IS NOT NULL AND {conv} IS NULL) AS n_failed FROM {tab}")


GERM_CELL_CAST_FAILURES_SQL = " UNION ALL ".join([
    _cast_sql("gct_patient", "AgeAtDiagnosis_year", _sql.decimal("AgeAtDiagnosis_year")),
    _cast_sql("gct_followup", "DateFollowup", _sql.parse_date(f"({_tok('DateFollowup')})")),
    _cast_sql("gct_diagnosis", "DateDiagnosis", _sql.parse_date(f"({_tok('DateDiagnosis')})")),
])


def followup_dates(spark: SparkSession, root: str) -> DataFrame:
    """Follow-up date text read in the known layouts as UTC timestamps; junk gives null."""
    return table(spark, root, "gct_followup").select(
        "FollowupID", "DateFollowup", parse_timestamp("DateFollowup").alias("followup_at"))


FOLLOWUP_DATES_SQL = f"SELECT FollowupID, DateFollowup, {_sql.parse_date('DateFollowup')} AS followup_at FROM gct_followup"

# Every input table of a run, in the order the summary lists them.
INPUT_TABLES = ("core_biospecimen", "core_patient", "data_dictionary", "dx_hierarchy", "gct_diagnosis",
                "gct_followup", "gct_patient", "ose_clinical", "pathology_image", "rms_clinical", "rms_events",
                "value_crosswalk")
_FIRST = {"core_biospecimen": "specimen_id", "core_patient": "patient_record_id", "data_dictionary": "table_name",
          "dx_hierarchy": "line_no", "gct_diagnosis": "TumorDiagnosisID", "gct_followup": "FollowupID",
          "gct_patient": "PatientID", "ose_clinical": "source_record_id", "pathology_image": "image_id",
          "rms_clinical": "source_record_id", "rms_events": "source_record_id", "value_crosswalk": "line_no"}


def input_table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct and null first-column values and key cleanliness of every input table."""
    parts = [table_summary(name, table(spark, root, name)) for name in INPUT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


INPUT_TABLE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, count(DISTINCT {c}) AS n_distinct_first, "
    f"coalesce(bool_or({c} IS NULL), false) AS any_null_first, "
    f"(count(DISTINCT {c}) = count(*) AND NOT coalesce(bool_or({c} IS NULL), false)) AS first_is_key FROM {t}"
    for t, c in _FIRST.items())

# Allow-list of cohort export columns that the registry uses.
COHORT_ALLOW_LIST = ("source_record_id", "patient_usi", "sex", "race", "ethnicity", "metastasis_status",
                     "patient_histology", "event_type", "age_at_relapse", "age_at_enrollment_days",
                     "age_at_diagnosis", "age_at_event", "age_at_follow_up", "age_at_death", "cohort_label")


def cohort_listed_columns(spark: SparkSession, root: str) -> DataFrame:
    """The cohort export's allow-listed columns in the table's own order; absent names ignored."""
    return select_listed(table(spark, root, "rms_clinical"), COHORT_ALLOW_LIST)


COHORT_LISTED_COLUMNS_SQL = """
SELECT source_record_id, patient_usi, sex, race, ethnicity, metastasis_status, patient_histology, event_type,
  age_at_enrollment_days, age_at_diagnosis, age_at_event, age_at_follow_up, age_at_death FROM rms_clinical
"""


def core_conformed(spark: SparkSession, root: str) -> DataFrame:
    """Core patients conformed to the registry dictionary: its columns, order and types."""
    return conform(table(spark, root, "core_patient"), registry_spec(spark, root))


CORE_CONFORMED_SQL = f"SELECT {_sql.conform_select({'patient_record_id', 'sex', 'race', 'ethnicity', 'age_first_visit', 'age_last_followup', 'last_vital_status', 'age_first_event', 'first_event_type', 'age_diagnosis', 'dx_vocab', 'dx_group', 'dx_code', 'dx_name', 'metastasis_diagnosis', 'upi'})} FROM core_patient"

# Germ-cell export names and their registry names.
GERM_CELL_RENAMES = {"PatientID": "source_project_patient_id", "Gender": "sex", "Race": "race",
                     "AgeAtDiagnosis_year": "age_diagnosis"}


def germ_cell_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Germ-cell patients renamed to registry names at once, with the source's constant columns."""
    df = table(spark, root, "gct_patient")
    renamed = rename_columns(df, GERM_CELL_RENAMES)
    return renamed.select(
        prefixed_id(F.col("source_project_patient_id"), "REG_GCT_").alias("source_record_id"),
        "source_project_patient_id", "OldPatientID", "sex", "race", "age_diagnosis",
        F.lit(None).cast("string").alias("ethnicity"), F.lit("Germ cell tumor").alias("dx_group"),
        F.lit("Germ Cell Tumor Source").alias("source_project"))


GERM_CELL_LABELLED_SQL = """
SELECT 'REG_GCT_' || PatientID AS source_record_id, PatientID AS source_project_patient_id, OldPatientID,
  Gender AS sex, Race AS race, AgeAtDiagnosis_year AS age_diagnosis, CAST(NULL AS VARCHAR) AS ethnicity,
  'Germ cell tumor' AS dx_group, 'Germ Cell Tumor Source' AS source_project FROM gct_patient
"""


def germ_cell_children(spark: SparkSession, root: str) -> DataFrame:
    """Follow-ups and diagnoses appended by column name, missing columns null, duplicates kept."""
    return union_by_name([table(spark, root, "gct_followup"), table(spark, root, "gct_diagnosis")])


GERM_CELL_CHILDREN_SQL = """
SELECT FollowupID, PatientID, DateFollowup, Death, CAST(NULL AS VARCHAR) AS TumorDiagnosisID,
  CAST(NULL AS VARCHAR) AS DateDiagnosis, CAST(NULL AS VARCHAR) AS Site FROM gct_followup
UNION ALL
SELECT NULL, PatientID, NULL, NULL, TumorDiagnosisID, DateDiagnosis, Site FROM gct_diagnosis
"""

# Output template of the stacked cohorts: column names, order and types.
COHORT_TEMPLATE = T.StructType([
    T.StructField(name, T.DoubleType() if name.startswith("age_") else
                  T.LongType() if name == "n_pathimg" else T.StringType())
    for name in ("source_record_id", "source_project_patient_id", "sex", "race", "ethnicity", "age_at_diagnosis",
                 "age_at_event", "age_at_follow_up", "age_at_death", "metastasis_status", "patient_histology",
                 "event_type", "pathimg", "n_pathimg")])


def cohorts_on_template(spark: SparkSession, root: str) -> DataFrame:
    """Both cohorts stacked onto an empty template that fixes the columns, order and types."""
    template = COHORT_TEMPLATE
    clinical = rename_columns(table(spark, root, "rms_clinical"), {"patient_usi": "source_project_patient_id"})
    return stack(template, [clinical.filter(F.col("cohort") == "COG"), clinical.filter(F.col("cohort") == "INSTRUCT")])


COHORTS_ON_TEMPLATE_SQL = """
SELECT source_record_id, patient_usi AS source_project_patient_id, sex, race, ethnicity, age_at_diagnosis,
  age_at_event, age_at_follow_up, age_at_death, metastasis_status, patient_histology, event_type,
  CAST(NULL AS VARCHAR) AS pathimg, CAST(NULL AS BIGINT) AS n_pathimg
FROM rms_clinical WHERE cohort IN ('COG', 'INSTRUCT')
"""

_CORE_COLS = ["patient_record_id", "sex", "race", "ethnicity", "age_first_visit", "age_last_followup",
              "last_vital_status", "age_first_event", "first_event_type", "age_diagnosis", "dx_vocab", "dx_group",
              "dx_code", "dx_name", "metastasis_diagnosis", "upi", "cohort_registry"]
_CORE_NUM = {"age_first_visit", "age_last_followup", "age_first_event", "age_diagnosis", "upi"}


def core_trimmed(spark: SparkSession, root: str) -> DataFrame:
    """Core patients with every text value trimmed of Unicode white space at both ends."""
    return strip_all(table(spark, root, "core_patient"))


CORE_TRIMMED_SQL = "SELECT " + ", ".join(c if c in _CORE_NUM else f"{_sql.strip(c)} AS {c}" for c in _CORE_COLS) + \
    " FROM core_patient"

# The no-tumour diagnosis group, excluded from tumour registries.
NO_TUMOUR_GROUP = "Normal tissue/no tumor"


def core_without_no_tumour(spark: SparkSession, root: str) -> DataFrame:
    """Core patients except the no-tumour group; rows with a missing group are kept."""
    return exclude_value(table(spark, root, "core_patient"), "dx_group", NO_TUMOUR_GROUP)


CORE_WITHOUT_NO_TUMOUR_SQL = "SELECT * FROM core_patient WHERE dx_group IS DISTINCT FROM 'Normal tissue/no tumor'"


def flagged_specimens(spark: SparkSession, root: str) -> DataFrame:
    """Specimens that name a patient and carry an image availability flag."""
    return table(spark, root, "core_biospecimen").dropna(subset=["patient_record_id", "availability_pathimg"])


FLAGGED_SPECIMENS_SQL = ("SELECT * FROM core_biospecimen WHERE patient_record_id IS NOT NULL "
                         "AND availability_pathimg IS NOT NULL")


def osteosarcoma_base_days(spark: SparkSession, root: str) -> DataFrame:
    """The base age in days: diagnosis age, or enrolment age where diagnosis is missing."""
    df = table(spark, root, "ose_clinical")
    return df.select("source_record_id", base_days(df).alias("base_days"))


OSTEOSARCOMA_BASE_DAYS_SQL = ("SELECT source_record_id, coalesce(age_at_diagnosis_in_days, "
                              "age_at_enrollment_in_days) AS base_days FROM ose_clinical")


def osteosarcoma_offset_ages(spark: SparkSession, root: str) -> DataFrame:
    """Ages at diagnosis, first event and last follow-up from the base age plus day offsets."""
    return offset_ages(table(spark, root, "ose_clinical")).select(
        "source_record_id", "age_diagnosis", "age_first_event", "age_last_followup")


OSTEOSARCOMA_OFFSET_AGES_SQL = f"""
WITH o AS (SELECT *, coalesce(age_at_diagnosis_in_days, age_at_enrollment_in_days) AS b FROM ose_clinical)
SELECT source_record_id, {_sql.d2y('b')} AS age_diagnosis, {_sql.d2y('b + time_to_first_event_in_days')} AS age_first_event,
  {_sql.d2y('b + overall_survival_time_in_days')} AS age_last_followup FROM o
"""


def cohort_ages_in_years(spark: SparkSession, root: str) -> DataFrame:
    """Cohort day counts converted to years at 365 days a year, rounded half-even."""
    return table(spark, root, "rms_clinical").select(
        "source_record_id", days_to_years("age_at_enrollment_days").alias("enrollment_years"),
        days_to_years("age_at_diagnosis").alias("diagnosis_years"), days_to_years("age_at_event").alias("event_years"),
        days_to_years("age_at_follow_up").alias("follow_up_years"))


COHORT_AGES_IN_YEARS_SQL = f"""
SELECT source_record_id, {_sql.d2y('age_at_enrollment_days')} AS enrollment_years,
  {_sql.d2y('age_at_diagnosis')} AS diagnosis_years, {_sql.d2y('age_at_event')} AS event_years,
  {_sql.d2y('age_at_follow_up')} AS follow_up_years FROM rms_clinical
"""


def core_rounded_ages(spark: SparkSession, root: str) -> DataFrame:
    """Core ages rounded to one decimal, halves to the even neighbour."""
    return table(spark, root, "core_patient").select(
        "patient_record_id", round_half_even("age_diagnosis").alias("age_diagnosis"),
        round_half_even("age_last_followup").alias("age_last_followup"))


CORE_ROUNDED_AGES_SQL = (f"SELECT patient_record_id, {_sql.r1('age_diagnosis')} AS age_diagnosis, "
                         f"{_sql.r1('age_last_followup')} AS age_last_followup FROM core_patient")


def germ_cell_record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Germ-cell patient keys namespaced as registry record IDs, leading zeros kept."""
    return table(spark, root, "gct_patient").select(
        "PatientID", prefixed_id("PatientID", "REG_GCT_").alias("source_record_id"))


GERM_CELL_RECORD_IDS_SQL = "SELECT PatientID, 'REG_GCT_' || PatientID AS source_record_id FROM gct_patient"


def germ_cell_formatted_ids(spark: SparkSession, root: str) -> DataFrame:
    """Germ-cell patient numbers formatted as registry IDs: prefix plus at least six digits."""
    df = table(spark, root, "gct_patient")
    return df.select("PatientID", format_digits("PatientID", "REG_P").alias("formatted_id"))


GERM_CELL_FORMATTED_IDS_SQL = f"""
SELECT PatientID, {_sql.reg_id("CASE WHEN regexp_full_match(PatientID, '[0-9]+') THEN TRY_CAST(PatientID AS BIGINT) END")}
  AS formatted_id FROM gct_patient
"""


def osteosarcoma_versions(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Every osteosarcoma row stamped with the version of the run date passed in."""
    return table(spark, root, "ose_clinical").select(
        "source_record_id", stamp_version("reg_v", run_date).alias("data_version"))


OSTEOSARCOMA_VERSIONS_SQL = "SELECT source_record_id, 'reg_v20260305' AS data_version FROM ose_clinical"


def osteosarcoma_image_flags(spark: SparkSession, root: str) -> DataFrame:
    """Osteosarcoma records flagged as imaged when their ID starts with the imaging site's prefix."""
    flag, count = flag_by_prefix("source_record_id", "SITEA_")
    return table(spark, root, "ose_clinical").select("source_record_id", flag.alias("pathimg"),
                                                     count.alias("n_pathimg"))


OSTEOSARCOMA_IMAGE_FLAGS_SQL = """
SELECT source_record_id, CASE WHEN starts_with(source_record_id, 'SITEA_') THEN 'Yes' ELSE 'No' END AS pathimg,
  CAST(CASE WHEN starts_with(source_record_id, 'SITEA_') THEN 1 ELSE 0 END AS BIGINT) AS n_pathimg FROM ose_clinical
"""


def cohort_vital_status(spark: SparkSession, root: str) -> DataFrame:
    """Vital status from whether a death age is recorded."""
    return table(spark, root, "rms_clinical").select(
        "source_record_id", status_from_presence("age_at_death").alias("last_vital_status"))


COHORT_VITAL_STATUS_SQL = ("SELECT source_record_id, CASE WHEN age_at_death IS NOT NULL THEN 'Dead' ELSE 'Alive' END "
                           "AS last_vital_status FROM rms_clinical")

# Stage at diagnosis mapped to the registry's metastasis flag.
STAGE_TO_METASTASIS = {"Localized": "No", "Metastatic": "Yes"}


def cohort_metastasis(spark: SparkSession, root: str) -> DataFrame:
    """Metastasis at diagnosis derived from the stage text; anything unmapped is null."""
    return table(spark, root, "rms_clinical").select(
        "source_record_id", "metastasis_status",
        derive_code("metastasis_status", STAGE_TO_METASTASIS).alias("metastasis_diagnosis"))


COHORT_METASTASIS_SQL = """
SELECT source_record_id, metastasis_status, CASE WHEN metastasis_status = 'Localized' THEN 'No'
  WHEN metastasis_status = 'Metastatic' THEN 'Yes' END AS metastasis_diagnosis FROM rms_clinical
"""

# The source's death flag: 0 means dead and 1 alive, as exported.
DEATH_CODES = {"0": "Dead", "1": "Alive"}


def followup_vital_status(spark: SparkSession, root: str) -> DataFrame:
    """Death flags decoded to vital status, with a label for missing flags."""
    return table(spark, root, "gct_followup").select(
        "FollowupID", "Death", decode("Death", DEATH_CODES, "Unknown").alias("last_vital_status"))


FOLLOWUP_VITAL_STATUS_SQL = """
SELECT FollowupID, Death, CASE WHEN Death IS NULL THEN 'Unknown' WHEN Death = '0' THEN 'Dead'
  WHEN Death = '1' THEN 'Alive' END AS last_vital_status FROM gct_followup
"""

# Known misspellings of codes in the core export and their codebook spelling.
CORE_CODE_FIXES = {
    "sex": {"male": "Male", "M": "Male"},
    "race": {"Caucasian": "White"},
    "last_vital_status": {"Deceased": "Dead"},
    "first_event_type": {"Relapse": "Recurrence"},
}


def core_recoded(spark: SparkSession, root: str) -> DataFrame:
    """Core codes with known misspellings replaced in place; everything else unchanged."""
    df = table(spark, root, "core_patient").select("patient_record_id", "sex", "race", "last_vital_status",
                                                   "first_event_type")
    return recode_values(df, CORE_CODE_FIXES)


CORE_RECODED_SQL = """
SELECT patient_record_id,
  CASE WHEN sex IN ('male', 'M') THEN 'Male' ELSE sex END AS sex,
  CASE WHEN race = 'Caucasian' THEN 'White' ELSE race END AS race,
  CASE WHEN last_vital_status = 'Deceased' THEN 'Dead' ELSE last_vital_status END AS last_vital_status,
  CASE WHEN first_event_type = 'Relapse' THEN 'Recurrence' ELSE first_event_type END AS first_event_type
FROM core_patient
"""
