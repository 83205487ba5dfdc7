"""Named jobs for recoding, hierarchies, joins, events, identifiers and profiles.

Each job runs one operator of the library over the input tables; reference SQL (DuckDB) for
each sits beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.functions.dates import age_after
from regweave.functions.text import strip
from regweave.jobs import _sql
from regweave.jobs._inputs import registry_spec, table
from regweave.operators.events import flag_repeated
from regweave.operators.identity import ids_by_row, record_suffix
from regweave.operators.mapping import crosswalk_rules, forward_fill, lookup_replace, recode_crosswalk
from regweave.operators.quality import check_codebook, check_dictionary, check_temporal, value_counts
from regweave.operators.relate import attach_child_count, keep_if_in_any, resolve_owner, values_not_in
from regweave.plans.core import core_availability
from regweave.plans.germ_cell import age_years, expand_followups, followup_years, gender_lookup
from regweave.plans.rhabdomyosarcoma import cohort_events, collapsed_events, join_histology


def osteosarcoma_recoded(spark: SparkSession, root: str) -> DataFrame:
    """The osteosarcoma export renamed and recoded through its crosswalk rules."""
    return recode_crosswalk(table(spark, root, "ose_clinical"),
                            crosswalk_rules(table(spark, root, "value_crosswalk"), "os"))


OSTEOSARCOMA_RECODED_SQL = """
WITH r AS (SELECT source_var_name, source_var_value, arg_max(destination_var_value, line_no) AS dest
           FROM value_crosswalk WHERE source_name = 'os' AND source_var_value IS NOT NULL GROUP BY ALL)
SELECT o.source_record_id, o.system_patient_id AS source_project_patient_id,
  CASE WHEN g.source_var_value IS NOT NULL THEN g.dest ELSE o.gender END AS sex,
  CASE WHEN ra.source_var_value IS NOT NULL THEN ra.dest ELSE o.race END AS race,
  CASE WHEN e.source_var_value IS NOT NULL THEN e.dest ELSE o.ethnicity END AS ethnicity,
  o.age_at_diagnosis, o.age_at_diagnosis_in_days,
  CASE WHEN fe.source_var_value IS NOT NULL THEN fe.dest ELSE o.first_event END AS first_event_type,
  o.time_to_first_event_in_days,
  CASE WHEN vs.source_var_value IS NOT NULL THEN vs.dest ELSE o.vital_status END AS last_vital_status,
  o.overall_survival_time_in_days,
  CASE WHEN md.source_var_value IS NOT NULL THEN md.dest ELSE o.disease_at_diagnosis END AS metastasis_diagnosis,
  o.age_at_enrollment_in_days, o.data_source, o.data_version
FROM ose_clinical o
LEFT JOIN r g ON g.source_var_name = 'gender' AND g.source_var_value = o.gender
LEFT JOIN r ra ON ra.source_var_name = 'race' AND ra.source_var_value = o.race
LEFT JOIN r e ON e.source_var_name = 'ethnicity' AND e.source_var_value = o.ethnicity
LEFT JOIN r fe ON fe.source_var_name = 'first_event' AND fe.source_var_value = o.first_event
LEFT JOIN r vs ON vs.source_var_name = 'vital_status' AND vs.source_var_value = o.vital_status
LEFT JOIN r md ON md.source_var_name = 'disease_at_diagnosis' AND md.source_var_value = o.disease_at_diagnosis
"""


def germ_cell_sex(spark: SparkSession, root: str) -> DataFrame:
    """Gender codes replaced through the crosswalk lookup; codes it lacks become null."""
    people = table(spark, root, "gct_patient").select("PatientID", "Gender")
    return lookup_replace(people, "Gender", gender_lookup(table(spark, root, "value_crosswalk")),
                          "source_var_value", "destination_var_value", "line_no", out_col="sex")


GERM_CELL_SEX_SQL = """
WITH g AS (SELECT source_var_value AS v, arg_max(destination_var_value, line_no) AS sex FROM value_crosswalk
           WHERE source_name = 'gct' AND source_var_name = 'Gender' AND destination_var_name = 'Initial'
             AND source_var_value IS NOT NULL GROUP BY 1)
SELECT p.PatientID, p.Gender, g.sex FROM gct_patient p LEFT JOIN g ON g.v = p.Gender
"""


def filled_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """The two-level diagnosis list with each diagnosis carrying its group (caption row dropped)."""
    h = table(spark, root, "dx_hierarchy")
    caption_line = h.agg(F.min("line_no")).first()[0]
    rows = h.filter(F.col("line_no") != F.lit(caption_line))
    filled = forward_fill(rows, "level_1", "line_no", out_col="dx_group")
    return filled.select("line_no", "level_2", "dx_code", "dx_group")


FILLED_HIERARCHY_SQL = """
WITH h AS (SELECT * FROM dx_hierarchy WHERE line_no > (SELECT min(line_no) FROM dx_hierarchy))
SELECT line_no, level_2, dx_code,
  last_value(level_1 IGNORE NULLS) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dx_group
FROM h
"""


def core_hierarchy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Core patients with the trimmed group of their diagnosis name from the filled hierarchy."""
    groups = filled_hierarchy(spark, root).select(F.col("level_2").alias("_h_name"),
                                                  strip("dx_group").alias("hierarchy_group"))
    patients = table(spark, root, "core_patient").select("patient_record_id", "dx_name")
    joined = patients.join(groups, patients["dx_name"] == groups["_h_name"], "left")
    return joined.select("patient_record_id", "dx_name", "hierarchy_group")


CORE_HIERARCHY_GROUPS_SQL = f"""
WITH f AS ({FILLED_HIERARCHY_SQL})
SELECT p.patient_record_id, p.dx_name, {_sql.strip('f.dx_group')} AS hierarchy_group
FROM core_patient p LEFT JOIN f ON f.level_2 = p.dx_name
"""


def cohort_histology(spark: SparkSession, root: str) -> DataFrame:
    """Cohort patients with histology codes and names; repeated code rules repeat rows."""
    df = table(spark, root, "rms_clinical").select("source_record_id", "patient_histology")
    return join_histology(df, table(spark, root, "value_crosswalk")).select(
        "source_record_id", "patient_histology", "dx_code", "dx_name")


COHORT_HISTOLOGY_SQL = """
WITH h AS (SELECT * FROM value_crosswalk WHERE source_name = 'rms_histology' AND source_var_name = 'patient_histology'
           AND source_var_value IS NOT NULL),
n AS (SELECT source_var_value AS v, arg_max(destination_var_value, line_no) AS dx_name FROM h
      WHERE destination_var_name = 'dx_name' GROUP BY 1),
c AS (SELECT h.source_var_value AS v, h.destination_var_value AS dx_code, n.dx_name FROM h LEFT JOIN n
      ON n.v = h.source_var_value WHERE h.destination_var_name = 'dx_code')
SELECT r.source_record_id, r.patient_histology, c.dx_code, c.dx_name FROM rms_clinical r
LEFT JOIN c ON c.v = r.patient_histology
"""

_EVENTS_SQL = f"""
WITH r AS (SELECT source_var_value, arg_max(destination_var_value, line_no) AS dest FROM value_crosswalk
           WHERE source_name = 'INSTRUCT' AND source_var_name = 'event_type' AND source_var_value IS NOT NULL GROUP BY 1),
e0 AS (SELECT e.source_record_id, {_sql.strip('e.patient_usi')} AS k,
         CASE WHEN r.source_var_value IS NOT NULL THEN r.dest ELSE e.event_type END AS t
       FROM rms_events e LEFT JOIN r ON r.source_var_value = e.event_type),
n AS (SELECT k, count(*) AS n FROM e0 GROUP BY k)
SELECT DISTINCT e0.source_record_id, e0.k AS source_project_patient_id,
  CASE WHEN n.n > 1 THEN 'Event, NOS' ELSE e0.t END AS first_event_type
FROM e0 JOIN n ON e0.k IS NOT DISTINCT FROM n.k
"""


def patient_events(spark: SparkSession, root: str) -> DataFrame:
    """One event label per patient record; several event rows give the generic label."""
    return collapsed_events(table(spark, root, "rms_events"), table(spark, root, "value_crosswalk"))


PATIENT_EVENTS_SQL = _EVENTS_SQL


def second_cohort_events(spark: SparkSession, root: str) -> DataFrame:
    """Second-cohort patients with their collapsed events on record ID and patient key."""
    events = collapsed_events(table(spark, root, "rms_events"), table(spark, root, "value_crosswalk"))
    return cohort_events(table(spark, root, "rms_clinical"), events)


SECOND_COHORT_EVENTS_SQL = f"""
WITH ev AS ({_EVENTS_SQL})
SELECT c.source_record_id, c.patient_usi, ev.first_event_type FROM rms_clinical c
LEFT JOIN ev ON ev.source_record_id = c.source_record_id AND ev.source_project_patient_id = c.patient_usi
WHERE c.cohort = 'INSTRUCT'
"""


def repeated_event_patients(spark: SparkSession, root: str) -> DataFrame:
    """Every event row flagged when its trimmed patient key has more than one event row."""
    ev = table(spark, root, "rms_events").select("source_record_id", strip("patient_usi").alias("patient_key"),
                                                 "event_type")
    return flag_repeated(ev, "patient_key")


REPEATED_EVENT_PATIENTS_SQL = f"""
WITH e AS (SELECT source_record_id, {_sql.strip('patient_usi')} AS patient_key, event_type FROM rms_events)
SELECT e.source_record_id, e.patient_key, e.event_type, count(*) OVER (PARTITION BY e.patient_key) > 1 AS repeated
FROM e
"""


def event_types(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw event types of the event export, null included."""
    return table(spark, root, "rms_events").select("event_type").distinct()


EVENT_TYPES_SQL = "SELECT DISTINCT event_type FROM rms_events"


def distinct_events(spark: SparkSession, root: str) -> DataFrame:
    """The event export without exact copies (nulls compare equal)."""
    return table(spark, root, "rms_events").distinct()


DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM rms_events"

# Coded columns of the core export that the profile lists.
CORE_CODED = ["sex", "race", "ethnicity", "last_vital_status", "first_event_type", "dx_vocab", "dx_group", "dx_code",
              "dx_name", "metastasis_diagnosis"]


def core_code_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct coded value of the core export with its count and frequency rank per column."""
    return value_counts(table(spark, root, "core_patient"), CORE_CODED)


CORE_CODE_PROFILE_SQL = f"""
WITH v AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS value FROM core_patient" for c in CORE_CODED)}),
n AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank
FROM n
"""


def core_codebook_findings(spark: SparkSession, root: str) -> DataFrame:
    """Coded values of the core export that the dictionary's codebook does not allow."""
    return check_codebook(table(spark, root, "core_patient"), registry_spec(spark, root))


CORE_CODEBOOK_FINDINGS_SQL = f"""
WITH a AS (SELECT system_variable_name AS c, unnest(allowed_values) AS v FROM data_dictionary
           WHERE table_name = 'reg_patient' AND allowed_values IS NOT NULL),
v AS ({' UNION ALL '.join(f"SELECT '{c}' AS c, {c} AS v FROM core_patient" for c in CORE_CODED)})
SELECT c AS column_name, v AS value, count(*) AS n FROM v WHERE v IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM a WHERE a.c = v.c AND a.v = v.v)
  AND c IN (SELECT c FROM a)
GROUP BY 1, 2
"""


def core_undeclared_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the core export that the registry dictionary does not declare."""
    return check_dictionary(spark, table(spark, root, "core_patient").columns, registry_spec(spark, root))


CORE_UNDECLARED_COLUMNS_SQL = """
SELECT column_name FROM (SELECT unnest(['patient_record_id', 'sex', 'race', 'ethnicity', 'age_first_visit',
  'age_last_followup', 'last_vital_status', 'age_first_event', 'first_event_type', 'age_diagnosis', 'dx_vocab',
  'dx_group', 'dx_code', 'dx_name', 'metastasis_diagnosis', 'upi', 'cohort_registry']) AS column_name)
WHERE column_name NOT IN (SELECT system_variable_name FROM data_dictionary WHERE table_name = 'reg_patient')
"""


def core_followup_before_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Core records whose age at last follow-up is below their age at diagnosis."""
    return check_temporal(table(spark, root, "core_patient"), "age_last_followup", "age_diagnosis",
                          ["patient_record_id"])


CORE_FOLLOWUP_BEFORE_DIAGNOSIS_SQL = ("SELECT patient_record_id, age_last_followup, age_diagnosis FROM core_patient "
                                      "WHERE age_last_followup < age_diagnosis")


def germ_cell_pairings(spark: SparkSession, root: str) -> DataFrame:
    """Every germ-cell patient with every pairing of its follow-ups and diagnoses."""
    rows = expand_followups(table(spark, root, "gct_patient").select("PatientID"),
                            table(spark, root, "gct_followup"), table(spark, root, "gct_diagnosis"))
    return rows.select("PatientID", "FollowupID", "DateFollowup", "Death", "TumorDiagnosisID", "DateDiagnosis", "Site")


_PAIRINGS_SQL = """
SELECT p.PatientID, f.FollowupID, f.DateFollowup, f.Death, d.TumorDiagnosisID, d.DateDiagnosis, d.Site
FROM gct_patient p LEFT JOIN gct_followup f ON f.PatientID = p.PatientID
LEFT JOIN gct_diagnosis d ON d.PatientID = p.PatientID
"""
GERM_CELL_PAIRINGS_SQL = _PAIRINGS_SQL


def followup_years_since_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Years from diagnosis to each follow-up, rounded; clearly reversed intervals are null."""
    return germ_cell_pairings(spark, root).select("PatientID", "FollowupID", "TumorDiagnosisID",
                                                  followup_years().alias("years"))


FOLLOWUP_YEARS_SQL = (f"SELECT PatientID, FollowupID, TumorDiagnosisID, "
                      f"{_sql.years_between(_sql.parse_date('DateFollowup'), _sql.parse_date('DateDiagnosis'))} AS years "
                      f"FROM ({_PAIRINGS_SQL})")


def followup_ages(spark: SparkSession, root: str) -> DataFrame:
    """Age at each follow-up: the rounded diagnosis age plus the years since diagnosis, rounded."""
    people = table(spark, root, "gct_patient").select("PatientID", "AgeAtDiagnosis_year")
    rows = expand_followups(people, table(spark, root, "gct_followup"), table(spark, root, "gct_diagnosis"))
    return rows.select("PatientID", "FollowupID", "TumorDiagnosisID",
                       age_after(age_years(), followup_years()).alias("age_last_followup"))


_AGE = _sql.decimal("p.AgeAtDiagnosis_year")
FOLLOWUP_AGES_SQL = f"""
SELECT p.PatientID, f.FollowupID, d.TumorDiagnosisID,
  {_sql.r1(_sql.r1(_AGE) + ' + ' + _sql.years_between(_sql.parse_date('f.DateFollowup'), _sql.parse_date('d.DateDiagnosis')))} AS age_last_followup
FROM gct_patient p LEFT JOIN gct_followup f ON f.PatientID = p.PatientID
LEFT JOIN gct_diagnosis d ON d.PatientID = p.PatientID
"""


def image_owners(spark: SparkSession, root: str) -> DataFrame:
    """Core images with the patient of their specimen, compared with the patient the manifest states."""
    images = (table(spark, root, "pathology_image")
              .filter((F.col("collection") == "core") & F.col("specimen_id").isNotNull())
              .select("image_id", F.col("patient_record_id").alias("stated_owner"), "specimen_id"))
    owned = resolve_owner(images, "specimen_id", [(table(spark, root, "core_biospecimen"), "specimen_id",
                                                   "patient_record_id")], "specimen_owner")
    return owned.select("image_id", "stated_owner", "specimen_owner",
                        F.coalesce(F.col("stated_owner") == F.col("specimen_owner"), F.lit(False)).alias("agrees"))


IMAGE_OWNERS_SQL = """
WITH s AS (SELECT DISTINCT specimen_id, patient_record_id FROM core_biospecimen)
SELECT i.image_id, i.patient_record_id AS stated_owner, s.patient_record_id AS specimen_owner,
  coalesce(i.patient_record_id = s.patient_record_id, false) AS agrees
FROM pathology_image i LEFT JOIN s ON s.specimen_id = i.specimen_id
WHERE i.collection = 'core' AND i.specimen_id IS NOT NULL
"""


def cohort_images(spark: SparkSession, root: str) -> DataFrame:
    """Cohort-collection images whose trimmed patient key belongs to a patient of either cohort."""
    images = table(spark, root, "pathology_image").filter(F.col("collection") == "rms")
    clinical = table(spark, root, "rms_clinical")
    kept = keep_if_in_any(images, "patient_usi", [(clinical.filter(F.col("cohort") == "COG"), "patient_usi"),
                                                  (clinical.filter(F.col("cohort") == "INSTRUCT"), "patient_usi")])
    return kept.select("image_id", strip("patient_usi").alias("patient_key"))


COHORT_IMAGES_SQL = f"""
SELECT image_id, {_sql.strip('patient_usi')} AS patient_key FROM pathology_image
WHERE collection = 'rms' AND {_sql.strip('patient_usi')} IN
  (SELECT {_sql.strip('patient_usi')} FROM rms_clinical WHERE cohort IN ('COG', 'INSTRUCT'))
"""


def orphan_image_keys(spark: SparkSession, root: str) -> DataFrame:
    """Patient keys of core images that match no core patient, with their image counts."""
    images = table(spark, root, "pathology_image").filter(F.col("collection") == "core").select("patient_record_id")
    return values_not_in(images, "patient_record_id", table(spark, root, "core_patient"), "patient_record_id",
                         "n_images")


ORPHAN_IMAGE_KEYS_SQL = """
SELECT patient_record_id, count(*) AS n_images FROM pathology_image
WHERE collection = 'core' AND (patient_record_id IS NULL OR patient_record_id NOT IN
  (SELECT patient_record_id FROM core_patient WHERE patient_record_id IS NOT NULL))
GROUP BY 1
"""


def core_image_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every core patient row with an image flag and image count, zero when there are none."""
    patients = table(spark, root, "core_patient").select("patient_record_id")
    images = table(spark, root, "pathology_image").filter(F.col("collection") == "core").select("patient_record_id")
    return attach_child_count(patients, images, "patient_record_id")


CORE_IMAGE_COUNTS_SQL = """
WITH n AS (SELECT patient_record_id, count(*) AS n FROM pathology_image WHERE collection = 'core'
           AND patient_record_id IS NOT NULL GROUP BY 1)
SELECT p.patient_record_id, CASE WHEN coalesce(n.n, 0) > 0 THEN 'Yes' ELSE 'No' END AS pathimg,
  CAST(coalesce(n.n, 0) AS BIGINT) AS n_pathimg
FROM core_patient p LEFT JOIN n ON n.patient_record_id = p.patient_record_id
"""


def core_image_availability(spark: SparkSession, root: str) -> DataFrame:
    """Core patients with their distinct specimen image flags and image counts, no zero fill."""
    patients = table(spark, root, "core_patient").select("patient_record_id")
    return core_availability(patients, table(spark, root, "core_biospecimen"),
                             table(spark, root, "pathology_image")).select("patient_record_id", "pathimg", "n_pathimg")


CORE_IMAGE_AVAILABILITY_SQL = """
WITH f AS (SELECT DISTINCT patient_record_id AS k, availability_pathimg AS pathimg FROM core_biospecimen
           WHERE patient_record_id IS NOT NULL AND availability_pathimg IS NOT NULL),
n AS (SELECT patient_record_id AS k, count(*) AS n FROM pathology_image WHERE collection = 'core'
      AND patient_record_id IS NOT NULL GROUP BY 1)
SELECT p.patient_record_id, f.pathimg, CAST(n.n AS BIGINT) AS n_pathimg
FROM core_patient p LEFT JOIN f ON f.k = p.patient_record_id LEFT JOIN n ON n.k = f.k
"""


def specimen_flag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Core patients with both a positive and a negative specimen image flag (exact spelling)."""
    sp = table(spark, root, "core_biospecimen").filter(F.col("patient_record_id").isNotNull())
    counts = sp.groupBy("patient_record_id").agg(F.count_if(F.col("availability_pathimg") == "Yes").alias("n_yes"),
                                                 F.count_if(F.col("availability_pathimg") == "No").alias("n_no"))
    return counts.filter((F.col("n_yes") > 0) & (F.col("n_no") > 0))


SPECIMEN_FLAG_CONFLICTS_SQL = """
SELECT patient_record_id, count(*) FILTER (WHERE availability_pathimg = 'Yes') AS n_yes,
  count(*) FILTER (WHERE availability_pathimg = 'No') AS n_no
FROM core_biospecimen WHERE patient_record_id IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE availability_pathimg = 'Yes') > 0 AND count(*) FILTER (WHERE availability_pathimg = 'No') > 0
"""


def followup_record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every follow-up row numbered into a dense, ordered, zero-padded record ID."""
    df = table(spark, root, "gct_followup")
    numbered = ids_by_row(df, ["FollowupID", "PatientID", "DateFollowup", "Death"], "record_id", "REG_F")
    return numbered.select("FollowupID", "PatientID", "record_id")


FOLLOWUP_RECORD_IDS_SQL = """
SELECT FollowupID, PatientID, 'REG_F' || printf('%06d', row_number() OVER (ORDER BY FollowupID NULLS FIRST,
  PatientID NULLS FIRST, DateFollowup NULLS FIRST, Death NULLS FIRST)) AS record_id FROM gct_followup
"""


def pairing_record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Germ-cell record IDs made distinct per patient: repeats get a diagnosis suffix and their number."""
    rows = germ_cell_pairings(spark, root).withColumn("_base", F.concat(F.lit("REG_GCT_"), F.col("PatientID")))
    order = ["FollowupID", "TumorDiagnosisID", "DateFollowup", "Death", "DateDiagnosis", "Site"]
    out = record_suffix(rows, "_base", ["PatientID"], order)
    return out.select("PatientID", "FollowupID", "TumorDiagnosisID", "record_id")


PAIRING_RECORD_IDS_SQL = f"""
WITH x AS ({_PAIRINGS_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY PatientID ORDER BY FollowupID NULLS FIRST, TumorDiagnosisID NULLS FIRST,
        DateFollowup NULLS FIRST, Death NULLS FIRST, DateDiagnosis NULLS FIRST, Site NULLS FIRST) AS k FROM x)
SELECT PatientID, FollowupID, TumorDiagnosisID,
  CASE WHEN k = 1 THEN 'REG_GCT_' || PatientID ELSE 'REG_GCT_' || PatientID || '_Dx' || k END AS record_id FROM n
"""
