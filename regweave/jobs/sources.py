"""Named source jobs over a folder of input tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.jobs import _sql
from regweave.jobs._inputs import DEFAULT_RUN_DATE, core_patients, registry_spec, table
from regweave.plans.core import core_source
from regweave.plans.germ_cell import germ_cell_source
from regweave.plans.osteosarcoma import osteosarcoma_source
from regweave.plans.rhabdomyosarcoma import cohort_source
from regweave.plans.solid_tumor import solid_tumor_source
from regweave.plans.xenograft import xenograft_source


def core_registry_rows(spark: SparkSession, root: str) -> DataFrame:
    """Core site rows with image flags and counts, conformed and given first system patient IDs."""
    return core_source(core_patients(spark, root), table(spark, root, "core_biospecimen"),
                       table(spark, root, "pathology_image"), registry_spec(spark, root))


def osteosarcoma_rows(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Osteosarcoma export recoded into registry names and codes, with ages, constants and version."""
    return osteosarcoma_source(table(spark, root, "ose_clinical"), table(spark, root, "value_crosswalk"), run_date)


def rhabdomyosarcoma_rows(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Both rhabdomyosarcoma cohorts with ages, status, events, histology and image counts."""
    return cohort_source(table(spark, root, "rms_clinical"), table(spark, root, "rms_events"),
                         table(spark, root, "pathology_image"), table(spark, root, "value_crosswalk"), run_date)


def germ_cell_rows(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Germ-cell patients expanded by follow-ups and diagnoses, decoded, with follow-up ages."""
    return germ_cell_source(table(spark, root, "gct_patient"), table(spark, root, "gct_followup"),
                            table(spark, root, "gct_diagnosis"), table(spark, root, "value_crosswalk"), run_date)


def _xenograft_rows(read: Callable[[str], DataFrame], run_date: dt.date) -> DataFrame:
    items = read("pdx_material")

    def of_type(kind: str, key: str, parent: str) -> DataFrame:
        return items.filter(F.col("item_type") == kind).select(F.col("item_id").alias(key), F.col("parent_id").alias(parent))

    return xenograft_source(read("pdx_patient"), of_type("procedure", "sys_procedure_id", "PatientID"),
                            of_type("sample", "sys_sample_id", "sys_procedure_id"), of_type("image", "image_id", "sys_sample_id"),
                            read("dx_hierarchy"), run_date)


def xenograft_rows(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Xenograft patients with their diagnosis group and the images of their samples."""
    return _xenograft_rows(lambda name: table(spark, root, name), run_date)


def solid_tumor_rows(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Solid-tumour export numbered into record IDs, recoded, with its diagnosis groups."""
    return solid_tumor_source(table(spark, root, "solid_clinical"), table(spark, root, "value_crosswalk"), run_date)


def later_source_rows(read: Callable[[str], DataFrame], run_date: dt.date) -> list[DataFrame]:
    """The rows of all sources but the core site, in numbering order, from the tables that ``read`` returns by name."""
    crosswalk = read("value_crosswalk")
    return [osteosarcoma_source(read("ose_clinical"), crosswalk, run_date),
            cohort_source(read("rms_clinical"), read("rms_events"), read("pathology_image"), crosswalk, run_date),
            _xenograft_rows(read, run_date),
            germ_cell_source(read("gct_patient"), read("gct_followup"), read("gct_diagnosis"), crosswalk, run_date),
            solid_tumor_source(read("solid_clinical"), crosswalk, run_date)]


# Reference SQL (DuckDB) for the source jobs at the default run date; tests compare each job with it.
_CROSSWALK_RULES = ("SELECT source_name, source_var_name, source_var_value, "
                    "arg_max(destination_var_value, line_no) AS dest FROM value_crosswalk "
                    "WHERE source_var_value IS NOT NULL GROUP BY ALL")


def _recode(alias: str, source: str, column: str, value: str) -> str:
    return (f"LEFT JOIN rules {alias} ON {alias}.source_name = {source} AND {alias}.source_var_name = '{column}' "
            f"AND {alias}.source_var_value = {value}")


def _recoded(alias: str, value: str) -> str:
    return f"(CASE WHEN {alias}.source_var_value IS NOT NULL THEN {alias}.dest ELSE {value} END)"


OSTEOSARCOMA_ROWS_SQL = f"""
WITH rules AS ({_CROSSWALK_RULES}),
o AS (SELECT *, coalesce(age_at_diagnosis_in_days, age_at_enrollment_in_days) AS base FROM ose_clinical)
SELECT o.source_record_id, o.system_patient_id AS source_project_patient_id,
  {_recoded('g', 'o.gender')} AS sex, {_recoded('r', 'o.race')} AS race, {_recoded('e', 'o.ethnicity')} AS ethnicity,
  {_sql.d2y('o.base')} AS age_diagnosis,
  {_sql.d2y('o.base + o.overall_survival_time_in_days')} AS age_last_followup,
  {_sql.d2y('o.base + o.time_to_first_event_in_days')} AS age_first_event,
  {_recoded('fe', 'o.first_event')} AS first_event_type, {_recoded('vs', 'o.vital_status')} AS last_vital_status,
  {_recoded('md', 'o.disease_at_diagnosis')} AS metastasis_diagnosis,
  'Osteosarcoma Source' AS source_project, 'ICD-O-3.1 (customized)' AS dx_vocab, 'Osteosarcoma' AS dx_group,
  '9180/3' AS dx_code, 'Osteosarcoma, NOS' AS dx_name,
  CASE WHEN starts_with(o.source_record_id, 'SITEA_') THEN 'Yes' ELSE 'No' END AS pathimg,
  CAST(CASE WHEN starts_with(o.source_record_id, 'SITEA_') THEN 1 ELSE 0 END AS BIGINT) AS n_pathimg,
  'reg_v20260305' AS data_version
FROM o
{_recode('g', "'os'", 'gender', 'o.gender')}
{_recode('r', "'os'", 'race', 'o.race')}
{_recode('e', "'os'", 'ethnicity', 'o.ethnicity')}
{_recode('fe', "'os'", 'first_event', 'o.first_event')}
{_recode('vs', "'os'", 'vital_status', 'o.vital_status')}
{_recode('md', "'os'", 'disease_at_diagnosis', 'o.disease_at_diagnosis')}
"""

CORE_REGISTRY_ROWS_SQL = """
WITH flags AS (SELECT DISTINCT patient_record_id AS k, availability_pathimg AS pathimg FROM core_biospecimen
               WHERE patient_record_id IS NOT NULL AND availability_pathimg IS NOT NULL),
counts AS (SELECT patient_record_id AS k, count(*) AS n FROM pathology_image
           WHERE collection = 'core' AND patient_record_id IS NOT NULL GROUP BY 1),
fc AS (SELECT flags.k, flags.pathimg, counts.n FROM flags LEFT JOIN counts ON flags.k = counts.k),
r AS (SELECT p.patient_record_id, p.patient_record_id AS source_project_patient_id, p.sex, p.race, p.ethnicity,
        p.age_first_visit, p.age_last_followup, p.last_vital_status, p.age_first_event, p.first_event_type,
        p.age_diagnosis, p.dx_vocab, p.dx_group, p.dx_code, p.dx_name, p.metastasis_diagnosis,
        fc.pathimg, CAST(fc.n AS BIGINT) AS n_pathimg, 'Core Children''s Registry' AS source_project,
        'sf0.01' AS data_version, p.upi
      FROM core_patient p LEFT JOIN fc ON fc.k = p.patient_record_id)
SELECT 'REG_P' || printf('%06d', row_number() OVER (ORDER BY patient_record_id NULLS FIRST, pathimg NULLS FIRST,
    source_project_patient_id NULLS FIRST, sex NULLS FIRST, race NULLS FIRST, ethnicity NULLS FIRST,
    age_first_visit NULLS FIRST, age_last_followup NULLS FIRST, last_vital_status NULLS FIRST,
    age_first_event NULLS FIRST, first_event_type NULLS FIRST, age_diagnosis NULLS FIRST, dx_vocab NULLS FIRST,
    dx_group NULLS FIRST, dx_code NULLS FIRST, dx_name NULLS FIRST, metastasis_diagnosis NULLS FIRST,
    n_pathimg NULLS FIRST, source_project NULLS FIRST, data_version NULLS FIRST, upi NULLS FIRST)) AS system_patient_id,
  patient_record_id, source_project_patient_id, sex, race, ethnicity, age_first_visit, age_last_followup,
  last_vital_status, age_first_event, first_event_type, age_diagnosis, dx_vocab, dx_group, dx_code, dx_name,
  metastasis_diagnosis, pathimg, n_pathimg, source_project, data_version, upi
FROM r
"""

RHABDOMYOSARCOMA_ROWS_SQL = f"""
WITH rules AS ({_CROSSWALK_RULES}),
ev0 AS (SELECT e.source_record_id, {_sql.strip('e.patient_usi')} AS k, {_recoded('x', 'e.event_type')} AS fet
        FROM rms_events e {_recode('x', "'INSTRUCT'", 'event_type', 'e.event_type')}),
evn AS (SELECT k, count(*) AS n FROM ev0 GROUP BY k),
ev AS (SELECT DISTINCT ev0.source_record_id, ev0.k, CASE WHEN evn.n > 1 THEN 'Event, NOS' ELSE ev0.fet END AS fet
       FROM ev0 JOIN evn ON ev0.k IS NOT DISTINCT FROM evn.k),
img AS (SELECT {_sql.strip('patient_usi')} AS k, count(*) AS n FROM pathology_image
        WHERE collection = 'rms' AND patient_usi IS NOT NULL GROUP BY 1),
hrules AS (SELECT * FROM value_crosswalk WHERE source_name = 'rms_histology' AND source_var_name = 'patient_histology'
           AND source_var_value IS NOT NULL),
hist AS (SELECT c.source_var_value AS v, c.destination_var_value AS dx_code, n.dx_name
         FROM hrules c LEFT JOIN (SELECT source_var_value AS v, arg_max(destination_var_value, line_no) AS dx_name
                                  FROM hrules WHERE destination_var_name = 'dx_name' GROUP BY 1) n
              ON n.v = c.source_var_value
         WHERE c.destination_var_name = 'dx_code'),
c AS (SELECT * FROM rms_clinical WHERE cohort IN ('COG', 'INSTRUCT'))
SELECT c.source_record_id, c.patient_usi AS source_project_patient_id, c.sex, c.race, c.ethnicity,
  {_sql.d2y("CASE WHEN c.cohort = 'COG' THEN c.age_at_enrollment_days ELSE c.age_at_diagnosis END")} AS age_diagnosis,
  {_sql.d2y('c.age_at_event')} AS age_first_event, {_sql.d2y('c.age_at_follow_up')} AS age_last_followup,
  CASE WHEN c.age_at_death IS NOT NULL THEN 'Dead' ELSE 'Alive' END AS last_vital_status,
  CASE WHEN c.cohort = 'INSTRUCT' THEN ev.fet ELSE {_recoded('et', 'c.event_type')} END AS first_event_type,
  {_recoded('me', 'c.metastasis_status')} AS metastasis_diagnosis,
  hist.dx_code, hist.dx_name, 'Rhabdomyosarcoma Source' AS source_project, 'ICD-O-3.1 (customized)' AS dx_vocab,
  'Rhabdomyosarcoma' AS dx_group, CASE WHEN coalesce(img.n, 0) > 0 THEN 'Yes' ELSE 'No' END AS pathimg,
  CAST(coalesce(img.n, 0) AS BIGINT) AS n_pathimg, 'reg_v20260305' AS data_version
FROM c
{_recode('me', 'c.cohort', 'metastasis_status', 'c.metastasis_status')}
{_recode('et', 'c.cohort', 'event_type', 'c.event_type')}
LEFT JOIN ev ON c.cohort = 'INSTRUCT' AND ev.source_record_id = c.source_record_id AND ev.k = c.patient_usi
LEFT JOIN hist ON hist.v = c.patient_histology
LEFT JOIN img ON img.k = c.patient_usi
"""

_AGE = _sql.decimal("x.AgeAtDiagnosis_year")
GERM_CELL_ROWS_SQL = f"""
WITH g AS (SELECT source_var_value AS v, arg_max(destination_var_value, line_no) AS sex FROM value_crosswalk
           WHERE source_name = 'gct' AND source_var_name = 'Gender' AND destination_var_name = 'Initial'
             AND source_var_value IS NOT NULL GROUP BY 1),
x AS (SELECT p.PatientID, p.Race, p.AgeAtDiagnosis_year, g.sex, f.DateFollowup, f.Death, d.DateDiagnosis
      FROM gct_patient p LEFT JOIN g ON g.v = p.Gender
      LEFT JOIN gct_followup f ON f.PatientID = p.PatientID
      LEFT JOIN gct_diagnosis d ON d.PatientID = p.PatientID)
SELECT 'REG_GCT_' || x.PatientID AS source_record_id, x.PatientID AS source_project_patient_id,
  coalesce(x.sex, 'Unknown') AS sex, x.Race AS race, CAST(NULL AS VARCHAR) AS ethnicity,
  {_sql.r1(_sql.r1(_AGE) + ' + ' + _sql.years_between(_sql.parse_date('x.DateFollowup'), _sql.parse_date('x.DateDiagnosis')))} AS age_last_followup,
  CASE WHEN x.Death IS NULL THEN 'Unknown' WHEN x.Death = '0' THEN 'Dead' WHEN x.Death = '1' THEN 'Alive' END
    AS last_vital_status,
  {_sql.r1(_AGE)} AS age_diagnosis, 'Germ cell tumor' AS dx_group, CAST(NULL AS VARCHAR) AS metastasis_diagnosis,
  CAST(NULL AS VARCHAR) AS pathimg, CAST(NULL AS BIGINT) AS n_pathimg, 'Germ Cell Tumor Source' AS source_project,
  'reg_v20260305' AS data_version
FROM x
"""

XENOGRAFT_ROWS_SQL = f"""
WITH h AS (SELECT * FROM dx_hierarchy WHERE line_no > (SELECT min(line_no) FROM dx_hierarchy)),
f AS (SELECT level_2, dx_code,
        {_sql.strip('last_value(level_1 IGNORE NULLS) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS g
      FROM h),
steps AS (SELECT DISTINCT item_type, item_id, parent_id FROM pdx_material),
n AS (SELECT p.parent_id AS owner, count(*) AS n FROM pdx_material i
      JOIN steps s ON s.item_type = 'sample' AND s.item_id = i.parent_id
      JOIN steps p ON p.item_type = 'procedure' AND p.item_id = s.parent_id
      WHERE i.item_type = 'image' AND p.parent_id IS NOT NULL GROUP BY 1)
SELECT 'REG_PDX_' || c.PatientID AS source_record_id, c.PatientID AS source_project_patient_id,
  c.sex, c.race, c.ethnicity, c.age_diagnosis_year AS age_diagnosis, 'Registry local list' AS dx_vocab, f.g AS dx_group,
  f.dx_code, c.diagnosis_final AS dx_name, c.metastasis_at_diagnosis AS metastasis_diagnosis,
  CASE WHEN coalesce(n.n, 0) > 0 THEN 'Yes' ELSE 'No' END AS pathimg,
  CAST(coalesce(n.n, 0) AS BIGINT) AS n_pathimg, 'Xenograft Source' AS source_project, 'reg_v20260305' AS data_version
FROM pdx_patient c LEFT JOIN f ON f.level_2 = c.diagnosis_final LEFT JOIN n ON n.owner = c.PatientID
WHERE f.g IS DISTINCT FROM 'Normal tissue/no tumor'
"""

SOLID_TUMOR_ROWS_SQL = f"""
WITH e AS (SELECT {", ".join(f"CASE WHEN {c} IN {_sql.TOKENS} THEN NULL ELSE {c} END AS {c}" for c in (
    "PEDS_ID", "Sex", "Race", "Ethnicity", "Vital_Status", "Age_Primary_Diagnosis", "Histology", "Stage_at_dx"))},
    row_number() OVER (ORDER BY line_no) AS rn FROM solid_clinical),
g AS (SELECT source_var_value AS v, arg_max(destination_var_value, line_no) AS grp FROM value_crosswalk
      WHERE source_name = 'mda_histology' AND source_var_name = 'Histology' AND destination_var_name = 'dx_group'
        AND source_var_value IS NOT NULL GROUP BY 1)
SELECT 'REG_MDA' || printf('%06d', rn) AS source_record_id, PEDS_ID AS source_project_patient_id, Sex AS sex,
  CASE WHEN Race = 'White or Caucasian' THEN 'White' ELSE Race END AS race,
  CASE Ethnicity WHEN 'non-hispanic' THEN 'Not Hispanic or Latino' WHEN 'Hispanic' THEN 'Hispanic or Latino'
       WHEN 'Patient refused' THEN 'Unknown' ELSE Ethnicity END AS ethnicity,
  CAST(NULL AS DOUBLE) AS age_last_followup,
  CASE WHEN Vital_Status = 'Null' THEN 'Unknown' ELSE Vital_Status END AS last_vital_status,
  {_sql.decimal('Age_Primary_Diagnosis')} AS age_diagnosis, Histology AS dx_name, g.grp AS dx_group,
  CASE Stage_at_dx WHEN 'Localized' THEN 'No' WHEN 'Metastatic' THEN 'Yes' END AS metastasis_diagnosis,
  CAST(NULL AS VARCHAR) AS pathimg, CAST(NULL AS BIGINT) AS n_pathimg,
  'Solid Tumor Source' AS source_project, 'reg_v20260305' AS data_version
FROM e LEFT JOIN g ON g.v = e.Histology
"""
