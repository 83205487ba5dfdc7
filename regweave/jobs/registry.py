"""Named registry jobs over a folder of input tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from regweave.jobs import _sql
from regweave.jobs._inputs import DEFAULT_RUN_DATE, registry_spec
from regweave.jobs.sources import (CORE_REGISTRY_ROWS_SQL, GERM_CELL_ROWS_SQL, OSTEOSARCOMA_ROWS_SQL,
                                   RHABDOMYOSARCOMA_ROWS_SQL, SOLID_TUMOR_ROWS_SQL, XENOGRAFT_ROWS_SQL,
                                   core_registry_rows, germ_cell_rows, osteosarcoma_rows, rhabdomyosarcoma_rows,
                                   solid_tumor_rows, xenograft_rows)
from regweave.operators.clusters import connected_components, shared_value_links
from regweave.operators.identity import last_id
from regweave.operators.quality import approx_profile, check_not_null, check_one_to_many, check_one_to_one
from regweave.plans.common import PATIENT_ID_PREFIX
from regweave.plans.registry import (SourceJob, dated_table, merge_registry,
                                     source_ids)
from regweave.session import scratch_folder, stored


def source_jobs(spark: SparkSession, root: str) -> list[SourceJob]:
    """The source jobs of a run, core first, then in numbering order."""
    return [
        SourceJob("core", lambda d: core_registry_rows(spark, root)),
        SourceJob("flat", lambda d: osteosarcoma_rows(spark, root, d)),
        SourceJob("cohorts", lambda d: rhabdomyosarcoma_rows(spark, root, d)),
        SourceJob("followups", lambda d: germ_cell_rows(spark, root, d)),
    ]


def all_source_jobs(spark: SparkSession, root: str) -> list[SourceJob]:
    """The jobs of a run over all sources: the xenograft source comes before the germ-cell source, the solid tumours last."""
    *first, followups = source_jobs(spark, root)
    return [*first, SourceJob("hierarchy", lambda d: xenograft_rows(spark, root, d)), followups,
            SourceJob("recoded", lambda d: solid_tumor_rows(spark, root, d))]


def merged_registry(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE,
                    columns: list[str] | None = None) -> DataFrame:
    """The registry, or the distinct values of some of its columns, built from the four source jobs in this session (no store)."""
    spec = registry_spec(spark, root)
    return merge_registry(core_registry_rows(spark, root),
                          [osteosarcoma_rows(spark, root, run_date), rhabdomyosarcoma_rows(spark, root, run_date),
                           germ_cell_rows(spark, root, run_date)], spec, columns)


def _stored_registry(spark: SparkSession, root: str) -> DataFrame:
    """The merged registry, persisted so several checks read it without recomputing it."""
    return merged_registry(spark, root).persist(StorageLevel.MEMORY_AND_DISK)


def registry_checks(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE,
                    output_root: str | None = None) -> DataFrame:
    """The seven registry checks of a run (dictionary, codebook, one-to-many twice, temporal three times), as stored."""
    out = output_root or scratch_folder(spark, "registry-run")
    return dated_table(spark, f"{out}/quality_report", run_date).read()


def continued_source_ids(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The new system patient ID of every later-source key, numbered after the core IDs."""
    spec = registry_spec(spark, root)
    ids = source_ids(core_registry_rows(spark, root),
                     [osteosarcoma_rows(spark, root, run_date), rhabdomyosarcoma_rows(spark, root, run_date),
                      germ_cell_rows(spark, root, run_date)], spec)
    return ids.select("source_project", "source_project_patient_id", "system_patient_id")


def core_last_id(spark: SparkSession, root: str) -> DataFrame:
    """The greatest issued core system patient number (compared as integers) and the ID count."""
    return last_id(core_registry_rows(spark, root), "system_patient_id", PATIENT_ID_PREFIX)


def core_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in each not-nullable dictionary column of the core job's output."""
    return check_not_null(core_registry_rows(spark, root), registry_spec(spark, root))


def key_to_id_links(spark: SparkSession, root: str) -> DataFrame:
    """Source patient keys linked to more than one system patient ID in the registry."""
    pair = ["system_patient_id", "source_project_patient_id"]
    return check_one_to_many(merged_registry(spark, root, columns=pair), *pair)


def id_record_links(spark: SparkSession, root: str) -> DataFrame:
    """System patient IDs and record IDs of the registry that are not matched one to one."""
    pair = ["system_patient_id", "patient_record_id"]
    return check_one_to_one(merged_registry(spark, root, columns=pair), *pair)


def source_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per source project: rows, patients, records, rows with images and rows of dead patients."""
    reg = merged_registry(spark, root)
    return reg.groupBy("source_project").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("system_patient_id").alias("n_patients"),
        F.count_distinct("patient_record_id").alias("n_records"),
        F.count_if(F.col("pathimg") == "Yes").alias("n_rows_with_images"),
        F.count_if(F.col("last_vital_status") == "Dead").alias("n_rows_dead"))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per source project and registry column: exact nulls and an approximate distinct count."""
    return approx_profile(merged_registry(spark, root), "source_project")


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Group registry records sharing any identifier into clusters of system patient IDs.

    Every row links its system ID, record ID and (source project, source key) tokens; the
    connected components of these links are the clusters, named by their least system ID.
    """
    reg = merged_registry(spark, root, columns=["system_patient_id", "patient_record_id", "source_project_patient_id", "source_project"])
    tokens = stored(reg.select(
        F.when(F.col("system_patient_id").isNotNull(), F.concat(F.lit("S|"), "system_patient_id")).alias("s"),
        F.when(F.col("patient_record_id").isNotNull(), F.concat(F.lit("R|"), "patient_record_id")).alias("r"),
        F.when(F.col("source_project_patient_id").isNotNull(),
               F.concat(F.lit("K|"), F.coalesce("source_project", F.lit("")), F.lit("|"),
                        "source_project_patient_id")).alias("k")), "identities")
    anchor = F.coalesce("s", "r", "k")
    links = shared_value_links(tokens.select(anchor.alias("node"), F.explode(F.array("r", "k")).alias("value")))
    linked = stored(connected_components(links).filter(F.col("node").startswith("S|")), "linked-ids")
    per_cluster = linked.groupBy("component").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("n"))
    # An ID that shares nothing is a cluster of its own.
    ids = tokens.filter("s is not null").select("s").distinct()
    named = ids.join(linked.join(per_cluster, "component"), F.col("s") == F.col("node"), "left")
    return named.select(F.expr("substring(s, 3)").alias("system_patient_id"),
                        F.expr("substring(coalesce(least, s), 3)").alias("cluster_id"),
                        F.coalesce("n", F.lit(1).cast("long")).alias("n_ids"))


# Reference SQL (DuckDB) for the registry jobs, composed from the source jobs' reference SQL.
def _later_select(name: str, rank: int, available: set[str]) -> str:
    return (f"SELECT {rank} AS src, {_sql.conform_select(available, {'source_record_id': 'patient_record_id'})} "
            f"FROM {name}")


_FLAT_COLS = {"source_record_id", "source_project_patient_id", "sex", "race", "ethnicity", "age_diagnosis",
              "age_last_followup", "age_first_event", "first_event_type", "last_vital_status",
              "metastasis_diagnosis", "source_project", "dx_vocab", "dx_group", "dx_code", "dx_name", "pathimg",
              "n_pathimg", "data_version"}
_COHORT_COLS = _FLAT_COLS
_FOLLOWUP_COLS = {"source_record_id", "source_project_patient_id", "sex", "race", "ethnicity", "age_last_followup",
                  "last_vital_status", "age_diagnosis", "dx_group", "metastasis_diagnosis", "pathimg", "n_pathimg",
                  "source_project", "data_version"}
_REG_COLS = [c for c, _ in _sql.REGISTRY_COLUMNS]
_STRIPPED = ", ".join(f"{_sql.strip(c)} AS {c}" if t == "VARCHAR" else c for c, t in _sql.REGISTRY_COLUMNS)


def _merge_sql(sources: list[tuple[str, str, set[str]]]) -> str:
    """The merge of the core rows with later ``sources``: name, SQL and columns of each, in numbering order."""
    later = " UNION ALL ".join(_later_select(name, i, columns) for i, (name, _, columns) in enumerate(sources, start=1))
    return f"""
WITH core AS ({CORE_REGISTRY_ROWS_SQL}),
{', '.join(f'{name} AS ({sql})' for name, sql, _ in sources)},
later AS ({later}),
m AS (SELECT coalesce(max(CAST(substr(system_patient_id, 6) AS BIGINT)), 0) AS m FROM core
      WHERE regexp_full_match(system_patient_id, 'REG_P[0-9]+')),
k AS (SELECT src, source_project_patient_id,
             dense_rank() OVER (ORDER BY src, source_project_patient_id NULLS FIRST) AS r
      FROM (SELECT DISTINCT src, source_project_patient_id FROM later)),
numbered AS (SELECT {_sql.reg_id('m.m + k.r')} AS system_patient_id, later.* EXCLUDE (src, system_patient_id)
             FROM later JOIN k ON later.src = k.src
                  AND later.source_project_patient_id IS NOT DISTINCT FROM k.source_project_patient_id
             CROSS JOIN m),
everything AS (SELECT {', '.join(_REG_COLS)} FROM core UNION ALL SELECT {', '.join(_REG_COLS)} FROM numbered)
SELECT DISTINCT {_STRIPPED} FROM everything
"""


_FLAT = ("flat", OSTEOSARCOMA_ROWS_SQL, _FLAT_COLS)
_COHORTS = ("cohorts", RHABDOMYOSARCOMA_ROWS_SQL, _COHORT_COLS)
_FOLLOWUPS = ("followups", GERM_CELL_ROWS_SQL, _FOLLOWUP_COLS)
MERGED_REGISTRY_SQL = _merge_sql([_FLAT, _COHORTS, _FOLLOWUPS])
ALL_SOURCES_SQL = _merge_sql([
    _FLAT, _COHORTS, ("hierarchy", XENOGRAFT_ROWS_SQL, _FLAT_COLS - {"age_last_followup", "age_first_event",
                                                                      "first_event_type", "last_vital_status"}),
    _FOLLOWUPS, ("recoded", SOLID_TUMOR_ROWS_SQL, _FOLLOWUP_COLS | {"dx_name"})])

_CODED = ["sex", "race", "ethnicity", "last_vital_status", "first_event_type", "dx_vocab", "dx_group", "dx_code",
          "dx_name", "metastasis_diagnosis", "pathimg", "source_project"]

REGISTRY_CHECKS_SQL = f"""
WITH reg AS ({MERGED_REGISTRY_SQL}),
allowed AS (SELECT system_variable_name AS c, unnest(allowed_values) AS v FROM data_dictionary
            WHERE table_name = 'reg_patient' AND allowed_values IS NOT NULL),
vals AS ({' UNION ALL '.join(f"SELECT '{c}' AS c, {c} AS v FROM reg" for c in _CODED)}),
findings AS (SELECT DISTINCT c, v FROM vals WHERE v IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM allowed a WHERE a.c = vals.c AND a.v = vals.v)),
declared AS (SELECT system_variable_name AS name FROM data_dictionary WHERE table_name = 'reg_patient'),
cols AS (SELECT unnest([{', '.join(f"'{c}'" for c in _REG_COLS)}]) AS name)
SELECT 'dictionary' AS "check", 'reg_patient' AS subject,
       (SELECT count(*) FROM cols WHERE name NOT IN (SELECT name FROM declared)) AS n_violations
UNION ALL SELECT 'codebook', 'reg_patient', (SELECT count(*) FROM findings)
UNION ALL SELECT 'one_to_many', 'system_patient_id/source_project_patient_id',
  (SELECT count(*) FROM (SELECT source_project_patient_id FROM (SELECT DISTINCT system_patient_id,
   source_project_patient_id FROM reg) GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'one_to_many', 'system_patient_id/patient_record_id',
  (SELECT count(*) FROM (SELECT patient_record_id FROM (SELECT DISTINCT system_patient_id,
   patient_record_id FROM reg) GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'temporal', 'age_last_followup<age_diagnosis',
  (SELECT count(*) FROM reg WHERE age_last_followup < age_diagnosis)
UNION ALL SELECT 'temporal', 'age_last_followup<age_first_event',
  (SELECT count(*) FROM reg WHERE age_last_followup < age_first_event)
UNION ALL SELECT 'temporal', 'age_last_followup<age_first_visit',
  (SELECT count(*) FROM reg WHERE age_last_followup < age_first_visit)
"""

REGISTRY_CHECKS_SQL = f"SELECT \"check\", subject, n_violations, n_violations = 0 AS passed FROM ({REGISTRY_CHECKS_SQL})"

SOURCE_SUMMARY_SQL = f"""
SELECT source_project, count(*) AS n_rows, count(DISTINCT system_patient_id) AS n_patients,
  count(DISTINCT patient_record_id) AS n_records, count(*) FILTER (WHERE pathimg = 'Yes') AS n_rows_with_images,
  count(*) FILTER (WHERE last_vital_status = 'Dead') AS n_rows_dead
FROM ({MERGED_REGISTRY_SQL}) GROUP BY source_project
"""

KEY_TO_ID_LINKS_SQL = f"""
SELECT source_project_patient_id, count(*) AS n_ids
FROM (SELECT DISTINCT system_patient_id, source_project_patient_id FROM ({MERGED_REGISTRY_SQL}))
GROUP BY 1 HAVING count(*) > 1
"""

ID_RECORD_LINKS_SQL = f"""
WITH p AS (SELECT DISTINCT system_patient_id, patient_record_id FROM ({MERGED_REGISTRY_SQL}))
SELECT 'system_patient_id' AS side, system_patient_id AS value, count(*) AS n_linked FROM p GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'patient_record_id', patient_record_id, count(*) FROM p GROUP BY 2 HAVING count(*) > 1
"""

CONTINUED_SOURCE_IDS_SQL = f"""
WITH core AS ({CORE_REGISTRY_ROWS_SQL}),
later AS (SELECT 1 AS src, source_project, source_project_patient_id FROM ({OSTEOSARCOMA_ROWS_SQL})
          UNION ALL SELECT 2, source_project, source_project_patient_id FROM ({RHABDOMYOSARCOMA_ROWS_SQL})
          UNION ALL SELECT 3, source_project, source_project_patient_id FROM ({GERM_CELL_ROWS_SQL})),
m AS (SELECT coalesce(max(CAST(substr(system_patient_id, 6) AS BIGINT)), 0) AS m FROM core),
k AS (SELECT DISTINCT src, source_project, source_project_patient_id FROM later)
SELECT source_project, source_project_patient_id,
  {_sql.reg_id('m.m + dense_rank() OVER (ORDER BY src, source_project_patient_id NULLS FIRST)')} AS system_patient_id
FROM k CROSS JOIN m
"""

CORE_LAST_ID_SQL = f"""
SELECT max(CAST(substr(system_patient_id, 6) AS BIGINT)) AS last_number, count(*) AS n_ids
FROM ({CORE_REGISTRY_ROWS_SQL}) WHERE regexp_full_match(system_patient_id, 'REG_P[0-9]+')
"""

CORE_NOT_NULL_SQL = f"""
WITH c AS ({CORE_REGISTRY_ROWS_SQL})
SELECT column_name, n_null, n_null = 0 AS passed FROM (
  SELECT 'system_patient_id' AS column_name, count(*) FILTER (WHERE system_patient_id IS NULL) AS n_null FROM c
  UNION ALL SELECT 'patient_record_id', count(*) FILTER (WHERE patient_record_id IS NULL) FROM c
  UNION ALL SELECT 'source_project_patient_id', count(*) FILTER (WHERE source_project_patient_id IS NULL) FROM c
  UNION ALL SELECT 'source_project', count(*) FILTER (WHERE source_project IS NULL) FROM c
  UNION ALL SELECT 'upi', count(*) FILTER (WHERE upi IS NULL) FROM c)
"""


SPECIMEN_TABLE = "reg_specimen"


def specimen_registry(spark: SparkSession, root: str) -> DataFrame:
    """Core specimens conformed to the dictionary's specimen table: its columns, order and types."""
    from regweave.jobs._inputs import table
    from regweave.operators.columns import conform
    from regweave.operators.dictionary import table_spec
    spec = table_spec(table(spark, root, "data_dictionary"), SPECIMEN_TABLE)
    return conform(table(spark, root, "core_biospecimen"), spec)


def specimen_codebook_findings(spark: SparkSession, root: str) -> DataFrame:
    """Specimen codes (type, image availability) that the specimen table's codebook does not allow."""
    from regweave.jobs._inputs import table
    from regweave.operators.dictionary import table_spec
    from regweave.operators.quality import check_codebook
    spec = table_spec(table(spark, root, "data_dictionary"), SPECIMEN_TABLE)
    return check_codebook(specimen_registry(spark, root), spec)


SPECIMEN_REGISTRY_SQL = """
SELECT CAST(specimen_id AS VARCHAR) AS specimen_id, CAST(patient_record_id AS VARCHAR) AS patient_record_id,
  CAST(specimen_type AS VARCHAR) AS specimen_type, CAST(availability_pathimg AS VARCHAR) AS availability_pathimg,
  collected_at FROM core_biospecimen
"""

SPECIMEN_CODEBOOK_FINDINGS_SQL = """
WITH a AS (SELECT system_variable_name AS c, unnest(allowed_values) AS v FROM data_dictionary
           WHERE table_name = 'reg_specimen' AND allowed_values IS NOT NULL),
v AS (SELECT 'specimen_type' AS c, specimen_type AS v FROM core_biospecimen
      UNION ALL SELECT 'availability_pathimg', availability_pathimg FROM core_biospecimen)
SELECT c AS column_name, v AS value, count(*) AS n FROM v
WHERE v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a WHERE a.c = v.c AND a.v = v.v)
GROUP BY 1, 2
"""


def specimen_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Specimens that name a patient with no registry row: one row per specimen and patient key.

    Keys are compared after the registry's trimming, so padding in the specimen table does not
    hide a match. The registry side is reduced to its distinct record IDs before the anti join.
    """
    from regweave.functions.text import strip as _strip
    from regweave.jobs._inputs import table
    specimens = (table(spark, root, "core_biospecimen").filter(F.col("patient_record_id").isNotNull())
                 .select("specimen_id", "patient_record_id").distinct())
    known = merged_registry(spark, root).select(F.col("patient_record_id").alias("_known")).distinct()
    return specimens.join(known, _strip("patient_record_id") == known["_known"], "left_anti")


SPECIMEN_ORPHANS_SQL = f"""
WITH reg AS ({MERGED_REGISTRY_SQL})
SELECT DISTINCT specimen_id, patient_record_id FROM core_biospecimen s
WHERE patient_record_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM reg WHERE reg.patient_record_id = {_sql.strip('s.patient_record_id')})
"""
