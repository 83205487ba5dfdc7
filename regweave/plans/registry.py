"""The registry: merge source outputs, number patients, check, export and run one date end to end."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.functions.text import format_id, id_number, strip
from regweave.operators.columns import conform, rename_columns, strip_all
from regweave.operators.dictionary import TableSpec
from regweave.operators.identity import last_number, number_within, rank_keys
from regweave.operators.quality import check_codebook, check_not_null, quality_report
from regweave.plans.common import PATIENT_ID_PREFIX, PATIENT_ID_WIDTH
from regweave.session import stored
from regweave.sources.published import PublishedTable

SID = "system_patient_id"
KEY = "source_project_patient_id"
RECORD = "patient_record_id"
SOURCE_RANK = "_reg_source_rank"

# Pairs checked for one-to-many links, as (one, many).
ID_PAIRS = ((SID, KEY), (SID, RECORD))
# Age pairs where the later age must not be below the earlier one, as (later, earlier).
AGE_ORDER = (("age_last_followup", "age_diagnosis"), ("age_last_followup", "age_first_event"),
             ("age_last_followup", "age_first_visit"))


def conform_source(df: DataFrame, spec: TableSpec) -> DataFrame:
    """A source job's output in registry columns: record ID renamed, dictionary order and types."""
    return conform(rename_columns(df, {"source_record_id": RECORD}), spec)


def _numbered_sources(sources: Sequence[DataFrame], spec: TableSpec) -> DataFrame:
    frames = [conform_source(s, spec).withColumn(SOURCE_RANK, F.lit(i)) for i, s in enumerate(sources, start=1)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def assign_ids(rows: DataFrame, start_after: int, keys: list[str]) -> DataFrame:
    """Give each distinct ``keys`` value the next number after ``start_after``, in key order."""
    ranked = rank_keys(rows, keys, "_reg_rank")
    ranked = ranked.select(*[F.col(k).alias(f"_reg_k{i}") for i, k in enumerate(keys)],
                           format_id(F.col("_reg_rank") + F.lit(start_after), PATIENT_ID_PREFIX,
                                     PATIENT_ID_WIDTH).alias("_reg_sid"))
    cond = [rows[k].eqNullSafe(ranked[f"_reg_k{i}"]) for i, k in enumerate(keys)]
    # Each key is ranked once, so its table is the small side, and the wide rows needn't be sorted to meet it.
    joined = rows.join(ranked.hint("shuffle_hash"), cond, "left")
    return joined.select(*[F.col("_reg_sid").alias(c) if c == SID else rows[c] for c in rows.columns])


def source_ids(core: DataFrame, sources: Sequence[DataFrame], spec: TableSpec) -> DataFrame:
    """One row per (source position, source_project, key) of the later sources with its new ID.

    Numbering continues after the greatest core number; each source's keys come after the
    previous source's, in ascending code-point order, so a key shared by two sources gets two IDs.
    """
    start = last_number(core, SID, PATIENT_ID_PREFIX)
    rows = _numbered_sources(sources, spec).select(SOURCE_RANK, "source_project", KEY, SID).distinct()
    return assign_ids(rows, start, [SOURCE_RANK, KEY])


def merge_registry(core: DataFrame, sources: Sequence[DataFrame], spec: TableSpec,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Consolidate the core output (with IDs) and later sources (in order) into the registry.

    Core rows keep their IDs; later sources are numbered as :func:`source_ids` describes. Then
    every string is trimmed of Unicode white space and identical rows are kept once. With ``columns``, the result
    is the distinct values of these columns, and the others are neither worked out nor moved.
    """
    core_rows = conform(core, spec)
    start = last_number(core_rows, SID, PATIENT_ID_PREFIX)
    rows = _numbered_sources(sources, spec)
    later = assign_ids(rows, start, [SOURCE_RANK, KEY]).drop(SOURCE_RANK)
    merged = core_rows.unionByName(later)
    return strip_all(merged.select(*columns) if columns else merged).distinct()


def _with_issued_ids(core: DataFrame, previous: DataFrame) -> DataFrame:
    """Give each core row the ID that ``previous`` issued for it; only new rows get new numbers.

    A patient's rows are told apart by their image flag. Rows with the same flag take that flag's
    IDs in order. A row whose flag has changed takes an ID of its patient that no other row took.
    What is left is numbered after the greatest number in ``previous``.
    """
    flagged, patient = ["source_project", RECORD, "pathimg"], ["source_project", RECORD]
    rows = stored(core.withColumn("_fresh", id_number(SID, PATIENT_ID_PREFIX)), "core-rows")
    issued = previous.select(*flagged, id_number(SID, PATIENT_ID_PREFIX).alias("_issued")).filter("_issued is not null")
    issued = issued.join(rows.select("source_project").distinct(), "source_project", "left_semi").distinct()

    def matched(fresh: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
        a = number_within(fresh.select(*flagged, "_fresh"), keys, ["_fresh"], "_n")
        b = number_within(old, keys, ["_issued"], "_n").select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_n").alias("_m"), "_issued")
        return a.join(b, [F.col("_n") == F.col("_m"), *[F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]], "left").select(
            *flagged, "_fresh", "_issued")

    first = stored(matched(rows, issued, flagged), "core-matches")
    unused = issued.join(first.select("_issued"), "_issued", "left_anti").select(issued.columns)
    second = stored(matched(first.filter("_issued is null"), unused, patient), "core-matches")
    new = rank_keys(second.filter("_issued is null"), ["_fresh"], "_rank").select(
        "_fresh", (F.col("_rank") + last_number(previous, SID, PATIENT_ID_PREFIX)).alias("_issued"))
    ids = first.unionByName(second).select("_fresh", "_issued").filter("_issued is not null").unionByName(new)
    joined = rows.join(ids, "_fresh")
    return joined.select(*[format_id("_issued", PATIENT_ID_PREFIX, PATIENT_ID_WIDTH).alias(c) if c == SID else F.col(c)
                           for c in core.columns])


def refresh_registry(previous: DataFrame, core: DataFrame, sources: Sequence[DataFrame],
                     spec: TableSpec) -> DataFrame:
    """Refresh a stored registry with a new run's outputs without changing any issued ID.

    Core rows keep the IDs that ``previous`` has for their record (see :func:`_with_issued_ids`). A later
    source row whose trimmed (source_project, key)
    pair is in ``previous`` takes that pair's ID (the lowest, if trimming merged keys); new pairs
    are numbered after the greatest number so far, by source order and then key. The
    result is trimmed and deduplicated like a merge, and refreshing it again changes nothing.
    """
    known = (previous.select(strip("source_project").alias("_p_project"), strip(KEY).alias("_p_key"),
                             id_number(SID, PATIENT_ID_PREFIX).alias("_p_n"))
             .filter(F.col("_p_n").isNotNull())
             .groupBy("_p_project", "_p_key").agg(F.min("_p_n").alias("_p_n")))
    rows = strip_all(_numbered_sources(sources, spec))
    matched = rows.join(known, (rows["source_project"].eqNullSafe(known["_p_project"]))
                        & (rows[KEY].eqNullSafe(known["_p_key"])), "left")
    matched = matched.select(*[format_id("_p_n", PATIENT_ID_PREFIX, PATIENT_ID_WIDTH).alias(c) if c == SID
                               else rows[c] for c in rows.columns])
    core_rows = stored(_with_issued_ids(strip_all(conform(core, spec)), previous), "core-rows")
    start = max(last_number(df, SID, PATIENT_ID_PREFIX) for df in (previous, core_rows))
    old = matched.filter(F.col(SID).isNotNull())
    new = assign_ids(matched.filter(F.col(SID).isNull()), start, [SOURCE_RANK, "source_project", KEY])
    later = old.unionByName(new).drop(SOURCE_RANK)
    return core_rows.unionByName(later).distinct()


LEDGER = [SID, RECORD, KEY, "source_project", "pathimg"]


def refresh_store(spark: SparkSession, root: str, core: DataFrame, sources: Sequence[DataFrame], spec: TableSpec) -> DataFrame:
    """Bring the registry stored under ``root`` up to date with a run's outputs; the first run builds it.

    Next to the registry, a ledger keeps every ID ever issued with the keys that it was last used for. New keys are numbered
    after all of them, and a patient whose rows vanish and return has the same ID as before. The ledger is published
    first: after a stop in between, the next run finds the IDs that were meant for its new keys. A run with the
    same inputs publishes the same rows.
    """
    registry, ledger = (PublishedTable(spark, f"{root.rstrip('/')}/{name}") for name in ("registry", "issued_ids"))
    issued = ledger.read() if ledger.versions() else None
    rows = merge_registry(core, sources, spec) if issued is None else refresh_registry(issued, core, sources, spec)
    written = registry.write(rows)
    used = registry.read({"folders": [written], "schema": rows.schema.json()}).select(LEDGER).distinct()
    if issued is not None:
        used = used.unionByName(issued.join(used.select(SID).distinct(), SID, "left_anti"))
    ledger.replace(used)
    return registry.read(registry.publish([written], rows.schema))


def registry_report(registry: DataFrame, spec: TableSpec) -> DataFrame:
    """The seven registry checks as one findings table (check, subject, n_violations, passed)."""
    return quality_report(registry, spec, ID_PAIRS, AGE_ORDER)


@dataclass
class SourceJob:
    """One source job of a run: its store name and how to build its output for a run date."""

    name: str
    build: Callable[[dt.date], DataFrame]


def dated_table(spark: SparkSession, path: str, run_date: dt.date, source: str | None = None) -> PublishedTable:
    """A run's output for one date (and source); a rerun replaces it once the new rows are complete."""
    return PublishedTable(spark, f"{path}/run_date={run_date:%Y-%m-%d}" + (f"/source={source}" if source else ""))
