"""Dense, ordered identifiers without a single-task global sort.

A global ``row_number()`` over an unpartitioned window runs in one task, and
``monotonically_increasing_id`` leaves gaps. The operators here number rows in three steps:

1. Collapse identical rows (or keys) into ``(key..., weight)`` with a map-side combined
   aggregation, so a key held by a third of all rows becomes one row with a large weight.
2. Let Spark range-partition the distinct keys and write them once to the shared folder. The
   partitions before give each partition its offset.
3. Expand each key back into its rows with ``sequence``; a heavy key is first cut into chunks
   that are spread over tasks, so no task expands more than ``chunk_rows`` rows of one key at a time.

Numbers over a whole table are the places of the sorted rows as they are written. Numbers within groups
come from a running sum of the weights, as keys are expanded only after they have met their group.

The result depends only on the data and the order, never on partitioning or row order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regweave.functions.text import format_id, id_number
from regweave.operators import ordering
from regweave.session import stored

# Largest number of rows one task expands from a single key.
CHUNK_ROWS = 1 << 20

_WEIGHT = "_rw_weight"
_START = "_rw_start"
_PART = "_rw_part"


@dataclass
class Ranges:
    """Distinct keys with their weight and the number of rows ordered before them."""

    frame: DataFrame  # key columns, _rw_weight, _rw_start
    keys: list[str]
    max_weight: int


def rank_ranges(weighted: DataFrame, keys: list[str], weight: str | None = None,
                partitions: int | None = None) -> Ranges:
    """Order distinct keys and give each the total weight of all keys before it.

    ``weighted`` holds one row per distinct key (the ``keys`` columns) and an optional weight
    column (1 per key when omitted). ``partitions`` is the number of key ranges; by default it is the
    session's number of shuffle partitions.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    order = [F.col(k).asc_nulls_first() for k in keys]
    base = weighted.select(*keys, w.alias(_WEIGHT))
    ranged = base.repartitionByRange(partitions, *order) if partitions else base.repartitionByRange(*order)
    placed = stored(ranged.withColumn(_PART, F.spark_partition_id()), "key-ranges")

    # One row for each range, so the window over them and the join with them stay small.
    parts = placed.groupBy(_PART).agg(F.sum(_WEIGHT).alias("_rw_total"), F.max(_WEIGHT).alias("_rw_most"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(_PART, F.coalesce(F.sum("_rw_total").over(before), F.lit(0)).alias("_rw_before"))
    max_weight = parts.agg(F.max("_rw_most")).first()[0] if weight else 1

    within = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    frame = placed.withColumn("_rw_sum", F.sum(_WEIGHT).over(within)).join(F.broadcast(offsets), _PART).select(
        *keys, _WEIGHT, (F.col("_rw_before") + F.col("_rw_sum") - F.col(_WEIGHT)).alias(_START))
    return Ranges(frame, list(keys), int(max_weight or 0))


def _expand(ranges: Ranges, id_col: str, chunk_rows: int) -> DataFrame:
    """One row per unit of weight, numbered start+1 .. start+weight."""
    frame = ranges.frame
    if ranges.max_weight > chunk_rows:
        frame = (frame
                 .withColumn("_rw_chunk", F.explode(F.sequence(
                     F.lit(0).cast("long"), F.floor((F.col(_WEIGHT) - 1) / chunk_rows).cast("long"))))
                 .repartition(frame.sparkSession.sparkContext.defaultParallelism))
        lo = F.col(_START) + F.col("_rw_chunk") * chunk_rows + 1
        hi = F.least(F.col(_START) + F.col(_WEIGHT), F.col(_START) + (F.col("_rw_chunk") + 1) * chunk_rows)
    else:
        lo = F.col(_START) + 1
        hi = F.col(_START) + F.col(_WEIGHT)
    return frame.select(*ranges.keys, F.explode(F.sequence(lo, hi)).alias(id_col))


def number_rows(df: DataFrame, order_by: list[str], id_col: str = "row_number", *,
                chunk_rows: int = CHUNK_ROWS, partitions: int | None = None) -> DataFrame:
    """Number every row 1..N by ``order_by``, then by the remaining columns, nulls first.

    Rows still tied after all columns are identical, so copies receive consecutive numbers and
    the result is the same however the input is partitioned. Returns the input columns (in
    their original order) and ``id_col`` as a long.
    """
    keys = list(order_by) + [c for c in df.columns if c not in order_by]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(_WEIGHT))
    last_chunk = F.floor((F.col(_WEIGHT) - 1) / chunk_rows).cast("long")
    chunks = counts.withColumn("_rw_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    copies = F.least(F.col(_WEIGHT) - F.col("_rw_chunk") * chunk_rows, F.lit(chunk_rows).cast("long"))
    order = [*[F.col(k).asc_nulls_first() for k in keys], F.col("_rw_chunk")]
    numbered = ordering.number_rows(chunks, order, "_rw_number", copies, partitions)
    return numbered.select(*df.columns, (F.col("_rw_number") + 1).alias(id_col))


def number_within(df: DataFrame, group_by: list[str], order_by: list[str],
                  id_col: str = "n_in_group", **ranging) -> DataFrame:
    """Number rows 1..n inside each group by ``order_by`` then the remaining columns.

    Uses one global numbering and subtracts each group's first number, so a group holding most
    rows is still spread over many tasks instead of one window partition.
    """
    keys = list(group_by) + [c for c in order_by if c not in group_by]
    keys += [c for c in df.columns if c not in keys]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(_WEIGHT))
    ranges = rank_ranges(counts, keys, _WEIGHT, **ranging)
    first = ranges.frame.groupBy(*group_by).agg(F.min(_START).alias("_rw_group_start"))
    first = first.select(*[F.col(g).alias(f"_rw_g{i}") for i, g in enumerate(group_by)], "_rw_group_start")
    cond = [F.col(g).eqNullSafe(F.col(f"_rw_g{i}")) for i, g in enumerate(group_by)]
    shifted = ranges.frame.join(first, cond, "inner").select(
        *keys, _WEIGHT, (F.col(_START) - F.col("_rw_group_start")).alias(_START))
    local = Ranges(shifted, keys, ranges.max_weight)
    return _expand(local, id_col, CHUNK_ROWS).select(*df.columns, id_col)


def rank_keys(df: DataFrame, keys: list[str], rank_col: str = "key_rank", partitions: int | None = None) -> DataFrame:
    """Dense rank 1..K of the distinct ``keys`` values, nulls first."""
    order = [F.col(k).asc_nulls_first() for k in keys]
    ranked = ordering.number_rows(df.select(*keys).distinct(), order, "_rw_number", partitions=partitions)
    return ranked.select(*keys, (F.col("_rw_number") + 1).alias(rank_col))


def ids_by_row(df: DataFrame, order_by: list[str], id_col: str, prefix: str, width: int = 6,
               **ranging) -> DataFrame:
    """Give every row ``prefix`` + its zero-padded position in ``order_by`` order, keys ignored."""
    numbered = number_rows(df, order_by, "_rw_n", **ranging)
    return numbered.select(*df.columns, format_id("_rw_n", prefix, width).alias(id_col))


def last_id(df: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """One row: the greatest number among IDs of the form prefix+digits, and how many rows count.

    Numbers are compared as integers, so ``P1000000`` is greater than ``P999999``.
    """
    num = id_number(id_col, prefix)
    return df.agg(F.max(num).alias("last_number"), F.count(num).alias("n_ids"))


def last_number(df: DataFrame, id_col: str, prefix: str) -> int:
    """The greatest issued number as a Python int (0 when no ID counts)."""
    value = last_id(df, id_col, prefix).first()["last_number"]
    return int(value or 0)


def continue_ids(df: DataFrame, id_col: str, keys: list[str], prefix: str, width: int = 6,
                 start_after: int | None = None, **ranging) -> DataFrame:
    """Keep existing IDs; give each distinct key of the rows without one the next numbers.

    Keys are numbered in ascending order (nulls first) after ``start_after``, or after the
    greatest existing number. All rows of a new key share its ID; a key's existing ID elsewhere is
    never looked up, so callers that want reuse must match keys first.
    """
    if start_after is None:
        start_after = last_number(df, id_col, prefix)
    new_rows = df.filter(F.col(id_col).isNull())
    ranked = rank_keys(new_rows, keys, "_rw_rank", **ranging)
    ranked = ranked.select(*[F.col(k).alias(f"_rw_k{i}") for i, k in enumerate(keys)],
                           format_id(F.col("_rw_rank") + F.lit(start_after), prefix, width).alias("_rw_id"))
    cond = [df[k].eqNullSafe(ranked[f"_rw_k{i}"]) & df[id_col].isNull() for i, k in enumerate(keys)]
    joined = df.join(ranked, cond, "left")
    return joined.select(*[F.coalesce(df[id_col], F.col("_rw_id")).alias(id_col) if c == id_col else df[c]
                           for c in df.columns])


def record_suffix(df: DataFrame, id_col: str, group_by: list[str], order_by: list[str],
                  suffix: str = "_Dx", out_col: str = "record_id", **ranging) -> DataFrame:
    """First row of each group keeps ``id_col``; the n-th (n >= 2) gets ``suffix`` + n appended."""
    numbered = number_within(df, group_by, order_by, "_rw_n", **ranging)
    rid = F.when(F.col("_rw_n") == 1, F.col(id_col)).otherwise(
        F.concat(F.col(id_col), F.lit(suffix), F.col("_rw_n").cast("string")))
    return numbered.select(*df.columns, rid.alias(out_col))
