"""Relations between parent and child tables: counts, flags, semi and anti joins, fan-out.

Child tables are reduced to one row per key with map-side combined aggregations before they
meet their parent, so a key that owns a large share of the child rows costs one partial count
per task rather than a skewed join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regweave.functions.text import strip
from regweave.operators.identity import number_within
from regweave.session import stored

# Rows of one key and table that are paired in one task.
BLOCK_ROWS = 1_000


def count_by(df: DataFrame, key: str, count_col: str = "n") -> DataFrame:
    """Rows per non-null key."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def attach_child_count(parent: DataFrame, children: DataFrame, parent_key: str, child_key: str | None = None,
                       flag_col: str = "pathimg", count_col: str = "n_pathimg",
                       yes: str = "Yes", no: str = "No") -> DataFrame:
    """Add a Yes/No flag and a child count to every parent row, with 0 and No for none.

    Children are counted per key first; parents keep their rows (repeats included).
    """
    child_key = child_key or parent_key
    counts = count_by(children, child_key, "_cc_n").withColumnRenamed(child_key, "_cc_key")
    joined = parent.join(counts, parent[f"`{parent_key}`"] == counts["_cc_key"], "left")
    n = F.coalesce(F.col("_cc_n"), F.lit(0)).cast("long")
    return joined.select(*[F.col(f"`{c}`") for c in parent.columns if c not in (flag_col, count_col)],
                         F.when(n > 0, F.lit(yes)).otherwise(F.lit(no)).alias(flag_col),
                         n.alias(count_col))


def attach_availability(parent: DataFrame, specimens: DataFrame, images: DataFrame, key: str,
                        flag: str, flag_col: str = "pathimg", count_col: str = "n_pathimg",
                        image_key: str | None = None) -> DataFrame:
    """Attach each key's distinct non-null specimen flags and its image count, without zero fill.

    A parent row gets one row per distinct (key, flag) pair, or one row with null flag and null
    count when it has none, even if images exist. The count is null when there are no images.
    """
    image_key = image_key or key
    flags = (specimens.filter(F.col(key).isNotNull() & F.col(flag).isNotNull())
             .select(F.col(key).alias("_av_key"), F.col(flag).alias(flag_col)).distinct())
    counts = count_by(images, image_key, count_col).withColumnRenamed(image_key, "_av_ckey")
    flagged = flags.join(counts, flags["_av_key"] == counts["_av_ckey"], "left").drop("_av_ckey")
    joined = parent.join(flagged, parent[f"`{key}`"] == flagged["_av_key"], "left")
    return joined.select(*[F.col(f"`{c}`") for c in parent.columns if c not in (flag_col, count_col)],
                         F.col(flag_col), F.col(count_col).cast("long").alias(count_col))


def keep_if_in_any(df: DataFrame, key: str, others: Iterable[tuple[DataFrame, str]], trim: bool = True) -> DataFrame:
    """Keep rows whose key (trimmed) occurs in at least one of the other tables' keys (trimmed).

    A left semi join against the union of distinct keys: each kept row appears once however many
    rows match. Null keys never match.
    """
    norm = (lambda c: strip(F.col(c))) if trim else (lambda c: F.col(c))
    keys = None
    for other, other_key in others:
        k = other.select(norm(other_key).alias("_kia_key")).filter(F.col("_kia_key").isNotNull())
        keys = k if keys is None else keys.unionByName(k)
    keys = keys.distinct()
    return df.join(keys, norm(key) == keys["_kia_key"], "left_semi")


def values_not_in(df: DataFrame, key: str, other: DataFrame, other_key: str, count_col: str = "n") -> DataFrame:
    """Distinct values of ``key`` (null included, as one value) that match no ``other_key``, with row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    existing = other.select(F.col(other_key).alias("_vni_key")).filter(F.col("_vni_key").isNotNull()).distinct()
    return counts.join(existing, counts[f"`{key}`"] == existing["_vni_key"], "left_anti")


def _pair_blocks(left: DataFrame, right: DataFrame, key: str, heavy: DataFrame, side: int) -> DataFrame:
    """All pairings of the rows of ``heavy`` keys, in tasks of at most ``side`` times ``side`` pairs.

    Each table's rows are numbered within their key and cut into blocks of ``side`` rows. Each block is
    copied once for every block of the other table, and two blocks meet under a number of their own.
    """
    def blocks(df: DataFrame, own: str, other: str, n_other: str) -> DataFrame:
        numbered = number_within(df.join(heavy.select(key), key, "left_semi").select(df.columns), [key], [], "_pb_n")
        copies = F.sequence(F.lit(0).cast("long"), F.floor((F.col(n_other) - 1) / side))
        return (numbered.join(heavy.select(key, n_other), key)
                .select(*df.columns, F.floor((F.col("_pb_n") - 1) / side).alias(own), F.explode(copies).alias(other)))

    return blocks(left, "_pb_left", "_pb_right", "_pb_n_right").join(
        blocks(right, "_pb_right", "_pb_left", "_pb_n_left"), [key, "_pb_left", "_pb_right"])


def expand_children(parent: DataFrame, key: str, first: DataFrame, second: DataFrame,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every parent row times every pairing of its rows in two child tables.

    A parent with f first-table rows and s second-table rows yields max(1, f) * max(1, s) rows;
    a missing side is null. Child rows of unknown parents are dropped, and null keys never match.

    Keys with more than ``block_rows`` squared pairings are paired block by block, so that one parent's
    pairings are spread over many tasks of even size.
    """
    parent_cols = [c for c in parent.columns]
    first_cols = [c for c in first.columns if c != key]
    second_cols = [c for c in second.columns if c != key]
    known = parent.filter(F.col(key).isNotNull())
    with_first = first.filter(F.col(key).isNotNull()).join(known, key, "inner") \
        .select(*parent_cols, *first_cols)
    without_first = parent.join(first.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_anti")
    without_first = without_first.select(*parent_cols, *[F.lit(None).cast(first.schema[c].dataType).alias(c)
                                                          for c in first_cols])
    level1 = with_first.unionByName(without_first)
    out = [*parent_cols, *first_cols, *second_cols]
    heavy = stored(count_by(level1, key, "_pb_n_left").join(count_by(second, key, "_pb_n_right"), key)
                   .filter(F.col("_pb_n_left").cast("double") * F.col("_pb_n_right") > block_rows ** 2), "heavy-keys")
    if heavy.isEmpty():
        return level1.join(second, key, "left").select(*out)
    light = level1.join(heavy, key, "left_anti").join(second.join(heavy, key, "left_anti"), key, "left")
    return light.select(*out).unionByName(_pair_blocks(level1, second, key, heavy, block_rows).select(*out))


def resolve_owner(leaf: DataFrame, leaf_key: str, hops: list[tuple[DataFrame, str, str]], owner_col: str) -> DataFrame:
    """Walk a chain of lookups (``[(table, key, next_key), ...]``) from each leaf row to its owner.

    Each hop table is reduced to its distinct (key, next) pairs so repeated rows never multiply
    leaves. A missing link gives a null owner.
    """
    current = "_ro_key0"
    out = leaf.withColumn(current, F.col(leaf_key))
    for i, (table, key, nxt) in enumerate(hops, start=1):
        step = table.select(F.col(key).alias(f"_ro_from{i}"), F.col(nxt).alias(f"_ro_key{i}")) \
            .filter(F.col(f"_ro_from{i}").isNotNull()).distinct()
        out = out.join(step, out[current] == step[f"_ro_from{i}"], "left").drop(f"_ro_from{i}", current)
        current = f"_ro_key{i}"
    return out.withColumnRenamed(current, owner_col)


def join_composite(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on several shared key columns; shared non-key columns are an error, not a silent suffix.

    Two exports that both carry, say, ``event_type`` would otherwise leave two same-named
    columns whose later selection is ambiguous; naming the overlap lets the caller rename or drop.
    """
    overlap = sorted((set(left.columns) & set(right.columns)) - set(keys))
    if overlap:
        raise ValueError(f"columns {overlap} occur on both sides of the join on {keys}")
    return left.join(right, keys, how)
