"""Repeated-key flags and event collapsing, computed from per-key counts rather than windows.

A window partitioned by patient puts every row of a heavy patient in one task. Counting per key
with a map-side combined aggregation and joining the counts back keeps the work spread out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value, null counted as one value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_kc_n")).withColumnRenamed(key, "_kc_key")


def flag_repeated(df: DataFrame, key: str, flag_col: str = "repeated") -> DataFrame:
    """Mark every row whose key occurs in more than one row (copies count); null keys share one count."""
    counts = key_counts(df, key)
    joined = df.join(counts, df[f"`{key}`"].eqNullSafe(counts["_kc_key"]), "left")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_kc_n") > 1).alias(flag_col))


def collapse_events(df: DataFrame, key: str, col: str, label: str) -> DataFrame:
    """Give keys with several rows (copies counted) the generic ``label``, then drop identical rows.

    Identical rows are removed first (a partial aggregation), the per-key row counts come from
    the raw rows, and a final distinct removes rows made identical by the relabel. Rows that
    still differ elsewhere all survive.
    """
    counts = key_counts(df, key)
    distinct = df.distinct()
    joined = distinct.join(counts, distinct[f"`{key}`"].eqNullSafe(counts["_kc_key"]), "left")
    relabelled = joined.select(*[F.when(F.col("_kc_n") > 1, F.lit(label)).otherwise(F.col(f"`{c}`")).alias(c)
                                 if c == col else F.col(f"`{c}`") for c in df.columns])
    return relabelled.distinct()
