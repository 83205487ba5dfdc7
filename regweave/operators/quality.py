"""Data-quality checks and profiles that return their findings as DataFrames.

Each check reads its table once: value checks unpivot only the checked columns and aggregate
partially before any shuffle, null checks are one aggregation with one counter per column, and
key checks reduce to distinct pairs before counting. Findings can be stored, joined and compared.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regweave.functions.dates import parse_timestamp
from regweave.functions.numbers import parse_decimal
from regweave.functions.text import null_tokens
from regweave.operators.dictionary import TableSpec


def _unpivot(df: DataFrame, columns: list[str], name_col: str = "column_name",
             value_col: str = "value", keep: Iterable[str] = ()) -> DataFrame:
    keep = list(keep)
    return df.select(*keep, *[F.col(f"`{c}`").cast("string").alias(c) for c in columns]).unpivot(
        keep, columns, name_col, value_col)


def check_codebook(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Each distinct non-null coded value the codebook does not allow: column_name, value, n.

    Exact text comparison (case and white space count). Columns the table lacks are skipped;
    nulls are never findings. The allowed pairs are a small metadata table and are broadcast.
    """
    codebook = {name: allowed for name, allowed in spec.codebook.items() if name in df.columns}
    schema = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("value", T.StringType()),
                           T.StructField("n", T.LongType())])
    if not codebook:
        return df.sparkSession.createDataFrame([], schema)
    counts = (_unpivot(df, list(codebook)).filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    allowed_rows = [(c, v) for c, values in codebook.items() for v in values]
    allowed = df.sparkSession.createDataFrame(allowed_rows, "column_name string, value string")
    return counts.join(F.broadcast(allowed), ["column_name", "value"], "left_anti").select("column_name", "value", "n")


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Nulls per column the dictionary declares not nullable: column_name, n_null, passed.

    Meant for one source's output; absent columns are skipped. One aggregation over the table.
    """
    names = [n for n in spec.not_nullable if n in df.columns]
    if not names:
        schema = "column_name string, n_null bigint, passed boolean"
        return df.sparkSession.createDataFrame([], schema)
    counts = df.agg(*[F.count_if(F.col(f"`{n}`").isNull()).alias(n) for n in names])
    long = counts.unpivot([], names, "column_name", "n_null")
    return long.select("column_name", F.col("n_null").cast("long"), (F.col("n_null") == 0).alias("passed"))


def check_dictionary(spark: SparkSession, columns: Iterable[str], spec: TableSpec) -> DataFrame:
    """Columns of a table that the dictionary table does not declare (exact, case-sensitive)."""
    declared = set(spec.names)
    rows = [(c,) for c in columns if c not in declared]
    return spark.createDataFrame(rows, "column_name string")


def check_one_to_many(df: DataFrame, one: str, many: str, count_col: str = "n_ids") -> DataFrame:
    """Values of ``many`` linked to more than one distinct ``one`` value; null counts as a value."""
    pairs = df.select(one, many).distinct()
    return (pairs.groupBy(many).agg(F.count(F.lit(1)).alias(count_col))
            .filter(F.col(count_col) > 1))


def check_one_to_one(df: DataFrame, a: str, b: str) -> DataFrame:
    """Values of either column linked to more than one distinct value of the other: side, value, n_linked."""
    pairs = df.select(a, b).distinct()
    left = (pairs.groupBy(a).agg(F.count(F.lit(1)).alias("n_linked")).filter(F.col("n_linked") > 1)
            .select(F.lit(a).alias("side"), F.col(a).cast("string").alias("value"), "n_linked"))
    right = (pairs.groupBy(b).agg(F.count(F.lit(1)).alias("n_linked")).filter(F.col("n_linked") > 1)
             .select(F.lit(b).alias("side"), F.col(b).cast("string").alias("value"), "n_linked"))
    return left.unionByName(right)


def later_below_earlier(later: str, earlier: str) -> Column:
    """True where both ages are present and the later one is strictly below the earlier one."""
    return F.coalesce(F.col(later) < F.col(earlier), F.lit(False))


def check_temporal(df: DataFrame, later: str, earlier: str, keep: Iterable[str]) -> DataFrame:
    """Rows whose ``later`` age is strictly below their ``earlier`` age; nulls and ties pass."""
    return df.filter(later_below_earlier(later, earlier)).select(*keep, later, earlier)


def quality_report(registry: DataFrame, spec: TableSpec,
                   pairs: Iterable[tuple[str, str]], temporal: Iterable[tuple[str, str]]) -> DataFrame:
    """One row per check: check, subject, n_violations, passed.

    Runs the dictionary check (from the schema), the codebook check, one-to-many checks for each
    (one, many) pair and temporal checks for each (later, earlier) pair. All temporal checks
    share one aggregation. A finding never stops the run.
    """
    spark = registry.sparkSession
    pieces = []
    n_dict = check_dictionary(spark, registry.columns, spec).agg(F.count(F.lit(1)).alias("n"))
    pieces.append(n_dict.select(F.lit("dictionary").alias("check"), F.lit(spec.table).alias("subject"),
                                F.col("n").alias("n_violations")))
    n_code = check_codebook(registry, spec).agg(F.count(F.lit(1)).alias("n"))
    pieces.append(n_code.select(F.lit("codebook").alias("check"), F.lit(spec.table).alias("subject"),
                                F.col("n").alias("n_violations")))
    for one, many in pairs:
        n = check_one_to_many(registry, one, many).agg(F.count(F.lit(1)).alias("n"))
        pieces.append(n.select(F.lit("one_to_many").alias("check"), F.lit(f"{one}/{many}").alias("subject"),
                               F.col("n").alias("n_violations")))
    temporal = list(temporal)
    if temporal:
        counts = registry.agg(*[F.count_if(later_below_earlier(l, e)).alias(f"{l}<{e}") for l, e in temporal])
        long = counts.unpivot([], [f"{l}<{e}" for l, e in temporal], "subject", "n_violations")
        pieces.append(long.select(F.lit("temporal").alias("check"), "subject", "n_violations"))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out.select("check", "subject", F.col("n_violations").cast("long"),
                      (F.col("n_violations") == 0).alias("passed"))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every distinct non-null value per column with its row count and frequency rank.

    Rank 1 is the most frequent value of the column; ties go by value in code-point order. Ranks
    come from the distributed numbering within each column, so a column with very many distinct
    values is not ranked in a single task.
    """
    from regweave.operators.identity import number_within
    counts = (_unpivot(df, columns).filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    ranked = number_within(counts.withColumn("_vc_desc", -F.col("n")), ["column_name"], ["_vc_desc", "value"], "rank")
    return ranked.select("column_name", "value", "n", F.col("rank").cast("int").alias("rank"))


def table_summary(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct and null first-column values, and whether the first column is a clean key."""
    first = F.col(f"`{df.columns[0]}`")
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(first).alias("n_distinct_first"),
                 F.max(first.isNull()).alias("any_null_first"))
    return agg.select(F.lit(name).alias("table_name"), "n_rows", "n_distinct_first",
                      F.coalesce("any_null_first", F.lit(False)).alias("any_null_first"),
                      ((F.col("n_distinct_first") == F.col("n_rows"))
                       & ~F.coalesce("any_null_first", F.lit(False))).alias("first_is_key"))


def cast_failures(table: str, df: DataFrame, column: str, kind: str) -> DataFrame:
    """Values present after the missing-token rule that fail to convert to ``kind``."""
    raw = null_tokens(F.col(f"`{column}`"))
    converted = parse_decimal(raw) if kind == "double" else parse_timestamp(raw)
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count(raw).alias("n_present"),
                 F.count_if(raw.isNotNull() & converted.isNull()).alias("n_failed"))
    return agg.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                      "n_rows", "n_present", "n_failed")


def approx_profile(df: DataFrame, group: str, lg_k: int = 14) -> DataFrame:
    """Per group and column: exact null count and an approximate distinct count of non-null values.

    Distinct counts come from HyperLogLog sketches (``hll_sketch_agg``, 2^lg_k buckets; about
    0.8% standard error at the default, exact for small counts). One aggregation computes every
    counter, so the table is read once and only per-task sketches are shuffled; the small
    result is then unpivoted. Numbers are sketched through their text form.
    """
    columns = [c for c in df.columns if c != group]
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(f"`{c}`")
        # The sketch skips empty strings, so every value gets a character in front.
        sketched = F.concat(F.lit("="), col.cast("string"))
        aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(sketched, lg_k)).alias(f"d{i}"))
    wide = df.groupBy(group).agg(*aggs)
    pairs = ", ".join(f"'{c}', n{i}, d{i}" for i, c in enumerate(columns))
    long = wide.selectExpr(f"`{group}`", f"stack({len(columns)}, {pairs}) as (column_name, n_null, approx_distinct)")
    return long.select(F.col(f"`{group}`"), "column_name", F.col("n_null").cast("long"),
                       F.col("approx_distinct").cast("double"))


def row_changes(previous: DataFrame, current: DataFrame, group: str) -> DataFrame:
    """Per group: rows only in ``current`` (added), only in ``previous`` (removed) and in both.

    Rows compare as whole rows and as multisets (a copy counts again). Each side is reduced to
    (row, count) with a map-side combined aggregation, and the two count tables meet in one
    full outer join on the row, so no side is collected or compared pairwise.
    """
    cols = list(current.columns)
    prev = previous.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_rc_prev"))
    cur = current.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rc_cur"))
    cond = [prev[c].eqNullSafe(cur[c]) for c in cols]
    joined = prev.join(cur, cond, "full_outer")
    g = F.coalesce(cur[group], prev[group])
    n_prev = F.coalesce(F.col("_rc_prev"), F.lit(0))
    n_cur = F.coalesce(F.col("_rc_cur"), F.lit(0))
    return (joined.select(g.alias(group), n_prev.alias("p"), n_cur.alias("c"))
            .groupBy(group)
            .agg(F.sum(F.greatest(F.col("c") - F.col("p"), F.lit(0))).cast("long").alias("n_added"),
                 F.sum(F.greatest(F.col("p") - F.col("c"), F.lit(0))).cast("long").alias("n_removed"),
                 F.sum(F.least(F.col("p"), F.col("c"))).cast("long").alias("n_unchanged")))
