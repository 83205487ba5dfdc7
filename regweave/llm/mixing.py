"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. A document's expected number of copies is its
source's target over its source's size. The documents of a source are laid end to end by their
expected copies, shifted by one random offset, and a document is emitted once for each whole
number it covers. Documents lie in order of size, so that a source's taken words miss its target
by no more than its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regweave.operators.ordering import number_rows

WORD = r"[^\x20\x09-\x0D]+"
_STEPS = 1 << 20  # offsets are multiples of 1 / _STEPS, which adds exactly to large prefix sums


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Split ``share`` times all words over the sources by weight, none above ``most`` times its size.

    ``sizes`` has one row for each source: ``source`` and ``source_size``. Sources in code-point
    order, null last, take the weights in turn. What a full source can't hold goes to the others by
    weight. Sources fill up in order of size over weight, so a source is full exactly when the
    total would still cover it and all others at its level. Returns ``source``, ``source_size``
    and ``target``. A total beyond what all sources hold leaves every source full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    up_to = Window.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    # One short row for each source: these windows run in one task.
    leveled = (sizes.select("source", "source_size", turn.alias("turn"))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") + 1))
               .withColumn("room", F.col("source_size") * F.lit(float(most)))
               .withColumn("level", F.col("room") / F.col("weight"))
               .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
               .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(up_to))
               .withColumn("full", F.sum("room").over(up_to) + F.col("level") * F.col("open_weight") <= F.col("total")))
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return leveled.select("source", "source_size", F.when(F.col("full"), F.col("room")).otherwise(
        F.least(F.col("room"), F.col("weight") * left / open_weight)).alias("target"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
             seed: int = 17, keep: Sequence[str] = ()) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored unless named in
    ``keep``, which come back in a struct ``kept``. Returns one row for each input row: ``doc_id``,
    ``size`` (words), ``source_size``, ``target`` and ``copies``. The same rows and seed give the
    same copies. Null texts have size 0; null sources form one source; a source without words has
    target 0 and no copies. Repeated rows count, and are drawn, on their own.
    """
    kept = [F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept")] if keep else []
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text"), *kept)
    order = [F.col("source").asc_nulls_last(), F.col("size").asc(), F.xxhash64("doc_id", F.lit(seed)).asc(),
             F.col("doc_id").asc(), F.col("text").asc()]
    placed = number_rows(sized, order, "place")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first_place"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, most)
    rates = (sources.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
             .select(F.col("s.source").alias("of_source"), "s.source_size", "first_place", "target",
                     F.when(F.col("s.source_size") > 0, F.col("target") / F.col("s.source_size"))
                     .otherwise(0.0).alias("rate"),
                     (F.pmod(F.xxhash64(F.col("s.source"), F.lit(seed)), F.lit(_STEPS)) / _STEPS).alias("shift")))
    k = F.col("place") - F.col("first_place")
    crossed = F.floor(F.col("rate") * (k + 1) + F.col("shift")) - F.floor(F.col("rate") * k + F.col("shift"))
    return (placed.join(rates, F.col("source").eqNullSafe(F.col("of_source")))
            .select("doc_id", "size", "source_size", "target", crossed.alias("copies"), *(["kept"] if keep else [])))


def mix_sources(docs: DataFrame, **options: object) -> DataFrame:
    """Return the mixed documents, each repeated as often as it was drawn, with the input's columns."""
    plan = plan_mix(docs, keep=docs.columns, **options)
    return (plan.filter("copies > 0").select("kept", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("kept.*"))


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a 150 % mix takes, with source weights 5, 2, 1 in turn."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target",
                                 (F.col("size") * F.col("copies")).alias("taken"))
