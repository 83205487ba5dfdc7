"""Near-duplicate documents: an exact join on the Jaccard similarity of word n-gram sets.

The overlaps of all documents are the product of the sparse document-by-n-gram matrix with its
own transpose. Only blocks of it that can hold a similar pair are worked out:

* Equal sets are one row of the matrix.
* Two similar sets share one of their first n-grams, in any order that all documents agree on. The
  order here puts common n-grams last, so that passages which many documents quote make few pairs.
  It comes from a table of counts of fixed size, whose errors cost time, never a pair.
* Shared n-grams among the first ones are summed for each pair, and pairs that can't reach the
  needed overlap, given both sizes, are discarded. The others are compared in full.
* Each n-gram first pairs its documents with the most central of them, which finds most groups.
* Between groups, first only their centres are compared. Jaccard distance obeys the triangle inequality, so
  documents are compared with those of another group only where the distance of the centres allows a
  link. A large group of copies is thus paired neither with itself nor with all that quotes it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regweave.llm.batches import short_batches
from regweave.llm.idfilter import id_cell, id_filter, keep_marked
from regweave.llm.words import chunks, shingle_sets
from regweave.operators.clusters import connected_components
from regweave.session import stored

COUNT_CELLS = 1 << 22
_BLOCK = 1 << 14


def _common_ngrams(docs: DataFrame, words: int) -> np.ndarray:
    """One bit for each cell of n-gram hashes: whether far more documents than usual have one of its n-grams."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNT_CELLS, np.uint32)
        for batch in batches:
            for texts in chunks(batch.column(0)):
                np.add.at(seen, _cell(np.concatenate([*shingle_sets(texts, words)])), 1)
        blocks = [zlib.compress(block.tobytes(), 1) for block in seen.reshape(-1, _BLOCK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks)], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts = np.frombuffer(zlib.decompress(counts.as_buffer()), np.uint32)
                total[block] = total.get(block, 0) + counts.astype(np.int64)
        marks = [np.packbits(n > 8 + n.mean() + 5 * np.sqrt(n.mean())).tobytes() for n in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(marks, pa.binary())], ["block", "marks"])

    rows = (docs.select("text").mapInArrow(count, "block int, counts binary").repartition("block")
            .mapInArrow(add, "block int, marks binary").collect())  # COUNT_CELLS bits in all
    common = np.zeros((COUNT_CELLS // _BLOCK, _BLOCK // 8), np.uint8)
    for row in rows:
        common[row["block"]] = np.frombuffer(row["marks"], np.uint8)
    return common.reshape(-1)


def _cell(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams & np.uint64(COUNT_CELLS - 1)).astype(np.int64)


def _prefix(size: Column, percent: int) -> Column:
    """How many of a set's first n-grams must include one of every similar set's."""
    return size - F.ceil(size * percent / 100) + 1


def _profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each row's id, set size, digest of its set (null if empty) and first n-grams in common order."""
    marks = docs.sparkSession.sparkContext.broadcast(_common_ngrams(docs, words))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                sizes, digests, firsts = [], [], []
                for found in shingle_sets(texts, words):
                    n = len(found)
                    sizes.append(n)
                    digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if n else None)
                    cells = _cell(found)
                    common = (marks.value[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & np.uint8(1)
                    ranked = (common.astype(np.uint64) << np.uint64(56)) | (found >> np.uint64(8))
                    first = n - -(-n * percent // 100) + 1 if n else 0
                    firsts.append(np.sort(np.partition(ranked, first - 1)[:first] if n else ranked).view(np.int64))
                bounds = np.concatenate(([0], np.cumsum([len(f) for f in firsts]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(sizes, pa.int64()),
                     pa.array(digests, pa.binary()), pa.ListArray.from_arrays(bounds, np.concatenate(firsts))],
                    ["id", "size", "digest", "firsts"])

    return docs.select("doc_id", "text").mapInArrow(profile, f"id {docs.schema['doc_id'].dataType.simpleString()}, "
                                                    "size long, digest binary, firsts array<long>")


def _may_link(shared: Column, a: tuple[Column, Column], b: tuple[Column, Column], percent: int) -> Column:
    """Whether sets that share so many first n-grams can be similar: the rest of either may be shared too.

    ``a`` and ``b`` are the least and greatest size of the sets on each side.
    """
    rest = F.greatest(*[most - _prefix(most, percent) for _, most in (a, b)])
    return ((100 + percent) * (shared + rest) >= percent * (a[0] + b[0])) & _sizes_fit(a, b, percent)


def _sizes_fit(a: tuple[Column, Column], b: tuple[Column, Column], percent: int) -> Column:
    return (100 * a[1] >= percent * b[0]) & (100 * b[1] >= percent * a[0])


def _compared(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the whole sets of each pair ``(u, v)``: adds their Jaccard ``distance`` and whether they are ``similar``."""
    wanted = id_filter(pairs.select(F.explode(F.array("u", "v")).alias("id")))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = keep_marked(batch, wanted.value)
            for texts in chunks(batch.column(1)):
                sets = [s.tobytes() for s in shingle_sets(texts, words)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)),
                                                  pa.array(sets, pa.binary())], ["id", "ngrams"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = (docs.select(F.col("doc_id").alias("id"), "text").withColumn("cell", id_cell("id"))
            .mapInArrow(whole_sets, f"id {kind}, ngrams binary"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances, similar = [], []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                united = len(np.unique(np.concatenate((a, b))))
                shared = len(a) + len(b) - united
                distances.append(1 - shared / united)
                similar.append(100 * shared >= percent * united)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(distances, pa.float64()),
                                              pa.array(similar, pa.bool_())], ["u", "v", "distance", "similar"])

    return (pairs.join(sets.select(F.col("id").alias("u"), F.col("ngrams").alias("a")), "u")
            .join(sets.select(F.col("id").alias("v"), F.col("ngrams").alias("b")), "v")
            .select("u", "v", "a", "b").mapInArrow(compare, f"u {kind}, v {kind}, distance double, similar boolean"))


def _centres(links: DataFrame) -> DataFrame:
    """Give each linked document (``node``) a ``centre``, itself or the neighbour with most links, and its distance as ``radius``."""
    ends = links.select("u", "v", "distance").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"), "distance"))
    degrees = ends.groupBy("u").agg(F.count("*").alias("degree"))
    best = (ends.join(degrees.withColumnRenamed("u", "v"), "v")
            .groupBy("u").agg(F.max(F.struct("degree", "v", "distance")).alias("best")))
    own = F.struct("degree", F.col("u").alias("v"), F.lit(0.0).alias("distance"))
    return (best.join(degrees, "u").withColumn("best", F.greatest("best", own))
            .select(F.col("u").alias("node"), F.col("best.v").alias("centre"), F.col("best.distance").alias("radius")))


def _reach(a: Column, b: Column, percent: int) -> Column:
    """How far apart the centres of two similar documents can be that lie ``a`` and ``b`` from them."""
    return a + b + (1 - percent / 100 + 1e-9)


def _meetings(blocks: DataFrame, percent: int) -> DataFrame:
    """Pair the centres ``(u, v)`` of different components that have documents with the same first n-gram."""
    a, b = (blocks.select("ngram", F.col("centre").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("component", "least", "most", "radius")])
            for s in "uv")
    return (a.join(b, "ngram").filter((F.col("u") < F.col("v")) & (F.col("component_u") != F.col("component_v"))
                                      & _sizes_fit(*[(F.col(f"least_{s}"), F.col(f"most_{s}")) for s in "uv"], percent))
            .withColumn("reach", _reach(F.col("radius_u"), F.col("radius_v"), percent)))


def _possible_members(far: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(u, v)`` of documents around two centres of ``far`` (``u``, ``v``, ``distance``) that may be similar.

    Each pair's shared n-grams are counted inside the join, so no row is made for each of them.
    """
    wanted = far.select(F.explode(F.array("u", "v")).alias("centre")).distinct()
    members = stored(placed.join(wanted, "centre", "left_semi").groupBy("id", "centre", "size", "radius")
                     .agg(F.collect_list("ngram").alias("ngrams")), "members")
    counts = members.groupBy("centre").agg(F.count("*").alias("n"))
    # The smaller group comes first, as its members are joined with each of its partners before the others.
    ends = far.join(counts.select(F.col("centre").alias("u"), F.col("n").alias("n_u")), "u")
    ends = ends.join(counts.select(F.col("centre").alias("v"), F.col("n").alias("n_v")), "v")
    in_order = F.col("n_u") <= F.col("n_v")
    ends = ends.select(F.when(in_order, F.col("u")).otherwise(F.col("v")).alias("few"),
                       F.when(in_order, F.col("v")).otherwise(F.col("u")).alias("many"), "distance")
    a, b = ends.join(members, F.col("few") == F.col("centre")).drop("centre").alias("a"), members.alias("b")
    sizes = [(F.col(f"{s}.size"), F.col(f"{s}.size")) for s in "ab"]
    shared = F.size(F.array_intersect("a.ngrams", "b.ngrams"))
    return (a.join(b, (F.col("a.many") == F.col("b.centre")) & _sizes_fit(*sizes, percent)
                   & (F.col("a.distance") <= _reach(F.col("a.radius"), F.col("b.radius"), percent))
                   & (shared > 0) & _may_link(shared, *sizes, percent))
            .select(F.col("a.id").alias("u"), F.col("b.id").alias("v")))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents linked by ``100 * shared >= percent * united`` n-grams, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row for each input row:
    ``doc_id``, ``n_shingles`` (size of its set of distinct ``words``-word runs, ASCII letters in lower
    case) and ``component_id`` (least ``doc_id`` of its group). Fewer words form one run. Null texts and
    texts without words have an empty set and stay alone. Rows that share a ``doc_id`` count as one
    document; a row with a null ``doc_id`` has a null group and links nothing.
    """
    with short_batches(docs.sparkSession):  # all Python work ends in stored tables
        return _groups(docs, words, percent)


def _groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    profiles = stored(_profiles(docs, words, percent), "profiles")
    known = profiles.filter(F.col("id").isNotNull() & F.col("digest").isNotNull())
    copies = stored(known.groupBy("digest").agg(F.min("id").alias("least"), F.count("*").alias("n"))
                    .filter("n > 1").select("digest", "least"), "copies")
    distinct = known.groupBy("digest").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("firsts").alias("firsts"))

    of_ngram = Window.partitionBy("ngram")
    shared = stored(distinct.select("id", "size", F.explode("firsts").alias("ngram"))
                    .withColumn("n", F.count("*").over(of_ngram)).filter("n > 1"), "ngrams")
    # Of many near copies, the one whose n-grams most others have is the likeliest to be similar to all.
    central = shared.groupBy("id").agg((F.sum("n") / _prefix(F.first("size"), percent)).alias("rank"))
    shared = stored(shared.drop("n").join(central, "id").withColumn("head", F.max(F.struct("rank", "id", "size")).over(of_ngram))
                    .drop("rank"), "ngrams")
    star = (shared.filter("id != head.id").groupBy(F.least("id", "head.id").alias("u"), F.greatest("id", "head.id").alias("v"))
            .agg(F.count("*").alias("shared"), F.first("head.size").alias("size_u"), F.first("size").alias("size_v"))
            .filter(_may_link(F.col("shared"), *[(F.col(c), F.col(c)) for c in ("size_u", "size_v")], percent)).select("u", "v"))
    links = stored(_compared(stored(star, "pairs"), docs, words, percent).filter("similar"), "links")
    groups = stored(connected_components(links), "components")

    placed = (shared.select("id", "size", "ngram").join(groups.join(_centres(links), "node"), F.col("id") == F.col("node"), "left")
              .select("id", "size", "ngram", F.coalesce("component", "id").alias("component"), F.coalesce("centre", "id").alias("centre"),
                      F.coalesce("radius", F.lit(0.0)).alias("radius"))
              .withColumn("low", F.min("component").over(of_ngram)).withColumn("high", F.max("component").over(of_ngram))
              .filter("low != high").drop("low", "high"))
    placed = stored(placed, "between")
    blocks = stored(placed.groupBy("ngram", "centre", "component").agg(
        F.min("size").alias("least"), F.max("size").alias("most"), F.max("radius").alias("radius")), "blocks")
    meet = _meetings(blocks, percent)
    near = (meet.groupBy("u", "v").agg(F.count("*").alias("shared"), F.max("reach").alias("reach"),
                                       *[F.min(c).alias(c) for c in ("least_u", "least_v")],
                                       *[F.max(c).alias(c) for c in ("most_u", "most_v")])
            .filter(_may_link(F.col("shared"), *[(F.col(f"least_{c}"), F.col(f"most_{c}")) for c in "uv"], percent)))
    near = stored(near.select("u", "v", "reach"), "pairs")
    near = stored(_compared(near.select("u", "v"), docs, words, percent).join(near, ["u", "v"])
                  .filter(F.col("similar") | (F.col("distance") <= F.col("reach"))), "centres")
    links = links.select("u", "v").unionByName(near.filter("similar").select("u", "v"))

    # Members of two groups are compared only if the distance of the centres leaves them a chance.
    far = stored(near.filter("not similar").select("u", "v", "distance"), "far")
    if not far.isEmpty():
        between = _possible_members(far, placed, percent)
        more = _compared(stored(between, "pairs"), docs, words, percent).filter("similar")
        links = links.unionByName(more.select("u", "v"))
    groups = stored(connected_components(stored(links, "links")), "components")
    own = profiles.select("id", "size", "digest").join(copies, "digest", "left").withColumn("least", F.coalesce("least", "id"))
    return (own.join(groups, F.col("least") == F.col("node"), "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "least")).alias("component_id")))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Keep one document of each group of near copies, the one with the least ``doc_id``, with all columns.

    Rows that share a ``doc_id`` but not their text are documents of their own. Rows with a null ``doc_id`` stay.
    """
    key, digest = F.col("doc_id"), F.xxhash64("text")
    mixed = (docs.filter(key.isNotNull()).groupBy("doc_id").agg(F.min(digest).alias("least"), F.max(digest).alias("most"))
             .filter("least != most"))
    if not mixed.isEmpty():
        key = F.when(key.isNotNull(), F.struct("doc_id", digest.alias("digest")))
    least = (similar_groups(docs.select(key.alias("doc_id"), "text"), words, percent).filter("doc_id = component_id")
             .select(F.col("doc_id").alias("least")).distinct())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"))
    kept = rows.join(stored(least, "kept"), F.col("key") == F.col("least"), "left_semi").dropDuplicates(["key"])
    return kept.unionByName(rows.filter(F.col("key").isNull())).select("row.*")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's n-gram count and group of near copies."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"))
