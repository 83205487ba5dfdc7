"""Document fingerprints: a digest of which byte triplets a text has more of than others.

Every three neighbouring bytes are hashed into a bucket and counted. The fingerprint holds, for
each bucket, in which quarter of all buckets its count lies (two bits), and the text's length on a
logarithmic scale. Similar texts have similar fingerprints; the difference of two is a bounded score.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regweave.session import stored

BUCKETS = 256
_BLOCK = 1 << 20
_FAR = 6  # score of a bucket in the lowest quarter of one text and the highest of the other
_COST = np.array([0, 1, 2, _FAR])


def fingerprint(text: str) -> str:
    """Return the fingerprint in hex: one byte for the length, then two bits for each bucket."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for lo in range(0, max(0, len(data) - 2), _BLOCK):  # neighbouring blocks share two bytes
        block = data[lo:lo + _BLOCK + 2].astype(np.uint32)
        triplets = block[:-2] | (block[1:-1] << 8) | (block[2:] << 16)
        counts += np.bincount((triplets * np.uint32(0x9E3779B1)) >> np.uint32(24), minlength=BUCKETS)
    quarters = np.partition(counts, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1])
    codes = sum((counts > quarters[BUCKETS * k // 4 - 1]).astype(np.uint8) for k in (1, 2, 3))
    packed = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    length = min(255, round(8 * np.log2(len(data) + 1)))
    return bytes([length]).hex() + packed.astype(np.uint8).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Return 1 for equal fingerprints, falling to 0 as buckets and lengths differ."""
    x, y = np.frombuffer(bytes.fromhex(a), np.uint8), np.frombuffer(bytes.fromhex(b), np.uint8)
    shifts = np.array([0, 2, 4, 6], np.uint8)
    apart = np.abs(((x[1:, None] >> shifts) & 3).astype(np.int8) - ((y[1:, None] >> shifts) & 3).astype(np.int8))
    score = int(_COST[apart].sum()) + min(BUCKETS // 8, abs(int(x[0]) - int(y[0])))
    return max(0.0, 1 - score / (BUCKETS * _FAR // 3))


_RESULT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_NAMES = [column.split()[0] for column in _RESULT.split(", ")]


def _compare(text: str, own: str, after: str, after_own: str) -> tuple:
    n = len(text)
    edited = text[:n - n // 2] + after[:n // 2]
    changed = fingerprint(edited)
    return (n, hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own, changed,
            likeness(own, changed), likeness(own, after_own))


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and compare it with an edited version and with the next document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The next document is the one with the
    next lower ``doc_id`` (null last, repeated ids in order of their texts' hashes); the first follows the
    last. In the edited version the text's second half is replaced by as much of the next text's
    beginning. Null texts are empty. Returns one row for each input row.

    Texts are moved once, into ranges of ids. A range's last row is compared in a second step, with the
    first row of the range after it.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            ids, rows, texts, parts, firsts = [], [], [], [], []
            for i, (text, part) in enumerate(zip(batch.column(1), batch.column(2).to_pylist(), strict=True)):
                text = text.as_py()
                own = fingerprint(text)
                first = before is None
                ids.append(None if first else before[0])
                rows.append((None,) * 6 if first else _compare(before[1], before[2], text, own))
                texts.append(text if first else None)
                parts.append(part)
                firsts.append(first)
                before = (batch.column(0)[i].as_py(), text, own, part)
            yield table(pa.array(ids, id_type), rows, texts, parts, firsts)
        if before is not None:
            yield table(pa.array([before[0]], id_type), [(None,) * 6], [before[1]], [before[3]], [False])

    arrow = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    types = [arrow[column.split()[1]] for column in _RESULT.split(", ")]

    def table(ids: pa.Array, rows: list, texts: list, parts: list, firsts: list) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(
            [ids, *columns, pa.array(texts, pa.string()), pa.array(parts, pa.int32()), pa.array(firsts)],
            ["doc_id", *_NAMES, "edge", "part", "is_first"])

    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    ranges = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(*order)
              .sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    rows = stored(ranges.mapInArrow(compare, f"doc_id {kind}, {_RESULT}, edge string, part int, is_first boolean"),
                  "fingerprints")

    # The edges: two rows for each range.
    edges = rows.filter("edge is not null")
    parts = edges.filter("is_first").select("part")
    by_part = Window.orderBy("part")
    follows = parts.select(F.col("part").alias("last_of"), F.coalesce(
        F.lead("part").over(by_part), F.min("part").over(Window.partitionBy())).alias("first_of"))
    pairs = (edges.filter("not is_first").select("doc_id", "edge", F.col("part").alias("last_of")).join(follows, "last_of")
             .join(edges.filter("is_first").select(F.col("part").alias("first_of"), F.col("edge").alias("after")), "first_of")
             .select("doc_id", "edge", "after"))

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                text, after = batch.column(1)[i].as_py(), batch.column(2)[i].as_py()
                row = _compare(text, fingerprint(text), after, fingerprint(after))
                yield table(batch.column(0).slice(i, 1), [row], [None], [0], [False]).select(["doc_id", *_NAMES])

    return (rows.filter("edge is null").select("doc_id", *_NAMES)
            .unionByName(pairs.mapInArrow(join_edges, f"doc_id {kind}, {_RESULT}")))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited version and to the next document."""
    return compare_neighbours(spark.read.parquet(f"{root}/documents.parquet"))
