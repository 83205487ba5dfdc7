"""Toxicity: two Kneser-Ney models, one of toxic and one of ordinary documents.

Both count words and pairs of neighbouring words, discount the counts of their own class and give what that
frees to one shared backoff, in which a word counts by the number of different words that it follows. A
word or pair that neither class has often is then about as likely in both, and says little. A document's
score comes from the log-likelihood ratios of its words and pairs, normalised by its length and
calibrated to a probability.

Words and pairs are counted in all labelled text. The counts are exact and stay in Spark tables. The most frequent words and pairs are sent to every task; the others that a document has are joined with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.llm.classify import first_labelled, fit_table
from regweave.llm.idfilter import id_cell, id_filter, is_marked, keep_marked, mark_cells
from regweave.llm.words import Texts, chunks, split_words
from regweave.session import stored

DISCOUNT = 2
SENT = 1 << 21  # so many words and pairs are sent to every task; results don't depend on it
_FILTER_BITS = 1 << 27
_BEFORE = 28  # so many low bits of a pair's key stand for its first word, the others for its second; 0 in a word's own key
_TELLING = (1.5, 3.0)  # log-likelihood ratios from which a word or pair stands out
FIGURES = [f"{unit}_{figure}" for unit in ("word", "pair") for figure in ("mean", "telling", "strong")]


def _word_pairs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: its text, its key, and the key of the pair with the word before it (0 for a text's first)."""
    words = split_words(texts, fold=True)
    text, keys = words.text, words.hashes >> np.uint64(_BEFORE) << np.uint64(_BEFORE)
    pairs = np.zeros(len(keys), np.uint64)
    before = np.maximum(words.hashes[:-1] >> np.uint64(64 - _BEFORE), np.uint64(1))
    pairs[1:] = np.where(text[1:] == text[:-1], keys[1:] | before, np.uint64(0))
    return text, keys.view(np.int64), pairs.view(np.int64)


def _filter_cell(keys: np.ndarray) -> np.ndarray:
    return (keys ^ (keys.view(np.uint64) >> np.uint64(37)).view(np.int64)) & (_FILTER_BITS - 1)


def _labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join ``labels`` (``doc_id``, ``toxic``) with the texts of their documents: ``text`` and ``toxic``."""
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    wanted = id_filter(marked)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield keep_marked(batch, wanted.value).select([0, 1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", id_cell("doc_id")).mapInArrow(labelled, f"doc_id {kind}, text string")
            .join(marked, "doc_id").select("text", "toxic"))


def count_units(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the words of all documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks, and frequent pairs of words.

    Returns for each its ``key``, a hash, ``is_pair``, ``ordinary`` and ``toxic``. Words also have ``follows``, the number of
    different words before them, and sums over all pairs that they end: ``pairs_*`` and, of the discounts, ``freed_*``.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for texts in chunks(batch.column(0)):
                text, words, pairs = _word_pairs(texts)
                keys, at, n = np.unique(np.where(pairs == 0, words, pairs), return_inverse=True, return_counts=True)
                marked = np.bincount(at, toxic[texts.first + text], len(keys)).astype(int)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, n - marked, marked)], ["pair", "ordinary", "toxic"])

    # In key order, the pairs that end in a word are neighbours, so each word is summed in one or a few tasks.
    pairs = (_labelled_texts(docs, labels).mapInArrow(split, "pair long, ordinary long, toxic long").repartitionByRange("pair")
             .groupBy("pair").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    own = F.shiftleft(F.shiftright("pair", _BEFORE), _BEFORE)
    inside, none, classes = (F.col("pair") != own).cast("long"), F.lit(0).cast("long"), ("ordinary", "toxic")
    sums = {"follows": inside} | {f"pairs_{c}": inside * F.col(c) for c in classes}
    sums |= {f"freed_{c}": inside * F.least(F.col(c), F.lit(DISCOUNT)) for c in classes}
    word = F.struct(own.alias("key"), F.lit(False).alias("is_pair"), *classes, *[v.alias(k) for k, v in sums.items()])
    pair = F.struct(F.col("pair").alias("key"), F.lit(True).alias("is_pair"), *classes, *[none.alias(k) for k in sums])
    # Pairs up to the discount are as likely as unknown ones, so only their sums are needed.
    often = (inside == 1) & (F.greatest(*classes) > DISCOUNT)
    return (pairs.select(F.explode(F.when(often, F.array(word, pair)).otherwise(F.array(word))).alias("unit")).select("unit.*")
            .groupBy("key", "is_pair").agg(*[F.sum(c).alias(c) for c in (*classes, *sums)]))


@dataclass
class Sent:
    """What every task gets: the most frequent keys in order, their ratios, those of unknown words and pairs, other keys' filter."""

    keys: np.ndarray
    ratios: np.ndarray
    unknown: tuple[float, float]
    others: np.ndarray | None


def _telling(ratio: np.ndarray) -> list[np.ndarray]:
    return [ratio, *[np.maximum(ratio - least, 0) for least in _TELLING]]


class ToxicityModel:
    """Log-likelihood ratios of words and pairs: how much likelier they are in toxic than in ordinary text."""

    def __init__(self, docs: DataFrame, labels: DataFrame, sent: int = SENT):
        units = stored(count_units(docs, labels), "units")
        word = ~F.col("is_pair")
        total = units.filter(word).agg(
            F.count("*").alias("words"), *[F.sum(c).alias(c) for c in units.columns[2:]],
            *[F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"free_{c}") for c in ("ordinary", "toxic")]).first().asDict()
        total = {k: v or 0 for k, v in total.items()}
        both = max(1, total["pairs_ordinary"] + total["pairs_toxic"])
        shared = F.when(word, (F.col("follows") + 0.5) / (total["follows"] + 0.5 * (total["words"] + 1))).otherwise(
            (F.col("ordinary") + F.col("toxic")) / both)
        unknown, chances = np.zeros(2), []
        for name, sign in (("toxic", 1), ("ordinary", -1)):
            counts = total[name], total[f"pairs_{name}"]
            freed = [f / n if n else 1.0 for f, n in zip((total[f"free_{name}"], total[f"freed_{name}"]), counts, strict=True)]
            unknown += sign * np.log(freed)
            own = F.greatest(F.col(name) - DISCOUNT, F.lit(0)) / F.when(word, max(1, counts[0])).otherwise(max(1, counts[1]))
            chances.append(own + F.when(word, freed[0]).otherwise(freed[1]) * shared)
        # All others have the ratio of unknown ones.
        self.ratios = (units.filter(F.greatest("ordinary", "toxic") > DISCOUNT)
                       .select("key", "is_pair", F.log(chances[0] / chances[1]).alias("ratio"), (F.col("ordinary") + F.col("toxic")).alias("n")))
        least, room = 0, sent
        for row in sorted(self.ratios.groupBy(F.least("n", F.lit(100_000)).alias("n")).count().collect(), reverse=True):
            room -= row["count"]
            if room < 0:
                least = row["n"] + 1
                break
        first = self.ratios.filter(F.col("n") >= least).select("key", "ratio").toArrow()
        keys, ratios = first["key"].to_numpy(), first["ratio"].to_numpy()
        order = np.argsort(keys)
        self.others = self.ratios.filter(F.col("n") < least) if least else None
        cells = mark_cells(self.others.select(F.col("key").bitwiseXOR(F.shiftrightunsigned("key", 37)).bitwiseAND(_FILTER_BITS - 1).alias("cell")), _FILTER_BITS) if least else None
        self.unknown = tuple(unknown.tolist())
        self.sent = docs.sparkSession.sparkContext.broadcast(Sent(keys[order], ratios[order], self.unknown, cells))

    def figures(self, docs: DataFrame, keep: str) -> DataFrame:
        """Return for every row of ``docs`` the column ``keep`` and the ``FIGURES``, means over the words of ``text``."""
        sent = self.sent

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = sent.value
            for batch in batches:
                for texts in chunks(batch.column(2)):
                    text, *units = _word_pairs(texts)
                    n, sums, rare = len(texts), [], []
                    for keys, unknown in zip(units, known.unknown, strict=True):
                        at = np.minimum(np.searchsorted(known.keys, keys), max(0, len(known.keys) - 1))
                        found = known.keys[at] == keys if len(known.keys) else np.zeros(len(keys), bool)
                        ratios = np.full(len(keys), unknown)
                        ratios[found] = known.ratios[at[found]]
                        sums += [np.bincount(text, values, n).astype(float) for values in _telling(ratios)]
                        if known.others is not None:
                            left = np.flatnonzero(~found)
                            left = left[is_marked(_filter_cell(keys[left]), known.others)]
                            rare.append((text[left], keys[left]))
                    owner, keys = (np.concatenate(c) for c in zip(*rare, strict=True)) if rare else (np.zeros(0, int), np.zeros(0, np.int64))
                    bounds = np.searchsorted(np.sort(owner), np.arange(n + 1)).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[np.argsort(owner, kind="stable")]))
                    rows = [c.slice(texts.first, n) for c in batch.columns[:2]]
                    yield pa.RecordBatch.from_arrays([*rows, pa.array(np.bincount(text, minlength=n)), lists, *map(pa.array, sums)],
                                                     ["row", keep, "n_words", "rare", *FIGURES])

        kind = docs.schema[keep].dataType.simpleString()
        rows = docs.select(F.monotonically_increasing_id().alias("row"), keep, "text").mapInArrow(
            weigh, f"row long, `{keep}` {kind}, n_words long, rare array<long>, {', '.join(f'{c} double' for c in FIGURES)}")
        size = F.greatest("n_words", F.lit(1))
        if self.others is None:
            return rows.select(keep, *[(F.col(c) / size).alias(c) for c in FIGURES])
        rows = stored(rows, "figures")
        more = []
        for is_pair, unknown in enumerate(self.unknown):
            values = [F.col("ratio"), *[F.greatest(F.col("ratio") - least, F.lit(0.0)) for least in _TELLING]]
            more += [F.when(F.col("is_pair") == bool(is_pair), value - float(was)).otherwise(0.0)
                     for value, was in zip(values, _telling(np.float64(unknown)), strict=True)]
        found = (rows.select("row", F.explode("rare").alias("key")).join(self.others, "key")
                 .groupBy("row").agg(*[F.sum(value).alias(f"more_{c}") for c, value in zip(FIGURES, more, strict=True)]))
        return rows.join(found, "row", "left").select(
            keep, *[((F.col(c) + F.coalesce(f"more_{c}", F.lit(0.0))) / size).alias(c) for c in FIGURES])


def score_toxicity(docs: DataFrame, labels: DataFrame, calibration: Column, limit: int | None = None, sent: int = SENT) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``; nothing else is used. All labelled rows
    where ``calibration`` holds calibrate the score, or the first ``limit`` by hash of their id; the words and pairs of all others
    are counted. Null texts are scored as empty ones. Without labelled rows of both kinds all texts get the same score.
    """
    calibrating, labels = labels.filter(calibration).select("doc_id", "toxic"), labels.select("doc_id", "toxic")
    if limit is not None:
        calibrating = first_labelled(calibrating, "toxic", limit).toDF("doc_id", "toxic")
    chosen = calibrating.dropna().select(F.col("doc_id").alias("_id"))
    counted = labels.join(chosen, F.col("doc_id") == F.col("_id"), "left_anti")
    model = ToxicityModel(docs, counted, sent)
    weights = fit_table(stored(model.figures(_labelled_texts(docs, calibrating), "toxic").select(*FIGURES, "toxic"), "calibration")).tolist()
    margin = sum((F.col(c) * w for c, w in zip(FIGURES, weights[:-1], strict=True)), F.lit(weights[-1]))
    return (model.figures(docs, "doc_id").select("doc_id", (1 / (1 + F.exp(-margin))).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents. A fifth of the ids, by checksum, is held out: its labels are never read."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    fifth = F.crc32(F.col("doc_id").cast("string")) % 5
    return (score_toxicity(docs, labels.filter(fifth != 0), fifth == 1)
            .select("doc_id", F.coalesce(fifth == 0, F.lit(False)).alias("held_out"), "score", "predicted"))
