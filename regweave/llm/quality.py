"""Quality rules: fixed limits on repetition and length, and a classifier trained on labelled rows.

The classifier is a logistic regression on hashed word and character n-grams. A text's features are
the shares that each n-gram has in it, so its score is a mean of the weights of its n-grams. The
score is calibrated to a probability on labelled rows that the weights weren't fitted to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.llm.classify import SparseRows, fit_dense, fit_sparse, labelled_sample, sigmoid
from regweave.llm.words import CHUNK_BYTES, Texts, Words, chunks, mix, split_words, windows

CELLS = 1 << 16
_UNIT = 1 << 32  # weights are added up in whole parts of this
_SCALE = 30.0  # brings shares of n-grams to the size that the fit's steps suit
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_ASCII_SPACE = b" \t\n\x0b\x0c\r"


def _cells(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (mix(hashes + np.uint64(kind)) & np.uint64(CELLS - 1)).astype(np.int64)


def _ngrams(texts: Texts, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The n-grams of all texts: their kind, their cells in order, and where each text's begin.

    The kinds are words, pairs of words, and runs of 2 and 4 bytes. Those of bytes come in several blocks.
    """
    yield 0, _cells(words.hashes, 0), words.firsts
    pairs, inside = windows(words, 2)
    yield 1, _cells(pairs[inside], 1), np.concatenate(([0], np.cumsum(inside)))[np.minimum(words.firsts, len(inside))]
    for kind, size in ((2, 2), (3, 4)):
        crossing = (texts.bounds[1:, None] - np.arange(1, size)).reshape(-1)  # these would reach into the next text
        for at in range(0, len(texts.data) - size + 1, CHUNK_BYTES):
            data = texts.data[at:at + CHUNK_BYTES + size - 1].astype(np.uint32)
            runs = data[:len(data) - size + 1].copy()
            for i in range(1, size):
                runs = runs << np.uint32(8) | data[i:len(runs) + i]
            inside = np.ones(len(runs), bool)
            inside[crossing[(crossing >= at) & (crossing < at + len(runs))] - at] = False
            yield kind, _cells(runs[inside].astype(np.uint64), kind), np.concatenate(([0], np.cumsum(inside)))[np.clip(texts.bounds - at, 0, len(runs))]


def _ngram_counts(texts: Texts, words: Words) -> np.ndarray:
    """How many n-grams of each kind (row) each text (column) has; at least 1."""
    n_words, n_bytes = np.diff(words.firsts), np.diff(texts.bounds)
    return np.maximum([n_words, n_words - 1, n_bytes - 1, n_bytes - 3], 1)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])


@dataclass
class QualityModel:
    weights: np.ndarray
    slope: float
    intercept: float

    def __post_init__(self) -> None:
        # Whole numbers add up to the same sum in any order, so a text's score doesn't depend on the texts around it.
        self.units = np.rint(self.weights * _UNIT).astype(np.int64)

    def score(self, texts: Texts, words: Words) -> np.ndarray:
        """Return the probability that each text is good."""
        sums = np.zeros((4, len(texts)), np.int64)
        for kind, cells, bounds in _ngrams(texts, words):
            sums[kind] += _sums(self.units[cells], bounds)
        total = (sums / _ngram_counts(texts, words)).sum(axis=0)
        return sigmoid(self.slope * _SCALE / _UNIT * total + self.intercept)


def train_quality(docs: DataFrame, labels: DataFrame, limit: int = 2500) -> QualityModel:
    """Fit on at most ``limit`` labelled documents (``labels``: ``doc_id``, ``quality`` 0 or 1), of which a
    quarter calibrates. Without rows of both kinds every text gets the same probability.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(0)):
                rows: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
                shares: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
                words = split_words(texts)
                n = _ngram_counts(texts, words)
                for kind, cells, bounds in _ngrams(texts, words):
                    for i in range(len(texts)):
                        found, counts = np.unique(cells[bounds[i]:bounds[i + 1]], return_counts=True)
                        rows[i].append(found.astype(np.int32))
                        shares[i].append((counts / n[kind, i]).astype(np.float32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(texts.first, len(texts)),
                     pa.array([np.concatenate(r).tobytes() for r in rows], pa.binary()),
                     pa.array([np.concatenate(s).tobytes() for s in shares], pa.binary())], ["label", "cells", "shares"])

    sample = (labelled_sample(docs, labels, "quality", limit).orderBy(F.xxhash64("doc_id"), "text")
              .select("text", "label").mapInArrow(features, "label int, cells binary, shares binary").toArrow())
    y = np.array(sample["label"].to_pylist(), np.float64)
    cells = [np.frombuffer(c.as_buffer(), np.int32) for c in sample["cells"]]
    shares = [np.frombuffer(s.as_buffer(), np.float32) for s in sample["shares"]]
    if len(np.unique(y)) < 2:
        return QualityModel(np.zeros(CELLS), 1.0, float(fit_dense(np.zeros((len(y), 1)), y)[-1]))
    fitted = np.arange(len(y)) % 4 != 3

    def matrix(chosen: np.ndarray) -> SparseRows:
        at = np.flatnonzero(chosen)
        return SparseRows(np.repeat(np.arange(len(at), dtype=np.int32), [len(cells[i]) for i in at]),
                          np.concatenate([cells[i] for i in at] or [np.zeros(0, np.int32)]),
                          np.concatenate([shares[i] for i in at] or [np.zeros(0, np.float32)]) * np.float32(_SCALE),
                          (len(at), CELLS))

    weights, _ = fit_sparse(matrix(fitted), y[fitted])
    slope, intercept = fit_dense(matrix(~fitted).times(weights)[:, None], y[~fitted])
    return QualityModel(weights, float(slope), float(intercept))


def _repeated_words(words: Words, size: int = 8) -> np.ndarray:
    """Mark the words that lie in a run of ``size`` words which its text has twice or more."""
    runs, inside = windows(words, size)
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    at = np.flatnonzero(inside)
    if len(at):
        keys = mix(runs[at] + words.text[at].astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        np.add.at(covered, at[again], 1)
        np.subtract.at(covered, at[again] + size, 1)
    return np.cumsum(covered[:-1]) > 0


def _repeated_lines(text: bytes) -> int:
    seen: set[bytes] = set()
    repeated = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated += bool(line.strip(_ASCII_SPACE))
        else:
            seen.add(line)
    return repeated


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5, min_words: int = 20,
                  max_repeated: int = 30, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Count what the rules look at in every whole text, and decide which documents to keep.

    ``docs`` has ``text`` and the columns named in ``keep``, which come back in a struct ``kept``; others are
    ignored. Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (words in runs of 8 that the text has
    twice or more), ``base_failed`` (fewer than ``min_words`` words, or more than ``max_repeated`` per cent of them
    repeated), ``good`` (the classifier's probability) and ``kept_by_rules``. Null texts have no words and fail.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                words = split_words(texts)
                inside = np.zeros(len(texts.data) + 1, np.int8)
                inside[words.starts] += 1
                inside[words.ends] -= 1
                letters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((texts.data & 0xC0) != 0x80)
                raw = texts.data.tobytes()
                n = np.diff(words.firsts)
                repeated = _sums(_repeated_words(words), words.firsts)
                failed = (n < min_words) | (100 * repeated > max_repeated * n)
                good = shipped.value.score(texts, words)
                lines = [_repeated_lines(raw[a:b]) for a, b in zip(texts.bounds[:-1], texts.bounds[1:], strict=True)]
                columns = [n, _sums(letters, texts.bounds), _sums(_SYMBOLS[texts.data], texts.bounds), lines, repeated]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), *[pa.array(c, pa.int64()) for c in columns],
                     pa.array(failed), pa.array(good), pa.array(~failed & (good >= threshold))],
                    ["kept", *COUNTS, "base_failed", "good", "kept_by_rules"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), "text")
    kind = rows.schema["kept"].dataType.simpleString()
    return rows.mapInArrow(judge, f"kept {kind}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, "
                           "good double, kept_by_rules boolean")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that pass the rules and the classifier, with all their columns."""
    judged = judge_quality(docs, train_quality(docs, labels), keep=tuple(docs.columns))
    return judged.filter("kept_by_rules").select("kept.*")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """What the quality rules count in every document, and whether it is kept."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return (judge_quality(docs, train_quality(docs, labels))
            .select("kept.doc_id", *COUNTS, "base_failed", "good", F.col("kept_by_rules").alias("keep"))
            .withColumnRenamed("keep", "kept"))
