"""Best-fit packing of tokenised documents into sequences of fixed length.

The plan is made on counts of pieces by length, so it is small whatever the number of documents:

* Large lengths are sorted and cut into groups of equal numbers of pieces; each counts as long as its
  group's longest (linear grouping). That leaves few sizes.
* For the largest size left, the combination of sizes that fills a sequence best is found and used for as
  many sequences as the groups allow, until no large piece is left.
* Actual pieces take the places of their groups, in order of length.
* Small pieces go where they fit best; what doesn't fit opens new sequences.

Pieces are numbered in order of length across the cluster and look up their places by number.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.llm.batches import short_batches
from regweave.llm.tokens import load_encoder
from regweave.llm.words import Texts, chunks, split_words
from regweave.operators.ordering import number_rows
from regweave.session import stored

GROUPS = 256
_AT_ONCE = 1 << 20  # bytes of text, whose repeated words are looked up once
_PIECES = 1000
KNOWN_WORDS = 300_000  # a worker forgets its words' ids beyond so many


class WordEncoder:
    """Encodes texts piece by piece, each distinct piece once.

    Right for tokenizers that ignore case, drop ASCII white space, and split there and between letters and
    marks or digits, so that no token depends on a neighbouring piece. An apostrophe may belong to the letters
    after it, and so may the marks in the tokenizer's special strings; pieces aren't split next to these.
    Special strings are matched with case, so pieces with such marks are remembered with theirs.
    """

    def __init__(self, model: bytes):
        self.encode = load_encoder(".json", model)
        special = "".join(token["content"] for token in json.loads(model).get("added_tokens", []))
        self.kinds = np.zeros(256, np.uint8)
        for code in range(0x21, 0x7F):
            if chr(code).isalpha():
                self.kinds[code] = 1
            elif chr(code) not in "'" + special:
                self.kinds[code] = 2
        self.marks = np.zeros(256, bool)
        self.marks[[ord(c) for c in special if c.isascii() and not c.isalpha()]] = True
        self._forget()

    def _forget(self) -> None:
        """Known pieces: their hashes in order, where their ids begin in ``flat``, and how many they are."""
        self.hashes, self.begins, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.flat = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        # In parts, as the library's results are far larger than the ids in them.
        encoded = [array("I", ids) for lo in range(0, len(pieces), _PIECES) for ids in self.encode(pieces[lo:lo + _PIECES])]
        counts = np.fromiter(map(len, encoded), np.int32, len(encoded))
        at = np.searchsorted(self.hashes, hashes)
        self.begins = np.insert(self.begins, at, len(self.flat) + np.cumsum(counts) - counts)
        self.hashes, self.counts = np.insert(self.hashes, at, hashes), np.insert(self.counts, at, counts)
        self.flat = np.concatenate([self.flat, np.frombuffer(b"".join(encoded), np.uint32)])

    def ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return all ids in order, and where each text's begin."""
        words = split_words(texts, fold=True, kinds=self.kinds)
        raw = texts.data.tobytes()
        marked = np.unique(np.searchsorted(words.starts, np.flatnonzero(self.marks[texts.data]), side="right") - 1)
        for i, a, b in zip(marked.tolist(), words.starts[marked].tolist(), words.ends[marked].tolist(), strict=True):
            words.hashes[i] = int.from_bytes(blake2b(raw[a:b], digest_size=8).digest())
        found, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, found)
        new = np.append(self.hashes, np.uint64(0))[at] != found
        new |= at == len(self.hashes)
        if new.any():
            self._learn(found[new], [raw[a:b].decode("utf-8", "replace") for a, b in
                                     zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)])
            at = np.searchsorted(self.hashes, found)
        counts = self.counts[at][which].astype(np.int64)
        ends = np.cumsum(counts)
        out = self.flat[np.repeat(self.begins[at][which] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        return out, np.concatenate(([0], ends))[words.firsts]


@lru_cache(maxsize=1)
def word_encoder(model: bytes) -> WordEncoder:
    """Return this worker's encoder; the tasks that it runs one after another share its known words."""
    return WordEncoder(model)


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, length: int, end_id: int = 0) -> DataFrame:
    """Encode every whole text, add ``end_id``, and cut what is longer than ``length``.

    Returns for each piece: ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit numbers). Null texts are empty: one piece that holds only ``end_id``.
    """
    with open(tokenizer_path, "rb") as file:
        shipped = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shipped.value)
        for batch in batches:
            for texts in chunks(batch.column(1), _AT_ONCE):
                ids, bounds = encoder.ids(texts)
                rows = []
                for i in range(len(texts)):
                    own = np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id)).astype("<u4")
                    rows += [(i, k, lo, min(length, len(own) - lo), zlib.crc32(own[lo:lo + length].tobytes()))
                             for k, lo in enumerate(range(0, len(own), length))]
                row, piece, start, size, crc = (np.array(c, np.int64) for c in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)).take(pa.array(row)), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(size), pa.array(crc)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def _best_fill(room: int, sizes: list[int], left: list[int]) -> list[int]:
    """Choose groups, some more than once, whose sizes fill ``room`` as far as they can."""
    reached, steps, full = 1, [], (1 << (room + 1)) - 1
    for g, size in enumerate(sizes):
        for _ in range(min(left[g], room // size)):
            new = (reached << size) & full & ~reached
            if not new:
                break
            steps.append((g, new))
            reached |= new
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, []
    for g, new in reversed(steps):
        if new >> total & 1:  # this step was the first to reach the total
            chosen.append(g)
            total -= sizes[g]
    return chosen


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Place pieces, numbered from 0 by falling length; ``counts[n]`` have length ``n``.

    Returns rows of (first piece, number of pieces, first sequence, offset) in order of first piece: the pieces of a
    row lie at the same offset of successive sequences.
    """
    places: list[tuple[int, int, int, int]] = []
    starts = np.cumsum(counts[::-1])[::-1] - counts  # first piece of each length
    small = capacity // 8
    lengths = [n for n in range(capacity, small, -1) if counts[n]]
    n_large = int(counts[small + 1:].sum())

    def length_runs(lo: int, hi: int) -> list[tuple[int, int]]:
        """Lengths of the pieces lo to hi, as (piece from which it holds, length)."""
        return [(max(lo, int(starts[n])), n) for n in lengths if starts[n] < hi and starts[n] + counts[n] > lo]

    edges = np.unique(np.linspace(0, n_large, min(GROUPS, n_large) + 1).astype(np.int64)).tolist()
    groups = list(zip(edges[:-1], edges[1:], strict=True))
    sizes = [length_runs(lo, lo + 1)[0][1] for lo, _ in groups]
    left, used = [hi - lo for lo, hi in groups], [lo for lo, _ in groups]
    free: list[tuple[int, int, int]] = []  # (room, first sequence, number of sequences)
    n_sequences = 0
    for g in range(len(groups)):
        while left[g]:
            left[g] -= 1
            chosen = [g, *_best_fill(capacity - sizes[g], sizes, left)]
            left[g] += 1
            repeats = min(left[x] // chosen.count(x) for x in chosen)
            slots = []
            for x in chosen:
                slots.append(length_runs(used[x], used[x] + repeats))
                slots[-1] = [(at - used[x], n) for at, n in slots[-1]]
                slots[-1].append((used[x], 0))
                used[x] += repeats
                left[x] -= repeats
            cuts = sorted({at for slot in slots for at, _ in slot[:-1]} | {repeats})
            for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
                offset = 0
                for *runs, (first, _) in slots:
                    places.append((first + lo, hi - lo, n_sequences + lo, offset))
                    offset += next(n for at, n in reversed(runs) if at <= lo)
                insort(free, (capacity - offset, n_sequences + lo, hi - lo))
            n_sequences += repeats

    for n in range(small, 0, -1):
        at, remaining = int(starts[n]), int(counts[n])
        while remaining:
            fit = bisect_left(free, (n, -1, -1))
            if fit == len(free):
                many = -(-remaining // (capacity // n))
                free.append((capacity, n_sequences, many))
                n_sequences += many
            room, first, many = free.pop(fit)
            each = min(room // n, remaining)
            took = min(many, remaining // each)
            for k in range(each):
                places.append((at, took, first, capacity - room + k * n))
                at += took
            remaining -= each * took
            insort(free, (room - each * n, first, took))
            if took < many:
                insort(free, (room, first + took, many - took))
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048) -> DataFrame:
    """Pack all documents into as few sequences of at most ``length`` tokens as the plan finds.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns the columns of ``tokenised_pieces`` with
    ``sequence_id`` and ``offset``, the piece's place. Repeated rows are packed each on their own.
    """
    with short_batches(docs.sparkSession):
        pieces = stored(tokenised_pieces(docs, tokenizer_path, length), "pieces")
    counts = np.zeros(length + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[row["length"]] = row["count"]
    places = docs.sparkSession.sparkContext.broadcast(plan_sequences(counts, length))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, _, sequence, offset = places.value.T
        for batch in batches:
            number = batch.column(batch.num_columns - 1).to_numpy()
            row = np.searchsorted(first, number, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[row] + number - first[row]), pa.array(offset[row])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    order = [F.col("length").desc(), F.xxhash64("doc_id", "piece").asc(), F.col("doc_id").asc(), F.col("piece").asc()]
    numbered = number_rows(pieces, order, "number").select(*pieces.columns, "number")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{columns}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the 49k word vocabulary."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), model)
