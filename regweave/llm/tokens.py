"""Token counts with a digest cache: a text is encoded once for each tokenizer version, ever.

The cache is a table of text digest, tokenizer digest and token count. Documents are joined with it;
only distinct texts that it lacks are encoded, and their counts are appended to it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.llm.words import CHUNK_BYTES
from regweave.session import scratch_folder

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def load_encoder(kind: str, model: bytes) -> Callable[[Sequence[str]], list[Sequence[int]]]:
    """Build a function from texts to token ids, without begin, end or padding tokens.

    ``kind`` is the model file's ending: ``.json`` for the tokenizers library, ``.model`` for sentencepiece.
    """
    if kind == ".json":
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [e.ids for e in tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        return lambda texts: processor.encode(list(texts), num_threads=1)
    raise ValueError(f"no library for tokenizer files that end in {kind!r}")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row for each input row:
    ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``). A null text
    counts as an empty one. ``tokenizer_path`` is a file of the driver; ``cache_path`` a folder that all
    executors share, made if it is missing. One job at a time may write to a cache.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        model = file.read()
    kind, version = os.path.splitext(tokenizer_path)[1], hashlib.sha256(model).hexdigest()
    shipped = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(kind, shipped.value)
        for batch in batches:
            rows = max(1, CHUNK_BYTES * len(batch) // max(1, batch.nbytes))
            for lo in range(0, len(batch), rows):
                part = batch.slice(lo, rows)
                counts = [len(ids) for ids in encoder(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([version] * len(part)),
                                                  pa.array(counts, pa.int64())], ["digest", "tokenizer", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    def known() -> DataFrame:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
        return cache.filter(F.col("tokenizer") == version).select("digest", "n_tokens")

    misses = docs.select(digest, text.alias("text")).dropDuplicates(["digest"]).join(known(), "digest", "left_anti")
    misses.select("digest", "text").mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest)
            .join(known(), "digest", "left")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents by the 32k piece vocabulary, with a cache of its own for this run."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), model, scratch_folder(spark, "token-counts"))
