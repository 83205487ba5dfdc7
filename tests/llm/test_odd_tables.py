"""Every operator on rows with nulls, empty and repeated texts and clashing columns, and on empty tables."""

import os

import pytest
from pyspark.sql import functions as F

from regweave.llm import fingerprints, jaccard, mixing, packing, pii, quality, tokens, toxicity, urls, warc
from regweave.session import scratch_folder

SCHEMA = ("doc_id long, text string, source string, size int, digest string, label string, n int, kept int, "
          "length int, part int, cell int, component string, _id int")
LONG = "one two three four five six seven eight nine ten " * 4000
TEXTS = [(1, "alpha beta gamma delta epsilon zeta", "a"), (2, None, "a"), (3, "", None), (4, " \t\n", "b"), (5, LONG, "b"),
         (5, LONG, "b"), (None, "no id here but words", None), (6, "alpha beta gamma delta epsilon zeta", "a"), (7, "é" * 50, "b")]
LABELS = "doc_id long, quality int, toxic int, text string"


@pytest.fixture(scope="module", params=["odd", "empty"])
def tables(spark, request):
    rows = TEXTS if request.param == "odd" else []
    docs = spark.createDataFrame([(*r, *[None] * 10) for r in rows], SCHEMA)
    labels = [(1, 1, 0, "x"), (5, 0, 1, None), (2, None, None, None), (None, 1, 1, None)] if rows else []
    return docs, spark.createDataFrame(labels, LABELS), len(rows)


def test_each_row_gets_a_result(spark, tables):
    docs, labels, n = tables
    folder = os.environ["TOKENIZER_DIR"]
    results = [
        mixing.plan_mix(docs), jaccard.similar_groups(docs), fingerprints.compare_neighbours(docs),
        tokens.count_tokens(docs, f"{folder}/piece_bpe_32k.model", scratch_folder(spark, "counts")),
        quality.judge_quality(docs, quality.train_quality(docs, labels)),
        pii.find_personal_data(docs, pii.train_spans(docs)),
        toxicity.score_toxicity(docs, labels, F.col("doc_id") == 1),
        packing.pack_documents(docs, f"{folder}/word_bpe_49k.json").filter("piece = 0"),
        urls.judge_urls(docs.withColumn("url", F.col("text")), urls.SITE_RULES, key="doc_id"),
    ]
    assert [r.count() for r in results] == [n] * len(results)


def test_whole_rows_come_back_with_their_columns(tables):
    docs, labels, _ = tables
    for result in (mixing.mix_sources(docs), jaccard.drop_near_copies(docs), pii.redact_documents(docs),
                   quality.keep_good(docs, labels)):
        assert result.columns == docs.columns
        result.count()


def test_archives_of_odd_pages(spark, tables):
    docs, _, n = tables
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a\r\nb").alias("url"), F.col("text").alias("html"), "digest")
    path = scratch_folder(spark, "archives")
    warc.write_archives(pages, path)
    assert warc.read_archives(spark, path).count() == n
