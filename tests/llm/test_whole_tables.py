"""Results that must not depend on row order or column names, and the whole pipeline on a small table."""

import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from regweave.llm import jaccard, mixing, packing, pii, quality, toxicity, warc
from regweave.session import scratch_folder
from tests.compare import data_dir

SYLLABLES = ["ka", "lo", "mi", "tu", "re", "so", "é", "n", "st", "ra"]


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    return [spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet") for name in ("documents", "labels")]


def test_scores_do_not_depend_on_neighbours(tables):
    docs, labels = tables
    model = quality.train_quality(docs, labels)
    rows = [{(r.kept.doc_id, r.good, r.n_words) for r in quality.judge_quality(d, model).collect()}
            for d in (docs, docs.orderBy(F.xxhash64("doc_id")).repartition(7), docs.orderBy("text").coalesce(1))]
    assert len(rows[0]) == docs.count() and rows[0] == rows[1] == rows[2]


def test_long_texts_are_hashed_as_short_ones():
    import pyarrow as pa

    from regweave.llm import words
    rng = random.Random(2)
    text = prose(rng, 120_000) + " " + "x" * 700_000 + " end"
    long, = words.chunks(pa.array([text]))
    found = words.split_words(long)
    one_by_one = pa.array(text.split())
    assert found.hashes.tolist() == [h for t in words.chunks(one_by_one) for h in words.split_words(t).hashes.tolist()]


def test_rows_that_share_an_id_and_size_are_drawn_alike(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i // 40, prose(rng, 6), "ab"[i % 2]) for i in range(800)], "doc_id long, text string, source string")
    drawn = [sorted(r.text for r in mixing.mix_sources(d).collect()) for d in (docs, docs.repartition(5, "text"), docs.orderBy("text").coalesce(1))]
    assert drawn[0] == drawn[1] == drawn[2]


def test_targets_follow_the_weights(spark):
    sizes = spark.createDataFrame([(s, 10_000) for s in "dacb"] + [(None, 10_000)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.0, 2.0).collect()}
    # Weights 5, 2, 1, 5, 2 for a, b, c, d and null: a and d would get 16,667 of 50,000 words, which they can hold.
    assert {k: round(v) for k, v in targets.items()} == {"a": 16667, "b": 6667, "c": 3333, "d": 16667, None: 6667}


def test_columns_of_any_name(spark, tables):
    docs, labels = (t.withColumns({c: F.lit(1) for c in ("_key", "_least", "_id", "key", "row", "least", "paired")}) for t in tables)
    assert jaccard.drop_near_copies(docs).columns == docs.columns
    assert toxicity.score_toxicity(docs, labels, F.col("doc_id") % 5 == 1).count() == docs.count()


def test_rows_without_an_id_have_no_group(spark):
    text = "one two three four five six seven"
    groups = jaccard.similar_groups(spark.createDataFrame([(None, text), (4, text), (3, text)], "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.component_id) for r in groups) == [(0, None), (3, 3), (4, 3)]


def test_archives_of_large_pages_in_another_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rng = random.Random(5)
    pages = spark.createDataFrame([(i, f"http://a/{i}", prose(rng, 20_000)) for i in range(40)], "page_id long, url string, html string")
    path = scratch_folder(spark, "archives")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        warc.write_archives(pages.coalesce(1), path, file_bytes=1 << 20)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    sizes = [r.length for r in files.select("length").collect()]
    assert len(sizes) > 4 and max(sizes) < 1.5 * (1 << 20)
    date = re.search(rb"WARC-Date: (\S+)Z", files.first().content)[1].decode()
    assert abs(dt.datetime.fromisoformat(date) - dt.datetime.now(dt.UTC).replace(tzinfo=None)) < dt.timedelta(minutes=10)
    assert warc.read_archives(spark, path).count() == 40


def test_recall_of_personal_data(spark):
    """All names, numbers and secrets here are made up."""
    rng = random.Random(6)

    def digits(n):
        return "".join(rng.choices("0123456789", k=n))

    def card():
        own = "4" + digits(14)
        return own + next(d for d in "0123456789" if pii.luhn(own + d))

    planted = []
    for i in range(300):
        address, number = [str(rng.randint(1, 255)) for _ in range(4)], card()
        kinds = {"email": [f"user{i}@mail{i}.example.org", f"user{i} [at] mail{i}.example.org"], "ip": [".".join(address), "[.]".join(address)],
                 "card": [number, ".".join(number[k:k + 4] for k in range(0, 16, 4))], "phone": [f"+49 {digits(3)} {digits(7)}", f"({digits(3)}) 555-{digits(4)}"],
                 "secret": [f'token = "{rng.randbytes(20).hex()}"', f"password: {rng.randbytes(9).hex().title()}"]}
        kind = list(kinds)[i % 5]
        planted.append((i, prose(rng, 30) + " " + kinds[kind][i % 2] + " " + prose(rng, 30), kind))
    clean = [(1000 + i, f"{prose(rng, 20)} {rng.choice(['token of thanks', 'the secret is out', 'in 1999-2004', '12 300 400', 'at 10:30', 'v1.2.3'])} {prose(rng, 20)}", None)
             for i in range(300)]
    docs = spark.createDataFrame(planted + clean, "doc_id long, text string, kind string")
    found = {r.kept.doc_id: r for r in pii.find_personal_data(docs, pii.train_spans(docs)).collect()}
    for kind in pii.KINDS:
        own = [i for i, _, k in planted if k == kind]
        assert sum(kind in found[i].spans for i in own) >= 0.9 * len(own), kind
    assert sum(found[i].n_spans > 0 for i, *_ in clean) <= 0.02 * len(clean)


def test_many_candidates_take_linear_time():
    text = " ".join(f"{i:05}.{i % 97:04}.{i % 89:05}" for i in range(40_000))
    model = pii.SpanModel(pii.BoostedTrees(), 1.0, 5.0, (0.5,) * len(pii.KINDS))
    spans = sorted(model.more_spans(text, pii.strict_spans(text)), key=lambda s: s[1])
    assert len(spans) > 10_000 and all(a[2] <= b[1] for a, b in zip(spans, spans[1:], strict=False))


def test_pipeline_keeps_clean_documents_once(spark, tables):
    docs, _ = tables
    root, original = data_dir("sf0.001"), docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, before, root).cache()
        assert docs.columns == original.columns, name
        if name == "near_copies":
            groups = jaccard.similar_groups(before).select("component_id").distinct().count()
            assert docs.count() == groups
        if name in ("quality_rules", "near_copies"):
            assert docs.join(original, original.columns, "left_anti").isEmpty() and docs.count() > 0.5 * before.count()
        if name == "personal_data":
            assert docs.count() == before.count() and docs.filter(F.col("text").contains("@")).count() < 0.1 * before.filter(F.col("text").contains("@")).count() + 1
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    again = packing.tokenised_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2048)
    assert packed.count() == again.count() == corpus_pipeline.run(spark, root).count()
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert full.filter("n > 2048 or n != end").isEmpty()
