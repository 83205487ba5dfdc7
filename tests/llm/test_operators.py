"""Each operator against a brute-force version, an exact round trip or held-out rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from regweave.llm import fingerprints, jaccard, mixing, packing, pii, quality, tokens, toxicity, urls, warc
from regweave.llm.classify import fit_dense, fit_table
from regweave.llm.words import chunks
from regweave.session import scratch_folder

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("n", "st", "ra", "pel", "vi", "dum")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_url_rules_match_prefixes_of_hosts_and_subdomains():
    cases = {"https://Sub.Example.net/en/1?q": "example.net/en/", "http://notexample.com/de/": None, "http://a.org/fr": None,
             "http://a.org/fr/x#y": "org/fr/", "http://x.com/b.net/": None, "http://b.net": None, "http://b.net/": "net/", "b.net/": None}
    rules = sorted(urls.SITE_RULES, key=lambda r: -len(str(r)))
    split = [re.match(r"(?s).*?://([^/?#]*)([^?#]*)", u) for u in cases]
    found = urls.GlobAutomaton([r.glob for r in rules]).first_match(["." + (m[1].lower() + m[2] if m else "") for m in split])
    assert [str(rules[i]) if i >= 0 else None for i in found] == list(cases.values())


def test_many_globs_match_as_regular_expressions_do():
    rng = random.Random(5)
    patterns = ["".join(rng.choice(["a", "b", "/", "*", "**", "?", "é"]) for _ in range(rng.randint(1, 7))) for _ in range(80)]
    texts = ["".join(rng.choice("ab/é") for _ in range(rng.randint(0, 9))) for _ in range(400)] + ["a" * 3000]
    forms = [re.compile(re.sub(r"\*\*+\*?|\*|\?", lambda m: {"*": "[^/]*", "?": "[^/]"}.get(m[0], ".*"), p), re.DOTALL) for p in patterns]
    expected = [next((i for i, f in enumerate(forms) if f.fullmatch(t)), -1) for t in texts]
    assert urls.GlobAutomaton(patterns).first_match(texts).tolist() == expected


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, prose(rng, rng.randint(1, 60)), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(900)],
                                 "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs).join(docs, "doc_id").toPandas()
    assert plan["copies"].max() <= 2
    again = mixing.plan_mix(docs.repartition(7)).toPandas().set_index("doc_id")["copies"]
    assert again.sort_index().tolist() == plan.set_index("doc_id")["copies"].sort_index().tolist()
    total = plan["size"].sum()
    targets = {}
    for source, rows in plan.groupby("source", dropna=False):
        target, size = rows["target"].iloc[0], rows["size"].sum()
        assert size == rows["source_size"].iloc[0] and target <= 2 * size + 1e-6
        assert abs((rows["size"] * rows["copies"]).sum() - target) <= 60
        targets[source] = target
    assert sum(targets.values()) == pytest.approx(1.5 * total)


def test_token_counts_come_from_the_cache(spark):
    docs = spark.createDataFrame([(1, "Hello  <s> world"), (2, None), (3, "Hello  <s> world"), (4, "x" * 5000)], "doc_id long, text string")
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), scratch_folder(spark, "counts")
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=path)
    expected = {r.doc_id: len(library.encode(r.text or "")) for r in docs.collect()}
    for _ in range(2):
        assert {r.doc_id: r.n_tokens for r in tokens.count_tokens(docs, path, cache).collect()} == expected
        assert spark.read.parquet(cache).count() == 3


def test_pieces_have_the_tokenizers_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        model = file.read()
    from tokenizers import Tokenizer
    library, encoder, rng = Tokenizer.from_buffer(model), packing.WordEncoder(model), random.Random(3)
    parts = ["a", "B", "'s", "’", "é", "≠", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", " ", "\n", " ", "23", ".", "!!", "”", "İ", "日本", "endoftext"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    (group,) = chunks(pa.array(texts))
    ids, bounds = encoder.ids(group)
    assert all(ids[a:b].tolist() == library.encode(t, add_special_tokens=False).ids
               for a, b, t in zip(bounds[:-1], bounds[1:], texts, strict=True))


@pytest.mark.parametrize("seed", range(12))
def test_sequences_hold_every_piece_once_without_gaps(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.choice([8, 64, 2048]))
    lengths = np.sort(np.minimum(capacity, rng.lognormal(np.log(capacity) - 1.5, 1, 2000).astype(int) + 1))[::-1]
    rows = defaultdict(list)
    for first, n, sequence, offset in packing.plan_sequences(np.bincount(lengths, minlength=capacity + 1), capacity):
        for i in range(n):
            rows[sequence + i].append((offset, first + i))
    assert sorted(p for r in rows.values() for _, p in r) == list(range(len(lengths)))
    for places in rows.values():
        end = 0
        for offset, piece in sorted(places):
            assert offset == end
            end += lengths[piece]
        assert end <= capacity
    assert len(rows) <= 1.03 * lengths.sum() / capacity + 2


def test_packed_pieces_cover_each_document(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, prose(rng, rng.choice([0, 5, 40, 900]))) for i in range(60)], "doc_id long, text string")
    packed = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), length=128).toPandas()
    for _, pieces in packed.sort_values("piece").groupby("doc_id"):
        assert pieces["start"].tolist() == [128 * i for i in range(len(pieces))]
        assert (pieces["length"].iloc[:-1] == 128).all()
    empty = packed[packed["doc_id"].isin([r.doc_id for r in docs.filter("text = ''").collect()])]
    assert (empty["ids_crc32"] == zlib.crc32(bytes(4))).all()


def test_neighbours_are_edited_and_compared(spark):
    rng = random.Random(4)
    texts = {i: prose(rng, rng.randint(0, 80)) for i in range(50)}
    rows = {r.doc_id: r for r in fingerprints.compare_neighbours(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    for i, text in texts.items():
        after = texts[(i - 1) % 50]
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].fingerprint == fingerprints.fingerprint(text)
        assert rows[i].near_next == fingerprints.likeness(fingerprints.fingerprint(text), fingerprints.fingerprint(after))
    assert fingerprints.likeness(rows[7].fingerprint, rows[7].fingerprint) == 1


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(6)
    passage, texts = prose(rng, 60), []
    for _ in range(25):
        base = prose(rng, rng.randint(3, 120)).split()
        for _ in range(rng.randint(1, 12)):
            copy = [w if rng.random() > 0.02 else "Changed" for w in base]
            texts.append(" ".join(copy + (passage.split() if rng.random() < 0.3 else [])))
    texts += ["", "two words", "TWO\twords", None]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = jaccard.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_copies_link_through_members_far_from_the_centre(spark):
    rng = random.Random(31)
    texts = []
    for chain in range(6):
        words = [f"w{chain}x{i}" for i in range(700)]
        starts = [round(i * 24 + rng.uniform(-3, 3)) for i in range(12)]
        texts += [" ".join(words[max(0, at):max(0, at) + 200]) for at in starts]
        # Copies of one text, each with a few words of its own at the end.
        texts += [" ".join(words[100:300 - n] + [f"own{chain}x{n}x{i}" for i in range(n)]) for n in range(1, 34, 3)]
    rng.shuffle(texts)
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = jaccard.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_different_texts_with_one_id_are_kept(spark):
    rng = random.Random(17)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(1, a), (5, a + " end"), (5, b), (5, b), (6, c), (6, None), (None, c)]
    kept = jaccard.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (5, b), (6, c), (6, None), (None, c)])


def test_quality_counts_and_held_out_labels(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(w + ("!!" if i % 3 == 0 else "") for w in prose(rng, 80).split())) for i in range(400)]
    rows += [(900, "a b\n\n# c d\na b\n  \na b"), (901, " ".join([prose(random.Random(8), 10)] * 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    found = {r.kept.doc_id: r for r in quality.judge_quality(docs, quality.train_quality(docs, labels)).collect()}
    assert np.mean([found[i].kept_by_rules == (i % 3 > 0) for i in range(300, 400)]) > 0.95
    assert [found[900][c] for c in quality.COUNTS] == [9, 9, 1, 2, 0]
    assert found[901].n_repeat_words == 30 and found[901].base_failed


def test_toxic_words_are_learned(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 60) + (" rotten fool " + prose(rng, 20) if i % 4 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(500)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, labels, F.col("doc_id") % 5 == 1).filter("doc_id >= 500").collect()
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in found]) > 0.95


def test_words_pairs_and_words_before_are_counted_exactly(spark):
    rng = random.Random(12)
    rows = [(i, " ".join(f"w{min(int(rng.expovariate(0.004)), 3000)}" for _ in range(200)), int(i % 3 == 0)) for i in range(120)]
    words, pairs, before = Counter(), Counter(), defaultdict(set)
    for _, text, toxic in rows:
        own = text.split()
        words.update((w, toxic) for w in own)
        pairs.update((a, b, toxic) for a, b in zip(own[:-1], own[1:], strict=True))
        for a, b in zip(own[:-1], own[1:], strict=True):
            before[b].add(a)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    units = toxicity.count_units(docs, docs).collect()
    names = {w for w, _ in words}
    assert max(map(len, before.values())) > 64
    assert Counter((r.ordinary, r.toxic, r.follows) for r in units if not r.is_pair) == Counter(
        (words[w, 0], words[w, 1], len(before[w])) for w in names)
    often = {(a, b) for (a, b, _), n in pairs.items() if n > toxicity.DISCOUNT}
    assert Counter((r.ordinary, r.toxic) for r in units if r.is_pair) == Counter((pairs[*p, 0], pairs[*p, 1]) for p in often)


def test_joined_words_count_as_much_as_sent_ones(spark):
    rng = random.Random(13)
    rows = [(i, prose(rng, 40) + (" rotten fool" if i % 4 == 0 else "")) for i in range(300)] + [(None, "rotten fool"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(250)], "doc_id long, toxic int")
    few, all_sent = (sorted((r.doc_id or -1, r.score) for r in toxicity.score_toxicity(
        docs, labels, F.col("doc_id") % 5 == 1, sent=n).collect()) for n in (20, 100_000))
    assert np.allclose(few, all_sent)


def test_rows_beyond_the_calibration_limit_are_counted(spark):
    rng = random.Random(14)
    docs = spark.createDataFrame([(i, prose(rng, 40) + (" rotten fool" if i % 4 == 0 else "")) for i in range(500)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, labels, F.lit(True), limit=100).filter("doc_id >= 400").collect()
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in found]) > 0.95


def test_pairs_of_words_are_counted_in_every_labelled_document(spark):
    docs = spark.range(20_500).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), (F.col("id") % 2).cast("int").alias("toxic"))
    pairs = toxicity.count_units(docs, docs).filter("is_pair").collect()
    assert [(r.ordinary, r.toxic) for r in pairs] == [(10_250, 10_250)]


def test_weights_fitted_on_a_table_equal_those_of_arrays(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 2))
    y = (x[:, 0] + rng.normal(size=600) > 0.3).astype(int)
    rows = spark.createDataFrame([(*map(float, a), int(b)) for a, b in zip(x, y, strict=True)], "a double, b double, label int")
    assert np.allclose(fit_table(rows.repartition(3)), fit_dense(x, y), atol=1e-6)
    assert np.allclose(fit_table(rows.filter("label = 1")), fit_dense(x[y == 1], y[y == 1]))
    assert np.allclose(fit_table(rows.limit(0)), fit_dense(x[:0], y[:0]))


def test_repeated_payloads_become_revisits(spark):
    big, small = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 1000, "short"
    pages = [(1, "u", big), (2, "u", big), (3, "u", big + "y"), (4, None, small), (5, "u", small), (6, "u", None), (9, "u", big)]
    path = scratch_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, records_per_file=2)
    found = {int(r.page_id): r for r in warc.read_archives(spark, path).collect()}
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: "9", 2: "9"}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())


def test_strict_spans_equal_plain_patterns():
    """The texts are random strings, not real addresses or numbers."""
    rng = random.Random(10)
    parts = ["1", "25", "300", "0", " ", "-", ".", "+", "(", ")", "@", "a", "B_", "é", "\n", "4111111111111111", "a@b.c"]
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    valid = (lambda s, d: True, lambda s, d: all(int(p) <= 255 for p in s.split(".")),
             lambda s, d: 13 <= len(d) <= 19 and pii.luhn(d), lambda s, d: 9 <= len(d) <= 15)
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 20)))
        assert pii.strict_spans(text) == [(k, *m.span()) for k, p in enumerate(patterns) for m in re.finditer(p, text)
                                          if valid[k](m[0], re.sub("[^0-9]", "", m[0]))]


def test_loose_forms_are_found_and_redacted(spark):
    """Addresses and numbers are made up for the test."""
    rng, names, hosts = random.Random(11), ["jo", "k.b7", "lee.ann", "x_1"], ["example.org", "mail.example.com", "m2.example.net"]
    rows = []
    for i in range(300):
        card = "4" + "".join(rng.choice("0123456789") for _ in range(14))
        card += next(d for d in "0123456789" if pii.luhn(card + d))
        rows.append((i, f"{prose(rng, 5)} +1 (499) 555-{rng.randint(1000, 9999)} or {rng.choice(names)}@{rng.choice(hosts)} {prose(rng, 3)} {card} or 10.0.{i % 250}.7 end"))
    docs = spark.createDataFrame([*rows, (999, "write to ann.lee [at] example.org soon, in 2019 or 2020")], "doc_id long, text string")
    redacted = {r.doc_id: r.text for r in pii.redact_documents(docs).collect()}
    assert redacted[999] == "write to <email> soon, in 2019 or 2020"
    assert Counter(re.findall(r"<\w+>", redacted[5])) == Counter(["<phone>", "<email>", "<card>", "<ip>"])


def test_rare_finds_among_many_numbers_are_learned_from(spark):
    """Addresses are made up for the test."""
    rng = random.Random(15)
    rows = [(i, f"{prose(rng, 5)} in {rng.randint(1900, 2020)} for {rng.randint(10, 99)}") for i in range(6000)]
    rows += [(9000, " ".join(f"{prose(rng, 2)} name{i}@mail{i % 7}.example.org" for i in range(200)) + " at 10.0.3.7")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(r.kind for r in pii.strict_finds(docs, 100).collect()) == {0: 100, 1: 1}
    text = "write to ann.lee [at] example.org soon"
    assert pii.train_spans(docs, 100).more_spans(text, []) == [(0, 9, 33)]


def test_national_phone_numbers_are_found(spark):
    """Numbers are made up for the test."""
    rng = random.Random(16)
    rows = [(i, f"{prose(rng, 4)} +1 ({rng.randint(200, 989)}) 555-{rng.randint(1000, 9999)} {prose(rng, 4)}") for i in range(400)]
    model = pii.train_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    for number in ("212-555-0187", "(212) 555-0187", "212.555.0187"):
        assert model.more_spans(f"kan lost {number} mira", []) == [(3, 9, 9 + len(number))]
    for other in ("2019-05-12", "1990-2003", "12.05.2019", "in 2019 or 2020"):
        assert model.more_spans(f"kan lost {other} mira", []) == []
