"""Chat formatting against an exact round trip. All turns are made up for the tests."""

import hashlib
import random
import time

import pytest
from pyspark.sql import functions as F

from regweave.llm.chats import END, ROLE, TEXT, chat_digests, chat_text, format_chats, learned_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, turns string, starts int, segments int"
PIECES = ["<", "|", "\\", ROLE, TEXT, END, "<\\|", "assistant", "\n", " ", "é", "𝄞", "", "$1", "</turn>"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    roles = ["user", "assistant", "assistant", "system", None, "<|end|>\\", ""]
    out = [(rng.choice([0, 1, 2, 3, 4, 5, 6, None]), rng.choice([None, *range(9)]), rng.choice(roles),
            rng.choice([None, "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 9)))])) for _ in range(300)]
    return out + out[:20]


def in_order(rows, conv):
    """The turns of a conversation as (role, text), with nulls first among turn numbers."""
    own = [(t is not None, t or 0, (r or "").encode(), (x or "").encode()) for c, t, r, x in rows if c == conv]
    return [(r.decode(), x.decode()) for _, _, r, x in sorted(own)]


def test_chats_turn_back_into_their_turns(spark, rows):
    turns = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(3)
    chats = format_chats(turns).select("conv_id", "segments", chat_text("segments").alias("chat"), learned_text("segments").alias("learned"))
    found = {r.conv_id: r for r in chats.withColumn("back", read_turns(F.col("chat"))).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, row in found.items():
        said = in_order(rows, conv)
        assert [(t.role, t.text) for t in row.back] == said
        assert row.learned == "".join(x for r, x in said if r == "assistant")
        assert row.chat == "".join(s.text for s in row.segments)
        changes = 1 + sum(a[0] != b[0] for a, b in zip(said, said[1:], strict=False))
        assert row.chat.count(ROLE) == row.chat.count(END) == changes and row.chat.count(TEXT) == len(said)


def test_digests_cover_what_was_said(spark, rows):
    found = {r.conv_id: r for r in chat_digests(spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)).collect()}
    for conv, row in found.items():
        said = in_order(rows, conv)
        learned = "".join(x for r, x in said if r == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(said), len(learned))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in said).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_no_python_runs_and_texts_move_once(spark):
    digests = chat_digests(spark.createDataFrame([], SCHEMA))
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan.replace("Scan ExistingRDD", "") and "InArrow" not in plan
    assert digests.count() == 0


def test_time_grows_in_proportion_to_a_conversation(spark):
    """A conversation of many turns, half of them by one speaker in a row, must not take quadratic time."""
    turns = spark.range(200_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("some words " * 5).alias("text"),
                                        F.when((F.col("id") % 2 == 0) | (F.col("id") > 100_000), "user").otherwise("assistant").alias("role"))
    begun = time.monotonic()
    row = chat_digests(turns).first()
    assert row.n_turns == 200_000 and row.loss_chars == 50_000 * 55
    assert time.monotonic() - begun < 60
