"""The prefix trie against one built from all beginnings of all conversations. All turns are made up for the tests."""

import hashlib
import random

import pytest

from regweave.llm.prefixes import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, path string, size int, said string"


def plain_trie(chats):
    """Nodes by brute force; ``chats`` has each conversation's turns in order."""
    members = {}
    for conv, said in chats.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(conv)
    out = set()
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(c for c in inside if len(chats[c]) == len(node)))
        out.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), sum(n[:-1] == node for n in members if n),
                 sum(n not in parents for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up(seed):
    rng = random.Random(seed)
    first = [("user", "hello"), ("user", "héllo"), (None, None), ("", ""), ("user:", "x"), ("user", ":x")]
    chats = {i: [rng.choice(first) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for i in rng.sample(range(-50, 2000), 250)}
    chats |= {3000 + i: first[:4] for i in range(700)}  # copies of one conversation, more than a range holds
    chats |= {4000 + i: [first[0], ("assistant", str(i))] for i in range(300)}  # a common first turn
    chats |= {5000: [("user", str(i % 7)) for i in range(1500)]}
    return chats


@pytest.mark.parametrize("ranges", [1, 2, 37])
def test_trie_has_all_beginnings(spark, ranges):
    chats = made_up(ranges)
    if ranges > 1:
        del chats[5000]  # brute force is slow on long conversations
    else:
        chats = {c: said[:60] for c, said in chats.items() if c < 200 or c == 5000}
    rows = [(c, i if i else None, *turn, "x", 1, "y") for c, said in chats.items() for i, turn in enumerate(said)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", None, None, None)], SCHEMA).repartition(3)
    nodes = prefix_trie(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long"), ranges)
    found = [tuple(r) for r in nodes.collect()]
    clean = {c: [(r or "", t or "") for r, t in said] for c, said in chats.items()}
    assert len(found) == len(set(found)) and set(found) == plain_trie(clean)


def test_long_conversations_in_several_ranges(spark):
    chats = {i: [("user", str(k % 5)) for k in range(1200 + i % 3)] for i in range(64)}
    turns = spark.createDataFrame([(c, i, *t, None, None, None) for c, said in chats.items() for i, t in enumerate(said)], SCHEMA)
    nodes = {r.depth: r for r in prefix_trie(turns, ranges=4).collect()}
    assert len(nodes) == 1203 and nodes[0].n_convs == nodes[1200].n_convs == 64 and nodes[1202].n_convs == 21
    assert nodes[0].saved_tokens == 63 * 1200 + 41 + 20 and nodes[0].n_leaves == 1
    ends = ",".join(str(c) for c in range(0, 64, 3))
    assert nodes[1200].ends_sha256 == hashlib.sha256(ends.encode()).hexdigest()


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
