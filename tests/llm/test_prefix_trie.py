from __future__ import annotations

import hashlib
import random

import pytest

from formshift.llm import prefix_trie as trie
from formshift.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def _brute(rows, more=()):
    """Every node by walking each conversation's prefixes."""
    convs = {c: [] for c in more}
    for conv, turn, role, text in rows:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((role, text) for *_, role, text in sorted(turns)) for c, turns in convs.items()}
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    found = []
    for node, inside in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        children = [n for n in subtree if len(n) == len(node) + 1]
        leaves = [n for n in subtree if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in subtree)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n)
        ends = ",".join(map(str, sorted(c for c in inside if paths[c] == node)))
        found.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children),
                      len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=repr)


def _made_up(conversations, seed):
    """Chats made up for the test, most of which share their first turns; some are copies of each other."""
    pick, rows = random.Random(seed), []
    for conv in range(conversations):
        turns = [pick.choice(["hi", "hi", "hi", "why?", "é"]) for _ in range(pick.choice([1, 2, 3, 3, 9]))]
        if conv % 3 == 0:
            turns = ["hi", "copied"]
        rows += [(conv * 7 % 101, i, "user" if i % 2 else "assistant", text) for i, text in enumerate(turns)]
    return rows


@pytest.mark.parametrize("cells, rows_of_block", [(1 << 20, 1 << 14), (40, 1 << 14), (1 << 20, 3), (1, 1)])
def test_equals_brute_force_however_blocks_fall(spark, monkeypatch, cells, rows_of_block):
    monkeypatch.setattr(trie, "CELLS", cells)
    monkeypatch.setattr(trie, "ROWS", rows_of_block)
    rows = _made_up(90, 3)
    lonely = spark.createDataFrame([(500,), (501,), (1,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, TURNS), lonely)
    assert sorted(map(tuple, found.collect()), key=repr) == _brute(rows, (500, 501, 1))


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "b"), (2, 0, "", ""), (2, 5, "user", "b"), (3, 0, "user", "b"),
            (3, 0, "user", "b"), (None, 1, "user", "lost"), (-4, 2**40, "user", "é" * 100_000), (5, 0, "us", "erb")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS key", "2 AS shard", "3 AS sizes")
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=repr) == _brute(rows)
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_only_conversations_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    found = prefix_trie(none, spark.createDataFrame([(i,) for i in range(9)], "conv_id long")).collect()
    assert [tuple(r) for r in found] == _brute([], range(9))


def test_one_conversation_of_many_turns(spark):
    rows = [(c, i, "user", str(i)) for c in (1, 2) for i in range(3000)]
    found = prefix_trie(spark.createDataFrame(rows, TURNS))
    assert found.count() == 3001
    top = found.where("depth = 0").first()
    assert (top.n_convs, top.n_leaves, top.saved_tokens) == (2, 1, sum(len(str(i)) for i in range(3000)))
