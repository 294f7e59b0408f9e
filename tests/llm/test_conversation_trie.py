"""The trie against one built in memory. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from tracelake.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, first string, depth string, n string"


def plain_trie(paths):
    """The same rows from a dictionary of all beginnings."""
    members = {}
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv)
    rows = set()
    for top, convs in members.items():
        below = [p for p in members if p[: len(top)] == top]
        inner = {p[:-1] for p in members if p}
        ends = ",".join(map(str, sorted(c for c in convs if len(paths[c]) == len(top))))
        rows.add((
            min(convs), len(top), min(members[top[:-1]]) if top else None, len(convs), sum(len(p) == len(top) + 1 for p in below),
            sum(p not in inner for p in below), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def test_trie_equals_one_in_memory(spark):
    rng = random.Random(5)
    paths = {}
    for conv in range(0, 9000, 45):
        start = paths[rng.choice(list(paths))] if paths and rng.random() < 0.8 else ()
        start = start[: rng.randint(0, len(start))]
        paths[conv] = start + tuple((rng.choice(["user", ""]), rng.choice(["ä", "b", "cc", "日本", ""])) for _ in range(rng.choice([0, 0, 1, 2, 5, 11])))
    rows = []
    for conv, path in paths.items():
        for k, (role, text) in enumerate(path):
            rows.append((conv, k if k else None, role or None, text or None, "x", "y", "z"))
    rng.shuffle(rows)
    rows.append((None, 1, "user", "of nobody", "x", "y", "z"))
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    for block in (1, 3, 4):
        assert {tuple(r) for r in prefix_trie(turns, ids, block).collect()} == plain_trie(paths)


def test_repeated_turns_count_each_time_and_empty_tables_give_nothing(spark):
    turns = spark.createDataFrame([(7, 1, "user", "hi", "", "", "")] * 2 + [(8, 1, "user", "hi", "", "", "")], TURNS)
    hi = ("user", "hi")
    assert {tuple(r) for r in prefix_trie(turns).collect()} == plain_trie({7: (hi, hi), 8: (hi,)})
    assert prefix_trie(turns.limit(0)).count() == 0
    alone = prefix_trie(turns.limit(0), spark.createDataFrame([(3,), (2,)], "conv_id long")).collect()
    assert {tuple(r) for r in alone} == plain_trie({2: (), 3: ()})
