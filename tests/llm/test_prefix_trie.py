"""The tree of shared beginnings against plain Python."""

import collections
import hashlib
import random

import pytest

from clickflow.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, size int"


def chats(seed):
    """Conversations made up for the test, which often continue or repeat one another."""
    draw, found = random.Random(seed), {}
    for i in range(150):
        start = found[draw.randrange(i)] if i and draw.random() < 0.7 else []
        found[i] = start[:draw.randint(0, len(start))] + [(draw.choice([None, "user", "bot"]), draw.choice([None, "", "a", "é" * 9])) for _ in range(draw.choice([0, 1, 2, 7]))]
    found |= {1000 + i: [("user", "hello")] for i in range(100)} | {2000: [("user", "hello")] * 300}
    return found


def expected(chats):
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for i, turns in sorted(chats.items()):
        path = tuple((r or "", t or "") for r, t in turns)
        for d in range(len(path) + 1):
            members[path[:d]].append(i)
        ends[path].append(i)
    children, leaves, saved = collections.Counter(p[:-1] for p in members if p), collections.Counter(), collections.Counter()
    for p in members:
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
    return sorted((members[p][0], len(p), members[p[:-1]][0] if p else -1, len(members[p]), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p in members)


@pytest.mark.parametrize("run_turns", [1, 40, 10_000])
def test_beginnings_match_plain_python(spark, run_turns):
    made = chats(run_turns)
    rows = [(i, n if n else None, role, text, "x", 1) for i, turns in made.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "hello", "x", 1)], SCHEMA).repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that beginnings meet across tasks
    try:
        found = prefix_trie(turns, spark.createDataFrame([(i,) for i in made], "conv_id long"), run_turns).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in found) == expected(made)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
