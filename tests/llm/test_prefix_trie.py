import hashlib
import random
from collections import defaultdict

import pytest

from tidemark.llm.prefix_trie import describe_nodes, encode_turns, gather_turns

COLUMNS = "conv_id long, turns array<struct<role: string, text: string>>"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes, by listing every beginning of every conversation."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = {node: [other for other in members if len(other) == len(node) + 1 and other[: len(node)] == node] for node in members}

    def below(node: tuple) -> list[tuple]:
        return [node, *(other for child in children[node] for other in below(child))]

    found = set()
    for node, own in members.items():
        under = below(node)
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in under if other)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[other] for other in under)
        found.add((min(own), len(node), parent, len(own), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def random_conversations(rng: random.Random, n: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations that often begin alike; some are equal and some have no turns."""
    found: dict[int, list[tuple[str, str]]] = {}
    for conv_id in rng.sample(range(200_000), n):
        head = rng.choice(list(found.values())) if found and rng.random() < 0.7 else []
        added = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "é", "ok", "well then"])) for _ in range(rng.randrange(4))]
        found[conv_id] = head[: rng.randrange(len(head) + 1)] + added if rng.random() < 0.9 else head
    return found


@pytest.mark.parametrize("shard_turns", [1, 12, 1 << 18])
def test_nodes_equal_a_plain_statement(spark, shard_turns):
    rng = random.Random(51)
    for n in (1, 2, 150):
        conversations = random_conversations(rng, n)
        nodes = describe_nodes(encode_turns(spark.createDataFrame(list(conversations.items()), COLUMNS)), shard_turns)
        rows = [tuple(r) for r in nodes.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == plain_nodes(conversations)


def test_many_equal_conversations_and_a_long_one(spark):
    same, long = [("user", "hi"), ("assistant", "hello")], [("user", str(i)) for i in range(3000)]
    table = spark.range(200_000).selectExpr("id * 3 as conv_id", "array(struct('user' as role, 'hi' as text), struct('assistant' as role, 'hello' as text)) as turns")
    table = table.union(spark.createDataFrame([(1, same[:1] + long)], COLUMNS))
    rows = {(r["conv_id"], r["depth"]): r for r in describe_nodes(encode_turns(table)).collect()}
    assert len(rows) == 3 + 3000
    assert rows[0, 2]["ends_sha256"] == hashlib.sha256(",".join(str(3 * i) for i in range(200_000)).encode()).hexdigest()
    assert rows[0, 0][2:7] == (None, 200_001, 1, 2, 200_000 * 2 + 199_999 * 5)
    assert rows[1, 3001][2:7] == (1, 1, 0, 1, 0)


def test_odd_rows(spark):
    rows = [(1, 1, "user", "b"), (1, None, "system", "a"), (1, 1, "user", "b"), (2, 0, None, None), (None, 0, None, None), (None, 0, "user", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "'own' as turns", "'own' as path", "1 as depth")
    found = [tuple(r)[:7] for r in describe_nodes(encode_turns(gather_turns(table))).collect()]
    assert sorted(found, key=str) == sorted(
        [(1, 0, None, 3, 2, 2, 0), (1, 1, 1, 1, 1, 1, 0), (1, 2, 1, 1, 1, 1, 0), (1, 3, 1, 1, 0, 1, 0), (2, 1, 1, 2, 1, 1, 0), (None, 2, 2, 1, 0, 1, 0)], key=str
    )
    nothing = spark.createDataFrame([(5, None), (6, [])], COLUMNS)
    assert [tuple(r)[:7] for r in describe_nodes(encode_turns(nothing)).collect()] == [(5, 0, None, 2, 0, 1, 0)]
    assert describe_nodes(encode_turns(nothing.where("false"))).count() == 0
