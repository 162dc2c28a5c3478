import random

import numpy as np
import pytest
import xxhash

from tests.llm.documents import documents, odd_rows, sentence
from tidemark.llm.components import connected_components
from tidemark.llm.simhash_groups import keep_one_of_each_group, link_fingerprints, near_duplicate_groups, simhash


def plain_simhash(text: str) -> int:
    """The majority of each bit, counted one by one."""
    words = text.split()
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int], radius: int) -> dict[int, int]:
    group = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= radius and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {v: low if g == high else g for v, g in group.items()}
    return group


def test_fingerprints_equal_a_plain_statement():
    rng = random.Random(13)
    for n in range(0, 60):
        text = sentence(rng, n)
        assert simhash(text.upper(), 3) % 2**64 == plain_simhash(text)


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_links_connect_exactly_what_is_in_reach(spark, radius):
    rng = random.Random(14)
    values = {0, 2**63, 2**64 - 1}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 12)):
            values.add(value)
            for _ in range(rng.randrange(1, radius + 3)):
                value ^= 1 << rng.randrange(64)
    signed = lambda v: v - 2**64 if v >= 2**63 else v
    table = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    roots = {row.node: row.root for row in connected_components(link_fingerprints(table, radius)).collect()}
    together = lambda groups: {frozenset(v for v in groups if groups[v] == g) for g in groups.values()}
    assert together({signed(v): roots.get(signed(v), signed(v)) for v in values}) == together({signed(v): g for v, g in plain_groups(sorted(values), radius).items()})


def test_a_long_chain_is_one_component(spark):
    order = np.random.default_rng(1).permutation(200).tolist()
    edges = spark.createDataFrame(list(zip(order, order[1:])), "node long, root long")
    assert {tuple(row) for row in connected_components(edges).select("node", "root").collect()} == {(n, 0) for n in range(1, 200)}


def test_odd_rows_have_groups(spark):
    docs = documents(spark, odd_rows())
    groups = near_duplicate_groups(docs).collect()
    assert len(groups) == len(odd_rows())
    by_id = {row.doc_id: (row.fingerprint, row.component_id) for row in groups}
    assert by_id[3] == by_id[4] == by_id[5] == (0, 3)
    assert by_id[1] == by_id[2] and by_id[2][1] == 1
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_exactly_one_row_of_each_group_stays(spark):
    rng = random.Random(16)
    a, b, c, d = (sentence(rng, 50) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (2, b), (3, b), (3, b), (None, c), (None, c), (1, d)]
    docs = documents(spark, [(*row, "en", "a") for row in rows])
    kept = [(row.doc_id, row.text) for row in keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (None, c), (1, d)], key=str)
