import random
from collections import defaultdict

import pytest

from tests.llm.documents import documents, odd_rows, sentence
from tidemark.llm.source_mixing import mix_documents, mix_sizes, water_fill


def plain_targets(sizes: dict, weights: dict, share: float, epochs: float) -> dict:
    """Clamp what is too full and share the rest by weight, until nothing is."""
    total, clamped = share * sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in clamped]
        rest = total - sum(clamped.values())
        targets = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s: epochs * sizes[s] for s in free if targets[s] > epochs * sizes[s]}
        if not over:
            return clamped | targets
        clamped |= over


@pytest.mark.parametrize("share", [0.3, 1.0, 1.5, 1.9, 2.5])
def test_targets_equal_repeated_clamping(spark, share):
    rng = random.Random(9)
    sizes = {f"s{i}": rng.randrange(1, 1000) for i in range(12)} | {"none": 0}
    weights = {s: rng.randrange(1, 6) for s in sizes}
    table = spark.createDataFrame([([s], sizes[s], weights[s]) for s in sizes], "key array<string>, source_size long, weight int")
    got = {row["key"][0]: row.target for row in water_fill(table, share, 2).collect()}
    assert got == pytest.approx(plain_targets(sizes, weights, share, 2))


@pytest.mark.parametrize("share", [0.4, 1.5])
def test_sources_end_within_half_a_document_and_reruns_agree(spark, share):
    rng = random.Random(10)
    rows = [(i, sentence(rng, rng.randrange(1, 200)).replace(". ", ".\n"), "en", rng.choice(["a", "a", "a", "b", "c", None])) for i in range(300)]
    docs = documents(spark, rows)
    mixed = mix_sizes(docs, share).collect()
    source = {row[0]: row[3] for row in rows}
    taken, target = defaultdict(int), {}
    for row in mixed:
        assert row.taken in (0, row.size, 2 * row.size)
        taken[source[row.doc_id]] += row.taken
        target[source[row.doc_id]] = row.target
    assert all(abs(taken[s] - target[s]) <= 101 for s in target) and any(taken[s] > 0 for s in target)
    assert sorted(mixed) == sorted(mix_sizes(docs.repartition(7), share).collect())

    texts = {row[0]: row[1] for row in rows}
    copies = defaultdict(int)
    for row in mix_documents(docs, share).collect():
        assert row.text == texts[row.doc_id]
        copies[row.doc_id] += len(row.text.split())
    assert copies == {row.doc_id: row.taken for row in mixed if row.taken}


def test_odd_rows_are_mixed(spark):
    docs = documents(spark, odd_rows())
    mixed = mix_sizes(docs).collect()
    assert len(mixed) == len(odd_rows())
    assert {row.taken for row in mixed if row.doc_id in (3, 4, 5)} == {0}
    assert len({row.taken for row in mixed if row.doc_id == 1}) == 1
    assert mix_documents(docs).columns == docs.columns
    assert mix_sizes(documents(spark, [])).count() == mix_documents(documents(spark, [])).count() == 0
