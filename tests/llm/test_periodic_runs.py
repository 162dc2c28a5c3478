import hashlib
import random

import numpy as np

from tests.llm.documents import documents, odd_rows, sentence
from tidemark.llm.periodic_runs import find_runs, periodic_runs, restore, squared_differences, summarize_runs, transform


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs (start, length, period), by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                # A stretch with a smaller period has been found before.
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words: list[str]) -> str:
    dropped = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def random_words(rng: random.Random) -> list[str]:
    """Words of a small vocabulary with periodic stretches, some with a changed word."""
    words = [rng.choice("abcd") for _ in range(rng.randrange(30))]
    for _ in range(rng.randrange(5)):
        part = [rng.choice("abcdef"[: rng.randrange(1, 7)]) for _ in range(rng.randrange(1, 25))]
        words += (part * 12)[: rng.randrange(1, 9 * len(part))]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "x"
    return words


def test_transforms_restore_and_difference_sums_are_exact():
    values = np.random.default_rng(3).integers(1000, size=200, dtype=np.uint64)
    rows = values[:192].reshape(3, 64)
    assert (restore(transform(rows)) == rows).all()
    starts = np.array([0, 5, 31])
    plain = [[sum((int(values[s + j]) - int(values[s + d + j])) ** 2 for j in range(16)) for d in range(1, 17)] for s in starts]
    assert squared_differences(values, starts, 16).tolist() == plain


def test_runs_equal_a_plain_search():
    rng = random.Random(31)
    for _ in range(400):
        words = random_words(rng)
        numbers = {w: n for n, w in enumerate(dict.fromkeys(words))}
        runs = find_runs(np.array([numbers[w] for w in words], np.int64), len(words))
        assert [(s, e - s, p) for s, e, p in runs.tolist()] == plain_runs(words), words


def test_texts_are_searched_apart_and_collapsed(spark):
    rng = random.Random(32)
    texts = [" \n".join(random_words(rng)) for _ in range(300)] + ["a a a a a", "a", "a a a a a a", "to be " * 4, "to be " * 50_000]
    docs = documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])
    for row in periodic_runs(docs).collect():
        words = texts[row["doc_id"]].split()
        if len(words) < 1000:
            assert [tuple(r) for r in row["runs"]] == plain_runs(words)
            assert row["collapsed"] == plain_collapse(words)
        else:
            assert [tuple(r) for r in row["runs"]] == [(0, 100_000, 2)] and row["collapsed"] == "to be"
        assert row["n_words"] == len(words)


def test_summary_names_the_longest_run(spark):
    text = "a a a a a a x b b b b b b y c d c d c d c d"
    row = summarize_runs(periodic_runs(documents(spark, [(1, text, "en", "a")]))).first()
    assert row[1:6] == (3, 14, 8, 2, 4000)
    assert row["runs_sha256"] == hashlib.sha256(b"0,6,1\n7,6,1\n14,8,2\n").hexdigest()
    assert row["collapsed_sha256"] == hashlib.sha256(b"a x b y c d").hexdigest()
    tied = summarize_runs(periodic_runs(documents(spark, [(1, "a a a a a a x b b b b b b", "en", "a")]))).first()
    assert tied[1:6] == (2, 0, 6, 1, 6000)


def test_odd_texts(spark):
    rows = summarize_runs(periodic_runs(documents(spark, odd_rows()))).collect()
    assert len(rows) == len(odd_rows())
    nothing = hashlib.sha256(b"").hexdigest()
    empty = [r for r in rows if r["doc_id"] in (3, 4, 5)]
    assert all(r[1:] == (0, None, None, None, None, nothing, nothing) for r in empty) and len(empty) == 3
    assert periodic_runs(documents(spark, []).where("false")).count() == 0


def test_a_period_of_thousands_of_words():
    numbers: dict[str, int] = {}
    part = [numbers.setdefault(w, len(numbers)) for w in sentence(random.Random(33), 5000).split()]
    once = list(range(len(numbers), len(numbers) + 1000))
    words = np.array(once + part * 4 + once[::-1])
    assert [1000, 21_000, 5000] in find_runs(words, len(words)).tolist()
