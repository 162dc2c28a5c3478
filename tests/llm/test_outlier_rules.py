import random
import re
from collections import Counter

import numpy as np

from tests.llm.documents import documents, odd_rows, sentence
from tidemark.llm.outlier_rules import SIZE, SMALLEST_SPREAD, SUBSET, estimate_groups, judge_texts
from tidemark.llm.text_stats import count_text


def plain_counts(text):
    """The base counts stated word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated)


def test_counts_equal_a_plain_statement():
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "é", " ", " ", "\n", " ", "\x1f", "#", "|", "\U0001f600"]) for _ in range(rng.randrange(120)))
        assert count_text(text)[:5] == plain_counts(text)
    assert count_text(None)[:5] == (0, 0, 0, 0, 0)


def test_texts_unlike_their_peers_are_rejected(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng), "en", "a") for i in range(120)]
    shouting = [(1000 + i, sentence(rng).upper().replace(" ", "!! "), "en", "a") for i in range(6)]
    symbols = [(2000 + i, sentence(rng).replace(" ", "### "), "en", "a") for i in range(6)]
    kept = {row.doc_id: row.kept for row in judge_texts(documents(spark, rows + shouting + symbols)).select("doc_id", "kept").collect()}
    assert all(kept[i] for i in range(120))
    assert not any(kept[row[0]] for row in shouting + symbols)


def test_odd_rows_have_defined_verdicts(spark):
    judged = judge_texts(documents(spark, odd_rows())).select("doc_id", "n_words", "base_failed", "kept").collect()
    assert len(judged) == len(odd_rows())
    verdicts = {row.doc_id: (row.n_words, row.base_failed, row.kept) for row in judged}
    assert verdicts[3] == verdicts[4] == verdicts[5] == (0, True, False)
    assert verdicts[2] == (40, False, True)
    assert judge_texts(documents(spark, [])).count() == 0


def plain_least_determinant(x: np.ndarray, rng: np.random.Generator) -> float:
    """The smallest log determinant that many random starts lead to."""
    best = np.inf
    for _ in range(150):
        chosen = x[rng.choice(len(x), SIZE + 1, replace=False)]
        for _ in range(25):
            covariance = np.cov(chosen.T, bias=True) + np.eye(SIZE) * SMALLEST_SPREAD**2
            away = x - chosen.mean(axis=0)
            distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away)
            chosen = x[distance <= np.sort(distance)[int(np.ceil(SUBSET * len(x))) - 1]]
        best = min(best, np.linalg.slogdet(np.cov(chosen.T, bias=True) + np.eye(SIZE) * SMALLEST_SPREAD**2)[1])
    return best


def test_estimates_come_close_to_the_smallest_determinant(spark):
    rng = np.random.default_rng(91)
    groups = {}
    for n in range(6):
        mixing, junk = rng.normal(size=(SIZE, SIZE)), rng.normal(size=SIZE) * 12
        groups[f"g{n}"] = np.concatenate([rng.normal(size=(160, SIZE)) @ mixing, rng.normal(size=(40, SIZE)) * 0.3 + junk])
    rows = [([name, None, "source"], row.tolist()) for name, x in groups.items() for row in x]
    found = estimate_groups(spark.createDataFrame(rows, "peers array<string>, x array<double>")).collect()
    assert len(found) == len(groups)
    for row in found:
        x = groups[row["peers"][0]]
        assert row["log_determinant"] <= plain_least_determinant(x, rng) + 0.1
        # The centre is that of the ordinary texts, whatever the junk does.
        assert np.abs(np.array(row["center"]) - x[:160].mean(axis=0)).max() < 1


def test_a_null_source_is_not_the_group_of_small_sources(spark):
    rng = random.Random(92)
    rows = [(i, sentence(rng), "en", None) for i in range(60)] + [(100 + i, sentence(rng).upper(), "en", "tiny") for i in range(10)]
    rows += [(200 + i, sentence(rng), "de", "a") for i in range(20)]
    peers = {row.doc_id: row.peers for row in judge_texts(documents(spark, rows)).select("doc_id", "peers").collect()}
    assert {tuple(peers[i]) for i in range(60)} == {("en", None, "source")}
    assert {tuple(peers[row[0]]) for row in rows[60:]} == {(None, None, "all")}
    distances = judge_texts(documents(spark, rows)).where("lang = 'de'").select("distance", "kept").collect()
    assert all(r["distance"] is not None and r["kept"] for r in distances)
