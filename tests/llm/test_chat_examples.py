import hashlib
import random

from tidemark.llm.chat_examples import describe_examples, expand_replies

SCHEMA = "conv_id long, turn long, role string, text string, end string, turns string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "own", "own") for row in rows], SCHEMA)


def test_every_reply_is_an_example_with_what_came_before(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"), (1, 3, "user", "Bye"), (1, 4, "assistant", "Bye ### bye")]
    first, second = expand_replies(table(spark, rows)).orderBy("example").collect()
    assert first.text == "### system\nBe brief.\n</turn>\n### user\nHi\n</turn>\n### assistant\nHello\n</turn>\n"
    assert first.text[first.loss_start :][: first.loss_length] == "Hello" and not first.is_whole
    assert second.text.startswith(first.text) and second.is_whole
    assert second.text[second.loss_start :][: second.loss_length] == r"Bye \### bye"


def test_any_text_comes_back_from_the_examples(spark):
    # Made-up texts that imitate the template's own marks.
    rng = random.Random(12)
    pieces = ["###", "#", "\\", "</turn>", "\n", " ", "### assistant", "word", "é\U0001f600", "$1", "<", "/turn>"]
    text = lambda: rng.choice([None, "", "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))])
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), text()) for c in range(300) for t in range(rng.randrange(1, 7))]
    rows += [(900, 0, None, "no role"), (900, 1, "assistant", "yes"), (None, 0, "assistant", "no id"), (901, 5, "user", "twice"), (901, 5, "user", "twice")]
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    wanted = {}
    for conv in {row[0] for row in rows}:
        turns = [(role or "", said or "") for c, _, role, said in rows if c == conv]
        learned = "".join(said for role, said in turns if role == "assistant")
        wanted[conv] = (len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(learned), digest(learned))
    assert {row.conv_id: tuple(row)[1:5] for row in describe_examples(expand_replies(table(spark, rows))).collect()} == wanted


def test_main_path_runs_no_python(spark):
    plan = describe_examples(expand_replies(table(spark, [])))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
    assert expand_replies(table(spark, [])).count() == 0
