r"""Chat examples for training: one per assistant turn, with everything before it as context.

Every turn is written as a header line ``### role``, its text and a line ``</turn>``. Wherever a
text itself holds ``###`` or ``</turn>``, a backslash is put in front, so only real marks begin a
line, and removing one backslash before each of them restores the text exactly. Of an example,
only the reply it ends with is trainable.

Defined results: turns follow their number, nulls first and ties by role and text; a null text is
empty; a null role is empty and line breaks in a role become spaces; repeated rows are turns of
their own. Turns that no assistant turn follows end in an example without trainable text, so
that no turn is lost. Only conv_id, turn, role and text are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = "(###|</turn>)"
END = "\n</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + CONTROL, "$1")


def _header(role: Column) -> Column:
    return F.concat(F.lit("### "), role, F.lit("\n"))


def expand_replies(conversations: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_length, is_whole) for ``conversations`` (conv_id, turn, role, text).

    Characters ``loss_start`` (from 0) to ``loss_start + loss_length`` are the trainable reply;
    ``is_whole`` marks the example that holds the whole conversation.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"[\r\n]", " ").alias("role")
    turn = F.struct("turn", role, escape(F.coalesce("text", F.lit(""))).alias("text"))
    turns = conversations.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    places = F.sequence(F.lit(1), F.size("turns"))
    ends = F.filter(places, lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns")))
    last = F.element_at("turns", F.col("end"))
    before = F.array_join(
        F.transform(F.slice("turns", F.lit(1), F.col("end") - 1), lambda t: F.concat(_header(t["role"]), t["text"], F.lit(END))), ""
    )
    context = F.concat("before", _header(F.col("last.role")))
    return (
        turns.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
        .select("conv_id", "example", before.alias("before"), last.alias("last"), (F.col("end") == F.size("turns")).alias("is_whole"))
        .select(
            "conv_id",
            "example",
            F.concat(context, F.col("last.text"), F.lit(END)).alias("text"),
            F.length(context).alias("loss_start"),
            F.when(F.col("last.role") == "assistant", F.length("last.text")).otherwise(F.lit(0)).alias("loss_length"),
            "is_whole",
        )
    )


def parse_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted conversation, with their texts restored."""
    pieces = F.split(text, END, -1)

    def turn(piece: Column) -> Column:
        header = F.substring_index(piece, "\n", 1)
        return F.struct(header.substr(F.lit(5), F.length(header)).alias("role"), unescape(piece.substr(F.length(header) + 2, F.length(piece))).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def describe_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back: all turns, and all trainable text."""
    reply = unescape(F.col("text").substr(F.col("loss_start") + 1, F.col("loss_length")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = examples.select(
        "conv_id", "example", F.length("text").alias("chars"), reply.alias("reply"), F.when(F.col("is_whole"), parse_turns(F.col("text"))).alias("turns")
    ).select("conv_id", "example", "chars", "reply", F.size("turns").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"))
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda r: r["reply"]), "")
    return (
        read.groupBy("conv_id")
        .agg(F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"), replies.alias("replies"), F.sum("chars").alias("formatted_chars"))
        .select("conv_id", "n_turns", "turns_sha256", F.length("replies").cast("long").alias("loss_chars"), F.sha2("replies", 256).alias("loss_sha256"), "formatted_chars")
    )
