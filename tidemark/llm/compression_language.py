"""Language identification by compression.

A text compresses best with a dictionary of its own language. One Zstandard raw-content
dictionary is built per language from labelled passages; a text is then encoded with each of
them, and the language with the smallest output is chosen. Where the runner-up is almost as
small, the choice is not to be trusted and the text is rejected.

Defined results: a null text or one without a letter is ``und`` with score 0 and is not
accepted; equal sizes go to the language that sorts first and are not accepted; without any
labelled passage every text is ``und``. Repeated rows get equal results, and columns other than
the text are never read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from tidemark.session import read_table

UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")
PREDICTION = T.StructType(
    [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())]
)


def fit_dictionaries(
    examples: DataFrame, passages: int = 220, passage_chars: int = 500, max_languages: int = 1000
) -> dict[str, bytes]:
    """Raw dictionary content per language from ``examples`` (text, lang).

    The sample is bounded by ``passages`` passages of ``passage_chars`` characters for each
    language. Texts are drawn by hash, and each passage begins at a hashed offset of its text,
    so that no part of the texts is preferred. Copies of a text count once.
    """
    draw = F.xxhash64("text")
    start = F.pmod(draw, F.greatest(F.length("text") - passage_chars, F.lit(1))).cast("int") + 1
    order = Window.partitionBy("lang").orderBy("draw", "passage")
    drawn = (
        examples.where("text is not null and lang is not null")
        .select("lang", draw.alias("draw"), F.lower(F.col("text").substr(start, F.lit(passage_chars))).alias("passage"))
        .distinct()
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= passages)
        .groupBy("lang")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "passage"))), lambda p: p["passage"]), "\n").alias("content"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(drawn) > max_languages:
        raise ValueError(f"more than {max_languages} languages are labelled")
    return {row["lang"]: row["content"].encode() for row in sorted(drawn, key=lambda row: row["lang"])}


@cache
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Matches may be as short as three bytes, since shared word parts tell languages apart."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, dict_size=len(content), min_match=3, strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def identify(text: str | None, dictionaries: dict[str, bytes], min_margin: float, block_bytes: int = 2000) -> tuple[str, float, bool]:
    """(language, relative saving over the runner-up, whether that saving is wide enough).

    The whole text is encoded in blocks, so that the dictionaries count in all of it and not
    only until the text has become its own dictionary.
    """
    if not dictionaries or not text or not LETTER.search(text):
        return UNDETERMINED, 0.0, False
    data = text.lower().encode()
    blocks = [data[i : i + block_bytes] for i in range(0, len(data), block_bytes)]
    sizes = sorted((sum(len(_compressor(content).compress(b)) for b in blocks), lang) for lang, content in dictionaries.items())
    if len(sizes) == 1:
        return sizes[0][1], 1.0, True
    margin = 1 - sizes[0][0] / sizes[1][0]
    return sizes[0][1], margin, margin >= min_margin


def predict_language(text: Column, dictionaries: dict[str, bytes], min_margin: float = 0.005) -> Column:
    """A struct (lang_pred, score, accepted) for each whole text."""

    @F.pandas_udf(PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([identify(t, dictionaries, min_margin) for t in texts], columns=PREDICTION.names)

    return predict(text)


def labelled_examples(docs: DataFrame) -> DataFrame:
    """The documents whose language labels may be learned; a third is held out."""
    return docs.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1).select("text", "lang")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, with the held-out third marked."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    dictionaries = fit_dictionaries(labelled_examples(docs))
    return docs.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"),
        predict_language(F.col("text"), dictionaries).alias("found"),
    ).select("doc_id", "held_out", "found.*")


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose language is clear, with all their columns."""
    dictionaries = fit_dictionaries(labelled_examples(docs))
    return docs.where(predict_language(docs["text"], dictionaries)["accepted"])
