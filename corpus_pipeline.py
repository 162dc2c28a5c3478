"""The training corpus in five stages, from all documents to the mix that a model is trained on.

Each stage takes the documents that the one before kept, and its result is written to the shared
work folder, so that a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.compression_language import keep_identified
from tidemark.llm.decontamination import keep_uncontaminated
from tidemark.llm.quality_gam import keep_good
from tidemark.llm.simhash_groups import keep_one_of_each_group
from tidemark.llm.source_mixing import mixed_corpus
from tidemark.session import new_work_dir, read_table

STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mixed_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus made from the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
