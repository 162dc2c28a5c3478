import numpy as np
from pyspark.sql import functions as F

from tests.llm.documents import documents, odd_rows
from tidemark.llm.quality_gam import document_quality, fit_model, quality_score, train_on_labels


def test_a_pair_table_learns_what_single_features_cannot():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit_model(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_one_kind_of_label_or_none_gives_a_constant():
    x = np.ones((4, 2))
    assert set(fit_model(x, np.ones(4)).score(x)) == {5 / 6}
    assert set(fit_model(x[:0], np.ones(0)).score(x)) == {0.5}


def test_held_out_documents_are_classified(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    scored = document_quality(spark, f"{data_dir}/sf0.01").join(labels, "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.93


def test_odd_rows_are_scored(spark):
    docs = documents(spark, odd_rows())
    labels = spark.createDataFrame([(1, 1), (2, 1), (4, 0), (5, 0), (6, None), (99, 1)], "doc_id long, quality int")
    scores = docs.select("doc_id", quality_score(docs["text"], train_on_labels(docs, labels)).alias("p")).collect()
    assert len(scores) == len(odd_rows()) and all(0 <= row.p <= 1 for row in scores)
    by_id = {row.doc_id: row.p for row in scores}
    assert by_id[3] == by_id[4] == by_id[5]
    nothing = documents(spark, [])
    assert nothing.select(quality_score(nothing["text"], train_on_labels(nothing, labels))).count() == 0
