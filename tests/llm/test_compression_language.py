from pyspark.sql import functions as F

from tests.llm.documents import documents, odd_rows
from tidemark.llm.compression_language import document_languages, fit_dictionaries, identify, predict_language


def test_held_out_documents_are_recognised(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, f"{data_dir}/sf0.01").join(docs, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_a_narrow_margin_is_rejected():
    dictionaries = {"a": b"the cat sat on the mat " * 20, "b": b"the cat sat on the mat " * 20}
    assert identify("the cat sat on the mat", dictionaries, 0.005) == ("a", 0.0, False)
    assert identify("the cat sat on the mat", {"a": dictionaries["a"], "b": b"zzz"}, 0.005)[::2] == ("a", True)


def test_copies_of_a_text_fill_no_dictionary(spark):
    texts = [f"text number {i} has words of its own" for i in range(300)]
    once = fit_dictionaries(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string"))
    first = once["en"].decode().split("\n")[0]
    copied = fit_dictionaries(spark.createDataFrame([(t, "en") for t in [*texts, *[first] * 1000]], "text string, lang string"))
    assert copied == once


def test_odd_rows_have_defined_languages(spark):
    docs = documents(spark, odd_rows())
    found = docs.select("doc_id", predict_language(docs["text"], fit_dictionaries(docs)).alias("p")).select("doc_id", "p.*").collect()
    assert len(found) == len(odd_rows())
    by_id = {row.doc_id: row for row in found}
    assert all(tuple(by_id[i])[1:] == ("und", 0.0, False) for i in (3, 4, 5, 6))
    assert by_id[7].lang_pred == "en"
    nothing = documents(spark, [])
    assert fit_dictionaries(nothing) == {}
    assert {row.p.lang_pred for row in docs.select(predict_language(docs["text"], {}).alias("p")).collect()} == {"und"}
