"""Language by compression: held-out accuracy and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinelake.llm.language import UNKNOWN, detect_language, sample_texts
from cinelake.llm.queries import document_languages


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out")
    right, kept = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right > 0.95 and kept > 0.95


def test_odd_rows(spark):
    english, german = "the cat sat on the mat and the dog ran " * 5, "der Hund und die Katze sind nicht im Haus " * 5
    rows = [(1, english, "en"), (2, german, "de"), (3, None, "en"), (4, "", None), (5, "123 !?", "en"), (6, english * 3000, None)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    samples = sample_texts(docs, F.lit(True))
    assert list(samples) == ["en", "de"]
    found = {r.doc_id: (r.lang_pred, r.accepted, 0 <= r.score <= 1) for r in detect_language(docs, samples).collect()}
    none = (UNKNOWN, False, True)
    assert found == {1: ("en", True, True), 2: ("de", True, True), 3: none, 4: none, 5: none, 6: ("en", True, True)}
    assert {r.lang_pred for r in detect_language(docs, {}).collect()} == {UNKNOWN}
    assert detect_language(docs.limit(0), sample_texts(docs.limit(0), F.lit(True))).count() == 0


def test_number_signs_are_no_letters(spark):
    samples = {"en": "the film was long " * 50, "fr": "le film durait longtemps " * 50}
    docs = spark.createDataFrame([("½ ②",), ("Ⅷ_ 12",), ("the film ½",)], "text string")
    assert [r.lang_pred for r in detect_language(docs.coalesce(1), samples).collect()] == ["und", "und", "en"]
