"""All stages in a row over a small corpus."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from cinelake.llm.queries import source_mix


def test_stages_keep_their_promises(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    kept = {"start": docs.count()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert sorted(docs.columns) == sorted(columns)
        kept[name] = docs.select("doc_id").distinct().count()
    assert kept["start"] > kept["exact_copies"] >= kept["near_copies"] >= kept["mixing"] > 0.5 * kept["start"]
    assert kept["language"] > 0.95 * kept["start"]
    packed = corpus_pipeline.run(spark, folder)
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048


def test_repeated_rows_and_rows_without_an_id_lose_no_text(spark):
    texts = {i: " ".join(f"w{i * 50 + k}" for k in range(40)) for i in range(12)}
    near = texts[3] + " more"
    rows = [(i, texts[i]) for i in range(10)] + [(2, texts[2])] * 3 + [(None, texts[10]), (None, texts[11]), (None, texts[4])]
    rows += [(5, texts[5] + " more"), (None, near), (None, near)]
    docs = spark.createDataFrame([(d, "one", t) for d, t in rows], "doc_id long, source string, text string")
    docs = docs.withColumn("n_chars", F.length("text").cast("long")).repartition(5)
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(r.text for r in exact.collect()) == sorted({t for _, t in rows})
    assert {r.doc_id for r in exact.collect() if r.text == texts[4]} == {4}
    alone = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert len(alone) == 12 and {r.text for r in alone if r.doc_id is None} == {texts[10], texts[11]}
    mixed = corpus_pipeline.mix_by_source(spark, docs, "")
    assert sorted(r.text for r in mixed.collect()) == sorted(t for _, t in rows)


def test_sequences_are_numbered_in_training_order(spark, scratch_dir):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('word ', int(20 + id % 90 + id / 10)) AS text")
    docs.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch_dir}/mixed")
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{scratch_dir}/mixed"), "").collect()
    begins = [r.doc_id for r in sorted(packed, key=lambda r: r.sequence_id) if r.offset == 0]
    assert begins == sorted(begins) and {r.doc_id for r in packed} == set(range(3000))
    assert sum(r.length for r in packed) > 0.95 * 2048 * len(begins)


def test_mix_is_sorted_by_time(spark, data_root):
    first = [r.due[0] if r.due else 2.0 for r in source_mix(spark, f"{data_root}/sf0.001").collect()]
    assert len(set(first)) > 100 and first == sorted(first)


def test_stored_tables_keep_clashing_columns_and_odd_rows(spark, scratch_dir):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text), (1, text), (2, text + " more"), (None, "quite another text"), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, "one", t, 7, 8, 9) for i, t in rows], "doc_id long, source string, text string, pos int, col int, row_key int")
    docs.withColumn("n_chars", F.length("text").cast("long")).repartition(3).write.parquet(f"{scratch_dir}/docs")
    docs = spark.read.parquet(f"{scratch_dir}/docs")
    for number, stage in enumerate((corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_by_source)):
        assert stage(spark, docs.limit(0), "").count() == 0
        stage(spark, docs, "").write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        assert {(r.pos, r.col, r.row_key) for r in docs.collect()} == {(7, 8, 9)}
    assert sorted(str(r.doc_id) for r in docs.collect()) == ["1", "None"]
