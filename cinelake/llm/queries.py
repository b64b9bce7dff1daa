"""The operators applied to a folder of tables, each over its whole table.

Every function takes a session and the folder that holds ``documents.parquet``
or ``embeddings.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cinelake.llm.alignment import align_texts, count_links
from cinelake.llm.byte_pairs import decode_ids, encode_texts
from cinelake.llm.copies import find_copies
from cinelake.llm.hilbert import hilbert_order
from cinelake.llm.jaccard import similar_texts
from cinelake.llm.language import detect_language, sample_texts
from cinelake.llm.lattice import near_vectors
from cinelake.llm.mixing import mix_sources
from cinelake.llm.order import range_sorted
from cinelake.llm.packing import pack_texts
from cinelake.llm.scoring import score_texts
from cinelake.llm.secrets import find_secrets
from cinelake.llm.whitening import fit_whitening, identity_error, usable_vectors, whiten


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def fold() -> Column:
    """One of five parts of the documents, by a checksum of the id; one is held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def hilbert_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen shards of the documents along a curve over source, language and length."""
    placed = hilbert_order(documents(spark, sf_dir), ["source", "lang", "n_chars"], 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_texts(documents(spark, sf_dir), shingle=3, share=(9, 10))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three basic kinds, and all spans as ``kind:start:end``."""
    found = find_secrets(documents(spark, sf_dir))
    basic = "filter(secrets, s -> s.kind IN ('assign', 'access', 'hex'))"
    spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *[F.expr(f"CAST(size(filter(secrets, s -> s.kind = '{k}')) AS bigint)").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(F.expr(spans.format(basic)), 256).alias("base_sha256"), F.expr(spans.format("secrets")).alias("spans"),
    )


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words to take from each document so that the sources weigh 5, 2 and 1 in turn, by the time each is due first."""
    return range_sorted(mix_sources(documents(spark, sf_dir)), F.get("due", F.lit(0)).asc_nulls_last(), F.col("doc_id"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of every document by models learned from the documents outside the held-out fold."""
    scored = score_texts(documents(spark, sf_dir), fold() != 1)
    return scored.withColumn("held_out", fold() == 1)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_texts(documents(spark, sf_dir), tokenizer)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with identical texts, and which of them stays."""
    return find_copies(documents(spark, sf_dir))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    docs = documents(spark, sf_dir)
    found = detect_language(docs, sample_texts(docs, fold() != 0))
    return found.select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score", "accepted")


def byte_pair_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as byte-level BPE ids and back: digests of its ids and of the decoded bytes."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = decode_ids(encode_texts(documents(spark, sf_dir), ranks), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of two tokenizers linked in every document, with a digest of its groups and the links' counts over the corpus."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_texts(documents(spark, sf_dir), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings in 64ths, whitened: a row for each of the 32 components of largest variance.

    ``deviation`` is the squared distance from the mean times the squared number of vectors,
    null where 64 bits don't hold it.
    """
    rows = usable_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows = rows.select("vec_id", steps.alias("vector"))
    model = fit_whitening(rows)
    sums = F.array(*map(F.lit, model.sums)).cast("array<long>")
    from_mean = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s))
    deviation = F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    found = whiten(rows.withColumn("deviation", deviation), model)
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(identity_error(found)).alias("identity_error"),
    )
