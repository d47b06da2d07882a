"""The operators applied to whole tables, with production parameters.

Each job takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook.llm import (
    divergence, language, licences, packing, phrases, pieces, quality, simhash, substrings, vectors, whitening,
)

SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2,048 tokens."""
    docs = _table(spark, sf_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint (hexadecimal) and group of near duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", simhash.hex_fingerprint("fingerprint"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.95."""
    return vectors.near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))


def piece_encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encoded_documents(_table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one has."""
    left = substrings.without_repeats(_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def licence_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the licence statements found in it, and the families they name."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", licences.statements_column(licences.fit(docs), "text").alias("statements"))
    return found.withColumn("families", F.array_sort(F.array_distinct("statements.family")))


def _training_fold(key: str):
    """Labels of a third of the documents are kept for testing."""
    return F.crc32(F.col(key).cast("string")) % 3 != 1


def quality_model(spark: SparkSession, sf_dir: str) -> quality.LineModel:
    labels = _table(spark, sf_dir, "labels").where(_training_fold("doc_id"))
    return quality.fit(_table(spark, sf_dir, "documents"), labels)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score; a third of the labels is held out for testing."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", quality.score_column(quality_model(spark, sf_dir), "text").alias("score"))
    return scored.select(
        "doc_id", F.coalesce(~_training_fold("doc_id"), F.lit(False)).alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every web page, with the evidence of its markup and address."""
    model = language.fit(_table(spark, sf_dir, "documents"))
    pages = language.page_evidence(_table(spark, sf_dir, "pages"))
    return language.identify(pages, model, "text", "declared", "suffix", "host").drop("text")


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts and whether it is long, varied and typical enough to keep."""
    docs = _table(spark, sf_dir, "documents")
    judged = divergence.judged(docs, divergence.fit(docs))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("typical"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of two or three words in every language."""
    return phrases.collocations(_table(spark, sf_dir, "documents"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the first 32 principal components, one row each, in units of 1/64."""
    embeddings = _table(spark, sf_dir, "embeddings").select("vec_id", whitening.whole_numbers("embedding", 64, 1_000_000).alias("x"))
    places = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "place")
    return whitening.whiten(embeddings).select("vec_id", "n", "deviation", "identity_error", places).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "place.whitened", "place.explained", "identity_error"
    )
