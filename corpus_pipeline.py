"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as stored Parquet, and
returns those it keeps, with the same columns; the last returns the packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook.llm import jobs, language, packing, quality, simhash, substrings
from gradebook.sources.sinks import checkpointed


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model, fitted on the labelled ones, takes for good; none without a word."""
    return docs.where(quality.score_column(jobs.quality_model(spark, sf_dir), "text") >= 0.5)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages of the collection."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    found = language.identify(rows, language.fit(docs), "row.text", declared="row.lang", host="row.source")
    return found.where("language IS NOT NULL").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; all rows without an id."""
    return simhash.one_of_each(docs)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that one with a smaller id has already; lengths follow the text."""
    left = substrings.without_repeats(docs)
    new = {"text": F.col("text"), "n_chars": F.coalesce(F.char_length("text").cast("long"), F.col("row.n_chars"))}
    return left.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", good_quality),
    ("language identification", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", new_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is stored before the next one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs
