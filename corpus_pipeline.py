"""Turns raw documents into tokens for training: filtered, deduplicated and free of test data.

Each stage takes the documents that the stage before it kept. ``run`` writes each
stage's result as Parquet under the session's checkpoint folder and reads it again,
so a lost executor costs no more than the stage it was working on.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import byte_pairs, leaks, near_duplicates, passages, toxicity
from dugout.session import new_run_dir
from dugout.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones takes for toxic."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model).where(F.col("score") < toxicity.THRESHOLD).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    found = near_duplicates.link_components(docs)
    copies = found.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop what is then empty.

    Other texts stay as they are, blank ones included.
    """
    marked = passages.remove_repeats(docs.select(COLUMNS)).withColumn(
        "shorter", F.size("kept") < F.size(passages.words(F.col("text")))
    )
    text = F.when(F.col("shorter"), F.array_join("kept", " ")).otherwise(F.col("text"))
    return (
        marked.where(~F.col("shorter") | (F.size("kept") > 0))
        .withColumn("text", text)
        .withColumn("n_chars", F.when(F.col("shorter"), F.length("text")).otherwise(F.col("n_chars")))
        .select(COLUMNS)
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = leaks.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the same text."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    vocabulary = byte_pairs.Vocabulary.of(spark, ranks)
    encoded = byte_pairs.encode(docs.select(COLUMNS), vocabulary)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return byte_pairs.decode(encoded, vocabulary).select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").alias("n_tokens"),
        "ids",
        (F.col("decoded") == text).alias("decodes"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("drop toxic documents", drop_toxic),
    ("drop near-duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("drop benchmark leaks", drop_leaks),
    ("encode tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
