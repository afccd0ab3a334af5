"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

A logistic model over the words of a text is trained with the non-negative
positive-unlabelled risk: unlabelled texts count as harmless, less the share of
toxic ones that the class prior expects among them; where that difference
falls below zero the model has begun to learn single texts by heart, and the
step goes the other way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.sampling import bounded_sample, id_remainder
from dugout.tables import read_table

# Words are hashed to this many features.
FEATURES = 1 << 20

# Texts that the model is fitted on at most, give or take the sampling.
MAX_TOXIC, MAX_UNLABELLED = 3_000, 12_000

# A word is used if its share among toxic texts exceeds that among all texts by so
# many standard errors; the rest would only let the model tell single texts apart.
MIN_DEVIATIONS = 4.5
MIN_TOXIC_TEXTS = 5

THRESHOLD = 0.7


def word_ids(text: Column) -> Column:
    """Hashed distinct words (runs of letters, in lower case) of a text."""
    found = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), "")
    return F.array_distinct(
        F.transform(found, lambda w: F.pmod(F.xxhash64(w), F.lit(FEATURES)).cast("int"))
    )


@dataclass
class Texts:
    """Word ids of several texts in one array, with each text's number of ids."""

    ids: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(frame: DataFrame) -> Texts:
        column = frame.toArrow().column("ids").combine_chunks()
        lengths = column.value_lengths().to_numpy(zero_copy_only=False)
        return Texts(column.flatten().to_numpy(zero_copy_only=False), lengths.astype(np.int64))

    def keep(self, chosen: np.ndarray) -> Texts:
        """Only the ids for which ``chosen`` is true."""
        kept = chosen[self.ids]
        rows = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return Texts(self.ids[kept], np.bincount(rows[kept], minlength=len(self.lengths)))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each text's ids."""
        running = np.concatenate([[0.0], np.cumsum(weights[self.ids], dtype=np.float64)])
        ends = np.cumsum(self.lengths)
        return running[ends] - running[ends - self.lengths]

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Sum over the texts that have each id of the text's value."""
        return np.bincount(self.ids, np.repeat(values, self.lengths), minlength=FEATURES)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_words(toxic: Texts, unlabelled: Texts) -> np.ndarray:
    """Which word ids occur in clearly more toxic texts than their share of all texts suggests."""
    n_p, n_u = max(1, len(toxic.lengths)), max(1, len(unlabelled.lengths))
    in_toxic = np.bincount(toxic.ids, minlength=FEATURES)
    usual = (np.bincount(unlabelled.ids, minlength=FEATURES) + 1) / (n_u + 2)
    error = np.sqrt(usual * (1 - usual) / n_p)
    return (in_toxic >= MIN_TOXIC_TEXTS) & (in_toxic / n_p - usual > MIN_DEVIATIONS * error)


def fit(
    toxic: Texts, unlabelled: Texts, prior: float, rounds: int = 300, rate: float = 0.05,
    decay: float = 1e-5,
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled logistic risk."""
    chosen = telling_words(toxic, unlabelled)
    toxic, unlabelled = toxic.keep(chosen), unlabelled.keep(chosen)
    n_p, n_u = max(1, len(toxic.lengths)), max(1, len(unlabelled.lengths))
    prior = float(np.clip(prior, 1e-4, 1 - 1e-4))
    weights, bias = np.zeros(FEATURES), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, rounds + 1):
        z_p, z_u = toxic.sums(weights) + bias, unlabelled.sums(weights) + bias
        # Loss of calling a text harmless: log(1 + e^z); of calling it toxic: log(1 + e^-z).
        harmless = np.logaddexp(0, z_u).sum() / n_u - prior * np.logaddexp(0, z_p).sum() / n_p
        slope_p, slope_u = -prior * sigmoid(z_p) / n_p, sigmoid(z_u) / n_u
        if harmless >= 0:
            slope_p = slope_p - prior * sigmoid(-z_p) / n_p
        else:
            slope_p, slope_u = -slope_p, -slope_u
        slope = np.append(
            toxic.spread(slope_p) + unlabelled.spread(slope_u) + decay * weights,
            slope_p.sum() + slope_u.sum(),
        )
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit a model on ``labels`` (doc_id, toxic) and the texts of ``docs``.

    The class prior is the toxic share of the labelled documents. Without a toxic
    text, or without any text, every score is the prior.
    """
    marked = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("toxic is not null")
    sizes = marked.agg(F.count("*").alias("n"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    toxic_docs = docs.join(marked.where("toxic = 1").select("doc_id"), "doc_id", "left_semi")
    ids = word_ids(F.col("text")).alias("ids")
    toxic = Texts.of(bounded_sample(toxic_docs, MAX_TOXIC, sizes["toxic"]).select(ids))
    unlabelled = Texts.of(bounded_sample(docs, MAX_UNLABELLED, docs.count()).select(ids))
    return fit(toxic, unlabelled, sizes["toxic"] / max(1, sizes["n"]))


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Add ``score``, the likelihood from 0 to 1 that a text is toxic, to every row.

    Null and empty texts are scored too, by the model's bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model[0].astype(np.float32), model[1]))

    @F.pandas_udf("double")
    def toxic_score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, bias = shared.value
        for ids in batches:
            yield pd.Series([float(sigmoid(weights[i].sum() + bias)) for i in ids], dtype="float64")

    return docs.withColumn("score", toxic_score(word_ids(F.col("text"))))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents; a third of them takes no part in the training."""
    held_out = id_remainder(3) == 1
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = train(docs.where(~held_out), read_table(spark, root, "labels").where(~held_out))
    return score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
