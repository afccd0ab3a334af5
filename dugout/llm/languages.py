"""Language of a text, decided in two steps.

The first step chooses the language family, the second the language within it.
Both take votes of linear support vector machines, one for each pair of
families or of a family's languages, over how often short runs of characters
occur in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.sampling import bounded_sample, id_remainder
from dugout.tables import read_table

# Families of common languages by their ISO 639-1 codes; any other language is
# a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "bg", "sr", "hr", "bs", "sl", "mk", "pl", "cs", "sk"),
    "uralic": ("fi", "et", "hu"),
    "baltic": ("lt", "lv"),
    "indo-aryan": ("hi", "mr", "ne", "bn", "gu", "pa", "ur"),
    "turkic": ("tr", "az", "kk", "uz"),
    "semitic": ("ar", "he", "am"),
}

# Texts of each language that the machines are fitted on, about.
TEXTS_PER_LANGUAGE = 800

FEATURES = 1 << 13
UNKNOWN = "und"


def family_of(language: str) -> str:
    code = language.lower().replace("_", "-").split("-")[0]
    return next((name for name, members in FAMILIES.items() if code in members), language)


def character_runs(text: str) -> np.ndarray:
    """Square roots of the shares of hashed runs of one to three characters, in lower case."""
    padded = f" {text.lower()} ".encode("utf-32-le", "surrogatepass")
    one = np.frombuffer(padded, "<u4").astype(np.uint32)
    two = one[:-1] * np.uint32(0x9E3779B1) + one[1:]
    three = two[:-1] * np.uint32(0x85EBCA77) + one[2:]
    counts = np.zeros(FEATURES, np.int64)
    for runs in (one * np.uint32(0xC2B2AE3D), two * np.uint32(0x27D4EB2F), three * np.uint32(0x165667B1)):
        counts += np.bincount(runs >> np.uint32(19), minlength=FEATURES)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 15) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent.

    ``y`` is 1 or -1; the loss is the squared hinge. The last weight is the bias.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights, alpha = np.zeros(x.shape[1], np.float32), np.zeros(len(x))
    scale = (x**2).sum(axis=1) + 0.5 / cost
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            slope = y[i] * float(x[i] @ weights) - 1 + alpha[i] * 0.5 / cost
            new = max(0.0, alpha[i] - slope / scale[i])
            weights += np.float32((new - alpha[i]) * y[i]) * x[i]
            alpha[i] = new
    return weights


@dataclass
class Election:
    """One machine for each pair of names; the name with the most votes wins."""

    names: list[str]
    machines: np.ndarray

    @staticmethod
    def train(x: np.ndarray, labels: np.ndarray) -> Election:
        names = sorted(set(labels))
        machines = [
            fit_machine(x[(labels == a) | (labels == b)], np.where(labels[(labels == a) | (labels == b)] == a, 1.0, -1.0))
            for a, b in combinations(names, 2)
        ]
        return Election(names, np.array(machines, np.float32).reshape(len(machines), x.shape[1] + 1))

    def winner(self, x: np.ndarray) -> tuple[str, float]:
        """The winning name and how surely it won, from 0 to 1; ties go to the surer votes."""
        if len(self.names) == 1:
            return self.names[0], 1.0
        sure = 1 / (1 + np.exp(-3 * (self.machines[:, :-1] @ x + self.machines[:, -1])))
        votes = np.zeros((len(self.names), 2))
        for (a, b), s in zip(combinations(range(len(self.names)), 2), sure, strict=True):
            votes[a] += (s >= 0.5, s)
            votes[b] += (s < 0.5, 1 - s)
        best = max(range(len(self.names)), key=lambda i: tuple(votes[i]))
        return self.names[best], float(votes[best][1] / (len(self.names) - 1))


@dataclass
class LanguageModel:
    families: Election
    members: dict[str, Election]

    def predict(self, text: str) -> tuple[str, float]:
        x = character_runs(text)
        family, sure = self.families.winner(x)
        language, surer = self.members[family].winner(x)
        return language, sure * surer


def train(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit the machines on ``text`` and ``lang``; ``None`` if no row has both.

    Up to about ``per_language`` texts with a letter are taken of each language.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts, labels = [], []
    for row in known.groupBy("lang").count().collect():
        own = known.where(F.col("lang") == row["lang"])
        found = bounded_sample(own, per_language, row["count"]).select("text").collect()
        texts += [r["text"] for r in found]
        labels += [row["lang"]] * len(found)
    if not texts:
        return None
    x, languages = np.stack([character_runs(t) for t in texts]), np.array(labels, object)
    families = np.array([family_of(name) for name in labels], object)
    members = {f: Election.train(x[families == f], languages[families == f]) for f in set(families)}
    return LanguageModel(Election.train(x, families), members)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, in place of columns with these names.

    A null text, one without a letter, and any text without a model is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [
                (UNKNOWN, 0.0) if t is None or shared.value is None else shared.value.predict(t)
                for t in texts
            ]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    marked = docs.drop("lang_pred", "score").withColumn("__found", predicted(lettered))
    return marked.select("*", "__found.*").drop("__found")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents; a quarter of them takes no part in the training."""
    held_out = id_remainder(4) == 2
    docs = read_table(spark, root, "documents")
    model = train(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
