"""Groups spelling variants: rare words that are one letter away from a frequent one.

Words that differ by one inserted, deleted or replaced letter have letter counts that
differ by two at most, and by exactly one where their lengths differ. So near words are
sought among points in a space with one axis for each letter:

1.  *Cells.* Words of one length are split by whether they hold more of some letter than
    a threshold. Letters whose threshold halves the vocabulary best come first, and there
    are as many splits as keep cells small. These are the upper levels of the trees.
2.  *Searches.* Each word visits its own cell and those that one edit can lead to, among
    the words of its length and of the next one. A task grows a k-d tree in its cell and
    sends all visitors down together, dropping branches whose box is too far away.
3.  *Letters.* Close points are near words only if their letters are in the right order.

Only the number of near words and the most frequent one leave a cell, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.text import lower_ascii, stored
from dugout.tables import read_table

MIN_LETTERS = 6
MIN_OCCURRENCES = 5

# A word's form occurs at least this many times as often as the word.
FORM_FACTOR = 5

# Words of one length and cell, about.
CELL_WORDS = 20_000

# Words in a leaf of a cell's tree.
LEAF_WORDS = 64

# Every other letter shares the last axis.
ALPHABET = "abcdefghijklmnopqrstuvwxyz"

NEAR_SCHEMA = "word string, n_near bigint, best string, best_n bigint"


def letter_runs(text: Column, least: int) -> Column:
    """Maximal runs of at least ``least`` Latin letters, A-Z in lower case."""
    pattern = rf"[A-Za-zÀ-ÿ]{{{least},}}"
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(pattern), F.lit(0))


def count_words(words: DataFrame, min_letters: int = MIN_LETTERS, least: int = MIN_OCCURRENCES) -> DataFrame:
    """word and ``n``, its occurrences, of the words that are long and frequent enough."""
    return (
        words.where(F.length("word") >= min_letters)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= least)
    )


def letter_counts(word: Column) -> list[Column]:
    """Occurrences of each letter of the alphabet."""
    return [F.length(word) - F.length(F.replace(word, F.lit(c), F.lit(""))) for c in ALPHABET]


def choose_splits(vocabulary: DataFrame) -> list[tuple[str, int]]:
    """(letter, threshold) of each split of the cells; none while every length fits into one."""
    above = [
        F.avg((count > limit).cast("int")).alias(f"{letter}{limit}")
        for letter, count in zip(ALPHABET, letter_counts(F.col("word")), strict=True)
        for limit in (0, 1)
    ]
    largest = vocabulary.groupBy(F.length("word")).count().agg(F.max("count")).first()[0] or 0
    needed = int(np.ceil(np.log2(max(largest / CELL_WORDS, 1))))
    if not needed:
        return []
    shares = vocabulary.agg(*above).first().asDict()
    by_balance = sorted(shares, key=lambda name: (abs(shares[name] - 0.5), name))
    return [(name[0], int(name[1:])) for name in by_balance[:needed]]


def with_cells(vocabulary: DataFrame, splits: list[tuple[str, int]]) -> DataFrame:
    """Rows (length, cell, role, word, n): each word at home, and as a visitor wherever an edit can lead.

    An edit adds one letter at most and takes one away at most, and only a visitor of the
    same length loses one. So a visitor changes sides at splits of one letter upwards, if it
    is at the threshold, and of one other letter downwards.
    """
    word, length = F.col("word"), F.length("word")
    counts = dict(zip(ALPHABET, letter_counts(word), strict=True))
    sides = [counts[letter] > limit for letter, limit in splits]
    own = sum((side.cast("long") * (1 << i) for i, side in enumerate(sides)), F.lit(0).cast("long"))

    def moves(step: int) -> list[Column]:
        """How the cell changes when a letter is added (1) or taken away (-1); null where it doesn't."""
        passed = 0 if step > 0 else 1
        return [
            F.when(counts[letter] == limit + passed, F.lit(step * (1 << i)).cast("long"))
            for i, (letter, limit) in enumerate(splits)
        ]

    stay = F.array(F.lit(0).cast("long"))
    up = F.array_compact(F.concat(stay, F.array(*moves(1)))) if splits else stay
    down = F.array_compact(F.concat(stay, F.array(*moves(-1)))) if splits else stay
    both = F.flatten(F.transform(up, lambda u: F.transform(down, lambda d: u + d)))

    def at(cell: Column, longer: int, role: str) -> DataFrame:
        return vocabulary.select((length + longer).alias("length"), cell.alias("cell"), F.lit(role).alias("role"), "word", "n")

    def visits(steps: Column, longer: int, role: str) -> DataFrame:
        return at(F.explode(F.transform(F.array_distinct(steps), lambda step: own + step)), longer, role)

    return at(own, 0, "home").union(visits(both, 0, "same")).union(visits(up, 1, "shorter"))


def letter_matrix(words: pd.Series) -> np.ndarray:
    """The code points of words of one length, one row each."""
    data = "".join(words).encode("utf-32-le")
    return np.frombuffer(data, dtype="<u4").reshape(len(words), -1)


def points_of(letters: np.ndarray) -> np.ndarray:
    """Each word's letter counts, with all letters outside the alphabet in one."""
    counts = np.stack([(letters == ord(c)).sum(axis=1) for c in ALPHABET], axis=1)
    return np.column_stack([counts, letters.shape[1] - counts.sum(axis=1)]).astype(np.int32)


def close_points(
    points: np.ndarray, visitors: np.ndarray, reach: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (visitor, point) of all pairs at most ``reach`` apart, by a k-d tree over ``points``."""
    branches = [(np.arange(len(points)), np.arange(len(visitors)))]
    while branches:
        inside, sent = branches.pop()
        if not len(inside) or not len(sent):
            continue
        low, high = points[inside].min(axis=0), points[inside].max(axis=0)
        there = visitors[sent]
        outside = np.maximum(low - there, 0) + np.maximum(there - high, 0)
        sent = sent[outside.sum(axis=1) <= reach]
        axis = np.argmax(points[inside].std(axis=0))
        if len(inside) <= LEAF_WORDS or low[axis] == high[axis]:
            step = max(1, 1_000_000 // (len(inside) * points.shape[1]))
            for part in (sent[i : i + step] for i in range(0, len(sent), step)):
                apart = np.abs(visitors[part][:, None] - points[inside][None]).sum(axis=2)
                visitor, point = np.nonzero(apart <= reach)
                yield part[visitor], inside[point]
        else:
            along = points[inside, axis]
            lower = along <= min(np.median(along), high[axis] - 1)
            branches += [(inside[lower], sent), (inside[~lower], sent)]


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(axis=1) == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each longer word is the shorter one with one letter more."""
    ahead = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= short.shape[1]


def near_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Of each word that meets near words in this cell: how many, and the most frequent one."""
    # A smaller place in this order is a better form.
    cell = cell.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    n_near, best = np.zeros(len(cell), dtype=np.int64), np.full(len(cell), len(cell))
    home = np.flatnonzero(cell["role"] == "home")
    for role, reach, differ in (("same", 2, one_replaced), ("shorter", 1, one_inserted)):
        visitors = np.flatnonzero(cell["role"] == role)
        if not len(home) or not len(visitors):
            continue
        own, others = letter_matrix(cell["word"][home]), letter_matrix(cell["word"][visitors])
        for visitor, point in close_points(points_of(own), points_of(others), reach):
            near = differ(others[visitor], own[point])
            a, b = visitors[visitor[near]], home[point[near]]
            # Words of one length visit each other; a shorter word's visit counts for both.
            for word, other in ((a, b), (b, a)) if role == "shorter" else ((a, b),):
                np.add.at(n_near, word, 1)
                np.minimum.at(best, word, other)
    found = np.flatnonzero(n_near)
    return pd.DataFrame(
        {
            "word": cell["word"][found].to_numpy(),
            "n_near": n_near[found],
            "best": cell["word"][best[found]].to_numpy(),
            "best_n": cell["n"][best[found]].to_numpy(),
        }
    )


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, ``n_near``, and ``best``: the most frequent near word (the first in order of equals) and its n."""
    cells = with_cells(vocabulary, choose_splits(vocabulary))
    found = cells.groupBy("length", "cell").applyInPandas(near_in_cell, NEAR_SCHEMA)
    rank = F.struct((-F.col("best_n")).alias("rank"), F.col("best").alias("word"), F.col("best_n").alias("n"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(rank).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """word and ``root``: where following ``form`` from word to word ends.

    Each turn doubles the steps that were followed. A form is several times as frequent as
    its word, so paths are short and never return.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(reached.join(onward, "root", "left"))
        reached = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return reached


def group_variants(words: DataFrame) -> DataFrame:
    """Every frequent enough word with the word that it is probably a variant of.

    ``words`` has a ``word`` for each occurrence; nulls are left out. Returns word, ``form``
    (its most frequent near word, if that occurs several times as often, else null),
    ``root`` (the form's form and so on; the word itself without one), n, ``n_near`` and ``form_n``.
    """
    vocabulary = stored(count_words(words))
    near = stored(near_words(vocabulary))
    own = vocabulary.join(near, "word", "left")
    is_form = F.col("best.n") >= FORM_FACTOR * F.col("n")
    named = own.select(
        "word",
        F.when(is_form, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.n")).alias("form_n"),
    )
    return named.join(last_forms(named.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def text_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """doc_id and ``word`` for each run of at least ``min_letters`` letters in the texts."""
    return docs.select("doc_id", F.explode(letter_runs(F.col("text"), min_letters)).alias("word"))


def document_spelling(spark: SparkSession, root: str) -> DataFrame:
    """``group_variants`` of all documents' words."""
    return group_variants(text_words(read_table(spark, root, "documents")))
