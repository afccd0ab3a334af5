"""Benchmark items that leaked into documents, exactly or with few edits.

An item may differ from the document's passage by up to k single-character
edits. Cut into k + 1 pieces, at least one piece must then occur unchanged, so
all pieces are searched for at once, and only around the hits is the edit
distance computed, for all positions in one pass over the bits of an integer.

Texts are compared in lower case, with anything but letters and digits as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.tables import read_table

# Edits allowed, as a share of an item's characters.
MAX_ERROR = 0.06

# Items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000


def plain(text: Column) -> Column:
    """Words in lower case with one space before, between and after; null for none."""
    spaced = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")
    return F.when(F.trim(spaced) != "", F.concat(F.lit(" "), F.trim(spaced), F.lit(" ")))


@dataclass
class Pattern:
    """An item's text, prepared for the bit-parallel search."""

    item_id: int
    text: str
    errors: int

    def __post_init__(self) -> None:
        self.masks: dict[str, int] = {}
        for i, char in enumerate(self.text):
            self.masks[char] = self.masks.get(char, 0) | 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        """Offset and text of ``errors + 1`` pieces of about equal length."""
        parts = self.errors + 1
        cuts = [len(self.text) * i // parts for i in range(parts + 1)]
        return ((a, self.text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))

    def best_in(self, window: str) -> tuple[int, int]:
        """Fewest edits that turn the item into a part of ``window``, and where that part ends."""
        exact = window.find(self.text)
        if exact >= 0:
            return 0, exact + len(self.text)
        every, last = (1 << len(self.text)) - 1, 1 << (len(self.text) - 1)
        up, down, edits = every, 0, len(self.text)
        best = (edits, 0)
        for end, char in enumerate(window, 1):
            match = self.masks.get(char, 0) | down
            diagonal = (((match & up) + up) ^ up) | match
            right_up = (down | ~(diagonal | up)) & every
            right_down = up & diagonal
            edits += bool(right_up & last) - bool(right_down & last)
            shifted = right_up << 1
            down = shifted & diagonal & every
            up = (right_down << 1 | ~(shifted | diagonal)) & every
            best = min(best, (edits, end))
        return best


class Searcher:
    """Finds all items of a list in a text."""

    def __init__(self, items: list[tuple[int, str]], max_error: float) -> None:
        self.patterns = [Pattern(i, t, int(len(t) * max_error)) for i, t in items]
        owners: dict[str, list[tuple[int, int]]] = {}
        for n, pattern in enumerate(self.patterns):
            for offset, piece in pattern.pieces():
                owners.setdefault(piece, []).append((n, offset))
        self.machine = ahocorasick.Automaton()
        for piece, places in owners.items():
            self.machine.add_word(piece, (len(piece), places))
        if owners:
            self.machine.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Item, edits, start and end of its best match, for each item within its allowance."""
        if not self.patterns:
            return
        starts: dict[int, set[int]] = {}
        for last, (length, places) in self.machine.iter(text):
            for n, offset in places:
                starts.setdefault(n, set()).add(last + 1 - length - offset)
        for n, found in starts.items():
            pattern, best = self.patterns[n], None
            for low, high in self.windows(sorted(found), pattern):
                edits, end = pattern.best_in(text[max(0, low) : high])
                best = min(best or (edits, max(0, low) + end), (edits, max(0, low) + end))
                if best[0] == 0:
                    break
            if best and best[0] <= pattern.errors:
                edits, end = best
                yield pattern.item_id, edits, max(0, end - len(pattern.text) - edits), end

    @staticmethod
    def windows(starts: list[int], pattern: Pattern) -> Iterator[tuple[int, int]]:
        """Stretches that hold every match near the given starts, overlapping ones joined."""
        low = high = None
        for start in starts:
            a, b = start - pattern.errors, start + len(pattern.text) + pattern.errors
            if high is not None and a <= high:
                high = b
                continue
            if high is not None:
                yield low, high
            low, high = a, b
        yield low, high


def find_leaks(docs: DataFrame, items: DataFrame, max_error: float = MAX_ERROR) -> DataFrame:
    """Which documents hold which items: doc_id, item_id, edits, start, end.

    ``items`` has item_id and text. ``start`` and ``end`` count characters of the
    plain text (see ``plain``); ``start`` is exact for an unedited item and else the
    earliest possible. Null and wordless texts match nothing, and rows without doc_id
    or item_id are left out. Different texts under one item_id are searched for and
    reported apart; repeated documents are reported as often as they occur. Items are
    searched for in passes of bounded size, each over all documents.
    """
    spark = docs.sparkSession
    listed = items.select("item_id", plain(F.col("text")).alias("text")).dropna().distinct()
    passes = listed.count() // ITEMS_PER_PASS + 1

    def matches(number: int) -> DataFrame:
        part = listed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        shared = spark.sparkContext.broadcast([(r["item_id"], r["text"]) for r in part.collect()])

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            searcher = Searcher(shared.value, max_error)
            for batch in batches:
                yield pd.DataFrame(
                    [
                        (doc_id, *match)
                        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                        for match in searcher.search(text)
                    ],
                    columns=["doc_id", "item_id", "edits", "start", "end"],
                )

        texts = docs.select("doc_id", plain(F.col("text")).alias("text")).dropna()
        return texts.mapInPandas(search, "doc_id long, item_id long, edits int, start long, end long")

    return reduce(DataFrame.unionAll, [matches(n) for n in range(passes)])


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
