"""Words, shingles and small expression helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.session import scratch_root

# White space that separates words: space, tab, line feed, vertical tab, form
# feed and carriage return. Everything else belongs to a word.
SPACES = r"[\x20\x09-\x0D]+"

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text, unchanged and in order; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    return F.translate(text, UPPER_ASCII, UPPER_ASCII.lower())


def shingle_hashes(word_list: Column, size: int = 5) -> Column:
    """A 64-bit hash of each run of ``size`` words, repeats included.

    A shorter, non-empty list counts as one run; an empty list has none.
    """

    def runs(ws: Column) -> Column:
        starts = F.slice(ws, F.lit(1), F.greatest(F.size(ws) - (size - 1), F.lit(1)))
        return F.transform(
            starts, lambda w, i: F.xxhash64(w, *[F.get(ws, i + k) for k in range(1, size)])
        )

    return let(word_list, runs)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed now and read from the session's checkpoint folder from now on."""
    scratch_root(df.sparkSession)  # gives a local session without such a folder one of its own
    return df.checkpoint()
