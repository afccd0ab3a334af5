"""Strict reading of JSON text held in a column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard JSON only: Spark's reader also takes single quotes and NaN unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Follows the checked text in an array of two, so text after its end is noticed.
END_MARK = "end of text"

# A bare number and what stands before it since the last match: strings are passed over whole.
BARE_NUMBER = r"""(?s)\G((?:[^"0-9\-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*)"""


def is_object_array(text: Column) -> Column:
    """Whether the whole text is one JSON array that holds nothing but objects; false for null.

    Repeated names in an object are allowed, as JSON itself allows them.
    """
    marked = F.concat(F.lit("["), text, F.lit(f', [{{"{END_MARK}": null}}]]'))
    lists = F.from_json(marked, "array<array<map<string,string>>>", STRICT)
    ends = F.array_contains(F.map_keys(F.get(F.get(lists, F.lit(1)), F.lit(0))), END_MARK)
    objects = F.forall(F.get(lists, F.lit(0)), lambda item: item.isNotNull())
    return F.coalesce((F.size(lists) == 2) & ends & objects, F.lit(False))


def quote_numbers(text: Column) -> Column:
    """Valid JSON with its bare numbers as strings, which keeps their spelling (``1.50``, ``1e3``)."""
    return F.regexp_replace(text, BARE_NUMBER, '$1"$2"')
