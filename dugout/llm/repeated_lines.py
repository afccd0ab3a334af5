"""Removal of lines that many documents share, such as menus, notices and footers.

Lines are compared by their key: white space at both ends removed, A-Z in lower case.
Keys that are long enough and found in enough documents are boilerplate. Their lines stay
only in the document with the largest ``doc_id``. Only 128-bit hashes of keys are counted
and joined; the texts move once, to meet the places of their dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.text import let, lower_ascii, stored
from dugout.tables import read_table

# White space that a key doesn't begin or end with.
WHITE = " \t\n\v\f\r"

# Code points of the shortest key that is compared.
MIN_LENGTH = 20

# Documents that hold a dropped line, at least.
MIN_DOCUMENTS = 3

# A key held by one in this many of all (line, document) pairs or more is joined by broadcast.
# There are at most this many of them.
SPREAD = 10_000


def lines(text: Column) -> Column:
    """The lines of a text; one empty line for a null or empty text."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    return lower_ascii(F.btrim(line, F.lit(WHITE)))


def text_of() -> Column:
    """Tells rows apart that share a ``doc_id``."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("version")


def line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    """doc_id, version, ``at`` (place of the line) and ``key``, two hashes, of each long enough line."""
    each = docs.where("doc_id is not null").select(
        "doc_id", text_of(), F.posexplode(F.transform(lines(F.col("text")), line_key)).alias("at", "line")
    )
    key = F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit("line"), "line").alias("b"))
    return each.where(F.length("line") >= min_length).select("doc_id", "version", "at", key.alias("key"))


def repeated_keys(hashes: DataFrame, min_documents: int) -> DataFrame:
    """key, ``holders`` (documents that have it) and ``keeper``, the largest of them."""
    found = hashes.groupBy("key").agg(
        F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper")
    )
    return found.where(F.col("holders") >= min_documents)


def dropped_lines(hashes: DataFrame, repeated: DataFrame) -> DataFrame:
    """doc_id, version and ``dropped``, the places of lines that another document keeps.

    Keys that a large share of documents hold are joined by broadcast, so that none of
    them fills a task.
    """
    total = repeated.agg(F.sum("holders")).first()[0] or 0
    frequent = F.col("holders") > total / SPREAD
    common = F.broadcast(repeated.where(frequent).select("key", "keeper"))
    rest = repeated.where(~frequent).select("key", "keeper")
    met = hashes.join(common, "key").unionByName(hashes.join(common, "key", "left_anti").join(rest, "key"))
    return (
        met.where("doc_id < keeper")
        .groupBy("doc_id", "version")
        .agg(F.array_sort(F.collect_set("at")).alias("dropped"))
    )


def without(all_lines: Column, dropped: Column) -> Column:
    """The lines except those at the places in ``dropped``, which are in order."""

    def stretches(places: Column) -> Column:
        ends = F.concat(places, F.array(F.size(all_lines)))
        starts = F.concat(F.array(F.lit(0)), F.transform(places, lambda p: p + 1))
        return F.flatten(F.zip_with(starts, ends, lambda s, e: F.slice(all_lines, s + 1, e - s)))

    return let(dropped, stretches)


def drop_repeated_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Every row of ``docs`` with ``lines``, ``n_dropped`` and ``kept``, the text that is left.

    Existing columns of these names are replaced. A null text counts as one empty line.
    Rows that share a ``doc_id`` count as one document; rows without one keep all their
    lines and count for no other.
    """
    hashes = line_hashes(docs, min_length)
    repeated = stored(repeated_keys(hashes, min_documents))
    places = dropped_lines(hashes, repeated).select(
        F.col("doc_id").alias("of_id"), F.col("version").alias("of_version"), F.col("dropped").alias("places")
    )
    bare = docs.drop("lines", "n_dropped", "kept", "of_id", "of_version", "places")
    same = (bare["doc_id"] == places["of_id"]) & (F.xxhash64(F.coalesce(bare["text"], F.lit(""))) == places["of_version"])
    joined = bare.join(places, same, "left").withColumn("lines", lines(F.col("text")))
    some = F.col("places").isNotNull()
    return (
        joined.withColumn("n_dropped", F.when(some, F.size("places")).otherwise(0))
        .withColumn("kept", F.when(some, without(F.col("lines"), F.col("places"))).otherwise(F.col("lines")))
        .withColumn("kept", F.array_join("kept", "\n"))
        .drop("of_id", "of_version", "places")
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, how many of them others keep, and a digest of the rest."""
    return drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.col("n_dropped").cast("long").alias("n_dropped"),
        F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"),
    )
