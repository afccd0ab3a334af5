"""Compact document fingerprints by one-permutation MinHash.

Each shingle is hashed once. The hash's high bits choose one of 128 bins, and a
bin keeps its smallest hash. A bin without a shingle borrows from a full one,
found by probing bins in an order fixed for each bin and attempt (optimal
densification), so two texts that fill the same bins borrow alike. Of every
bin only the lowest four bits are stored, as one hexadecimal digit. Two
unrelated bins agree in four bits once in 16 times, which the likeness corrects.

Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dugout.llm.text import let, lower_ascii, shingle_hashes, words
from dugout.tables import read_table

BINS = 128
BIN_SHIFT = 57  # 64 bits less the 7 that choose the bin
CHANCE = 1 / 16  # that two unrelated digits agree
PROBES = 32

# Neighbouring documents that one task sorts together, on average.
DOCS_PER_BLOCK = 2_000

# Ranges of ids at most; beyond that, they hold more documents each.
MAX_BLOCKS = 10_000


def bin_minima(hashes: Column) -> Column:
    """The smallest hash of each bin, null for an empty bin.

    The bins' lower edges are sorted in among the hashes: what follows an edge
    is the bin's minimum, unless it is the next edge.
    """
    edges = F.array(*[F.lit((b - BINS // 2) << BIN_SHIFT) for b in range(BINS)])

    def is_edge(h: Column) -> Column:
        return h.bitwiseAND(F.lit((1 << BIN_SHIFT) - 1)) == 0

    def minima(ordered: Column) -> Column:
        followers = F.transform(
            ordered, lambda h, i: F.when(is_edge(h), F.struct(F.get(ordered, i + 1).alias("next")))
        )
        return F.transform(
            F.filter(followers, lambda f: f.isNotNull()),
            lambda f: F.when(~is_edge(f["next"]), f["next"]),
        )

    return let(F.sort_array(F.array_union(edges, hashes)), minima)


def densified(minima: Column) -> Column:
    """``minima`` with every empty bin filled from a full one; all null if all are empty.

    Where few bins are full, probes may miss them all. Such a bin then takes the full
    bin that ranks first by a hash of both, so that each full bin is as likely.
    """

    def fill(values: Column, full: Column) -> Column:
        def probe(b: Column, attempt: int) -> Column:
            return F.get(values, F.pmod(F.xxhash64(b, F.lit(attempt)), F.lit(BINS)).cast("int"))

        def ranked(b: Column) -> Column:
            ranks = F.transform(
                full, lambda f: F.struct(F.xxhash64(b, f, F.lit(PROBES)).alias("rank"), f.alias("bin"))
            )
            return F.get(values, F.array_min(ranks)["bin"])

        # coalesce stops at the first full bin, so later probes cost nothing.
        return F.transform(
            values, lambda own, b: F.coalesce(own, *[probe(b, k) for k in range(PROBES)], ranked(b))
        )

    def full_bins(values: Column) -> Column:
        return F.array_compact(F.transform(values, lambda v, b: F.when(v.isNotNull(), b)))

    return let(minima, lambda m: let(full_bins(m), lambda full: fill(m, full)))


def fingerprint(text: Column) -> Column:
    """128 hexadecimal digits for a text with words, an empty string for one without.

    Shingles are five words of the text with A-Z in lower case.
    """
    bins = densified(bin_minima(shingle_hashes(words(lower_ascii(text)))))
    digits = F.transform(bins, lambda v: F.lower(F.hex(v.bitwiseAND(F.lit(15)))))
    return F.array_join(digits, "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts from their fingerprints, 0 to 1.

    Two texts without words are alike (1); one without words is unlike any other (0).
    """
    agree = F.aggregate(
        F.sequence(F.lit(1), F.lit(BINS)),
        F.lit(0),
        lambda n, i: n + (F.substr(a, i, F.lit(1)) == F.substr(b, i, F.lit(1))).cast("int"),
    )
    corrected = (agree / F.lit(float(BINS)) - CHANCE) / (1 - CHANCE)
    return (
        F.when(a == b, F.lit(1.0))
        .when((a == "") | (b == ""), F.lit(0.0))
        .otherwise(F.greatest(F.lit(0.0), corrected))
    )


def id_blocks(docs: DataFrame, ids: Column) -> Column:
    """The number of the range that ``ids`` fall into; ranges hold about as many documents each.

    Their bounds are quantiles of ``doc_id``, so clustered ids are spread as well.
    """
    blocks = min(MAX_BLOCKS, max(1, docs.where("doc_id is not null").count() // DOCS_PER_BLOCK))
    quantiles = F.percentile_approx(
        "doc_id", [k / blocks for k in range(blocks)], max(10_000, 4 * blocks)
    )
    bounds = sorted(set(docs.agg(quantiles.alias("bounds")).first()["bounds"] or []))
    # Spark folds this into one constant.
    low = F.split(F.lit(",".join(map(str, bounds))), ",").try_cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(F.get(low, at + step - 1) <= ids, at + step).otherwise(at),
    )


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the values of the next document by falling ``doc_id``.

    After the lowest id comes the highest. Ids are cut into ranges that are
    sorted separately; the first document of a range also visits the range before
    it, as the successor of that range's last one. Only one row per range is
    ordered globally. Repeated ids follow in the order of the other columns, and
    null ids come last.
    """
    ids = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    block = id_blocks(docs, ids)

    tops = docs.groupBy(block.alias("block")).agg(F.max(ids).alias("top_id"))
    before = F.lead("block").over(Window.orderBy("block"))
    highest = F.first("block").over(Window.orderBy("block"))
    visits = F.broadcast(
        tops.select("block", "top_id", F.coalesce(before, highest).alias("visited"))
    )

    rank = F.struct("doc_id", *columns)
    placed = docs.select("doc_id", *columns, ids.alias("sort_id"), block.alias("block")).join(
        visits, "block"
    )
    first_of_block = F.col("sort_id") == F.col("top_id")
    stay = F.struct(F.col("block").alias("at"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("visited").alias("at"), F.lit(True).alias("guest"))
    both = placed.withColumn(
        "place", F.explode(F.when(first_of_block, F.array(stay, visit)).otherwise(F.array(stay)))
    )
    order = Window.partitionBy("place.at").orderBy(
        F.col("place.guest"), F.col("sort_id").desc(), rank.desc()
    )
    followed = both.select(
        "doc_id",
        *columns,
        "place",
        *[F.lead(c).over(order).alias(f"next_{c}") for c in columns],
    )
    return followed.where(~F.col("place.guest")).drop("place")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited copies, with the likeness of each pair.

    A copy's last third is replaced by as many characters from the start of the
    next document (by falling ``doc_id``), or all of it if that is shorter.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = docs.select("doc_id", text.alias("text"), fingerprint(text).alias("fingerprint"))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(
        F.substr("text", F.lit(1), F.length("text") - third),
        F.substr("next_text", F.lit(1), third),
    )
    return (
        with_next(marked, ["text", "fingerprint"])
        .withColumn("edited", edited)
        .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            "fingerprint",
            "edited_fingerprint",
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """``compare_with_edits`` over all documents."""
    return compare_with_edits(read_table(spark, root, "documents"))
