"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more. Such sets of sizes m and n share at least 3/4 of the
larger one, which gives a chain of exact filters, cheapest first:

1.  *Partners.* Of each set only the 3/8 with the smallest hashes are counted. A
    linked pair must share several of these, so a document with fewer that occur
    elsewhere has no link; that holds for most documents.
2.  *Prefixes.* The rest order their shingles from rare to common. A linked pair
    has a shingle in common among the first quarter of each.
3.  *Groups.* Documents of one size with one prefix form a group. Groups are paired
    through their prefixes, filtered by size, then expanded, and members verified.

Documents are often many copies of one. So each group is first compared with the
most typical groups that it meets; all other comparisons are made only between
documents that aren't connected yet. No link between components is lost, and a
cluster of n copies needs about n comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.components import connected_components
from dugout.llm.text import lower_ascii, shingle_hashes, stored, words
from dugout.operators.dimensions import MAX_BROADCAST_ROWS
from dugout.tables import read_table

SHINGLE = 5

# Least similarity, in hundredths.
SIMILAR = 75

# Rounds of comparisons with typical documents before all others that are left.
TYPICAL_ROUNDS = 4

# One more shared shingle is asked of each this many in a set's sample.
SAMPLE_STEP = 8


def least_shared(size: Column) -> Column:
    """Shingles that a set of this size shares with any set it links to, at least."""
    return F.ceil(size * SIMILAR / 100).cast("int")


def similar(shared: Column, size_a: Column, size_b: Column) -> Column:
    """Whether shared / (size_a + size_b - shared) reaches the least similarity."""
    return shared * (100 + SIMILAR) >= (size_a + size_b) * SIMILAR


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, ``shingles`` (distinct hashes in ascending order) and their number ``n``."""
    found = F.sort_array(
        F.array_distinct(shingle_hashes(words(lower_ascii(F.col("text"))), SHINGLE))
    )
    return docs.select("doc_id", found.alias("shingles")).withColumn("n", F.size("shingles"))


def sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Shingle sets of the documents whose ``doc_id`` is in ``ids``."""
    few = ids.count() <= MAX_BROADCAST_ROWS
    return shingle_sets(docs.select("doc_id", "text").join(F.broadcast(ids) if few else ids, "doc_id"))


def hash_samples(sets: DataFrame) -> DataFrame:
    """doc_id, n and ``sample``, the shingles with the smallest hashes that partners are sought by."""
    length = F.col("n") - least_shared(F.col("n")) + 1 + F.floor(F.col("n") / SAMPLE_STEP)
    sample = F.slice("shingles", F.lit(1), length.cast("int"))
    return sets.select("doc_id", "n", F.when(F.col("n") > 0, sample).alias("sample"))


def with_partners(samples: DataFrame) -> DataFrame:
    """Ids of documents that may have a link; a superset of those that have one."""
    each = samples.select("doc_id", F.explode("sample").alias("s"))
    repeated = each.groupBy("s").agg(F.count("*").alias("uses")).where("uses > 1").select("s")
    met = each.join(repeated, "s").groupBy("doc_id").agg(F.count("*").alias("met"))
    # A linked set may be smaller than this one, down to its least shared size, and so
    # may be the part of the samples that the two have in common.
    asked = F.floor(least_shared(F.col("n")) / SAMPLE_STEP) + 1
    return samples.join(met, "doc_id").where(F.col("met") >= asked).select("doc_id").distinct()


def prefixes(nodes: DataFrame) -> DataFrame:
    """Rare-first prefixes: node, n, ``common`` (shingles found in other nodes), ``prefix``.

    Shingles of one node only come first in the order but match nothing, so they
    shorten the prefix and are left out. Nodes without enough common ones drop out.
    """
    each = nodes.select("node", "n", F.explode("shingles").alias("s"))
    uses = each.groupBy("s").agg(F.count("*").alias("uses")).where("uses > 1")
    common = (
        each.join(uses, "s")
        .groupBy("node", "n")
        .agg(F.array_sort(F.collect_list(F.struct("uses", "s"))).alias("shared"))
        .withColumn("common", F.size("shared"))
    )
    spare = F.col("common") - least_shared(F.col("n")) + 1
    return common.where(spare > 0).select(
        "node", "n", "common", F.slice("shared", F.lit(1), spare)["s"].alias("prefix")
    )


def verified(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose shingle sets are similar."""
    a = nodes.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("of_a"))
    b = nodes.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .where(similar(shared, F.col("n_a"), F.col("n_b")))
        .select("a", "b")
    )


def links_to_typical(
    postings: DataFrame, found: DataFrame, nodes: DataFrame, turn: int
) -> DataFrame:
    """New links of groups' heads to the most typical heads that they meet elsewhere.

    Of each shingle's groups the one with the fewest shingles of its own is typical on
    the first turn; later turns take one by a hash, so that each brings another.
    Every other head, unless ``found`` connects the two already, is compared with
    the typical head that it shares the most shingles with: one comparison a group.
    """
    placed = postings.join(
        found.select(F.col("id").alias("head"), "component"), "head", "left"
    ).withColumn("component", F.coalesce("component", "head"))
    rank = F.xxhash64("head", F.lit(turn)) if turn else F.col("unshared")
    typical = placed.groupBy("s").agg(
        F.min(F.struct(rank.alias("rank"), "head", "component")).alias("best")
    )
    met = (
        placed.join(typical, "s")
        .where("component != best.component")
        .groupBy(F.col("head").alias("a"), F.col("best.head").alias("b"))
        .agg(F.count("*").alias("times"))
    )
    return verified(met.groupBy("a").agg(F.max_by("b", F.struct("times", "b")).alias("b")), nodes)


def nearer_labels(found: DataFrame, links: DataFrame) -> DataFrame:
    """``found`` (id, component) after new links (a, b), one for each a.

    Ids with one component are connected, but connected ids may still have several: this
    follows a link and one more step, which is enough to spare most repeated comparisons.
    """
    joined = found.join(links, found["id"] == links["a"], "full").select(
        F.coalesce("id", "a").alias("id"), F.least("component", "b").alias("component")
    )
    onward = joined.select(F.col("id").alias("component"), F.col("component").alias("next"))
    return joined.join(onward, "component", "left").select("id", F.coalesce("next", "component").alias("component"))


def links_between(members: DataFrame, postings: DataFrame, found: DataFrame, nodes: DataFrame) -> DataFrame:
    """All links between nodes that ``found`` doesn't connect."""
    placed = members.join(
        found.select(F.col("id").alias("node"), "component"), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    parts = (
        placed.groupBy("group", "component")
        .agg(F.max("common").alias("common"), F.first("n").alias("n"))
        .join(postings.select("group", "s", "at"), "group")
        .withColumn("left", F.col("common") - F.col("at"))
    )
    # Where several components meet, all but the largest one are compared with the rest.
    sizes = parts.groupBy("s", "component").agg(F.count("*").alias("size"))
    largest = (
        sizes.groupBy("s")
        .agg(F.count("*").alias("met"), F.max_by("component", F.struct("size", "component")).alias("main"))
        .where("met > 1")
    )
    several = parts.join(largest, "s")
    minor = several.where("component != main").select(
        "s", *[F.col(c).alias(f"{c}_a") for c in ("group", "component", "n", "left")]
    )
    other = several.select("s", *[F.col(c).alias(f"{c}_b") for c in ("group", "component", "n", "left")])
    # At the rarest shingle that two sets share, all the others must still be to come.
    possible = (F.col("component_a") != F.col("component_b")) & similar(
        F.least("left_a", "left_b"), F.col("n_a"), F.col("n_b")
    )
    met = minor.join(other, (minor["s"] == other["s"]) & possible).select(
        "group_a", "component_a", "group_b", "component_b"
    ).distinct()

    def expand(pairs: DataFrame, side: str) -> DataFrame:
        names = {"group": f"group_{side}", "component": f"component_{side}", "node": side}
        own = placed.select(
            *[F.col(c).alias(v) for c, v in names.items()]
        )
        return pairs.join(own, [names["group"], names["component"]])

    pairs = expand(expand(met, "a"), "b")
    return verified(
        pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), nodes
    )


def link_components(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    A text with one to four words has one shingle, the whole sequence. A null or
    wordless text has none and links with nothing. Rows that share a ``doc_id``
    are one document for the links; a row without one stands alone, with a null
    component.
    """
    samples = stored(hash_samples(shingle_sets(docs)))
    partners = stored(with_partners(samples.where("doc_id is not null")))
    digest = F.xxhash64("shingles", F.lit("set")).alias("digest")
    chosen = stored(sets_of(docs, partners).select("doc_id", "n", digest))
    first = stored(chosen.groupBy("n", "digest").agg(F.min("doc_id").alias("node")))
    # An id that is repeated with other texts has several sets here; each counts as its own.
    heads = first.select(F.col("node").alias("doc_id")).distinct()
    nodes = stored(sets_of(docs, heads).withColumnRenamed("doc_id", "node"))
    same_set = chosen.join(first, ["n", "digest"])
    copies = same_set.where("doc_id != node").select(
        F.col("doc_id").alias("a"), F.col("node").alias("b")
    )

    prefixed = stored(prefixes(nodes))
    unshared = F.struct((F.col("n") - F.col("common")).alias("unshared"), "node")
    groups = prefixed.groupBy("n", "prefix").agg(
        F.min("node").alias("group"), F.min(unshared).alias("best")
    )
    members = stored(
        prefixed.join(groups, ["n", "prefix"]).select(
            "node", "n", "common", "group", F.col("best.node").alias("head")
        )
    )
    postings = stored(
        groups.select(
            "group",
            F.col("best.unshared").alias("unshared"),
            F.col("best.node").alias("head"),
            F.posexplode("prefix").alias("at", "s"),
        )
    )
    to_head = members.select(F.col("node").alias("a"), F.col("head").alias("b")).where("a != b")
    links = stored(verified(to_head, nodes))
    labels = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    for turn in range(TYPICAL_ROUNDS):
        new = stored(links_to_typical(postings, labels, nodes, turn))
        if new.isEmpty():
            break
        links = links.union(new)
        labels = stored(nearer_labels(labels, new))
    joined = stored(connected_components(links))
    rest = links_between(members, postings, joined, nodes)
    # Every id links straight to its component now, which leaves little to follow.
    direct = joined.select(F.col("id").alias("a"), F.col("component").alias("b"))
    found = connected_components(direct.union(rest).union(copies))
    return (
        samples.select("doc_id", F.col("n").cast("long").alias("n_shingles"))
        .join(found, F.col("doc_id") == F.col("id"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return link_components(read_table(spark, root, "documents"))
