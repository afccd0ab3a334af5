"""Passages that repeat across documents, found with suffix trees.

A passage is a run of 50 words. Each run of a document is filed under its anchor,
the six words in it with the smallest hash, so equal runs have equal anchors.
Neighbouring runs mostly share their anchor and travel as one stretch of words.

1.  Anchors found in one document only are dropped.
2.  Equal stretches are merged into one that knows its smallest document id, so a
    passage shared by a large part of the corpus is one row.
3.  Stretches that share an anchor but differ are packed into groups that fit into
    memory. The anchor is the prefix that keeps equal suffixes together; where one
    has too many stretches for a group, the prefix grows to the whole run.
4.  Each group's suffix tree is built over the words from the anchor on, and a
    second tree over the words before it, backwards. A node of depth r in the first
    and one of depth 50 - r in the second are, together, a repeated run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.text import let, stored, words
from dugout.tables import read_table

# Words of a run, and of its anchor.
RUN = 50
ANCHOR = 6

# Stretches in one group, on average; each takes about a kilobyte.
GROUP_ROWS = 20_000

# Anchors with more different stretches than this are split by whole runs.
MAX_ANCHOR_ROWS = 50_000

STRETCH = "doc_id long, text_key long, start int, runs int, offset int, anchor long, stretch long"


def anchor_hashes(hashed: np.ndarray) -> np.ndarray:
    """One hash for each run of ``ANCHOR`` words."""
    n = len(hashed) - ANCHOR + 1
    mixed = np.zeros(n, np.uint64)
    for k in range(ANCHOR):
        mixed = (mixed ^ hashed[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def stretches(hashed: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Start, number of runs, anchor's offset, anchor and stretch hash for each shared anchor."""
    if len(hashed) < RUN:
        return
    hashed = hashed.view(np.uint64)
    anchors = anchor_hashes(hashed)
    views = np.lib.stride_tricks.sliding_window_view(anchors, RUN - ANCHOR + 1)
    at = views.argmin(axis=1) + np.arange(len(views))
    bounds = np.flatnonzero(np.diff(at, prepend=-1, append=-1))
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        words_of = hashed[start : end + RUN - 1]
        digest = hashlib.blake2b(words_of.tobytes(), digest_size=8).digest()
        yield (
            start,
            end - start,
            int(at[start]) - start,
            int(anchors[at[start]].view(np.int64)),
            int.from_bytes(digest, "little", signed=True),
        )


def find_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in STRETCH.split(", ")]
    for batch in batches:
        for part in range(0, len(batch), 500):
            rows = batch.iloc[part : part + 500]
            yield pd.DataFrame(
                [
                    (doc_id, key, *found)
                    for doc_id, key, hashed in rows.itertuples(index=False)
                    for found in stretches(hashed)
                ],
                columns=names,
            )


def tree_nodes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A suffix tree over rows of words: their sorted order, and how many words each shares
    with the row before it. Rows under one node of depth d are neighbours that share d words."""
    order = np.lexsort(rows.T[::-1])
    ordered = rows[order]
    same = np.ones((len(rows), rows.shape[1]), bool)
    same[1:] = ordered[1:] == ordered[:-1]
    shared = np.logical_and.accumulate(same, axis=1).sum(axis=1)
    shared[0] = -1
    return order, shared


def node_at(tree: tuple[np.ndarray, np.ndarray], depth: int) -> np.ndarray:
    """Number of the node of the given depth that each row is under."""
    order, shared = tree
    nodes = np.empty(len(order), np.int64)
    nodes[order] = np.cumsum(shared < depth)
    return nodes


def first_documents(group: pd.DataFrame) -> pd.DataFrame:
    """Of every run in a group's stretches, the smallest id of a document that has it."""
    n = len(group)
    offset, runs = group["offset"].to_numpy(), group["runs"].to_numpy()
    after, before = np.zeros((n, RUN), np.int64), np.zeros((n, RUN), np.int64)
    for i, (hashed, at) in enumerate(zip(group["hashed"], offset, strict=True)):
        following, leading = hashed[at : at + RUN], hashed[:at][::-1]
        after[i, : len(following)], before[i, : len(leading)] = following, leading
    suffixes, prefixes = tree_nodes(after), tree_nodes(before)
    doc_id = group["doc_id"].to_numpy()
    first = np.zeros((n, RUN), np.int64)
    for lead in range(RUN - ANCHOR + 1):  # words of the run that precede the anchor
        rows = np.flatnonzero((offset >= lead) & (offset - lead < runs))
        if len(rows):
            run = node_at(suffixes, RUN - lead)[rows] * (n + 1) + node_at(prefixes, lead)[rows]
            _, which = np.unique(run, return_inverse=True)
            smallest = np.full(which.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(smallest, which, doc_id[rows])
            first[rows, offset[rows] - lead] = smallest[which]
    return pd.DataFrame(
        {
            "anchor": group["anchor"],
            "stretch": group["stretch"],
            "first": [first[i, :r] for i, r in enumerate(runs)],
        }
    )


def keyed(docs: DataFrame) -> DataFrame:
    """Texts with a key of their own, since an id may be repeated with another text."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where(
        "doc_id is not null and text is not null"
    )


def whole_runs(stretched: DataFrame) -> DataFrame:
    """``first_documents`` for anchors with very many stretches, by one aggregate over whole runs."""
    runs = stretched.select(
        "anchor",
        "stretch",
        "doc_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(1), F.col("runs")),
                lambda i: F.xxhash64(F.slice("hashed", i, F.lit(RUN))),
            )
        ).alias("at", "run"),
    )
    first = runs.groupBy("anchor", "run").agg(F.min("doc_id").alias("first_id"))
    back = runs.join(first, ["anchor", "run"]).groupBy("anchor", "stretch")
    ordered = F.array_sort(F.collect_list(F.struct("at", "first_id")))
    return back.agg(F.transform(ordered, lambda r: r["first_id"]).alias("first"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Words to remove: doc_id, text_key and ``spans``, word positions from (included) and to.

    They are covered by a run of 50 words that also starts in a document with a
    smaller id. Documents without such a run have no row.
    """
    texts = keyed(docs)
    hashed = F.transform(words(F.col("text")), lambda w: F.xxhash64(w))
    found = texts.select("doc_id", "text_key", hashed.alias("hashed")).mapInPandas(
        find_stretches, STRETCH
    )
    shared = (
        found.groupBy("anchor")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high")
        .select("anchor")
    )
    # Written once: the trees and the final look-up both start from it.
    kept = stored(found.join(shared, "anchor"))

    distinct = kept.groupBy("anchor", "stretch").agg(
        F.min(F.struct("doc_id", "text_key", "start", "runs", "offset")).alias("at")
    )
    crowds = distinct.groupBy("anchor").agg(F.count("*").alias("stretches"))
    sized = stored(
        distinct.join(crowds, "anchor").select("anchor", "stretch", "at.*", "stretches")
    )
    alone = sized.where("stretches = 1").select(
        "anchor", "stretch", F.array_repeat("doc_id", F.col("runs")).alias("first")
    )

    wanted = F.struct("anchor", "stretch", "start", "runs", "offset", "stretches")
    by_text = (
        sized.where("stretches > 1").groupBy("doc_id", "text_key").agg(F.collect_list(wanted).alias("wanted"))
    )

    def cut(ws: Column) -> Column:
        return F.transform(
            "wanted",
            lambda s: s.withField("hashed", F.slice(ws, s["start"] + 1, s["runs"] + (RUN - 1))),
        )

    several = (
        texts.join(by_text, ["doc_id", "text_key"])
        .select("doc_id", F.explode(let(hashed, cut)).alias("s"))
        .select("doc_id", "s.*")
    )
    groups = max(1, sized.where("stretches > 1").count() // GROUP_ROWS)
    treed = (
        several.where(F.col("stretches") <= MAX_ANCHOR_ROWS)
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group"))
        .applyInPandas(first_documents, "anchor long, stretch long, first array<long>")
    )
    crowded = whole_runs(several.where(F.col("stretches") > MAX_ANCHOR_ROWS))
    first = alone.unionByName(treed).unionByName(crowded)

    def spans(repeated: Column) -> Column:
        """Stretches of neighbouring repeated runs, as word positions."""
        starts = F.filter(
            F.transform(repeated, lambda r, i: F.when(r & ~F.coalesce(F.get(repeated, i - 1), F.lit(False)), i)),
            lambda i: i.isNotNull(),
        )
        ends = F.filter(
            F.transform(repeated, lambda r, i: F.when(r & ~F.coalesce(F.get(repeated, i + 1), F.lit(False)), i)),
            lambda i: i.isNotNull(),
        )
        return F.zip_with(
            starts,
            ends,
            lambda a, b: F.struct(
                (F.col("start") + a).alias("from"), (F.col("start") + b + RUN).alias("to")
            ),
        )

    repeated = F.transform("first", lambda f: f < F.col("doc_id"))
    return (
        kept.join(first, ["anchor", "stretch"])
        .select("doc_id", "text_key", let(repeated, spans).alias("spans"))
        .where(F.size("spans") > 0)
        .groupBy("doc_id", "text_key")
        .agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    )


def kept_words(word_list: Column, spans: Column) -> Column:
    """The words outside all ``spans``, which are sorted and may overlap."""
    gap = "array<struct<from:int,to:int>>"
    start = F.struct(F.lit(0).alias("at"), F.from_json(F.lit("[]"), gap).alias("gaps"))

    def step(state: Column, span: Column) -> Column:
        free = F.array(F.struct(state["at"].alias("from"), span["from"].alias("to")))
        return F.struct(
            F.greatest(state["at"], span["to"]).alias("at"),
            F.when(span["from"] > state["at"], F.concat(state["gaps"], free))
            .otherwise(state["gaps"])
            .alias("gaps"),
        )

    def outside(ws: Column) -> Column:
        end = F.struct(F.size(ws).alias("from"), F.size(ws).alias("to"))
        gaps = F.aggregate(F.concat(spans, F.array(end)), start, step)["gaps"]
        return F.flatten(
            F.transform(gaps, lambda g: F.slice(ws, g["from"] + 1, g["to"] - g["from"]))
        )

    return let(word_list, lambda ws: F.when(spans.isNull(), ws).otherwise(outside(ws)))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add ``kept``, the words of each text that no earlier document's passage covers.

    Every row stays, with its other columns. A null text keeps no words, and a row
    without ``doc_id`` keeps all of its words.
    """
    spans = repeated_spans(docs).withColumnsRenamed(
        {"doc_id": "__doc_id", "text_key": "__text_key", "spans": "__spans"}
    )
    here = (F.col("doc_id") == F.col("__doc_id")) & (F.xxhash64("text") == F.col("__text_key"))
    joined = docs.join(spans, here, "left")
    return joined.withColumn("kept", kept_words(words(F.col("text")), F.col("__spans"))).drop(
        "__doc_id", "__text_key", "__spans"
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat earlier ones, and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    n_words = F.size(words(F.col("text"))).cast("long")
    return remove_repeats(docs).select(
        "doc_id",
        n_words.alias("n_words"),
        (n_words - F.size("kept")).alias("n_removed"),
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )
