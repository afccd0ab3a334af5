"""Byte-level BPE encoding and decoding of texts in Arrow batches.

A text is cut into pieces by the vocabulary's split pattern, and each piece is
encoded separately: starting from its bytes, the neighbouring pair whose joined
bytes have the lowest rank is merged until no joined pair is in the vocabulary.

Most of a corpus consists of few distinct pieces, so a task merges each piece
once and remembers its ids; texts are then put together from them as arrays.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.tables import read_table

# How the vocabulary's texts are cut into pieces. (?U) gives \s its Unicode meaning.
SPLIT_PATTERN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Pieces whose ids a task remembers, some 60 MB; beyond it, it starts anew.
MAX_FREQUENT_PIECES = 400_000

# Pieces or ids that are worked on at once, unless a single text has more.
PART_VALUES = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks, from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@dataclass(frozen=True)
class Vocabulary:
    """Byte strings and their ranks, sent to every executor. The rank is the token's id."""

    ranks: Broadcast[dict[bytes, int]]

    @staticmethod
    def of(spark: SparkSession, ranks: dict[bytes, int]) -> Vocabulary:
        return Vocabulary(spark.sparkContext.broadcast(ranks))


def pieces(text: Column) -> Column:
    """The separately encoded pieces of a text; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))


def encode_piece(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece.

    Parts are held by where they start and end. The heap brings the pair of lowest rank,
    the first of equal ones; pairs whose parts have changed since are passed over.
    """
    if data in ranks:
        return [ranks[data]]
    size = len(data)
    ends, before = list(range(1, size + 1)), list(range(-1, size))
    pairs = [(ranks[pair], i, i + 2) for i in range(size - 1) if (pair := data[i : i + 2]) in ranks]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], before[end] = end, 0, start
        for left in (before[start], start):
            if left >= 0 and ends[left] < size:
                right = ends[ends[left]]
                if (rank := ranks.get(data[left:right])) is not None:
                    heappush(pairs, (rank, left, right))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[data[start : ends[start]]])
        start = ends[start]
    return ids


def bounds(sizes: np.ndarray) -> np.ndarray:
    """Where stretches of these sizes begin, one after another, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def in_parts(lists: pa.ListArray) -> Iterator[pa.ListArray]:
    """A few lists after another, so that results needn't be held for a whole batch of texts."""
    part = bounds(lengths(lists))[:-1] // PART_VALUES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(lists)]
    return (lists[a:b] for a, b in pairwise(cuts))


def lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().to_numpy(zero_copy_only=False)


def joined_ids(texts: pa.ListArray, ids_of: list[bytes], which: np.ndarray) -> pa.ListArray:
    """The ids of each text's pieces in a row; ``which`` says where in ``ids_of`` each piece's are."""
    sizes = np.fromiter(map(len, ids_of), np.int64, len(ids_of)) // 4
    ids = np.frombuffer(b"".join(ids_of), np.int32)
    taken = sizes[which]
    ends = bounds(taken)
    at = np.repeat(bounds(sizes)[which] - ends[:-1], taken) + np.arange(ends[-1])
    texts_end = ends[bounds(lengths(texts))]
    return pa.ListArray.from_arrays(pa.array(texts_end, pa.int32()), pa.array(ids[at]))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, frequent: int = MAX_FREQUENT_PIECES
) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, to every row of ``docs``.

    Null and empty texts get an empty list. The result doesn't depend on
    ``frequent``, which only says how many pieces a task remembers.
    """
    shared = vocabulary.ranks

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks, known = shared.value, {}

        def encoded(texts: pa.ListArray) -> pa.ListArray:
            distinct = texts.flatten().dictionary_encode()
            if len(known) > frequent:
                known.clear()
            found = []
            for piece in distinct.dictionary.to_pylist():
                if piece not in known:
                    known[piece] = array("i", encode_piece(piece.encode(), ranks)).tobytes()
                found.append(known[piece])
            return joined_ids(texts, found, distinct.indices.to_numpy(zero_copy_only=False))

        for texts in batches:
            yield from map(encoded, in_parts(texts))

    return docs.withColumn("ids", ids_of(pieces(F.col("text"))))


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, result: str = "decoded", packed: str | None = None
) -> DataFrame:
    """Add the bytes that ``ids`` stand for: their byte strings, one after another.

    With ``packed``, a column of that name holds the ids themselves as unsigned 32-bit
    integers, lowest byte first. Both are made where the ids are, which go to Python once.
    """
    shared = vocabulary.ranks
    names = [result, packed] if packed else [result]

    @F.arrow_udf(", ".join(f"`{name}` binary" for name in names))
    def byte_forms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = [b""] * (max(shared.value.values(), default=-1) + 1)
        for data, rank in shared.value.items():
            tokens[rank] = data
        table = pa.array(tokens, pa.binary())

        def forms(texts: pa.ListArray) -> pa.StructArray:
            found = table.take(texts.flatten())
            sizes = pc.binary_length(found).to_numpy(zero_copy_only=False)
            columns = [cut(found.buffers()[2] or b"", bounds(sizes)[bounds(lengths(texts))])]
            if packed:
                columns.append(little_endian(texts))
            return pa.StructArray.from_arrays(columns, names)

        for texts in batches:
            yield from map(forms, in_parts(texts))

    forms = F.col("byte_forms")
    added = encoded.withColumn("byte_forms", byte_forms("ids"))
    return added.withColumns({name: forms[name] for name in names}).drop("byte_forms")


def cut(data: bytes | pa.Buffer, ends: np.ndarray) -> pa.Array:
    """``data`` cut at ``ends``, which begin with 0."""
    offsets = pa.py_buffer(ends.astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, offsets, pa.py_buffer(data)])


def little_endian(texts: pa.ListArray) -> pa.Array:
    """Each text's token ids as unsigned 32-bit integers, lowest byte first."""
    data = texts.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
    return cut(data, 4 * bounds(lengths(texts)))


def token_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document: number of tokens and SHA-256 of its ids and of the decoded bytes."""
    encoded = encode(docs.select("doc_id", "text"), vocabulary)
    return decode(encoded, vocabulary, packed="packed").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_digests(
    spark: SparkSession, root: str, tokenizers: str | None = None
) -> DataFrame:
    """``token_digests`` of all documents by the ranks in ``byte_bpe_50k.tiktoken``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    ranks = read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return token_digests(read_table(spark, root, "documents"), Vocabulary.of(spark, ranks))
