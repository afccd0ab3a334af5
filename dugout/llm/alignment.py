"""Which tokens of two tokenizers stand for the same text, and how often in a corpus.

Both tokenizers cut the same bytes. Where tokens of both end, a group ends; two tokens
are linked where their bytes overlap. How usual a link is shows only over all documents,
but every document is then measured by it. The pairs of a corpus don't fit in memory, so
they are counted outside of it:

1.  *Runs.* Tasks align documents in blocks of a few megabytes. A block's pairs are
    dealt by a radix of the two ids and written as compressed runs, sorted by the first
    tokenizer's id and then the second's, each with the documents that hold it.
2.  *Merge.* One task for each radix merges its runs through a heap. When it has passed
    all entries of a pair, their sum goes back to every run that had the pair; when it has
    passed all pairs of an id, that id's highest count is known.
3.  *Return.* Each block's runs and counts meet again and give its documents' figures.

A block names a pair once however many documents hold it, and a radix holds parts of
every id's pairs, so no task grows with a frequent token. Equal stretches of text between
single spaces are aligned once in a task, as no token reaches across such a space.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.token_counts import SAFE_BOUNDARY, in_batches, splits_at_spaces
from dugout.session import new_run_dir
from dugout.tables import read_table

# Characters of text in one block.
BLOCK_CHARS = 4_000_000

# Stretches, and their characters, that a task remembers between blocks; some 200 MB.
MAX_REMEMBERED = 300_000
MAX_REMEMBERED_CHARS = 10_000_000

DOCUMENT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"

# Rows of a block: one for each document, with its place ``at``, and one for each run.
BLOCK_SCHEMA = f"block bigint, radix int, pairs binary, holders binary, docs binary, times binary, at int, {DOCUMENT}"
COUNT_SCHEMA = "block bigint, radix int, counts binary, ids binary, highest binary"
RESULT_SCHEMA = f"{DOCUMENT}, n_best bigint, count_sum bigint"

ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}


def packed(numbers: Iterable[int]) -> bytes:
    return zstandard.compress(np.asarray(numbers, dtype="<i8").tobytes())


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype="<i8")


def packed_sorted(numbers: np.ndarray) -> bytes:
    """Ascending numbers by their differences, which compress well."""
    return packed(np.diff(numbers, prepend=0))


def unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data))


@dataclass(frozen=True)
class Tokenizer:
    """Token ids of texts that follow a space, and the bytes that each id stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: list[bytes]
    splits: bool


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes with.

    Visible Latin-1 characters stand for themselves, the other bytes, in order, for U+0100 onwards.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_level_tokenizer(definition: str) -> Tokenizer:
    """A byte-level tokenizer in the ``tokenizers`` library's JSON format."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    alphabet = byte_alphabet()
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]

    def encode(texts: list[str]) -> list[list[int]]:
        found = tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
        return [e.ids for e in found]

    token_bytes = [bytes(alphabet[c] for c in name if c in alphabet) for name in names]
    return Tokenizer(encode, token_bytes, splits_at_spaces(definition))


def piece_tokenizer(definition: bytes) -> Tokenizer:
    """A ``sentencepiece`` model that puts a space before each text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=definition)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]

    def bytes_of(i: int) -> bytes:
        return bytes([int(names[i][3:-1], 16)]) if model.is_byte(i) else names[i].replace("▁", " ").encode()

    splits = not any("▁" in name.lstrip("▁") for name in names)
    return Tokenizer(
        lambda texts: model.encode(texts, num_threads=1), [bytes_of(i) for i in range(len(names))], splits
    )


class Tokens:
    """The tokens of several texts, one after another."""

    def __init__(self, tokenizer: Tokenizer, texts: list[str]):
        lists = tokenizer.encode(texts)
        self.names = tokenizer.token_bytes
        self.sizes = np.fromiter(map(len, self.names), np.int64, len(self.names))
        self.ids = np.fromiter(chain.from_iterable(lists), np.int64)
        self.text = np.repeat(np.arange(len(lists)), [len(ids) for ids in lists])

    def lengths(self) -> np.ndarray:
        return self.sizes[self.ids]

    def stand_for(self, data: list[bytes]) -> np.ndarray:
        """Whether each text's tokens have exactly the bytes in ``data``."""
        joined = b"".join(map(self.names.__getitem__, self.ids.tolist()))
        ends = np.cumsum(np.bincount(self.text, self.lengths(), len(data)).astype(np.int64)).tolist()
        return np.array([joined[s:e] == d for s, e, d in zip([0, *ends], ends, data)], dtype=bool)

    def keep(self, texts: np.ndarray) -> None:
        chosen = texts[self.text]
        self.ids, self.text = self.ids[chosen], self.text[chosen]


class Aligner:
    """Aligns texts stretch by stretch and remembers the stretches it has met."""

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self.a, self.b = a, b
        # Ids as text, followed by what stands after them inside a group and at its end.
        self.written_a, self.written_b = (
            np.array([f"{i}{mark}" for mark in marks for i in range(len(t.token_bytes))], dtype=object)
            for t, marks in ((a, ",|"), (b, ",;"))
        )
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        # Of each stretch: its groups as text (None: a tokenizer changed it), tokens of both and groups.
        self.groups: list[str | None] = []
        self.sizes = np.zeros((0, 3), dtype=np.int64)
        # The links of all stretches, one after another, as pairs in one number.
        self.pairs = np.zeros(0, dtype=np.int64)

    def stretches(self, texts: list[str]) -> list[list[int]]:
        """The numbers of each text's stretches."""
        split = self.a.splits and self.b.splits
        cut = [SAFE_BOUNDARY.split(t) if split else [t] for t in texts]
        new = list(dict.fromkeys(s for parts in cut for s in parts if s not in self.known))
        for batch in in_batches(new):
            self.known.update(zip(batch, range(len(self.groups), len(self.groups) + len(batch)), strict=True))
            self.chars += sum(map(len, batch))
            self._align(batch)
        return [[self.known[s] for s in parts] for parts in cut]

    def _align(self, texts: list[str]) -> None:
        a, b = Tokens(self.a, texts), Tokens(self.b, texts)
        data = [(" " + t).encode() for t in texts]
        unchanged = a.stand_for(data) & b.stand_for(data)
        a.keep(unchanged)
        b.keep(unchanged)
        ends_a, ends_b = np.cumsum(a.lengths()), np.cumsum(b.lengths())
        # Between two ends of any tokens lies the common part of exactly two tokens.
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        twice = np.diff(ends, prepend=0) == 0
        ends, shared = ends[~twice], ends[twice]
        pairs = a.ids[np.searchsorted(ends_a, ends)] * len(self.b.token_bytes) + b.ids[np.searchsorted(ends_b, ends)]
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        last_a, last_b = shared[group_a] == ends_a, shared[group_b] == ends_b

        # Within a group the tokens of the first tokenizer are written first.
        order = np.arange(len(shared))
        written = np.empty(len(a.ids) + len(b.ids), dtype=object)
        at_a = np.arange(len(a.ids)) + np.searchsorted(group_b, order)[group_a]
        at_b = np.arange(len(b.ids)) + np.searchsorted(group_a, order, "right")[group_b]
        written[at_a] = self.written_a[a.ids + last_a * len(self.a.token_bytes)]
        written[at_b] = self.written_b[b.ids + last_b * len(self.b.token_bytes)]
        parts = written.tolist()

        sizes = np.stack([np.bincount(t, minlength=len(texts)) for t in (a.text, b.text, a.text[last_a])], axis=1)
        stops = np.cumsum(sizes[:, 0] + sizes[:, 1]).tolist()
        self.groups += [
            "".join(parts[s:e]) if same else None for s, e, same in zip([0, *stops], stops, unchanged.tolist())
        ]
        self.sizes = np.concatenate([self.sizes, sizes])
        self.pairs = np.concatenate([self.pairs, pairs])

    def links(self) -> np.ndarray:
        """How many links each stretch has.

        Every end of a token ends a link, and where a group ends, two tokens do.
        """
        return self.sizes[:, 0] + self.sizes[:, 1] - self.sizes[:, 2]


def pair_records(stretches: list[list[int]], aligner: Aligner) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pair, document, times) of each pair that a document holds, sorted by pair and document."""
    n = max(len(stretches), 1)
    at = np.repeat(np.arange(len(stretches)), [len(s) for s in stretches])
    numbers = np.fromiter(chain.from_iterable(stretches), np.int64, len(at))
    met, times = np.unique(numbers * n + at, return_counts=True)
    # Each stretch of a document becomes as many records as the stretch has links.
    links = aligner.links()
    sizes = links[met // n]
    first = np.repeat((np.cumsum(links) - links)[met // n] - (np.cumsum(sizes) - sizes), sizes)
    keys = aligner.pairs[first + np.arange(sizes.sum())] * n + np.repeat(met % n, sizes)
    order = np.argsort(keys, kind="stable")
    keys, amounts = keys[order], np.repeat(times, sizes)[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    total = np.add.reduceat(amounts, starts) if len(starts) else amounts
    return keys[starts] // n, keys[starts] % n, total


def radix_of(pairs: np.ndarray, radixes: int) -> np.ndarray:
    """Deals pairs evenly; an odd factor spreads pairs of one id."""
    return (pairs * 0x9E3779B1 >> 16) % radixes


def block_rows(number: int, ids: list, texts: list[str], aligner: Aligner, radixes: int) -> Iterator[dict]:
    """One row for each document of a block and one for each radix among its pairs."""
    cut = aligner.stretches(texts)
    for at, (doc_id, text, own) in enumerate(zip(ids, texts, cut, strict=True)):
        if not text or any(aligner.groups[i] is None for i in own):
            cut[at] = own = []
        n_a, n_b, n_groups = aligner.sizes[own].sum(axis=0).tolist() if own else (0, 0, 0)
        groups = "".join(map(aligner.groups.__getitem__, own))[:-1]
        yield {
            "block": number, "at": at, "doc_id": doc_id, "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
            "n_links": n_a + n_b - n_groups,
            "groups_sha256": hashlib.sha256(groups.encode()).hexdigest() if own else "",
        }
    pairs, docs, times = pair_records(cut, aligner)
    radix = radix_of(pairs, radixes)
    order = np.argsort(radix, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(radix[order])) + 1):
        if len(part):
            distinct, holders = np.unique(pairs[part], return_counts=True)
            yield {
                "block": number, "radix": int(radix[part[0]]), "pairs": packed_sorted(distinct),
                "holders": packed(holders), "docs": packed(docs[part]), "times": packed(times[part]),
            }


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]], size_b: int) -> tuple[list[list[int]], dict[int, int]]:
    """For runs of (pairs, holders): the sum of each pair's holders, run by run, and each first id's highest.

    The heap brings the pairs in order, whichever run they are in, so a sum is complete,
    and handed back, before the next pair is looked at.
    """
    counts: list[list[int]] = [[] for _ in runs]
    highest: dict[int, int] = {}
    streams = [
        zip(pairs.tolist(), repeat(run), holders.tolist()) for run, (pairs, holders) in enumerate(runs)
    ]
    for pair, entries in groupby(heapq.merge(*streams), key=itemgetter(0)):
        entries = list(entries)
        total = sum(holders for _, _, holders in entries)
        for _, run, _ in entries:
            counts[run].append(total)
        first = pair // size_b
        highest[first] = max(total, highest.get(first, 0))
    return counts, highest


def arrow_schema(columns: str) -> pa.Schema:
    """Columns given as ``name type, ...`` for Arrow."""
    return pa.schema([(name, ARROW_TYPES[kind]) for name, kind in map(str.split, columns.split(","))])


def arrow_rows(rows: list[dict], columns: str) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=arrow_schema(columns))


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Per document: tokens of both tokenizers, groups, links and how usual the links are.

    ``n_best`` counts the links whose pair is held by as many documents as any pair of its
    first id; ``count_sum`` adds up how many documents hold each link's pair. Texts that are
    null, empty or changed by a tokenizer have no tokens: zeros and an empty
    ``groups_sha256``. Every row is a document of its own, repeated rows and rows without a
    ``doc_id`` included.
    """
    spark = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        shared = spark.sparkContext.broadcast((a.read(), b.read()))
    size_a = len(json.loads(shared.value[0])["model"]["vocab"]) + len(json.loads(shared.value[0])["added_tokens"])
    size_b = len(piece_tokenizer(shared.value[1]).token_bytes)
    radixes = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_tokenizer(shared.value[0]), piece_tokenizer(shared.value[1]))
        number = TaskContext.get().partitionId() << 32
        ids, texts, chars = [], [], 0

        def rows() -> Iterator[pa.RecordBatch]:
            yield from arrow_rows(list(block_rows(number, ids, texts, aligner, radixes)), BLOCK_SCHEMA).to_batches()
            if len(aligner.known) > MAX_REMEMBERED or aligner.chars > MAX_REMEMBERED_CHARS:
                aligner.forget()

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids.append(doc_id)
                texts.append(text or "")
                chars += len(texts[-1])
                if chars >= BLOCK_CHARS:
                    yield from rows()
                    ids, texts, chars, number = [], [], 0, number + 1
        if ids:
            yield from rows()

    folder = new_run_dir(spark, "token_alignment")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")
    held = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")

    def merged(table: pa.Table) -> pa.Table:
        runs = [
            (unpacked_sorted(p), unpacked(h))
            for p, h in zip(table["pairs"].to_pylist(), table["holders"].to_pylist(), strict=True)
        ]
        counts, highest = merge_runs(runs, size_b)
        radix = table["radix"][0].as_py()
        rows = [
            {"block": block, "radix": radix, "counts": packed(c)}
            for block, c in zip(table["block"].to_pylist(), counts, strict=True)
        ]
        ids = sorted(highest)
        rows.append({"radix": radix, "ids": packed_sorted(np.array(ids)), "highest": packed([highest[i] for i in ids])})
        return arrow_rows(rows, COUNT_SCHEMA)

    runs = held.where("radix is not null").select("block", "radix", "pairs", "holders")
    runs.groupBy("radix").applyInArrow(merged, COUNT_SCHEMA).write.parquet(f"{folder}/counts")
    counted = spark.read.schema(COUNT_SCHEMA).parquet(f"{folder}/counts")

    # One number for each id of the first tokenizer, whatever the size of the corpus.
    highest = np.zeros(size_a, dtype=np.int64)
    for row in counted.where("ids is not null").select("ids", "highest").toLocalIterator():
        ids = unpacked_sorted(bytes(row["ids"]))
        highest[ids] = np.maximum(highest[ids], unpacked(bytes(row["highest"])))
    best = spark.sparkContext.broadcast(highest)

    def figures(table: pa.Table) -> pa.Table:
        documents = table.filter(pc.is_valid(table["at"])).sort_by("at")
        n_best = np.zeros(len(documents), dtype=np.int64)
        count_sum = np.zeros(len(documents), dtype=np.int64)
        returned = table.filter(pc.is_valid(table["counts"]))
        counts_of = dict(zip(returned["radix"].to_pylist(), returned["counts"].to_pylist(), strict=True))
        for run in table.filter(pc.is_valid(table["pairs"])).to_pylist():
            pairs, counts = unpacked_sorted(run["pairs"]), unpacked(counts_of[run["radix"]])
            of_pair = np.repeat(np.arange(len(pairs)), unpacked(run["holders"]))
            at, times = unpacked(run["docs"]), unpacked(run["times"])
            np.add.at(count_sum, at, times * counts[of_pair])
            np.add.at(n_best, at, times * (counts == best.value[pairs // size_b])[of_pair])
        kept = documents.select(arrow_schema(DOCUMENT).names)
        return kept.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))

    returned = counted.where("block is not null").select("block", "radix", "counts")
    both = held.unionByName(returned, allowMissingColumns=True)
    return both.groupBy("block").applyInArrow(figures, RESULT_SCHEMA)


def document_token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """``align_tokens`` of all documents by ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(
        read_table(spark, root, "documents"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )
