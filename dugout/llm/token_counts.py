"""Token counts of texts, in Arrow batches that return lengths only.

The tokenizer library runs inside the tasks. Its work is cut down by splitting
texts where no token can reach across, at single spaces between visible
characters, and encoding each distinct stretch once per task; a very long text
is thereby many short ones. Stretches are encoded in batches of about equal
bytes, so memory doesn't depend on how long single texts are.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.tables import read_table

# Bytes given to the tokenizer at once.
BATCH_BYTES = 1_000_000

# Distinct stretches whose counts a task remembers; beyond it, it starts anew.
MAX_REMEMBERED = 500_000

# A single space between two visible characters always starts a new byte-level token.
SAFE_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")


def in_batches(texts: list[str], max_bytes: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Consecutive texts in lists of at most ``max_bytes``; a longer text stands alone."""
    batch, size = [], 0
    for text in texts:
        own = len(text.encode("utf-8", "surrogatepass"))
        if batch and size + own > max_bytes:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += own
    if batch:
        yield batch


def splits_at_spaces(definition: str) -> bool:
    """Whether a tokenizer file is byte-level with the usual split pattern and no normalizer."""
    spec = json.loads(definition)
    before = spec.get("pre_tokenizer") or {}
    return (
        spec.get("normalizer") is None
        and before.get("type") == "ByteLevel"
        and before.get("use_regex", True)
        and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])
    )


def json_counter(definition: str) -> Callable[[list[str]], list[int]]:
    """Counts by a tokenizer in the ``tokenizers`` library's JSON format."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encoded(texts: list[str]) -> list[int]:
        return [
            len(e.ids)
            for batch in in_batches(texts)
            for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]

    if not splits_at_spaces(definition):
        return encoded

    known: dict[str, int] = {}

    def by_stretch(texts: list[str]) -> list[int]:
        if len(known) > MAX_REMEMBERED:
            known.clear()
        # Each stretch but a text's first one begins with the space before it.
        split = [SAFE_BOUNDARY.split(t) for t in texts]
        heads = encoded([stretches[0] for stretches in split])
        new = list({s for stretches in split for s in stretches[1:]}.difference(known))
        known.update(zip(new, encoded([" " + s for s in new]), strict=True))
        count = known.__getitem__
        return [h + sum(map(count, s[1:])) for h, s in zip(heads, split, strict=True)]

    return by_stretch


def model_counter(definition: bytes) -> Callable[[list[str]], list[int]]:
    """Counts by a ``sentencepiece`` model; its texts are encoded whole."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=definition)
    return lambda texts: [
        len(ids) for batch in in_batches(texts) for ids in model.encode(batch, num_threads=1)
    ]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether there are more than ``limit`` tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file or a ``sentencepiece`` model; it
    is read here and sent to the tasks. No tokens are added, cut off or padded.
    Null texts count as empty.
    """
    with open(tokenizer_file, "rb") as file:
        definition = file.read()
    is_json = tokenizer_file.endswith(".json")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("long")
    def token_count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        data = shared.value
        counter = json_counter(data.decode()) if is_json else model_counter(data)
        for texts in batches:
            yield pd.Series(counter(texts.tolist()), dtype="int64")

    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(text).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(
    spark: SparkSession, root: str, tokenizers: str | None = None
) -> DataFrame:
    """Token counts of all documents by ``byte_bpe_50k.json`` in the tokenizer folder."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, root, "documents")
    return count_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"))
