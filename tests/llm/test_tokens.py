"""Token counts and byte-pair encoding against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import struct
import time

import tiktoken
from tokenizers import Tokenizer

from dugout.llm import byte_pairs, token_counts

# Invented texts with odd spacing, scripts, control characters and special strings.
TEXTS = [
    None, "", "a", " ", "  \n\n x  y", "I'm we'll 'S 123456", "naïve café 日本語 😀👍🏽 ½²",
    "\x1c\x1d a\u0085b c  d​", "<|endoftext|> x <|endoftext|>y", "\x00\x01 Āā", "=" * 300,
    "ab" * 400, " lead and trail ", "x . , ; 'll a", "word " * 5000,
]


def table(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pattern = byte_pairs.SPLIT_PATTERN.removeprefix("(?U)")
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    vocabulary = byte_pairs.Vocabulary.of(spark, ranks)
    # Few looked-up pieces, so that most run through the merges in place.
    encoded = byte_pairs.decode(byte_pairs.encode(table(spark), vocabulary, frequent=5), vocabulary)
    for row in encoded.collect():
        text = TEXTS[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_digests_send_the_ids_to_python_once(spark):
    """Each further Python step would hold a batch of ids in a process of its own."""
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 70_000}
    texts = spark.createDataFrame([(1, "abc"), (2, None)], "doc_id long, text string")
    digests = byte_pairs.token_digests(texts, byte_pairs.Vocabulary.of(spark, ranks))
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2
    sha = [hashlib.sha256(data).hexdigest() for data in (struct.pack("<2I", 70_000, 99), b"abc", b"")]
    assert sorted(map(tuple, digests.collect())) == [(1, 2, sha[0], sha[1]), (2, 0, sha[2], sha[2])]


def test_a_long_unbroken_run_is_encoded_in_reasonable_time(spark):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=r"\p{L}+", mergeable_ranks=ranks, special_tokens={})
    # Made-up text without a space, 40,000 letters long.
    run = "".join(chr(97 + i * i % 1009 % 26) for i in range(40_000))
    vocabulary = byte_pairs.Vocabulary.of(spark, ranks)
    start = time.monotonic()
    row = byte_pairs.encode(spark.createDataFrame([(run,)], "text string"), vocabulary).first()
    assert time.monotonic() - start < 30
    assert row["ids"] == library.encode_ordinary(run)


def test_counts_equal_those_of_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(table(spark), path).collect():
        text = TEXTS[row["doc_id"]] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 1024)


def test_batches_hold_about_equal_bytes():
    batches = list(token_counts.in_batches(["aaaa", "bb", "c" * 20, "dd", "é"], 6))
    assert batches == [["aaaa", "bb"], ["c" * 20], ["dd", "é"]]
