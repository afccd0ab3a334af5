"""Links between two tokenizers' tokens against a version that looks at every byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from dugout.llm import alignment

# Invented texts with odd spacing, scripts, special strings and a character that the
# second tokenizer writes spaces with.
TEXTS = [
    None, "", " ", "a", "the cat sat on the mat", "the cat sat on the mat", "The cat's  12345 hats\n and\ttabs ",
    "naïve café 日本語 😀👍🏽", "<s> and <|endoftext|> are text here", "a▁b is changed", "unbelievable tokenizations " * 2000,
    "\x00\x01", "no" * 3000,
]


def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def owners(tokens: list[int], names: list[bytes]) -> list[int]:
    """For each byte, the place of the token that it belongs to."""
    return [at for at, token in enumerate(tokens) for _ in names[token]]


def byte_by_byte(texts: list[str | None]) -> list[tuple]:
    with open(files()[0], encoding="utf-8") as a, open(files()[1], "rb") as b:
        first, second = alignment.byte_level_tokenizer(a.read()), alignment.piece_tokenizer(b.read())
    found, holders = [], Counter()
    for text in texts:
        a, b = first.encode([text or ""])[0], second.encode([text or ""])[0]
        joined = b"".join(first.token_bytes[i] for i in a), b"".join(second.token_bytes[i] for i in b)
        if not text or set(joined) != {(" " + text).encode()}:
            found.append(None)
            continue
        both = list(zip(owners(a, first.token_bytes), owners(b, second.token_bytes), strict=True))
        links = [(a[i], b[j]) for i, j in dict.fromkeys(both)]
        groups = [[both[0]]]
        for before, after in zip(both, both[1:]):
            if before[0] != after[0] and before[1] != after[1]:
                groups.append([])
            groups[-1].append(after)
        named = ";".join(
            "|".join(",".join(str(ids[at]) for at in dict.fromkeys(pair[side] for pair in group)) for side, ids in ((0, a), (1, b)))
            for group in groups
        )
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(named.encode()).hexdigest()))
        holders.update(set(links))
    most = Counter()
    for (i, _), n in holders.items():
        most[i] = max(most[i], n)
    return [
        (0, 0, 0, 0, "", 0, 0) if f is None else
        (*f[:3], len(f[3]), f[4], sum(holders[x] == most[x[0]] for x in f[3]), sum(holders[x] for x in f[3]))
        for f in found
    ]


@pytest.mark.parametrize("block", [30, 16_000_000])
def test_figures_equal_those_of_every_byte(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", block)
    monkeypatch.setattr(alignment, "MAX_REMEMBERED_CHARS", block)
    rows = [(i if i % 5 else None, text, i) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int")
    got = Counter(tuple(r) for r in alignment.align_tokens(docs, *files()).collect())
    assert got == Counter((i if i % 5 else None, *r) for i, r in enumerate(byte_by_byte(TEXTS)))


def test_an_empty_table_gives_no_rows(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files()).count() == 0


def test_merged_counts_return_to_their_runs():
    runs = [(np.array([1, 5, 12]), np.array([2, 1, 1])), (np.array([5, 13]), np.array([4, 7])), (np.array([], int),) * 2]
    assert alignment.merge_runs(runs, 10) == ([[2, 5, 1], [5, 7], []], {0: 5, 1: 7})
