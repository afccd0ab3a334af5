"""Removal of shared lines against a plain version over all texts."""

from __future__ import annotations

from collections import defaultdict

import pytest

from dugout.llm import repeated_lines

NOTICE = "All rights reserved by the authors."
FOOTER = "Read more about this in our archive"

# Invented texts around two shared lines, with odd spacing, capitals and repeats.
ROWS = [
    (1, f"{NOTICE}\nfirst\n{NOTICE.upper()}  \nlast"),
    (2, f"own line that is long enough to count\n\t {NOTICE}"),
    (3, f"{FOOTER}\n{NOTICE}\n{NOTICE}\n{FOOTER}"),
    (4, None),
    (5, ""),
    (6, "\n\n"),
    (7, f"{FOOTER}\nshort\n"),
    (7, f"{FOOTER}\nshort\n"),
    (7, f"other text under the same id\n{FOOTER}"),
    (8, f"x\n{FOOTER}\n" + "y\n" * 30_000),
    (9, f"no-break space stays \n{NOTICE} "),
    (None, f"{NOTICE}\n{FOOTER}"),
    (2**53 + 1, FOOTER),
]


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def kept_lines(rows):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 20:
                holders[key(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [
            line for line in lines
            if doc_id is None or len(holders[key(line)]) < 3 or max(holders[key(line)]) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("spread", [1, 10_000])
def test_lines_are_dropped_as_by_a_plain_version(spark, monkeypatch, spread):
    monkeypatch.setattr(repeated_lines, "SPREAD", spread)
    docs = spark.createDataFrame([(*r, "old", 1) for r in ROWS], "doc_id long, text string, kept string, places int")
    found = repeated_lines.drop_repeated_lines(docs).collect()
    got = [(r["doc_id"], len(r["lines"]), r["n_dropped"], r["kept"]) for r in found]
    assert sorted(got, key=repr) == sorted(kept_lines(ROWS), key=repr)
    assert sum(r[2] for r in got) > 5


def test_an_empty_table_gives_no_rows(spark):
    assert repeated_lines.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
