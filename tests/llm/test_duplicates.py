"""Near-duplicates, repeated passages and fingerprints against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from dugout.llm import fingerprints, near_duplicates, passages
from dugout.llm.components import connected_components

SCHEMA = "doc_id long, text string, component string, n int"


def made_texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, a chain of edits, a shared passage and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    base = [word() for _ in range(120)]
    shared = [word() for _ in range(70)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one two", 4: "One  two", 5: "x " * 3000}
    chain = list(base)
    for i in range(10, 40):
        texts[i] = " ".join(chain)
        chain[rng.randrange(120)] = word()
    for i in range(40, 60):
        own = [word() for _ in range(rng.randrange(20, 200))]
        texts[i] = " ".join(own[:15] + shared[: rng.randrange(40, 70)] + own[15:])
    texts[60], texts[61] = texts[45], texts[45].upper()
    return texts


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clashing name", 1) for i, t in made_texts().items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_components_equal_those_of_all_pairs(docs):
    sets = {i: shingles(t) for i, t in made_texts().items()}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.link_components(docs).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}


def test_removed_words_equal_those_of_a_window_table(docs):
    words = {i: split(t) for i, t in made_texts().items()}
    first: dict[tuple[str, ...], int] = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at : at + 50]), i)
    for row in passages.remove_repeats(docs).collect():
        own, gone = words[row["doc_id"]], set()
        for at in range(len(own) - 49):
            if first[tuple(own[at : at + 50])] < row["doc_id"]:
                gone.update(range(at, at + 50))
        assert row["kept"] == [w for at, w in enumerate(own) if at not in gone]


def test_crowded_anchors_give_the_same_removal(docs, monkeypatch):
    usual = {r["doc_id"]: r["kept"] for r in passages.remove_repeats(docs).collect()}
    monkeypatch.setattr(passages, "MAX_ANCHOR_ROWS", 1)
    assert {r["doc_id"]: r["kept"] for r in passages.remove_repeats(docs).collect()} == usual


def test_fingerprints_estimate_similarity_and_edit_the_right_texts(docs):
    texts = {i: t or "" for i, t in made_texts().items()}
    order = sorted(texts, reverse=True)
    found = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert found[60]["fingerprint"] == found[45]["fingerprint"] == found[61]["fingerprint"]
    assert found[0]["fingerprint"] == "" and found[0]["near_edited"] == 1.0
    for place, i in enumerate(order):
        after = texts[order[(place + 1) % len(order)]]
        third = len(texts[i]) // 3
        edited = texts[i][: len(texts[i]) - third] + after[:third]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(texts[i]), shingles(edited)
        if len(a) > 40:
            assert abs(found[i]["near_edited"] - len(a & b) / len(a | b)) < 0.25


def test_empty_bins_borrow_evenly_from_few_full_ones(spark):
    full = {3: 10, 40: 11, 41: 12, 90: 13, 127: 14}
    rows = [([full.get(b) for b in range(fingerprints.BINS)],), ([None] * fingerprints.BINS,)]
    minima = spark.createDataFrame(rows, "minima array<long>")
    filled, empty = [r[0] for r in minima.select(fingerprints.densified(minima["minima"])).collect()]
    assert all(filled[b] == v for b, v in full.items())
    assert all(filled.count(v) < 40 for v in full.values())
    assert set(empty) == {None}


def test_clustered_ids_are_spread_over_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "DOCS_PER_BLOCK", 20)
    ids = [-5, *range(1, 400), 10**12]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    followed = fingerprints.with_next(docs, ["text"])
    assert {r["doc_id"]: r["next_text"] for r in followed.collect()} == {
        i: f"text {ids[at - 1]}" for at, i in enumerate(ids)
    }
    sizes = docs.groupBy(fingerprints.id_blocks(docs, docs["doc_id"])).count().collect()
    assert max(r["count"] for r in sizes) <= 40


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.link_components(none).count() == 0
    assert passages.remove_repeats(none).count() == 0
    assert fingerprints.compare_with_edits(none).count() == 0


def test_repeated_and_missing_ids_keep_every_row(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(None, text, "", 1), (None, None, "", 1), (7, text, "", 1), (7, text, "", 1), (7, "other", "", 1), (9, text, "", 1)]
    odd = spark.createDataFrame(rows, SCHEMA)
    linked = near_duplicates.link_components(odd).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in linked) == [(0, 0), (0, 0), (7, 7), (7, 7), (7, 7), (9, 7)]
    kept = passages.remove_repeats(odd).collect()
    assert sorted((r["doc_id"] or 0, len(r["kept"])) for r in kept) == [(0, 0), (0, 80), (7, 1), (7, 80), (7, 80), (9, 0)]
    assert fingerprints.compare_with_edits(odd).count() == 6


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(101), 0), 200: 200, 201: 200}
