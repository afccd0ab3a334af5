"""Leaks, toxicity, languages, archives and quotes on rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random

from dugout.llm import languages, leaks, quotes, toxicity, warc


def edit_distance_within(pattern: str, text: str) -> int:
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for char in text:
        new = [0]
        for i, own in enumerate(pattern):
            new.append(min(row[i] + (own != char), row[i + 1] + 1, new[i] + 1))
        row, best = new, min(best, new[-1])
    return best


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(1)
    for _ in range(200):
        pattern = "".join(rng.choice("abc ") for _ in range(rng.randint(1, 90)))
        text = "".join(rng.choice("abc ") for _ in range(rng.randint(0, 120)))
        assert leaks.Pattern(0, pattern, 3).best_in(text)[0] == edit_distance_within(pattern, text)


def test_leaks_are_found_through_edits_and_formatting(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch the moon"
    edited = item.replace("quick", "quack").replace("seven", "sevn")
    texts = [None, "", "clean text about foxes and dogs", f"Intro. {item.upper()}! End", f"so {edited} it ends", item.replace(" ", "\n")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, " ! ")], "item_id long, text string")
    found = {r["doc_id"]: (r["item_id"], r["edits"]) for r in leaks.find_leaks(docs, items).collect()}
    assert found == {3: (1, 0), 4: (1, 2), 5: (1, 0)}
    assert leaks.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_equal_a_plain_search_of_all_items(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdef", k=4)) for _ in range(60)]
    # Made-up items; ids repeat, with the same and with another text.
    listed = [(i % 4, " ".join(rng.choices(vocabulary, k=rng.randint(6, 14)))) for i in range(7)]
    listed.append(listed[0])

    def document() -> str:
        chars = list(" ".join([*rng.choices(vocabulary, k=5), rng.choice(listed)[1], *rng.choices(vocabulary, k=5)]))
        for _ in range(rng.randint(0, 5)):
            chars[rng.randrange(len(chars))] = rng.choice("abcdef")
        return "".join(chars)

    texts = [document() for _ in range(80)] + ["", "long " * 50_000 + listed[1][1]]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string")
    items = spark.createDataFrame(listed, "item_id long, text string")
    found = leaks.find_leaks(docs, items).collect()
    expected = set()
    for doc_id, text in enumerate(texts[:-1]):
        for item_id, item in set(listed):
            edits = edit_distance_within(f" {item} ", f" {text} ")
            if edits <= int((len(item) + 2) * leaks.MAX_ERROR):
                expected.add((doc_id, item_id, edits))
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found if r["doc_id"] < 81} == expected
    assert [(r["item_id"], r["start"]) for r in found if r["doc_id"] == 81] == [(1, 250_000)]
    by_text = {f" {item} " for _, item in listed}
    assert all(f" {texts[r['doc_id']]} "[r["start"] : r["end"]] in by_text for r in found if r["edits"] == 0)
    assert leaks.find_leaks(docs.limit(0), items).count() == 0


def test_toxicity_is_learned_and_holds_for_new_texts(spark):
    rng = random.Random(2)
    common = ["".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(200)]
    bad = ["grubface", "mudbrain", "slimeball"]  # invented insults

    def text(toxic: bool) -> str:
        return " ".join(rng.choices(common, k=40) + (rng.choices(bad, k=3) if toxic else []))

    rows = [(i, text(i % 5 == 0)) for i in range(1500)]
    docs = spark.createDataFrame([*rows, (9998, None), (9999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)], "doc_id long, toxic int")
    model = toxicity.train(docs.where("doc_id < 1000"), labels)
    scored = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    new = range(1000, 1500)
    assert sum((scored[i] >= toxicity.THRESHOLD) == (i % 5 == 0) for i in new) >= 0.97 * len(new)
    assert 0 <= scored[9998] == scored[9999] < toxicity.THRESHOLD


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(3)
    syllables = {"en": "the ing and wh", "de": "sch ung ein ä", "fr": "eau ou que é", "es": "ción os ado ñ"}

    def text(lang: str) -> str:
        own = syllables[lang].split()
        return " ".join("".join(rng.choices(own, k=rng.randint(1, 3))) for _ in range(12))

    rows = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !?", "en"), (902, "ein", None)], "doc_id long, text string, lang string")
    model = languages.train(docs.where("doc_id < 120"))
    found = {r["doc_id"]: r for r in languages.identify(docs, model).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in rows[120:]) >= 117
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert languages.train(docs.limit(0)) is None


def test_archives_return_every_page(spark, scratch):
    long = "<p>é 😀</p>\r\n\r\nWARC/1.0\r\n" * 20
    pages = {1: None, 2: "", 3: "short", 4: "short", 5: long, 6: long, 7: long + "x", 8: "\x00\r\n\r\n" * 50}
    rows = [(i, f"http://a.example/{i}\r\nX: y", html) for i, html in pages.items()]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/a")
    archive = warc.read_archives(spark, f"{scratch}/a")
    assert archive.where("problem is not null").count() == 0
    found = {r["page_id"]: tuple(r)[1:] for r in warc.page_records(archive).collect()}
    for i, html in pages.items():
        data = (html or "").encode()
        copy = i == 6
        assert found[i] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if copy else "response", 5 if copy else None)


def test_salvage_reports_gaps_and_goes_on():
    def record(body: bytes) -> bytes:
        digest = hashlib.sha256(body).hexdigest().encode()
        return b"WARC/1.0\r\nWARC-Payload-Digest: sha256:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (digest, len(body), body)

    one, two, three = record(b"one"), record(b"WARC/1.0 two"), record(b"three")
    # Deliberately corrupted for the test: a changed byte, noise, and a member cut short.
    damaged = two.replace(b"two", b"tvo")
    for pack in (lambda r: r, gzip.compress):
        data = pack(one) + pack(damaged) + b"noise" + pack(three) + pack(two)[:-9]
        found = list(warc.scan_archive(data))
        assert [r[4] for r in found if r[2] is None] == [b"one", b"three"]
        gaps = [(r[0], r[1]) for r in found if r[2] is not None]
        start, end = len(pack(one)), len(pack(one) + pack(damaged)) + 5
        assert gaps == [(start, end - start), (end + len(pack(three)), len(pack(two)) - 9)]
    assert list(warc.scan_archive(b"")) == []


def test_salvage_goes_on_inside_a_gzip_member():
    def record(body: bytes, digest: bool = True) -> bytes:
        check = b"WARC-Payload-Digest: sha256:%s\r\n" % hashlib.sha256(body).hexdigest().encode() if digest else b""
        return b"WARC/1.0\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (check, len(body), body)

    def scan(data: bytes) -> tuple[list[bytes], list[tuple]]:
        rows = list(warc.scan_archive(data))
        return [r[4] for r in rows if r[2] is None], [r for r in rows if r[2] is not None]

    rng = random.Random(4)
    bodies = [bytes(rng.choices(b"abcdefgh", k=3000)) for _ in range(60)]
    records = [record(b) for b in bodies]
    last = gzip.compress(record(b"last"))
    # Deliberately corrupted for the test, here and below: one changed payload in an intact member.
    content = b"".join(records[:20] + [records[20].replace(b"a", b"b", 1)[:-9] + b"\r\n\r\n"] + records[21:])
    member = gzip.compress(content)
    found, gaps = scan(member + last)
    assert found == bodies[:20] + bodies[21:] + [b"last"]
    assert [g[:2] for g in gaps] == [(0, len(member))]

    # A member cut off, at the end of the file and before another member.
    member = gzip.compress(b"".join(records))
    for rest in (b"", last):
        found, gaps = scan(member[: len(member) // 2] + rest)
        kept = found[:-1] if rest else found
        assert len(kept) >= 28 and kept == bodies[: len(kept)] and (found[-1] == b"last") == bool(rest)
        assert [g[:2] for g in gaps] == [(0, len(member) // 2)]

    # Cut off behind the last record: it is all there, beside the problem.
    found, gaps = scan(gzip.compress(b"".join(records))[:-8])
    assert found == bodies[:-1] and [g[4] for g in gaps] == bodies[-1:]

    # Wrong bytes midway, compressed and stored: no record twice, none with a wrong payload.
    for level in (6, 0):
        member = bytearray(gzip.compress(b"".join(records), level))
        middle = len(member) // 2
        member[middle : middle + 40] = b"\xff" * 40
        found, gaps = scan(bytes(member) + last)
        assert found[:28] == bodies[:28] and found[-1] == b"last"
        assert len(set(found)) == len(found) and set(found) <= {*bodies, b"last"}
        assert (0, len(member)) in [g[:2] for g in gaps]

    # Without a digest nothing confirms what a damaged member holds.
    member = bytearray(gzip.compress(record(b"first", False) + record(b"second"), 0))
    member[member.index(b"first")] ^= 1
    found, gaps = scan(bytes(member))
    assert found == [b"second"]
    assert [g[2:] for g in gaps][0] == (warc.DAMAGED, {"content-length": "5"}, b"girst")


def test_quotes_are_linked_and_removed(spark):
    # Invented messages.
    rows = [
        (1, 0, "user", "Hello  there\nHow are you?", "x"),
        (1, 1, "assistant", "> hello there\n\nFine.", "x"),
        (1, 2, "user", "> > How are you?\n> Fine.\nGood", "x"),
        (1, 3, "user", "> How are you?\nAlso asking", "x"),
        (1, 4, "user", "> never written\nNew", "x"),
        (2, 0, "user", None, "x"),
        (None, 1, "user", "> Fine.", "x"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, thread string")
    found = {(r["conv_id"], r["turn"]): r for r in quotes.build_conversations(messages).collect()}
    assert {k: r["reply_to"] for k, r in found.items()} == {(1, 0): None, (1, 1): 0, (1, 2): 1, (1, 3): 0, (1, 4): None, (2, 0): None, (None, 1): None}
    assert [found[1, t]["text"] for t in range(5)] == ["Hello  there\nHow are you?", "Fine.", "Good", "Also asking", "New"]
    assert [(found[1, t]["thread"], found[1, t]["depth"]) for t in range(5)] == [(0, 0), (0, 1), (0, 2), (0, 1), (4, 0)]
    assert found[1, 4]["n_quoted"] == 1 and found[1, 4]["n_linked"] == 0
    assert quotes.build_conversations(messages.limit(0)).count() == 0


def test_a_quote_belongs_to_the_message_that_wrote_most_of_it(spark):
    # Invented messages.
    lines = [f"point {i} of the long plan" for i in range(9)]
    plan = "\n".join(["Hello all", *lines, "Thanks,", "Ann"])
    quote = "\n".join(f"> {line}" for line in [*lines, "Thanks,"])
    rows = [
        (0, "Shall we start?"),
        (1, plan),
        (2, "Not yet.\nThanks,\nBob"),
        (3, f"{quote}\nAgreed"),  # most of turn 1, and a line that turn 2 wrote too
        (4, "> Hello all point 0 of the\n> long plan point 1\n> of the long plan\nWhich plan?"),  # wrapped anew
        (5, "> Shall we\n> start?\nYes"),
        (6, "> Thanks,\n> Bob\n\n> Shall we start? I edited this quote a bit\nHm"),
        (7, "> Not yet.\n\n> > point 3 of the long plan\n> Agreed\n\n> Which plan?\nThis one"),
    ]
    messages = spark.createDataFrame([(1, t, "user", x) for t, x in rows], "conv_id long, turn long, role string, text string")
    found = {r["turn"]: r for r in quotes.build_conversations(messages).collect()}
    assert [found[t]["reply_to"] for t in range(8)] == [None, None, None, 1, 1, 0, 2, 4]
    assert [(found[t]["thread"], found[t]["depth"]) for t in (3, 4, 5, 7)] == [(1, 1), (1, 1), (0, 1), (1, 2)]
    assert [(found[t]["n_quoted"], found[t]["n_linked"]) for t in (3, 4, 5)] == [(10, 10), (3, 3), (2, 2)]


def test_every_earlier_writer_of_a_quote_is_compared(spark):
    # Invented messages: only turn 2 wrote all eight lines, four others wrote six of them.
    lines = [f"item {i} on the list of things to bring" for i in range(8)]
    some = "\n".join(lines[:6])
    quote = "\n".join(f"> {line}" for line in [*lines, "and so on"])
    rows = [(0, some), (1, f"Hi\n{some}"), (2, "\n".join(lines)), (3, some), (4, f"{some}\nBye"), (5, f"{quote}\nYes")]
    messages = spark.createDataFrame([(1, t, "user", x) for t, x in [*rows, rows[5]]], "conv_id long, turn long, role string, text string")
    found = [(r["turn"], r["reply_to"], r["n_quoted"]) for r in quotes.build_conversations(messages).collect()]
    assert sorted(found)[5:] == [(5, 2, 9)] * 2
