"""Generated-input checks: exact round trips and brute-force comparisons."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dugout.functions.dates import try_parse_short_date
from dugout.operators.versions import latest_by_key
from tests.rows import pitch_rows


@settings(max_examples=3, deadline=None)
@given(st.lists(st.dates(min_value=date(1969, 1, 1), max_value=date(2068, 12, 31)), min_size=60, max_size=60),
       st.booleans())
def test_short_dates_round_trip(spark, days, padded):
    texts = [
        (d.strftime("%m/%d/%y") if padded else f"{d.month}/{d.day}/{d.year % 100:02d}", d) for d in days
    ]
    df = spark.createDataFrame(texts, "t string, d date")
    bad = df.where(~try_parse_short_date(F.col("t")).eqNullSafe(F.col("d"))).collect()
    assert bad == []


def brute_force_latest(rows):
    """Newest row per key in plain Python (ties are identical by construction)."""
    best = {}
    for r in rows:
        k = (r["game_pk"], r["at_bat_number"], r["pitch_number"])
        if k not in best or r["fetched_at"] > best[k]["fetched_at"]:
            best[k] = r
    return best


def test_latest_versions_match_brute_force(spark):
    rng = random.Random(11)
    by_version = {}
    rows = []
    for _ in range(400):
        key = (rng.randint(1, 6), rng.choice([1, 2, None]), rng.randint(1, 3))
        fetched = datetime(2024, 1, 1) + timedelta(days=rng.randint(0, 4))
        # Rows sharing a key and download time are exact copies, as re-landed files are.
        values = by_version.setdefault((key, fetched), dict(
            balls=rng.choice([0, 1, 2, None]), events=rng.choice(["single", "field_out", None]),
            release_speed=rng.choice([88.5, 91.0, None]),
        ))
        rows.append(dict(game_pk=key[0], at_bat_number=key[1], pitch_number=key[2],
                         game_date=date(2023, 4, 1), game_type="R", fetched_at=fetched, **values))
    expected = brute_force_latest(rows)
    got = latest_by_key(pitch_rows(spark, rows)).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.game_pk, r.at_bat_number, r.pitch_number)]
        assert (r.fetched_at, r.balls, r.events, r.release_speed) == (
            e["fetched_at"], e["balls"], e["events"], e["release_speed"]
        )


def test_duplicate_counts_match_brute_force(spark):
    from dugout.operators.duplicates import duplicate_key_groups, duplicates_by_day

    rng = random.Random(5)
    rows = [
        dict(game_pk=rng.randint(1, 5), at_bat_number=rng.randint(1, 4), pitch_number=rng.randint(1, 2),
             game_date=date(2023, 4, rng.randint(1, 3)), game_type="R",
             fetched_at=datetime(2024, 1, rng.randint(1, 3)))
        for _ in range(300)
    ]
    counts = defaultdict(list)
    for r in rows:
        counts[(r["game_pk"], r["at_bat_number"], r["pitch_number"])].append(r["fetched_at"])
    expected = {k: (len(v), len(set(v))) for k, v in counts.items() if len(v) > 1}
    got = {(r.game_pk, r.at_bat_number, r.pitch_number): (r.rows, r.distinct_versions)
           for r in duplicate_key_groups(pitch_rows(spark, rows)).collect()}
    assert got == expected
    per_day = defaultdict(lambda: defaultdict(int))
    for r in rows:
        per_day[r["game_date"]][(r["game_pk"], r["at_bat_number"], r["pitch_number"])] += 1
    exp_days = {}
    for d, keys in per_day.items():
        n = sum(keys.values())
        if n > len(keys):
            exp_days[d] = (n, len(keys), sum(1 for c in keys.values() if c > 1), n - len(keys))
    got_days = {r.game_date: (r.rows, r.distinct_keys, r.duplicate_keys, r.surplus_rows)
                for r in duplicates_by_day(pitch_rows(spark, rows)).collect()}
    assert got_days == exp_days


def python_body_problem(body):
    """Brute-force classification of a page body with Python's json module."""
    import json

    if body is None or body.strip() == "":
        return "blank"
    try:
        value = json.loads(body)
    except ValueError:
        return "malformed"
    if not isinstance(value, list) or not all(isinstance(e, dict) for e in value):
        return "malformed"
    return None


def test_body_validation_matches_python_json(spark):
    from dugout.sources.injuries import body_problem

    # Made-up injury records; the variants below cut and alter them on purpose.
    base = (
        '[{"playerId": "1", "season": 2023, "date": "4/5/23", "status": "IL"}, '
        '{"playerId": 2, "season": 2023.0, "date": "", "note": "Caf\\u00e9 [x] {y}"}]'
    )
    rng = random.Random(3)
    bodies = [base, "[]", " \n ", "", "[1]", "{}", "[{}]", '[{"a": [1, {"b": 2}]}]']
    bodies += [base[: rng.randint(1, len(base) - 1)] for _ in range(40)]
    bodies += [base.replace("}", "", 1), base + ",", base.replace(":", " ", 1), "[" + base + "]"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(body_problem(F.col("body"))).collect()]
    assert got == [python_body_problem(b) for b in bodies]


def python_first_table(html):
    """Brute-force reading of the first HTML table with the standard library's parser."""
    from html.parser import HTMLParser

    class FirstTable(HTMLParser):
        def __init__(self):
            super().__init__()
            self.depth = 0
            self.done = False
            self.headers, self.rows, self.cell, self.row = [], [], None, None

        def handle_starttag(self, tag, attrs):
            if self.done:
                return
            if tag == "table":
                self.depth += 1
            elif tag == "tr" and self.depth:
                self.row = []
            elif tag in ("td", "th") and self.depth:
                self.cell = ""

        def handle_endtag(self, tag):
            if self.done:
                return
            if tag == "table" and self.depth:
                self.depth -= 1
                self.done = True
            elif tag in ("td", "th") and self.cell is not None:
                (self.row if tag == "td" else self.headers).append(self.cell.strip())
                self.cell = None
            elif tag == "tr" and self.row:
                self.rows.append(self.row)
                self.row = None

        def handle_data(self, data):
            if self.cell is not None:
                self.cell += data

    p = FirstTable()
    p.feed(html)
    return [dict(zip(p.headers, r)) for r in p.rows]


def test_totals_extraction_matches_python_html_parser(spark):
    from dugout.sources.publisher import parse_totals_table

    rng = random.Random(8)
    pages = []
    for page_id in range(1, 13):
        rows = []
        for rank, year in enumerate(rng.sample(range(2000, 2027), rng.randint(1, 8)), start=1):
            pitches = rng.randint(0, 3_000_000)
            shown = f"{pitches:,}" if rng.random() < 0.5 else str(pitches)
            if rng.random() < 0.3:
                shown = f"<b>{shown}</b>"
            pad = " " * rng.randint(0, 2)
            rows.append(f'<tr class="r{rank}"><td>{rank}</td><td>{pad}L{page_id % 3}{pad}</td>'
                        f"<td>{year}</td><td>{shown}</td></tr>\n")
        # Made-up publisher page: a header row, body rows, then an unrelated second table.
        html = ("<html><body><h2>Totals</h2>\n<TABLE class='t'><thead><tr><th>Rk.</th><th>League</th>"
                "<th>Year</th><th>Pitches</th></tr></thead><tbody>\n" + "".join(rows) +
                "</tbody></TABLE><table><tr><td>1999</td><td>x</td></tr></table></body></html>")
        pages.append((page_id, f"https://x/search?league=L{page_id}", datetime(2027, 1, 1), html))
    df = spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp_ntz, html string")
    got = sorted(tuple(r) for r in parse_totals_table(df).collect())
    expected = sorted(
        (pid, r["League"], int(r["Year"]), int(r["Pitches"].replace(",", "")))
        for pid, _, _, html in pages
        for r in python_first_table(html)
    )
    assert got == expected and len(got) > 12
