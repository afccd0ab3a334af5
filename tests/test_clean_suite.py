"""A clean warehouse passes every audit: pages rendered from the stored counts reconcile."""

from __future__ import annotations

import json
from datetime import date, datetime

from dugout.operators.counts import batter_counts_by_league_season, pitch_totals_by_league_year
from dugout.operators.dimensions import team_leagues
from dugout.plans import audits, daily
from tests.rows import pitch_rows

TEAMS = [("AA0", "L1", "Harbor"), ("AA1", "L2", "Granite")]


def clean_pitches(spark):
    rows = []
    for g, (home, year) in enumerate([("AA0", 2023), ("AA1", 2023), ("AA0", 2024)]):
        for ab in range(1, 4):
            rows.append(dict(game_pk=g, at_bat_number=ab, pitch_number=1, game_date=date(year, 5, 1 + g),
                             game_type="R", home_team=home, batter=10 + ab, description="hit_into_play",
                             events="single" if ab % 2 else "field_out"))
            rows.append(dict(game_pk=g, at_bat_number=ab, pitch_number=2, game_date=date(year, 5, 1 + g),
                             game_type="R", home_team=home, batter=10 + ab, description="ball"))
    return pitch_rows(spark, rows)


def render_pages(spark, pitches, teams):
    """Publisher pages made up for the test from the stored counts themselves."""
    leagues = team_leagues(teams)
    pages, page_id = [], 0
    totals = pitch_totals_by_league_year(pitches, leagues).collect()
    for league in sorted({r.league for r in totals}):
        body = "".join(
            f"<tr><td>{i}</td><td>{league}</td><td>{r.year}</td><td><b>{r.pitches:,}</b></td></tr>"
            for i, r in enumerate(sorted((r for r in totals if r.league == league), key=lambda r: r.year))
        )
        html = (f"<html><table><thead><tr><th>Rk.</th><th>League</th><th>Year</th><th>Pitches</th></tr></thead>"
                f"<tbody>{body}</tbody></table><table><tr><td>note</td></tr></table></html>")
        page_id += 1
        pages.append((page_id, f"https://x/search?hfGT=R%7C&league={league}", datetime(2027, 1, 2), html))
    batters = batter_counts_by_league_season(pitches, leagues).collect()
    for season, league in sorted({(r.season, r.league) for r in batters}):
        data = [{"player_id": str(r.player_id), "player_name": f"P{r.player_id}",
                 "b_hit_into_play": r.b_hit_into_play, "hit": float(r.hit)}
                for r in batters if (r.season, r.league) == (season, league)]
        page_id += 1
        html = f"<html><script>var data = {json.dumps(data)};</script></html>"
        pages.append((page_id, f"https://x/leaderboard/custom?year={season}&league={league}&type=batter",
                      datetime(2027, 1, 2), html))
    return spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp_ntz, html string")


def test_clean_tables_pass_every_audit(spark):
    pitches = clean_pitches(spark)
    teams = spark.createDataFrame(TEAMS, "team_code string, league string, team_name string")
    pages = render_pages(spark, pitches, teams)
    injuries = spark.createDataFrame(
        [("1", 2023, date(2023, 5, 1), "Knee"), ("2", 2023, None, "Back")],
        "playerId string, season long, date date, injurySurgery string",
    )
    suite = daily.audit_suite(pitches, injuries, teams, pages, date(2027, 1, 10))
    rows = {r.check: (r.failures, r.passed) for r in suite.collect()}
    assert rows == {"duplicate_keys": (0, True), "pitch_totals": (0, True), "batter_metrics": (0, True), "all": (0, True)}
    assert len(audits.gate(suite)) == 4


def test_one_planted_fault_fails_only_its_audit(spark):
    pitches = clean_pitches(spark)
    teams = spark.createDataFrame(TEAMS, "team_code string, league string, team_name string")
    pages = render_pages(spark, pitches, teams)
    # The first pitch of game 0 (a single put in play) lands twice.
    doubled = pitches.unionByName(pitches.where("game_pk = 0 AND at_bat_number = 1 AND pitch_number = 1"))
    injuries = spark.createDataFrame([], "playerId string, season long, date date, injurySurgery string")
    rows = {r.check: r.failures for r in daily.audit_suite(doubled, injuries, teams, pages, date(2027, 1, 10)).collect()}
    # One duplicated key, one more pitch for its league-year, one batter with one
    # more ball in play and one more hit: every audit fails once.
    assert rows == {"duplicate_keys": 1, "pitch_totals": 1, "batter_metrics": 1, "all": 3}
