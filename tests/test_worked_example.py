"""A small league worked by hand: three players, three games, five
transactions. Every name, id and number below is made up for the test."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from dugout.pipeline import League
from dugout.plans import league as league_plan


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def example(spark):
    root = tempfile.mkdtemp(prefix="dugout-example-")
    sched = [
        ("2024-02-20", ts("2024-02-20 06:00:00"), 100, "2024-02-20T12:00:00Z", "R", "2024", 1),
        ("2024-04-10", ts("2024-04-10 05:00:00"), 101, "2024-04-10T12:00:00Z", "S", "2024", 1),
        ("2024-04-10", ts("2024-04-10 06:00:00"), 101, "2024-04-10T12:00:00Z", "R", "2024", 1),
        ("2024-06-05", ts("2024-06-05 06:00:00"), 102, "2024-06-05T12:00:00Z", "R", "2024", 1),
    ]
    spark.createDataFrame(sched, "fetch_day string, fetched_at timestamp_ntz, gamePk bigint, "
                                 "gameDate string, gameType string, season string, "
                                 "gameNumber int").write.parquet(f"{root}/schedule_feed.parquet")
    box_cols = ("game_pk bigint, fetched_at timestamp_ntz, playerId bigint, fullName string, "
                "batting_atBats int, batting_hits int, batting_doubles int, batting_homeRuns int, "
                "batting_baseOnBalls int, batting_stolenBases int, pitching_inningsPitched string, "
                "pitching_strikeOuts int, pitching_baseOnBalls int, pitching_hitBatsmen int, "
                "pitching_homeRuns int")
    box = [
        (100, ts("2024-02-21 06:00:00"), 9001, "One", 3, 1, None, None, None, None,
         None, None, None, None, None),
        (101, ts("2024-04-11 06:00:00"), 9001, "One", 4, 2, 1, 1, 1, 1,
         None, None, None, None, None),
        (102, ts("2024-06-06 06:00:00"), 9001, "One", None, None, None, None, None, None,
         None, None, None, None, None),
        (101, ts("2024-04-11 06:00:00"), 9002, "Two", None, None, None, None, None, None,
         "6.2", 7, 2, 1, 1),
        (999, ts("2024-04-12 06:00:00"), 9999, "Nobody", 1, None, None, None, None, None,
         None, None, None, None, None),
    ]
    spark.createDataFrame(box, box_cols).write.parquet(f"{root}/box_score_feed.parquet")
    tx = [
        ("2024-03-01T12:00:00.000Z", "add", 1, "One", 10, "Ash", None, 5, None, 501),
        ("2024-03-15T12:00:00.000Z", "increase", 3, "Three", 20, "Birch", None, 4, None, None),
        ("2024-04-10T12:00:00.000Z", "increase", 1, "One", 10, "Ash", None, 8, None, None),
        ("2024-05-01T12:00:00.000Z", "move", 1, "One", 20, "Birch", "Ash", 8, 701, None),
        ("2024-06-01T12:00:00.000Z", "cut", 1, "One", 20, "Birch", None, 8, None, None),
    ]
    spark.createDataFrame(tx, "transaction_date string, transaction_type string, player_id bigint, "
                              "player_name string, team_id bigint, team_name string, "
                              "from_team string, salary bigint, trade_id bigint, "
                              "auction_id bigint").write.parquet(
        f"{root}/league_transactions.parquet")
    universe = [("1", "One", "71", None, "9001", "1/1/1990", "2B/SS"),
                ("2", "Two", "72", None, "9002", "2/2/1991", "SP"),
                ("3", "Three", "73", None, "9003", "3/3/1992", "OF")]
    spark.createDataFrame(universe, "fantasy_id string, name string, site_id string, "
                                    "site_minor_id string, pro_id string, birthday string, "
                                    "fantasy_positions string").write.parquet(
        f"{root}/player_universe.parquet")
    return League(spark, root, name="worked-example")


def test_ledger(example):
    rows = {(r.date.isoformat(), r.team_id, r.transaction_value, r.salary_change)
            for r in example.transaction_ledger.collect()}
    assert rows == {
        ("2024-03-01T12:00:00", 10, 1, 5),
        ("2024-03-15T12:00:00", 20, 0, None),
        ("2024-04-10T12:00:00", 10, 0, 3),
        ("2024-05-01T12:00:00", 10, -1, -8),
        ("2024-05-01T12:00:00", 20, 1, 8),
        ("2024-06-01T12:00:00", 20, -1, -8),
    }


def test_journey_and_roster(example):
    assert example.roster_journey.count() == 10
    roster = example.roster_over_time
    assert roster.count() == 8
    with_copies = league_plan.roster_rows(example.player_list, example.roster_journey)
    assert with_copies.count() == 11
    got = {(r.player_id, r.team_id, r.team_name, r.salary, str(r.effective_date),
            str(r.expiration_date)) for r in roster.collect()}
    assert got == set([
        (9001, -999, "FA", None, "1901-01-01 00:00:00", "2024-03-01 12:00:00"),
        (9001, 10, "Ash", 5, "2024-03-01 12:00:00", "2024-04-10 12:00:00"),
        (9001, 10, "Ash", 8, "2024-04-10 12:00:00", "2024-05-01 12:00:00"),
        (9001, 20, "Birch", 8, "2024-05-01 12:00:00", "2024-06-01 12:00:00"),
        (9001, -999, "FA", 0, "2024-06-01 12:00:00", "9999-12-31 00:00:00"),
        (9002, -999, "FA", None, "1900-01-01 00:00:00", "9999-12-31 00:00:00"),
        (9003, -999, "FA", None, "1901-01-01 00:00:00", "2024-03-15 12:00:00"),
        (9003, 20, "Birch", 4, "2024-03-15 12:00:00", "9999-12-31 00:00:00"),
    ])
    keys = {(r.player_id, str(r.effective_date)): r.player_roster_id for r in roster.collect()}
    assert keys[(9001, "2024-03-01 12:00:00")] == "0d20a23c093316c092927c5d09637f52"
    assert keys[(9002, "1900-01-01 00:00:00")] == "1ad0415e8b7ce0d520c53e4ea4c21c37"


def test_fantasy_box_scores(example):
    rows = {(r.player_id, r.game_pk): r for r in example.fantasy_box_scores.collect()}
    assert len(rows) == 5 and example.fantasy_box_scores.count() == 5
    expect = {
        (9001, 100): ("FA", None, Decimal("2.6"), "2024.1", "2024.3"),
        (9001, 101): ("Ash", 8, Decimal("24.4"), "2024.1", "2024.2"),
        (9001, 102): ("FA", 0, Decimal("0"), "2024.1", "2024.1"),
        (9002, 101): ("FA", None, Decimal("23.0"), "2024.1", "2024.1"),
        (9999, 999): (None, None, Decimal("-1.0"), ".", ".1"),
    }
    for key, (team, salary, total, game_id, label) in expect.items():
        r = rows[key]
        assert (r.team_name, r.salary, r.total_points, r.game_id,
                r.player_season_game_number) == (team, salary, total, game_id, label), key
    assert rows[(9002, 101)].innings_pitched_points == Decimal("31.0")
    assert rows[(9999, 999)].game_date is None
