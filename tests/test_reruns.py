"""Jobs run again into the tables they wrote before, and merges that touch
only what changed. Every game, player and team is made up for the test."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import types as T

from dugout import jobs
from dugout.sources import tables


def folder():
    return tempfile.mkdtemp(prefix="dugout-rerun-")


def source(spark, games):
    """A schedule feed of (fetch day, game, number), with a column that no schema declares."""
    root = folder()
    rows = [(day, dt.datetime.fromisoformat(f"{day} 06:00:00"), game, f"{day}T12:00:00Z", number, "dry")
            for day, game, number in games]
    spark.createDataFrame(rows, "fetch_day string, fetched_at timestamp_ntz, gamePk bigint, gameDate string, "
                                "gameNumber int, weather string").write.parquet(f"{root}/schedule_feed.parquet")
    return root


@pytest.fixture(scope="module")
def before(spark):
    return source(spark, [("2024-02-28", 1, 1), ("2024-04-09", 2, 1), ("2024-04-10", 3, 1)])


@pytest.fixture(scope="module")
def after(spark):
    """Game 1 is renumbered, game 2 gone, game 3 renumbered."""
    return source(spark, [("2024-02-28", 1, 2), ("2024-04-10", 3, 2)])


def games(df):
    return {(r.game_pk, r.game_number, r.weather) for r in df.collect()}


def test_schedule_rerun_replaces_only_its_days(spark, before, after):
    out = folder()
    assert games(jobs.daily_schedule(spark, before, out_dir=out)) == {(1, 1, "dry"), (2, 1, "dry"), (3, 1, "dry")}
    stored = tables.stored_partitions(spark, f"{out}/daily_schedule")
    assert len(stored) == 43 and "2024-03-15" in stored
    again = jobs.daily_schedule(spark, after, "2024-04-09", "2024-04-10", out_dir=out)
    assert games(again) == {(1, 1, "dry"), (3, 2, "dry")}


def test_staging_rerun_replaces_only_its_months(spark, before, after):
    out = folder()
    assert len(games(jobs.staged_schedule(spark, before, out_dir=out))) == 3
    assert games(jobs.staged_schedule(spark, after, ["2024-04-01"], out)) == {(1, 1, "dry"), (3, 2, "dry")}
    assert games(jobs.staged_schedule(spark, after, out_dir=out)) == {(1, 2, "dry"), (3, 2, "dry")}


def log_rows(spark, rows):
    return spark.createDataFrame(rows, "transaction_date string, transaction_type string, player_id bigint, "
                                       "player_name string, team_id bigint, team_name string, from_team string, "
                                       "salary bigint, trade_id bigint, auction_id bigint")


def payloads(spark, landed):
    """A schedule and box scores of (landing time, game); no other column is filled."""
    root = source(spark, [("2024-02-28", 1, 1), ("2024-04-10", 2, 1)])
    rows = [(dt.datetime.fromisoformat(at), game, 5) for at, game in landed]
    feed = spark.createDataFrame(rows, "fetched_at timestamp_ntz, game_pk bigint, playerId bigint")
    tables.conform(feed, T.StructType.fromDDL(FEED)).write.parquet(f"{root}/box_score_feed.parquet")
    return root


FEED = (
    "game_pk bigint, fetched_at timestamp_ntz, playerId bigint, fullName string, teamSide string, battingOrder string, "
    + ", ".join(f"{c} int" for c in (
        "batting_atBats batting_hits batting_doubles batting_triples batting_homeRuns batting_baseOnBalls batting_hitByPitch "
        "batting_stolenBases batting_caughtStealing pitching_strikeOuts pitching_baseOnBalls pitching_hitBatsmen "
        "pitching_homeRuns pitching_saves pitching_holds batting_runs batting_rbi pitching_hits pitching_earnedRuns").split())
    + ", pitching_inningsPitched string")
