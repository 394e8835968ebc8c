"""Column-name rules, timestamp parsing and scalar helpers on edge cases."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from dugout.functions.names import sanitize, snake_case
from dugout.functions.scalars import (
    integer_from_text, null_tokens_to_null, season_label, split_list, whole_number)
from dugout.functions.timestamps import iso_text, parse_utc_timestamp


@pytest.mark.parametrize("raw, feed, registry", [
    ("gamePk", "game_pk", "gamepk"),
    ("batting_baseOnBalls", "batting_base_on_balls", "batting_baseonballs"),
    ("teams.away.score", "teamsawayscore", "teams_away_score"),
    ("FG Minor ID", "fgminorid", "fg_minor_id"),
    ("2B", "_b", "_2b"),
    ("BB%", "bb", "bb_"),
    ("a__b", "a_b", "a__b"),
    ("status.abstractGameState", "statusabstract_game_state", "status_abstractgamestate"),
])
def test_name_rules(raw, feed, registry):
    assert snake_case(raw) == feed
    assert sanitize(raw) == registry


def test_parse_utc_timestamp(spark):
    cases = [
        ("2024-04-10T12:00:00Z", dt.datetime(2024, 4, 10, 12)),
        ("2024-04-10T12:00:00.000Z", dt.datetime(2024, 4, 10, 12)),
        ("2024-04-10T12:00:00.5", dt.datetime(2024, 4, 10, 12, 0, 0, 500000)),
        ("2024-04-10 12:00:00", dt.datetime(2024, 4, 10, 12)),
        ("2024-04-10T12:00:00+02:30", dt.datetime(2024, 4, 10, 9, 30)),
        ("2024-04-10T23:05:00-05:00", dt.datetime(2024, 4, 11, 4, 5)),
        ("2024-04-10T12:00:00.1234567Z", None),
        (" 2024-04-10T12:00:00Z", None),
        ("2024-04-10T12:00:00Z ", None),
        ("2024-02-30T12:00:00Z", None),
        ("TBD", None),
        ("2024-04-10", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_utc_timestamp("s")).collect()]
    assert got == [want for _, want in cases]


def test_iso_text_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5),),
                                (dt.datetime(2024, 1, 2, 3, 4, 5, 120000),), (None,)],
                               "t timestamp_ntz")
    assert [r[0] for r in df.select(iso_text("t")).collect()] == [
        "2024-01-02 03:04:05", "2024-01-02 03:04:05.120000", None]


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("OF", "007", "7.0", "NA"), ("2B/SS", "12a", "7.5", "x"), ("", "", "junk", ""),
         (None, None, None, None), ("SP//RP", "-3", "-2", "None")],
        "pos string, id string, num string, tok string")
    rows = df.select(split_list("pos").alias("p"), whole_number("id").alias("i"),
                     integer_from_text("num", "int").alias("n"),
                     null_tokens_to_null("tok").alias("t")).collect()
    assert [r.p for r in rows] == [["OF"], ["2B", "SS"], [""], None, ["SP", "", "RP"]]
    assert [r.i for r in rows] == [7, None, None, None, None]
    assert [r.n for r in rows] == [7, None, None, None, -2]
    assert [r.t for r in rows] == [None, "x", None, None, None]


def test_season_label(spark):
    df = spark.createDataFrame([("2024", 1), (None, 1), ("2024", None), (None, None)],
                               "s string, n int")
    assert [r[0] for r in df.select(season_label("s", "n")).collect()] == [
        "2024.1", ".1", "2024.", "."]


def test_integers_written_with_a_point_do_not_fail_a_cast_each(spark):
    def seconds(number):
        rows = spark.range(0, 100_000, numPartitions=1).select(F.concat((F.col("id") % 9).cast("string"), F.lit(".0")).alias("v"))
        start = time.perf_counter()
        assert rows.select(F.sum(number("v"))).first()[0] > 0
        return time.perf_counter() - start

    tried, read = (min(seconds(number) for _ in range(3)) for number in (
        lambda v: F.coalesce(F.col(v).try_cast("int"), F.lit(1)), integer_from_text))
    assert read < tried
