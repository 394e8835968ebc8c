"""The small column and table operators, and the landed schedule reader, on
rows made up for the test."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from dugout.functions.names import rename_columns
from dugout.functions.scalars import canonical_key, fill_defaults
from dugout.functions.timestamps import (
    filter_to_day, shift_partitions, stamp_audit, timestamps_to_iso, try_parse_timestamp)
from dugout.operators.relational import (
    drop_null_keys, filter_by_type, merge_with_suffixes, project, union_by_name,
    union_distinct)
from dugout.sources.feeds import read_schedule
from dugout.sources.tables import materialize


def test_rename_project_and_filters(spark):
    df = spark.createDataFrame([(1, "add", "x"), (None, "cut", ""), (3, None, "z")],
                               "k bigint, t string, v string")
    assert rename_columns(df, {"k": "key", "missing": "m"}).columns == ["key", "t", "v"]
    p = project(df, exclude=["v"], add={"k": F.col("k") * 2, "w": F.lit(1)})
    assert p.columns == ["t", "k", "w"]
    assert drop_null_keys(df, ["k"]).count() == 2
    assert drop_null_keys(df, ["v"]).count() == 3
    assert [r.t for r in filter_by_type(df, "t", ["add"]).collect()] == ["add"]
    assert [r.t for r in filter_by_type(df, "t", ["add"], negate=True).collect()] == ["cut"]


def test_keys_and_defaults(spark):
    df = spark.createDataFrame([("7.0",), ("7",), ("7.5",), ("x",), (None,)], "s string")
    assert [r[0] for r in df.select(canonical_key("s")).collect()] == ["7", "7", None, None, None]
    filled = fill_defaults(spark.createDataFrame([(None, None, 5)], "a bigint, b timestamp_ntz, c int"),
                           {"a": -999, "b": "1900-01-01 00:00:00"}).collect()[0]
    assert (filled.a, filled.b, filled.c) == (-999, dt.datetime(1900, 1, 1), 5)


def test_timestamp_helpers(spark):
    df = spark.createDataFrame(
        [("2024-04-10T12:00:00Z", dt.datetime(2024, 4, 10, 23, 59), "2024-04-10"),
         ("2024-04-10T12:00:00.123456Z", dt.datetime(2024, 4, 11, 0, 0), "2024-04-10"),
         ("junk", None, "2024-04-10")], "s string, t timestamp_ntz, d string")
    parsed = [r[0] for r in df.select(try_parse_timestamp(
        "s", ["yyyy-MM-dd'T'HH:mm:ss'Z'", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"])).collect()]
    assert parsed == [dt.datetime(2024, 4, 10, 12), dt.datetime(2024, 4, 10, 12, 0, 0, 123456),
                      None]
    assert filter_to_day(df, "t", "d").count() == 1
    assert [r.t for r in timestamps_to_iso(df).collect()] == [
        "2024-04-10 23:59:00", "2024-04-11 00:00:00", None]
    stamped = stamp_audit(df, dt.datetime(2024, 5, 1), "2024-05-01").collect()[0]
    assert (stamped.load_time, stamped.partition_key) == (dt.datetime(2024, 5, 1), "2024-05-01")
    keys = [r.partition_key for r in shift_partitions(
        spark.createDataFrame([("2024-03-31",), ("2024-01-01",)], "partition_key string")).collect()]
    assert keys == ["2024-04-01", "2024-01-02"]


def test_unions_and_suffix_merge(spark):
    a = spark.createDataFrame([(1, "x")], "k bigint, v string")
    b = spark.createDataFrame([("y", 2)], "v string, w int")
    u = union_by_name(a, b)
    assert u.columns == ["k", "v", "w"] and u.count() == 2
    d = union_distinct(a, a, spark.createDataFrame([(1, "x"), (2, "z")], "k bigint, v string"))
    assert d.count() == 2
    left = spark.createDataFrame([(1, "L"), (None, "L0")], "id bigint, pos string")
    right = spark.createDataFrame([(1, "R"), (None, "R0")], "id bigint, pos string")
    m = {(r.id, r.pos_x, r.pos_y) for r in merge_with_suffixes(left, right, "id").collect()}
    assert m == {(1, "L", "R"), (None, "L0", "R0")}


def test_read_schedule_range(spark):
    root = tempfile.mkdtemp(prefix="dugout-sched-")
    # a made-up response in the shape the statistics site returns
    response = {"fetch_day": "2024-04-10", "dates": [
        {"date": "2024-04-10", "games": [
            {"gamePk": 1, "gameDate": "2024-04-10T23:05:00Z", "gameType": "R", "officialDate": "2024-04-10",
             "fetched_at": "2024-04-10T06:00:00.123456",
             "teams": {"away": {"team_id": 5, "score": 3}, "home": {"team_id": 6, "score": 4}},
             "status": {"codedGameState": "F"}, "extraField": True},
            {"gamePk": 2, "officialDate": "2024-04-10"}]},
        {"date": "2024-04-11", "games": [{"gamePk": 3}, {"gamePk": 4, "officialDate": "2024-04-11"}]},
        {"date": "2024-04-12", "games": []}]}
    with open(f"{root}/day.json", "w") as fh:
        json.dump(response, fh, indent=1)
    got = read_schedule(spark, root, "2024-04-10", "2024-04-10")
    assert sorted(r.game_pk for r in got.collect()) == [1, 2]
    first = got.where("game_pk = 1").collect()[0]
    assert first.teamshomescore == 4 and first.statuscoded_game_state == "F"
    assert first.fetch_day == "2024-04-10" and first.fetched_at.microsecond == 123456
    assert read_schedule(spark, root).count() == 4
    assert read_schedule(spark, root, "2024-04-12", "2024-04-13").count() == 0


def test_materialize_catalog_table(spark):
    where = tempfile.mkdtemp(prefix="dugout-table-")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    out = materialize(df, "dugout_test_table", f"{where}/t")
    assert out.count() == 2
    again = materialize(df.where("k = 1"), "dugout_test_table", f"{where}/t")
    assert again.count() == 1
