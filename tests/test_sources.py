"""Stored tables, day partitions, landed files and compaction."""

import pathlib
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout import jobs
from dugout.pipeline import League
from dugout.plans import reports
from dugout.schemas import BOX_SCORE_SCHEMA, GAME_TYPES_SCHEMA
from dugout.sources import tables


@pytest.fixture(scope="module")
def tiny(spark, data_root):
    return League(spark, f"{data_root}/sf0.001", name="test-sources")


def fresh():
    return tempfile.mkdtemp(prefix="dugout-src-")


def rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_read_table_or_empty(spark, data_root):
    df, found = tables.table_or_empty(spark, f"{fresh()}/nothing", GAME_TYPES_SCHEMA)
    assert not found and df.count() == 0 and df.columns == ["id", "description"]
    df, found = tables.table_or_empty(spark, f"{data_root}/sf0.001/game_types.parquet",
                                      GAME_TYPES_SCHEMA)
    assert found and df.count() == 12
    wider = T.StructType(GAME_TYPES_SCHEMA.fields + [T.StructField("note", T.StringType())])
    df = tables.read_table(spark, f"{data_root}/sf0.001/game_types.parquet", wider)
    assert df.where("note IS NOT NULL").count() == 0 and df.count() == 12


def test_day_partitions_read_write_rewrite(spark, tiny):
    path = f"{fresh()}/daily"
    daily = tiny.daily_box_scores
    tables.write_partitions(daily, path)
    days = tables.stored_partitions(spark, path)
    assert rows(tables.read_table(spark, path, BOX_SCORE_SCHEMA)) == rows(daily)
    listed = days[:3] + days[:1] + ["1999-01-01"]
    got, absent = tables.read_partitions(spark, path, listed, BOX_SCORE_SCHEMA)
    assert absent == ["1999-01-01"]
    assert rows(got) == rows(daily.where(F.col("partition_key").isin(*days[:3])))
    assert dict(got.dtypes)["partition_key"] == "string"
    none, absent = tables.read_partitions(spark, path, [], BOX_SCORE_SCHEMA)
    assert none.count() == 0 and absent == []

    target = days[0]
    new = daily.where(F.col("partition_key") == target).withColumn(
        "batting_hits", F.col("batting_hits") + 1)
    new = tables.read_table(spark, tiny.materialize(new, "new_rows_test").inputFiles()[0]
                            .rsplit("/", 1)[0], BOX_SCORE_SCHEMA)
    with pytest.raises(ValueError):
        tables.write_partitions(new, path, keys=[days[1]], check_keys=True)
    for _ in range(2):
        tables.write_partitions(new, path, keys=[target, days[1]], check_keys=True)
        after = tables.read_table(spark, path, BOX_SCORE_SCHEMA)
        assert rows(after.where(F.col("partition_key") == target)) == rows(new)
        assert after.where(F.col("partition_key") == days[1]).count() == 0
        untouched = daily.where(~F.col("partition_key").isin(target, days[1]))
        assert rows(after.where(~F.col("partition_key").isin(target, days[1]))) == rows(untouched)


def test_csv_text_round_trip(spark):
    path = fresh()
    # made-up registry lines with leading zeros, doubled quotes and null tokens
    with open(f"{path}/universe.csv", "w", encoding="utf-8") as fh:
        fh.write('fantasy_id,name,pro_id\n007,"O""Neil, Jr.",NA\n10,Zoë,\n11, spaced ,0042\n')
    got = [tuple(r) for r in tables.read_csv_text(spark, path).orderBy("fantasy_id").collect()]
    assert got == [("007", 'O"Neil, Jr.', None), ("10", "Zoë", None), ("11", " spaced ", "0042")]


def test_json_lookup(spark):
    path = fresh()
    with open(f"{path}/types.json", "w") as fh:
        fh.write('[\n {"id": "R", "description": "Regular", "extra": 1},\n'
                 ' {"id": "S"}\n]\n')
    got = {tuple(r) for r in tables.read_json_lookup(spark, path, GAME_TYPES_SCHEMA).collect()}
    assert got == {("R", "Regular"), ("S", None)}


def test_settle_types(spark):
    # made-up all-text rows in the shapes a text round trip writes
    text = spark.createDataFrame(
        [("7.0", "nan", "2024-01-02 03:04:05", "x"), ("8", "None", "NaT", "<NA>"),
         ("junk", "3", "", "")], "game_pk string, batting_hits string, load_time string, "
                                 "full_name string")
    got = tables.settle_types(text, BOX_SCORE_SCHEMA).select(
        "game_pk", "batting_hits", "load_time", "full_name").collect()
    assert [r.game_pk for r in got] == [7, 8, None]
    assert [r.batting_hits for r in got] == [None, None, 3]
    assert got[0].load_time.isoformat() == "2024-01-02T03:04:05" and got[1].load_time is None
    assert [r.full_name for r in got] == ["x", None, None]


def test_full_range_ingest_equals_daily_box_scores(spark, data_root, tiny):
    from dugout import jobs

    got = jobs.daily_ingest_run(spark, f"{data_root}/sf0.001")
    assert rows(got) == rows(tiny.daily_box_scores)


def test_unreadable_files_are_named_and_left_out_on_request(spark, tiny, caplog):
    path = f"{fresh()}/daily"
    daily = tiny.daily_box_scores
    tables.write_partitions(daily, path)
    days = tables.stored_partitions(spark, path)[:3]
    tables.clear_partitions(daily, path, [days[0]])
    for file in pathlib.Path(f"{path}/partition_key={days[1]}").glob("*.parquet"):
        file.write_bytes(b"damage made up for the test")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
        damaged = file.name
    assert [f.rsplit("/", 1)[1] for f in tables.unreadable_files(spark, path, days, BOX_SCORE_SCHEMA)] == [damaged]
    got = jobs.read_daily_partitions(spark, "", days, skip_corrupt=True, stored_at=path)
    assert rows(got) == rows(daily.where(F.col("partition_key") == days[2])) and damaged in caplog.text
    with pytest.raises(Exception):
        jobs.read_daily_partitions(spark, "", days, stored_at=path).collect()


def test_tables_bucketed_by_player_join_without_a_shuffle(spark, tiny):
    root = fresh()
    lines = tables.materialize(tiny.lines, "lines_by_player", f"{root}/lines", bucket_by="player_id", buckets=4)
    players = tables.materialize(tiny.player_list.withColumnRenamed("pro_id", "player_id"), "players_by_id",
                                 f"{root}/players", bucket_by="player_id", buckets=4)
    for report in (reports.player_season_points(lines), lines.hint("merge").join(players, "player_id"),
                   reports.player_season_points(lines).hint("merge").join(players, "player_id")):
        assert "Exchange" not in report._jdf.queryExecution().executedPlan().toString()
    assert rows(reports.player_season_points(lines)) == rows(reports.player_season_points(tiny.lines))
