"""Physical plans: range joins stay hash joins, models run without Python,
scans read only the columns and days they need."""

import re
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dugout.pipeline import League
from dugout.plans import checks, reports
from dugout.schemas import BOX_SCORE_SCHEMA
from dugout.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
NESTED = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lg(spark, data_root):
    return League(spark, f"{data_root}/sf0.001", name="test-plans")


def test_point_in_time_joins_are_hash_joins(lg):
    for df in (lg.fantasy_box_scores,
               reports.team_season_points(lg.lines, lg.stored_roster, lg.roster_bounds),
               reports.ownership_stints(lg.lines, lg.stored_roster, lg.roster_bounds)):
        plan = plan_of(df)
        assert not any(node in plan for node in NESTED), plan


def test_models_and_reports_run_without_python(lg):
    frames = [lg.fantasy_box_scores, lg.transaction_ledger, lg.roster_journey,
              lg.roster_over_time, lg.current_schedule, lg.latest_box_scores,
              reports.player_season_points(lg.lines), reports.team_payroll_history(
                  lg.transaction_ledger), checks.payload_corrections(lg.daily_box_scores)]
    for df in frames:
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_line_reports_prune_unused_columns(lg):
    plan = plan_of(reports.player_season_points(lg.lines))
    scans = [line for line in plan.split("\n") if "box_score_feed" in line]
    assert scans and all("fullName" not in s and "battingOrder" not in s for s in scans)


def test_latest_lines_are_chosen_before_games_are_joined(lg):
    for df in (lg.latest_box_scores, lg.lines):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        choice = re.search(r"windowspecdefinition\(game_pk#\d+L, player_id#\d+L.*?Relation", plan, re.DOTALL)
        assert choice and "Join" not in choice[0]


def test_listed_days_are_pruned_at_the_scan(spark, lg):
    path = f"{tempfile.mkdtemp(prefix='dugout-plan-')}/daily"
    tables.write_partitions(lg.daily_box_scores, path)
    days = tables.stored_partitions(spark, path)[:2]
    df, _ = tables.read_partitions(spark, path, days, BOX_SCORE_SCHEMA)
    plan = plan_of(df)
    assert "PartitionFilters: [" in plan and "partition_key" in plan.split("PartitionFilters")[1]
    assert len(df.inputFiles()) <= 2 * len(days)


def test_window_over_a_large_table_is_shared_by_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        rows = spark.range(2_000_000).select("id", (F.col("id") % 1000).alias("key"))
        numbered = rows.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy("id")))
        assert numbered.where("n % 2 = 0").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_payloads_are_shuffled_once_to_be_compared(lg):
    plan = plan_of(checks.payload_corrections(lg.daily_box_scores))
    assert len(re.findall(r"Exchange hashpartitioning\(game_pk#\d+L, player_id#\d+L", plan)) == 1
