"""Reports and checks equal their DuckDB statements at sf0.01."""

import pytest

from compare import assert_same, duck
from dugout import jobs
from dugout.plans.sql_statements import standalone

REPORTS = ["latest_box_scores", "player_season_points", "weekly_top_scorers", "trade_summary",
           "salary_increase_by_season", "team_transaction_activity", "pro_team_standings",
           "team_payroll_history", "player_rolling_form", "game_type_summary", "orphan_box_scores", "unmapped_players", "schedule_changes",
           "transaction_quarantine", "hot_key_report",
           "player_salary_history", "daily_ingest_audit", "position_leaderboard",
           "payload_corrections",
           "missing_schedule_days"]


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, small_dir, con, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert_same(df, con, standalone(name))
