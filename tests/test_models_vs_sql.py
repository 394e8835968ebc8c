"""Each model of the chain equals its independently written DuckDB statement."""

import pytest

from compare import assert_same, duck, duck_rows, spark_rows
from dugout.pipeline import League
from dugout.plans.sql_statements import standalone

NUMBERING = ("player_game_number", "player_season_game_number")


@pytest.fixture(scope="module")
def league(spark, small_dir):
    return League(spark, small_dir, name="test-models")


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("model", [
    "daily_schedule", "daily_box_scores", "current_schedule", "typed_box_scores",
    "raw_transactions", "typed_transactions", "team_map", "transaction_ledger",
    "roster_journey", "player_list"])
def test_model_matches_sql(league, con, model):
    assert_same(getattr(league, model), con, standalone(model))


def test_scored_box_scores(league, con):
    df = league.scored_box_scores
    assert_same(df, con, standalone("scored_box_scores"), exclude=NUMBERING)
    # Recency numbers: per (player, season, date, game) the same set of numbers.
    group = ["player_id", "season", "game_date", "game_pk", "player_game_number",
             "player_season_game_number"]
    assert spark_rows(df, group) == duck_rows(con, standalone("scored_box_scores"), group)
