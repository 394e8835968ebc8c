"""Every query with an equivalent SQL statement, on the copy of the tables that
holds NULLs, repeated rows and repeated keys."""

import os

import pytest

from compare import assert_same, duck
from dugout import jobs
from dugout.pipeline import League
from dugout.plans.sql_statements import STATEMENTS, standalone

NUMBERING = ("player_game_number", "player_season_game_number")
HELPERS = ("scored_lines",)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-row copy of the tables")
    return path


@pytest.fixture(scope="module")
def odd_league(spark, odd_dir):
    return League(spark, odd_dir, name="test-odd")


@pytest.mark.parametrize("name", [n for n in STATEMENTS if n not in HELPERS])
def test_odd_rows_match_sql(spark, odd_dir, odd_league, name):
    df = getattr(odd_league, name, None)
    if df is None:
        df = getattr(jobs, name)(spark, odd_dir)
    assert_same(df, duck(odd_dir), standalone(name), exclude=NUMBERING)
