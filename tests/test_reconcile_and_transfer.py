"""Reconciliations, ratings, lineups and transfers on rows worked out by hand.
Every name, id and number is made up for the test."""

import datetime as dt
import itertools
import random
import tracemalloc
from decimal import Decimal as D

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dugout.plans import strength
from dugout.schemas import  SCHEDULE_SCHEMA
from dugout.sources import tables

POINTS = "decimal(18,4)"
MONDAY = dt.date(2024, 4, 1)


def ts(text):
    return dt.datetime.fromisoformat(text)


def games(spark, rows):
    names = ("game_pk bigint, season string, game_type string, statuscoded_game_state string, teamshometeam_id bigint, "
             "teamsawayteam_id bigint, teamshomescore int, teamsawayscore int, load_time timestamp_ntz, partition_key string")
    full = [(*r, ts("2024-05-01"), "2024-05-01") if len(r) == 8 else r for r in rows]
    return tables.conform(spark.createDataFrame(full, names), SCHEDULE_SCHEMA)


def test_ratings_hold_for_every_team(spark):
    """Teams 1 and 2 met only each other; 3 to 6 played a random schedule."""
    rnd = random.Random(1)
    rows = [(1, "2024", "R", "F", 1, 2, 5, 2), (2, "2024", "S", "F", 1, 2, 50, 2), (3, "2024", "R", "F", 1, 1, 9, 2)]
    rows += [(10 + k, "2024", "R", "F", *rnd.sample([3, 4, 5, 6], 2), rnd.randrange(9), rnd.randrange(9)) for k in range(40)]
    # A second row of game 1, loaded at once, lacks the score.
    rows.append((1, "2024", "R", "F", 1, 2, None, None))
    got = {r.team_id: r for r in strength.pro_team_ratings(games(spark, rows)).collect()}
    assert (got[1].rating, got[2].rating, got[1].margin, got[1].games) == (1.5, -1.5, 3.0, 1)
    for team in (3, 4, 5, 6):
        met = [(r[5] if r[4] == team else r[4], (r[6] - r[7]) * (1 if r[4] == team else -1)) for r in rows[3:43] if team in r[4:6]]
        assert got[team].games == len(met) and got[team].margin == pytest.approx(sum(m for _, m in met) / len(met), abs=1e-6)
        assert got[team].schedule_strength == pytest.approx(sum(got[o].rating for o, _ in met) / len(met), abs=2e-6)
        assert got[team].rating == pytest.approx(got[team].margin + got[team].schedule_strength, abs=2e-6)
    assert sum(got[t].rating for t in (3, 4, 5, 6)) == pytest.approx(0, abs=4e-6)


def test_ratings_of_many_teams_take_little_memory():
    """A ring of 20,000 teams in groups of four; a table of all pairs would take 3 GB."""
    ids = np.arange(20_000)
    there, back = ids, ids - ids % 4 + (ids + 1) % 4
    pairs = pd.DataFrame({"season": "2024", "team_id": [*there, *back], "other": [*back, *there], "games": 1,
                          "margin": [*(ids % 4 + 1), *-(ids % 4 + 1)]})
    tracemalloc.start()
    got = strength._rate(pairs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    assert np.allclose(got.rating, got.margin + got.schedule_strength, atol=2e-6)
    assert np.allclose(got.rating.to_numpy().reshape(-1, 4).sum(1), 0, atol=4e-6)


def test_seated_players_equal_the_best_of_all_lineups():
    rnd = random.Random(2)
    for _ in range(200):
        slots = {p: rnd.randint(1, 2) for p in rnd.sample("ABC", rnd.randint(1, 3))}
        worth = sorted((rnd.randint(1, 9) for _ in range(5)), reverse=True)
        positions = [rnd.sample("ABC", rnd.randint(0, 3)) for _ in worth]
        places = [p for p, n in slots.items() for _ in range(n)]
        best = max(sum(worth[k] for k, place in zip(order, places) if k < 5 and place in positions[k])
                   for order in set(itertools.permutations([*range(5), *[9] * len(places)], len(places))))
        seats = strength.seat_players(positions, slots)
        assert all(place in positions[k] for (place, _), k in seats.items())
        assert sum(worth[k] for k in seats.values()) == best


def test_nobody_is_looked_at_once_all_slots_are_filled():
    assert strength.seat_players([["A"], None], {"A": 1}) == {("A", 0): 0}


def test_best_lineups(spark):
    """Player 1 must make way at C for player 2, who plays nowhere else; 4 has no position."""
    weeks = spark.createDataFrame(
        [(1, MONDAY, 1, D(9)), (1, MONDAY, 2, D(8)), (1, MONDAY, 3, D(7)), (1, MONDAY, 4, D(50)), (2, MONDAY, 3, D(-2))],
        f"team_id bigint, week_start date, player_id bigint, points {POINTS}")
    players = spark.createDataFrame([(1, ["C", "OF"]), (2, ["C"]), (3, ["OF"]), (4, None), (None, ["C"])], "pro_id bigint, positions array<string>")
    lineups = strength.best_lineups(weeks, players, {"C": 1, "OF": 1})
    assert {(r.team_id, r.position): (r.player_id, r.points) for r in lineups.collect()} == {(1, "OF"): (1, 9), (1, "C"): (2, 8)}
    assert {r.team_id: tuple(r)[2:] for r in strength.best_weekly_lineups(weeks, lineups).collect()} == {1: (4, 74, 17), 2: (1, -2, 0)}
    # Python is called for many teams' weeks at once.
    assert "FlatMapGroups" not in lineups._jdf.queryExecution().toString()
