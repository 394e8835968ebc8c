"""Strength of teams: ratings of pro teams by run margin, and the best lineups
that fantasy teams could have fielded."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.scalars import POINTS_TYPE
from dugout.plans.reports import points_sum

_RATINGS = "season string, team_id bigint, games bigint, margin double, schedule_strength double, rating double"


def pro_team_ratings(schedule: DataFrame) -> DataFrame:
    """Rating of each pro team per season from its final regular games: its mean run
    margin plus the mean rating of its opponents. Ratings average 0 among teams
    that are linked by games. Where rows of a game loaded at once differ, a value
    wins over NULL.

    Games are summed per pair of teams first, so one task solves a season from
    at most a row per pair, however many games there are."""
    def last(name: str):
        return F.max_by(name, F.struct("load_time", "partition_key", name)).alias(name)

    columns = ["season", "game_type", "statuscoded_game_state", "teamshometeam_id", "teamsawayteam_id",
               "teamshomescore", "teamsawayscore"]
    games = schedule.groupBy("game_pk").agg(*map(last, columns)).where(
        "statuscoded_game_state = 'F' AND game_type = 'R' AND season IS NOT NULL AND teamshometeam_id <> teamsawayteam_id")
    margin = F.col("teamshomescore") - F.col("teamsawayscore")
    sides = games.where(margin.isNotNull()).select("season", F.explode(F.array(
        F.struct(F.col("teamshometeam_id").alias("team_id"), F.col("teamsawayteam_id").alias("other"), margin.alias("margin")),
        F.struct(F.col("teamsawayteam_id").alias("team_id"), F.col("teamshometeam_id").alias("other"), (-margin).alias("margin")))).alias("s"))
    pairs = sides.groupBy("season", "s.team_id", "s.other").agg(
        F.count(F.lit(1)).alias("games"), F.sum("s.margin").alias("margin"))
    return pairs.groupBy("season").applyInPandas(_rate, _RATINGS)


def _rate(pairs: pd.DataFrame) -> pd.DataFrame:
    teams, own = np.unique(pairs.team_id, return_inverse=True)
    other, met = np.searchsorted(teams, pairs.other), pairs.games.to_numpy(float)
    games, margins = np.bincount(own, met), np.bincount(own, pairs.margin)

    def of_opponents(rating: np.ndarray) -> np.ndarray:
        return np.bincount(own, met * rating[other], len(teams))

    rating = _solve(lambda x: games * x - of_opponents(x), margins)
    numbers = {"margin": margins / games, "schedule_strength": of_opponents(rating) / games, "rating": rating}
    return pd.DataFrame({"season": pairs.season.iloc[0], "team_id": teams, "games": games.astype(np.int64),
                         **{name: x.round(6) + 0.0 for name, x in numbers.items()}})


def _solve(times: Callable[[np.ndarray], np.ndarray], target: np.ndarray) -> np.ndarray:
    """The shortest solution of ``times(x) = target`` by conjugate gradients, which need no
    matrix, so memory grows with the pairs of teams that met. The shortest one
    has mean 0 within each linked group."""
    found, rest = np.zeros(len(target)), target.astype(float)
    step, size = rest.copy(), rest @ rest
    enough = size * 1e-26
    while size > enough:
        moved = times(step)
        length = size / (step @ moved)
        found, rest = found + length * step, rest - length * moved
        size, before = rest @ rest, size
        step = rest + size / before * step
    return found


def best_lineups(player_weeks: DataFrame, players: DataFrame, slots: dict[str, int]) -> DataFrame:
    """The filled slots of each team's best lineup in each week. ``player_weeks`` has the
    points of every player for a team and week, ``slots`` the number of slots per
    position. A player fills one slot of a position listed for them, and only if
    that adds points.

    Of players with the same positions only as many as there are slots can
    matter, so a team of any size stays a small group. Python gets the positions of
    thousands of groups at a time, and no other column."""
    listed = (players.where("pro_id IS NOT NULL").select(F.col("pro_id").alias("player_id"), F.explode("positions").alias("position"))
              .where(F.col("position").isin(*slots)).groupBy("player_id")
              .agg(F.array_sort(F.collect_set("position")).alias("positions")))
    best_first = Window.partitionBy("team_id", "week_start", "positions").orderBy(F.col("points").desc(), "player_id")
    useful = (player_weeks.where("points > 0").join(listed, "player_id").withColumn("_rank", F.row_number().over(best_first))
              .where(F.col("_rank") <= sum(slots.values())).drop("_rank"))

    names = list(slots)

    @F.pandas_udf("array<int>")
    def seats_of(teams: pd.Series) -> pd.Series:
        """For each player of a team the number of their slot's position, or -1."""
        def seat(positions) -> list[int]:
            taken = [-1] * len(positions)
            for (position, _), player in seat_players([list(p) for p in positions], slots).items():
                taken[player] = names.index(position)
            return taken

        return teams.map(seat)

    ranked = F.array_sort(F.collect_list(F.struct((-F.col("points")).alias("cost"), "player_id", "points", "positions")))
    teams = useful.groupBy("team_id", "week_start").agg(ranked.alias("player"))
    seated = teams.withColumn("seat", seats_of(F.transform("player", lambda p: p["positions"])))
    chosen = seated.select("team_id", "week_start", F.explode(F.arrays_zip("player", "seat")).alias("s")).where("s.seat >= 0")
    position = F.get(F.array(*map(F.lit, names)), F.col("s.seat"))
    return chosen.select("team_id", "week_start", position.alias("position"), "s.player.player_id", "s.player.points")


def seat_players(positions: list[list[str]], slots: dict[str, int]) -> dict[tuple[str, int], int]:
    """Which player sits in which slot, for players in order of falling worth. Each
    player gets a slot if those before can move over for them; as worth belongs to the
    player and not to the slot, no other choice is worth more. Once all slots are filled, nobody
    else is looked at."""
    seats: dict[tuple[str, int], int] = {}

    def seat(player: int, tried: set) -> bool:
        for place in ((p, k) for p in positions[player] for k in range(slots.get(p, 0))):
            if place not in tried:
                tried.add(place)
                if place not in seats or seat(seats[place], tried):
                    seats[place] = player
                    return True
        return False

    places = sum(slots.values())
    for player in range(len(positions)):
        if len(seats) == places:
            break
        seat(player, set())
    return seats


def best_weekly_lineups(player_weeks: DataFrame, lineups: DataFrame) -> DataFrame:
    """Per team and week the number of players with games, their points, and the
    points of the best lineup, 0 where none helps."""
    keys = ["team_id", "week_start"]
    everyone = player_weeks.groupBy(*keys).agg(F.count("player_id").alias("players"), points_sum("points").alias("points"))
    best = lineups.groupBy(*keys).agg(F.sum("points").alias("best"))
    return everyone.join(best, keys, "left").select(
        *keys, "players", "points", F.coalesce("best", F.lit(0)).cast(POINTS_TYPE).alias("best_points"))
