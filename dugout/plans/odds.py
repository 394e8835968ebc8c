"""Chances of winning a season, from its results so far and the matchups left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.scalars import POINTS_TYPE
from dugout.plans.seasons import league_season_standings

#: Parts that the drawn seasons are shared out in, by team.
PARTS = 200


def season_title_odds(results: DataFrame, season: int, cutoff: dt.date, runs: int = 10_000) -> DataFrame:
    """Expected wins (a tie is half a win) and the chance of finishing first for each team.

    Matchups before ``cutoff`` keep their result. In every other one each team
    scores as in one of its played matchups, picked at random, or 0 if it has none.
    Expected wins are exact. The season is played out ``runs`` times for the odds, which
    10,000 runs give to within 0.02. Draws are hashes of run and matchup, so a
    repeated or resumed run gives the same odds. A team's matchups are brought together before
    they are drawn, so that only the winners of the runs move between tasks."""
    games = results.where(F.year("week_start") == season)
    played, left = games.where(F.col("week_start") < F.lit(cutoff)), games.where(F.col("week_start") >= F.lit(cutoff))
    record = league_season_standings(played).select(
        "team_id", "games", (2 * F.col("wins") + F.col("ties")).alias("halves"), F.col("points_for").alias("points"))
    scores = played.select(F.explode(F.array(*(
        F.struct(F.col(f"{side}_team_id").alias("team_id"), F.col(f"{side}_points").alias("points")) for side in ("home", "away")))).alias("s"))
    # A team plays some thirty matchups in a season.
    history = scores.groupBy("s.team_id").agg(F.sort_array(F.collect_list("s.points")).alias("history"))
    left = left.select("week_start", "home_team_id", "away_team_id")
    for side in ("home", "away"):
        own = history.select(F.col("team_id").alias(f"{side}_team_id"), F.col("history").alias(f"{side}_history"))
        nothing = F.array(F.lit(0).cast(POINTS_TYPE))
        left = left.join(own, f"{side}_team_id", "left").withColumn(f"{side}_history", F.coalesce(f"{side}_history", nothing))

    expected = left.select(F.explode(F.array(_side("home", _expected_halves("home", "away")),
                                             _side("away", _expected_halves("away", "home")))).alias("s"))
    expected = record.select("team_id", F.col("games").alias("played"), F.lit(0).alias("left"), F.col("halves").cast("double")).unionByName(
        expected.select("s.team_id", F.lit(0).alias("played"), F.lit(1).alias("left"), "s.halves"))
    expected = expected.groupBy("team_id").agg(F.sum("played").alias("games_played"), F.sum("left").alias("games_left"),
                                               (F.sum("halves") / 2).alias("expected_wins"))

    every_run = F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run")
    sides = F.explode(F.array(*(F.struct(F.col(f"{side}_team_id").alias("team_id"), F.lit(side).alias("side")) for side in ("home", "away"))))
    plays = left.select("*", sides.alias("s")).select("*", "s.*").drop("s").unionByName(record, allowMissingColumns=True)
    drawn = plays.repartition(PARTS, "team_id").select("*", every_run).select(
        "run", "team_id", "side", "games", "halves", "points", *(_draw(s) for s in ("home", "away")))
    home, away = F.col("side") == "home", F.col("side") == "away"
    seasons = drawn.select(
        "run", "team_id", F.coalesce("games", F.lit(1)).alias("games"),
        F.when(home, _halves("home", "away")).when(away, _halves("away", "home")).otherwise(F.col("halves")).alias("halves"),
        F.when(home, F.col("home_points")).when(away, F.col("away_points")).otherwise(F.col("points")).alias("points"))
    final = seasons.groupBy("team_id", "run").agg(
        F.struct((F.sum("halves") / (2 * F.sum("games"))).alias("share"), F.sum("points").alias("points")).alias("finish"))
    run = Window.partitionBy("run")
    first = final.withColumn("place", F.rank().over(run.orderBy(F.desc("finish")))).where("place = 1")
    titles = first.withColumn("title", 1 / F.count(F.lit(1)).over(run)).groupBy("team_id").agg((F.sum("title") / runs).alias("odds"))
    return expected.join(titles, "team_id", "left").select(
        F.lit(str(season)).alias("season"), "team_id", "games_played", "games_left", "expected_wins",
        F.coalesce("odds", F.lit(0.0)).alias("title_odds"))


def _side(side: str, halves: Column) -> Column:
    """A team's part in a matchup; a win is two halves."""
    return F.struct(F.col(f"{side}_team_id").alias("team_id"), halves.alias("halves"))


def _halves(own: str, other: str) -> Column:
    ours, theirs = F.col(f"{own}_points"), F.col(f"{other}_points")
    return F.when(ours > theirs, 2).when(ours == theirs, 1).otherwise(0)


def _expected_halves(own: str, other: str) -> Column:
    """Mean over all pairs of the teams' earlier scores."""
    ours, theirs = F.col(f"{own}_history"), F.col(f"{other}_history")
    beaten = F.aggregate(ours, F.lit(0), lambda total, x: total + 2 * F.size(F.filter(theirs, lambda y: y < x))
                         + F.size(F.filter(theirs, lambda y: y == x)))
    return beaten / (F.size(ours) * F.size(theirs))


def _draw(side: str) -> Column:
    pick = F.xxhash64("run", "week_start", "home_team_id", "away_team_id", F.lit(side))
    scores = F.col(f"{side}_history")
    return F.get(scores, F.pmod(pick, F.size(scores)).cast("int")).alias(f"{side}_points")
