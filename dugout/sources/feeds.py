"""Landed schedule responses from the statistics site.

A landed response is JSON shaped as the site returns it: ``dates`` is an
array of ``{date, games}``, beside the ``fetch_day`` it was asked for, where ``games`` holds one object per game with
the feed's camelCase fields and nested ``status``, ``teams`` and ``venue``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.functions.names import snake_case_columns

GAME_SCHEMA = T.StructType([
    T.StructField("gamePk", T.LongType()),
    T.StructField("gameDate", T.StringType()),
    T.StructField("officialDate", T.StringType()),
    T.StructField("gameType", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("gameNumber", T.IntegerType()),
    T.StructField("doubleHeader", T.StringType()),
    T.StructField("dayNight", T.StringType()),
    T.StructField("scheduledInnings", T.IntegerType()),
    T.StructField("status", T.StructType([
        T.StructField("abstractGameState", T.StringType()),
        T.StructField("codedGameState", T.StringType()),
        T.StructField("detailedState", T.StringType())])),
    T.StructField("teams", T.StructType([
        T.StructField(side, T.StructType([
            T.StructField("team_id", T.LongType()), T.StructField("team_name", T.StringType()),
            T.StructField("score", T.IntegerType()), T.StructField("isWinner", T.BooleanType())]))
        for side in ("away", "home")])),
    T.StructField("venue", T.StructType([
        T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])),
    T.StructField("seriesDescription", T.StringType()),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("fetch_day", T.StringType()),
    T.StructField("dates", T.ArrayType(T.StructType([
        T.StructField("date", T.StringType()),
        T.StructField("games", T.ArrayType(T.StructType(
            [T.StructField("fetched_at", T.StringType()), *GAME_SCHEMA.fields])))])))])


def read_schedule(spark: SparkSession, path: str, first_day: str | None = None,
                  last_day: str | None = None, one_per_line: bool = False) -> DataFrame:
    """One flat row per game listed in the landed responses under ``path``,
    with the feed's names in snake case and its values as they are. With
    days (``yyyy-MM-dd``, inclusive) only games of those official dates. A file holds one response,
    or with ``one_per_line`` one on each line."""
    responses = spark.read.schema(RESPONSE_SCHEMA).option("multiLine", not one_per_line).json(path)
    games = (responses.select("fetch_day", F.explode("dates").alias("d"))
             .select("fetch_day", F.explode("d.games").alias("g")).select("fetch_day", "g.*"))
    games = games.withColumn("fetched_at", F.col("fetched_at").try_cast("timestamp_ntz"))
    if first_day is not None:
        games = games.where(F.col("officialDate") >= first_day)
    if last_day is not None:
        games = games.where(F.col("officialDate") <= last_day)
    return snake_case_columns(games)
