"""Normalising the landed feeds into daily tables.

``daily_schedule`` flattens the schedule feed, renames columns by the feed
rule, parses start times and keeps each fetch's own day. ``daily_box_scores``
renames the box-score feed and attaches each game's scheduled date from the
earliest-loaded schedule row of that game. Both stamp ``load_time`` and a
``partition_key`` day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.names import flatten_structs, rename_all, snake_case
from dugout.functions.timestamps import day_key, filter_to_day, parse_utc_timestamp, shift_partitions
from dugout.schemas import BOX_SCORE_SCHEMA, SCHEDULE_SCHEMA
from dugout.sources.tables import conform

SCHEDULE_FETCH_DAY = "fetch_day"
SCHEDULE_FETCHED_AT = "fetched_at"


def normalise_schedule_names(feed: DataFrame) -> DataFrame:
    """Flatten structs and rename every column by the feed rule."""
    return rename_all(flatten_structs(feed), snake_case)


def daily_schedule(feed: DataFrame) -> DataFrame:
    """One row per feed row whose start time falls on its fetch day.

    Rows with a NULL or unparseable start are dropped; repeats, repeated
    game keys and NULL keys stay. Declared columns come first in order;
    extra feed columns pass through before ``load_time``/``partition_key``."""
    flat = normalise_schedule_names(feed)
    parsed = (flat.withColumn("game_date", parse_utc_timestamp("game_date"))
              .withColumn("load_time", F.col(SCHEDULE_FETCHED_AT).cast("timestamp_ntz"))
              .withColumn("partition_key", F.col(SCHEDULE_FETCH_DAY)))
    kept = filter_to_day(parsed, "game_date", SCHEDULE_FETCH_DAY)
    body = [f for f in SCHEDULE_SCHEMA.fields
            if f.name not in ("load_time", "partition_key")]
    declared = {f.name for f in SCHEDULE_SCHEMA.fields}
    extra = [c for c in flat.columns
             if c not in declared and c not in (SCHEDULE_FETCH_DAY, SCHEDULE_FETCHED_AT)]
    cols = [(F.col(f.name).try_cast(f.dataType) if f.name in kept.columns
             else F.lit(None).cast(f.dataType)).alias(f.name) for f in body]
    return kept.select(*cols, *extra,
                       F.col("load_time"), F.col("partition_key"))


def normalise_box_score_names(feed: DataFrame) -> DataFrame:
    """Rename every box-score feed column by the feed rule."""
    return rename_all(flatten_structs(feed), snake_case)


def schedule_dates(daily_sched: DataFrame) -> DataFrame:
    """Scheduled date of each game: that of its earliest-loaded schedule row,
    ties to the earliest date. One small row per game."""
    return (daily_sched.where(F.col("game_pk").isNotNull())
            .groupBy("game_pk")
            .agg(F.min_by(F.col("game_date"),
                          F.struct(F.col("load_time"), F.col("game_date")))
                 .alias("game_date")))


def daily_box_scores(feed: DataFrame, daily_sched: DataFrame) -> DataFrame:
    """One row per box-score feed row, with the game's scheduled date (NULL
    for unscheduled games), ``load_time`` and the day of the fetch."""
    return dated_box_scores(feed, schedule_dates(daily_sched))


def dated_box_scores(feed: DataFrame, dates: DataFrame) -> DataFrame:
    """``daily_box_scores`` from the result of ``schedule_dates``, for callers
    that use it many times."""
    return with_game_dates(landed_box_scores(feed), dates)


def landed_box_scores(feed: DataFrame) -> DataFrame:
    """``daily_box_scores`` before games get their dates: ``game_date`` is NULL."""
    named = normalise_box_score_names(feed)
    stamped = (named.withColumn("load_time", F.col("fetched_at").cast("timestamp_ntz"))
               .withColumn("partition_key", day_key(F.col("fetched_at")))
               .drop("game_date"))
    return conform(stamped, BOX_SCORE_SCHEMA, keep_extra=False)


def with_game_dates(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """``rows`` with ``game_date`` taken from the result of ``schedule_dates``."""
    return rows.drop("game_date").join(dates, "game_pk", "left").select(*rows.columns)


def box_score_fetch_list(daily_sched: DataFrame, feed: DataFrame) -> DataFrame:
    """The games whose box scores each run day fetches: those that the day
    before has in its schedule, with the first payload of ``feed`` that landed
    since the run day began (NULL when none has)."""
    games = (shift_partitions(daily_sched.where(F.col("game_pk").isNotNull()))
             .groupBy("partition_key", "game_pk")
             .agg(F.min_by("game_date", F.struct("load_time", "game_date")).alias("game_date")))
    # One row per game and landing day, however often the game was fetched.
    landed = (feed.where(F.col("fetched_at").isNotNull())
              .groupBy(F.col("game_pk").alias("_game"), day_key(F.col("fetched_at")).alias("_day"))
              .agg(F.min("fetched_at").cast("timestamp_ntz").alias("_first")))
    since = (F.col("game_pk") == F.col("_game")) & (F.col("_day") >= F.col("partition_key"))
    return (games.join(landed, since, "left").groupBy("partition_key", "game_pk", "game_date")
            .agg(F.min("_first").alias("first_landed_at"))
            .select("partition_key", F.col("game_pk").cast("string").alias("game_key"), "game_date",
                    "first_landed_at"))


# ---- Equivalent SQL (DuckDB) ------------------------------------------------
# Independent statements of the same results, over the raw tables registered
# as views under their names; tests compare the Spark plans with them.

def iso_timestamp_sql(s: str) -> str:
    """DuckDB expression: strict ISO text ``s`` to a UTC timestamp."""
    pat = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"
    return f"""(CASE WHEN regexp_full_match({s}, '{pat}') THEN
      try_cast(regexp_extract({s}, '{pat}', 1) || ' ' || regexp_extract({s}, '{pat}', 2) AS TIMESTAMP)
      - CASE WHEN regexp_extract({s}, '{pat}', 4) IN ('', 'Z') THEN INTERVAL 0 MINUTE
             ELSE (CASE WHEN substr(regexp_extract({s}, '{pat}', 4), 1, 1) = '-' THEN -1 ELSE 1 END)
                  * (CAST(substr(regexp_extract({s}, '{pat}', 4), 2, 2) AS INTEGER) * 60
                     + CAST(substr(regexp_extract({s}, '{pat}', 4), 5, 2) AS INTEGER)) * INTERVAL 1 MINUTE
        END
    END)"""


DAILY_SCHEDULE_SQL = f"""
SELECT * FROM (
  SELECT gamePk AS game_pk, {iso_timestamp_sql('gameDate')} AS game_date,
    officialDate AS official_date, gameType AS game_type, season,
    gameNumber AS game_number, doubleHeader AS double_header, dayNight AS day_night,
    scheduledInnings AS scheduled_innings,
    status.abstractGameState AS statusabstract_game_state,
    status.codedGameState AS statuscoded_game_state,
    status.detailedState AS statusdetailed_state,
    teams.away.team_id AS teamsawayteam_id, teams.away.team_name AS teamsawayteam_name,
    teams.away.score AS teamsawayscore, teams.away.isWinner AS teamsawayis_winner,
    teams.home.team_id AS teamshometeam_id, teams.home.team_name AS teamshometeam_name,
    teams.home.score AS teamshomescore, teams.home.isWinner AS teamshomeis_winner,
    venue.id AS venueid, venue.name AS venuename,
    seriesDescription AS series_description,
    fetched_at AS load_time, fetch_day AS partition_key
  FROM schedule_feed) s
WHERE game_date >= CAST(partition_key AS DATE)
  AND game_date < CAST(partition_key AS DATE) + INTERVAL 1 DAY
"""

DAILY_BOX_SCORES_SQL = """
SELECT b.game_pk, b.playerId AS player_id, b.fullName AS full_name,
  b.teamSide AS team_side, b.battingOrder AS batting_order,
  b.batting_atBats AS batting_at_bats, b.batting_hits, b.batting_doubles,
  b.batting_triples, b.batting_homeRuns AS batting_home_runs,
  b.batting_baseOnBalls AS batting_base_on_balls,
  b.batting_hitByPitch AS batting_hit_by_pitch,
  b.batting_stolenBases AS batting_stolen_bases,
  b.batting_caughtStealing AS batting_caught_stealing,
  b.pitching_inningsPitched AS pitching_innings_pitched,
  b.pitching_strikeOuts AS pitching_strike_outs,
  b.pitching_baseOnBalls AS pitching_base_on_balls,
  b.pitching_hitBatsmen AS pitching_hit_batsmen,
  b.pitching_homeRuns AS pitching_home_runs, b.pitching_saves, b.pitching_holds,
  b.batting_runs, b.batting_rbi, b.pitching_hits,
  b.pitching_earnedRuns AS pitching_earned_runs,
  g.game_date, b.fetched_at AS load_time,
  strftime(b.fetched_at, '%Y-%m-%d') AS partition_key
FROM box_score_feed b
LEFT JOIN (
  SELECT game_pk, arg_min(game_date, (load_time, game_date)) AS game_date
  FROM daily_schedule WHERE game_pk IS NOT NULL GROUP BY game_pk) g
  ON b.game_pk = g.game_pk
"""
