"""Reports over the modelled tables: fantasy standings, player value and
league activity.

Most reports score *lines*: the latest payload of each (game, player), with
total points summed NULL-as-0, and the game's season from the current
schedule. Ownership comes from the type-2 history through the binned
point-in-time join, so a player with a long history is not compared with
all of his intervals at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.scalars import (
    ADD_TYPES, CUT_TYPES, FREE_AGENT_TEAM_ID, INCREASE_TYPE, MOVE_TYPE,
    POINTS_TYPE, line_points)
from dugout.functions.timestamps import week_start
from dugout.operators.ordered import day_bucket, running_totals
from dugout.operators.relational import latest_per_key
from dugout.operators.temporal import point_in_time_join

LINE_KEY = ["game_pk", "player_id"]


def points_sum(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(POINTS_TYPE)


def latest_box_scores(daily: DataFrame) -> DataFrame:
    """One line per (game, player) with a player id: the latest payload."""
    from dugout.schemas import BOX_SCORE_TIE_ORDER

    return latest_per_key(daily.where(F.col("player_id").isNotNull()),
                          LINE_KEY, ["load_time"], tie_columns=BOX_SCORE_TIE_ORDER)


def latest_statistics(daily: DataFrame) -> DataFrame:
    """The statistics of each latest line, choosing the same statistics as
    ``latest_box_scores`` without reading names, sides or batting order."""
    from dugout.schemas import STATISTIC_COLUMNS

    cols = LINE_KEY + ["game_date", "load_time", *STATISTIC_COLUMNS]
    return latest_per_key(daily.where(F.col("player_id").isNotNull()).select(*cols),
                          LINE_KEY, ["load_time"], tie_columns=list(STATISTIC_COLUMNS))


def scored_lines(latest: DataFrame, schedule: DataFrame) -> DataFrame:
    """Latest lines with their points and the game's season."""
    seasons = schedule.where(F.col("game_pk").isNotNull()).select("game_pk", "season")
    return (latest.select("game_pk", "player_id", "game_date",
                          line_points().alias("points"))
            .join(seasons, "game_pk", "left"))


def owned_lines(lines: DataFrame, roster: DataFrame, free_agents: bool = False,
                bounds=None) -> DataFrame:
    """Lines with each roster interval of their player containing the game
    date: team intervals, or with ``free_agents`` the free-agent ones."""
    is_fa = F.col("team_id") == FREE_AGENT_TEAM_ID
    hist = (roster.where(F.col("player_id").isNotNull()
                         & (is_fa if free_agents else ~is_fa))
            .select(F.col("player_id").alias("_rp"), F.col("team_id").alias("owner_id"),
                    F.col("salary").alias("owner_salary"), "effective_date",
                    "expiration_date"))
    joined = point_in_time_join(lines.where(F.col("game_date").isNotNull()), hist,
                                "player_id", "game_date", "effective_date",
                                "expiration_date", bounds=bounds, history_key="_rp")
    return joined.where(F.col("effective_date").isNotNull())


def _top(df: DataFrame, group: list[str], n: int, order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def weekly_top_scorers(lines: DataFrame, n: int = 10) -> DataFrame:
    """Ten best players by points in each week (Monday start)."""
    weekly = (lines.where(F.col("game_date").isNotNull())
              .groupBy(week_start("game_date").alias("week_start"), "player_id")
              .agg(points_sum("points").alias("points")))
    top = _top(weekly, ["week_start"], n,
               [F.col("points").desc(), F.col("player_id").asc_nulls_first()])
    return top.select("week_start", "rank", "player_id", "points")


def position_leaderboard(lines: DataFrame, players: DataFrame, n: int = 10) -> DataFrame:
    """Top players per season and listed position by season points."""
    season_points = (lines.where(F.col("season").isNotNull())
                     .groupBy("player_id", "season")
                     .agg(points_sum("points").alias("points")))
    positions = (players.where(F.col("pro_id").isNotNull() & F.col("positions").isNotNull())
                 .select(F.col("pro_id").alias("player_id"),
                         F.explode("positions").alias("position"))
                 .distinct())
    ranked = _top(season_points.join(positions, "player_id"), ["season", "position"], n,
                  [F.col("points").desc(), F.col("player_id").asc_nulls_first()])
    return ranked.select("season", "position", "rank", "player_id", "points")


def trade_summary(ledger: DataFrame) -> DataFrame:
    """One row per trade: players, legs, receiving teams, salary balance."""
    receiving = F.col("transaction_value") == 1
    return (ledger.where(F.col("trade_id").isNotNull()).groupBy("trade_id").agg(
        F.min("date").alias("first_date"),
        F.count_distinct("fantasy_id").alias("players"),
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct(F.when(receiving, F.col("team_id"))).alias("receiving_teams"),
        F.sum(F.when(receiving, F.col("salary_change"))).cast("bigint").alias("salary_moved"),
        F.sum(F.coalesce("salary_change", F.lit(0))).cast("bigint").alias("net_salary_change")))


INTERVAL_COLUMNS = ["player_roster_id", "player_id", "name", "positions", "team_id",
                    "team_name", "salary", "effective_date", "expiration_date"]


def ownership_stints(lines: DataFrame, roster: DataFrame, bounds=None) -> DataFrame:
    """Each team interval with its length in days and the player's games and
    points inside it (0 when none)."""
    stints = roster.where(F.col("player_id").isNotNull()
                          & (F.col("team_id") != FREE_AGENT_TEAM_ID))
    hist = stints.select(*[F.col(c).alias(f"_i_{c}") for c in INTERVAL_COLUMNS])
    joined = point_in_time_join(
        lines.where(F.col("game_date").isNotNull()), hist, "player_id", "game_date",
        "_i_effective_date", "_i_expiration_date", bounds=bounds,
        history_key="_i_player_id")
    inside = joined.where(F.col("_i_effective_date").isNotNull()).select(
        *[F.col("player_id" if c == "player_id" else f"_i_{c}").alias(c) for c in INTERVAL_COLUMNS],
        F.lit(1).alias("games"), "points")
    # Each interval also stands for itself with no game, so none needs a join back.
    without = stints.select(*INTERVAL_COLUMNS, F.lit(0).alias("games"), F.lit(0).cast(POINTS_TYPE).alias("points"))
    totals = inside.unionByName(without).groupBy(*INTERVAL_COLUMNS).agg(
        F.sum("games").alias("games"), points_sum("points").alias("points"))
    days = (F.unix_micros(F.col("expiration_date").cast("timestamp"))
            - F.unix_micros(F.col("effective_date").cast("timestamp"))) / F.lit(86400e6)
    return totals.select("player_id", "team_id", "effective_date", "expiration_date",
                         days.cast("double").alias("days"), "games", "points")


def salary_increase_by_season(ledger: DataFrame) -> DataFrame:
    """Count, total and average salary change of increases per UTC year."""
    inc = ledger.where((F.col("transaction_type") == INCREASE_TYPE) & F.col("date").isNotNull())
    return inc.groupBy(F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("increases"),
        F.sum("salary_change").cast("bigint").alias("total_change"),
        F.avg("salary_change").cast("double").alias("avg_change"))


def team_transaction_activity(ledger: DataFrame) -> DataFrame:
    """Monthly adds, cuts, moves in and out, and other rows per team."""
    t, v = F.col("transaction_type"), F.col("transaction_value")
    kind = (F.when(t.isin(*ADD_TYPES) & (v == 1), "adds")
            .when(t.isin(*CUT_TYPES), "cuts")
            .when((t == MOVE_TYPE) & (v == 1), "moves_in")
            .when((t == MOVE_TYPE) & (v == -1), "moves_out")
            .otherwise("other"))
    rows = (ledger.where(F.col("date").isNotNull() & F.col("team_id").isNotNull())
            .select("team_id", F.trunc(F.col("date").cast("date"), "month").alias("month"),
                    kind.alias("kind")))
    return rows.groupBy("team_id", "month").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k)
          for k in ("adds", "cuts", "moves_in", "moves_out", "other")])


def pro_team_standings(schedule: DataFrame) -> DataFrame:
    """Wins, losses, ties and runs of each pro team per season and type."""
    final = schedule.where((F.col("statuscoded_game_state") == "F")
                           & F.col("teamsawayscore").isNotNull()
                           & F.col("teamshomescore").isNotNull())
    side = F.explode(F.array(
        F.struct(F.col("teamshometeam_id").alias("team_id"),
                 F.col("teamshomescore").alias("rf"), F.col("teamsawayscore").alias("ra")),
        F.struct(F.col("teamsawayteam_id").alias("team_id"),
                 F.col("teamsawayscore").alias("rf"), F.col("teamshomescore").alias("ra"))))
    sides = final.select("season", "game_type", side.alias("s")).select(
        "s.team_id", "season", "game_type", "s.rf", "s.ra")
    return sides.groupBy("team_id", "season", "game_type").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("rf") > F.col("ra"), 1)).alias("wins"),
        F.count(F.when(F.col("rf") < F.col("ra"), 1)).alias("losses"),
        F.count(F.when(F.col("rf") == F.col("ra"), 1)).alias("ties"),
        F.sum("rf").cast("bigint").alias("runs_for"),
        F.sum("ra").cast("bigint").alias("runs_against"))


def player_season_points(lines: DataFrame) -> DataFrame:
    """Points, games and points per game per player and season."""
    agg = lines.groupBy("player_id", "season").agg(
        F.count_distinct("game_pk").alias("games"),
        points_sum("points").alias("points"))
    return agg.withColumn("points_per_game",
                          (F.col("points").cast("double") / F.col("games")).cast("double"))


def _distinct_owned(lines: DataFrame, roster: DataFrame, bounds=None) -> DataFrame:
    """Each owned line once per owning team."""
    owned = owned_lines(lines, roster, bounds=bounds)
    return owned.select("owner_id", "game_pk", "player_id", "game_date", "season",
                        "points").distinct()


def team_season_points(lines: DataFrame, roster: DataFrame, bounds=None) -> DataFrame:
    """Points credited to each fantasy team per season from owned lines."""
    owned = _distinct_owned(lines, roster, bounds)
    return owned.groupBy(F.col("owner_id").alias("team_id"), "season").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("player_id").alias("players"),
        points_sum("points").alias("points"))


def team_weekly_points(lines: DataFrame, roster: DataFrame, bounds=None) -> DataFrame:
    """Points and lines per fantasy team per week (Monday start)."""
    owned = _distinct_owned(lines, roster, bounds)
    return owned.groupBy(F.col("owner_id").alias("team_id"),
                         week_start("game_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("lines"), points_sum("points").alias("points"))


def team_player_weeks(lines: DataFrame, roster: DataFrame, bounds=None) -> DataFrame:
    """Points of each player for each fantasy team per week (Monday start)."""
    owned = _distinct_owned(lines, roster, bounds)
    return owned.groupBy(F.col("owner_id").alias("team_id"), week_start("game_date").alias("week_start"),
                         "player_id").agg(points_sum("points").alias("points"))


def team_payroll_history(ledger: DataFrame) -> DataFrame:
    """Running payroll and roster size of each team after each date."""
    daily = (ledger.where(F.col("team_id").isNotNull() & F.col("date").isNotNull())
             .groupBy("team_id", "date").agg(
                 F.sum(F.coalesce("salary_change", F.lit(0))).cast("bigint")
                 .alias("day_salary_change"),
                 F.sum(F.coalesce("transaction_value", F.lit(0))).cast("bigint")
                 .alias("day_value")))
    run = running_totals(daily, ["team_id"], [("date", "asc", "last")],
                         day_bucket("date"),
                         {"payroll": "day_salary_change", "roster_size": "day_value"})
    return run.select("team_id", "date", "day_salary_change", "day_value",
                      F.col("payroll").cast("bigint"), F.col("roster_size").cast("bigint"))


def roster_as_of(roster: DataFrame, at) -> DataFrame:
    """Each team's players and salaries at the moment ``at``. A team with several
    names goes by the last one in alphabetical order."""
    at_col = F.lit(at).cast("timestamp_ntz")
    live = roster.where((F.col("effective_date") <= at_col) & (at_col < F.col("expiration_date"))
                        & (F.col("team_id") != FREE_AGENT_TEAM_ID))
    named = live.groupBy("team_id", "player_id", "name", "salary").agg(F.max("team_name").alias("team_name"))
    return named.select("team_id", "team_name", "player_id", "name", "salary")


def free_agent_points(lines: DataFrame, roster: DataFrame, n: int = 50,
                      bounds=None) -> DataFrame:
    """Top players per season by points scored while a free agent."""
    fa = owned_lines(lines, roster, free_agents=True, bounds=bounds)
    per_line = fa.select("game_pk", "player_id", "season", "points").distinct()
    agg = (per_line.where(F.col("season").isNotNull())
           .groupBy("season", "player_id")
           .agg(points_sum("points").alias("points"), F.count(F.lit(1)).alias("lines")))
    top = _top(agg, ["season"], n,
               [F.col("points").desc(), F.col("player_id").asc_nulls_first()])
    return top.select("season", "rank", "player_id", "points", "lines")


def points_per_salary(lines: DataFrame, roster: DataFrame, bounds=None) -> DataFrame:
    """Points while owned per salary dollar, per team, player and season."""
    owned = owned_lines(lines, roster, bounds=bounds)
    per_line = owned.groupBy("owner_id", "game_pk", "player_id", "season", "points").agg(
        F.max("owner_salary").alias("_sal"))
    agg = per_line.groupBy(F.col("owner_id").alias("team_id"), "player_id", "season").agg(
        points_sum("points").alias("points"), F.max("_sal").cast("bigint").alias("max_salary"))
    ppd = F.when(F.col("max_salary").isNull() | (F.col("max_salary") == 0),
                 F.lit(None).cast("double")).otherwise(
        F.col("points").cast("double") / F.col("max_salary"))
    return agg.withColumn("points_per_dollar", ppd)


def player_rolling_form(lines: DataFrame) -> DataFrame:
    """Points over each line and up to six previous games of the season."""
    w = (Window.partitionBy("player_id", "season")
         .orderBy(F.col("game_date").asc(), F.col("game_pk").asc())
         .rowsBetween(-6, 0))
    dated = lines.where(F.col("game_date").isNotNull())
    return dated.select(
        "game_pk", "player_id", "season", "game_date", "points",
        F.sum("points").over(w).cast(POINTS_TYPE).alias("rolling_points"),
        F.count(F.lit(1)).over(w).cast("int").alias("rolling_games"))


def game_type_summary(schedule: DataFrame, latest: DataFrame, game_types: DataFrame) -> DataFrame:
    """Games and latest lines per game type, with its description."""
    per_game = latest.groupBy("game_pk").agg(F.count(F.lit(1)).alias("_lines"))
    games = schedule.select("game_pk", "game_type").join(per_game, "game_pk", "left")
    agg = games.groupBy("game_type").agg(
        F.count_distinct("game_pk").alias("games"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"))
    desc = game_types.select(F.col("id").alias("_id"), "description")
    return (agg.join(desc, agg["game_type"] == desc["_id"], "left")
            .select("game_type", "description", "games", "lines"))


def player_salary_history(ledger: DataFrame) -> DataFrame:
    """Each player's ownership states in order, with the salary of the
    previous state and the change from it (NULL for the first state)."""
    from dugout.operators.ordered import day_bucket, neighbours
    from dugout.plans.league import JOURNEY_ORDER, ownership_states

    states = ownership_states(ledger)
    linked = neighbours(states, ["fantasy_id"], JOURNEY_ORDER, day_bucket("date"),
                        prev={"previous_salary": "salary"})
    return linked.select(
        "fantasy_id", "player_name", "team_id", "team_name", "salary", "transaction_type",
        "date", "previous_salary",
        (F.col("salary") - F.col("previous_salary")).cast("bigint").alias("salary_change"))


# ---- Equivalent SQL (DuckDB) ------------------------------------------------

def _line_points_sql() -> str:
    from dugout.functions.scalars import SCORING_WEIGHTS

    return " + ".join(
        f"coalesce(CAST(CAST({src} AS DECIMAL(18,3)) * {w} AS DECIMAL(18,4)), 0)"
        for src, w, _ in SCORING_WEIGHTS)


def _latest_sql() -> str:
    from dugout.plans.scoring import rows_desc_sql
    from dugout.schemas import BOX_SCORE_TIE_ORDER

    return f"""
SELECT * FROM daily_box_scores WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_pk, player_id ORDER BY load_time DESC,
  {rows_desc_sql(BOX_SCORE_TIE_ORDER)}) = 1
"""


LATEST_BOX_SCORES_SQL = _latest_sql()

SCORED_LINES_SQL = f"""
SELECT l.game_pk, l.player_id, l.game_date,
  CAST({_line_points_sql()} AS DECIMAL(18,4)) AS points, s.season
FROM latest_box_scores l LEFT JOIN current_schedule s ON s.game_pk = l.game_pk
"""

PLAYER_SEASON_POINTS_SQL = """
SELECT player_id, season, count(DISTINCT game_pk) AS games,
  CAST(coalesce(sum(points), 0) AS DECIMAL(18,4)) AS points,
  CAST(coalesce(sum(points), 0) AS DOUBLE) / count(DISTINCT game_pk) AS points_per_game
FROM scored_lines GROUP BY player_id, season
"""

WEEKLY_TOP_SCORERS_SQL = """
SELECT week_start, CAST(rank AS INTEGER) AS rank, player_id, points FROM (
  SELECT week_start, player_id, points,
    row_number() OVER (PARTITION BY week_start ORDER BY points DESC, player_id ASC) AS rank
  FROM (SELECT CAST(date_trunc('week', game_date) AS DATE) AS week_start, player_id,
          CAST(coalesce(sum(points), 0) AS DECIMAL(18,4)) AS points
        FROM scored_lines WHERE game_date IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

TRADE_SUMMARY_SQL = """
SELECT trade_id, min(date) AS first_date, count(DISTINCT fantasy_id) AS players,
  count(*) AS legs,
  count(DISTINCT CASE WHEN transaction_value = 1 THEN team_id END) AS receiving_teams,
  CAST(sum(CASE WHEN transaction_value = 1 THEN salary_change END) AS BIGINT) AS salary_moved,
  CAST(sum(coalesce(salary_change, 0)) AS BIGINT) AS net_salary_change
FROM transaction_ledger WHERE trade_id IS NOT NULL GROUP BY trade_id
"""

SALARY_INCREASE_BY_SEASON_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS increases,
  CAST(sum(salary_change) AS BIGINT) AS total_change, avg(salary_change) AS avg_change
FROM transaction_ledger WHERE transaction_type = 'increase' AND date IS NOT NULL
GROUP BY ALL
"""

TEAM_TRANSACTION_ACTIVITY_SQL = """
SELECT team_id, CAST(date_trunc('month', date) AS DATE) AS month,
  count(*) FILTER (WHERE transaction_type IN ('add', 'add (C)') AND transaction_value = 1) AS adds,
  count(*) FILTER (WHERE NOT (transaction_type IN ('add', 'add (C)') AND transaction_value = 1)
                   AND transaction_type IN ('cut', 'cut (C)')) AS cuts,
  count(*) FILTER (WHERE transaction_type = 'move' AND transaction_value = 1) AS moves_in,
  count(*) FILTER (WHERE transaction_type = 'move' AND transaction_value = -1) AS moves_out,
  count(*) FILTER (WHERE NOT coalesce(
      (transaction_type IN ('add', 'add (C)') AND transaction_value = 1)
      OR transaction_type IN ('cut', 'cut (C)')
      OR (transaction_type = 'move' AND transaction_value IN (1, -1)), false)) AS other
FROM transaction_ledger WHERE date IS NOT NULL AND team_id IS NOT NULL GROUP BY ALL
"""

PRO_TEAM_STANDINGS_SQL = """
WITH sides AS (
  SELECT teamshometeam_id AS team_id, season, game_type, teamshomescore AS rf,
    teamsawayscore AS ra FROM current_schedule
  WHERE statuscoded_game_state = 'F' AND teamshomescore IS NOT NULL AND teamsawayscore IS NOT NULL
  UNION ALL
  SELECT teamsawayteam_id, season, game_type, teamsawayscore, teamshomescore FROM current_schedule
  WHERE statuscoded_game_state = 'F' AND teamshomescore IS NOT NULL AND teamsawayscore IS NOT NULL)
SELECT team_id, season, game_type, count(*) AS games, count(*) FILTER (WHERE rf > ra) AS wins,
  count(*) FILTER (WHERE rf < ra) AS losses, count(*) FILTER (WHERE rf = ra) AS ties,
  CAST(sum(rf) AS BIGINT) AS runs_for, CAST(sum(ra) AS BIGINT) AS runs_against
FROM sides GROUP BY ALL
"""

TEAM_PAYROLL_HISTORY_SQL = """
SELECT team_id, date, day_salary_change, day_value,
  CAST(sum(day_salary_change) OVER w AS BIGINT) AS payroll,
  CAST(sum(day_value) OVER w AS BIGINT) AS roster_size
FROM (SELECT team_id, date, CAST(sum(coalesce(salary_change, 0)) AS BIGINT) AS day_salary_change,
        CAST(sum(coalesce(transaction_value, 0)) AS BIGINT) AS day_value
      FROM transaction_ledger WHERE team_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY team_id ORDER BY date)
"""

PLAYER_ROLLING_FORM_SQL = """
SELECT game_pk, player_id, season, game_date, points,
  CAST(sum(points) OVER w AS DECIMAL(18,4)) AS rolling_points,
  CAST(count(*) OVER w AS INTEGER) AS rolling_games
FROM scored_lines WHERE game_date IS NOT NULL
WINDOW w AS (PARTITION BY player_id, season ORDER BY game_date, game_pk
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

GAME_TYPE_SUMMARY_SQL = """
SELECT s.game_type, t.description, count(DISTINCT s.game_pk) AS games,
  CAST(coalesce(sum(n.lines), 0) AS BIGINT) AS lines
FROM current_schedule s
LEFT JOIN (SELECT game_pk, count(*) AS lines FROM latest_box_scores GROUP BY game_pk) n
  ON n.game_pk = s.game_pk
LEFT JOIN game_types t ON t.id = s.game_type
GROUP BY s.game_type, t.description
"""

PLAYER_SALARY_HISTORY_SQL = """
WITH states AS (
  SELECT DISTINCT fantasy_id, player_name,
    CASE WHEN transaction_type IN ('cut', 'cut (C)') THEN NULL ELSE team_id END AS team_id,
    CASE WHEN transaction_type IN ('cut', 'cut (C)') THEN NULL ELSE team_name END AS team_name,
    CASE WHEN transaction_type IN ('cut', 'cut (C)') THEN 0 ELSE salary END AS salary,
    transaction_type, date
  FROM transaction_ledger
  WHERE transaction_type NOT IN ('cut', 'cut (C)', 'move')
     OR transaction_type IN ('cut', 'cut (C)')
     OR (transaction_type = 'move' AND transaction_value = 1))
SELECT *, salary - previous_salary AS salary_change FROM (
  SELECT *, lag(salary) OVER (PARTITION BY fantasy_id ORDER BY date ASC NULLS LAST,
    transaction_type ASC NULLS FIRST, team_id ASC NULLS FIRST, salary ASC NULLS FIRST,
    player_name ASC NULLS FIRST, team_name ASC NULLS FIRST) AS previous_salary
  FROM states)
"""

POSITION_LEADERBOARD_SQL = """
WITH sp AS (SELECT player_id, season, CAST(coalesce(sum(points), 0) AS DECIMAL(18,4)) AS points
            FROM scored_lines WHERE season IS NOT NULL GROUP BY ALL),
pos AS (SELECT DISTINCT pro_id AS player_id, unnest(positions) AS position
        FROM player_list WHERE pro_id IS NOT NULL AND positions IS NOT NULL)
SELECT season, position, CAST(rank AS INTEGER) AS rank, player_id, points FROM (
  SELECT sp.season, pos.position, sp.player_id, sp.points,
    row_number() OVER (PARTITION BY sp.season, pos.position
                       ORDER BY sp.points DESC, sp.player_id ASC) AS rank
  FROM sp JOIN pos ON pos.player_id = sp.player_id)
WHERE rank <= 10
"""
