"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the landed tables as ``<name>.parquet``: the schedule
and box-score feeds, the league's transaction extract, the player registry,
the player search extract and the game-type lookup. Jobs that store tables
write them into ``out_dir`` where they take one, else into a fresh folder
below the shared directory named by ``spark.checkpoint.dir``, and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.names import leaf_paths, sanitize, snake_case
from dugout.operators import profile
from dugout.operators.relational import sample_head
from dugout.operators.temporal import month_range
from dugout.pipeline import League
from dugout.plans import checks, ingest, league, odds, reconcile, reports, scoring, seasons, staging, strength
from dugout.schemas import BOX_SCORE_SCHEMA, GAME_TYPES_SCHEMA, PLAYER_INFO_SCHEMA, SCHEDULE_SCHEMA
from dugout.sources import tables, transfer

log = logging.getLogger(__name__)


def _league(spark: SparkSession, source_dir: str, name: str, **kw) -> League:
    return League(spark, source_dir, name=name, **kw)


# ---- ingest -----------------------------------------------------------------

#: The day that a row of each feed belongs to.
FEED_DAYS = {"schedule_feed": "fetch_day", "box_score_feed": "fetched_at"}


def run_days(lg: League, first_day: str | None = None, last_day: str | None = None,
             feeds: tuple[str, ...] = tuple(FEED_DAYS)) -> tuple[str, str]:
    """The first and the last day to run for: the given ones, else those that
    any of ``feeds`` holds."""
    if first_day is None or last_day is None:
        ends = [lg.feed(feed).selectExpr(f"{FEED_DAYS[feed]} AS day").agg(F.min("day"), F.max("day")).first()
                for feed in feeds]
        first_day = first_day or min(str(first)[:10] for first, _ in ends if first)
        last_day = last_day or max(str(last)[:10] for _, last in ends if last)
    return first_day, last_day


def daily_schedule(spark: SparkSession, source_dir: str, first_day: str | None = None,
                   last_day: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Normalise the schedule feed's fetch days ``first_day..last_day``
    (default: all), stored by day. In a fixed ``out_dir`` only those days are
    replaced."""
    lg = _league(spark, source_dir, "daily_schedule", out_dir=out_dir)
    return staging.ingest_schedule_days(spark, lg, *run_days(lg, first_day, last_day, ("schedule_feed",)))


def daily_box_scores(spark: SparkSession, source_dir: str, first_day: str | None = None,
                     last_day: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Normalise the box-score payloads that landed on ``first_day..last_day``
    (default: all) with each game's scheduled date, stored by the day they
    landed. In a fixed ``out_dir`` only those days are replaced."""
    lg = _league(spark, source_dir, "daily_box_scores", out_dir=out_dir)
    days = run_days(lg, first_day, last_day, ("box_score_feed",))
    return staging.ingest_box_score_days(spark, lg, lg.daily_schedule, *days)


def daily_ingest_run(spark: SparkSession, source_dir: str,
                     first_day: str | None = None, last_day: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Schedule then box scores for the run days ``first_day..last_day``
    (default: from the first to the last day either feed holds), written by
    day; see ``staging.ingest_days``."""
    lg = _league(spark, source_dir, "daily_ingest_run", out_dir=out_dir)
    return staging.ingest_days(spark, lg, *run_days(lg, first_day, last_day))


def import_day_files(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move an older store, one loosely typed file per day in ``store_dir``'s folders
    ``schedule`` and ``box_scores``, into typed tables by day, so that its history needn't be
    fetched again. Files that can't be read are logged and left out. Returns the
    imported box scores."""
    lg = _league(spark, store_dir, "import_day_files", out_dir=out_dir)
    for name, schema in (("schedule", SCHEDULE_SCHEMA), ("box_scores", BOX_SCORE_SCHEMA)):
        transfer.import_day_files(spark, f"{lg.source_dir}/{name}", schema, lg.path(f"daily_{name}"))
    return tables.read_table(spark, lg.path("daily_box_scores"), BOX_SCORE_SCHEMA)


def staged_schedule(spark: SparkSession, source_dir: str, months: list[str] | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Daily schedule compacted by month, then whole, ordered by load time.
    In a fixed ``out_dir`` only the listed ``months`` (``yyyy-MM-01``, default:
    all) are replaced."""
    return staging.stage_schedule(spark, _league(spark, source_dir, "staged_schedule", out_dir=out_dir), months)


def staged_box_scores(spark: SparkSession, source_dir: str, months: list[str] | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Daily box scores compacted by month, then whole; reruns as for
    ``staged_schedule``."""
    return staging.stage_box_scores(spark, _league(spark, source_dir, "staged_box_scores", out_dir=out_dir), months)


def player_universe_load(spark: SparkSession, source_dir: str,
                         load_time: dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """The registry as text with clean names and a load time; replaces the
    table stored in ``out_dir``."""
    lg = _league(spark, source_dir, "player_universe_load", load_time=load_time, out_dir=out_dir)
    return lg.materialize(lg.player_universe, "player_universe")


def raw_transactions_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The league's whole transaction log with ``date`` renamed; replaces the
    table stored in ``out_dir``."""
    lg = _league(spark, source_dir, "raw_transactions_load", out_dir=out_dir)
    return lg.materialize(lg.raw_transactions, "raw_transactions")


def player_information(spark: SparkSession, source_dir: str) -> DataFrame:
    """The player search extract joined to the registry for cross-site ids."""
    lg = _league(spark, source_dir, "player_information")
    info = tables.conform(lg.feed("player_info"), PLAYER_INFO_SCHEMA)
    return lg.materialize(league.player_information(info, lg.player_universe),
                   "player_information")


# ---- models -----------------------------------------------------------------

def current_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest schedule row of each game, stored as catalog table
    ``current_schedule``."""
    lg = _league(spark, source_dir, "current_schedule")
    return lg.store_table(lg.current_schedule, "current_schedule")


def typed_box_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged box scores for modelling: every row, less the load time."""
    return _league(spark, source_dir, "typed_box_scores").typed_box_scores


def typed_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transaction log with its date text parsed to a UTC timestamp."""
    return _league(spark, source_dir, "typed_transactions").typed_transactions


def player_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry identity columns with numeric ids and a positions array."""
    return _league(spark, source_dir, "player_list").player_list


def team_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct fantasy team ids and names seen in the transaction log."""
    return _league(spark, source_dir, "team_map").team_map


def transaction_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed roster and salary changes per transaction, written as a table."""
    lg = _league(spark, source_dir, "transaction_ledger")
    return lg.materialize(lg.transaction_ledger, "transaction_ledger")


def roster_journey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ownership states with forward and backward intervals, written as a table."""
    lg = _league(spark, source_dir, "roster_journey")
    return lg.materialize(lg.roster_journey, "roster_journey")


def scored_box_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box scores with game attributes, labels, recency numbers and points."""
    lg = _league(spark, source_dir, "scored_box_scores")
    return lg.materialize(lg.scored_box_scores, "scored_box_scores")


def roster_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free type-2 ownership history per pro player id, written once."""
    lg = _league(spark, source_dir, "roster_over_time")
    return lg.stored_roster


def roster_over_time_with_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ownership history with every journey copy kept, closed intervals
    twice; its distinct rows are ``roster_over_time``."""
    lg = _league(spark, source_dir, "roster_over_time_with_copies")
    return league.roster_rows(lg.player_list, lg.roster_journey)


def fantasy_box_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: scored box scores with owner, salary and total points."""
    lg = _league(spark, source_dir, "fantasy_box_scores")
    return lg.materialize(lg.fantasy_box_scores, "fantasy_box_scores")


MODEL_ORDER = ("current_schedule", "typed_box_scores", "typed_transactions",
               "player_list", "team_map", "transaction_ledger", "roster_journey",
               "scored_box_scores", "roster_over_time", "fantasy_box_scores")


def build_models(lg: League, store: Callable[[DataFrame, str], DataFrame]) -> dict[str, DataFrame]:
    """Build every model in dependency order, each written by ``store``.
    Downstream models read the written upstream tables."""
    sched = store(lg.current_schedule, "current_schedule")
    typed_box = store(lg.typed_box_scores, "typed_box_scores")
    typed_tx = store(lg.typed_transactions, "typed_transactions")
    players = store(lg.player_list, "player_list")
    teams = store(league.team_map(typed_tx), "team_map")
    ledger = store(league.transaction_ledger(typed_tx, teams), "transaction_ledger")
    journey = store(league.roster_journey(ledger), "roster_journey")
    scored = store(scoring.scored_box_scores(typed_box, sched), "scored_box_scores")
    roster = store(league.roster_over_time(players, journey), "roster_over_time")
    fantasy = store(scoring.fantasy_from_stored(scored, typed_box.columns, roster, month_range(scored, "game_date")),
                    "fantasy_box_scores")
    return dict(zip(MODEL_ORDER, (sched, typed_box, typed_tx, players, teams, ledger, journey, scored, roster,
                                  fantasy)))


def league_model_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every model in dependency order, each written as a table, and
    report row counts."""
    lg = _league(spark, source_dir, "league_model_build")
    counts = [(name, table.count()) for name, table in build_models(lg, lg.store_table).items()]
    return spark.createDataFrame(counts, "model string, row_count bigint")


def tested_model_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every model, then run the data-quality tests on the written
    tables: one row per test."""
    lg = _league(spark, source_dir, "tested_model_build")
    return checks.model_tests(build_models(lg, lg.materialize))


STAGED = {"staged_schedule": SCHEDULE_SCHEMA, "staged_box_scores": BOX_SCORE_SCHEMA}
BACKFILLED = ("daily_schedule", "daily_box_scores", "staged_schedule", "staged_box_scores",
              "player_universe_load", "raw_transactions_load")


def backfill(spark: SparkSession, source_dir: str, first_day: str, last_day: str, out_dir: str,
             load_time: dt.datetime | None = None) -> None:
    """Run everything for the days ``first_day..last_day``, from the feeds to
    the flagship table, into fixed tables below ``out_dir``. Only those days
    and their months are replaced; other tables are replaced whole. A stopped
    run can be repeated."""
    lg = _league(spark, source_dir, "backfill", load_time=load_time, out_dir=out_dir)
    staging.backfill(spark, lg, first_day, last_day)
    lg.daily_schedule, lg.daily_box_scores = _stored(lg, "staged_schedule"), _stored(lg, "staged_box_scores")
    lg.player_universe, lg.raw_transactions = _stored(lg, "player_universe_load"), _stored(lg, "raw_transactions_load")
    build_models(lg, lg.materialize)


def _stored(lg: League, name: str) -> DataFrame:
    """A table of ``lg`` read back; a staged one is made of its months."""
    if name in STAGED:
        return staging.consolidate(lg.spark, lg.path(name), STAGED[name])
    return lg.spark.read.parquet(lg.path(name))


def backfill_run(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill every day of both feeds, then the last month again, as is done
    for payloads that land late. Returns the rows of each stored table."""
    lg = _league(spark, source_dir, "backfill_run", out_dir=out_dir)
    first_day, last_day = run_days(lg)
    for start in (first_day, max(first_day, last_day[:7] + "-01")):
        backfill(spark, source_dir, start, last_day, lg.out_dir, lg.load_time)
    counts = [(name, _stored(lg, name).count()) for name in BACKFILLED + MODEL_ORDER]
    return spark.createDataFrame(counts, "table string, row_count bigint")


# ---- names ------------------------------------------------------------------

def column_name_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snake-case names of the feeds' columns, struct fields as dotted paths,
    and whether two source names of a table collide."""
    rows = []
    for table in ("schedule_feed", "box_score_feed"):
        schema = spark.read.parquet(f"{source_dir}/{table}.parquet").schema
        paths = leaf_paths(schema)
        names = [snake_case(p) for p in paths]
        for p, n in zip(paths, names):
            rows.append((table, p, n, names.count(n) > 1))
    return spark.createDataFrame(
        rows, "table string, source_name string, column_name string, collides boolean")


def sanitized_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry-rule names of the registry's and transaction extract's headers."""
    rows = []
    for table in ("player_universe", "league_transactions"):
        for c in spark.read.parquet(f"{source_dir}/{table}.parquet").columns:
            rows.append((table, c, sanitize(c)))
    return spark.createDataFrame(rows, "table string, source_name string, column_name string")


# ---- stored tables ----------------------------------------------------------

def read_table_or_empty(spark: SparkSession, source_dir: str,
                        path: str | None = None) -> DataFrame:
    """The game-type lookup by path, or an empty table of its schema when
    nothing is stored there (reported in the log)."""
    df, found = tables.table_or_empty(spark, path or f"{source_dir}/game_types.parquet",
                                      GAME_TYPES_SCHEMA)
    if not found:
        log.warning("game types missing at %s", path)
    return df


def read_daily_partitions(spark: SparkSession, source_dir: str, keys: list[str] | None = None,
                          skip_corrupt: bool = False, stored_at: str | None = None) -> DataFrame:
    """Read a listed set of days of the daily box scores stored at ``stored_at``,
    or stored anew without it. By default the list is every stored day plus every day of the
    league calendar. Absent days are reported in the log; an unreadable file fails the read or, with
    ``skip_corrupt``, is left out and reported too."""
    path = stored_at
    if path is None:
        lg = _league(spark, source_dir, "read_daily_partitions")
        path = lg.path("daily_box_scores")
        tables.write_partitions(lg.daily_box_scores, path)
    if keys is None:
        from dugout.plans.staging import calendar_days

        keys = tables.stored_partitions(spark, path) + calendar_days("2021-01-01", "2024-12-31")
    df, absent = tables.read_partitions(spark, path, keys, BOX_SCORE_SCHEMA, skip_corrupt)
    log.info("%d listed days absent", len(absent))
    if skip_corrupt:
        for file in tables.unreadable_files(spark, path, keys, BOX_SCORE_SCHEMA):
            log.warning("left out unreadable file %s", file)
    return df


# ---- reports ----------------------------------------------------------------

def latest_box_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest payload of every (game, player) line."""
    return _league(spark, source_dir, "latest_box_scores").latest_box_scores


def orphan_box_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest lines of unscheduled games, written apart from the clean lines."""
    lg = _league(spark, source_dir, "orphan_box_scores")
    latest = lg.materialize(lg.latest_box_scores, "latest_box_scores")
    sched = lg.materialize(lg.current_schedule, "current_schedule")
    lg.materialize(checks.clean_box_scores(latest, sched), "clean_box_scores")
    return lg.materialize(checks.orphan_box_scores(latest, sched), "orphan_box_scores")


def transaction_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions failing a check, with the first reason; valid rows are
    written to their own table."""
    lg = _league(spark, source_dir, "transaction_quarantine")
    valid, bad = checks.transaction_quarantine(lg.typed_transactions, lg.player_list,
                                               lg.team_map)
    lg.materialize(valid, "valid_transactions")
    return lg.materialize(bad, "quarantined_transactions")


def unmapped_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry rows without a pro id, and pro ids claimed by several rows."""
    return checks.unmapped_players(_league(spark, source_dir, "unmapped_players").player_list)


def payload_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose later payloads changed their statistics."""
    return checks.payload_corrections(
        _league(spark, source_dir, "payload_corrections").daily_box_scores)


def schedule_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games whose scheduled start changed between loads."""
    return checks.schedule_changes(
        _league(spark, source_dir, "schedule_changes").staged_schedule)


def roster_interval_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps, overlaps and empty intervals in each player's history."""
    return checks.roster_interval_check(
        _league(spark, source_dir, "roster_interval_check").stored_roster)


def hot_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Game and player keys holding at least 1% of the box-score rows."""
    feed = spark.read.parquet(f"{source_dir}/box_score_feed.parquet")
    return checks.hot_keys(feed, {"game_pk": "game_pk", "playerId": "playerId"})


def identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry rows grouped into people through shared pro or site ids."""
    lg = _league(spark, source_dir, "identity_clusters")
    return checks.identity_clusters(lg.player_list, lg.path("identity_clusters"))


def missing_schedule_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days from 2021-01-01 to 2024-12-31 with no schedule rows."""
    from dugout.plans.staging import missing_days

    lg = _league(spark, source_dir, "missing_schedule_days")
    return missing_days(spark, lg.daily_schedule, "2021-01-01", "2025-01-01")


def approx_distinct_players_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct players per landed day (HyperLogLog++, 1% rsd)."""
    lg = _league(spark, source_dir, "approx_distinct_players_per_day")
    return lg.daily_box_scores.groupBy("partition_key").agg(
        F.approx_count_distinct("player_id", rsd=0.01).cast("bigint").alias("players"))


def approx_points_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of line points per season."""
    lg = _league(spark, source_dir, "approx_points_percentiles")
    lines = lg.lines.where(F.col("season").isNotNull())
    q = F.percentile_approx(F.col("points").cast("double"), [0.5, 0.9, 0.99], 10000)
    return lines.groupBy("season").agg(q.alias("_q")).select(
        "season", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def weekly_top_scorers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best players by points in each week."""
    return reports.weekly_top_scorers(_league(spark, source_dir, "weekly_top_scorers").lines)


def position_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best players per season and listed position."""
    lg = _league(spark, source_dir, "position_leaderboard")
    return reports.position_leaderboard(lg.lines, lg.player_list)


def trade_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per trade: players, legs, receiving teams, salary balance."""
    return reports.trade_summary(_league(spark, source_dir, "trade_summary").transaction_ledger)


def ownership_stints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team interval with its length and the player's games and points."""
    lg = _league(spark, source_dir, "ownership_stints")
    return reports.ownership_stints(lg.stored_lines, lg.stored_roster, lg.roster_bounds)


def salary_increase_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, total and average of salary increases per year."""
    return reports.salary_increase_by_season(
        _league(spark, source_dir, "salary_increase_by_season").transaction_ledger)


def team_transaction_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly adds, cuts, moves in and out per fantasy team."""
    return reports.team_transaction_activity(
        _league(spark, source_dir, "team_transaction_activity").transaction_ledger)


def pro_team_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wins, losses, ties and runs per pro team, season and game type."""
    return reports.pro_team_standings(
        _league(spark, source_dir, "pro_team_standings").current_schedule)


def player_season_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points, games and points per game per player and season."""
    return reports.player_season_points(_league(spark, source_dir, "player_season_points").lines)


def team_season_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points credited to each fantasy team per season from owned lines."""
    lg = _league(spark, source_dir, "team_season_points")
    return reports.team_season_points(lg.stored_lines, lg.stored_roster, lg.roster_bounds)


def team_weekly_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points and lines per fantasy team and week."""
    lg = _league(spark, source_dir, "team_weekly_points")
    return reports.team_weekly_points(lg.stored_lines, lg.stored_roster, lg.roster_bounds)


def team_payroll_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running payroll and roster size of each team after each date."""
    return reports.team_payroll_history(
        _league(spark, source_dir, "team_payroll_history").transaction_ledger)


def roster_as_of(spark: SparkSession, source_dir: str, at=None) -> DataFrame:
    """Rosters at ``at``; by default at the league's last transaction."""
    lg = _league(spark, source_dir, "roster_as_of")
    if at is None:
        at = lg.typed_transactions.agg(F.max("date")).first()[0]
    return reports.roster_as_of(lg.stored_roster, at)


def free_agent_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty best players per season by points scored while unowned."""
    lg = _league(spark, source_dir, "free_agent_points")
    return reports.free_agent_points(lg.stored_lines, lg.stored_roster, bounds=lg.roster_bounds)


def points_per_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points while owned per salary dollar, per team, player and season."""
    lg = _league(spark, source_dir, "points_per_salary")
    return reports.points_per_salary(lg.stored_lines, lg.stored_roster, lg.roster_bounds)


def player_rolling_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's points over it and up to six earlier games of the season."""
    return reports.player_rolling_form(_league(spark, source_dir, "player_rolling_form").lines)


def game_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games and latest lines per game type, with its description."""
    lg = _league(spark, source_dir, "game_type_summary")
    types = tables.conform(lg.feed("game_types"), GAME_TYPES_SCHEMA)
    return reports.game_type_summary(lg.current_schedule, lg.latest_box_scores, types)


def player_salary_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every player's ownership states with the salary change from the last."""
    return reports.player_salary_history(
        _league(spark, source_dir, "player_salary_history").transaction_ledger)


def daily_ingest_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed day of box scores: rows, games, players, exact repeats and
    rows of unscheduled games."""
    return checks.daily_ingest_audit(
        _league(spark, source_dir, "daily_ingest_audit").daily_box_scores)


def box_score_fetch_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """The games whose box scores each run day has to fetch."""
    lg = _league(spark, source_dir, "box_score_fetch_list")
    return ingest.box_score_fetch_list(lg.daily_schedule, lg.feed("box_score_feed"))


def player_link_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry rows suggested for pro players whom the registry does not map."""
    lg = _league(spark, source_dir, "player_link_suggestions")
    return checks.player_link_suggestions(lg.feed("box_score_feed"), lg.player_list)


# ---- seasons ----------------------------------------------------------------

def team_head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of the fantasy league's weekly matchups."""
    lg = _league(spark, source_dir, "team_head_to_head")
    weekly = reports.team_weekly_points(lg.stored_lines, lg.stored_roster, lg.roster_bounds)
    return seasons.team_head_to_head(lg.feed("league_matchups"), lg.materialize(weekly, "team_weekly_points"))


def league_season_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season standings from the weekly matchups, written as a table."""
    lg = _league(spark, source_dir, "league_season_standings")
    return lg.materialize(seasons.league_season_standings(team_head_to_head(spark, source_dir)),
                          "league_season_standings")


def positional_scarcity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's points above the replacement level of their positions."""
    lg = _league(spark, source_dir, "positional_scarcity")
    teams = lg.typed_transactions.agg(F.count_distinct("team_id")).first()[0]
    return seasons.positional_scarcity(lg.lines, lg.player_list, teams)


def trade_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points of the players each side of a trade got, before and after it."""
    lg = _league(spark, source_dir, "trade_outcomes")
    ledger = lg.materialize(lg.transaction_ledger, "transaction_ledger")
    return seasons.trade_outcomes(ledger, lg.player_list, lg.stored_lines)


def player_season_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batting and pitching statistics per player, season and game type."""
    lg = _league(spark, source_dir, "player_season_statistics")
    return seasons.player_season_statistics(reports.latest_statistics(lg.daily_box_scores),
                                            seasons.game_attributes(lg.staged_schedule))


def next_season_projection(spark: SparkSession, source_dir: str, season: int | None = None) -> DataFrame:
    """Points per game expected of each player in ``season`` (default: the
    last), learned from the seasons before."""
    lg = _league(spark, source_dir, "next_season_projection")
    points = lg.materialize(reports.player_season_points(lg.lines), "player_season_points")
    return seasons.next_season_projection(points, season)


def pro_team_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pro teams per season rated by run margin and the strength of their opponents."""
    return strength.pro_team_ratings(_league(spark, source_dir, "pro_team_ratings").staged_schedule)


def best_weekly_lineups(spark: SparkSession, source_dir: str, slots: dict[str, int] | None = None) -> DataFrame:
    """What each fantasy team could have scored in each week with its best lineup. The
    lineups are stored as a table. ``slots`` gives the number of slots per position
    (default: one for each position that the registry names)."""
    lg = _league(spark, source_dir, "best_weekly_lineups")
    if slots is None:
        named = lg.player_list.select(F.explode("positions").alias("position")).where("position IS NOT NULL").distinct()
        slots = {r.position: 1 for r in named.collect()}
    weeks = lg.materialize(reports.team_player_weeks(lg.stored_lines, lg.stored_roster, lg.roster_bounds), "player_weeks")
    lineups = lg.materialize(strength.best_lineups(weeks, lg.player_list, slots), "best_lineups")
    return strength.best_weekly_lineups(weeks, lineups)


def season_title_odds(spark: SparkSession, source_dir: str, season: int | None = None,
                      cutoff: dt.date | None = None) -> DataFrame:
    """Each fantasy team's chance of finishing ``season`` (default: the latest) first, as
    seen on the day ``cutoff`` (default: its 1 August)."""
    lg = _league(spark, source_dir, "season_title_odds")
    results = lg.materialize(team_head_to_head(spark, source_dir), "team_head_to_head")
    season = season or results.agg(F.max(F.year("week_start"))).first()[0] or lg.load_time.year
    return odds.season_title_odds(results, season, cutoff or dt.date(season, 8, 1))


def season_exports(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flagship table as CSV files by season for spreadsheets, and a manifest of
    what the files hold. In a fixed ``out_dir`` a rerun replaces both."""
    lg = _league(spark, source_dir, "season_exports", out_dir=out_dir)
    files = transfer.export_seasons(lg.fantasy_box_scores, lg.path("season_csv"))
    return lg.materialize(transfer.season_manifest(files), "season_manifest")


# ---- reconciliation ---------------------------------------------------------

def score_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each final game's score in the schedule against the runs of its box score."""
    lg = _league(spark, source_dir, "score_reconciliation")
    return reconcile.score_reconciliation(lg.current_schedule, lg.latest_box_scores)


def owner_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's owner and salary from the transaction log against the league's
    player extract."""
    lg = _league(spark, source_dir, "owner_reconciliation")
    return reconcile.owner_reconciliation(lg.transaction_ledger, tables.conform(lg.feed("player_info"), PLAYER_INFO_SCHEMA))


def matchup_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly matchups as they stood when the week closed and as they stand now."""
    lg = _league(spark, source_dir, "matchup_corrections")
    in_time = reports.latest_statistics(reconcile.landed_in_time(lg.daily_box_scores))
    lines = {"closed": lg.materialize(reports.scored_lines(in_time, lg.current_schedule), "closed_lines"),
             "final": lg.stored_lines}
    closed, final = (lg.materialize(reports.team_weekly_points(rows, lg.stored_roster, lg.roster_bounds), f"{name}_points")
                     for name, rows in lines.items())
    return reconcile.matchup_corrections(lg.feed("league_matchups"), closed, final)


# ---- profiles ---------------------------------------------------------------

def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of every integer column of the staged box scores."""
    return profile.describe_numeric(
        _league(spark, source_dir, "describe_numeric").staged_box_scores)


def describe_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of every timestamp column of the staged schedule and
    box scores."""
    lg = _league(spark, source_dir, "describe_timestamps")
    parts = [profile.describe_timestamps(getattr(lg, table)).select(F.lit(table).alias("table"), "*") for table in STAGED]
    return parts[0].unionByName(parts[1])


def distinct_ids_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact numbers of distinct players and games per month of landed box scores, and
    of all months together (month NULL), from bitmaps stored per day."""
    lg = _league(spark, source_dir, "distinct_ids_by_month")
    found = []
    for column in ("player_id", "game_pk"):
        daily = lg.materialize(profile.id_bitmaps(lg.staged_box_scores, column, ["partition_key"]), f"ids_by_day/{column}")
        monthly = daily.withColumn("month", F.substring("partition_key", 1, 7))
        everything = profile.count_ids(daily, []).select(F.lit(None).cast("string").alias("month"), "ids")
        found.append(profile.count_ids(monthly, ["month"]).unionByName(everything).select("month", F.col("ids").alias(column)))
    players, games = found
    return players.join(games.withColumnRenamed("month", "_month"), F.col("month").eqNullSafe(F.col("_month")), "full").select(
        F.coalesce("month", "_month").alias("month"), F.coalesce("player_id", F.lit(0)).alias("players"),
        F.coalesce("game_pk", F.lit(0)).alias("games"))


def describe_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, distinct, top value and its frequency of each text column of
    the staged schedule."""
    return profile.describe_text(_league(spark, source_dir, "describe_text").staged_schedule)


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run profile of the staged box scores, stored beside the table with
    its numeric and text summaries and a five-row preview."""
    lg = _league(spark, source_dir, "table_profile")
    staged = lg.materialize(lg.staged_box_scores, "staged_box_scores")
    shape = profile.table_shape(staged, {"player_count": "player_id", "game_count": "game_pk"})
    lg.materialize(profile.describe_numeric(staged), "staged_box_scores_profile/numeric")
    lg.materialize(profile.describe_text(staged), "staged_box_scores_profile/text")
    lg.materialize(sample_head(staged, [F.col("load_time").asc_nulls_last(),
                                        F.col("game_pk"), F.col("player_id")]),
                   "staged_box_scores_profile/preview")
    return lg.materialize(shape, "staged_box_scores_profile/shape")


def split_player_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the player search extract into its six tables, store each, and
    return them together tagged by table name."""
    from dugout.sources.extracts import split_player_tables as split

    lg = _league(spark, source_dir, "split_player_tables")
    info = tables.conform(lg.feed("player_info"), PLAYER_INFO_SCHEMA)
    parts = split(info)
    out = None
    for name, df in parts.items():
        stored = lg.materialize(df, f"player_tables/{name}")
        tagged = stored.select(F.lit(name).alias("table_name"), "*")
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


# ---- incremental ------------------------------------------------------------

def merge_current_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the daily schedule by day, then upsert its days in order into a
    table keyed by game."""
    from dugout.streaming.streams import merge_schedule_days

    lg = _league(spark, source_dir, "merge_current_schedule")
    path = lg.path("daily_schedule")
    tables.write_partitions(lg.daily_schedule, path)
    return merge_schedule_days(spark, path, lg.out_dir)


def store_fantasy_by_day(lg: League, path: str) -> None:
    """Write the flagship table partitioned by landing day."""
    (lg.fantasy_box_scores.hint("rebalance", "partition_key").write.mode("overwrite")
     .partitionBy("partition_key").parquet(path))
