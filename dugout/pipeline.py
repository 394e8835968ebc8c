"""One run of the model chain over a folder of landed tables.

``League`` reads the raw feeds from ``source_dir`` (``<name>.parquet``) and
builds each model lazily, once, as a DataFrame plan. Tables with more than
one consumer, or that a later step must measure, are written to the run's
folder under the shared directory and read back, which also cuts the
lineage so a lost executor recomputes from the written table.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dugout.plans import ingest, league, scoring
from dugout.session import apply_session_settings, run_dir
from dugout.operators.temporal import month_range


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


class League:
    """Lazily built models of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, name: str = "league",
                 load_time: dt.datetime | None = None, out_dir: str | None = None):
        apply_session_settings(spark)
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.load_time = load_time or utc_now()
        self.out_dir = out_dir or run_dir(spark, name)

    # ---- storage -------------------------------------------------------
    def feed(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.source_dir}/{name}.parquet")

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def store_table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` into this run's folder and register it as catalog
        table ``name``, replacing a table of that name."""
        from dugout.sources.tables import materialize

        return materialize(df, name, self.path(name))

    # ---- schedule and box scores ----------------------------------------
    @cached_property
    def daily_schedule(self) -> DataFrame:
        return ingest.daily_schedule(self.feed("schedule_feed"))

    @cached_property
    def daily_box_scores(self) -> DataFrame:
        return ingest.daily_box_scores(self.feed("box_score_feed"), self.daily_schedule)

    @property
    def staged_schedule(self) -> DataFrame:
        return self.daily_schedule

    @property
    def staged_box_scores(self) -> DataFrame:
        return self.daily_box_scores

    @cached_property
    def current_schedule(self) -> DataFrame:
        return scoring.current_schedule(self.staged_schedule)

    @cached_property
    def typed_box_scores(self) -> DataFrame:
        return scoring.typed_box_scores(self.staged_box_scores)

    @cached_property
    def scored_box_scores(self) -> DataFrame:
        return scoring.scored_box_scores(self.typed_box_scores, self.current_schedule)

    # ---- league --------------------------------------------------------
    @cached_property
    def raw_transactions(self) -> DataFrame:
        return league.raw_transactions(self.feed("league_transactions"))

    @cached_property
    def typed_transactions(self) -> DataFrame:
        return league.typed_transactions(self.raw_transactions)

    @cached_property
    def team_map(self) -> DataFrame:
        return league.team_map(self.typed_transactions)

    @cached_property
    def transaction_ledger(self) -> DataFrame:
        return league.transaction_ledger(self.typed_transactions, self.team_map)

    @cached_property
    def roster_journey(self) -> DataFrame:
        return league.roster_journey(self.transaction_ledger)

    @cached_property
    def player_universe(self) -> DataFrame:
        return league.player_universe_load(self.feed("player_universe"), self.load_time)

    @cached_property
    def player_list(self) -> DataFrame:
        return league.player_list(self.player_universe)

    @cached_property
    def roster_over_time(self) -> DataFrame:
        return league.roster_over_time(self.player_list, self.roster_journey)

    @cached_property
    def stored_roster(self) -> DataFrame:
        """The ownership history written once: it is measured for the join's
        bins and then joined, so it is not recomputed."""
        return self.materialize(self.roster_over_time, "roster_over_time")

    @cached_property
    def fantasy_box_scores(self) -> DataFrame:
        return scoring.fantasy_from_typed(self.typed_box_scores, self.current_schedule, self.stored_roster,
                                          self.roster_bounds)

    @cached_property
    def roster_bounds(self) -> tuple[int, int]:
        """The months of all scheduled games, into which ownership is binned."""
        return month_range(self.daily_schedule, "game_date")

    # ---- lines: the latest payload per (game, player), scored ------------
    # Lines are chosen before their games get a date. A game that is fetched again and again
    # holds many rows, which a join on the game would bring into one task; of its lines few are left.
    @cached_property
    def landed_box_scores(self) -> DataFrame:
        return ingest.landed_box_scores(self.feed("box_score_feed"))

    @cached_property
    def latest_box_scores(self) -> DataFrame:
        from dugout.plans import reports

        return ingest.with_game_dates(reports.latest_box_scores(self.landed_box_scores),
                                      ingest.schedule_dates(self.daily_schedule))

    @cached_property
    def lines(self) -> DataFrame:
        from dugout.plans import reports

        scored = reports.scored_lines(reports.latest_statistics(self.landed_box_scores), self.current_schedule)
        return ingest.with_game_dates(scored, ingest.schedule_dates(self.daily_schedule))

    @cached_property
    def stored_lines(self) -> DataFrame:
        """Scored lines written once, for reports that join them to the
        ownership history."""
        return self.materialize(self.lines, "scored_lines")
