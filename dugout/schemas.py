"""Declared schemas of the normalised tables.

Feeds are read with whatever columns they carry; the normalised tables state
their required columns up front, in order, and extra feed columns pass
through after them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "DATE": T.DateType(),
}


def schema_of(spec: str) -> T.StructType:
    """``"a BIGINT, b STRING"`` to a nullable ``StructType``."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.strip().rsplit(" ", 1)
        fields.append(T.StructField(name.strip(), _TYPES[type_name.strip()], True))
    return T.StructType(fields)


SCHEDULE_SPEC = (
    "game_pk BIGINT, game_date TIMESTAMP_NTZ, official_date STRING, "
    "game_type STRING, season STRING, game_number INT, double_header STRING, "
    "day_night STRING, scheduled_innings INT, statusabstract_game_state STRING, "
    "statuscoded_game_state STRING, statusdetailed_state STRING, "
    "teamsawayteam_id BIGINT, teamsawayteam_name STRING, teamsawayscore INT, "
    "teamsawayis_winner BOOLEAN, teamshometeam_id BIGINT, "
    "teamshometeam_name STRING, teamshomescore INT, teamshomeis_winner BOOLEAN, "
    "venueid BIGINT, venuename STRING, series_description STRING, "
    "load_time TIMESTAMP_NTZ, partition_key STRING")
SCHEDULE_SCHEMA = schema_of(SCHEDULE_SPEC)

# Box-score statistics: nineteen integer counts and the innings text.
BATTING_COUNTS = (
    "batting_at_bats", "batting_hits", "batting_doubles", "batting_triples",
    "batting_home_runs", "batting_base_on_balls", "batting_hit_by_pitch",
    "batting_stolen_bases", "batting_caught_stealing")
PITCHING_COUNTS = (
    "pitching_strike_outs", "pitching_base_on_balls", "pitching_hit_batsmen",
    "pitching_home_runs", "pitching_saves", "pitching_holds")
UNSCORED_COUNTS = ("batting_runs", "batting_rbi", "pitching_hits",
                   "pitching_earned_runs")
INNINGS = "pitching_innings_pitched"
STATISTIC_COLUMNS = (BATTING_COUNTS + (INNINGS,) + PITCHING_COUNTS
                     + UNSCORED_COUNTS)

BOX_SCORE_SPEC = (
    "game_pk BIGINT, player_id BIGINT, full_name STRING, team_side STRING, "
    "batting_order STRING, "
    + ", ".join(f"{c} INT" for c in BATTING_COUNTS)
    + f", {INNINGS} STRING, "
    + ", ".join(f"{c} INT" for c in PITCHING_COUNTS + UNSCORED_COUNTS)
    + ", game_date TIMESTAMP_NTZ, load_time TIMESTAMP_NTZ, partition_key STRING")
BOX_SCORE_SCHEMA = schema_of(BOX_SCORE_SPEC)

# Tie-break of box-score payloads landed at the same time: the statistics
# first, then every other column, so the statistics chosen are the same
# whether or not the other columns are read.
BOX_SCORE_TIE_ORDER = list(STATISTIC_COLUMNS) + [
    f.name for f in BOX_SCORE_SCHEMA.fields if f.name not in STATISTIC_COLUMNS]

TRANSACTION_SPEC = (
    "date TIMESTAMP_NTZ, transaction_type STRING, player_id BIGINT, "
    "player_name STRING, team_id BIGINT, team_name STRING, from_team STRING, "
    "salary BIGINT, trade_id BIGINT, auction_id BIGINT")
TRANSACTION_SCHEMA = schema_of(TRANSACTION_SPEC)

UNIVERSE_COLUMNS = ("fantasy_id", "name", "site_id", "site_minor_id", "pro_id",
                    "birthday", "fantasy_positions")
UNIVERSE_TEXT_SCHEMA = schema_of(", ".join(f"{c} STRING" for c in UNIVERSE_COLUMNS))

GAME_TYPES_SCHEMA = schema_of("id STRING, description STRING")

PLAYER_INFO_SPEC = (
    "PlayerID BIGINT, TeamID BIGINT, TeamName STRING, PlayerName STRING, "
    "Positions STRING, NoteIcon STRING, OnWatchlist BOOLEAN, "
    "OnDraftWatchlist BOOLEAN, Cost BIGINT, CapPenalty BIGINT, ProTeam STRING, "
    "VotedOff BOOLEAN, OwnershipPct DOUBLE, OwnershipChanges STRING, "
    "NewsIcon STRING, OnDLHtml STRING, OnRestrictedList BOOLEAN, "
    "AverageSalary DOUBLE, MedianSalary DOUBLE, Points DOUBLE, PointsRate DOUBLE")
PLAYER_INFO_SCHEMA = schema_of(PLAYER_INFO_SPEC)
