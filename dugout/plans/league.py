"""The fantasy league: transaction log -> signed ledger -> ownership history.

* ``typed_transactions``: the extract with its date text parsed to UTC.
* ``team_map``: distinct (team id, team name) pairs seen in the log.
* ``transaction_ledger``: one signed leg per transaction (+1/-1 roster count,
  salary change) plus an offsetting leg for the sending team of a move.
* ``roster_journey``: ownership states with forward and backward intervals.
* ``roster_over_time``: a gap-free type-2 history per pro player id.

Windows over a player's transactions use the bucketed neighbours operator,
so one player with a very long history does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.names import rename_columns, sanitize, snake_case
from dugout.functions.scalars import (
    CUT_TYPES, FREE_AGENT_TEAM_ID, fill_defaults, FREE_AGENT_TEAM_NAME, JOURNEY_START,
    LISTED_START, MOVE_TYPE, NULL_TOKENS, OPEN_END, null_tokens_to_null,
    signed_amount, signed_quantity, split_list, surrogate_key, ts_literal,
    whole_number)
from dugout.functions.timestamps import parse_utc_timestamp
from dugout.operators.ordered import day_bucket, neighbours
from dugout.operators.relational import merge_with_suffixes
from dugout.plans.ingest import iso_timestamp_sql

# Headers of the transaction extract and what they are called downstream.
TRANSACTION_RENAMES = {"transaction_date": "date"}

# Order of a player's transactions: by date (NULL last), then every other
# column ascending with NULL first, so that ties are broken the same way on
# every run.
LEDGER_ORDER = [("date", "asc", "last"), ("transaction_type", "asc", "first"),
                ("team_id", "asc", "first"), ("salary", "asc", "first"),
                ("trade_id", "asc", "first"), ("auction_id", "asc", "first"),
                ("player_name", "asc", "first"), ("team_name", "asc", "first"),
                ("from_team", "asc", "first")]

JOURNEY_ORDER = [("date", "asc", "last"), ("transaction_type", "asc", "first"),
                 ("team_id", "asc", "first"), ("salary", "asc", "first"),
                 ("player_name", "asc", "first"), ("team_name", "asc", "first")]

LEDGER_COLUMNS = ["date", "trade_id", "auction_id", "fantasy_id", "player_name",
                  "team_id", "team_name", "salary", "transaction_type",
                  "transaction_value", "salary_change"]

JOURNEY_COLUMNS = ["fantasy_id", "player_name", "team_id", "team_name", "salary",
                   "transaction_type", "date", "effective_date", "expiration_date"]

ROSTER_COLUMNS = ["player_roster_id", "player_id", "name", "positions", "team_id",
                  "team_name", "salary", "effective_date", "expiration_date"]

# League player-search columns whose snake-case name is not the plain rule's.
PLAYER_INFO_RENAMES = {"PlayerID": "fantasy_id",
                       "OwnershipPct": "ownership_percentage",
                       "OnDLHtml": "on_dl_html"}


def raw_transactions(extract: DataFrame) -> DataFrame:
    """The whole log with its date column renamed; every row kept."""
    return rename_columns(extract, TRANSACTION_RENAMES)


def typed_transactions(raw: DataFrame) -> DataFrame:
    """The log with ``date`` parsed to a UTC timestamp (NULL when it does
    not follow the ISO grammar); one row per input row."""
    cols = [parse_utc_timestamp("date").alias("date") if c == "date" else F.col(c)
            for c in raw.columns]
    return raw.select(*cols)


def team_map(typed: DataFrame) -> DataFrame:
    """Distinct (team_id, team_name) pairs, compared exactly."""
    return typed.select("team_id", "team_name").distinct()


def transaction_ledger(typed: DataFrame, teams: DataFrame) -> DataFrame:
    """Signed legs per transaction; exact repeated legs collapse.

    The primary leg carries +1/-1/0 and the salary change; an increase is
    measured against the salary of the player's previous transaction of any
    type or team. Every row naming a sending team adds a leg for that team
    (each id with that exact name, NULL when none) with -1 and -salary."""
    with_prev = neighbours(
        typed, ["player_id"], LEDGER_ORDER, day_bucket("date"),
        prev={"_prev_salary": "salary"})
    primary = with_prev.select(
        "date", "trade_id", "auction_id", F.col("player_id").alias("fantasy_id"),
        "player_name", "team_id", "team_name", "salary", "transaction_type",
        signed_quantity("transaction_type").alias("transaction_value"),
        signed_amount("transaction_type", "salary", "_prev_salary").alias("salary_change"))
    sending = typed.where(F.col("from_team").isNotNull())
    ids = teams.where(F.col("team_name").isNotNull()).select(
        F.col("team_id").alias("_from_id"), F.col("team_name").alias("_from_name"))
    offset = (sending.join(ids, sending["from_team"] == ids["_from_name"], "left")
              .select("date", "trade_id", "auction_id",
                      F.col("player_id").alias("fantasy_id"), "player_name",
                      F.col("_from_id").alias("team_id"),
                      F.col("from_team").alias("team_name"), "salary",
                      "transaction_type", F.lit(-1).cast("int").alias("transaction_value"),
                      (-F.col("salary")).cast("bigint").alias("salary_change")))
    return primary.unionByName(offset).distinct()


def ownership_states(ledger: DataFrame) -> DataFrame:
    """A player's state after each ledger row: adds, increases and other
    known or unknown types keep their team and salary; cuts leave no team
    and salary 0; only the receiving leg of a move is a state. NULL types
    give no state. Exact repeats collapse."""
    t = F.col("transaction_type")
    is_cut = t.isin(*CUT_TYPES)
    keeps = (~t.isin(*CUT_TYPES, MOVE_TYPE)) | ((t == MOVE_TYPE) & (F.col("transaction_value") == 1))
    states = ledger.where(t.isNotNull() & (is_cut | keeps)).select(
        "fantasy_id", "player_name",
        F.when(is_cut, F.lit(None).cast("bigint")).otherwise(F.col("team_id")).alias("team_id"),
        F.when(is_cut, F.lit(None).cast("string")).otherwise(F.col("team_name")).alias("team_name"),
        F.when(is_cut, F.lit(0).cast("bigint")).otherwise(F.col("salary")).alias("salary"),
        "transaction_type", "date")
    return states.distinct()


def roster_journey(ledger: DataFrame) -> DataFrame:
    """Forward and backward validity rows of every ownership state.

    Forward: the state from its date until the next state's date (NULL for
    the last). Backward: the previous state (NULL for the first) from the
    previous date (1901-01-01 for the first) until this date. Exact repeats
    collapse, so n states at distinct times give 2n rows."""
    states = ownership_states(ledger)
    linked = neighbours(
        states, ["fantasy_id"], JOURNEY_ORDER, day_bucket("date"),
        prev={"_p_team_id": "team_id", "_p_team_name": "team_name",
              "_p_salary": "salary", "_p_type": "transaction_type", "_p_date": "date"},
        nxt={"_n_date": "date"})
    forward = F.struct(
        F.col("team_id").alias("team_id"), F.col("team_name").alias("team_name"),
        F.col("salary").alias("salary"),
        F.col("transaction_type").alias("transaction_type"),
        F.col("date").alias("effective_date"),
        F.col("_n_date").alias("expiration_date"))
    backward = F.struct(
        F.col("_p_team_id").alias("team_id"), F.col("_p_team_name").alias("team_name"),
        F.col("_p_salary").alias("salary"), F.col("_p_type").alias("transaction_type"),
        F.coalesce(F.col("_p_date"), ts_literal(JOURNEY_START)).alias("effective_date"),
        F.col("date").alias("expiration_date"))
    both = linked.select("fantasy_id", "player_name", "date",
                         F.explode(F.array(forward, backward)).alias("_r"))
    return both.select(
        "fantasy_id", "player_name", "_r.team_id", "_r.team_name", "_r.salary",
        "_r.transaction_type", "date", "_r.effective_date",
        "_r.expiration_date").distinct()


def player_universe_load(registry: DataFrame, load_time) -> DataFrame:
    """The registry as text with sanitised names, null tokens as NULL, and
    the load timestamp on every row."""
    renamed = registry.toDF(*[sanitize(c) for c in registry.columns])
    cols = [null_tokens_to_null(F.col(c).cast("string"), NULL_TOKENS).alias(c)
            for c in renamed.columns]
    return renamed.select(*cols, F.lit(load_time).cast("timestamp_ntz").alias("load_time"))


def player_list(universe: DataFrame) -> DataFrame:
    """Identity columns with numeric ids and the positions as an array."""
    return universe.select(
        whole_number("fantasy_id").alias("fantasy_id"), "name", "site_id",
        "site_minor_id", whole_number("pro_id").alias("pro_id"), "birthday",
        split_list("fantasy_positions", "/").alias("positions"))


def roster_rows(players: DataFrame, journey: DataFrame) -> DataFrame:
    """Every listed player with each journey row (or one empty row), keyed
    by pro id, with free-agent defaults. Journey rows of unlisted players are
    dropped. Closed intervals appear once per journey copy.

    Written as an inner join plus the players without journey rows, rather
    than a left join: a player with a very long history is then a hot key
    of an inner join, whose skewed side adaptive execution can split."""
    j = journey.select(F.col("fantasy_id").alias("_j_id"), "team_id", "team_name",
                       "salary", "effective_date", "expiration_date")
    matched = players.join(j, players["fantasy_id"] == j["_j_id"], "inner").drop("_j_id")
    ids = journey.select(F.col("fantasy_id").alias("_j_id")).distinct()
    alone = (players.join(ids, players["fantasy_id"] == ids["_j_id"], "left_anti")
             .select("*", *[F.lit(None).cast(t).alias(c) for c, t in (
                 ("team_id", "bigint"), ("team_name", "string"), ("salary", "bigint"),
                 ("effective_date", "timestamp_ntz"), ("expiration_date", "timestamp_ntz"))]))
    joined = matched.unionByName(alone)
    keyed = joined.select(
        surrogate_key("pro_id", "effective_date").alias("player_roster_id"),
        F.col("pro_id").alias("player_id"), "name", "positions", "team_id", "team_name",
        "salary", "effective_date", "expiration_date")
    return fill_defaults(keyed, {"team_id": FREE_AGENT_TEAM_ID,
                                 "team_name": FREE_AGENT_TEAM_NAME,
                                 "effective_date": LISTED_START,
                                 "expiration_date": OPEN_END})


def roster_over_time(players: DataFrame, journey: DataFrame) -> DataFrame:
    """Gap-free type-2 ownership history: one row per distinct interval."""
    return roster_rows(players, journey).distinct()


def player_information(info: DataFrame, universe: DataFrame) -> DataFrame:
    """League player search rows with snake-case names, left-joined on the
    fantasy id to the registry (its text id read as a whole number; NULL ids
    match each other). ``positions`` from both sides becomes ``positions_x``
    (info) and ``positions_y`` (registry)."""
    info_named = info.toDF(*[PLAYER_INFO_RENAMES.get(c, snake_case(c))
                             for c in info.columns])
    reg = universe.withColumnsRenamed({"fantasy_positions": "positions"})
    reg = reg.withColumn("fantasy_id", whole_number("fantasy_id"))
    reg = reg.select("fantasy_id", *[c for c in reg.columns if c != "fantasy_id"])
    return merge_with_suffixes(info_named, reg, "fantasy_id")


# ---- Equivalent SQL (DuckDB) ------------------------------------------------

RAW_TRANSACTIONS_SQL = """
SELECT transaction_date AS date, * EXCLUDE (transaction_date) FROM league_transactions
"""

TYPED_TRANSACTIONS_SQL = f"""
SELECT {iso_timestamp_sql('date')} AS date,
  * EXCLUDE (date)
FROM raw_transactions
"""

TEAM_MAP_SQL = "SELECT DISTINCT team_id, team_name FROM typed_transactions"

TRANSACTION_LEDGER_SQL = """
SELECT DISTINCT * FROM (
  SELECT date, trade_id, auction_id, player_id AS fantasy_id, player_name, team_id,
    team_name, salary, transaction_type,
    CAST(CASE WHEN transaction_type IN ('add', 'add (C)', 'move') THEN 1
              WHEN transaction_type IN ('cut', 'cut (C)') THEN -1 ELSE 0 END AS INTEGER)
      AS transaction_value,
    CAST(CASE WHEN transaction_type IN ('add', 'add (C)', 'move') THEN salary
              WHEN transaction_type IN ('cut', 'cut (C)') THEN -salary
              WHEN transaction_type = 'increase' THEN salary - lag(salary) OVER (
                PARTITION BY player_id
                ORDER BY date ASC NULLS LAST, transaction_type ASC NULLS FIRST,
                  team_id ASC NULLS FIRST, salary ASC NULLS FIRST,
                  trade_id ASC NULLS FIRST, auction_id ASC NULLS FIRST,
                  player_name ASC NULLS FIRST, team_name ASC NULLS FIRST,
                  from_team ASC NULLS FIRST)
              ELSE 0 END AS BIGINT) AS salary_change
  FROM typed_transactions
  UNION ALL
  SELECT t.date, t.trade_id, t.auction_id, t.player_id, t.player_name, m.team_id,
    t.from_team, t.salary, t.transaction_type, CAST(-1 AS INTEGER), CAST(-t.salary AS BIGINT)
  FROM typed_transactions t LEFT JOIN team_map m ON m.team_name = t.from_team
  WHERE t.from_team IS NOT NULL)
"""

ROSTER_JOURNEY_SQL = """
WITH states AS (
  SELECT DISTINCT fantasy_id, player_name,
    CASE WHEN transaction_type IN ('cut', 'cut (C)') THEN NULL ELSE team_id END AS team_id,
    CASE WHEN transaction_type IN ('cut', 'cut (C)') THEN NULL ELSE team_name END AS team_name,
    CASE WHEN transaction_type IN ('cut', 'cut (C)') THEN 0 ELSE salary END AS salary,
    transaction_type, date
  FROM transaction_ledger
  WHERE transaction_type NOT IN ('cut', 'cut (C)', 'move')
     OR transaction_type IN ('cut', 'cut (C)')
     OR (transaction_type = 'move' AND transaction_value = 1)),
linked AS (
  SELECT *, lead(date) OVER w AS n_date, lag(team_id) OVER w AS p_team_id,
    lag(team_name) OVER w AS p_team_name, lag(salary) OVER w AS p_salary,
    lag(transaction_type) OVER w AS p_type, lag(date) OVER w AS p_date
  FROM states
  WINDOW w AS (PARTITION BY fantasy_id ORDER BY date ASC NULLS LAST,
    transaction_type ASC NULLS FIRST, team_id ASC NULLS FIRST, salary ASC NULLS FIRST,
    player_name ASC NULLS FIRST, team_name ASC NULLS FIRST))
SELECT fantasy_id, player_name, team_id, team_name, salary, transaction_type, date,
  date AS effective_date, n_date AS expiration_date FROM linked
UNION
SELECT fantasy_id, player_name, p_team_id, p_team_name, p_salary, p_type, date,
  coalesce(p_date, TIMESTAMP '1901-01-01 00:00:00'), date FROM linked
"""

_TOKENS_SQL = ", ".join("'" + t + "'" for t in NULL_TOKENS)

PLAYER_LIST_SQL = f"""
WITH u AS (
  SELECT {", ".join(f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}"
                    for c in ("fantasy_id", "name", "site_id", "site_minor_id",
                              "pro_id", "birthday", "fantasy_positions"))}
  FROM player_universe)
SELECT CASE WHEN regexp_full_match(fantasy_id, '[0-9]+') THEN try_cast(fantasy_id AS BIGINT) END
    AS fantasy_id,
  name, site_id, site_minor_id,
  CASE WHEN regexp_full_match(pro_id, '[0-9]+') THEN try_cast(pro_id AS BIGINT) END AS pro_id,
  birthday, string_split(fantasy_positions, '/') AS positions
FROM u
"""
