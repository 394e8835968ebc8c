"""Data-quality checks and quarantines over the feeds and models.

All of them are aggregates or joins that combine map-side; none gathers a
key's rows into one task.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.functions.scalars import KNOWN_TYPES, MOVE_TYPE
from dugout.operators.components import connected_components
from dugout.operators.ordered import day_bucket, neighbours
from dugout.schemas import STATISTIC_COLUMNS


def orphan_box_scores(latest: DataFrame, schedule: DataFrame) -> DataFrame:
    """Latest lines whose game has no current schedule row."""
    games = schedule.where(F.col("game_pk").isNotNull()).select("game_pk")
    return latest.join(games, "game_pk", "left_anti")


def clean_box_scores(latest: DataFrame, schedule: DataFrame) -> DataFrame:
    """Latest lines whose game is scheduled: the complement of the orphans."""
    games = schedule.where(F.col("game_pk").isNotNull()).select("game_pk")
    return latest.join(games, "game_pk", "left_semi")


def quarantine_reason(typed: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Each transaction with the first failed check as ``reason`` (NULL when
    valid): no_date, bad_type, unknown_player, unknown_from_team,
    from_team_on_non_move."""
    ids = (players.where(F.col("fantasy_id").isNotNull())
           .select(F.col("fantasy_id").alias("_known_player")).distinct())
    names = (teams.where(F.col("team_name").isNotNull())
             .select(F.col("team_name").alias("_known_team")).distinct())
    flagged = (typed.join(ids, typed["player_id"] == ids["_known_player"], "left")
               .join(names, F.col("from_team") == names["_known_team"], "left"))
    t = F.col("transaction_type")
    reason = (F.when(F.col("date").isNull(), "no_date")
              .when(t.isNull() | ~t.isin(*KNOWN_TYPES), "bad_type")
              .when(F.col("_known_player").isNull(), "unknown_player")
              .when(F.col("from_team").isNotNull() & F.col("_known_team").isNull(),
                    "unknown_from_team")
              .when(F.col("from_team").isNotNull() & (t != MOVE_TYPE),
                    "from_team_on_non_move"))
    return flagged.select(*typed.columns, reason.alias("reason"))


def transaction_quarantine(typed: DataFrame, players: DataFrame,
                           teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with reason)."""
    flagged = quarantine_reason(typed, players, teams)
    valid = flagged.where(F.col("reason").isNull()).drop("reason")
    return valid, flagged.where(F.col("reason").isNotNull())


def unmapped_players(players: DataFrame) -> DataFrame:
    """Registry rows without a pro id, and rows whose pro id is shared."""
    claims = (players.where(F.col("pro_id").isNotNull()).groupBy("pro_id")
              .agg(F.count(F.lit(1)).alias("claimants")))
    shared = (players.join(claims.where(F.col("claimants") > 1), "pro_id")
              .select("fantasy_id", "pro_id", F.lit("shared_pro_id").alias("issue"),
                      "claimants"))
    missing = players.where(F.col("pro_id").isNull()).select(
        "fantasy_id", "pro_id", F.lit("no_pro_id").alias("issue"),
        F.lit(None).cast("bigint").alias("claimants"))
    return missing.unionByName(shared)


def payload_corrections(daily: DataFrame) -> DataFrame:
    """(game, player) lines that landed with two or more distinct statistic
    sets, with the statistics that differ between the first and the last
    load. A load holding several sets is represented by its greatest set
    (column by column, NULL lowest), the rule that picks the latest line.

    Payloads are dealt by line before they are compared, so each moves once; the
    aggregates would move several statistic sets for every payload."""
    stats = F.struct(*[F.col(c) for c in STATISTIC_COLUMNS])
    lines = (daily.where(F.col("player_id").isNotNull())
             .select("game_pk", "player_id", "load_time", *STATISTIC_COLUMNS).repartition("game_pk", "player_id")
             .select("game_pk", "player_id", "load_time", stats.alias("stats")).distinct())
    earliest = F.struct((-F.unix_micros(F.col("load_time").cast("timestamp"))).alias("t"),
                        F.col("stats"))
    latest = F.struct(F.col("load_time"), F.col("stats"))
    agg = lines.groupBy("game_pk", "player_id").agg(
        (~F.min("stats").eqNullSafe(F.max("stats"))).alias("_differ"),
        F.count_distinct("load_time").alias("payloads"),
        F.min("load_time").alias("first_load_time"),
        F.max("load_time").alias("last_load_time"),
        F.max_by("stats", earliest).alias("_first"),
        F.max_by("stats", latest).alias("_last"))
    changed = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col("_first")[c].eqNullSafe(F.col("_last")[c]), F.lit(c))
        for c in sorted(STATISTIC_COLUMNS)])))
    return (agg.where("_differ")
            .select("game_pk", "player_id", "payloads", "first_load_time",
                    "last_load_time", changed.alias("changed_columns")))


def schedule_changes(staged: DataFrame) -> DataFrame:
    """Games whose scheduled start changed between loads: the start on the
    earliest-loaded and on the latest-loaded row (rows tied on load time and
    day go to the earlier, respectively later, start)."""
    rows = staged.where(F.col("game_pk").isNotNull())
    dated = F.col("game_date").isNotNull()
    order = F.when(dated, F.struct("load_time", "partition_key", "game_date"))
    agg = rows.groupBy("game_pk").agg(
        F.min_by(F.when(dated, F.col("game_date")), order).alias("first_game_date"),
        F.max_by(F.when(dated, F.col("game_date")), order).alias("final_game_date"),
        F.count_distinct("game_date").alias("date_count"),
        F.count(F.lit(1)).alias("load_count"))
    return agg.where(F.col("date_count") >= 2)


def roster_interval_check(roster: DataFrame) -> DataFrame:
    """Gaps and overlaps between consecutive intervals of a player, and
    zero-length intervals."""
    rows = roster.where(F.col("player_id").isNotNull()).select(
        "player_id", "effective_date", "expiration_date")
    linked = neighbours(rows, ["player_id"],
                        [("effective_date", "asc", "last"),
                         ("expiration_date", "asc", "last")],
                        day_bucket("effective_date"),
                        nxt={"next_effective_date": "effective_date"})
    nxt, exp = F.col("next_effective_date"), F.col("expiration_date")
    pairs = linked.where(nxt.isNotNull() & (nxt != exp)).select(
        "player_id", "effective_date", "expiration_date", "next_effective_date",
        F.when(nxt > exp, "gap").otherwise("overlap").alias("issue"))
    empty = rows.where(F.col("effective_date") == exp).select(
        "player_id", "effective_date", "expiration_date",
        F.lit(None).cast("timestamp_ntz").alias("next_effective_date"),
        F.lit("empty").alias("issue"))
    return pairs.unionByName(empty)


def hot_keys(feed: DataFrame, columns: dict[str, str], share: float = 0.01) -> DataFrame:
    """Values of each key column holding at least ``share`` of all rows, with
    their row counts. Counting is a map-side combined aggregate per key."""
    total = feed.count()
    threshold = share * total
    parts = []
    for label, col in columns.items():
        counts = (feed.where(F.col(col).isNotNull()).groupBy(col)
                  .agg(F.count(F.lit(1)).alias("rows"))
                  .where(F.col("rows") >= F.lit(threshold)))
        parts.append(counts.select(F.lit(label).alias("key_column"),
                                   F.col(col).cast("bigint").alias("key_value"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def identity_clusters(players: DataFrame, work_dir: str) -> DataFrame:
    """Connected groups of registry rows linked by a shared pro id or site id.

    Every row is linked to the first row that has the same id, never to all
    that share it, so an id of many rows costs one link each. A group is
    named by its smallest fantasy id."""
    path = f"{work_dir}/rows"
    players.withColumn("_node", F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    nodes = players.sparkSession.read.parquet(path)
    links = None
    for column in ("pro_id", "site_id"):
        known = nodes.where(F.col(column).isNotNull()).select("_node", column)
        first = known.groupBy(column).agg(F.min("_node").alias("_first"))
        same = known.join(first, column).select("_node", "_first")
        links = same if links is None else links.unionByName(same)
    groups = connected_components(links, f"{work_dir}/groups").withColumnRenamed("node", "_node")
    nodes = nodes.join(groups, "_node", "left").withColumn("_group", F.coalesce("component", "_node"))
    names = nodes.groupBy("_group").agg(F.min("fantasy_id").alias("cluster_id"), F.count(F.lit(1)).alias("_rows"))
    sizes = names.groupBy("cluster_id").agg(F.sum("_rows").cast("bigint").alias("size"))
    return (nodes.where(F.col("fantasy_id").isNotNull()).join(names, "_group").join(sizes, "cluster_id")
            .select("fantasy_id", "cluster_id", "size"))


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names without accents, in lower case, with single spaces."""
    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
        return " ".join("".join(letters).lower().split()) or None

    return names.map(plain)


def player_link_suggestions(feed: DataFrame, players: DataFrame) -> DataFrame:
    """Pro players whom the registry does not map, with the number of unmapped
    registry rows of the same name, and the row's id where it is the only
    candidate and no other player's candidate."""
    mapped = players.where(F.col("pro_id").isNotNull()).select(F.col("pro_id").alias("player_id"))
    names = (feed.where(F.col("playerId").isNotNull())
             .select(F.col("playerId").alias("player_id"), "fullName").distinct()
             .join(mapped, "player_id", "left_anti").withColumn("_name", plain_name("fullName")))
    free = (players.where(F.col("pro_id").isNull() & F.col("fantasy_id").isNotNull())
            .select("fantasy_id", plain_name("name").alias("_name")).distinct())
    pairs = names.join(free, "_name").select("player_id", "fantasy_id").distinct()
    rivals = pairs.groupBy("fantasy_id").agg(F.count(F.lit(1)).alias("_players"))
    found = pairs.join(rivals, "fantasy_id").groupBy("player_id").agg(
        F.count(F.lit(1)).alias("candidates"), F.max("fantasy_id").alias("_id"), F.max("_players").alias("_players"))
    only = (F.col("candidates") == 1) & (F.col("_players") == 1)
    return names.select("player_id").distinct().join(found, "player_id", "left").select(
        "player_id", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(only, F.col("_id")).alias("fantasy_id"))


def model_tests(models: dict[str, DataFrame]) -> DataFrame:
    """Data-quality tests of the built models: rows looked at and rows that
    fail, one row per test. Failing rows are reported, never raised."""
    def rows(test: str, model: str, fails: Column) -> DataFrame:
        return models[model].agg(F.count(F.lit(1)).alias("rows_checked"), F.count_if(fails).alias("failing_rows")
                                 ).select(F.lit(test).alias("test"), F.lit(model).alias("model"), "*")

    def unique(test: str, model: str, key: str) -> DataFrame:
        repeats = F.when(F.col(key).isNotNull() & (F.col("count") > 1), F.col("count")).otherwise(0)
        return models[model].groupBy(key).count().agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("rows_checked"),
            F.coalesce(F.sum(repeats), F.lit(0)).alias("failing_rows")
        ).select(F.lit(test).alias("test"), F.lit(model).alias("model"), "*")

    scheduled = models["current_schedule"].select("game_pk").where("game_pk IS NOT NULL").distinct()
    per_game = models["scored_box_scores"].groupBy("game_pk").count()
    orphans = per_game.join(scheduled.withColumn("_listed", F.lit(True)), "game_pk", "left").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("rows_checked"),
        F.coalesce(F.sum(F.when(F.col("_listed").isNull(), F.col("count"))), F.lit(0)).alias("failing_rows")
    ).select(F.lit("game_scheduled").alias("test"), F.lit("scored_box_scores").alias("model"), "*")
    scored = models["scored_box_scores"].agg(F.count(F.lit(1)).alias("_scored"))
    owners = models["fantasy_box_scores"].agg(F.count(F.lit(1)).alias("rows_checked")).join(scored).select(
        F.lit("one_owner").alias("test"), F.lit("fantasy_box_scores").alias("model"), "rows_checked",
        (F.col("rows_checked") - F.col("_scored")).alias("failing_rows"))
    known = F.coalesce(F.col("transaction_type").isin(*KNOWN_TYPES), F.lit(False))
    tests = [
        unique("game_pk_unique", "current_schedule", "game_pk"),
        rows("game_pk_not_null", "current_schedule", F.col("game_pk").isNull()),
        rows("player_id_not_null", "scored_box_scores", F.col("player_id").isNull()),
        orphans,
        rows("date_not_null", "typed_transactions", F.col("date").isNull()),
        rows("type_accepted", "typed_transactions", ~known),
        unique("pro_id_unique", "player_list", "pro_id"),
        owners]
    return reduce(DataFrame.unionByName, tests)


def daily_ingest_audit(daily: DataFrame) -> DataFrame:
    """Per landed day: rows, distinct games and players, rows that exactly
    repeat another row of the day, and rows of unscheduled games. Repeats
    are counted from a map-side combined count of identical rows."""
    copies = daily.groupBy(*daily.columns).agg(F.count(F.lit(1)).alias("_copies"))
    repeats = copies.groupBy("partition_key").agg(
        F.sum(F.col("_copies") - 1).cast("bigint").alias("repeated_rows"))
    shape = daily.groupBy("partition_key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("game_pk").alias("games"),
        F.count_distinct("player_id").alias("players"),
        F.count(F.when(F.col("game_date").isNull(), 1)).alias("unscheduled_rows"))
    return shape.join(repeats, "partition_key").select(
        "partition_key", "rows", "games", "players", "repeated_rows", "unscheduled_rows")


# ---- Equivalent SQL (DuckDB) ------------------------------------------------

ORPHAN_BOX_SCORES_SQL = """
SELECT * FROM latest_box_scores l
WHERE NOT EXISTS (SELECT 1 FROM current_schedule s WHERE s.game_pk = l.game_pk)
"""

UNMAPPED_PLAYERS_SQL = """
SELECT fantasy_id, pro_id, 'no_pro_id' AS issue, CAST(NULL AS BIGINT) AS claimants
FROM player_list WHERE pro_id IS NULL
UNION ALL
SELECT p.fantasy_id, p.pro_id, 'shared_pro_id', c.n FROM player_list p
JOIN (SELECT pro_id, count(*) AS n FROM player_list WHERE pro_id IS NOT NULL
      GROUP BY pro_id HAVING count(*) > 1) c ON c.pro_id = p.pro_id
"""

SCHEDULE_CHANGES_SQL = """
SELECT game_pk,
  arg_min(game_date, (load_time, partition_key, game_date)) FILTER (WHERE game_date IS NOT NULL)
    AS first_game_date,
  arg_max(game_date, (load_time, partition_key, game_date)) FILTER (WHERE game_date IS NOT NULL)
    AS final_game_date,
  count(DISTINCT game_date) AS date_count, count(*) AS load_count
FROM daily_schedule WHERE game_pk IS NOT NULL GROUP BY game_pk
HAVING count(DISTINCT game_date) >= 2
"""

TRANSACTION_QUARANTINE_SQL = """
SELECT * FROM (SELECT t.*, CASE
    WHEN t.date IS NULL THEN 'no_date'
    WHEN t.transaction_type IS NULL OR t.transaction_type NOT IN
      ('add', 'add (C)', 'cut', 'cut (C)', 'move', 'increase') THEN 'bad_type'
    WHEN t.player_id NOT IN (SELECT fantasy_id FROM player_list WHERE fantasy_id IS NOT NULL)
      THEN 'unknown_player'
    WHEN t.from_team IS NOT NULL AND t.from_team NOT IN
      (SELECT team_name FROM team_map WHERE team_name IS NOT NULL) THEN 'unknown_from_team'
    WHEN t.from_team IS NOT NULL AND t.transaction_type <> 'move' THEN 'from_team_on_non_move'
  END AS reason
FROM typed_transactions t) WHERE reason IS NOT NULL
"""

HOT_KEY_REPORT_SQL = """
SELECT 'game_pk' AS key_column, game_pk AS key_value, count(*) AS rows FROM box_score_feed
WHERE game_pk IS NOT NULL GROUP BY game_pk
HAVING count(*) >= 0.01 * (SELECT count(*) FROM box_score_feed)
UNION ALL
SELECT 'playerId', playerId, count(*) FROM box_score_feed
WHERE playerId IS NOT NULL GROUP BY playerId
HAVING count(*) >= 0.01 * (SELECT count(*) FROM box_score_feed)
"""

DAILY_INGEST_AUDIT_SQL = """
SELECT partition_key, count(*) AS rows, count(DISTINCT game_pk) AS games,
  count(DISTINCT player_id) AS players,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_box_scores d2
                   WHERE d2.partition_key = d.partition_key)) AS BIGINT) AS repeated_rows,
  count(*) FILTER (WHERE game_date IS NULL) AS unscheduled_rows
FROM daily_box_scores d GROUP BY partition_key
"""

_STATS_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in STATISTIC_COLUMNS)

PAYLOAD_CORRECTIONS_SQL = f"""
WITH lines AS (SELECT * FROM daily_box_scores WHERE player_id IS NOT NULL),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY game_pk, player_id ORDER BY load_time ASC, {_STATS_DESC})
      AS first_rank,
    row_number() OVER (PARTITION BY game_pk, player_id ORDER BY load_time DESC, {_STATS_DESC})
      AS last_rank
  FROM lines),
agg AS (
  SELECT game_pk, player_id,
    count(DISTINCT ({", ".join(STATISTIC_COLUMNS)})) AS sets,
    count(DISTINCT load_time) AS payloads, min(load_time) AS first_load_time,
    max(load_time) AS last_load_time
  FROM lines GROUP BY game_pk, player_id)
SELECT a.game_pk, a.player_id, a.payloads, a.first_load_time, a.last_load_time,
  list_sort(list_filter([{", ".join(
      f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END"
      for c in STATISTIC_COLUMNS)}], lambda x: x IS NOT NULL)) AS changed_columns
FROM agg a
JOIN ranked f ON f.game_pk = a.game_pk AND f.player_id = a.player_id AND f.first_rank = 1
JOIN ranked l ON l.game_pk = a.game_pk AND l.player_id = a.player_id AND l.last_rank = 1
WHERE a.sets >= 2
"""

MISSING_SCHEDULE_DAYS_SQL = """
SELECT strftime(d, '%Y-%m-%d') AS partition_key
FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
WHERE strftime(d, '%Y-%m-%d') NOT IN (SELECT DISTINCT partition_key FROM daily_schedule)
"""
