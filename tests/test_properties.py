"""Properties: the timestamp grammar against a plain-Python reading of it,
and laws of the ledger and ownership history on the given tables."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dugout.functions.timestamps import parse_utc_timestamp
from dugout.pipeline import League
from dugout.plans import checks

GRAMMAR = re.compile(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?"
                     r"(Z|[+-]\d{2}:\d{2})?")


def python_parse(text):
    if text is None:
        return None
    m = GRAMMAR.fullmatch(text)
    if not m:
        return None
    day, hh, mm, ss, frac, zone = m.groups()
    try:
        base = dt.datetime.fromisoformat(f"{day}T{hh}:{mm}:{ss}")
    except ValueError:
        return None
    base += dt.timedelta(microseconds=int((frac or "0").ljust(6, "0")))
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


piece = st.sampled_from(["2024-04-10", "2023-02-29", "2024-13-01", "1999-12-31"])
clock = st.sampled_from(["12:00:00", "23:59:59", "00:00:00", "24:00:00", "7:00:00"])
sep = st.sampled_from(["T", " ", "t", ""])
frac = st.sampled_from(["", ".5", ".123456", ".1234567", "."])
zone = st.sampled_from(["", "Z", "+02:00", "-05:30", "+0200", "z", " "])
texts = st.lists(st.builds(lambda a, b, c, d, e: a + b + c + d + e, piece, sep, clock, frac, zone)
                 | st.text(max_size=12) | st.none(), min_size=20, max_size=60)


@settings(max_examples=6, deadline=None)
@given(texts)
def test_parser_agrees_with_grammar(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_utc_timestamp("s")).collect()]
    assert got == [python_parse(v) for v in values]


def test_move_legs_balance(spark, small_dir):
    lg = League(spark, small_dir, name="test-laws")
    ledger = lg.transaction_ledger
    teams = lg.team_map.groupBy("team_name").count()
    single = teams.where("count = 1").select("team_name")
    moves = (lg.typed_transactions.where("transaction_type = 'move' AND from_team IS NOT NULL")
             .join(single.withColumnRenamed("team_name", "from_team"), "from_team", "left_semi")
             .select("trade_id").distinct())
    legs = (ledger.where("transaction_type = 'move'").join(moves, "trade_id", "left_semi")
            .groupBy("trade_id", "fantasy_id", "date")
            .agg(F.sum("transaction_value").alias("v"), F.sum("salary_change").alias("s")))
    assert legs.count() > 0
    assert legs.where("v <> 0 OR s <> 0").count() == 0


def test_history_has_no_gaps_and_covers_every_line(spark, small_dir):
    lg = League(spark, small_dir, name="test-laws")
    issues = checks.roster_interval_check(lg.stored_roster)
    assert issues.where("issue = 'gap'").count() == 0
    starts = lg.stored_roster.groupBy("player_id").agg(F.min("effective_date").alias("s"),
                                                      F.max("expiration_date").alias("e"))
    assert starts.where("s > timestamp_ntz'1901-01-01 00:00:00' OR "
                        "e < timestamp_ntz'9999-12-31 00:00:00'").count() == 0
    scored = lg.scored_box_scores.count()
    fantasy = lg.fantasy_box_scores
    assert fantasy.count() >= scored
    listed = lg.player_list.where("pro_id IS NOT NULL").select(F.col("pro_id").alias("player_id"))
    dated = lg.scored_box_scores.where("game_date IS NOT NULL").join(listed, "player_id",
                                                                    "left_semi").count()
    assert fantasy.where("player_roster_id IS NOT NULL").select(
        "game_pk", "player_id", "game_date", "partition_key").distinct().count() <= dated
