"""Reports and checks on rows worked out by hand: ties, a renamed team,
corrected payloads and overlapping owners. Every name, id and number is made
up for the test."""

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest

from dugout.plans import checks, reports
from dugout.schemas import BOX_SCORE_SCHEMA
from dugout.sources.tables import conform

WEEK, NEXT_WEEK, LATER_WEEK = dt.date(2024, 4, 1), dt.date(2024, 4, 8), dt.date(2025, 4, 7)
ALWAYS = "9999-12-31 00:00:00"


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def rows(df, *cols):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def once(*expected):
    return Counter(expected)


@pytest.fixture(scope="module")
def lines(spark):
    """Players 6 and 8 are tied in the first week; game 6 has no schedule row."""
    return spark.createDataFrame(
        [(1, 7, ts("2024-04-01 18:00:00"), D(10), "2024"), (2, 7, ts("2024-04-03 18:00:00"), D(5), "2024"),
         (3, 7, ts("2024-04-08 18:00:00"), D("-1.5"), "2024"), (6, 7, None, D(4), None),
         (1, 8, ts("2024-04-01 18:00:00"), D(10), "2024"), (4, 8, ts("2025-04-07 18:00:00"), D(2), "2025"),
         (1, 6, ts("2024-04-01 18:00:00"), D(10), "2024"), (2, 9, ts("2024-04-03 18:00:00"), D(0), "2024")],
        "game_pk bigint, player_id bigint, game_date timestamp_ntz, points decimal(18,4), season string")


@pytest.fixture(scope="module")
def roster(spark):
    """Player 7 changes teams at the very start of game 2; for two months
    player 8 has two owners."""
    def interval(player, team, name, salary, start, end):
        return f"r{player}{team}", player, f"P{player}", ["OF"], team, name, salary, ts(start), ts(end)

    return spark.createDataFrame(
        [interval(7, 1, "Ash", 5, "2024-01-01", "2024-04-03 18:00:00"),
         interval(7, 2, "Birch", 10, "2024-04-03 18:00:00", ALWAYS),
         interval(8, 1, "Ash", None, "2024-01-01", ALWAYS),
         interval(8, 2, "Birch", 4, "2024-03-01", "2024-05-01"),
         interval(6, -999, "FA", None, "1900-01-01", ALWAYS),
         interval(9, -999, "FA", 0, "1901-01-01", ALWAYS)],
        "player_roster_id string, player_id bigint, name string, positions array<string>, team_id bigint, "
        "team_name string, salary bigint, effective_date timestamp_ntz, expiration_date timestamp_ntz")


@pytest.fixture(scope="module")
def ledger(spark):
    """One trade of two players, an undated row and a type nobody knows."""
    return spark.createDataFrame(
        [(ts("2024-01-05 10:00:00"), "add", 1, 10, 1, 5, 5, None),
         (ts("2024-01-05 10:00:00"), "add (C)", 2, 10, 1, 3, 3, None),
         (ts("2024-01-20 10:00:00"), "cut", 2, 10, -1, 3, -3, None),
         (ts("2024-01-31 23:00:00"), "waived", 5, 20, 0, 1, None, None),
         (ts("2024-02-01 10:00:00"), "increase", 1, 10, 0, 7, 2, None),
         (ts("2024-02-02 10:00:00"), "increase", 3, 20, 0, 4, None, None),
         (ts("2024-03-01 10:00:00"), "move", 1, 20, 1, 7, 7, 500),
         (ts("2024-03-01 10:00:00"), "move", 1, 10, -1, 7, -7, 500),
         (ts("2024-03-02 10:00:00"), "move", 4, 10, 1, 2, 2, 500),
         (ts("2024-03-02 10:00:00"), "move", 4, 20, -1, 2, -2, 500),
         (None, "add", 6, 20, 1, 1, 1, None)],
        "date timestamp_ntz, transaction_type string, fantasy_id bigint, team_id bigint, transaction_value int, "
        "salary bigint, salary_change bigint, trade_id bigint")


@pytest.fixture(scope="module")
def daily(spark):
    """Player 7's payload is corrected, player 8's comes twice and again a
    day later; game 9 is not scheduled."""
    start = ts("2024-04-01 18:00:00")
    first, second = ts("2024-04-02 06:00:00"), ts("2024-04-03 06:00:00")
    landed = [(1, 7, start, first, 1), (1, 8, start, first, 3), (1, 8, start, first, 3), (9, 7, None, first, 4),
              (1, None, start, first, 5), (1, 7, start, second, 2), (1, 8, start, second, 3)]
    df = spark.createDataFrame([(*row, row[3].date().isoformat()) for row in landed],
                               "game_pk bigint, player_id bigint, game_date timestamp_ntz, load_time timestamp_ntz, "
                               "batting_hits int, partition_key string")
    return conform(df, BOX_SCORE_SCHEMA)


# ---- points -----------------------------------------------------------------

def test_weekly_top_scorers_break_ties_by_id(lines):
    assert rows(reports.weekly_top_scorers(lines, 2)) == once(
        (WEEK, 1, 7, D(15)), (WEEK, 2, 6, D(10)), (NEXT_WEEK, 1, 7, D("-1.5")), (LATER_WEEK, 1, 8, D(2)))


def test_player_season_points(lines):
    assert rows(reports.player_season_points(lines), "player_id", "season", "games", "points", "points_per_game") == once(
        (7, "2024", 3, D("13.5"), 4.5), (7, None, 1, D(4), 4.0), (8, "2024", 1, D(10), 10.0), (8, "2025", 1, D(2), 2.0),
        (6, "2024", 1, D(10), 10.0), (9, "2024", 1, D(0), 0.0))


def test_position_leaderboard_counts_each_position_once(spark, lines):
    players = spark.createDataFrame([(7, ["2B", "SS"]), (7, ["SS"]), (8, ["2B"]), (6, ["2B"]), (9, ["SP"]), (None, ["C"])],
                                    "pro_id bigint, positions array<string>")
    assert rows(reports.position_leaderboard(lines, players, 2)) == once(
        ("2024", "2B", 1, 7, D("13.5")), ("2024", "2B", 2, 6, D(10)), ("2024", "SS", 1, 7, D("13.5")),
        ("2024", "SP", 1, 9, D(0)), ("2025", "2B", 1, 8, D(2)))


def test_rolling_form_covers_seven_games(spark):
    games = [(g, 7, ts(f"2024-04-{g:02d} 18:00:00"), D(g), "2024") for g in range(1, 9)]
    games.append((20, 7, ts("2025-04-01 18:00:00"), D(1), "2025"))
    lines = spark.createDataFrame(games, "game_pk bigint, player_id bigint, game_date timestamp_ntz, "
                                         "points decimal(18,4), season string")
    got = {r.game_pk: (r.rolling_points, r.rolling_games) for r in reports.player_rolling_form(lines).collect()}
    assert (got[1], got[3], got[7], got[8], got[20]) == ((1, 1), (6, 3), (28, 7), (35, 7), (1, 1))


# ---- owners -----------------------------------------------------------------

def test_team_points_credit_every_owner_at_game_time(lines, roster):
    assert rows(reports.team_season_points(lines, roster), "team_id", "season", "lines", "players", "points") == once(
        (1, "2024", 2, 2, D(20)), (1, "2025", 1, 1, D(2)), (2, "2024", 3, 2, D("13.5")))
    assert rows(reports.team_weekly_points(lines, roster), "team_id", "week_start", "lines", "points") == once(
        (1, WEEK, 2, D(20)), (1, LATER_WEEK, 1, D(2)), (2, WEEK, 2, D(15)), (2, NEXT_WEEK, 1, D("-1.5")))


def test_ownership_stints(lines, roster):
    stints = reports.ownership_stints(lines, roster)
    assert rows(stints, "player_id", "team_id", "games", "points") == once(
        (7, 1, 1, D(10)), (7, 2, 2, D("3.5")), (8, 1, 2, D(12)), (8, 2, 1, D(10)))
    closed = stints.where("expiration_date < '2030-01-01'")
    assert rows(closed, "player_id", "team_id", "days") == once((7, 1, 93.75), (8, 2, 61.0))


def test_free_agent_points(lines, roster):
    assert rows(reports.free_agent_points(lines, roster), "season", "rank", "player_id", "points", "lines") == once(
        ("2024", 1, 6, D(10), 1), ("2024", 2, 9, D(0), 1))


def test_points_per_salary_without_a_salary(lines, roster):
    value = reports.points_per_salary(lines, roster)
    assert rows(value, "team_id", "player_id", "season", "points", "max_salary", "points_per_dollar") == once(
        (1, 7, "2024", D(10), 5, 2.0), (2, 7, "2024", D("3.5"), 10, 0.35), (1, 8, "2024", D(10), None, None),
        (1, 8, "2025", D(2), None, None), (2, 8, "2024", D(10), 4, 2.5))


def test_roster_as_of_names_a_renamed_team_once(spark, roster):
    renamed = roster.where("player_id = 8 and team_id = 1").replace("Ash", "Aspen", "team_name")
    at = reports.roster_as_of(roster.unionByName(renamed), "2024-04-03 18:00:00")
    assert rows(at, "team_id", "team_name", "player_id", "name", "salary") == once(
        (2, "Birch", 7, "P7", 10), (1, "Aspen", 8, "P8", None), (2, "Birch", 8, "P8", 4))


# ---- transactions -----------------------------------------------------------

def test_trade_summary(ledger):
    columns = ("trade_id", "first_date", "players", "legs", "receiving_teams", "salary_moved", "net_salary_change")
    assert rows(reports.trade_summary(ledger), *columns) == once((500, ts("2024-03-01 10:00:00"), 2, 4, 2, 9, 0))


def test_salary_increases_with_an_unknown_change(ledger):
    assert rows(reports.salary_increase_by_season(ledger)) == once((2024, 2, 2, 2.0))


def test_team_transaction_activity(ledger):
    january, february, march = (dt.date(2024, month, 1) for month in (1, 2, 3))
    activity = reports.team_transaction_activity(ledger)
    assert rows(activity, "team_id", "month", "adds", "cuts", "moves_in", "moves_out", "other") == once(
        (10, january, 2, 1, 0, 0, 0), (10, february, 0, 0, 0, 0, 1), (10, march, 0, 0, 1, 1, 0),
        (20, january, 0, 0, 0, 0, 1), (20, february, 0, 0, 0, 0, 1), (20, march, 0, 0, 1, 1, 0))


def test_team_payroll_history_adds_up(ledger):
    got = [(r.team_id, r.date.strftime("%m-%d"), r.day_salary_change, r.day_value, r.payroll, r.roster_size)
           for r in reports.team_payroll_history(ledger).orderBy("team_id", "date").collect()]
    assert got == [(10, "01-05", 8, 2, 8, 2), (10, "01-20", -3, -1, 5, 1), (10, "02-01", 2, 0, 7, 1),
                   (10, "03-01", -7, -1, 0, 0), (10, "03-02", 2, 1, 2, 1), (20, "01-31", 0, 0, 0, 0),
                   (20, "02-02", 0, 0, 0, 0), (20, "03-01", 7, 1, 7, 1), (20, "03-02", -2, -1, 5, 0)]


def test_player_salary_history(spark, ledger):
    named = ledger.selectExpr("*", "concat('P', fantasy_id) as player_name", "concat('T', team_id) as team_name")
    history = reports.player_salary_history(named).where("fantasy_id <= 2")
    assert rows(history, "fantasy_id", "transaction_type", "team_id", "salary", "previous_salary", "salary_change") == once(
        (1, "add", 10, 5, None, None), (1, "increase", 10, 7, 5, 2), (1, "move", 20, 7, 7, 0),
        (2, "add (C)", 10, 3, None, None), (2, "cut", None, 0, 3, -3))


def test_quarantine_gives_the_first_reason(spark):
    day = ts("2024-01-05 10:00:00")
    typed = spark.createDataFrame(
        [(1, None, "drop", 99, "Elm"), (2, day, "drop", 99, None), (3, day, None, 1, None), (4, day, "add", 99, None),
         (5, day, "move", 1, "Elm"), (6, day, "add", 1, "Ash"), (7, day, "move", 1, "Ash"), (8, day, "cut", 1, None)],
        "row int, date timestamp_ntz, transaction_type string, player_id bigint, from_team string")
    players = spark.createDataFrame([(1,), (1,), (None,)], "fantasy_id bigint")
    teams = spark.createDataFrame([("Ash",), (None,)], "team_name string")
    valid, held = checks.transaction_quarantine(typed, players, teams)
    assert sorted(r.row for r in valid.collect()) == [7, 8]
    assert rows(held, "row", "reason") == once(
        (1, "no_date"), (2, "bad_type"), (3, "bad_type"), (4, "unknown_player"), (5, "unknown_from_team"),
        (6, "from_team_on_non_move"))


# ---- games and payloads -----------------------------------------------------

def test_pro_team_standings_count_final_games_with_scores(spark):
    games = spark.createDataFrame(
        [("2024", "R", "F", 1, 2, 5, 3), ("2024", "R", "F", 2, 1, 4, 4), ("2024", "R", "F", 1, 2, None, 3),
         ("2024", "R", "D", 1, 2, 9, 0), ("2024", "S", "F", 1, 2, 0, 1)],
        "season string, game_type string, statuscoded_game_state string, teamshometeam_id bigint, "
        "teamsawayteam_id bigint, teamshomescore int, teamsawayscore int")
    columns = ("team_id", "game_type", "games", "wins", "losses", "ties", "runs_for", "runs_against")
    assert rows(reports.pro_team_standings(games), *columns) == once(
        (1, "R", 2, 1, 0, 1, 9, 7), (2, "R", 2, 0, 1, 1, 7, 9), (1, "S", 1, 0, 1, 0, 0, 1), (2, "S", 1, 1, 0, 0, 1, 0))


def test_game_type_summary(spark):
    schedule = spark.createDataFrame([(1, "R"), (2, "R"), (3, "S"), (4, "X")], "game_pk bigint, game_type string")
    latest = spark.createDataFrame([(1,), (1,), (2,), (9,)], "game_pk bigint")
    types = spark.createDataFrame([("R", "Regular"), ("S", "Spring")], "id string, description string")
    assert rows(reports.game_type_summary(schedule, latest, types)) == once(
        ("R", "Regular", 2, 3), ("S", "Spring", 1, 0), ("X", None, 1, 0))


def test_latest_lines_and_orphans(spark, daily):
    latest = reports.latest_box_scores(daily)
    assert rows(latest, "game_pk", "player_id", "batting_hits") == once((1, 7, 2), (1, 8, 3), (9, 7, 4))
    schedule = spark.createDataFrame([(1,), (None,)], "game_pk bigint")
    assert rows(checks.orphan_box_scores(latest, schedule), "game_pk", "player_id") == once((9, 7))


def test_payload_corrections_ignore_repeats(daily):
    got = checks.payload_corrections(daily).collect()
    assert [tuple(r) for r in got] == [
        (1, 7, 2, ts("2024-04-02 06:00:00"), ts("2024-04-03 06:00:00"), ["batting_hits"])]


def test_daily_ingest_audit(daily):
    columns = ("partition_key", "rows", "games", "players", "repeated_rows", "unscheduled_rows")
    assert rows(checks.daily_ingest_audit(daily), *columns) == once(
        ("2024-04-02", 5, 2, 2, 1, 1), ("2024-04-03", 2, 1, 2, 0, 0))


def test_hot_keys(daily):
    hot = checks.hot_keys(daily, {"game": "game_pk", "player": "player_id"}, 0.5)
    assert rows(hot) == once(("game", 1, 6))


def test_schedule_changes(spark):
    loads = [(1, "2024-04-01 18:00:00", 1), (1, None, 2), (1, "2024-04-05 18:00:00", 3),
             (2, "2024-04-01 18:00:00", 1), (2, "2024-04-01 18:00:00", 2), (None, "2024-04-01 18:00:00", 1)]
    staged = spark.createDataFrame([(game, ts(start), ts(f"2024-03-0{day} 06:00:00"), f"2024-03-0{day}")
                                    for game, start, day in loads],
                                   "game_pk bigint, game_date timestamp_ntz, load_time timestamp_ntz, partition_key string")
    columns = ("game_pk", "first_game_date", "final_game_date", "date_count", "load_count")
    assert rows(checks.schedule_changes(staged), *columns) == once(
        (1, ts("2024-04-01 18:00:00"), ts("2024-04-05 18:00:00"), 2, 3))


def test_unmapped_players(spark):
    players = spark.createDataFrame([(1, 7), (2, 7), (3, None), (4, 9)], "fantasy_id bigint, pro_id bigint")
    assert rows(checks.unmapped_players(players)) == once(
        (3, None, "no_pro_id", None), (1, 7, "shared_pro_id", 2), (2, 7, "shared_pro_id", 2))


def test_roster_intervals_that_leave_gaps_or_overlap(spark):
    day = lambda text: ts(f"2024-{text} 00:00:00")
    roster = spark.createDataFrame(
        [(1, day("01-01"), day("02-01")), (1, day("02-01"), day("03-01")), (1, day("03-05"), day("04-01")),
         (2, day("01-01"), day("03-01")), (2, day("02-01"), day("04-01")), (3, day("01-01"), day("01-01")), (None, day("01-01"), day("01-01"))],
        "player_id bigint, effective_date timestamp_ntz, expiration_date timestamp_ntz")
    assert rows(checks.roster_interval_check(roster), "player_id", "effective_date", "issue") == once(
        (1, day("02-01"), "gap"), (2, day("01-01"), "overlap"), (3, day("01-01"), "empty"))
