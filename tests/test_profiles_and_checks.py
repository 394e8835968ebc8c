"""Profiles, approximate reports and identity clusters against exact or
brute-force versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import duck
from dugout import jobs
from dugout.operators import profile
from dugout.pipeline import League
from dugout.session import run_dir
from dugout.plans import checks
from dugout.plans.sql_statements import standalone


@pytest.fixture(scope="module")
def lg(spark, small_dir):
    return League(spark, small_dir, name="test-profiles")


def test_describe_numeric_matches_duckdb(lg, small_dir):
    got = {r.column: r for r in profile.describe_numeric(lg.staged_box_scores).collect()}
    con = duck(small_dir)
    con.execute(f"CREATE VIEW daily_box_scores AS {standalone('daily_box_scores')}")
    cols = profile.integer_columns(lg.staged_box_scores)
    assert set(got) == set(cols)
    for c in cols:
        want = con.sql(
            f"SELECT count({c}), avg({c}), stddev_samp({c}), min({c}), "
            f"quantile_cont({c}, 0.25), quantile_cont({c}, 0.5), quantile_cont({c}, 0.75), "
            f"max({c}) FROM daily_box_scores").fetchall()[0]
        r = got[c]
        assert r["count"] == want[0]
        for name, w in zip(["mean", "std", "min", "p25", "p50", "p75", "max"], want[1:]):
            if w is None:
                assert r[name] is None, (c, name)
            else:
                assert r[name] == pytest.approx(float(w), rel=1e-9, abs=1e-9), (c, name)


def test_describe_numeric_small_cases(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, None), (4, 5)], "a int, b int")
    got = {r.column: r for r in profile.describe_numeric(df).collect()}
    assert got["a"].p50 == 2.5 and got["a"].p25 == 1.75 and got["a"].p75 == 3.25
    assert got["b"]["count"] == 1 and got["b"].std is None and got["b"].p50 == 5.0
    empty = spark.createDataFrame([(None,)], "c int")
    row = profile.describe_numeric(empty).collect()[0]
    assert row["count"] == 0 and row.mean is None and row.p50 is None


def test_describe_text_ties_and_empty(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None),
                                ("c", None)], "x string, y string")
    got = {r.column: r for r in profile.describe_text(df).collect()}
    assert (got["x"]["count"], got["x"].unique, got["x"].top, got["x"].freq) == (5, 3, "a", 2)
    assert (got["y"]["count"], got["y"].unique, got["y"].top, got["y"].freq) == (0, 0, None, None)


def test_describe_text_matches_duckdb(lg, small_dir):
    got = {r.column: r for r in profile.describe_text(lg.staged_schedule).collect()}
    con = duck(small_dir)
    con.execute(f"CREATE VIEW daily_schedule AS {standalone('daily_schedule')}")
    for c in profile.text_columns(lg.staged_schedule):
        cnt, uniq = con.sql(f"SELECT count({c}), count(DISTINCT {c}) FROM daily_schedule").fetchall()[0]
        top = con.sql(f"SELECT {c}, count(*) n FROM daily_schedule WHERE {c} IS NOT NULL "
                      f"GROUP BY 1 ORDER BY n DESC, {c} ASC LIMIT 1").fetchall()
        r = got[c]
        assert (r["count"], r.unique) == (cnt, uniq), c
        if top:
            assert (r.top, r.freq) == (top[0][0], top[0][1]), c


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_identity_clusters_equal_union_find(spark, data_root, which):
    import os

    if not os.path.isdir(f"{data_root}/{which}"):
        pytest.skip("table copy absent")
    players = League(spark, f"{data_root}/{which}", name="test-clusters").player_list
    got = {r.fantasy_id: (r.cluster_id, r.size) for r in checks.identity_clusters(players, run_dir(spark, "test")).collect()}
    rows = players.select("fantasy_id", "pro_id", "site_id").collect()
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    owner = {}
    for i, r in enumerate(rows):
        for key in (("p", r.pro_id), ("s", r.site_id)):
            if key[1] is None:
                continue
            if key in owner:
                parent[find(i)] = find(owner[key])
            else:
                owner[key] = i
    members = {}
    for i in range(len(rows)):
        members.setdefault(find(i), []).append(i)
    want = {}
    for idx in members.values():
        ids = [rows[i].fantasy_id for i in idx if rows[i].fantasy_id is not None]
        for i in idx:
            if rows[i].fantasy_id is not None:
                want[rows[i].fantasy_id] = (min(ids), len(idx))
    assert got == want


def test_approx_distinct_within_five_percent(spark, small_dir, lg):
    got = {r.partition_key: r.players for r in
           jobs.approx_distinct_players_per_day(spark, small_dir).collect()}
    exact = {r.partition_key: r.n for r in lg.daily_box_scores.groupBy("partition_key")
             .agg(F.count_distinct("player_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, day


def test_approx_percentiles_rank_error(spark, small_dir, lg):
    got = {r.season: r for r in jobs.approx_points_percentiles(spark, small_dir).collect()}
    lines = lg.lines.where("season IS NOT NULL").select("season", F.col("points").cast("double"))
    by_season = {}
    for r in lines.collect():
        by_season.setdefault(r.season, []).append(r.points)
    assert got.keys() == by_season.keys()
    for season, values in by_season.items():
        values.sort()
        n = len(values)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[season][name]
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (season, name)


def test_identity_clusters_follow_a_long_chain(spark):
    # made-up registry rows: row i shares a pro id with i+1 when i is even and
    # a site id when i is odd, so all rows form one chain
    rows = []
    for i in range(200):
        pro = 500 + i // 2 if i % 2 == 0 else 500 + (i - 1) // 2
        site = f"s{(i + 1) // 2}"
        rows.append((1000 + i, pro, site))
    rows.append((2000, None, None))
    players = spark.createDataFrame(rows, "fantasy_id bigint, pro_id bigint, site_id string")
    got = {r.fantasy_id: (r.cluster_id, r.size) for r in checks.identity_clusters(players, run_dir(spark, "test")).collect()}
    assert all(got[1000 + i] == (1000, 200) for i in range(200))
    assert got[2000] == (2000, 1)


def test_describe_timestamps_matches_duckdb(lg, small_dir):
    con = duck(small_dir)
    con.execute(f"CREATE VIEW daily AS {standalone('daily_box_scores')}")
    got = {r.column: r for r in profile.describe_timestamps(lg.staged_box_scores).collect()}
    assert set(got) == {"game_date", "load_time"}
    for column, r in got.items():
        want = con.sql(f"""SELECT count(v), make_timestamp(CAST(sum(v)::HUGEINT // count(v) AS BIGINT)), make_timestamp(min(v)),
            {", ".join(f"make_timestamp(CAST(floor(quantile_cont(v::DOUBLE, {p})) AS BIGINT))" for _, p in profile.QUARTILES)},
            make_timestamp(max(v)) FROM (SELECT epoch_us({column}) AS v FROM daily)""").fetchall()
        assert [tuple(r)[1:]] == want


def test_describe_timestamps_small_cases(spark):
    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 10), None), (dt.datetime(1969, 12, 31, 11), None), (None, None)],
                               "t timestamp_ntz, none timestamp_ntz")
    got = {r.column: tuple(r)[1:] for r in profile.describe_timestamps(df).collect()}
    at = lambda minute: dt.datetime(1969, 12, 31, 10, minute)
    assert got == {"t": (2, at(30), at(0), at(15), at(30), at(45), dt.datetime(1969, 12, 31, 11)), "none": (0, *[None] * 6)}
    assert profile.describe_timestamps(df.select(F.lit(1).alias("x"))).count() == 0


def test_stored_id_bitmaps_add_up(spark):
    """Ids made up on both sides of a bucket's border, below zero and far off."""
    rows = [(day, i) for day, ids in {"a": [1, 1, 32768, 32769, -5], "b": [1, 32769, 2 ** 50, None], "c": [None]}.items() for i in ids]
    bitmaps = profile.id_bitmaps(spark.createDataFrame(rows, "day string, id bigint"), "id", ["day"])
    assert dict(profile.count_ids(bitmaps, ["day"]).collect()) == {"a": 4, "b": 3}
    assert profile.count_ids(bitmaps, []).first()[0] == 5
    assert profile.count_ids(bitmaps.limit(0), []).first()[0] == 0


def test_distinct_ids_by_month(spark, small_dir, lg):
    month = F.substring("partition_key", 1, 7)
    want = lg.staged_box_scores.groupBy(month.alias("month")).agg(F.count_distinct("player_id"), F.count_distinct("game_pk"))
    whole = lg.staged_box_scores.agg(F.count_distinct("player_id"), F.count_distinct("game_pk")).first()
    got = jobs.distinct_ids_by_month(spark, small_dir).collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in want.collect()} | {(None, *whole)}


def test_table_profile(spark, small_dir, lg):
    staged = lg.staged_box_scores
    got = jobs.table_profile(spark, small_dir).collect()
    assert [(r.row_count, r.column_count, r.column_names) for r in got] == [(staged.count(), len(staged.columns), staged.columns)]
    assert got[0].player_count == staged.where("player_id IS NOT NULL").select("player_id").distinct().count()
    assert got[0].game_count == staged.where("game_pk IS NOT NULL").select("game_pk").distinct().count()


def test_player_information_keeps_every_searched_player(spark, small_dir):
    info = spark.read.parquet(f"{small_dir}/player_info.parquet")
    registry = {int(r.fantasy_id): r for r in spark.read.parquet(f"{small_dir}/player_universe.parquet").collect()
                if r.fantasy_id and r.fantasy_id.isdigit()}
    got = jobs.player_information(spark, small_dir).collect()
    assert len(got) == info.count()
    for r in got:
        known = registry.get(r.fantasy_id)
        assert r.positions_y == (known and known.fantasy_positions)


def test_model_build_counts_every_table(spark, data_root):
    source = f"{data_root}/sf0.001"
    models = League(spark, source, name="test-counts")
    counts = dict(jobs.league_model_build(spark, source).collect())
    assert set(counts) == set(jobs.MODEL_ORDER)
    assert all(counts[name] == getattr(models, name).count() for name in jobs.MODEL_ORDER)
