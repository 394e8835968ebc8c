"""Title odds against every way in which a small made-up season can end."""

import datetime as dt
import itertools
import re
from decimal import Decimal as D

import pytest

from dugout.plans.odds import season_title_odds

CUTOFF = dt.date(2024, 8, 1)
APRIL, MAY, AUGUST, LATE = (dt.date(2024, m, d) for m, d in ((4, 1), (5, 6), (8, 5), (8, 12)))
PLAYED = [(APRIL, 1, 2, 9, 4), (APRIL, 3, 4, 5, 5), (MAY, 2, 1, 7, 3), (MAY, 3, 4, 8, 2)]
LEFT = [(AUGUST, 1, 3), (AUGUST, 2, 4), (LATE, 1, 5)]


def title_odds(spark, late_points):
    rows = [(w, h, a, D(x), D(y), h if x > y else a if y > x else None) for w, h, a, x, y in PLAYED]
    rows += [(*game, D(late_points), D(0), game[1]) for game in LEFT] + [(dt.date(2023, 4, 3), 1, 9, D(1), D(0), 1)]
    results = spark.createDataFrame(rows, "week_start date, home_team_id bigint, away_team_id bigint, home_points decimal(18,4), "
                                          "away_points decimal(18,4), winner_team_id bigint")
    return season_title_odds(results, 2024, CUTOFF)


def odds(spark, late_points):
    return {r.team_id: tuple(r) for r in title_odds(spark, late_points).collect()}


def every_ending():
    """Exact wins and odds: each outcome of the matchups left counts alike."""
    history = {t: [p for _, h, a, x, y in PLAYED for s, p in ((h, x), (a, y)) if s == t] or [0] for t in range(1, 6)}
    draws = [history[t] for _, h, a in LEFT for t in (h, a)]
    wins, titles, count = dict.fromkeys(history, 0), dict.fromkeys(history, 0), 0
    for scores in itertools.product(*draws):
        games = PLAYED + [(*game, *scores[2 * k:2 * k + 2]) for k, game in enumerate(LEFT)]
        table = {t: [0, 0, 0] for t in history}
        for _, h, a, x, y in games:
            for team, own, other in ((h, x, y), (a, y, x)):
                table[team] = [table[team][0] + (own > other) + (own == other) / 2, table[team][1] + own, table[team][2] + 1]
        finish = {t: (won / n, points) for t, (won, points, n) in table.items()}
        first = [t for t in finish if finish[t] == max(finish.values())]
        for t in history:
            wins[t] += table[t][0]
            titles[t] += (t in first) / len(first)
        count += 1
    return {t: (wins[t] / count, titles[t] / count) for t in history}


def test_odds_equal_every_ending(spark):
    got, exact = odds(spark, 1), every_ending()
    assert got.keys() == exact.keys()
    for team, (season, _, played, left, wins, title) in got.items():
        assert season == "2024" and wins == pytest.approx(exact[team][0]) and title == pytest.approx(exact[team][1], abs=0.02)
        assert (played, left) == {1: (2, 2), 5: (0, 1)}.get(team, (2, 1))
    assert sum(r[4] for r in got.values()) == pytest.approx(7) and sum(r[5] for r in got.values()) == pytest.approx(1)
    assert odds(spark, 99) == got


def test_drawn_matchups_stay_with_their_team(spark):
    plan = title_odds(spark, 1)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\((.*?), \d+\).*\n(.*)", plan)
    assert not [keys for keys, _ in dealt if "run#" in keys and "team_id#" in keys]
    assert all("WindowGroupLimit" in below for keys, below in dealt if keys.startswith("run#"))
