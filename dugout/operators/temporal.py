"""Point-in-time (as-of range) join of facts to a type-2 history.

``point_in_time_join`` keeps every fact and adds the history rows of the same
key whose half-open interval ``[start, end)`` contains the fact's timestamp.
A plain equi-join on the key compares each fact with *all* intervals of its
key, which is quadratic for a key with a long, busy history. Here both sides
also carry a month bin: a fact gets the bin of its timestamp, an interval is
copied into every bin it overlaps, and the join is on ``(key, bin)`` with the
range test as a residual. Bins are clamped to the facts' months; clamping is
monotone, so a fact's bin always lies within each containing interval's bin
range and no match is lost, while open sentinel bounds (year 1900 or 9999)
cost at most ``hi - lo + 1`` copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.timestamps import month_index


def _clamp(c: Column, lo: int, hi: int) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def month_range(facts: DataFrame, ts: str) -> tuple[int, int]:
    """The first and last month in which facts lie. A history's own dates are
    no guide: one wrong date far away would copy open intervals into every
    month up to it."""
    lo, hi = facts.agg(F.min(month_index(ts)), F.max(month_index(ts))).first()
    return (0, 0) if lo is None else (lo, hi)


def _days(c: Column) -> Column:
    return F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date"))


def _month_days(bin_col: Column) -> tuple[Column, Column]:
    first = F.make_date((bin_col / 12).cast("int"), (bin_col % 12 + 1).cast("int"), F.lit(1))
    return _days(first), _days(F.last_day(first))


def point_in_time_join(facts: DataFrame, history: DataFrame, key: str, ts: str,
                       start: str, end: str,
                       bounds: tuple[int, int] | None = None,
                       history_key: str | None = None,
                       hot_intervals: int = 256) -> DataFrame:
    """Left join: each fact with every ``history`` row of the same key and
    ``start <= ts < end``; a fact with no match, a NULL key or a NULL ``ts``
    appears once with NULL history columns.

    A (key, month) bin holding more than ``hot_intervals`` intervals is
    refined into day sub-bins, so a key with a very busy month is split
    further; other bins keep one sub-bin. The hot bins form a small table
    that the facts are tagged from.

    History columns keep their names except ``history_key``, which is
    dropped; callers select and order the result."""
    hkey = history_key or key
    lo, hi = bounds if bounds is not None else month_range(facts, ts)
    hist_cols = [c for c in history.columns if c != hkey]
    binned = (history
              .where(F.col(hkey).isNotNull() & (F.col(start) < F.col(end)))
              .withColumn("_bin", F.explode(F.sequence(
                  _clamp(month_index(start), lo, hi),
                  _clamp(month_index(end), lo, hi))))
              .select(F.col(hkey).alias("_h_key"), "_bin", *hist_cols))
    hot = (binned.groupBy("_h_key", "_bin").agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > hot_intervals)
           .select(F.col("_h_key").alias("_hot_key"), F.col("_bin").alias("_hot_bin"),
                   F.lit(True).alias("_hot")))

    tagged_hist = binned.join(hot, (binned["_h_key"] == hot["_hot_key"])
                              & (binned["_bin"] == hot["_hot_bin"]), "left")
    first_day, last_day = _month_days(F.col("_bin"))
    refined = tagged_hist.select(
        "_h_key", "_bin", *hist_cols,
        F.explode(F.when(F.col("_hot").isNotNull(), F.sequence(
            F.least(F.greatest(_days(F.col(start)), first_day), last_day),
            F.least(F.greatest(_days(F.col(end)), first_day), last_day)))
            .otherwise(F.array(F.lit(-1)))).alias("_sub"))

    tagged = facts.withColumn("_f_bin", _clamp(month_index(ts), lo, hi))
    tagged = tagged.join(hot, (tagged[key] == hot["_hot_key"])
                         & (tagged["_f_bin"] == hot["_hot_bin"]), "left")
    f_first, f_last = _month_days(F.col("_f_bin"))
    tagged = tagged.withColumn(
        "_f_sub", F.when(F.col("_hot").isNotNull(),
                         F.least(F.greatest(_days(F.col(ts)), f_first), f_last))
        .otherwise(F.lit(-1))).drop("_hot_key", "_hot_bin", "_hot")
    cond = ((tagged[key] == refined["_h_key"])
            & (tagged["_f_bin"] == refined["_bin"])
            & (tagged["_f_sub"] == refined["_sub"])
            & (refined[start] <= tagged[ts]) & (tagged[ts] < refined[end]))
    joined = tagged.join(refined, cond, "left")
    return joined.drop("_h_key", "_bin", "_sub", "_f_bin", "_f_sub")
