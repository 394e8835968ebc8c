"""Ordered operations per key that stay balanced when one key is hot.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so
a key holding a third of the table becomes a single straggler. These
operators split each key into buckets that respect the order (days or
months of a timestamp, or groups of tied rows split by further columns), compute within buckets, and stitch the buckets together
with a per-bucket summary table whose window runs over at most one row per
bucket of a key.

Keys may be NULL. Each key column is carried as a pair (value or a default,
is-NULL flag), so that windows, aggregates and joins all partition on the
same plain columns: the wide rows are shuffled once, and only the small
summary table moves again.

An order is a list of ``(column, direction, nulls)`` with direction
``"asc"``/``"desc"`` and nulls ``"first"``/``"last"``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

Order = list[tuple[str, str, str]]

# Bucket given to rows whose bucketing timestamp is NULL; sorts after all.
NULL_BUCKET = 10 ** 9

# A key of so many rows is split, and so many keys at most.
HOT_ROWS, HOT_KEYS = 1_000_000, 10_000


def sort_exprs(order: Order, prefix: str = "") -> list[Column]:
    out = []
    for name, direction, nulls in order:
        c = F.col(prefix + name)
        if direction == "asc":
            out.append(c.asc_nulls_first() if nulls == "first" else c.asc_nulls_last())
        else:
            out.append(c.desc_nulls_first() if nulls == "first" else c.desc_nulls_last())
    return out


def month_bucket(ts: str) -> Column:
    """Months since year 0 of ``ts``; NULL timestamps after every month.

    Valid for orders whose first term is ``ts`` ascending, NULL last."""
    c = F.col(ts)
    return F.coalesce(F.year(c) * 12 + F.month(c) - 1, F.lit(NULL_BUCKET))


def day_bucket(ts: str) -> Column:
    """Days since 1970-01-01 of ``ts``; NULL timestamps after every day.

    Valid for orders whose first term is ``ts`` ascending, NULL last. Finer
    than months, so one key's busy month is split further, while the
    summary window of a key still spans at most one row per day."""
    c = F.col(ts)
    return F.coalesce(F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")),
                      F.lit(NULL_BUCKET))


def latest_day_bucket(ts: str) -> Column:
    """Days before 1970-01-01 of ``ts``; NULL timestamps after every day.

    Valid for orders whose first term is ``ts`` descending, NULL last."""
    return F.when(F.col(ts).isNotNull(), -day_bucket(ts)).otherwise(NULL_BUCKET)


def _default(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.TimestampNTZType,)):
        return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    if isinstance(dtype, T.TimestampType):
        return F.lit("1970-01-01 00:00:00").cast("timestamp")
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def with_key_pairs(df: DataFrame, cols: list[str], tag: str) -> tuple[DataFrame, list[str]]:
    """Add (value-or-default, is-NULL) columns for ``cols``; equal pairs mean
    equal keys with NULL equal to NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names, exprs = [], {}
    for i, c in enumerate(cols):
        v, n = f"_{tag}{i}v", f"_{tag}{i}n"
        exprs[v] = F.coalesce(F.col(c), _default(types[c]))
        exprs[n] = F.col(c).isNull()
        names += [v, n]
    return df.withColumns(exprs), names


def _join_on(left: DataFrame, right: DataFrame, cols: list[str], how: str) -> DataFrame:
    """Equi-join on same-named columns, keeping the left copies."""
    renamed = right.select(*[F.col(c).alias(f"{c}__r") if c in cols else F.col(c)
                             for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c] == renamed[f"{c}__r"] for c in cols])
    return left.join(renamed, cond, how).drop(*[f"{c}__r" for c in cols])


def neighbours(df: DataFrame, keys: list[str], order: Order, bucket: Column,
               prev: dict[str, str] | None = None,
               nxt: dict[str, str] | None = None) -> DataFrame:
    """Add columns from the previous (``prev``) and next (``nxt``) row of the
    same key under ``order``; NULL at the ends. ``bucket`` must not decrease
    along ``order`` within a key.

    ``prev``/``nxt`` map an output name to the source column."""
    prev, nxt = prev or {}, nxt or {}
    srcs = sorted(set(prev.values()) | set(nxt.values()))
    x, kp = with_key_pairs(df.withColumn("_bkt", bucket), keys, "k")
    part = kp + ["_bkt"]
    w = Window.partitionBy(*part).orderBy(*sort_exprs(order))
    x = (x.withColumn("_rn", F.row_number().over(w))
         .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*part))))
    for out, src in prev.items():
        x = x.withColumn(out, F.lag(src).over(w))
    for out, src in nxt.items():
        x = x.withColumn(out, F.lead(src).over(w))

    edge = F.struct(*[F.col(s) for s in srcs])
    summary = (x.where((F.col("_rn") == 1) | (F.col("_rn") == F.col("_n")))
               .groupBy(*part)
               .agg(F.min_by(edge, F.col("_rn")).alias("_first"),
                    F.max_by(edge, F.col("_rn")).alias("_last")))
    ws = Window.partitionBy(*kp).orderBy("_bkt")
    summary = summary.select(*part, F.lag("_last").over(ws).alias("_prev_last"),
                             F.lead("_first").over(ws).alias("_next_first"))
    y = _join_on(x, summary, part, "left")
    fixes = {}
    for out, src in prev.items():
        fixes[out] = F.when(F.col("_rn") == 1, F.col("_prev_last")[src]).otherwise(F.col(out))
    for out, src in nxt.items():
        fixes[out] = F.when(F.col("_rn") == F.col("_n"),
                            F.col("_next_first")[src]).otherwise(F.col(out))
    y = y.withColumns(fixes)
    return y.select(*df.columns, *prev.keys(), *nxt.keys())


def row_numbers(df: DataFrame, keys: list[str], order: Order, out: str, bucket: Column,
                spread: list[str], hot_rows: int = HOT_ROWS) -> DataFrame:
    """Add ``out``: 1, 2, ... per key under ``order``; rows tied on every
    order column are numbered consecutively in an unspecified order.

    The wide rows are read and shuffled once. Most keys are numbered by one
    window. A hot key, of at least ``hot_rows`` rows, is split into groups of equal order and
    ``spread`` columns; the latter split ties of many rows, as the landing day
    splits a game that is fetched again and again. The numbers of a group start after a
    running total of the sizes of earlier ones, counted from these columns alone.
    Only the HOT_KEYS greatest keys can be hot; any other has less than that share of
    the rows. ``bucket`` must not decrease along ``order`` within a key."""
    order_cols = [name for name, _, _ in order]
    x, kp = with_key_pairs(df, keys, "g")
    hot = (x.groupBy(*kp).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= hot_rows)
           .orderBy(F.desc("_rows")).limit(HOT_KEYS).select(*kp, F.lit(True).alias("_hot")))
    x = _join_on(x, F.broadcast(hot), kp, "left")
    paired, op = with_key_pairs(x, order_cols + spread, "o")
    x = paired.withColumn("_part", F.when(F.col("_hot"), F.struct(*op))).drop(*op)
    group = kp + ["_part"]
    local = x.withColumn("_local", F.row_number().over(Window.partitionBy(*group).orderBy(*sort_exprs(order))))
    sizes = x.where("_hot").groupBy(*group, *keys, *order_cols, *spread).agg(F.count(F.lit(1)).alias("_size"))
    upto = running_totals(sizes, keys, order + [(c, "asc", "last") for c in spread], bucket, {"_upto": "_size"})
    joined = _join_on(local, upto.select(*group, (F.col("_upto") - F.col("_size")).alias("_offset")), group, "left")
    number = F.coalesce("_offset", F.lit(0)) + F.col("_local")
    return joined.select(*df.columns, number.cast("bigint").alias(out))


def running_totals(df: DataFrame, keys: list[str], order: Order, bucket: Column,
                   sums: dict[str, str]) -> DataFrame:
    """Add cumulative sums (NULL as 0) of ``sums`` columns per key up to and
    including each row under ``order``; rows tied on the order get each
    other's values, as a range frame would."""
    x, kp = with_key_pairs(df.withColumn("_bkt", bucket), keys, "k")
    part = kp + ["_bkt"]
    w_local = (Window.partitionBy(*part).orderBy(*sort_exprs(order))
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    for out, src in sums.items():
        x = x.withColumn(out, F.sum(F.coalesce(F.col(src), F.lit(0))).over(w_local))
    totals = x.groupBy(*part).agg(
        *[F.sum(F.coalesce(F.col(src), F.lit(0))).alias(f"_t_{out}")
          for out, src in sums.items()])
    wk = (Window.partitionBy(*kp).orderBy("_bkt")
          .rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(
        *part, *[F.coalesce(F.sum(f"_t_{out}").over(wk), F.lit(0)).alias(f"_p_{out}")
                 for out in sums])
    y = _join_on(x, totals, part, "left")
    y = y.withColumns({out: F.col(out) + F.col(f"_p_{out}") for out in sums})
    return y.select(*df.columns, *sums.keys())
