"""Table profiles: shape, distinct keys, numeric and text summaries.

Exact quartiles need the rank of values, so ``describe_numeric`` builds a
histogram of (column, value) counts, which combines map-side, and then
cumulative counts over it. The histogram of a high-cardinality column is cut
into buckets at approximate quantiles (a mergeable sketch), so the
cumulative counts run in many tasks and are stitched exactly; the quartiles
are then read from the cumulative counts by linear interpolation between
order statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.operators.ordered import running_totals

QUARTILES = (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))


def integer_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _long_form(df: DataFrame, cols: list[str], cast: str | None) -> DataFrame:
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 (F.col(c).cast(cast) if cast else F.col(c)).alias("value"))
        for c in cols]))
    return df.select(pairs.alias("_p")).select("_p.column", "_p.value")


def table_shape(df: DataFrame, distinct: dict[str, str] | None = None) -> DataFrame:
    """One row: row and column counts, column names, and exact distinct
    non-NULL counts of the ``distinct`` columns (output name -> column)."""
    distinct = distinct or {}
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        *[F.count_distinct(c).alias(out) for out, c in distinct.items()])


def describe_numeric(df: DataFrame, cols: list[str] | None = None,
                     sketch_points: int = 64) -> DataFrame:
    """Per integer column: count, mean, sample std (NULL below two values),
    min, interpolated p25/p50/p75, max. Empty columns give count 0."""
    cols = cols or integer_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column string, count bigint, mean double, std double, min double, "
                "p25 double, p50 double, p75 double, max double")
    moments = df.agg(*[
        F.struct(F.count(c).alias("count"), F.avg(c).cast("double").alias("mean"),
                 F.stddev_samp(c).cast("double").alias("std"),
                 F.min(c).cast("double").alias("min"),
                 F.max(c).cast("double").alias("max")).alias(c) for c in cols])
    moments = moments.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`.*")) for c in cols])).alias("m")
    ).select("m.*")

    out = moments.join(_quartiles(_long_form(df, cols, "double"), sketch_points), "column", "left")
    return out.select("column", F.col("count").cast("bigint"), "mean", "std", "min",
                      "p25", "p50", "p75", "max")


def _quartiles(values: DataFrame, sketch_points: int) -> DataFrame:
    """Interpolated quartiles of the non-NULL ``value`` (double) per ``column``."""
    values = values.where(F.col("value").isNotNull())
    hist = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    probs = [i / sketch_points for i in range(1, sketch_points)]
    cuts = (values.groupBy("column")
            .agg(F.percentile_approx("value", probs, 1000).alias("cuts")))
    hist = hist.join(F.broadcast(cuts), "column")
    hist = hist.withColumn(
        "_qb", F.size(F.filter(F.col("cuts"), lambda c: c < F.col("value")))).drop("cuts")
    cum = running_totals(hist, ["column"], [("value", "asc", "last")],
                         F.col("_qb"), {"cum": "cnt"})
    totals = hist.groupBy("column").agg(F.sum("cnt").alias("n"))
    cum = cum.join(F.broadcast(totals), "column")

    quant = []
    for name, p in QUARTILES:
        h = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.floor(h), F.ceil(h)
        quant += [F.min(F.when(F.col("cum") > lo, F.col("value"))).alias(f"_{name}_lo"),
                  F.min(F.when(F.col("cum") > hi, F.col("value"))).alias(f"_{name}_hi"),
                  F.first(h - lo).alias(f"_{name}_f")]
    q = cum.groupBy("column").agg(*quant)
    return q.select("column", *[
        (F.col(f"_{n}_lo") + F.col(f"_{n}_f") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo")))
        .cast("double").alias(n) for n, _ in QUARTILES])


def describe_timestamps(df: DataFrame, sketch_points: int = 64) -> DataFrame:
    """Per timestamp column: count, mean, min, interpolated p25/p50/p75 and max.
    Fractions of a microsecond are dropped, towards the earlier time. Columns
    without values give count 0 and NULL."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))]
    names = ["mean", "min", *(name for name, _ in QUARTILES), "max"]
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column string, count bigint, " + ", ".join(f"{name} timestamp_ntz" for name in names))
    micros = df.select(*(F.unix_micros(F.col(c).cast("timestamp")).alias(c) for c in cols))
    values = _long_form(micros, cols, None)
    total, count = F.sum(F.col("value").cast("decimal(20,0)")), F.count("value")
    whole = total - F.pmod(total, count.cast("decimal(20,0)"))
    moments = values.groupBy("column").agg(
        count.alias("count"), F.when(count > 0, whole / F.greatest(count, F.lit(1))).cast("bigint").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    found = moments.join(_quartiles(values.withColumn("value", F.col("value").cast("double")), sketch_points), "column", "left")
    return found.select("column", "count", *(
        F.timestamp_micros(F.floor(name)).cast("timestamp_ntz").alias(name) for name in names))


def id_bitmaps(df: DataFrame, column: str, by: list[str]) -> DataFrame:
    """The distinct non-NULL integer ids of ``column`` in each group of ``by`` as
    bitmaps, one for each ``bucket`` of 32,768 ids that occur. Stored bitmaps count
    ids exactly, and those of several groups can be counted together without reading ``df`` again.
    Made for ids given out in a row; each far-off id costs a bitmap of 4 KB."""
    return df.where(F.col(column).isNotNull()).groupBy(*by, F.bitmap_bucket_number(column).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("ids"))


def count_ids(bitmaps: DataFrame, by: list[str], out: str = "ids") -> DataFrame:
    """The number of distinct ids in the ``id_bitmaps`` of each group of ``by``, which may be coarser."""
    merged = bitmaps.groupBy(*by, "bucket").agg(F.bitmap_or_agg("ids").alias("ids"))
    return merged.groupBy(*by).agg(F.coalesce(F.sum(F.bitmap_count("ids")), F.lit(0)).alias(out))


def describe_text(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per text column: non-NULL count, distinct count, the most frequent
    value (ties to the smallest by code point) and its frequency."""
    cols = cols or text_columns(df)
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    if not cols:
        return spark.createDataFrame(
            [], "column string, count bigint, unique bigint, top string, freq bigint")
    values = _long_form(df, cols, None).where(F.col("value").isNotNull())
    hist = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    agg = hist.groupBy("column").agg(
        F.sum("cnt").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("cnt")).alias("k"), F.col("value"))).alias("top"),
        F.max("cnt").alias("freq"))
    out = names.join(agg, "column", "left")
    return out.select("column",
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                      F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
                      "top", F.col("freq").cast("bigint").alias("freq"))
