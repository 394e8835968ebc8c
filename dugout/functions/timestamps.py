"""Timestamp and partition-key expressions.

Feeds write start times and transaction dates as ISO-8601 text in several
shapes. ``parse_utc_timestamp`` accepts exactly one grammar and returns a
``TIMESTAMP_NTZ`` holding UTC, independent of the session time zone:

    yyyy-MM-dd ('T' | ' ') HH:mm:ss [ '.' 1-6 digits ] [ 'Z' | +HH:MM | -HH:MM ]

No zone means UTC. Anything else, including surrounding spaces, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)"
    r"(Z|[+-]\d{2}:\d{2})?$"
)


def parse_utc_timestamp(text: Column | str) -> Column:
    """Strictly parse ISO text to a UTC ``TIMESTAMP_NTZ``; NULL on mismatch."""
    s = F.col(text) if isinstance(text, str) else text
    ok = s.rlike(ISO_TIMESTAMP_PATTERN)
    local = F.concat(
        F.regexp_extract(s, ISO_TIMESTAMP_PATTERN, 1), F.lit("T"),
        F.regexp_extract(s, ISO_TIMESTAMP_PATTERN, 2))
    zone = F.regexp_extract(s, ISO_TIMESTAMP_PATTERN, 3)
    has_offset = (zone != "") & (zone != "Z")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(zone, 2, 2).try_cast("int")
    minutes = F.substring(zone, 5, 2).try_cast("int")
    offset = F.make_dt_interval(
        F.lit(0), sign * hours, sign * minutes, F.lit(0).cast("decimal(18,6)"))
    naive = local.try_cast("timestamp_ntz")
    utc = F.when(has_offset, naive - offset).otherwise(naive)
    return F.when(ok, utc)


def iso_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus ``.ffffff`` only when the fraction is
    non-zero; the text form used for timestamps in all-text tables."""
    c = F.col(ts) if isinstance(ts, str) else ts
    whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(c, "SSSSSS")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        micros == "000000", whole).otherwise(F.concat(whole, F.lit("."), micros))


def day_key(ts: Column | str) -> Column:
    """The ``yyyy-MM-dd`` key of the UTC day of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd")


def compact_key(day: Column | str) -> Column:
    """``yyyy-MM-dd`` key to the compact ``yyyyMMdd`` form."""
    c = F.col(day) if isinstance(day, str) else day
    return F.regexp_replace(c, "-", "")


def month_of_key(day: Column | str) -> Column:
    """First day of the month of a ``yyyy-MM-dd`` key, as a key."""
    c = F.col(day) if isinstance(day, str) else day
    return F.date_format(F.trunc(c.try_cast("date"), "month"), "yyyy-MM-dd")


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the UTC day of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("week", c).cast("date")


def month_index(ts: Column | str) -> Column:
    """Months since year 0, a monotone bin of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.year(c) * 12 + F.month(c) - 1


def try_parse_timestamp(text: Column | str, formats: list[str]) -> Column:
    """The first of ``formats`` that parses the whole text, as a
    ``TIMESTAMP_NTZ``; NULL when none does."""
    s = F.col(text) if isinstance(text, str) else text
    return F.coalesce(*[F.try_to_timestamp(s, F.lit(f)).cast("timestamp_ntz")
                        for f in formats])


def timestamps_to_iso(df):
    """Every timestamp column rewritten as ISO text (see ``iso_text``)."""
    from pyspark.sql import types as T

    return df.withColumns({f.name: iso_text(f.name) for f in df.schema.fields
                           if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))})


def filter_to_day(df, ts: str, day: str):
    """Rows whose ``ts`` falls on ``day`` (a ``yyyy-MM-dd`` column name or
    key text): ``day 00:00 <= ts < next day 00:00``."""
    d = (F.col(day) if day in df.columns else F.lit(day)).try_cast("date")
    return df.where((F.col(ts) >= d.cast("timestamp_ntz"))
                    & (F.col(ts) < F.date_add(d, 1).cast("timestamp_ntz")))


def stamp_audit(df, load_time, partition_key=None):
    """Add ``load_time`` (a timestamp, taken as a parameter so reruns can
    repeat it) and, when given, a ``partition_key`` day."""
    out = df.withColumn("load_time", F.lit(load_time).cast("timestamp_ntz"))
    if partition_key is not None:
        out = out.withColumn("partition_key", F.lit(partition_key).cast("string"))
    return out


def shift_partitions(df, offset: int = -1, column: str = "partition_key"):
    """Relabel day keys by ``offset`` days: with -1, rows of day D-1 are
    labelled D, for a step that consumes the previous day's partition."""
    shifted = F.date_format(F.date_sub(F.col(column).try_cast("date"), offset), "yyyy-MM-dd")
    return df.withColumn(column, shifted)
