"""Scalar column expressions: null tokens, ids, labels, keys and scoring."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in loaded CSV and all-text tables.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None",
               "<NA>", "#N/A")

# Tokens that a text round trip of a table writes for a missing value.
TEXT_NULL_TOKENS = ("nan", "None", "<NA>", "NaT", "")

# Placeholder used for a NULL part of a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

POINTS_TYPE = "decimal(18,4)"
COUNT_AS_DECIMAL = "decimal(18,3)"

# Fantasy scoring: (box-score column, points per unit, output column), in the
# order the point columns appear in scored tables.
SCORING_WEIGHTS = (
    ("batting_at_bats", "-1.0", "ab_points"),
    ("batting_hits", "5.6", "h_points"),
    ("batting_doubles", "2.9", "doubles_points"),
    ("batting_triples", "5.7", "triples_points"),
    ("batting_home_runs", "9.4", "home_runs_points"),
    ("batting_base_on_balls", "3.0", "walks_points"),
    ("batting_hit_by_pitch", "3.0", "hits_by_pitch_points"),
    ("batting_stolen_bases", "1.9", "stolen_bases_points"),
    ("batting_caught_stealing", "-2.8", "caught_stealing_points"),
    ("pitching_innings_pitched", "5.0", "innings_pitched_points"),
    ("pitching_strike_outs", "2.0", "strikeouts_points"),
    ("pitching_base_on_balls", "-3.0", "walks_pitched_points"),
    ("pitching_hit_batsmen", "-3.0", "hit_batsmen_points"),
    ("pitching_home_runs", "-13.0", "home_runs_allowed_points"),
    ("pitching_saves", "5.0", "saves_points"),
    ("pitching_holds", "4.0", "holds_points"),
)
POINT_COLUMNS = tuple(out for _, _, out in SCORING_WEIGHTS)

# Transaction rules. Matching is exact and case-sensitive.
ADD_TYPES = ("add", "add (C)")
CUT_TYPES = ("cut", "cut (C)")
MOVE_TYPE = "move"
INCREASE_TYPE = "increase"
KNOWN_TYPES = ADD_TYPES + CUT_TYPES + (MOVE_TYPE, INCREASE_TYPE)

# Defaults of the ownership history.
FREE_AGENT_TEAM_ID = -999
FREE_AGENT_TEAM_NAME = "FA"
LISTED_START = "1900-01-01 00:00:00"
JOURNEY_START = "1901-01-01 00:00:00"
OPEN_END = "9999-12-31 00:00:00"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """The value, or NULL when it equals one of ``tokens`` exactly."""
    v = col_of(c)
    return F.when(v.isin(*tokens), F.lit(None).cast("string")).otherwise(v)


def whole_number(c: Column | str) -> Column:
    """Text of digits only read as a BIGINT, else NULL."""
    v = col_of(c)
    return F.when(v.rlike(r"^[0-9]+$"), v.try_cast("bigint"))


def integer_from_text(c: Column | str, target: str = "bigint") -> Column:
    """Numeric text to an integer type; ``'7.0'`` gives 7, junk gives NULL.

    A failing cast costs many times a good one, so text with a point isn't tried as an integer."""
    v = col_of(c)
    direct = F.when(~v.contains("."), v.try_cast(target))
    via_decimal = v.try_cast("decimal(38,6)")
    integral = F.when(via_decimal == F.floor(via_decimal),
                      via_decimal.try_cast(target))
    return F.coalesce(direct, integral)


def split_list(c: Column | str, sep: str = "/") -> Column:
    """Split text at every ``sep``; parts kept exactly, NULL stays NULL."""
    import re

    return F.split(col_of(c), re.escape(sep), -1)


def concat_label(*parts: Column | str) -> Column:
    """Join parts with no separator, NULL parts as empty text."""
    return F.concat_ws("", *[col_of(p).cast("string") for p in parts])


def season_label(season: Column | str, number: Column | str) -> Column:
    """``season.number``; a NULL side is empty text but the dot stays."""
    return concat_label(season, F.lit("."), number)


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 of the values as text joined by ``-``, NULL as a placeholder."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit(SURROGATE_NULL))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def points_of(count: Column | str, weight: str) -> Column:
    """Exact decimal points of one statistic; NULL stays NULL."""
    amount = col_of(count).try_cast(COUNT_AS_DECIMAL)
    return (amount * F.lit(Decimal(weight))).cast(POINTS_TYPE)


def point_columns() -> list[Column]:
    """The sixteen point columns, named, in scoring order."""
    return [points_of(src, w).alias(out) for src, w, out in SCORING_WEIGHTS]


def null_safe_total(cols) -> Column:
    """Row-wise sum with NULL as 0, as exact points."""
    total = None
    for c in cols:
        term = F.coalesce(col_of(c), F.lit(Decimal("0")).cast(POINTS_TYPE))
        total = term if total is None else total + term
    return total.cast(POINTS_TYPE)


def line_points() -> Column:
    """Total fantasy points of one box-score line, NULL statistics as 0."""
    return null_safe_total([points_of(src, w) for src, w, _ in SCORING_WEIGHTS])


def signed_quantity(type_col: Column | str) -> Column:
    """Roster-count change of a transaction type."""
    t = col_of(type_col)
    return (F.when(t.isin(*ADD_TYPES, MOVE_TYPE), F.lit(1))
            .when(t.isin(*CUT_TYPES), F.lit(-1))
            .otherwise(F.lit(0))).cast("int")


def signed_amount(type_col: Column | str, amount: Column | str,
                  previous_amount: Column | str) -> Column:
    """Salary change of a transaction type; an increase is measured against
    the previous amount."""
    t, a, p = col_of(type_col), col_of(amount), col_of(previous_amount)
    return (F.when(t.isin(*ADD_TYPES, MOVE_TYPE), a)
            .when(t.isin(*CUT_TYPES), -a)
            .when(t == INCREASE_TYPE, a - p)
            .otherwise(F.lit(0))).cast("bigint")


def ts_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def canonical_key(c: Column | str) -> Column:
    """A numeric key as integer text: ``'7.0'`` and ``7`` both give ``'7'``;
    text that is not a whole number gives NULL."""
    v = col_of(c).cast("string")
    as_decimal = v.try_cast("decimal(38,6)")
    whole = F.when(as_decimal == F.floor(as_decimal), as_decimal.try_cast("bigint"))
    return whole.cast("string")


def fill_defaults(df, defaults: dict[str, object]):
    """Replace NULLs of the named columns by typed defaults (other columns,
    and columns absent from ``defaults``, are left as they are)."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c]))
                           for c, v in defaults.items() if c in types})
