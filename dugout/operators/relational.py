"""General relational operators: latest row per key, unions, enrichment.

"Latest per key" is ``row_number() = 1`` over the key. Rows are dealt out by key
first. Otherwise Spark would look for the best rows within each scan task too, and for that
sort all rows of a file's row group, however large, at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str],
                   break_ties: bool = True, tie_columns: list[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` (NULL forms a group): the row with the
    greatest ``order_by`` tuple. With ``break_ties``, rows tied on it are
    decided by the greatest values of ``tie_columns`` (default: every column,
    in order; NULL lowest), so the choice never depends on the order rows
    arrive in. Naming fewer tie columns lets unused columns be pruned."""
    order = [F.col(c).desc_nulls_last() for c in order_by]
    if break_ties:
        order += [F.col(c).desc_nulls_last() for c in (tie_columns or df.columns)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.repartition(*keys).withColumn("_latest", F.row_number().over(w))
            .where(F.col("_latest") == 1).drop("_latest"))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Append by column name, NULL-filling missing columns, keeping repeats."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Append by position and remove duplicate rows, within branches too."""
    return reduce(lambda a, b: a.union(b), dfs).distinct()


def merge_with_suffixes(left: DataFrame, right: DataFrame, on: str,
                        suffixes: tuple[str, str] = ("_x", "_y"),
                        how: str = "left") -> DataFrame:
    """Join on ``on`` with NULL keys matching each other; other columns
    present on both sides get ``suffixes``."""
    clash = [c for c in left.columns if c in right.columns and c != on]
    l2 = left.select(*[F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c)
                       for c in left.columns])
    r2 = right.select(*[F.col(c).alias(c + suffixes[1]) if c in clash
                        else (F.col(c).alias("_r_key") if c == on else F.col(c))
                        for c in right.columns])
    joined = l2.join(r2, l2[on].eqNullSafe(r2["_r_key"]), how)
    return joined.drop("_r_key")


def sample_head(df: DataFrame, order_by: list[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows under an explicit order: a repeatable preview."""
    return df.orderBy(*order_by).limit(n)


def project(df: DataFrame, exclude=(), add: dict[str, Column] | None = None) -> DataFrame:
    """Every column but ``exclude``, with ``add`` appended at the end (an
    added name replaces the column of that name)."""
    add = add or {}
    keep = [c for c in df.columns if c not in set(exclude) and c not in add]
    return df.select(*keep, *[expr.alias(name) for name, expr in add.items()])


def drop_null_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose ``cols`` are all non-NULL; empty text is not NULL."""
    return df.dropna(subset=cols)


def filter_by_type(df: DataFrame, col: str, values, negate: bool = False) -> DataFrame:
    """Rows whose ``col`` is (or with ``negate`` is not) one of ``values``;
    a NULL value passes neither test."""
    c = F.col(col)
    cond = ~c.isin(*values) if negate else c.isin(*values)
    return df.where(c.isNotNull() & cond)
