"""Column-name rules for the landed feeds and extracts.

Two rules are in use. Feed columns (schedule and box scores) follow the
snake-case rule, which also removes the dots of flattened struct paths, so
``teams.away.score`` becomes ``teamsawayscore``. Registry and extract headers
follow the sanitising rule, which keeps case boundaries unsplit and turns
runs of punctuation into one ``_``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_LOWER_UPPER = re.compile(r"([a-z])([A-Z])")
_NOT_WORD_ASCII = re.compile(r"[^A-Za-z0-9_]")
_LEADING_DIGIT = re.compile(r"^[0-9]")
_UNDERSCORES = re.compile(r"_+")
_NON_WORD_RUN = re.compile(r"[^\w]+")


def snake_case(name: str) -> str:
    """Feed rule: split lower->upper, drop non-ASCII-word characters,
    replace a leading digit by ``_``, collapse ``_`` runs, lower-case."""
    out = _LOWER_UPPER.sub(r"\1_\2", name)
    out = _NOT_WORD_ASCII.sub("", out)
    out = _LEADING_DIGIT.sub("_", out)
    out = _UNDERSCORES.sub("_", out)
    return out.lower()


def sanitize(name: str) -> str:
    """Registry rule: prefix a leading digit with ``_``, turn each run of
    characters other than letters, digits and ``_`` into ``_``, lower-case."""
    out = name
    if out[:1].isdigit():
        out = "_" + out
    out = _NON_WORD_RUN.sub("_", out)
    return out.lower()


def leaf_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """Dotted paths of every non-struct field, structs themselves left out."""
    paths: list[str] = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        if isinstance(field.dataType, T.StructType):
            paths.extend(leaf_paths(field.dataType, path + "."))
        else:
            paths.append(path)
    return paths


def _quoted(path: str) -> str:
    return ".".join(f"`{part}`" for part in path.split("."))


def flatten_structs(df: DataFrame) -> DataFrame:
    """Replace struct columns by their leaf fields, named by dotted path."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(_quoted(p)).alias(p) for p in leaf_paths(df.schema)])


def rename_all(df: DataFrame, rule, check_collisions: bool = True) -> DataFrame:
    """Rename every column by ``rule``; raise when two names collide."""
    new = [rule(c) for c in df.columns]
    if check_collisions:
        seen: dict[str, str] = {}
        for old, target in zip(df.columns, new):
            if target in seen:
                raise ValueError(
                    f"columns {seen[target]!r} and {old!r} both map to {target!r}")
            seen[target] = old
    return df.toDF(*new)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Flatten structs and apply the feed rule to every name."""
    return rename_all(flatten_structs(df), snake_case)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by ``mapping``; keys naming absent columns are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
