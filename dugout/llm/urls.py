"""URL filtering with rules indexed by their rarest literal token.

Every rule is a regular expression over ``host + path`` that needs certain
literal tokens. It is filed under the one that fewest urls have; a url's
tokens fetch the rules filed under them, and only those expressions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hosts and paths by their beginnings: rule, verdict.
SITE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: Literal phrases that unwanted sites have in their names or paths.
BLOCKED_PHRASES = ["free-bets", "cheap-pills", "casino-win", "spam-farm", "adult-x", "ads-track"]


def host(url: str | Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z
    in lower case; empty for a null url or one without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: str | Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty as for the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: str | Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^a-z0-9]+"), lambda t: t != ""))


def default_rules(spark: SparkSession) -> DataFrame:
    """Site rules, which name a host with its subdomains and the beginning of
    a path, and phrase rules, which hold wherever no site rule fits."""
    sites = spark.createDataFrame(SITE_RULES, "rule string, verdict string")
    sites = sites.select("rule", "verdict", F.lit(True).alias("site"),
                         F.concat(F.lit(r"^(?:[^/]*\.)?\Q"), "rule", F.lit(r"\E")).alias("pattern"))
    phrases = spark.createDataFrame([(p,) for p in BLOCKED_PHRASES], "rule string")
    return sites.unionByName(phrases.select(
        "rule", F.lit("block").alias("verdict"), F.lit(False).alias("site"),
        F.concat(F.lit(r"(?<![a-z0-9])\Q"), "rule", F.lit(r"\E(?![a-z0-9])")).alias("pattern")))


def judge_urls(pages: DataFrame, rules: DataFrame, work_dir: str) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (the longest site rule that fits, else
    null) and ``verdict``: that rule's, else ``block`` if a phrase rule fits, else
    ``allow``.

    ``rules`` has ``rule`` (a literal text that urls it fits must contain whole
    tokens of), ``pattern``, ``verdict`` and ``site``; rules without a token are
    ignored. Every page gives one row, also with a null id or url and where rows
    repeat; each distinct host and path is judged once. The verdicts are stored below
    ``work_dir``: joined from there, the pages of one address can be shared by several tasks."""
    places = pages.select("page_id", host("url").alias("host"), path("url").alias("path"))
    address = F.concat("host", "path")
    tokens = places.select("host", "path").distinct().select("host", "path", F.explode(_tokens(address)).alias("token"))
    needed = rules.select("rule", "pattern", "verdict", "site", F.explode(_tokens("rule")).alias("token"))
    common = tokens.join(needed.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    index = (needed.join(common, "token", "left").groupBy("rule", "pattern", "verdict", "site")
             .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("urls"), "token")).alias("rarest"))
             .select("rule", "pattern", "verdict", "site", "rarest.token"))
    fits = tokens.join(index, "token").where(F.rlike(address, F.col("pattern")))
    longest = F.max(F.when(F.col("site"), F.struct(F.length("rule").alias("length"), "rule", "verdict")))
    judged = fits.groupBy("host", "path").agg(
        longest.alias("site"), F.max(F.when(~F.col("site"), F.col("verdict"))).alias("phrase"))
    judged.write.mode("overwrite").parquet(f"{work_dir}/judged")
    judged = pages.sparkSession.read.parquet(f"{work_dir}/judged")
    return places.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("site.rule").alias("rule"),
        F.coalesce("site.verdict", "phrase", F.lit("allow")).alias("verdict"))
