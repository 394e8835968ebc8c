"""From raw documents to token files: a pipeline of five stages.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, in
the columns it got; the last returns where each document lies in the files.
``run`` writes each stage's result below the shared folder and reads it again
for the next one, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import decontaminate, jobs, mixing, neardup, quality
from dugout.session import run_dir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not among ``ids``, in their own columns."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality models reject, toxic ones among them."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    path = f"{run_dir(spark, 'quality')}/weights"
    quality.importance(docs, labels.where(quality.GOOD), labels).write.parquet(path)
    return _without(docs, quality.resample(spark.read.parquet(path)).where(~F.col("kept")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies:
    80 % of five-word shingles in common."""
    groups = neardup.near_duplicates(docs, run_dir(spark, "near-duplicates"))
    return _without(docs, groups.where(~F.col("kept")))


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return _without(docs, decontaminate.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps every document, in an order in which all sources advance alike,
    each by its share of the corpus."""
    mix = mixing.mix(docs, mixing.capped_units(docs, cap=1.0), run_dir(spark, "mix"))
    turns = mix.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.struct("slot", "place")).alias("turn"))
    return (docs.join(turns, "doc_id", "left").repartitionByRange("turn").sortWithinPartitions("turn")
            .select(*docs.columns))


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files and returns where each document lies in them.
    Documents read from files keep the order that they have there, which is that
    of the mix; others are stored by id."""
    try:
        stored = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"),
                             F.col("_metadata.row_index").alias("row"))
    except AnalysisException:
        return jobs.encoded(spark, docs)
    return jobs.encoded(spark, stored, ("file", "row"))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs, work = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
