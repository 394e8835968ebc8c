"""Token counts kept up to date by signed deltas.

Totals by source, language and tokenizer version are sums, so a new document
adds its count, a deleted one subtracts it and a revised one does both. Each batch
commits its own small table of summed deltas under its name; committing a batch
again replaces that table, so a batch that ran twice counts once. Totals are
the sum over all committed batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.tokenizer import encoder

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents bigint, tokens bigint, batch string"


def count_tokens(documents: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (the version), ``n_tokens`` and ``text_hash``
    (SHA-256, null for a null text, which has no tokens)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizer_path)
        for batch in batches:
            sizes = [np.diff(bounds) for _, _, bounds in code.encode(batch.column(4))]
            counts = pa.array(np.concatenate(sizes) if sizes else np.zeros(0, np.int64), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], counts],
                                             ["doc_id", "source", "lang", "text_hash", "n_tokens"])

    rows = documents.select("doc_id", "source", "lang", F.sha2("text", 256).alias("text_hash"), "text")
    counted = rows.mapInArrow(count, "doc_id bigint, source string, lang string, text_hash string, n_tokens bigint")
    return counted.withColumn("tokenizer", F.lit(version))


def inserts(counts: DataFrame) -> DataFrame:
    """Deltas that add documents."""
    return counts.select(*KEYS, F.lit(1).alias("documents"), F.col("n_tokens").alias("tokens"))


def deletes(counts: DataFrame) -> DataFrame:
    """Deltas that take documents away."""
    return counts.select(*KEYS, F.lit(-1).alias("documents"), (-F.col("n_tokens")).alias("tokens"))


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Deltas that replace counts: of changed texts, moved documents or another tokenizer."""
    return deletes(old).unionByName(inserts(new))


def commit(deltas: DataFrame, ledger: str, batch: str) -> None:
    """Adds ``deltas`` to the totals below ``ledger`` as ``batch``, instead of what a
    batch of that name committed before. Its folder is the only one written to."""
    (deltas.groupBy(*KEYS).agg(F.sum("documents").cast("bigint").alias("documents"),
                               F.sum("tokens").cast("bigint").alias("tokens"))
     .write.mode("overwrite").parquet(f"{ledger}/batch={batch}"))


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``documents``, ``tokens`` and what of these was added and
    taken away by batches as a whole. Null keys are groups of their own."""
    deltas = spark.read.schema(TOTALS).parquet(ledger)
    added = lambda c: F.sum(F.greatest(c, F.lit(0))).alias(f"{c}_added")
    return deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"),
                                     added("documents"), added("tokens"))


def repeated(counts: DataFrame, first_path: str) -> DataFrame:
    """Counts of documents whose text an earlier id has too. The first id of each
    text is stored at ``first_path``: joined from there, the copies of one text
    can be shared by several tasks."""
    (counts.where("text_hash is not null").groupBy("text_hash").agg(F.min("doc_id").alias("first_id"))
     .write.mode("overwrite").parquet(first_path))
    first = counts.sparkSession.read.parquet(first_path)
    return counts.join(first, "text_hash").where("doc_id > first_id").drop("first_id")
