"""Corpora as files of token ids, compressed by a grammar per shard.

``write_tokens`` stores documents in ascending id order, or in another one. A file is a Parquet
table with a row per shard of about SHARD_IDS ids: the ids and lengths of its
documents, where it begins, and its grammar (see ``grammar``), all as
little-endian binary. Spark's own writer commits the files, so they can lie
wherever Spark writes and a lost executor leaves no partial shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.grammar import Grammar, compress, expand
from dugout.llm.tokenizer import encoder

SHARD_IDS = 1 << 20
SHARDS = ("part int, before bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
          "first_rule bigint, rules binary, rule_lengths binary, width int, symbols binary")


def write_tokens(documents: DataFrame, path: str, tokenizer_path: str, end_id: int, first_rule: int,
                 order: tuple[str, ...] = ("doc_id",)) -> None:
    """Encodes ``text`` of every row and ends each document with ``end_id``.
    ``first_rule`` is greater than any id of the vocabulary. A null or empty text
    is the end id alone. Documents are stored by the columns ``order``, nulls first; rows
    that share these values all stay, in no set order. Other columns are ignored."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part = encoder(tokenizer_path), TaskContext.get().partitionId()
        before, held, ids, sizes, size = 0, [], [], [], 0
        for batch in batches:
            for first, tokens, bounds in code.encode(batch.column(1), end_id):
                held.append(tokens)
                sizes.append(np.diff(bounds))
                ids.append(batch.column(0).slice(first, len(bounds) - 1))
                size += len(tokens)
                if size >= SHARD_IDS:
                    yield _shard(part, before, ids, sizes, held, first_rule)
                    before, held, ids, sizes, size = before + size, [], [], [], 0
        if held:
            yield _shard(part, before, ids, sizes, held, first_rule)

    places = [f"_place_{k}" for k in range(len(order))]
    (documents.select(F.col("doc_id").cast("bigint"), "text", *(F.col(c).alias(p) for c, p in zip(order, places)))
     .repartitionByRange(*places).sortWithinPartitions(*places).select("doc_id", "text").mapInArrow(encode, SHARDS).write.mode("overwrite").parquet(path))


def _shard(part: int, before: int, ids: list[pa.Array], sizes: list[np.ndarray], held: list[np.ndarray],
           first_rule: int) -> pa.RecordBatch:
    tokens = np.concatenate(held)
    grammar = compress(tokens, first_rule)
    width = 2 if first_rule + len(grammar.rules) <= 1 << 16 else 4
    row = {"part": part, "before": before, "n_tokens": len(tokens), "doc_ids": pa.concat_arrays(ids).to_pylist(),
           "doc_lengths": np.concatenate(sizes), "first_rule": first_rule,
           "rules": grammar.rules.astype("<u4").tobytes(), "rule_lengths": grammar.lengths.astype("<u4").tobytes(),
           "width": width, "symbols": grammar.symbols.astype(f"<u{width}").tobytes()}
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(),
             pa.binary(), pa.binary(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))


def shard_grammar(shard: dict) -> Grammar:
    return Grammar(shard["first_rule"], np.frombuffer(shard["rules"], "<u4").reshape(-1, 2),
                   np.frombuffer(shard["rule_lengths"], "<u4"), np.frombuffer(shard["symbols"], f"<u{shard['width']}"))


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document of the files at ``path``: ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens``, ``ids_crc32`` and, unless
    turned off, ``ids``."""
    shards = spark.read.schema(SHARDS).parquet(path)
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task that wrote files: few enough to send to all readers.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("ahead"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                shard = batch.slice(k, 1).to_pylist()[0]
                ids = expand(shard_grammar(shard)).astype("<u4")
                bounds = np.concatenate([[0], np.cumsum(shard["doc_lengths"], dtype=np.int64)])
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                columns = [pa.array(shard["doc_ids"], pa.int64()), pa.array(bounds[:-1] + shard["before"] + shard["ahead"]),
                           pa.array(np.diff(bounds)), pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(ids.astype(np.int64)))
                                   .cast(pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    return shards.join(F.broadcast(parts), "part").mapInArrow(decode, schema)
