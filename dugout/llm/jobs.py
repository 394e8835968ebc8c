"""Jobs over the corpus tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``pages`` below one folder. Each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import (bytepair, decontaminate, html, mixing, neardup, private, quality, rollups, search, tokenfile,
                        topk, urls)
from dugout.session import run_dir

#: Where the tokenizer lies, its end id, and the first id past its vocabulary.
TOKENIZER, END_ID, VOCABULARY = "word_bpe_49k.json", 1, 49_408
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles."""
    return neardup.near_duplicates(_table(spark, source_dir, "documents"), run_dir(spark, "near-duplicates"), words=2)


def private_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and where it stands."""
    found = private.find_private(_table(spark, source_dir, "documents"), run_dir(spark, "private"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint")
    base = private.span_list(F.filter("spans", lambda s: s["kind"] < 4))
    return found.select("doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(private.KINDS)),
                        F.sha2(base, 256).alias("base_sha256"), private.span_list(F.col("spans")).alias("spans"))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The slot of every document in a mix in which no source has more than a quarter."""
    documents = _table(spark, source_dir, "documents")
    return mixing.mix(documents, mixing.capped_units(documents), run_dir(spark, "mix"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that documents hold, also with other numbers, names or units."""
    return decontaminate.contaminated(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token totals of the corpus after exact copies were taken away again: one
    batch inserts every document, the next deletes the copies."""
    work = run_dir(spark, "token-totals")
    rollups.count_tokens(_table(spark, source_dir, "documents"), tokenizer_path(), TOKENIZER).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    rollups.commit(rollups.inserts(counts), f"{work}/ledger", "load")
    rollups.commit(rollups.deletes(rollups.repeated(counts, f"{work}/first")), f"{work}/ledger", "copies")
    return rollups.totals(spark, f"{work}/ledger")


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents as token files and reads back where each one lies."""
    return encoded(spark, _table(spark, source_dir, "documents"))


def encoded(spark: SparkSession, documents: DataFrame, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Writes ``documents`` as token files by the columns ``order`` and reads back where each one lies."""
    path = f"{run_dir(spark, 'tokens')}/files"
    tokenfile.write_tokens(documents, path, tokenizer_path(), END_ID, VOCABULARY, order)
    return tokenfile.read_tokens(spark, path, with_ids=False)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, source_dir, "embeddings").where(topk.usable("embedding")).select(
        "vec_id", topk.scaled("embedding").alias("vector"))
    return topk.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and by which site rule."""
    return urls.judge_urls(_table(spark, source_dir, "pages"), urls.default_rules(spark), run_dir(spark, "urls"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The importance weight of every document and whether it is kept."""
    labels = _table(spark, source_dir, "labels")
    path = f"{run_dir(spark, 'quality')}/weights"
    quality.importance(_table(spark, source_dir, "documents"), labels.where(quality.GOOD), labels).write.parquet(path)
    return quality.resample(spark.read.parquet(path))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return html.extract_pages(_table(spark, source_dir, "pages"))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item."""
    return search.rank_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"),
                                 run_dir(spark, "search"))


def encoded_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The token ids of every document in a byte-level vocabulary and the text they
    spell, each as a checksum."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    decoded = bytepair.decode(bytepair.encode(_table(spark, source_dir, "documents"), path), path)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
