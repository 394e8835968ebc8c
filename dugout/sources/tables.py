"""Reading and writing stored Parquet tables and day partitions.

Tables live under any Hadoop path. Day-partitioned tables use a text
``partition_key`` (``yyyy-MM-dd``) as the Hive partition column. Partition
column type inference is switched off by the session, so keys never come
back as numbers or dates.
"""

from __future__ import annotations

import io
import logging

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)

PARTITION = "partition_key"
UNLISTED = "row for unlisted day "


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = False) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types; declared
    columns absent from ``df`` are NULL. Extra columns follow when kept."""
    present = set(df.columns)
    cols = [(F.col(f.name).try_cast(f.dataType) if f.name in present
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields]
    if keep_extra:
        declared = {f.name for f in schema.fields}
        cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               keep_extra: bool = False) -> DataFrame:
    """Scan a Parquet table. A missing table is logged and read as an empty
    frame of ``schema``; with a schema the result has exactly its columns,
    followed by the table's other ones with ``keep_extra``."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        if schema is None or "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        log.warning("table %s is missing; reading it as empty", path)
        return spark.createDataFrame([], schema)
    return conform(df, schema, keep_extra) if schema is not None else df


def table_or_empty(spark: SparkSession, path: str,
                   schema: T.StructType) -> tuple[DataFrame, bool]:
    """``read_table`` that also reports whether the table was found."""
    found = _path_exists(spark, path)
    if not found:
        log.warning("table %s is missing; reading it as empty", path)
        return spark.createDataFrame([], schema), False
    return conform(spark.read.parquet(path), schema), True


def write_partitions(df: DataFrame, path: str, keys: list[str] | None = None,
                     check_keys: bool = False, column: str = PARTITION) -> None:
    """Replace the day partitions present in ``df``, leaving other days;
    ``column`` names another partition column, such as a month.

    With ``keys``, every listed day ends up stored: days that are already
    stored but get no rows are cleared, and days never stored get an empty
    partition folder, so a day that ran without rows reads as present and
    empty rather than absent; with
    ``check_keys`` a row for an unlisted day fails the write, which then replaces
    nothing. ``df`` is computed once: which days got rows is seen from their files. Rows are
    rebalanced on the day: hashed by day, with adaptive
    execution splitting a day that holds a large share of the table over
    several tasks and merging small days, so files stay balanced."""
    spark = df.sparkSession
    listed = set(keys or [])
    if check_keys:
        stray = F.raise_error(F.concat(F.lit(UNLISTED), F.coalesce(F.col(column), F.lit("NULL"))))
        df = df.withColumn(column, F.when(F.col(column).isin(*listed), F.col(column)).otherwise(stray))
    before = stored_files(spark, path, column) if listed else {}
    try:
        (df.hint("rebalance", column).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column).parquet(path))
    except (PySparkException, Py4JJavaError) as err:
        if check_keys and UNLISTED in str(err):
            raise ValueError("rows for unlisted days") from err
        raise
    if listed:
        after = stored_files(spark, path, column)
        silent = sorted(day for day in listed & set(before) if after.get(day) == before[day])
        clear_partitions(df, path, silent, column)
        missing = listed - set(stored_partitions_of(spark, path, column))
        make_empty_partitions(spark, path, sorted(missing), column)


def replace_staged(df: DataFrame, path: str, staging: str, column: str = PARTITION) -> None:
    """Replace the partitions present in ``df``, which may read the table
    itself: all rows are staged first. After a stop in between,
    ``finish_staged`` completes the replacement."""
    df.write.mode("overwrite").parquet(staging)
    finish_staged(df.sparkSession, path, staging, column)


def finish_staged(spark: SparkSession, path: str, staging: str, column: str = PARTITION) -> None:
    """Put completely staged rows into the table at ``path``, unless that was
    done before."""
    applied = f"{staging}/_applied"
    if not _path_exists(spark, f"{staging}/_SUCCESS") or _path_exists(spark, applied):
        return
    write_partitions(spark.read.parquet(staging), path, column=column)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(applied)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def stored_files(spark: SparkSession, path: str, column: str = PARTITION) -> dict[str, dict[str, tuple[int, int]]]:
    """The data files of each partition folder that holds any: name, size and
    time of the last change. Comparing two listings tells which partitions a write replaced."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, dict[str, tuple[int, int]]] = {}
    if not fs.exists(hpath):
        return found
    prefix = f"{column}="
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        status = it.next()
        name, parent = status.getPath().getName(), status.getPath().getParent().getName()
        if not name.startswith(("_", ".")) and parent.startswith(prefix):
            found.setdefault(parent[len(prefix):], {})[name] = (status.getLen(), status.getModificationTime())
    return found


def make_empty_partitions(spark: SparkSession, path: str, days: list[str],
                          column: str = PARTITION) -> None:
    """Create an empty folder for each listed day: a stored day with no rows."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for day in days:
        folder = jvm.org.apache.hadoop.fs.Path(f"{path}/{column}={day}")
        folder.getFileSystem(conf).mkdirs(folder)


def clear_partitions(df: DataFrame, path: str, days: list[str], column: str = PARTITION) -> None:
    """Overwrite each listed day partition with an empty file of ``df``'s
    schema, so that a rerun with no rows leaves the day empty."""
    empty = df.drop(column).limit(0).coalesce(1)
    for day in days:
        empty.write.mode("overwrite").parquet(f"{path}/{column}={day}")


def read_partitions(spark: SparkSession, path: str, keys: list[str],
                    schema: T.StructType, skip_corrupt: bool = False
                    ) -> tuple[DataFrame, list[str]]:
    """Rows of the listed day partitions with the declared types, and the
    listed days that are absent. Unknown days are skipped, repeats in
    ``keys`` read once; ``skip_corrupt`` leaves unreadable files out."""
    wanted = sorted(set(keys))
    stored = set(stored_partitions(spark, path))
    absent = [d for d in wanted if d not in stored]
    if absent:
        log.warning("absent partitions of %s: %s", path, ", ".join(absent))
    present = [d for d in wanted if d not in set(absent)]
    if not present:
        return spark.createDataFrame([], schema), absent
    file_schema = T.StructType([f for f in schema.fields if f.name != PARTITION]
                               + [T.StructField(PARTITION, T.StringType())])
    reader = spark.read.schema(file_schema)
    if skip_corrupt:
        reader = reader.option("ignoreCorruptFiles", "true")
    df = reader.option("basePath", path).parquet(
        *[f"{path}/{PARTITION}={d}" for d in present])
    return conform(df.where(F.col(PARTITION).isin(*present)), schema), absent


@F.pandas_udf(T.BooleanType())
def holds_no_rows(content: pd.Series) -> pd.Series:
    """Whether each file is sound Parquet without rows."""
    def empty(data: bytes) -> bool:
        try:
            return pq.read_metadata(io.BytesIO(data)).num_rows == 0
        except (pa.ArrowException, OSError):
            return False

    return content.map(empty).astype(bool)


def unreadable_files(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> list[str]:
    """The files of the listed days that can't be read."""
    days = sorted(set(keys) & set(stored_files(spark, path)))
    if not days:
        return []
    rows = (spark.read.schema(T.StructType([f for f in schema.fields if f.name != PARTITION]))
            .option("ignoreCorruptFiles", "true").parquet(*[f"{path}/{PARTITION}={day}" for day in days]))
    return damaged_files(rows, [f"{path}/{PARTITION}={day}" for day in days])


def damaged_files(rows: DataFrame, folders: list[str]) -> list[str]:
    """The files below ``folders`` that gave no row to ``rows``, a scan of them that skips
    unreadable files, and are not sound Parquet either. Only silent files are opened."""
    binary = rows.sparkSession.read.format("binaryFile")
    file = F.col("_metadata.file_path").alias("file")
    silent = binary.load(folders).select("path", file).join(rows.select(file).distinct(), "file", "left_anti")
    paths = [r.path for r in silent.select("path").collect()]
    if not paths:
        return []
    return sorted(r.path for r in binary.load(paths).where(~holds_no_rows("content")).select("path").collect())


def partition_report(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """For each distinct day of ``keys`` whether it was ``read``, ``absent``
    (no row was ever stored) or ``unreadable``, and its number of rows.

    Unreadable files are skipped. Only files of days that gave no row are
    opened again, by the executors, to tell damage from emptiness."""
    wanted = spark.createDataFrame([(k,) for k in sorted(set(keys))], f"{PARTITION} string")
    rows, _ = read_partitions(spark, path, keys, schema, skip_corrupt=True)
    counts = {day: n for day, n in rows.groupBy(PARTITION).count().collect()}
    stored = stored_files(spark, path)
    silent = sorted((set(stored) & set(keys)) - set(counts))
    damaged: set[str] = set()
    if silent:
        files = (spark.read.format("binaryFile").option("basePath", path).option("ignoreCorruptFiles", "true")
                 .load([f"{path}/{PARTITION}={day}" for day in silent]))
        empty = dict(files.where(holds_no_rows("content")).groupBy(PARTITION).count().collect())
        damaged = {day for day in silent if empty.get(day, 0) < len(stored[day])}
        log.warning("unreadable partitions of %s: %s", path, ", ".join(sorted(damaged)))
    found = [(day, "read", n) for day, n in counts.items()] + [(day, "unreadable", 0) for day in damaged]
    status = spark.createDataFrame(found, f"{PARTITION} string, status string, row_count bigint")
    return wanted.join(status, PARTITION, "left").fillna({"status": "absent", "row_count": 0})


def stored_partitions(spark: SparkSession, path: str) -> list[str]:
    """Day keys that have a folder in a partitioned table."""
    return stored_partitions_of(spark, path, PARTITION)


def read_csv_text(spark: SparkSession, path: str, null_tokens=None) -> DataFrame:
    """A headed CSV as text only: no inference, quotes doubled inside quoted
    fields, and the listed null tokens turned into NULL."""
    from dugout.functions.scalars import NULL_TOKENS, null_tokens_to_null

    tokens = NULL_TOKENS if null_tokens is None else null_tokens
    df = (spark.read.option("header", "true").option("inferSchema", "false")
          .option("quote", '"').option("escape", '"').option("multiLine", "true")
          .option("nullValue", "\u0000").option("emptyValue", "")
          .csv(path))
    return df.select(*[null_tokens_to_null(c, tokens).alias(c) for c in df.columns])


def read_json_lookup(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A landed JSON array of records, read with the declared schema:
    one row per element, unknown keys ignored, missing keys NULL."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def settle_types(df: DataFrame, schema: T.StructType, null_tokens=None) -> DataFrame:
    """Restore declared types on an all-text table: null tokens become NULL,
    integer text such as ``'7.0'`` becomes 7, ISO timestamps are parsed, and
    text that does not fit its type becomes NULL rather than an error."""
    from dugout.functions.scalars import TEXT_NULL_TOKENS, integer_from_text, null_tokens_to_null
    from dugout.functions.timestamps import parse_utc_timestamp

    tokens = TEXT_NULL_TOKENS if null_tokens is None else null_tokens
    cols = []
    for f in schema.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        v = null_tokens_to_null(F.col(f.name).cast("string"), tokens)
        t = f.dataType
        if isinstance(t, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            cols.append(integer_from_text(v, t.simpleString()).alias(f.name))
        elif isinstance(t, (T.TimestampNTZType, T.TimestampType)):
            cols.append(parse_utc_timestamp(v).cast(t).alias(f.name))
        elif isinstance(t, T.StringType):
            cols.append(v.alias(f.name))
        else:
            cols.append(v.try_cast(t).alias(f.name))
    return df.select(*cols)


def stored_partitions_of(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of partition ``column`` that have a folder under ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    return sorted(s.getPath().getName()[len(prefix):] for s in fs.listStatus(hpath)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def materialize(df: DataFrame, name: str, location: str, bucket_by: str | None = None, buckets: int = 64) -> DataFrame:
    """Store ``df`` as catalog table ``name`` whose files live at
    ``location`` (replacing both), and return the table. With ``bucket_by`` the rows lie
    in ``buckets`` by that column, so that groupings, windows and joins on it
    read the table without a shuffle."""
    spark = df.sparkSession
    writer = df.write
    if bucket_by:
        # One task for each bucket, so that a bucket is one file.
        writer = df.repartition(buckets, bucket_by).write.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    writer.mode("overwrite").option("path", location).format("parquet").saveAsTable(name)
    return spark.table(name)
