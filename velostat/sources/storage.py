"""File-system helpers and partition-aware Parquet reads and writes.

Metadata calls go through Hadoop's FileSystem API, so the same code works on
local disks, HDFS and object stores.
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("velostat")

# Options of JSON Lines tables: timestamps keep their microseconds, and a column
# that is null in a whole file is still there.  Parquet ignores them.
FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}
# Ending of a file format whose files are packed with gzip, as in "json.gz".  Spark's readers unpack them by their names.
PACKED = ".gz"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def child_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder."""
    fs, hpath = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()]


def mark(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file."""
    fs, hpath = _fs(spark, path)
    file = fs.create(hpath, True)
    file.write(bytearray(text.encode()))
    file.close()


def read_mark(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, hpath = _fs(spark, path)
    file = fs.open(hpath)
    try:
        return bytes(file.readAllBytes()).decode()
    finally:
        file.close()


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Move a folder to a place that is still free."""
    fs, source = _fs(spark, path)
    target = _fs(spark, to)[1]
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"{path} could not be renamed to {to}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def is_missing_path(error: Exception) -> bool:
    return isinstance(error, AnalysisException) and error.getCondition() == "PATH_NOT_FOUND"


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def load(spark: SparkSession, path: str | list[str], schema: T.StructType, file_format: str = "parquet", **options: str) -> DataFrame:
    """Read files with a declared schema.

    JSON Lines may write times with a space or a T before the hour and up to six decimals.
    """
    file_format = file_format.removesuffix(PACKED)
    reader = spark.read.options(**FORMAT_OPTIONS, **options).format(file_format)
    if file_format != "json":
        return reader.schema(schema).load(path)
    times = [f.name for f in schema if isinstance(f.dataType, T.TimestampNTZType)]
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name in times else f.dataType) for f in schema])
    rows = reader.schema(as_text).load(path)
    return rows.withColumns({name: F.col(name).try_cast("timestamp_ntz") for name in times}) if times else rows


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType,
                          what: str = "input") -> DataFrame:
    """Read Parquet with a declared schema; an absent path reads as zero rows."""
    return read_or_empty(spark, path, schema, what)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, what: str = "input", file_format: str = "parquet",
                  **options: str) -> DataFrame:
    """Read files with a declared schema; an absent path reads as zero rows.

    Any other failure (permissions, corrupt footers, ...) is raised.
    """
    try:
        return load(spark, path, schema, file_format, **options)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        log.warning("%s %s does not exist; reading it as empty", what, path)
        return empty_frame(spark, schema)


def partition_path(root: str, spec: dict) -> str:
    parts = "/".join(f"{k}={v}" for k, v in spec.items())
    return f"{root.rstrip('/')}/{parts}"


def observed(observation: Observation, name: str):
    """A value observed by a finished write; None where Spark knew that nothing is written and left the observation out."""
    try:
        return observation.get.get(name)
    except Py4JJavaError:
        return None


def _writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    writer = df.write.options(**FORMAT_OPTIONS).format(file_format.removesuffix(PACKED))
    return writer.option("compression", "gzip") if file_format.endswith(PACKED) else writer


def write_counted(df: DataFrame, path: str, file_format: str = "parquet", mode: str = "overwrite", single_file: bool = False) -> int:
    """Write ``df`` to a folder and return its number of rows, counted by the tasks that write them."""
    counted = Observation()
    rows = (df.repartition(1) if single_file else df).observe(counted, F.count(F.lit(1)).alias("rows"))
    _writer(rows, file_format).mode(mode).save(path)
    rows = observed(counted, "rows")
    return df.count() if rows is None else rows


def overwrite_partition(df: DataFrame, root: str, spec: dict, file_format: str = "parquet", single_file: bool = False) -> int:
    """Replace one partition folder as a whole and return its number of rows; an empty frame clears it."""
    return write_counted(df.drop(*spec.keys()), partition_path(root, spec), file_format, single_file=single_file)


def overwrite_partitions(df: DataFrame, root: str, partition_columns: list[str], file_format: str = "parquet",
                         single_file: bool = False, dealt: bool = False) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched.

    Rows are rebalanced on the partition columns first, so each partition is
    written by few tasks (adaptive execution splits oversized ones and merges
    small ones) instead of every task writing a small file into every folder.
    With ``single_file`` each partition is written by one task as one file.
    Rows that are ``dealt`` out already are written as they lie.
    """
    rows = df
    if not dealt:
        rows = df.repartition(*partition_columns) if single_file else df.hint("rebalance", *partition_columns)
    (
        _writer(rows, file_format).mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .save(root)
    )
