"""Read upload inboxes as DataFrames with one row per delivery: id, ``path``, ``arrived_at``, ``content``.

An inbox is either a Parquet table with that schema or a folder of raw files. A stream reads each file path
only once, so in a folder inbox a corrected file must go in a new ``delivery=<anything>`` subfolder. That
subfolder is stripped from the ``path`` column.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrail.operators.sheets import SheetFormat
from termtrail.sources import files
from termtrail.sources.tables import read_parquet, stream_parquet

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_inbox(spark: SparkSession, path: str, kind: SheetFormat) -> DataFrame:
    """Read all files currently in the inbox."""
    if files.suffix(path) == ".parquet":
        return read_parquet(spark, path)
    files.require_exists(spark, path, "inbox")
    return read_binary_files(spark, path, kind, F.lit(True))


def read_binary_files(
    spark: SparkSession, path: str, kind: SheetFormat, predicate: Column
) -> DataFrame:
    """Recursively read the files at ``path`` whose ``_metadata`` matches ``predicate``. Other files are not opened."""
    files_df = (
        files.recursive_reader(spark, "*")
        .format("binaryFile")
        .load(files.escape_glob(path))
    )
    return _to_inbox_schema(files_df.where(predicate), path, kind)


def relative_path(spark: SparkSession, file_path: Column, inbox_path: str) -> Column:
    """Return the inbox-relative path without ``delivery=`` folders, or the file name for a single-file inbox."""
    root = files.qualify_path(spark, inbox_path).rstrip("/")
    relative = F.when(
        file_path == root, F.substring_index(file_path, "/", -1)
    ).otherwise(F.replace(file_path, F.lit(f"{root}/")))
    return F.regexp_replace(relative, r"(?<![^/])delivery=[^/]*/", "")


def stream_inbox(
    spark: SparkSession, path: str, kind: SheetFormat, **options
) -> DataFrame:
    """Read the inbox as a stream that emits each file once."""
    if files.suffix(path) == ".parquet":
        return stream_parquet(spark, path, **options)
    files.require_exists(spark, path, "inbox")
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(recursiveFileLookup=True, **options)
    )
    return _to_inbox_schema(reader.load(files.escape_glob(path)), path, kind)


def _to_inbox_schema(
    files_df: DataFrame, inbox_path: str, kind: SheetFormat
) -> DataFrame:
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias(kind.id_column),
        relative_path(files_df.sparkSession, F.col("path"), inbox_path).alias("path"),
        F.col("modificationTime").alias("arrived_at"),
        "content",
    )
