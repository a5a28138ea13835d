"""Read Parquet tables stored in a common folder as ``<name>.parquet`` files or subfolders."""

from pyspark.sql import DataFrame, SparkSession

from termtrail.errors import InvalidInputError
from termtrail.sources import files


def table_path(folder: str, name: str) -> str:
    return files.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, name))


def read_parquet(spark: SparkSession, path: str, **options) -> DataFrame:
    files.require_exists(spark, path, "table")
    return spark.read.options(**options).parquet(files.escape_glob(path))


def stream_parquet(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a Parquet table as a stream. At least one file must already exist to infer the schema."""
    reader = spark.readStream.schema(read_parquet(spark, path).schema).options(
        **options
    )
    if files.is_folder(spark, path):
        return reader.parquet(files.escape_glob(path))
    # Streaming file sources require a folder or a glob, so use a glob that matches only this file.
    folder, _, name = files.escape_glob(files.qualify_path(spark, path)).rpartition("/")
    return reader.parquet(f"{folder}/{{{name}}}")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a freshly read table across all cores if it has fewer than two partitions per core.

    This helps when rows are expensive to parse. Even with about one input split per core, the rows may be
    skewed into a few splits because a Parquet row group cannot be divided between them.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < 2 * n_cores else df


def require_rows(df: DataFrame, description: str) -> DataFrame:
    """Return ``df``, or raise ``InvalidInputError`` if it is empty."""
    if df.isEmpty():
        raise InvalidInputError(f"No rows in {description}")
    return df
