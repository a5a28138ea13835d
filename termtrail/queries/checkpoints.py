"""Queries that discover, summarise and export the archived checkpoint files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrail.operators import archive
from termtrail.sources import checkpoints
from termtrail.sources.scratch import new_folder
from termtrail.sources.tables import read_table


def checkpoint_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """List all checkpoint files with their priority, and flag the one training would resume from."""
    checkpoint_rows = read_table(spark, folder, "checkpoint_rows")
    return archive.rank_checkpoints(
        checkpoint_rows.groupBy("path").agg(F.count("*").alias("n_rows"))
    )


def checkpoint_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the checkpoints per file and overall, as a data quality check before training."""
    return archive.summarise_files(read_table(spark, folder, "checkpoint_rows"))


def checkpoint_folder_union(spark: SparkSession, folder: str) -> DataFrame:
    """Export the archive as CSV files with differing schemas and read them back as one table."""
    export_folder = new_folder(spark, "csv-export")
    checkpoints.export_csv(read_table(spark, folder, "checkpoint_rows"), export_folder)
    return checkpoints.import_csv(spark, export_folder)
