"""Recover the write order of a sorted table, which Spark does not preserve when reading the files."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.llm.columns import ORIGINAL_ROW_COLUMN, unwrap_rows
from termtrail.operators.numbering import number_rows


def with_stored_positions(df: DataFrame) -> DataFrame:
    """Add or replace ``position``, each row's zero-based global index in its source Parquet table.

    Only per-file row counts are shuffled. Rows not read directly from files get a null position.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumn("position", F.lit(None).cast("bigint"))
    # Part file numbers can exceed five digits in large tables, so sort by path length first.
    file_key = F.struct(
        F.length(metadata["file_path"]).alias("length"),
        metadata["file_path"].alias("path"),
    )
    wrapped = df.select(
        F.struct("*").alias(ORIGINAL_ROW_COLUMN),
        file_key.alias("file"),
        metadata["row_index"].alias("index"),
    )
    numbered = number_rows(wrapped, ["file"], "index", "number")
    return unwrap_rows(numbered.withColumn("position", F.col("number") - 1), "position")
