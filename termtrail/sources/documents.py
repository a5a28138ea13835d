"""Load metrics documents into a DataFrame with ``report_id`` and raw ``document`` columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrail.sources import files
from termtrail.sources.tables import read_parquet

_PART_FILE_GLOB = "part-*.json"


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of documents, or recursively read the ``.json`` files at ``path``.

    Each file is one document, possibly multiline, with its path as the ``report_id``. Spark part files are
    read as JSON Lines instead, and each document's ``run_id``, if present, is appended to the path.
    """
    if files.suffix(path) == ".parquet":
        return read_parquet(spark, path)
    files.require_exists(spark, path, "metrics documents")
    file_path = F.col("_metadata.file_path")
    document = F.col("value").alias("document")
    whole_files_df = files.recursive_reader(spark, "*.json").text(
        files.escape_glob(path), wholetext=True
    )
    whole_files_df = whole_files_df.where(
        ~F.col("_metadata.file_name").startswith("part-")
    ).select(file_path.alias("report_id"), document)
    lines_df = files.recursive_reader(spark, _PART_FILE_GLOB).text(
        files.escape_glob(path)
    )
    return whole_files_df.unionByName(
        lines_df.select(
            F.concat_ws("#", file_path, F.get_json_object("value", "$.run_id")).alias(
                "report_id"
            ),
            document,
        )
    )
