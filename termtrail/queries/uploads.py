"""Queries that parse, validate and ingest the CSV files and workbooks uploaded by offices."""

from pyspark.sql import DataFrame, SparkSession

from termtrail.operators import sheets
from termtrail.operators.sheets import CSV, WORKBOOK, SheetFormat
from termtrail.plans import ingestion
from termtrail.sources.scratch import new_folder
from termtrail.sources.tables import read_table, spread


def upload_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot CSV files of any schema to one row per cell, converting missing-value tokens to null."""
    return sheets.cells(_open_uploads(spark, folder), CSV)


def workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the first sheet of each workbook to one row per cell."""
    return ingestion.extract_cells(
        _read_files(spark, folder, "workbooks"),
        WORKBOOK,
        new_folder(spark, "workbooks"),
    )


def upload_column_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Map the six logical columns to their source headers in each file."""
    return sheets.column_mapping(_open_uploads(spark, folder), CSV)


def upload_aligned_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Align the rows of all CSV files to a common schema, regardless of their headers."""
    return sheets.aligned_rows(sheets.align(_open_uploads(spark, folder)), CSV)


def upload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status of each CSV file, including the reason for any rejection."""
    return _validate_files(_read_files(spark, folder, "uploads"), CSV)


def workbook_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status of each workbook, including the reason for any rejection."""
    return _validate_files(_read_files(spark, folder, "workbooks"), WORKBOOK)


def ingest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trajectories for all valid CSV files in the inbox, processing each file independently."""
    return ingestion.ingest_files(
        _read_files(spark, folder, "uploads"), CSV, new_folder(spark, "inbox")
    ).drop("path")


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trajectories for all valid workbooks, including earlier versions, to reprocess an inbox in bulk."""
    return ingestion.ingest_files(
        _read_files(spark, folder, "workbooks"), WORKBOOK, new_folder(spark, "inbox")
    )


def _read_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spread(read_table(spark, folder, table))


def _open_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.open_sheets(_read_files(spark, folder, "uploads"), CSV)


def _validate_files(files_df: DataFrame, kind: SheetFormat) -> DataFrame:
    return sheets.inspect(files_df, kind).select(
        kind.id_column, "status", "missing_columns", "n_lines"
    )
