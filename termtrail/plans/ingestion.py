"""Batch ingestion of uploaded files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.domain import Thresholds
from termtrail.operators import sheets
from termtrail.operators.sheets import SheetFormat
from termtrail.session import run_concurrently
from termtrail.sources.outputs import Output
from termtrail.sources.scratch import stage, temporary_stages

logger = logging.getLogger(__name__)

TRAJECTORIES = "trajectories"
FAILED_FILES = "failed_files"
REJECTED_LINES = "rejected_lines"


def ingest_files(
    files: DataFrame,
    sheet_format: SheetFormat,
    folder: str,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Write and return the trajectories from all valid files, tagging each row with its source file.

    Failed files and lines without a student go to quarantine tables. A rerun overwrites all three tables.
    """
    spark, output = files.sparkSession, Output(folder)
    with temporary_stages(spark):
        inspected = stage(sheets.inspect(files, sheet_format))
        trajectories, *_ = run_concurrently(
            spark,
            lambda: output.table(
                TRAJECTORIES,
                sheets.file_trajectories(inspected, sheet_format, thresholds),
            ),
            lambda: output.table(FAILED_FILES, sheets.failed_files(inspected)),
            lambda: output.table(
                REJECTED_LINES, sheets.rejected_lines(inspected, sheet_format)
            ),
        )
    return trajectories


def extract_cells(
    files: DataFrame, sheet_format: SheetFormat, folder: str
) -> DataFrame:
    """Return the cells of all readable files. Record the other files and their errors in ``unread_files``."""
    parsed = stage(
        sheets.open_sheets(files, sheet_format).select(
            sheet_format.id_column, "path", "fault", "header", "lines"
        )
    )
    unreadable = Output(folder).table(
        "unread_files", parsed.where(F.col("fault").isNotNull()).drop("header", "lines")
    )
    if n_unreadable := unreadable.count():
        logger.warning(
            "%d files are empty, unreadable or of another format; see %s",
            n_unreadable,
            folder,
        )
    return sheets.cells(parsed, sheet_format)
