"""Incrementally merge new and late-arriving records into a trajectory checkpoint, with no limit on lateness.

Only inserted and updated rows are written. Readers see the previous version until the write completes, and
merges are idempotent. The thresholds must match those used to build the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrail.domain import GRADES, Thresholds
from termtrail.errors import MissingSourceError
from termtrail.functions.text import is_blank, strip
from termtrail.operators import cleaning
from termtrail.operators.histories import Histories
from termtrail.operators.late_rows import trajectory_changes
from termtrail.operators.measures import running_total
from termtrail.operators.skew import skew_aware_join
from termtrail.session import run_concurrently
from termtrail.sources import files
from termtrail.sources.checkpoints import (
    require_thresholds,
    trajectory_histories,
    with_thresholds,
)
from termtrail.sources.history_table import HistoryTable
from termtrail.sources.records import read_delivery
from termtrail.sources.scratch import materialize, stage, stage_result, temporary_stages
from termtrail.sources.versioned import VersionedTable, require_sole_numbering

REJECTED_ARRIVALS = "rejected_arrivals"
REJECTED_LINES = "rejected_delivery_lines"
MERGED_FILES = "merged_files"
FAILED_FILES = "failed_delivery_files"
# IDs generated for lines of delivered files start here, so they sort after any source-provided record ID.
FIRST_GENERATED_ID = 1 << 62


def merge_records(
    raw_records: DataFrame, folder: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Upsert raw records whose ``record_id`` continues the checkpoint's sequence. Return inserted and updated rows."""
    spark = raw_records.sparkSession
    aligned = cleaning.align_columns(raw_records)
    histories = _open_checkpoint(spark, folder, thresholds)
    with temporary_stages(spark):
        changes, _ = run_concurrently(
            spark,
            lambda: upsert_aligned_records(
                histories, aligned, thresholds, histories.rows.next_version()
            ),
            lambda: _upsert(
                cleaning.rejected_records(raw_records),
                folder,
                REJECTED_ARRIVALS,
                "record_id",
            ),
        )
    return changes


def merge_files(
    spark: SparkSession, source: str, folder: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Merge CSV files and workbooks that have no record IDs, and return the inserted and updated rows.

    Inserted rows include their source ``path`` and ``line_no``. Within a term they sort after previously merged
    rows, by path and line number. Failed files and rejected lines are quarantined with a reason.
    """
    histories = _open_checkpoint(spark, folder, thresholds)

    def merge() -> DataFrame:
        delivery = read_delivery(spark, source)
        lines = stage(_assign_record_ids(stage(delivery.lines), folder))
        grades_valid = F.lit(True)
        for grade in map(F.col, GRADES):
            grades_valid &= (
                is_blank(grade) | strip(grade).try_cast("double").isNotNull()
            )
        bad_grade_lines = lines.where(~grades_valid).withColumn(
            "reason", F.lit("bad_grade")
        )
        rejected = cleaning.rejected_records(lines.where(grades_valid)).unionByName(
            bad_grade_lines
        )
        changes, *_ = run_concurrently(
            spark,
            lambda: upsert_aligned_records(
                histories,
                lines.where(grades_valid),
                thresholds,
                histories.rows.next_version(),
            ),
            lambda: _upsert(rejected, folder, REJECTED_LINES, "record_id"),
            lambda: _upsert(delivery.failed_files, folder, FAILED_FILES, "path"),
        )
        lineage = lines.select(
            "record_id", "path", "line_no", F.lit("insert").alias("action")
        )
        return changes.join(lineage, ["record_id", "action"], "left")

    return stage_result(spark, merge)


def upsert_aligned_records(
    histories: HistoryTable, aligned: DataFrame, thresholds: Thresholds, version: int
) -> DataFrame:
    """Upsert the valid rows of a schema-aligned table as ``version``, and return the resulting changes."""
    typed = cleaning.to_typed_records(aligned)
    changes = trajectory_changes(histories.tails(typed, version), typed, thresholds)
    return histories.write(with_thresholds(changes, thresholds), version)


def _open_checkpoint(
    spark: SparkSession, folder: str, thresholds: Thresholds
) -> HistoryTable:
    require_sole_numbering(spark, folder, as_stream=False)
    histories = trajectory_histories(spark, folder)
    if not histories.rows.exists():
        raise MissingSourceError(
            f"No complete table at {histories.rows.path}; build the checkpoint first"
        )
    require_thresholds(histories.rows, thresholds)
    return histories


def _assign_record_ids(lines: DataFrame, folder: str) -> DataFrame:
    """Add ``record_id``, first reserving an ID range per file in a ledger. Files are matched by path and content."""
    ledger = VersionedTable(lines.sparkSession, files.join(folder, MERGED_FILES))
    line_hash = F.xxhash64(F.to_json(F.struct("line_no", *cleaning.TERM_COLUMNS)))
    manifest = materialize(
        lines.groupBy("path").agg(
            F.bit_xor(line_hash).alias("digest"), F.max("line_no").alias("n_lines")
        )
    )
    new_files = manifest
    last_id = FIRST_GENERATED_ID - 1
    if ledger.exists():
        new_files = manifest.join(ledger.read(), manifest.columns, "left_anti")
        last_id = ledger.read().agg(F.max("last_id")).first()[0] or last_id
    by_path = Histories.of(
        materialize(new_files.withColumn("delivery", F.lit(0))), ["delivery"], ["path"]
    )
    end_offsets = by_path.measure(end=running_total(F.col("n_lines"))).rows
    ledger.write(
        end_offsets.select(
            *manifest.columns, (F.col("end") + last_id).alias("last_id")
        ),
        ledger.next_version(),
    )
    id_ranges = materialize(ledger.read().join(manifest, manifest.columns, "left_semi"))
    record_id = F.col("last_id") - F.col("n_lines") + F.col("line_no")
    return skew_aware_join(lines, id_ranges, ["path"]).select(
        record_id.alias("record_id"), *lines.columns
    )


def _upsert(df: DataFrame, folder: str, table_name: str, key: str) -> None:
    table = VersionedTable(df.sparkSession, files.join(folder, table_name), key=(key,))
    table.write(df, table.next_version())
