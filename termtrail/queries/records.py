"""Cleaning queries and data quality reports for the registrar's raw term records."""

from pyspark.sql import DataFrame, SparkSession

from termtrail.operators import cleaning, quality
from termtrail.plans import trajectories
from termtrail.sources.records import read_records
from termtrail.sources.scratch import new_folder
from termtrail.sources.tables import read_table, table_path

RAW_COLUMNS = ("id", "periodo", "programa", "promedio", "promedio_acumulado", "estado")


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Cast and trim term records, and forward-fill missing grades per student."""
    raw = read_records(spark, table_path(folder, "term_records"))
    return trajectories.clean_records(raw, new_folder(spark, "cleaning")).rows.select(
        *cleaning.CLEAN_COLUMNS
    )


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return records without a valid student ID or period, so the registrar can correct them."""
    rejected = trajectories.quarantine_records(
        read_table(spark, folder, "term_records"), new_folder(spark, "cleaning")
    )
    return rejected.select("record_id", "source_file", "id", "periodo", "reason")


def ordered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cleaned record's row number in the sorted export and within the student's history."""
    ordered = trajectories.export_in_order(
        read_table(spark, folder, "term_records"), new_folder(spark, "export")
    )
    return ordered.select(
        "record_id",
        "id",
        "periodo",
        "position",
        "step",
        "first_periodo",
        "is_first_period",
    )


def preview_clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten cleaned records, for spot-checking a new batch."""
    return quality.preview(_typed_records(spark, folder))


def imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count observed, forward-filled and zero-filled grades per programme, and report the longest forward fill."""
    return quality.imputation_audit(
        cleaning.clean_histories(read_table(spark, folder, "term_records"))
    )


def repeated_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (student, period) keys. Each duplicate record triggers its own automaton transition."""
    return quality.repeated_periods(_typed_records(spark, folder))


def cumulative_grade_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find records whose cumulative grade is inconsistent with the previous term, e.g. due to a data entry error."""
    return quality.implausible_cumulative_grades(
        cleaning.build_term_histories(_typed_records(spark, folder))
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per source file and raw column."""
    return quality.missing_values(
        read_table(spark, folder, "term_records"), RAW_COLUMNS, by=["source_file"]
    )


def proxy_grade_check(spark: SparkSession, folder: str) -> DataFrame:
    """Flag source files in which the term grade always equals the cumulative grade."""
    cleaned = cleaning.clean_histories(
        read_table(spark, folder, "term_records"), keep=["source_file"]
    )
    return quality.proxy_grades(cleaned.rows, by=["source_file"])


def approx_student_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct student counts by programme, by term, by both and overall."""
    return quality.student_counts(_typed_records(spark, folder))


def approx_grade_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate grade percentiles per programme, for comparison with the passing threshold."""
    return quality.grade_quantiles(
        cleaning.align_columns(read_table(spark, folder, "term_records"))
    )


def _typed_records(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.to_typed_records(
        cleaning.align_columns(read_table(spark, folder, "term_records"))
    )
