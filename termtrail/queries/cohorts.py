"""Reports on students and cohorts from the archived checkpoints."""

from pyspark.sql import DataFrame, SparkSession

from termtrail.operators import cohorts
from termtrail.sources.tables import read_table


def current_standing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's latest state, active flag and history summary."""
    return cohorts.current_standing(read_table(spark, folder, "checkpoint_rows"))


def state_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's consecutive runs in the same state, with their length and the next state."""
    return cohorts.state_spells(read_table(spark, folder, "checkpoint_rows"))


def state_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count the students in each state, per term and programme."""
    return cohorts.count_students_by_state(read_table(spark, folder, "checkpoint_rows"))


def cohort_exclusion_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each entry cohort's survival curve (share not yet excluded by term), allowing for right-censoring."""
    return cohorts.compute_survival_curve(read_table(spark, folder, "checkpoint_rows"))


def common_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most common routes through the states for each entry programme."""
    return cohorts.find_common_routes(read_table(spark, folder, "checkpoint_rows"))


def transfers_and_absences(spark: SparkSession, folder: str) -> DataFrame:
    """Find programme transfers and enrolment gaps, which the state machine does not model."""
    return cohorts.transfers_and_absences(read_table(spark, folder, "checkpoint_rows"))
