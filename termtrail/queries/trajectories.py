"""Queries that run the academic-standing automaton on raw term records under current and proposed rules."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrail.domain import GRADES, STATE_COLUMN, SYMBOL_COLUMN, Thresholds
from termtrail.functions.grades import period_class
from termtrail.operators import automaton, cleaning, regulations
from termtrail.operators.histories import Histories
from termtrail.operators.measures import WindowMeasure
from termtrail.plans import merging, trajectories
from termtrail.sources.records import read_records
from termtrail.sources.scratch import new_folder
from termtrail.sources.tables import read_table, table_path

SWEPT_THRESHOLDS = (3.0, 3.2, 3.4)
CHECKPOINT_CUTOFF = "2024-01-01 00:00:00"
CHANGE_COLUMNS = (
    "action",
    "id",
    "periodo",
    *GRADES,
    STATE_COLUMN,
    SYMBOL_COLUMN,
    "previous_state",
)


def classify_periods(
    spark: SparkSession, folder: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Classify each raw term record by its grades, without imputing missing values."""
    records = cleaning.align_columns(read_table(spark, folder, "term_records"))
    return records.select(
        "record_id",
        period_class(F.col("ppp"), F.col("ppa"), thresholds).alias("period_class"),
    )


def build_trajectories(
    spark: SparkSession, folder: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Build the checkpoint and return each cleaned term with the student's state and incoming transition."""
    raw = read_records(spark, table_path(folder, "term_records"))
    checkpoint = trajectories.build_checkpoint(
        raw, new_folder(spark, "trajectories"), thresholds
    )
    return checkpoint.select(*automaton.TRAJECTORY_COLUMNS)


def merge_late_records(
    spark: SparkSession, folder: str, cutoff: str = CHECKPOINT_CUTOFF
) -> DataFrame:
    """Checkpoint records that arrived before ``cutoff``, upsert the rest, and return inserted and updated rows."""
    raw = read_table(spark, folder, "term_records")
    output = new_folder(spark, "trajectories")
    trajectories.build_checkpoint(raw.where(arrived_before(cutoff)), output)
    return merging.merge_records(raw.where(~arrived_before(cutoff)), output).select(
        "record_id", *CHANGE_COLUMNS
    )


def export_checkpoint(
    spark: SparkSession, folder: str, cutoff: str = CHECKPOINT_CUTOFF
) -> DataFrame:
    """Export the checkpoint as of ``cutoff`` to CSV, merge the later records, and return the refreshed export."""
    raw = read_table(spark, folder, "term_records")
    output = new_folder(spark, "trajectories")
    trajectories.build_checkpoint(raw.where(arrived_before(cutoff)), output)
    trajectories.export_checkpoint(spark, output, output)
    merging.merge_records(raw.where(~arrived_before(cutoff)), output)
    return trajectories.export_checkpoint(spark, output, output)


def arrived_before(cutoff: str) -> Column:
    return F.col("arrived_at").cast("timestamp_ntz") < F.lit(cutoff).cast(
        "timestamp_ntz"
    )


def rule_set_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the state for each cleaned term under every proposed rule set."""
    rule_sets = regulations.load_rule_sets(
        read_table(spark, folder, "transition_rules")
    )
    return regulations.run_rule_sets(
        _load_cleaned_histories(spark, folder),
        rule_sets,
        keep=["record_id", "id", "periodo"],
    )


def rule_set_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare students' latest states under the current rules and under each proposed rule set."""
    rule_sets = regulations.load_rule_sets(
        read_table(spark, folder, "transition_rules")
    )
    return regulations.compare_with_current_rules(
        _load_cleaned_histories(spark, folder, **regulations.continuation_measures()),
        rule_sets,
    )


def threshold_sweep(
    spark: SparkSession, folder: str, values: tuple[float, ...] = SWEPT_THRESHOLDS
) -> DataFrame:
    """Count term records and students per state for each combination of passing thresholds."""
    grid = [Thresholds(ppp, ppa) for ppp, ppa in product(values, repeat=2)]
    return regulations.sweep_thresholds(
        _load_cleaned_histories(spark, folder, **regulations.continuation_measures()),
        grid,
    )


def rule_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each rule applies, including default self-transitions where no rule matches."""
    return automaton.rule_usage(
        automaton.run_automaton(_load_cleaned_histories(spark, folder)).rows
    )


def registrar_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the automaton's states with the academic standings recorded by the registrar."""
    return automaton.registrar_agreement(
        automaton.run_automaton(_load_cleaned_histories(spark, folder)).rows
    )


def _load_cleaned_histories(
    spark: SparkSession, folder: str, **others: WindowMeasure
) -> Histories:
    return cleaning.clean_histories(read_table(spark, folder, "term_records"), **others)
