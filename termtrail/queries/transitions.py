"""Markov transition matrices for academic states, with assumption checks and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from termtrail import domain
from termtrail.operators import chains, cohorts, markov
from termtrail.operators.automaton import run_automaton
from termtrail.operators.cleaning import clean_histories
from termtrail.operators.histories import Histories
from termtrail.sources.tables import read_table

WIDE_COLUMNS = {
    "continuo_regular": domain.CONTINUING,
    "exclusion": domain.EXCLUDED,
    "pap": domain.PARTIAL_PROBATION,
    "pat": domain.TOTAL_PROBATION,
    "primera_vez": domain.FIRST_TIME,
    "recuperacion": domain.RECOVERING,
}


def transition_matrix(
    spark: SparkSession, folder: str, state: str = domain.STATE_COLUMN
) -> DataFrame:
    """Estimate the probability of each next state given the current state from the raw term records."""
    trajectories = run_automaton(
        clean_histories(read_table(spark, folder, "term_records"))
    )
    return _full_matrix(markov.count_automaton_transitions(trajectories, state))


def registrar_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the transition matrix for the academic standings recorded by the registrar."""
    cleaned = clean_histories(read_table(spark, folder, "term_records"))
    return _full_matrix(markov.count_transitions(cleaned, "estado_original"))


def event_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the transition matrix for event types, ordering each user's events by timestamp."""
    events = read_table(spark, folder, "events").dropna(subset=["user_id", "ts"])
    return _full_matrix(
        markov.count_event_transitions(
            events, ["user_id"], ["ts", "event_id"], "event_type"
        )
    )


def transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the contingency table of current state by next state from the archived checkpoints."""
    return markov.contingency_table(
        markov.count_transitions(_load_archived_histories(spark, folder))
    )


def transition_matrix_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transition matrix for the archived checkpoints, with one column per next state."""
    return markov.wide_matrix(
        markov.pair_counts(_load_archived_histories(spark, folder)), WIDE_COLUMNS
    )


def program_transition_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each programme's transition probabilities alongside the overall probabilities."""
    return markov.group_matrices(_load_archived_histories(spark, folder), "programa")


def transition_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each term's drift from the overall transition matrix to check time homogeneity."""
    return markov.drift(_load_archived_histories(spark, folder), "periodo")


def second_order_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare second-order and first-order transition probabilities to check the Markov property."""
    return markov.second_order(_load_archived_histories(spark, folder))


def trajectory_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each student history's likelihood under the transition matrix. Unlikely ones are often mislabelled."""
    return markov.likelihoods(_load_archived_histories(spark, folder))


def markov_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the accuracy of predicting each term from earlier transition counts, as a random forest baseline."""
    return markov.backtest(_load_archived_histories(spark, folder))


def multi_step_transitions(
    spark: SparkSession, folder: str, terms: int = 10
) -> DataFrame:
    """Compute the n-step transition probabilities for 1 to ``terms`` terms ahead."""
    return chains.compute_n_step_probabilities(
        markov.pair_counts(_load_archived_histories(spark, folder)), range(1, terms + 1)
    )


def long_run_state_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the limiting state distribution of each programme's Markov chain."""
    return chains.compute_limiting_distribution(
        markov.pair_counts(_load_archived_histories(spark, folder), by=["programa"]),
        "programa",
    )


def exclusion_absorption(spark: SparkSession, folder: str) -> DataFrame:
    """Compute eventual exclusion probability and terms until exclusion or leaving, by entry programme and state."""
    return chains.compute_exclusion_risk(_load_archived_histories(spark, folder))


def state_forecast(spark: SparkSession, folder: str, terms: int = 6) -> DataFrame:
    """Forecast how many of the latest term's students will be in each state over the next ``terms`` terms."""
    checkpoints = read_table(spark, folder, "checkpoint_rows")
    return chains.forecast_enrolment(
        cohorts.count_latest_enrolment(checkpoints),
        markov.pair_counts(cohorts.build_student_histories(checkpoints)),
        terms,
    )


def _load_archived_histories(spark: SparkSession, folder: str) -> Histories:
    return cohorts.build_student_histories(read_table(spark, folder, "checkpoint_rows"))


def _full_matrix(counts: DataFrame) -> DataFrame:
    return markov.with_probabilities(markov.contingency_table(counts))
