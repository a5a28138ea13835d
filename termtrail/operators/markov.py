"""Markov chain estimates from keyed, ordered state histories.

Each function shuffles the rows once to pair consecutive states, then aggregates the pairs immediately.
Subsequent windows run over the aggregated counts, whose size depends on the number of states, terms and
programmes but not on the number of students.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrail.domain import APPLICANT, STATE_COLUMN
from termtrail.errors import InvalidInputError, require_columns
from termtrail.functions.numbers import sum_where
from termtrail.operators.histories import Histories
from termtrail.operators.measures import next_value, previous_value
from termtrail.operators.skew import skew_aware_join
from termtrail.sources.scratch import materialize, stage, coalesce_if_small

logger = logging.getLogger(__name__)

PAIR_COLUMNS = ["from_state", "to_state"]


def with_next_state(histories: Histories, state_col: str = STATE_COLUMN) -> DataFrame:
    """Add each row's state as ``from_state`` and the next row's state, if any, as ``to_state``."""
    require_columns(histories.rows, [state_col], "counting transitions")
    return histories.measure(to_state=next_value(F.col(state_col))).rows.withColumn(
        "from_state", F.col(state_col)
    )


def pair_counts(
    histories: Histories, state_col: str = STATE_COLUMN, by: Sequence[str] = ()
) -> DataFrame:
    """Count consecutive state pairs, grouped by the earlier row's ``by`` columns. Skip pairs with a null state."""
    return (
        with_next_state(histories, state_col)
        .dropna(subset=PAIR_COLUMNS)
        .groupBy(*by, *PAIR_COLUMNS)
        .agg(F.count("*").alias("n"))
    )


def count_transitions(histories: Histories, state_col: str = STATE_COLUMN) -> DataFrame:
    """Return each observed transition with its count ``n``. Log the null state count and raise if no pairs exist."""
    require_columns(histories.rows, [state_col], "counting transitions")
    return _count_incoming_transitions(
        histories.measure(from_state=previous_value(F.col(state_col))).rows, state_col
    )


def count_automaton_transitions(
    trajectories: Histories, state_col: str = STATE_COLUMN
) -> DataFrame:
    """Like :func:`count_transitions`, but reuse the automaton's ``from_state`` column to avoid a window."""
    if state_col != STATE_COLUMN:
        return count_transitions(trajectories, state_col)
    return _count_incoming_transitions(
        trajectories.rows.withColumn(
            "from_state", F.nullif("from_state", F.lit(APPLICANT))
        ),
        state_col,
    )


def count_event_transitions(
    events: DataFrame, keys: Sequence[str], order_by: Sequence[str], state_col: str
) -> DataFrame:
    """Like :func:`count_transitions`, for any event table, including one with duplicates. The state breaks ties.

    Duplicate rows have no deterministic order, so they are aggregated first; ``c`` identical rows contribute
    ``c - 1`` self-transitions.
    """
    require_columns(events, [*keys, *order_by, state_col], "counting transitions")
    deduplicated = stage(
        events.groupBy(*keys, *order_by, state_col).agg(F.count("*").alias("_copies"))
    )
    df = (
        Histories.of(deduplicated, keys, [*order_by, state_col])
        .measure(_previous=previous_value(F.col(state_col)))
        .rows
    )
    incoming_transitions = F.array(
        F.struct(
            F.col("_previous").alias("from_state"),
            F.lit(1).cast("bigint").alias("_weight"),
        ),
        F.struct(
            F.col(state_col).alias("from_state"),
            (F.col("_copies") - 1).alias("_weight"),
        ),
    )
    return _count_incoming_transitions(
        df.select(state_col, F.inline(incoming_transitions)).where(
            F.col("_weight") > 0
        ),
        state_col,
        "_weight",
    )


def contingency_table(counts: DataFrame) -> DataFrame:
    """Return a row for every combination of observed ``from_state`` and ``to_state``, filling missing counts with 0."""
    next_states = counts.agg(F.collect_set("to_state")).scalar()
    return (
        counts.groupBy("from_state")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("to_state", "n"))).alias("cells")
        )
        .withColumn("next_states", next_states)
        .select("from_state", "cells", F.explode("next_states").alias("to_state"))
        .select(
            *PAIR_COLUMNS,
            F.coalesce(F.try_element_at("cells", "to_state"), F.lit(0)).alias("n"),
        )
    )


def with_probabilities(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add the transition probability ``p``, conditional on ``from_state`` and ``group_cols``."""
    return counts.withColumn("p", F.col("n") / _total(*group_cols, "from_state"))


def wide_matrix(counts: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per ``from_state``, with a probability per ``columns`` entry (name to state) and ``other_states``."""
    next_state, n = F.col("to_state"), F.col("n")
    conditions = {name: next_state == state for name, state in columns.items()}
    conditions["other_states"] = ~next_state.isin(*columns.values())
    probabilities = [
        (sum_where(condition, n) / F.sum(n)).alias(name)
        for name, condition in conditions.items()
    ]
    return counts.groupBy("from_state").agg(F.sum(n).alias("n_pairs"), *probabilities)


def group_matrices(
    histories: Histories, group_col: str, state_col: str = STATE_COLUMN
) -> DataFrame:
    """Estimate a transition matrix per ``group_col`` value, with the pooled probabilities as ``p_overall``."""
    counts = pair_counts(histories, state_col, [group_col]).withColumn(
        "p_overall", _overall_share()
    )
    return with_probabilities(counts, [group_col]).select(
        group_col, *PAIR_COLUMNS, "n", "p", "p_overall"
    )


def drift(
    histories: Histories, group_col: str, state_col: str = STATE_COLUMN
) -> DataFrame:
    """Compute the total variation distance between each group's next-state distribution and the pooled one."""
    counts = pair_counts(histories, state_col, [group_col]).withColumns(
        {"all_from_state": _total("from_state"), "all_in_cell": _total(*PAIR_COLUMNS)}
    )
    abs_diff_sum = F.sum(
        F.abs(F.col("p") - F.col("all_in_cell") / F.col("all_from_state"))
    )
    # Next states not observed in the group have no row, so each contributes its full pooled probability.
    unobserved_mass = (F.max("all_from_state") - F.sum("all_in_cell")) / F.max(
        "all_from_state"
    )
    return (
        with_probabilities(counts, [group_col])
        .groupBy(group_col, "from_state")
        .agg(
            F.sum("n").alias("n_pairs"),
            ((abs_diff_sum + unobserved_mass) / 2).alias("distance"),
        )
    )


def second_order(histories: Histories, state_col: str = STATE_COLUMN) -> DataFrame:
    """Estimate next-state probabilities given the last two states (``p``) and the last one (``p_first_order``)."""
    triple_cols = ["previous_state", *PAIR_COLUMNS]
    df = histories.measure(
        previous_state=previous_value(F.col(state_col)),
        to_state=next_value(F.col(state_col)),
    ).rows
    triples = df.withColumn("from_state", F.col(state_col)).dropna(subset=triple_cols)
    counts = (
        triples.groupBy(*triple_cols)
        .agg(F.count("*").alias("n"))
        .withColumn("p_first_order", _overall_share())
    )
    return with_probabilities(counts, ["previous_state"]).select(
        *triple_cols, "n", "p", "p_first_order"
    )


def likelihoods(histories: Histories, state_col: str = STATE_COLUMN) -> DataFrame:
    """Compute each history's log-likelihood under the transition matrix estimated from all histories."""
    counts_per_history = stage(pair_counts(histories, state_col, histories.keys))
    matrix = materialize(
        with_probabilities(
            counts_per_history.groupBy(*PAIR_COLUMNS).agg(F.sum("n").alias("n"))
        ).drop("n")
    )
    log_likelihood = F.sum(F.col("n") * F.log("p"))
    return (
        skew_aware_join(counts_per_history, matrix, PAIR_COLUMNS)
        .groupBy(*histories.keys)
        .agg(
            F.sum("n").alias("n_pairs"),
            log_likelihood.alias("log_likelihood"),
            (log_likelihood / F.sum("n")).alias("mean_log_likelihood"),
            F.min("p").alias("min_probability"),
        )
    )


def backtest(
    histories: Histories, period_col: str = "periodo", state_col: str = STATE_COLUMN
) -> DataFrame:
    """Compute per-period accuracy when predicting states from the most frequent transitions in all earlier periods."""
    df = histories.measure(from_state=previous_value(F.col(state_col))).rows.withColumn(
        "to_state", F.col(state_col)
    )
    counts = (
        df.dropna(subset=PAIR_COLUMNS)
        .groupBy(period_col, *PAIR_COLUMNS)
        .agg(F.count("*").alias("n"))
    )
    n = F.col("n")
    cumulative_count = F.sum(n).over(
        Window.partitionBy(*PAIR_COLUMNS).orderBy(period_col)
    )
    # Cumulative counts never decrease, so the highest one in any earlier period identifies the most frequent next state.
    prior_periods_window = (
        Window.partitionBy("from_state")
        .orderBy(period_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    most_frequent_state = F.min(F.struct(-F.col("seen"), F.col("to_state"))).over(
        prior_periods_window
    )["to_state"]
    return (
        counts.withColumn("seen", cumulative_count)
        .withColumn("predicted", F.coalesce(most_frequent_state, F.col("from_state")))
        .groupBy(period_col)
        .agg(
            F.sum(n).alias("n_pairs"),
            sum_where(F.col("predicted") == F.col("to_state"), n).alias("n_correct"),
            sum_where(F.col("from_state") == F.col("to_state"), n).alias("n_unchanged"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_pairs"))
    )


def _count_incoming_transitions(
    df: DataFrame, state_col: str, weight_col: str | None = None
) -> DataFrame:
    """Count rows by ``from_state`` and current state, and return the non-null pairs. Raise if there are none."""
    count_expr = F.sum(weight_col) if weight_col else F.count("*")
    counts = materialize(
        df.groupBy("from_state", F.col(state_col).alias("to_state")).agg(
            count_expr.alias("n")
        )
    )
    is_pair = F.col("from_state").isNotNull() & F.col("to_state").isNotNull()
    n = F.col("n")
    n_rows, n_null, n_pairs = (
        coalesce_if_small(counts)
        .agg(
            sum_where(F.lit(True), n),
            sum_where(F.col("to_state").isNull(), n),
            sum_where(is_pair, n),
        )
        .first()
    )
    logger.info(
        "%s is null in %d of %d rows (%.1f%%)",
        state_col,
        n_null,
        n_rows,
        100 * n_null / max(n_rows, 1),
    )
    if not n_pairs:
        raise InvalidInputError(
            f"No transitions: no history has two consecutive rows with a value of {state_col}"
        )
    return coalesce_if_small(counts).where(is_pair)


def _total(*columns: str) -> Column:
    return F.sum("n").over(Window.partitionBy(*columns))


def _overall_share() -> Column:
    return _total(*PAIR_COLUMNS) / _total("from_state")
