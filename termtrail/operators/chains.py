"""Markov chain analysis: n-step transition probabilities, limiting distributions and absorption.

Spark aggregates histories into transition counts. The linear algebra then runs in tasks, one chain at a time,
on an n_states x n_states matrix.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termtrail.domain import EXCLUDED, STATE_COLUMN
from termtrail.errors import InvalidInputError
from termtrail.operators.histories import Histories
from termtrail.operators.markov import PAIR_COLUMNS
from termtrail.operators.measures import first_value, next_value
from termtrail.sources.scratch import materialize, coalesce_if_small

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matrices are dense, so cap the number of states. A higher-cardinality column is not a valid state column.
MAX_STATES = 2_000
# Limiting probabilities below this threshold are reported as zero.
NEGLIGIBLE = 1e-9
_MAX_SQUARINGS = 128


def compute_n_step_probabilities(counts: DataFrame, steps: range) -> DataFrame:
    """Compute the n-step transition probability ``p`` for every pair of states and each n in ``steps``."""

    def compute_matrix_powers(chain: pa.Table) -> dict:
        states, count_matrix = _build_count_matrix(chain)
        transition_matrix = _to_transition_matrix(count_matrix)
        p = np.stack([np.linalg.matrix_power(transition_matrix, n) for n in steps])
        step, source, target = np.indices(p.shape).reshape(3, -1)
        return {
            "n_steps": np.array(steps, dtype=np.int32)[step],
            "from_state": states.take(source),
            "to_state": states.take(target),
            "p": p.ravel(),
        }

    schema = "n_steps int, from_state string, to_state string, p double"
    return _apply_per_chain(
        counts.withColumn("chain", F.lit(0)), "chain", compute_matrix_powers, schema
    ).drop("chain")


def compute_limiting_distribution(counts: DataFrame, group_column: str) -> DataFrame:
    """Compute each group's source-state distribution and the limiting distribution reached from it."""

    def solve_limit(chain: pa.Table) -> dict:
        states, count_matrix = _build_count_matrix(chain)
        initial = count_matrix.sum(axis=1) / count_matrix.sum()
        limit = initial @ _cesaro_limit(_to_transition_matrix(count_matrix))
        return {
            "state": states,
            "start_share": initial,
            "long_run_share": np.where(limit < NEGLIGIBLE, 0.0, limit),
        }

    return _apply_per_chain(
        counts,
        group_column,
        solve_limit,
        "state string, start_share double, long_run_share double",
    )


def compute_exclusion_risk(histories: Histories) -> DataFrame:
    """Compute the exclusion probability and expected steps to absorption per entry programme and state.

    A history ends when the student is excluded or leaves. A missing next state is treated as leaving.
    """
    state = F.col(STATE_COLUMN)
    df = histories.measure(
        entry_programa=first_value(F.col("programa")), to_state=next_value(state)
    ).rows
    counts = (
        df.where(state != EXCLUDED)
        .groupBy("entry_programa", state.alias("from_state"), "to_state")
        .agg(F.count("*").alias("n"))
    )

    def solve_absorption(chain: pa.Table) -> dict:
        states, count_matrix = _build_count_matrix(chain)
        n_rows = count_matrix.sum(axis=1)
        is_transient = n_rows > 0
        is_exclusion = np.array([name == EXCLUDED for name in states.to_pylist()])
        # First-step equations, multiplied by each state's count so that all coefficients are exact.
        coefficients = (np.diag(n_rows) - count_matrix)[
            np.ix_(is_transient, is_transient)
        ]
        constants = np.column_stack(
            [count_matrix[:, is_exclusion].sum(axis=1), n_rows]
        )[is_transient]
        p_exclusion, expected_steps = np.linalg.solve(coefficients, constants).T
        return {
            "state": states.filter(is_transient),
            "n_rows": n_rows[is_transient],
            "p_exclusion": np.where(
                p_exclusion < NEGLIGIBLE, 0.0, np.minimum(p_exclusion, 1.0)
            ),
            "expected_steps": np.maximum(expected_steps, 1.0),
        }

    schema = "state string, n_rows bigint, p_exclusion double, expected_steps double"
    return _apply_per_chain(counts, "entry_programa", solve_absorption, schema)


def forecast_enrolment(
    enrolment: DataFrame, counts: DataFrame, n_terms: int
) -> DataFrame:
    """Forecast student counts per programme and state for the current term and each of the next ``n_terms``.

    ``enrolment`` must have ``programa``, ``state`` and ``n_students``. States absent from the chain are dropped.
    """
    probabilities = compute_n_step_probabilities(counts, range(n_terms + 1))
    return (
        enrolment.join(probabilities, enrolment["state"] == probabilities["from_state"])
        .groupBy(
            "programa",
            F.col("n_steps").alias("terms_ahead"),
            F.col("to_state").alias("state"),
        )
        .agg(F.sum(F.col("n_students") * F.col("p")).alias("expected_students"))
    )


def _apply_per_chain(
    counts: DataFrame,
    group_column: str,
    solver: Callable[[pa.Table], dict],
    schema: str,
) -> DataFrame:
    counts = coalesce_if_small(materialize(counts))
    n_states = counts.select(F.explode(F.array(*PAIR_COLUMNS))).distinct().count()
    if n_states > MAX_STATES:
        raise InvalidInputError(
            f"A chain can have up to {MAX_STATES:,} states, but this one has {n_states:,}"
        )

    def apply_solver(chain: pa.Table) -> pa.Table:
        result = pa.table(solver(chain))
        return result.add_column(
            0, group_column, pa.repeat(chain[group_column][0], result.num_rows)
        )

    return counts.groupBy(group_column).applyInArrow(
        apply_solver,
        StructType([counts.schema[group_column], *StructType.fromDDL(schema)]),
    )


def _build_count_matrix(chain: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the chain's sorted states, including null, and its square matrix of transition counts."""
    states = (
        pa.chunked_array(chain["from_state"].chunks + chain["to_state"].chunks)
        .unique()
        .sort()
    )
    source, target = (
        pc.index_in(chain[column], states).to_numpy() for column in PAIR_COLUMNS
    )
    count_matrix = np.zeros((len(states), len(states)), dtype=np.int64)
    count_matrix[source, target] = chain["n"].to_numpy()
    return states, count_matrix


def _to_transition_matrix(counts: np.ndarray) -> np.ndarray:
    """Normalise each row to sum to 1. States with no outgoing transitions become absorbing."""
    counts = counts + np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)


def _cesaro_limit(transition_matrix: np.ndarray) -> np.ndarray:
    """Compute the limit of the mean of the first k matrix powers.

    The lazy chain (P + I) / 2 has the same limit but is aperiodic, so its powers converge to it directly,
    even when the chain has several closed classes.
    """
    power = (transition_matrix + np.eye(len(transition_matrix))) / 2
    for _ in range(_MAX_SQUARINGS):
        power, previous = _to_transition_matrix(power @ power), power
        if np.allclose(power, previous, rtol=1e-14, atol=0):
            break
    return power
