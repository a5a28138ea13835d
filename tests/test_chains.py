"""Test transition count validation, and check Markov chain limits against known values and iterative solutions."""

import logging
from collections import Counter, defaultdict

import pytest

from termtrail.errors import InvalidInputError
from termtrail.operators import chains, markov
from termtrail.operators.cohorts import build_student_histories
from termtrail.queries import transitions
from tests import awkward
from tests.support import (
    CHECKPOINT_SCHEMA,
    assert_same_rows,
    make_dataframe,
    to_sorted_tuples,
)

COUNTS_SCHEMA = "chain string, from_state string, to_state string, n bigint"


def make_histories(spark, *state_lists):
    terms = [
        (str(s), t, state)
        for s, states in enumerate(state_lists)
        for t, state in enumerate(states)
    ]
    rows = [
        (n, "p", student, term, "A", 3.0, 3.0, None, state)
        for n, (student, term, state) in enumerate(terms)
    ]
    return build_student_histories(make_dataframe(spark, CHECKPOINT_SCHEMA, rows))


def test_null_states_are_logged_and_break_transition_sequence(spark, caplog):
    with caplog.at_level(logging.INFO, logger="termtrail"):
        counts = markov.count_transitions(make_histories(spark, ["a", "b", None, "c"]))
    assert to_sorted_tuples(counts) == [("a", "b", 1)]
    assert "null in 1 of 4 rows (25.0%)" in caplog.text


def test_counting_raises_without_transitions_or_state_column(spark):
    with pytest.raises(InvalidInputError, match="No transitions"):
        markov.count_transitions(make_histories(spark, ["a"], ["b", None]))
    with pytest.raises(InvalidInputError, match="transitions: standing"):
        markov.count_transitions(make_histories(spark, ["a", "b"]), "standing")


def test_limiting_distribution_of_periodic_reducible_and_slow_mixing_chains(spark):
    counts = [("periodic", "a", "b", 3), ("periodic", "b", "a", 1)]
    counts += [(None, "a", "a", 4), (None, "a", "b", 1), (None, "a", "c", 3)]
    counts += [("slow", "a", "a", 10**12), ("slow", "a", "b", 1)]
    expected = [("periodic", "a", 0.75, 0.5), ("periodic", "b", 0.25, 0.5)]
    expected += [(None, "a", 1.0, 0.0), (None, "b", 0.0, 0.25), (None, "c", 0.0, 0.75)]
    expected += [("slow", "a", 1.0, 0.0), ("slow", "b", 0.0, 1.0)]
    assert_same_rows(
        chains.compute_limiting_distribution(
            make_dataframe(spark, COUNTS_SCHEMA, counts), "chain"
        ),
        expected,
    )


def test_limiting_distribution_is_stationary_for_each_program(spark, awkward_tables):
    distribution = {
        (program, state): probability
        for program, state, _, probability in to_sorted_tuples(
            transitions.long_run_state_mix(spark, awkward_tables)
        )
    }
    next_distribution = Counter(distribution)
    for program, source, target, _, p, _ in to_sorted_tuples(
        transitions.program_transition_matrices(spark, awkward_tables)
    ):
        next_distribution[program, source] -= distribution[program, source] * p
        next_distribution[program, target] += distribution[program, source] * p
    assert dict(next_distribution) == pytest.approx(distribution)
    assert sum(distribution.values()) == pytest.approx(len(awkward.PROGRAMS))


def test_exclusion_absorption_matches_value_iteration(
    spark, awkward_tables, at_either_size
):
    rows_by_student = defaultdict(list)
    successors = defaultdict(list)
    for row in sorted(
        awkward.generate_rows("checkpoint_rows"), key=lambda row: (row[3], row[0])
    ):
        rows_by_student[row[2]].append(row)
    for rows in rows_by_student.values():
        states = [row[8] for row in rows]
        for state, next_state in zip(states, [*states[1:], None]):
            if state not in (None, "Exclusión"):
                successors[rows[0][4], state].append(next_state)

    absorption_probs, expected_steps = {}, {}
    for _ in range(2_000):
        for (program, state), next_states in successors.items():
            absorption_probs[program, state] = sum(
                absorption_probs.get((program, n), n == "Exclusión")
                for n in next_states
            ) / len(next_states)
            expected_steps[program, state] = 1 + sum(
                expected_steps.get((program, n), 0) for n in next_states
            ) / len(next_states)
    expected = [
        (*key, len(next_states), absorption_probs[key], expected_steps[key])
        for key, next_states in successors.items()
    ]
    assert_same_rows(transitions.exclusion_absorption(spark, awkward_tables), expected)


def test_rejects_chain_with_too_many_states(spark, monkeypatch):
    monkeypatch.setattr(chains, "MAX_STATES", 2)
    with pytest.raises(InvalidInputError, match="this one has 3"):
        chains.compute_limiting_distribution(
            make_dataframe(
                spark, COUNTS_SCHEMA, [("x", "a", "b", 1), ("x", "b", "c", 1)]
            ),
            "chain",
        )
