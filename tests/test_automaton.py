"""Test both automaton implementations against a plain Python reference, and the checkpoint that stores the result."""

import logging
import math
import random
from itertools import product

import pytest

from termtrail import domain
from termtrail.domain import STATE_COLUMN, SYMBOL_COLUMN, TransitionRule
from termtrail.errors import InvalidInputError, MissingSourceError
from termtrail.operators import regulations
from termtrail.operators.cleaning import clean_histories, rejected_records
from termtrail.plans import merging
from termtrail.queries.trajectories import threshold_sweep
from termtrail.queries.trajectories_sql import BUILD_TRAJECTORIES
from termtrail.sources.tables import read_table
from tests.support import RAW_SCHEMA, assert_same_rows, configured, make_dataframe

GRADES_BY_KIND = {
    "regular": (3.2, 3.2),
    "recuperacion": (4.0, 3.1),
    "pap": (3.1, 4.0),
    "exclusion": (1.0, 1.0),
}
RESULT_COLUMNS = ("id", "periodo", STATE_COLUMN, SYMBOL_COLUMN)


def make_raw_records(spark, histories):
    terms = [
        (str(s), str(t), "A", *GRADES_BY_KIND[period_class], None)
        for s, period_classes in enumerate(histories)
        for t, period_class in enumerate(period_classes)
    ]
    return make_dataframe(
        spark, RAW_SCHEMA, [(n, *term) for n, term in enumerate(terms)]
    )


def run_reference_automaton(histories, rules=domain.CURRENT_RULES):
    transitions = {rule[:2]: rule[2:] for rule in rules}
    for student, period_classes in enumerate(histories):
        state, symbol = domain.FIRST_TIME, "n"
        for term, period_class in enumerate(period_classes):
            if term:
                state, symbol = transitions.get((state, period_class), (state, "a"))
            yield str(student), term, state, symbol


def test_history_dependent_state_carries_across_segment_and_batch_boundaries(
    spark, at_either_size
):
    rng = random.Random(2)
    states = [domain.FIRST_TIME, *"abcdef"]
    rules = [
        TransitionRule(s, period_class, t, t[0])
        for period_class in GRADES_BY_KIND
        for s, t in zip(states, rng.sample(states, len(states)))
    ]
    histories = [
        rng.choices(list(GRADES_BY_KIND), k=length) for length in (1, 2, 9, 700)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 11}):
        trajectories = regulations.run_rule_sets(
            clean_histories(make_raw_records(spark, histories)),
            {"x": rules},
            ["id", "periodo"],
        )
        assert_same_rows(
            trajectories.drop("rule_set", "period_class"),
            run_reference_automaton(histories, rules),
        )


def test_rejects_conflicting_rules(spark):
    rules = [TransitionRule("a", "pap", "b", "x"), TransitionRule("a", "pap", "c", "x")]
    with pytest.raises(InvalidInputError, match="two different rules"):
        regulations.run_rule_sets(
            clean_histories(make_raw_records(spark, [])), {"x": rules}, ["id"]
        )


@pytest.mark.parametrize("value", [0, -3.2, math.nan])
def test_thresholds_must_be_positive(spark, tables, value):
    with pytest.raises(InvalidInputError, match="above zero"):
        threshold_sweep(spark, tables("sf0.001"), values=(3.2, value))


def test_merge_requires_existing_checkpoint(spark, tmp_path):
    with pytest.raises(MissingSourceError, match="No complete table"):
        merging.merge_records(make_raw_records(spark, [["pap"]]), str(tmp_path))
