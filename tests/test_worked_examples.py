"""Test queries against hand-calculated results on small tables."""

from termtrail.queries import cohorts, records, samples, transitions
from tests.support import CHECKPOINT_SCHEMA, RAW_SCHEMA, assert_same_rows, write_table

EXCLUSION = "Exclusión"
# The state after each term, from 20191 on; None where the label is missing.
HISTORIES = {"a": "AAB", "b": "ABB", "c": ["A", "B", None, "A"], "d": "BAAB"}
TERMS = (20191, 20192, 20201, 20202)


def write_checkpoint_rows(folder, term_rows):
    rows = [
        (n, "x.csv", student, term, "P", 4.0, 4.0, None, state)
        for n, (student, term, state) in enumerate(term_rows)
    ]
    return write_table(folder, "checkpoint_rows", CHECKPOINT_SCHEMA, rows[::-1])


def histories_to_term_rows(histories):
    return [
        (student, term, state)
        for student, states in histories.items()
        for term, state in zip(TERMS, states)
    ]


def raw(folder, rows):
    return write_table(
        folder,
        "term_records",
        RAW_SCHEMA,
        [(n, *row, None) for n, row in enumerate(rows)][::-1],
    )


def test_cv_folds_are_stratified_and_contiguous_within_each_class(spark, tmp_path):
    # Fold sizes are allocated round-robin: Z appears first and gets 1, 2, 3; the seven A rows get 4, 5, 1, 2, 3, 4, 5.
    folder = write_checkpoint_rows(
        tmp_path,
        histories_to_term_rows(
            {f"s{n}": ["A", target] for n, target in enumerate("ZAAZAAAZAA")}
        ),
    )
    expected = zip(range(0, 20, 2), "ZAAZAAAZAA", [1, 1, 2, 2, 3, 4, 4, 3, 5, 5])
    assert_same_rows(samples.cv_folds(spark, folder), expected)


def test_markov_backtest_trains_on_earlier_terms_only(spark, tmp_path):
    # 20192 has AA, AB, AB, BA and no training data, so "no change" is predicted. Later terms predict A -> B and B -> A.
    # 20201 has AB, BB, AA, of which only the first is predicted correctly; 20202 has AB.
    scores_df = transitions.markov_backtest(
        spark, write_checkpoint_rows(tmp_path, histories_to_term_rows(HISTORIES))
    )
    assert_same_rows(
        scores_df,
        [(20192, 4, 1, 1, 1 / 4), (20201, 3, 1, 2, 1 / 3), (20202, 1, 1, 0, 1.0)],
    )


def test_transition_drift_is_distance_from_overall_distribution(spark, tmp_path):
    # Overall, A transitions to B in four of six pairs, and B transitions to each state once.
    drift_df = transitions.transition_drift(
        spark, write_checkpoint_rows(tmp_path, histories_to_term_rows(HISTORIES))
    )
    expected_from_a = [
        (20191, "A", 3, 0.0),
        (20192, "A", 2, 1 / 6),
        (20201, "A", 1, 1 / 3),
    ]
    assert_same_rows(
        drift_df, [*expected_from_a, (20191, "B", 1, 0.5), (20192, "B", 1, 0.5)]
    )


def test_survival_curve_handles_right_censored_histories(spark, tmp_path):
    term_rows = histories_to_term_rows(
        {
            "leaves": "A",
            "early": ["A", EXCLUSION, EXCLUSION],
            "late": ["A", None, EXCLUSION],
            "stays": "AAAA",
        }
    )
    term_rows += [
        ("skips", 20191, "A"),
        ("skips", 20202, "A"),
        ("skips", 20202, EXCLUSION),
        ("new", 20201, EXCLUSION),
    ]
    expected_first_cohort = [
        (1, 5, 0, 1.0),
        (2, 4, 2, 0.5),
        (3, 2, 1, 0.25),
        (4, 1, 0, 0.25),
    ]
    curve_df = cohorts.cohort_exclusion_curve(
        spark, write_checkpoint_rows(tmp_path, term_rows)
    )
    assert_same_rows(
        curve_df,
        [*((20191, *row) for row in expected_first_cohort), (20201, 1, 1, 1, 0.0)],
    )


def test_imputation_audit_counts_forward_fills_under_filled_row_program(
    spark, tmp_path
):
    rows = [
        ("a", "20191", "P", None, 3.0),
        ("a", "20192", "P", 4.0, float("nan")),
        ("a", "20201", "Q", None, None),
        ("a", "20211", "Q", 0.0, None),
        ("b", "20191", "Q", None, None),
        (None, "20191", "Q", 4.0, 4.0),
    ]
    expected = [
        ("P", "ppp", 1, 0, 1, 0),
        ("P", "ppa", 1, 1, 0, 1),
        ("Q", "ppp", 1, 1, 1, 1),
        ("Q", "ppa", 0, 2, 1, 3),
    ]
    assert_same_rows(records.imputation_audit(spark, raw(tmp_path, rows)), expected)


def test_cumulative_grade_check_marks_only_injected_typo_as_unexplained(
    spark, tmp_path
):
    second_period_by_student = {
        "right": "20192",
        "typo": "20192",
        "twice": "20191",
        "away": "20202",
        "0000000000": "20192",
    }
    rows = [(student, "20191", "P", 3.4, 3.4) for student in second_period_by_student]
    rows += [
        (student, period, "P", 3.6, 3.5 if student == "right" else 5.3)
        for student, period in second_period_by_student.items()
    ]
    rows += [("right", "20201", "P", 3.8, 3.6)]
    flagged_df = records.cumulative_grade_check(spark, raw(tmp_path, rows)).select(
        "id", "reason", "excess"
    )
    expected_reasons = {
        "typo": "unexplained",
        "twice": "same_term",
        "away": "skipped_term",
        "0000000000": "shared_id",
    }
    assert_same_rows(flagged_df, [(*item, 1.7) for item in expected_reasons.items()])
