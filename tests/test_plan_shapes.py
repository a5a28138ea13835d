"""Tests for physical plan properties that affect performance at scale, and for queries on empty tables."""

import re

import pytest
from termtrail.operators.cleaning import clean_histories
from termtrail.queries.catalog import QUERIES
from termtrail.sources.tables import read_table
from tests import awkward
from tests.support import assert_matches_sql, to_sorted_tuples

FORBIDDEN_PLAN_PATTERN = (
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|SinglePartition"
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return awkward.write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("classify_periods", 0),
        ("metrics_panel", 0),
        ("metrics_importances", 0),
        ("metrics_confusion_cells", 0),
        ("top3_states", 0),
        ("form_payloads", 0),
        ("stratified_split", 0),
        ("rule_set_trajectories", 1),
        ("current_standing", 1),
        ("state_spells", 1),
        ("transfers_and_absences", 1),
        ("null_profile", 1),
        ("classification_report", 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_forbidden_operators(
    spark, tables, plan_of, name, shuffles
):
    plan = plan_of(QUERIES[name](spark, tables("sf0.001")))
    assert plan.count("- Exchange ") == shuffles
    assert not re.search(FORBIDDEN_PLAN_PATTERN, plan)


def test_workbook_is_decoded_once(spark, tables, plan_of):
    assert (
        plan_of(QUERIES["workbook_validation"](spark, tables("sf0.001"))).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "ordered_records",
        "preview_clean_records",
        "rule_set_impact",
        "checkpoint_discovery",
        "checkpoint_summary",
        "state_forecast",
        "request_grade_drift",
        "serving_code_drift",
        "stream_ingest_uploads",
        "stream_request_outcomes",
    ],
)
def test_query_matches_sql_on_empty_tables(spark, empty_tables, name):
    assert_matches_sql(spark, QUERIES[name], empty_tables)


def test_approx_student_counts_are_zero_for_empty_input(spark, empty_tables):
    assert to_sorted_tuples(QUERIES["approx_student_counts"](spark, empty_tables)) == [
        (None, None, 0, 0)
    ]
