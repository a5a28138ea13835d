"""Tests for column aliases, type casting, grade imputation and approximate aggregates over raw records."""

import math
from bisect import bisect_left, bisect_right
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from termtrail.errors import InvalidInputError
from termtrail.operators import cleaning
from termtrail.queries import records
from termtrail.queries.records_sql import TYPED_RECORDS, strip_whitespace
from termtrail.sources.tables import read_table
from tests.support import RAW_SCHEMA, make_dataframe, run_sql, to_sorted_tuples


def collect_cleaned_rows(raw_df, *columns):
    return [
        row[1:]
        for row in sorted(
            cleaning.clean_histories(raw_df)
            .rows.select("record_id", *columns)
            .collect()
        )
    ]


def test_missing_grades_are_forward_filled_and_default_to_zero(spark):
    grades = [
        (None, math.nan),
        (3.0, 2.0),
        (None, None),
        (4.0, math.nan),
        (math.nan, 9.0),
    ]
    raw_df = make_dataframe(
        spark,
        RAW_SCHEMA,
        [(n, "7", "20191", "A", *pair, None) for n, pair in enumerate(grades)],
    )
    assert collect_cleaned_rows(raw_df, "ppp", "ppa") == [
        (0.0, 0.0),
        (3.0, 2.0),
        (3.0, 2.0),
        (4.0, 2.0),
        (4.0, 9.0),
    ]


def test_strings_are_trimmed_and_nulls_get_placeholders(spark):
    rows = [
        (1, " 007\t", " 20191.9", " Arte ", 3.0, 3.0, "  exclusión\t"),
        (2, "7", "1", None, 3.0, 3.0, None),
    ]
    assert collect_cleaned_rows(
        make_dataframe(spark, RAW_SCHEMA, rows),
        "id",
        "periodo",
        "programa",
        "estado_original",
    ) == [
        ("007", 20191, "Arte", "EXCLUSIÓN"),
        ("7", 1, "nan", "DESCONOCIDO"),
    ]


def test_missing_grade_columns_default_to_zero(spark):
    raw_df = make_dataframe(
        spark,
        "record_id bigint, ID string, PERIODO int, PROGRAMA string",
        [(1, "a", 1, "A")],
    )
    assert collect_cleaned_rows(raw_df, "ppp", "ppa") == [(0.0, 0.0)]


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(InvalidInputError, match="columns: periodo, programa"):
        cleaning.clean_histories(
            make_dataframe(spark, RAW_SCHEMA, []).drop("periodo", "programa")
        )


def test_approx_student_counts_are_within_five_percent(spark, tables):
    sql = f"SELECT programa, periodo, count(*), count(DISTINCT id) FROM ({TYPED_RECORDS}) GROUP BY CUBE (1, 2)"
    exact_rows = to_sorted_tuples(run_sql(sql, tables("sf0.01")))
    approx_rows = to_sorted_tuples(
        records.approx_student_counts(spark, tables("sf0.01"))
    )
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert all(
        abs(approx[3] - exact[3]) <= max(3, 0.05 * exact[3])
        for approx, exact in zip(approx_rows, exact_rows)
    )


def test_approx_quantile_rank_error_is_within_one_percent(spark, tables):
    sql = f"""
        SELECT coalesce({strip_whitespace("programa")}, 'nan'), grade, list(value ORDER BY value)
        FROM term_records UNPIVOT (value FOR grade IN (promedio AS ppp, promedio_acumulado AS ppa))
        WHERE NOT isnan(value) GROUP BY ALL"""
    groups = {
        (program, grade): values
        for program, grade, values in to_sorted_tuples(run_sql(sql, tables("sf0.01")))
    }
    quantiles = to_sorted_tuples(
        records.approx_grade_quantiles(spark, tables("sf0.01"))
    )
    assert len(quantiles) == 5 * len(groups)
    for program, grade, percentile, n_values, n_below, value in quantiles:
        values = groups[program, grade]
        target_rank = percentile * len(values) / 100
        tolerance = 0.01 * len(values) + 1
        assert (n_values, n_below) == (len(values), bisect_left(values, 3.2))
        assert value in values
        assert (
            bisect_left(values, value) + 1 - tolerance
            <= target_rank
            <= bisect_right(values, value) + tolerance
        )
