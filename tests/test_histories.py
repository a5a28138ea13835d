"""Tests that segmented windows match unsegmented windows and distribute a hot key across tasks."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from termtrail.operators import measures, skew
from termtrail.operators.histories import SEGMENT, Histories
from termtrail.operators.numbering import number_rows
from termtrail.session import SEGMENT_ROWS
from termtrail.sources.scratch import stage
from tests.support import assert_same_rows, configured, make_dataframe


@pytest.fixture
def skewed(spark):
    """Return 600,000 rows, a third of which share the same key and first sort column value."""
    n = F.col("id")
    is_hot = n % 3 == 0
    key = F.when(is_hot, -1).otherwise((n / 9).cast("int"))
    term = F.when(is_hot, 0).otherwise(n % 7)
    return spark.range(600_000).select(
        key.alias("key"), term.alias("term"), n.alias("n")
    )


def compute_expected_rows(rows):
    for _, history in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        history = list(history)
        values = [value for _, _, value in history]
        for i, row in enumerate(history):
            preceding = [value for value in values[:i] if value is not None]
            non_null = [value for value in values[: i + 1] if value is not None]
            matches = [position for _, position, value in history[:i] if value == 3]
            lag_lead = (
                values[i - 1] if i else None,
                values[i + 1] if i + 1 < len(values) else None,
            )
            aggregates = (
                max(preceding, default=None),
                min(preceding, default=None),
                matches[1] if matches[1:] else None,
            )
            yield (
                *row,
                i + 1,
                sum(non_null),
                non_null[-1] if non_null else None,
                values[0],
                *lag_lead,
                *aggregates,
            )


@pytest.mark.parametrize("segment_rows", [1, 5, 40, 50_000])
def test_window_measures_match_reference_implementation(spark, segment_rows):
    choice = random.Random(segment_rows).choice
    keys = ["hot"] * 12 + [None] * 6 + list("abcdefghijklmnop")
    rows = [
        (choice(keys), position, choice([None] * 5 + [0, 3, 3, 7, -2]))
        for position in range(-50, 550)
    ]
    value = F.col("value")
    with configured(spark, {SEGMENT_ROWS.key: segment_rows}):
        histories = Histories.of(
            make_dataframe(spark, "key string, place bigint, value bigint", rows),
            ["key"],
            ["place"],
        )
        result = histories.measure(
            number=measures.row_number(),
            total=measures.running_total(F.coalesce(value, F.lit(0))),
            known=measures.last_non_null(value),
            first=measures.first_value(value),
            previous=measures.previous_value(value),
            following=measures.next_value(value),
            greatest=measures.greatest_before(value),
            least=measures.least_before(value),
            second=measures.second_before(F.when(value == 3, F.col("place"))),
        )
    assert (histories.long is not None) == (segment_rows < 50_000)
    assert_same_rows(result.rows, compute_expected_rows(rows))


def test_hot_key_is_segmented_by_default(skewed):
    histories = Histories.of(skewed, ["key"], ["term", "n"])
    segment_counts_df = (
        histories.long.groupBy(SEGMENT)
        .count()
        .union(histories.short.groupBy("key").count())
    )
    assert segment_counts_df.agg(F.max("count")).first()[0] < 100_000
    numbered_df = histories.measure(number=measures.row_number()).rows.where("key = -1")
    assert numbered_df.where(F.col("number") != F.col("n") / 3 + 1).isEmpty()


def test_hot_key_with_small_share_of_rows_is_segmented(spark):
    n = F.col("id")
    df = spark.range(40_000_000).select(
        F.when(n % 160 == 0, -1).otherwise(n).alias("key"), n.alias("n")
    )
    assert [
        row.key for row in skew.find_split_points(df, ["key"], F.col("n")).collect()
    ] == [-1]


def test_oversized_segment_carryover_is_not_broadcast(spark, as_if_huge):
    df = make_dataframe(spark, "key int, n int", [(n % 4, n) for n in range(200)])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        numbered_df = (
            Histories.of(df, ["key"], ["n"]).measure(number=measures.row_number()).rows
        )
        assert_same_rows(numbered_df, [(n % 4, n, n // 4 + 1) for n in range(200)])
        assert (
            "Broadcast"
            not in numbered_df._jdf.queryExecution().executedPlan().toString()
        )


def test_short_histories_are_not_segmented(skewed):
    assert Histories.of(skewed.where("key >= 0"), ["key"], ["term", "n"]).long is None


def test_segment_size_grows_to_respect_split_point_limit(spark, skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_CUTS", 60)
    with configured(spark, {SEGMENT_ROWS.key: 100}):
        histories = Histories.of(skewed, ["key"], ["term", "n"])
    assert 5 <= histories.long.select(SEGMENT).distinct().count() <= 61
    assert histories.rows.count() == 600_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_regular_join(spark, as_if_huge, how):
    df = make_dataframe(
        spark,
        "key int, n int",
        [(key, n) for n, key in enumerate([1, None, 4] * 20 + [2, 3, 3])],
    )
    lookup_df = stage(
        make_dataframe(
            spark,
            "key int, fact string",
            [(1, "hot"), (3, "cold"), (9, "unused"), (None, "never")],
        )
    )
    assert_same_rows(
        skew.skew_aware_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how),
    )


def test_rows_are_numbered_across_blocks(spark, at_either_size):
    rows = [
        (block, start + i, f"{block}{i}")
        for block, start in zip("abcdefg", range(0, 700, 100))
        for i in range(3)
    ]
    numbered_df = number_rows(
        make_dataframe(spark, "block string, i bigint, name string", rows),
        ["block"],
        "i",
        "place",
    )
    assert_same_rows(
        numbered_df,
        [(name, row_number) for row_number, (_, _, name) in enumerate(rows, start=1)],
    )
