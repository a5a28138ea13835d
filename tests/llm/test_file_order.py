"""Tests that a sorted table's row order is recovered regardless of the order in which Spark reads its files."""

from pyspark.sql import functions as F

from termtrail.llm.file_order import with_stored_positions
from termtrail.sources.scratch import stage
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_sorted_tuples, write_table


def test_positions_match_write_order(spark, at_either_size):
    skewed = spark.range(600, numPartitions=12).where(
        F.col("id") % 50 <= F.col("id") / 12
    )
    staged = stage(
        with_conflicting_columns(
            skewed, "position", "file", "index", "number", "_metadata"
        )
    )
    indexed = with_stored_positions(staged)
    assert sorted(indexed.columns) == sorted(staged.columns)
    assert sorted(to_sorted_tuples(indexed.select("position", "id"))) == list(
        enumerate(row.id for row in skewed.collect())
    )


def test_part_numbers_sort_numerically(spark, tmp_path):
    for part in (99_999, 100_000):
        write_table(tmp_path, f"part-{part:05d}", "id bigint", [(part,), (part,)])
    indexed = with_stored_positions(spark.read.parquet(str(tmp_path)))
    assert sorted(to_sorted_tuples(indexed)) == [
        (99_999, 0),
        (99_999, 1),
        (100_000, 2),
        (100_000, 3),
    ]


def test_handles_empty_and_in_memory_input(spark):
    assert with_stored_positions(stage(spark.range(0))).isEmpty()
    assert to_sorted_tuples(with_stored_positions(spark.range(1))) == [(0, None)]
