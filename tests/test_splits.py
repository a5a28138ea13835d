"""Tests for training samples and the stratified train/test split."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termtrail.errors import InvalidInputError
from termtrail.operators import splits
from termtrail.operators.samples import Samples, build_samples
from termtrail.queries import samples as sample_queries
from termtrail.queries.samples_sql import CATEGORY_CODES, NEXT_STATE_DATASET
from termtrail.sources.tables import read_table
from tests.support import (
    CHECKPOINT_SCHEMA,
    assert_same_rows,
    make_dataframe,
    run_sql,
    to_sorted_tuples,
)


@pytest.mark.parametrize(
    "sizes",
    [[1], [1, 1, 1], [15], [63_838, 1_486, 10_769, 6_314, 12_140], [10**12, 3, 7]],
)
def test_quotas_sum_to_test_size_and_preserve_class_proportions(sizes):
    quotas = list(splits.allocate_class_quotas(dict(zip("abcde", sizes)), 0.2).values())
    assert sum(quotas) == -(-sum(sizes) // 5)
    assert all(
        abs(quota * sum(sizes) - size * sum(quotas)) < sum(sizes)
        for size, quota in zip(sizes, quotas)
    )


def test_holdout_class_counts_match_quotas(spark, awkward_tables, at_either_size):
    split_rows = to_sorted_tuples(
        sample_queries.stratified_split(spark, awkward_tables)
    )
    expected_samples = run_sql(
        f"SELECT row_id, target_estado FROM ({NEXT_STATE_DATASET})", awkward_tables
    )
    assert_same_rows([row[:2] for row in split_rows], expected_samples)
    holdout_counts = Counter(label for _, label, split in split_rows if split == "test")
    assert holdout_counts == Counter(
        splits.allocate_class_quotas(Counter(label for _, label, _ in split_rows), 0.2)
    )


def test_split_is_independent_of_partitioning_and_uniform_across_row_ids(spark):
    df = spark.range(60_000).select(
        F.col("id").alias("row_id"), F.lit("a").alias("target_estado")
    )

    def get_holdout_ids(input_df, seed=42):
        split_df = splits.stratified_split(
            Samples(input_df, None, {"a": 60_000}), seed=seed
        )
        return {row.row_id for row in split_df.where("split = 'test'").collect()}

    holdout_ids = get_holdout_ids(df)
    assert len(holdout_ids) == 12_000
    assert holdout_ids == get_holdout_ids(
        df.repartition(5).sortWithinPartitions(F.desc("row_id"))
    )
    assert holdout_ids != get_holdout_ids(df, seed=1)
    assert all(
        math.isclose(n, 1_200, rel_tol=0.12)
        for n in Counter(row_id // 6_000 for row_id in holdout_ids).values()
    )


def test_split_size_is_exact_with_skewed_hashes(spark):
    df = spark.range(4_000).select(
        F.col("id").alias("row_id"), F.lit("a").alias("target_estado")
    )
    positive_hash_df = df.where(F.xxhash64(F.lit(42), "row_id") > 0)
    row_count = positive_hash_df.count()
    assert splits.stratified_split(
        Samples(positive_hash_df, None, {"a": row_count})
    ).where("split = 'test'").count() == math.ceil(row_count / 5)


def test_build_samples_requires_input_columns_and_next_row(spark):
    df = make_dataframe(
        spark, CHECKPOINT_SCHEMA, [(1, "p", "a", 1, "A", 3.0, 3.0, None, "PAP")]
    )
    with pytest.raises(InvalidInputError, match="samples: programa, ppa"):
        build_samples(df.drop("programa", "ppa"))
    with pytest.raises(InvalidInputError, match="No samples"):
        build_samples(df)
