"""Tests that exact deduplication matches a plain group-by for both heavy hitters and infrequent digests."""

import pytest
from pyspark.sql import functions as F

from termtrail.llm import exact_dedup, queries, queries_sql
from termtrail.sources.tables import read_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_document_rows,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    to_sorted_tuples,
    write_table,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "One",
    "one ",
    "long " * 200_000,
    *["hot"] * 150,
    *(str(n // 2) for n in range(300)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    duplicates = make_document_rows(
        ["hot", "hot", "hot", "7", "7", "no id", "no id"],
        [900, 900, None, 901, 901, None, None],
    )
    return write_table(
        tmp_path_factory.mktemp("copies"),
        "documents",
        DOCUMENTS_SCHEMA,
        make_document_rows(TEXTS) + duplicates,
    )


def test_query_matches_reference_sql(spark, tables):
    assert_matches_sql(spark, queries.exact_copies, tables("sf0.01"))


@pytest.mark.parametrize("counters", [4, 20, exact_dedup.COUNTERS])
def test_results_are_independent_of_summary_size(spark, folder, counters):
    docs = with_conflicting_columns(
        read_table(spark, folder, "documents").repartition(5),
        "text_sha256",
        "keep_id",
        "place",
    )
    expected = to_sorted_tuples(run_sql(queries_sql.EXACT_DUPLICATES, folder))
    marked = exact_dedup.mark_exact_duplicates(docs, counters)
    deduplicated = exact_dedup.drop_exact_duplicates(docs, counters)
    assert_same_rows(marked, expected)
    assert deduplicated.dtypes == docs.dtypes
    actual = deduplicated.select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256), "keep_id"
    )
    assert_same_rows(
        actual,
        [
            (doc_id, digest, "mine")
            for doc_id, _, _, is_kept, digest in expected
            if is_kept
        ],
    )
    assert_native_plan(marked)
    assert_native_plan(deduplicated)


def test_summary_retains_frequent_digests_across_partition_groups(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_PARTITIONS_PER_SUMMARY", 2)
    row_id = F.col("id")
    frequent = (
        F.when(row_id % 3 == 0, "a third")
        .when(row_id < 8_000, "early")
        .when(row_id % 11 == 1, "spread")
    )
    digest = frequent.otherwise(row_id.cast("string"))
    digests = spark.range(100_000, numPartitions=9).select(digest.alias("text_sha256"))
    actual = {
        row[0] for row in exact_dedup.find_frequent_digests(digests, 100).collect()
    }
    assert {"a third", "early", "spread"} <= actual and len(actual) <= 100


def test_heavy_hitter_duplicates_are_dropped_before_shuffle(spark, folder):
    plan = get_executed_plan(
        exact_dedup.drop_exact_duplicates(read_table(spark, folder, "documents"))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        plan.index("Exchange hash")
        < plan.index("Filter (isnull(group_size")
        < plan.index("BroadcastHashJoin")
    )


def test_handles_empty_input(spark):
    assert exact_dedup.mark_exact_duplicates(documents(spark, [])).isEmpty()
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).isEmpty()
