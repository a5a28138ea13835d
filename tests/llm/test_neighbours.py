"""Compare collision-counting LSH with brute-force nearest neighbour search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import GroupedData

from termtrail.llm import collisions, queries
from termtrail.llm.collisions import CollisionIndex, LshSettings
from termtrail.llm.neighbours import find_nearest_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_dataframe, to_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(neighbours, ids, vectors, query_ids, k):
    """Return recall@k, asserting that each query has ``k`` correctly ranked results with exact scores."""
    neighbours = neighbours.toPandas().sort_values("rank")
    hits = 0
    assert set(neighbours.query_id) == set(query_ids)
    for query_id, rows in neighbours.groupby("query_id"):
        scores = dict(zip(ids.tolist(), vectors @ vectors[ids == query_id][0]))
        del scores[query_id]
        assert list(rows["rank"]) == list(range(1, k + 1))
        assert list(rows.score) == pytest.approx(
            [scores[vec_id] for vec_id in rows.vec_id], rel=1e-12
        )
        assert list(zip(-rows.score, rows.vec_id)) == sorted(
            zip(-rows.score, rows.vec_id)
        )
        hits += len(set(rows.vec_id) & set(sorted(scores, key=scores.get)[-k:]))
    return hits / k / len(query_ids)


def test_query_meets_recall_target(spark, tables):
    table = pq.read_table(f"{tables('sf0.1')}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    neighbours = queries.nearest_embeddings(spark, tables("sf0.1"))
    assert neighbours.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert compute_recall(neighbours, ids, vectors, ids[ids % 20 == 0], 20) >= 0.98


@pytest.mark.parametrize("dimensions", [2, 24, 300])
def test_recall_with_varying_norms_across_shards_and_blocks(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    ids = np.arange(900)
    centroids = rng.normal(size=(12, dimensions))
    vectors = (
        centroids[ids % 12] + rng.normal(size=(900, dimensions))
    ) * rng.lognormal(0, 0.5, (900, 1))
    df = make_dataframe(
        spark, VECTORS_SCHEMA, list(zip(ids.tolist(), vectors.tolist()))
    )
    neighbours = find_nearest_neighbours(
        df.where("vec_id % 2 = 0"), df, 10, shard_size=300
    )
    assert compute_recall(neighbours, ids, vectors, ids[::2], 10) >= 0.95


def test_queries_are_not_replicated_to_every_shard(spark, monkeypatch):
    group_sizes = []
    original_apply = GroupedData.applyInArrow

    def apply_spy(grouped, *args):
        group_sizes.extend(row["count"] for row in grouped.count().collect())
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_spy)
    rng = np.random.default_rng(2)
    ids = np.arange(900)
    vectors = rng.normal(size=(900, 24)) * rng.lognormal(0, 0.5, (900, 1))
    df = make_dataframe(
        spark, VECTORS_SCHEMA, list(zip(ids.tolist(), vectors.tolist()))
    )
    neighbours = find_nearest_neighbours(
        df.where("vec_id % 2 = 0"), df, 10, shard_size=20
    )
    assert sum(group_sizes) <= 10 * len(ids)
    assert compute_recall(neighbours, ids, vectors, ids[::2], 10) >= 0.98


def test_results_from_earlier_shard_avoid_rehashing(monkeypatch):
    ids = np.arange(2_000)
    vectors = np.random.default_rng(3).normal(size=(2_000, 32))
    top_k = collisions.TopKResults(10, np.full(50, -np.inf))
    CollisionIndex(ids[:1_000], vectors[:1_000], LshSettings()).improve(
        ids[:50], vectors[:50], top_k
    )
    monkeypatch.setattr(
        CollisionIndex, "_widening", lambda *_: pytest.fail("The radius was known")
    )
    CollisionIndex(ids[1_000:], vectors[1_000:], LshSettings()).improve(
        ids[:50], vectors[:50], top_k
    )
    scores = vectors[:50] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    hits = [
        np.isin(actual, expected)
        for actual, expected in zip(
            top_k.ids.reshape(50, 10), scores.argsort()[:, -10:]
        )
    ]
    assert np.mean(hits) >= 0.98


def test_search_verifies_only_a_small_fraction_of_vectors():
    rng = np.random.default_rng(1)
    ids = np.arange(4_000)
    vectors = rng.normal(size=(80, 32))[ids % 80] + 0.3 * rng.normal(size=(4_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    results = CollisionIndex(ids, vectors, LshSettings()).search(
        ids[:50], vectors[:50], 10
    )
    assert all(
        set(result.ids % 80) == {query_id} for query_id, result in enumerate(results)
    )
    assert max(result.n_verified for result in results) < 100


def test_miss_rate_at_search_radius_is_at_most_five_percent():
    settings = LshSettings()
    p_collision = math.erf(collisions._BUCKET_HALF_WIDTH / math.sqrt(2))
    n = settings.projections
    miss_rate = sum(
        math.comb(n, hits) * p_collision**hits * (1 - p_collision) ** (n - hits)
        for hits in range(settings.threshold)
    )
    assert miss_rate <= 0.05


@pytest.mark.parametrize("n_sets", [1, 7, 192, 300])
def test_bit_counts_by_position_are_exact(n_sets):
    bits = np.random.default_rng(n_sets).random((n_sets, 3, 128)) < 0.95
    assert (
        collisions._count_bits_by_position(np.packbits(bits, axis=2).view(np.uint64))
        == bits.sum(axis=0)
    ).all()


@pytest.mark.parametrize("n_sets", [1, 2, 7, 12])
def test_threshold_bitset_is_exact_for_any_threshold(n_sets):
    bits = np.random.default_rng(n_sets).random((n_sets, 3, 128)) < np.linspace(
        0, 1, 128
    )
    bit_planes = collisions._sum_bitsets(np.packbits(bits, axis=2).view(np.uint64))
    for threshold in range(20):
        assert (
            collisions._unpack_bits(collisions._threshold_bitset(bit_planes, threshold))
            == (bits.sum(axis=0) >= threshold)
        ).all()


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (8, [2.0, 5.0]),
        (8, [2.0, 5.0]),
        (7, [-1e-300, 0.0]),
        (6, [1.0] * 3),
    ]
    df = with_conflicting_columns(
        make_dataframe(
            spark,
            VECTORS_SCHEMA,
            [*enumerate(invalid_vectors, 20), (None, [9.0, 9.0]), *valid_rows],
        ),
        "shard",
        "score",
    )
    neighbours = find_nearest_neighbours(
        df.where("vec_id % 20 = 0 OR vec_id > 20 OR vec_id = 6"), df, 20
    )
    assert to_sorted_tuples(neighbours) == [
        (0, 1, 8, 2.0),
        (0, 2, 9, 2.0),
        (0, 3, 7, -1e-300),
    ]
    assert find_nearest_neighbours(df.limit(0), df.limit(0), 20).isEmpty()


def test_identical_vectors_are_ranked_by_id(spark):
    df = make_dataframe(
        spark, VECTORS_SCHEMA, [(n, [0.1, 0.7, 0.3]) for n in range(600)]
    )
    neighbours = find_nearest_neighbours(df.where("vec_id = 1"), df, 3, shard_size=200)
    assert to_sorted_tuples(neighbours.select("rank", "vec_id")) == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]
