"""Approximate nearest neighbour search by inner product.

Vectors are partitioned into stacks (groups of shards) and queries into blocks, both by id hash, so duplicate vectors
cannot cause skew. Each task indexes one stack shard by shard and searches it with one query block; nothing is
broadcast or collected. The first stack is searched before the others to give every query a score threshold, which
sets its search radius for the remaining stacks. The top-k results of all stacks are then merged per query.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrail.errors import InvalidInputError, require_columns
from termtrail.llm.collisions import CollisionIndex, LshSettings, TopKResults
from termtrail.sources.scratch import stage

SHARD_SIZE = 8_192

_SHARD_COMPONENTS = 4 << 20
# Queries are replicated per stack and vectors per block, so stacks and blocks are as large as a task can easily hold.
_SHARDS_PER_STACK, _SHARDS_PER_BLOCK = 8, 16
_PARTITION_COMPONENTS = 8 << 20
# Up to this many shards, each gets its own stack to preserve parallelism.
_MIN_STACKS = 16
_QUERIES_PER_SEARCH = 512
_MAX_TASKS = 200_000
_SEARCH_RESULT_SCHEMA = (
    "query_id bigint, vec_id array<bigint>, score array<double>, floor double"
)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    lsh_settings: LshSettings = LshSettings(),
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    ``score`` is the exact inner product. Both inputs need an integer ``vec_id`` and an ``embedding``; extra columns
    are ignored. A query never matches its own id. If fewer than ``k`` vectors are eligible, all are returned. Ties
    are broken by ascending id.

    Rows are skipped if their id is null or their vector is null, empty, zero or has a null or non-finite component.
    Duplicate ids are deduplicated by keeping the greatest vector. Only vectors of the same dimension are compared.
    """
    if (
        min(k, shard_size, lsh_settings.projections) < 1
        or lsh_settings.growth <= 1
        or lsh_settings.first_radius <= 0
    ):
        raise InvalidInputError(
            "A search needs positive sizes, a positive first radius and a growth above 1"
        )
    queries = stage(_clean_embeddings(queries))
    vectors = stage(_clean_embeddings(vectors))
    n_vectors, n_components = _count_rows_and_components(vectors)
    n_shards = max(
        _n_partitions(n_vectors, shard_size),
        _n_partitions(n_components, _SHARD_COMPONENTS),
    )
    n_stacks = max(
        min(n_shards, _MIN_STACKS),
        _n_partitions(n_shards, _SHARDS_PER_STACK),
        _n_partitions(n_components, _PARTITION_COMPONENTS),
    )
    vectors = vectors.withColumn("stack", _hash_partition_id(n_stacks))
    results = _search(
        queries.withColumn("floor", F.lit(-np.inf)),
        vectors,
        range(1),
        k,
        lsh_settings,
        shard_size,
    )
    if n_stacks > 1:
        results = stage(results)
        queries_with_floor = stage(
            queries.join(
                results.select(F.col("query_id").alias("vec_id"), "floor"), "vec_id"
            )
        )
        results = results.unionByName(
            _search(
                queries_with_floor,
                vectors,
                range(1, n_stacks),
                k,
                lsh_settings,
                shard_size,
            )
        )
    candidates = results.select("query_id", F.inline(F.arrays_zip("vec_id", "score")))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _clean_embeddings(df: DataFrame) -> DataFrame:
    require_columns(df, ["vec_id", "embedding"], "searching for neighbours")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    by_id = df.where(is_valid).groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("embedding")).withColumn(
        "dimensions", F.size("embedding")
    )


def _search(
    queries: DataFrame,
    vectors: DataFrame,
    stack_ids: range,
    k: int,
    lsh_settings: LshSettings,
    shard_size: int,
) -> DataFrame:
    """Return, per query and stack, the top-k matches scoring at least the query's ``floor``, and the updated floor."""
    n_queries, n_components = _count_rows_and_components(queries)
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        _n_partitions(n_queries, _SHARDS_PER_BLOCK * shard_size),
        _n_partitions(n_components + k * n_queries, _PARTITION_COMPONENTS),
        min(
            _n_partitions(n_cores, len(stack_ids)),
            _n_partitions(n_queries, _QUERIES_PER_SEARCH),
        ),
    )
    n_blocks = min(n_blocks, max(n_queries, 1))
    query_rows = queries.withColumns(
        {"block": _hash_partition_id(n_blocks), "is_query": F.lit(True)}
    )
    vector_rows = vectors.where(
        F.col("stack").between(stack_ids[0], stack_ids[-1])
    ).withColumn("is_query", F.lit(False))
    grid = query_rows.withColumn(
        "stack", _explode_partition_ids(stack_ids)
    ).unionByName(
        vector_rows.withColumn("block", _explode_partition_ids(range(n_blocks))),
        allowMissingColumns=True,
    )
    # A (stack, block) cell is small but compute-heavy, so each gets its own task regardless of its size in bytes.
    n_tasks = min(len(stack_ids) * n_blocks, _MAX_TASKS)
    task_id = (F.col("stack").cast("bigint") * n_blocks + F.col("block")) % n_tasks
    cells = grid.withColumn("task", task_id.cast("int")).repartitionById(
        n_tasks, "task"
    )

    def search_group(table: pa.Table) -> pa.Table:
        return _search_cell(table, k, lsh_settings, shard_size)

    return cells.groupBy("task", "stack", "block", "dimensions").applyInArrow(
        search_group, _SEARCH_RESULT_SCHEMA
    )


def _count_rows_and_components(df: DataFrame) -> tuple[int, int]:
    n_rows, n_components = df.agg(F.count("*"), F.sum("dimensions")).first()
    return n_rows, n_components or 0


def _n_partitions(total: int, partition_size: int) -> int:
    return max(1, -(-total // partition_size))


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(partition_ids: range) -> Column:
    return F.explode(F.sequence(F.lit(partition_ids[0]), F.lit(partition_ids[-1])))


def _search_cell(
    table: pa.Table, k: int, lsh_settings: LshSettings, shard_size: int
) -> pa.Table:
    dimensions = table["dimensions"][0].as_py()
    queries = _filter_and_sort_by_id(table, table["is_query"])
    vectors = _filter_and_sort_by_id(table, pc.invert(table["is_query"]))
    query_batches = [
        queries.slice(start, _QUERIES_PER_SEARCH)
        for start in range(0, len(queries) or 1, _QUERIES_PER_SEARCH)
    ]
    batch_results = [
        TopKResults(k, batch["floor"].to_numpy()) for batch in query_batches
    ]
    n_shards = max(
        _n_partitions(len(vectors), shard_size),
        _n_partitions(len(vectors) * dimensions, _SHARD_COMPONENTS),
    )
    for shard in range(min(n_shards, len(vectors)) if len(queries) else 0):
        shard_vectors = vectors.take(np.arange(shard, len(vectors), n_shards))
        index = CollisionIndex(
            *_unpack_embeddings(shard_vectors, dimensions), lsh_settings
        )
        for batch, top_k in zip(query_batches, batch_results):
            index.improve(*_unpack_embeddings(batch, dimensions), top_k)
    return pa.concat_tables(map(_to_result_table, query_batches, batch_results))


def _filter_and_sort_by_id(table: pa.Table, mask: pa.ChunkedArray) -> pa.Table:
    """Filter rows by ``mask`` and sort them by id, so that results do not depend on shuffle order."""
    return table.filter(mask).sort_by("vec_id")


def _unpack_embeddings(
    table: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    components = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), components.reshape(-1, dimensions)


def _to_result_table(queries: pa.Table, best: TopKResults) -> pa.Table:
    offsets = best.offsets.astype(np.int32)
    return pa.table(
        {
            "query_id": queries["vec_id"],
            "vec_id": pa.ListArray.from_arrays(offsets, best.ids),
            "score": pa.ListArray.from_arrays(offsets, best.scores),
            "floor": best.floors,
        }
    )
