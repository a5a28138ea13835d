"""Near-duplicate detection using MinHash with tensored bands.

1. Every text is sketched in one pass. Texts with identical shingle sets are collapsed into one *node*, so exact
   duplicates add no further cost.
2. A node has one half-key per small group of MinHash values, and each pair of its half-keys identifies an LSH bucket.
   Only half-keys shared with another node can produce a shared bucket, so only those are paired.
3. ``bucket_links`` selects candidate pairs, and each is verified against the full shingle sets of its two texts.
4. ``components`` merges the verified edges into connected components. Steps 3 and 4 run up to three times: on one
   pair per node, on a few pairs in buckets that still span several components, and on all remaining cross-component
   pairs.

This yields the same components as verifying every pair in every bucket. Only candidates' texts are shuffled.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrail.errors import require_columns
from termtrail.llm import bucket_links
from termtrail.llm.batches import map_column_in_arrow
from termtrail.llm.columns import text_or_empty, tie_breaker, unwrap_rows, wrap_rows
from termtrail.llm.components import find_connected_components, with_root
from termtrail.llm.shingles import (
    SimilaritySettings,
    parity_bitmap,
    validate_similarity_settings,
)
from termtrail.operators.skew import skew_aware_join
from termtrail.sources.scratch import is_small, stage, stage_result

TILE_SIZE = 256

# Rows are keyed by hashes of their id and text, so that ids may be null, duplicated or of any type.
_IDENTITY = ["id_hash", "text_hash"]
_SKETCH = "n_shingles bigint, digest binary, half_keys array<bigint>"
_FIRST_QUOTA = 4


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true if it equals
    ``doc_id``. Null, empty or blank text has no shingles and matches nothing. Duplicate rows are all returned, and
    null ids sort last. Extra columns are ignored. ``tile_size`` affects the query plan but not the result.
    """

    def label_components() -> DataFrame:
        component_id = F.when(F.isnull("leader"), F.col("doc_id")).otherwise(
            F.col("leader.doc_id")
        )
        return _with_representatives(docs, similarity, tile_size).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )

    return stage_result(docs.sparkSession, label_components)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one row per connected component, the one with the smallest id, with its columns unchanged.

    Rows without shingles are all kept. Only the keep/drop decisions for rows that have a duplicate are joined back
    to the documents.
    """

    def compute_decisions() -> DataFrame:
        clustered = _with_representatives(docs, similarity, tile_size).where(
            F.isnotnull("leader")
        )
        decisions = clustered.groupBy(
            *_IDENTITY, (_representative_sort_key() == F.col("leader")).alias("leads")
        ).count()
        return decisions.where("NOT leads OR count > 1").drop("count")

    decisions = stage_result(docs.sparkSession, compute_decisions)
    rows = wrap_rows(docs, ["doc_id", "text"], "near deduplication")
    with_decisions = skew_aware_join(
        _with_identity_hashes(rows), decisions, _IDENTITY, "left"
    )
    unique_rows = unwrap_rows(with_decisions.where(F.isnull("leads")))
    if decisions.where("leads").isEmpty():
        return unique_rows
    tied_representatives = with_decisions.where("leads").withColumn(
        "tie", tie_breaker(rows, "doc_id", "text")
    )
    row_number = F.row_number().over(Window.partitionBy(*_IDENTITY).orderBy("tie"))
    return unique_rows.union(
        unwrap_rows(
            tied_representatives.withColumn("place", row_number).where("place = 1")
        )
    )


def _with_representatives(
    docs: DataFrame, similarity: SimilaritySettings, tile_size: int
) -> DataFrame:
    """Return each row's sketch and ``leader``, the sort key of its component's representative (null for singletons)."""
    require_columns(docs, ["doc_id", "text"], "near deduplication")
    validate_similarity_settings(similarity)
    texts = _with_identity_hashes(docs.select("doc_id", "text")).withColumn(
        "text", text_or_empty().cast("binary")
    )
    sketched = map_column_in_arrow(
        texts, "text", _SKETCH, partial(_compute_sketches, similarity=similarity)
    )
    sketches = stage(sketched.withColumn("node", F.monotonically_increasing_id()))
    first_row = F.min(
        F.struct(
            _representative_sort_key().alias("precedence"),
            "node",
            "n_shingles",
            "half_keys",
        )
    ).alias("first")
    by_digest = (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(first_row, F.count("*").alias("rows"))
    )
    nodes = stage(by_digest.select("digest", "rows", "first.*"))

    clustered = with_root(
        nodes.drop("half_keys"), _cluster_nodes(nodes, texts, similarity, tile_size)
    )
    components = clustered.groupBy("root").agg(
        F.min("precedence").alias("leader"), F.sum("rows").alias("rows")
    )
    representatives = skew_aware_join(
        clustered, stage(components.where("rows > 1").drop("rows")), ["root"]
    ).select("digest", "leader")
    return skew_aware_join(
        sketches.drop("half_keys"), stage(representatives), ["digest"], "left"
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, similarity: SimilaritySettings, tile_size: int
) -> DataFrame:
    """Return the roots of the connected components formed by verified edges between ``nodes``."""
    members = stage(_find_bucket_members(nodes))
    pivot_pairs = stage(bucket_links.pivot_pairs(members))
    candidate_nodes = skew_aware_join(
        nodes.select("node", "precedence.*"),
        pivot_pairs.selectExpr("b AS node"),
        ["node"],
    )
    candidate_texts = skew_aware_join(
        texts, stage(candidate_nodes.select("node", *_IDENTITY)), _IDENTITY
    ).select("node", "text")
    compute_bitmaps = partial(_compute_shingle_bitmaps, similarity=similarity)
    texts = stage(
        map_column_in_arrow(
            candidate_texts.distinct(),
            "text",
            "text binary, n_shingles bigint, bitmap binary",
            compute_bitmaps,
        )
    )

    roots = find_connected_components(
        _verified(pivot_pairs.where("a != b"), texts, similarity)
    )
    quota = _FIRST_QUOTA
    while True:
        candidates = bucket_links.find_cross_component_pairs(
            with_root(members, roots), texts, similarity, quota, tile_size
        )
        if candidates is None:
            return roots
        n_candidates, n_unfinished = candidates.agg(
            F.count("*"), F.count("unfinished")
        ).first()
        if n_candidates:
            roots = find_connected_components(
                _verified(
                    stage(candidates.select("a", "b").distinct()), texts, similarity
                ),
                roots,
            )
        if not n_unfinished:
            return roots
        unfinished_pivots = stage(
            candidates.select(F.col("unfinished").alias("pivot")).distinct()
        )
        members = stage(skew_aware_join(members, unfinished_pivots, ["pivot"]))
        quota = None


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Count the shared buckets for each ``node`` and ``pivot``, where a bucket's pivot is its smallest node."""
    half_keys = nodes.select("node", "n_shingles", F.explode("half_keys").alias("half"))
    shared_keys = stage(
        half_keys.groupBy("half").count().where("count > 1").select("half")
    )
    by_node = skew_aware_join(half_keys, shared_keys, ["half"]).groupBy(
        "node", "n_shingles"
    )
    keys_per_node = by_node.agg(F.sort_array(F.collect_list("half")).alias("of"))

    def hash_key_pairs(half_key: Column, index: Column) -> Column:
        return F.transform(
            F.slice("of", index + 2, F.size("of")),
            lambda other_key: F.xxhash64(half_key, other_key),
        )

    buckets = F.explode(F.flatten(F.transform("of", hash_key_pairs))).alias("bucket")
    memberships = stage(keys_per_node.where(F.size("of") > 1)).select(
        "node", "n_shingles", buckets
    )
    pivots = (
        memberships.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("size"))
        .where("size > 1")
    )
    with_pivots = skew_aware_join(memberships, stage(pivots.drop("size")), ["bucket"])
    return with_pivots.groupBy("pivot", "node", "n_shingles").agg(
        F.count("*").alias("n_buckets")
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the staged pairs that pass the similarity check. Texts are grouped by pair, which avoids hot keys."""
    endpoints = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    texts = texts.select("node", "text")
    with_text = (
        texts.join(F.broadcast(endpoints), "node")
        if is_small(endpoints)
        else skew_aware_join(endpoints, texts, ["node"])
    )
    text_pairs = with_text.groupBy("a", "b").agg(
        F.min("text").alias("first"), F.max("text").alias("second")
    )
    return stage(
        text_pairs.mapInArrow(partial(_verify, similarity), "a bigint, b bigint")
    )


def _verify(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_shingles = lru_cache(maxsize=2)(similarity.shingles)
    for batch in batches:
        shingle_pairs = (
            (get_shingles(first.as_py()), get_shingles(second.as_py()))
            for first, second in zip(*batch.columns[2:])
        )
        yield batch.select(["a", "b"]).filter(
            pa.array(
                [similarity.are_linked(*pair) for pair in shingle_pairs], pa.bool_()
            )
        )


def _compute_sketches(texts: pa.Array, similarity: SimilaritySettings) -> list[list]:
    shingle_sets = [similarity.shingle_hashes(text) for text in texts.to_pylist()]
    return [
        [func(hashes) for hashes in shingle_sets]
        for func in (len, xxhash.xxh3_128_digest, similarity.half_keys)
    ]


def _compute_shingle_bitmaps(
    texts: pa.Array, similarity: SimilaritySettings
) -> tuple[pa.Array, list[int], list[bytes]]:
    shingle_sets = [similarity.shingle_hashes(text) for text in texts.to_pylist()]
    return (
        texts,
        [len(hashes) for hashes in shingle_sets],
        [parity_bitmap(hashes) for hashes in shingle_sets],
    )


def _with_identity_hashes(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        dict(zip(_IDENTITY, (F.xxhash64("doc_id"), F.xxhash64(text_or_empty()))))
    )


def _representative_sort_key() -> Column:
    """Return the sort key whose minimum identifies a group's representative row."""
    return F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", *_IDENTITY)
