"""Generate a small set of candidate pairs to verify from MinHash buckets.

A bucket's *pivot* is its smallest node id, and all buckets with the same pivot form a *group*. Similar texts share
most of their buckets, so groups cover the same pairs with far fewer rows.

A group may contain a third of the corpus, so its pairs are never fully enumerated. Most groups are resolved with
one pair per member. In groups that still span multiple connected components, members of different components are
compared in size-limited tiles, using bounds that never prune a true match.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.llm.batches import map_column_in_arrow
from termtrail.llm.shingles import SimilaritySettings
from termtrail.operators.skew import skew_aware_join
from termtrail.sources.scratch import broadcast_if_small, stage

# Sentinel component id for members that cannot match one another. Never a valid node id.
_APART = -1
# A tile of ``n`` members is also limited to about ``n`` times this many shingles, which bounds its bitmap size.
_SHINGLES_PER_MEMBER = 4_000
_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("unfinished", pa.int64())])


def pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each node ``b`` with its most frequent pivot ``a`` other than itself, or with itself if there is none."""
    best_pivot = F.min_by(
        "pivot", F.struct(F.col("pivot") == F.col("node"), -F.col("n_buckets"), "pivot")
    )
    return members.groupBy(F.col("node").alias("b")).agg(best_pivot.alias("a"))


def find_cross_component_pairs(
    members: DataFrame,
    texts_df: DataFrame,
    similarity: SimilaritySettings,
    quota: int | None,
    tile_size: int,
) -> DataFrame | None:
    """Return candidate pairs ``a``, ``b`` with the same ``pivot`` but different ``root``; None if no roots differ.

    Each tile emits the ``quota`` nearest candidates per member, or all if None. When truncated, ``unfinished`` holds
    the pivot, which the caller must reprocess after verifying these pairs. The result may contain duplicates.
    """
    groups_df = stage(_find_multi_component_groups(members, tile_size))
    n_groups, n_large_groups = groups_df.agg(
        F.count("*"), F.count_if(F.col("minor_blocks") > 1)
    ).first()
    if not n_groups:
        return None
    joined_df = skew_aware_join(members, groups_df, ["pivot"])
    if n_large_groups:
        joined_df = stage(joined_df)
        is_large = F.col("minor_blocks") > 1
        pruned_df = joined_df.where(~is_large).unionByName(
            _prune_large_groups(joined_df.where(is_large), texts_df, similarity)
        )
        pruned_df = stage(pruned_df.select(members.columns))
        joined_df = skew_aware_join(
            pruned_df,
            stage(_find_multi_component_groups(pruned_df, tile_size)),
            ["pivot"],
        )
    compare = partial(_compare_tiles, percent=similarity.percent, quota=quota)
    return stage(
        _build_tiles(joined_df, texts_df).mapInArrow(
            compare, "a bigint, b bigint, unfinished bigint"
        )
    )


def _find_multi_component_groups(members: DataFrame, tile_size: int) -> DataFrame:
    """Return the pivot groups that span multiple connected components.

    A group too large for one block is split into ``major_blocks`` for its ``largest`` component and ``minor_blocks``
    for all other members.
    """
    load = (
        F.sum(F.greatest(F.lit(1), F.col("n_shingles") / _SHINGLES_PER_MEMBER))
        / tile_size
    )
    components_df = members.groupBy("pivot", "root").agg(load.alias("load"))
    is_split = F.sum("load") > 1
    groups_df = components_df.groupBy("pivot").agg(
        F.count("*").alias("n_components"),
        F.when(is_split, F.max_by("root", "load")).alias("largest"),
        F.when(is_split, F.ceil(F.max("load"))).otherwise(0).alias("major_blocks"),
        F.when(is_split, F.ceil(F.sum("load") - F.max("load")))
        .otherwise(1)
        .alias("minor_blocks"),
    )
    return groups_df.where("n_components > 1").drop("n_components")


def _prune_large_groups(
    members: DataFrame, texts_df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Prune members of large groups that share only a passage or boilerplate.

    A shingle unique to one member across these groups cannot appear in any intersection. Members with too many unique
    shingles cannot match anything and are dropped. Members with about half that many cannot match one another.
    """

    def hash_shingles(values: pa.Array) -> list:
        return [
            [
                similarity.shingle_hashes(text).view("int64")
                for text in values.to_pylist()
            ]
        ]

    member_texts_df = skew_aware_join(
        texts_df.drop("bitmap"), stage(members.select("node").distinct()), ["node"]
    )
    hashed_df = map_column_in_arrow(
        member_texts_df, "text", "shingles array<bigint>", hash_shingles
    )
    by_shingle = hashed_df.select(
        "node", "n_shingles", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    doc_freq_df = by_shingle.agg(
        F.count("*").alias("holders"),
        *(F.min(name).alias(name) for name in ("node", "n_shingles")),
    )
    n_unique = F.col("count")
    n_shingles = F.col("n_shingles")
    percent = similarity.percent
    dissimilar_df = (
        doc_freq_df.where("holders = 1")
        .groupBy("node", "n_shingles")
        .count()
        .where((100 + percent) * n_unique > (100 - percent) * n_shingles)
        .select(
            "node", (100 * n_unique > (100 - percent) * n_shingles).alias("is_alone")
        )
    )
    pruned_df = skew_aware_join(members, stage(dissimilar_df), ["node"], "left").where(
        "is_alone IS NOT TRUE"
    )
    return pruned_df.withColumn(
        "root", F.when(F.isnull("is_alone"), F.col("root")).otherwise(_APART)
    ).drop("is_alone")


def _build_tiles(members: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Build block pairs (``own``, ``other``) that cover every cross-component pair of members in a group.

    Blocks of a group's largest component have negative ids and are not paired with each other, so the cost is
    linear for one very large duplicate cluster with a few outliers.
    """
    node_hash = F.xxhash64("node")
    block_id = F.when(
        F.col("root") == F.col("largest"), -1 - F.pmod(node_hash, "major_blocks")
    )
    blocks_df = stage(
        members.withColumn(
            "block", block_id.otherwise(F.pmod(node_hash, "minor_blocks"))
        )
        .join(broadcast_if_small(texts_df.select("node", "bitmap")), "node")
        .groupBy("pivot", "block", "major_blocks")
        .agg(
            F.collect_list(F.struct("n_shingles", "node", "root", "bitmap")).alias(
                "own"
            )
        )
    )
    minor_df = blocks_df.where("block >= 0")
    is_split = F.col("major_blocks") > 0
    preceding_ids = F.explode(
        F.sequence(-F.col("major_blocks"), F.col("block") - 1)
    ).alias("block")
    other_df = blocks_df.where(is_split).select(
        "pivot", "block", F.col("own").alias("other")
    )
    cross_block_df = (
        minor_df.where(is_split)
        .select("pivot", preceding_ids, "own")
        .join(other_df.hint("merge"), ["pivot", "block"])
    )
    return minor_df.select("pivot", "own").unionByName(
        cross_block_df.drop("block"), allowMissingColumns=True
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], percent: int, quota: int | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = []
        for pivot, left, right in zip(
            batch["pivot"].to_pylist(),
            _unpack_blocks(batch["own"]),
            _unpack_blocks(batch["other"]),
        ):
            for index, member in enumerate(left):
                candidates = sorted(
                    _find_candidate_matches(
                        member, left[:index] if right is None else right, percent
                    )
                )
                unfinished_pivot = pivot if quota and len(candidates) > quota else None
                pairs += [
                    (*sorted((member[1], node)), unfinished_pivot)
                    for _, node in candidates[:quota]
                ]
        if pairs:
            yield pa.record_batch([list(column) for column in zip(*pairs)], _PAIRS)


def _unpack_blocks(column: pa.ListArray) -> Iterator[list[tuple] | None]:
    """Yield each block as (shingle count, node, root, bitmap width in bits, bitmap as an integer) tuples."""
    offsets = column.offsets.to_pylist()
    fields = column.values.flatten()
    for is_null, start, end in zip(column.is_null().to_pylist(), offsets, offsets[1:]):
        members = (
            () if is_null else zip(*(field[start:end].to_pylist() for field in fields))
        )
        yield [
            (*member, 8 * len(bitmap), int.from_bytes(bitmap, "little"))
            for *member, bitmap in members
        ] or None


def _find_candidate_matches(
    member: tuple, candidates: list[tuple], percent: int
) -> Iterator[tuple[int, int]]:
    """Yield (distance lower bound, node) for candidates in other components that pass the size and bitmap filters."""
    size, _, root, width, bits = member
    for other_size, node, other_root, other_width, other_bits in candidates:
        max_distance = (size + other_size) * (100 - percent) // (100 + percent)
        if other_root != root and abs(size - other_size) <= max_distance:
            xor_bits = bits ^ other_bits
            fold_width = max(width, other_width)
            while fold_width > min(width, other_width):
                fold_width //= 2
                xor_bits = xor_bits >> fold_width ^ xor_bits & (1 << fold_width) - 1
            if (distance := xor_bits.bit_count()) <= max_distance:
                yield distance, node
