"""Hot key detection and skew-aware joins for keys that are too large for one task.

Sampling only determines how the work is partitioned. Every row is processed regardless of the sample.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrail.session import SEGMENT_ROWS
from termtrail.sources.scratch import broadcast_if_small, cached, is_small, materialize

# Maximum number of split points. Segments grow beyond their configured size rather than exceed it, so
# tables with one row per segment or per hot key stay small at any scale.
MAX_CUTS = 1 << 16
CUTS = "_cuts"
HOT_KEY_NUMBER = "_hot_key_number"

_DRAWS_PER_SEGMENT = 16
_SEED = 42

DataFrameTransform = Callable[[DataFrame], DataFrame]


def as_they_are(rows: DataFrame) -> DataFrame:
    return rows


def find_split_points(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    prepare: DataFrameTransform = as_they_are,
) -> DataFrame | None:
    """Return one row per hot key, with an ID and the sorted split points that divide its rows evenly.

    Returns None if no key is hot. A key is hot based on its own row count, regardless of table or cluster size.
    """
    if rows.isLocal():
        return None
    segment_rows = SEGMENT_ROWS.of(rows.sparkSession)
    stride = min(_DRAWS_PER_SEGMENT, segment_rows)
    with cached(
        prepare(rows.sample(stride / segment_rows, _SEED)).select(
            *keys, position.alias("_cut")
        )
    ) as sampled:
        key_counts = sampled.groupBy(*keys).agg(F.count("*").alias("_draws"))
        sample_size, max_key_count = key_counts.agg(
            F.sum("_draws"), F.max("_draws")
        ).first()
        if not sample_size or max_key_count < 2 * stride:
            return None
        downsampled = sampled.sample(
            min(1.0, stride * (MAX_CUTS // 2) / sample_size), _SEED + 1
        )
        ranked = downsampled.withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
        )
        # The limit is twice the expected count. Reaching it would only make some segments larger.
        split_points = ranked.where(F.col("_rank") % stride == 0).limit(MAX_CUTS)
        hot_keys = split_points.groupBy(*keys).agg(
            F.sort_array(F.collect_list("_cut")).alias(CUTS)
        )
        return materialize(
            hot_keys.withColumn(HOT_KEY_NUMBER, F.monotonically_increasing_id())
        )


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Build an equi-join condition in which null keys match each other."""
    return [left[key].eqNullSafe(right[key]) for key in keys]


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a materialized or staged lookup table that is unique on ``keys``.

    The lookup table is broadcast if its measured size is small. Otherwise only its hot key entries are
    broadcast, so rows with hot keys avoid a shuffle while the rest use a regular join.
    """
    if is_small(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    split_points = find_split_points(rows, keys, F.lit(0))
    if split_points is None:
        return rows.join(lookup, keys, how)
    hot_keys = broadcast_if_small(split_points).select(*keys)
    hot_rows = rows.join(
        hot_keys, null_safe_join_condition(rows, hot_keys, keys), "left_semi"
    )
    other_rows = rows.join(
        hot_keys, null_safe_join_condition(rows, hot_keys, keys), "left_anti"
    )
    hot_lookup = broadcast_if_small(
        materialize(lookup.join(hot_keys, keys, "left_semi"))
    )
    return hot_rows.join(hot_lookup, keys, how).unionByName(
        other_rows.join(lookup, keys, how)
    )
