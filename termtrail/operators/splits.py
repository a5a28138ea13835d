"""Exact stratified hold-out splits and cross-validation folds, independent of partitioning and row order."""

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrail.domain import TARGET_COLUMN
from termtrail.errors import InvalidInputError
from termtrail.operators.histories import Histories
from termtrail.operators.measures import row_number
from termtrail.operators.samples import MAX_CLASSES, Samples
from termtrail.sources.scratch import collect_bounded, materialize, coalesce_if_small

TRAIN, TEST = "train", "test"
TEST_SHARE = 0.2
N_FOLDS = 5
SEED = 42

FOLD_ORDER = ("id", "periodo", "row_id")


def allocate_class_quotas(
    class_sizes: Mapping[str, int], share: float
) -> dict[str, int]:
    """Allocate ``share`` of all samples, rounded up, across classes using the largest remainder method."""
    if not 0 < share < 1:
        raise InvalidInputError(f"The test share must lie between 0 and 1, got {share}")
    total = sum(class_sizes.values())
    n_test = math.ceil(Fraction(str(share)) * total)
    quotas = {label: size * n_test // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda label: (-(class_sizes[label] * n_test % total), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    samples: Samples, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column to the samples. Each class contributes exactly its quota to the test set.

    Each sample gets a pseudorandom sort key from a hash of its ``row_id``, and the lowest keys in each class
    form the test set. Only the per-class cutoff is computed, which avoids sorting or shuffling the samples.
    """
    sort_key = F.struct(
        (F.xxhash64(F.lit(seed), "row_id") / 2.0**64 + 0.5).alias("draw"),
        F.col("row_id"),
    )
    quotas = {
        label: quota
        for label, quota in allocate_class_quotas(
            samples.class_sizes, test_share
        ).items()
        if quota
    }
    margin = 3.0
    while coalesce_if_small(
        cutoffs := _test_split_cutoffs(samples, sort_key, quotas, margin)
    ).count() < len(quotas):
        margin *= 4
    return (
        samples.rows.join(F.broadcast(cutoffs), TARGET_COLUMN, "left")
        .withColumn("split", F.when(sort_key <= F.col("cutoff"), TEST).otherwise(TRAIN))
        .drop("cutoff")
    )


def assign_folds(samples: Samples, n_folds: int = N_FOLDS) -> DataFrame:
    """Add a 1-based ``fold`` column, splitting each class into contiguous blocks without randomisation.

    Block sizes match a round-robin assignment of all samples, with classes taken in order of first
    appearance, so fold sizes differ by at most one sample both per class and overall.
    """
    if n_folds < 2:
        raise InvalidInputError(
            f"Cross-validation needs at least two folds, got {n_folds}"
        )
    class_order = (
        samples.rows.groupBy(TARGET_COLUMN)
        .agg(F.min(F.struct(*FOLD_ORDER)).alias("first"))
        .orderBy("first")
    )
    fold_ends, offset = {}, 0
    for label, _ in collect_bounded(class_order, MAX_CLASSES, "target classes"):
        size = samples.class_sizes[label]
        fold_ends[label] = list(
            accumulate(
                len(range((f - offset) % n_folds, size, n_folds))
                for f in range(n_folds)
            )
        )
        offset += size

    ranked = (
        Histories.of(samples.rows, [TARGET_COLUMN], FOLD_ORDER)
        .measure(rank=row_number())
        .rows
    )
    fold_index = sum(
        (F.col("ends")[fold] < F.col("rank")).cast("int") for fold in range(n_folds)
    )
    class_lookup = _build_class_lookup(
        samples, fold_ends, ends=list(fold_ends.values())
    )
    return (
        ranked.join(class_lookup, TARGET_COLUMN)
        .withColumn("fold", fold_index + 1)
        .drop("rank", "ends")
    )


def _test_split_cutoffs(
    samples: Samples, sort_key: Column, quotas: Mapping[str, int], margin: float
) -> DataFrame:
    """Find each class's sort key at rank ``quota``, if it is within ``margin / sqrt(size)`` of its expected value.

    Hashes are uniform, so a margin of 3 is at least six standard deviations. Keys below that range are only counted.
    """
    sizes = [samples.class_sizes[label] for label in quotas]
    class_lookup = _build_class_lookup(
        samples, quotas, quota=list(quotas.values()), size=sizes
    )
    distance = (sort_key["draw"] - F.col("quota") / F.col("size")) * F.sqrt("size")
    running_count = F.sum("count").over(
        Window.partitionBy(TARGET_COLUMN).orderBy(F.asc_nulls_first("cutoff"))
    )
    return materialize(
        samples.rows.join(class_lookup, TARGET_COLUMN)
        .where(distance <= margin)
        .groupBy(
            TARGET_COLUMN,
            "quota",
            F.when(distance >= -margin, sort_key).alias("cutoff"),
        )
        .count()
        .withColumn("place", running_count)
        .where(
            F.col("cutoff").isNotNull()
            & (F.col("place") - F.col("quota")).between(0, F.col("count") - 1)
        )
        .select(TARGET_COLUMN, "cutoff")
    )


def _build_class_lookup(
    samples: Samples, labels: Mapping, **columns: list
) -> DataFrame:
    """Build a broadcast lookup table with one row per class; ``MAX_CLASSES`` bounds its size."""
    return F.broadcast(
        samples.rows.sparkSession.createDataFrame(
            pa.table({TARGET_COLUMN: list(labels), **columns})
        )
    )
