"""Skew-tolerant window functions over keyed, ordered rows.

A plain window sends all rows of a key to one task. :class:`Histories` uses it for short histories only. The few
long ones (hot keys) are isolated, split into consecutive segments, and windowed per segment. The value a segment
needs from the rest of its history, such as a running total or the next row's state, is its *carry*. Carries are
computed by aggregating each segment and applying a window over those few summaries, then joined back.

Short histories are shuffled and sorted once, regardless of how many measures are chained. Computing carries scans
only the long histories.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from termtrail.errors import require_columns
from termtrail.operators.measures import WindowMeasure
from termtrail.operators.skew import (
    CUTS,
    HOT_KEY_NUMBER,
    DataFrameTransform,
    as_they_are,
    find_split_points,
    null_safe_join_condition,
)
from termtrail.sources.scratch import (
    broadcast_if_small,
    materialize,
    stage,
    coalesce_if_small,
)

# Columns that identify a long history and a segment within it.
LONG_HISTORY = HOT_KEY_NUMBER
SEGMENT = "_segment"
SEGMENT_KEYS = [LONG_HISTORY, SEGMENT]


@dataclass(frozen=True)
class Histories:
    """Rows grouped by ``keys`` and sorted by ``order``, which must have no ties within a history.

    ``long`` holds the rows of the long histories, with their ``SEGMENT_KEYS``; it is None if there are none.
    """

    short: DataFrame
    long: DataFrame | None
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        prepare: DataFrameTransform = as_they_are,
    ) -> Histories:
        """Split ``prepare(df)`` into histories, scanning the key and order columns once to detect hot keys.

        ``prepare`` is a row-wise filter or transform. Passing it here avoids paying its cost during that scan.
        """
        require_columns(df, [*keys, *order], "ordering histories")
        sort_key = F.struct(*order)
        split_points = find_split_points(df, keys, sort_key, prepare)
        df = prepare(coalesce_if_small(df))
        if split_points is None:
            return cls(df, None, tuple(keys), tuple(order))
        short_df = df.join(
            broadcast_if_small(split_points),
            null_safe_join_condition(df, split_points, keys),
            "left_anti",
        )
        return cls(
            short_df,
            stage(_assign_segments(df, split_points, keys, sort_key)),
            tuple(keys),
            tuple(order),
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, with every column added so far."""
        return (
            self.short
            if self.long is None
            else self.short.unionByName(self.long.drop(*SEGMENT_KEYS))
        )

    @property
    def segment_window(self) -> WindowSpec:
        return Window.partitionBy(*SEGMENT_KEYS).orderBy(*self.order)

    def with_columns(self, **columns: Column) -> Histories:
        """Add or replace columns using row-wise expressions."""
        return self._map(lambda df: df.withColumns(columns))

    def drop(self, *columns: str) -> Histories:
        return self._map(lambda df: df.drop(*columns))

    def where(self, condition: Column) -> Histories:
        """Filter rows by ``condition``. Subsequent measures use only the remaining rows."""
        return self._map(lambda df: df.where(condition))

    def measure(self, **measures: WindowMeasure) -> Histories:
        """Add or replace columns with window measures computed over each history in a single pass."""
        history_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        short_df = self.short.withColumns(
            {name: m.value(F.lit(None), history_window) for name, m in measures.items()}
        )
        return replace(
            self,
            short=short_df,
            long=None if self.long is None else self._measure_segments(measures),
        )

    def _measure_segments(self, measures: Mapping[str, WindowMeasure]) -> DataFrame:
        carry_measures = {f"_carry_{name}": m for name, m in measures.items()}
        row_window = self.segment_window
        carry_window = Window.partitionBy(LONG_HISTORY).orderBy(SEGMENT)
        # Spark prunes the segment-local window columns, and their shuffle, unless a summary references them.
        carries = (
            self.long.withColumns(
                {
                    carry: m.value(F.lit(None), row_window)
                    for carry, m in carry_measures.items()
                }
            )
            .groupBy(*SEGMENT_KEYS)
            .agg(
                *(
                    m.summary(F.struct(*self.order), F.col(carry)).alias(carry)
                    for carry, m in carry_measures.items()
                )
            )
            .withColumns(
                {
                    carry: m.carry(F.col(carry), carry_window)
                    for carry, m in carry_measures.items()
                }
            )
        )
        values = {
            name: m.value(F.col(carry), row_window)
            for name, (carry, m) in zip(measures, carry_measures.items())
        }
        return (
            join_segment_carries(self.long, carries)
            .withColumns(values)
            .drop(*carry_measures)
        )

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> Histories:
        return replace(
            self,
            short=transform(self.short),
            long=None if self.long is None else transform(self.long),
        )


def join_segment_carries(long_df: DataFrame, carries: DataFrame) -> DataFrame:
    """Left-join one carry row per segment: broadcast if small, else shuffle on the evenly distributed segment keys."""
    return long_df.join(broadcast_if_small(materialize(carries)), SEGMENT_KEYS, "left")


def _assign_segments(
    df: DataFrame, split_points: DataFrame, keys: Sequence[str], sort_key: Column
) -> DataFrame:
    """Return long-history rows with their segment index, found by binary search.

    The index is the number of split points at or before the row.
    """
    max_splits = (
        coalesce_if_small(split_points).agg(F.max(F.size(CUTS))).first()[0] or 0
    )
    df = df.join(
        broadcast_if_small(split_points),
        null_safe_join_condition(df, split_points, keys),
    ).select(df["*"], LONG_HISTORY, CUTS)
    df = df.withColumns({"_position": sort_key, SEGMENT: F.lit(0)})
    segment = F.col(SEGMENT)
    for bit in reversed(range(max_splits.bit_length())):
        candidate = segment + (1 << bit)
        is_at_or_after_split = F.get(CUTS, candidate - 1) <= F.col("_position")
        df = df.withColumn(
            SEGMENT, F.when(is_at_or_after_split, candidate).otherwise(segment)
        )
    return df.drop(CUTS, "_position")
