"""Window functions that :class:`~termtrail.operators.histories.Histories` can evaluate segment by segment."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class WindowMeasure:
    """A window function split into three steps for segmented evaluation.

    ``summary(sort_key, local_value)`` aggregates one segment, given each row's sort key and its result computed
    within that segment only. ``carry(summary, segment_window)`` is a window function over a history's segment
    summaries. ``value(carry, row_window)`` computes the final result using the window over one segment's rows;
    ``carry`` is null for an unsegmented history.
    """

    summary: Callable[[Column, Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    value: Callable[[Column, WindowSpec], Column]


def running_total(amount: Column) -> WindowMeasure:
    """Compute the cumulative sum of a non-null ``amount`` over the history, including the current row."""
    return WindowMeasure(
        summary=lambda sort_key, local_value: F.sum(amount),
        carry=lambda summary, segment_window: F.sum(summary).over(
            _before(segment_window)
        ),
        value=lambda carry, row_window: F.sum(amount).over(
            _cumulative_window(row_window)
        )
        + F.coalesce(carry, F.lit(0)),
    )


def row_number() -> WindowMeasure:
    """Compute the 1-based row number within each history, as a bigint."""
    return running_total(F.lit(1))


def last_non_null(value: Column) -> WindowMeasure:
    """Forward-fill ``value``, replacing each null with the most recent non-null value."""
    return WindowMeasure(
        summary=lambda sort_key, local_value: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        carry=lambda summary, segment_window: F.last(summary, ignorenulls=True).over(
            _before(segment_window)
        ),
        value=lambda carry, row_window: F.coalesce(
            F.last(value, ignorenulls=True).over(_cumulative_window(row_window)), carry
        ),
    )


def first_value(value: Column) -> WindowMeasure:
    """Get ``value`` from the history's first row, even if it is null."""
    return WindowMeasure(
        summary=lambda sort_key, local_value: F.min_by(F.array(value), sort_key),
        carry=lambda summary, segment_window: F.first(summary).over(
            _cumulative_window(segment_window)
        ),
        value=lambda carry, row_window: F.coalesce(
            carry, F.array(F.first(value).over(_cumulative_window(row_window)))
        )[0],
    )


def previous_value(value: Column) -> WindowMeasure:
    """Get ``value`` from the previous row (lag); null on the history's first row."""
    return WindowMeasure(
        summary=lambda sort_key, local_value: F.max_by(value, sort_key),
        carry=lambda summary, segment_window: F.lag(summary).over(segment_window),
        value=lambda carry, row_window: F.call_function(
            "lag", value, F.lit(1), carry
        ).over(row_window),
    )


def next_value(value: Column) -> WindowMeasure:
    """Get ``value`` from the next row (lead); null on the history's last row."""
    return WindowMeasure(
        summary=lambda sort_key, local_value: F.min_by(value, sort_key),
        carry=lambda summary, segment_window: F.lead(summary).over(segment_window),
        value=lambda carry, row_window: F.call_function(
            "lead", value, F.lit(1), carry
        ).over(row_window),
    )


def greatest_before(value: Column) -> WindowMeasure:
    """Compute the maximum ``value`` over all preceding rows."""
    return WindowMeasure(
        summary=lambda sort_key, local_value: F.max(value),
        carry=lambda summary, segment_window: F.max(summary).over(
            _before(segment_window)
        ),
        value=lambda carry, row_window: F.greatest(
            carry, F.max(value).over(_before(row_window))
        ),
    )


def least_before(value: Column) -> WindowMeasure:
    """Compute the minimum ``value`` over all preceding rows."""
    return WindowMeasure(
        summary=lambda sort_key, local_value: F.min(value),
        carry=lambda summary, segment_window: F.min(summary).over(
            _before(segment_window)
        ),
        value=lambda carry, row_window: F.least(
            carry, F.min(value).over(_before(row_window))
        ),
    )


def second_before(increasing_value: Column) -> WindowMeasure:
    """Get the second non-null value among the preceding rows. Requires a bigint that increases in history order."""

    def second_non_null(column: Column, window: WindowSpec) -> Column:
        return F.nth_value(column, 2, ignoreNulls=True).over(_before(window))

    def carry_first_two(first_two: Column, segment_window: WindowSpec) -> Column:
        min_first, min_second = (
            F.min(first_two[index]).over(_before(segment_window)) for index in (0, 1)
        )
        return F.array(
            min_first,
            F.least(min_second, second_non_null(first_two[0], segment_window)),
        )

    def compute_value(carry: Column, row_window: WindowSpec) -> Column:
        carried_values = carry.cast("array<bigint>")
        segment_value = F.when(
            carried_values[0].isNull(), second_non_null(increasing_value, row_window)
        ).otherwise(F.min(increasing_value).over(_before(row_window)))
        return F.coalesce(carried_values[1], segment_value)

    return WindowMeasure(
        lambda sort_key, local_value: F.array(
            F.min(increasing_value), _second_in_segment(increasing_value, local_value)
        ),
        carry_first_two,
        compute_value,
    )


def _second_in_segment(increasing_value: Column, local_value: Column) -> Column:
    """Return the segment's second non-null value. Only the first two occur on rows where ``local_value`` is null."""
    return F.nullif(
        F.max(F.when(local_value.isNull(), increasing_value)), F.min(increasing_value)
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
