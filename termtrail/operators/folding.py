"""Run arbitrary finite automata over histories.

Running an automaton is a left fold, which window functions cannot express, so it uses Arrow batches of the
sorted segments. Long histories can be processed in parallel because transition composition is associative: a
first pass maps every possible entry state to its exit state for each segment, and composing those mappings in
order gives the actual entry states.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from termtrail.operators.histories import (
    LONG_HISTORY,
    SEGMENT,
    SEGMENT_KEYS,
    Histories,
    join_segment_carries,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Fold(NamedTuple):
    """An automaton's transition table and input column. ``moves[input, state]`` is the next state.

    The input of a history's first row must lead to the same state from every state.
    """

    moves: np.ndarray
    input: Column


def run_folds(
    histories: Histories, folds: Sequence[Fold], keep_columns: Sequence[str]
) -> DataFrame:
    """Return ``keep_columns`` plus ``move_<n>``, each row's transition index in the n-th fold's flattened ``moves``.

    :meth:`Histories.measure` must be called first, so that each segment's rows are in the same partition.
    """
    tables = [fold.moves for fold in folds]
    input_cols, entry_cols = (
        [f"_{prefix}_{n}" for n in range(len(folds))] for prefix in ("input", "entry")
    )
    encoded = histories.with_columns(
        **{name: fold.input for name, fold in zip(input_cols, folds)}
    )

    def fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_states = [0] * len(tables)
        for batch in filter(len, batches):
            result = batch.select(keep_columns)
            for n, table in enumerate(tables):
                codes = batch[input_cols[n]].to_numpy()
                resets = batch[entry_cols[n]].fill_null(-1).to_numpy()
                to_states = _run_automaton(table, codes, last_states[n], resets)
                from_states = np.where(
                    resets < 0, np.r_[last_states[n], to_states[:-1]], resets
                )
                last_states[n] = to_states[-1]
                result = result.append_column(
                    f"move_{n}",
                    pa.array(codes * table.shape[1] + from_states, pa.int32()),
                )
            yield result

    def apply_folds(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        sorted_df = df.sortWithinPartitions(*keys, *encoded.order).select(
            *keep_columns, *input_cols, *entry_cols
        )
        transition_fields = [
            StructField(f"move_{n}", IntegerType()) for n in range(len(folds))
        ]
        return sorted_df.mapInArrow(
            fold_batches,
            StructType([*sorted_df.select(*keep_columns).schema, *transition_fields]),
        )

    short_df = apply_folds(
        encoded.short.withColumns(dict.fromkeys(entry_cols, F.lit(None).cast("int"))),
        encoded.keys,
    )
    if encoded.long is None:
        return short_df
    is_segment_start = F.row_number().over(encoded.segment_window) == 1
    entry_states = {
        name: F.when(is_segment_start, F.col("_entries")[n])
        for n, name in enumerate(entry_cols)
    }
    long_df = join_segment_carries(
        encoded.long, _segment_entry_states(encoded, tables, input_cols)
    ).withColumns(entry_states)
    return short_df.unionByName(apply_folds(long_df, SEGMENT_KEYS))


def _segment_entry_states(
    histories: Histories, tables: Sequence[np.ndarray], input_cols: Sequence[str]
) -> DataFrame:
    """Compute each automaton's entry state for every segment of the long histories."""

    def compute_exit_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        exit_states = {}
        for batch in filter(len, batches):
            history_ids, segment_ids, *codes = (
                column.to_numpy() for column in batch.columns
            )
            boundaries = np.flatnonzero(np.diff(history_ids) | np.diff(segment_ids)) + 1
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                key = history_ids[start], segment_ids[start]
                acc = exit_states.get(key) or [
                    np.arange(table.shape[1]) for table in tables
                ]
                exit_states[key] = [
                    _final_states(t, c[start:stop])[states]
                    for t, c, states in zip(tables, codes, acc)
                ]
        schema = pa.schema(
            {
                LONG_HISTORY: pa.int64(),
                SEGMENT: pa.int32(),
                "exits": pa.list_(pa.list_(pa.int32())),
            }
        )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, (*key, exit_states[key]))) for key in exit_states],
            schema,
        )

    def resolve_entry_states(segments: pa.Table) -> pa.Table:
        segments = segments.sort_by(SEGMENT)
        entry_states = accumulate(
            segments["exits"].to_pylist()[:-1],
            lambda states, exit_states: [
                exit_by_entry[state]
                for exit_by_entry, state in zip(exit_states, states)
            ],
            initial=[0] * len(tables),
        )
        return segments.drop_columns("exits").append_column(
            "_entries", pa.array(list(entry_states), pa.list_(pa.int32()))
        )

    segment_schema = f"{LONG_HISTORY} bigint, {SEGMENT} int"
    return (
        histories.long.sortWithinPartitions(*SEGMENT_KEYS, *histories.order)
        .select(*SEGMENT_KEYS, *input_cols)
        .mapInArrow(compute_exit_states, f"{segment_schema}, exits array<array<int>>")
        .groupBy(LONG_HISTORY)
        .applyInArrow(resolve_entry_states, f"{segment_schema}, _entries array<int>")
    )


def _run_automaton(
    table: np.ndarray, codes: np.ndarray, initial_state: int, resets: np.ndarray
) -> np.ndarray:
    """Return the state after each input. A non-negative value in ``resets`` overrides the state before that input."""
    n_inputs, n_states = table.shape
    # Model resets as n_states extra inputs, each of which transitions to its target state from any state.
    reset_table = np.repeat(np.arange(n_states)[:, None], n_states, axis=1)
    paths = _block_state_paths(
        np.vstack([table, reset_table]),
        np.where(resets < 0, codes, n_inputs + table[codes, resets]),
    )
    entry_states = list(
        accumulate(
            paths[-1, :-1], lambda state, block: block[state], initial=initial_state
        )
    )
    return paths[:, np.arange(len(entry_states)), entry_states].T.ravel()[: len(codes)]


def _final_states(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the state after all inputs, for every possible entry state."""
    return reduce(
        lambda states, block: block[states], _block_state_paths(table, codes)[-1]
    )


def _block_state_paths(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return states indexed by ``[step, block, entry state]``, vectorised over about sqrt(n) blocks of inputs."""
    identity = np.arange(table.shape[1])
    table = np.vstack([table, identity])
    block_size = math.isqrt(len(codes))
    steps = (
        np.pad(codes, (0, -len(codes) % block_size), constant_values=len(table) - 1)
        .reshape(-1, block_size)
        .T
    )
    return np.stack(
        list(
            accumulate(
                steps,
                lambda states, step: table[step[:, None], states],
                initial=identity,
            )
        )[1:]
    )
