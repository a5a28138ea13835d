"""Apply functions to Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use a few dozen times as much memory as the input text.
SLICE_BYTES = 2 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_size`` bytes or list items in ``column``."""
    for batch in batches:
        values = batch.column(column)
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        slice_ids = (
            np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
            // target_size
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_column_in_arrow(
    df: DataFrame,
    column: str,
    schema: str,
    func: Callable[[pa.Array], Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``column`` with the columns in ``schema``, computed by applying ``func`` to arrays of its values.

    ``func`` returns one sequence per new column. Other columns pass through unless a new column has the same name.
    """
    new_fields = StructType.fromDDL(schema)
    replaced_names = {name.lower() for name in (column, *new_fields.names)}
    passthrough_indices = [
        index
        for index, name in enumerate(df.columns)
        if name.lower() not in replaced_names
    ]
    output_schema = StructType(
        [*(df.schema[index] for index in passthrough_indices), *new_fields]
    )
    arrow_types = to_arrow_schema(new_fields).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 0, slice_bytes):
            computed = [
                pa.array(values, dtype)
                for values, dtype in zip(
                    func(batch.column(0)), arrow_types, strict=True
                )
            ]
            yield pa.record_batch(
                [*batch.columns[1:], *computed], names=output_schema.names
            )

    positional_df = df.select(column, "*").toDF(
        "value", *map(str, range(len(df.columns)))
    )
    return positional_df.select("value", *map(str, passthrough_indices)).mapInArrow(
        map_batches, output_schema
    )


def apply_arrow_udf(
    column: Column,
    data_type: str,
    func: Callable[[pa.Array], pa.Array],
    slice_bytes=SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF. Only that column is transferred from the JVM."""

    @F.arrow_udf(data_type)
    def apply_to_slices(values: pa.Array) -> pa.Array:
        slices = slice_batches(
            [pa.record_batch([values], names=["value"])], 0, slice_bytes
        )
        return pa.concat_arrays([func(batch.column(0)) for batch in slices])

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for each filter.
    return apply_to_slices.asNondeterministic()(column)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and return the flattened words, in order, with their parent indices."""
    # Trim and replace empty strings with null, since splitting would otherwise produce empty tokens.
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), pc.list_parent_indices(words).to_numpy()
