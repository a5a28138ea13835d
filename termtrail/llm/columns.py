"""Helpers for passing input columns through an operator without name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.errors import require_columns

ORIGINAL_ROW_COLUMN = "original"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def wrap_rows(df: DataFrame, required_cols: Sequence[str], purpose: str) -> DataFrame:
    """Select ``required_cols`` plus the full row as a struct, so its fields cannot collide with temporary columns."""
    require_columns(df, required_cols, purpose)
    return df.select(*required_cols, F.struct("*").alias(ORIGINAL_ROW_COLUMN))


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the original columns and append ``result_cols``, which replace any columns of the same name."""
    replaced = {name.lower() for name in result_cols}
    retained = [
        name
        for name in df.schema[ORIGINAL_ROW_COLUMN].dataType.names
        if name.lower() not in replaced
    ]
    return df.select(
        *(F.col(ORIGINAL_ROW_COLUMN)[name].alias(name) for name in retained),
        *result_cols
    )


def tie_breaker(df: DataFrame, *key_cols: str) -> Column:
    """Return a hash that deterministically orders wrapped rows with equal values in ``key_cols``."""
    other_cols = [
        F.col(ORIGINAL_ROW_COLUMN)[name]
        for name in df.schema[ORIGINAL_ROW_COLUMN].dataType.names
        if name not in key_cols
    ]
    return F.xxhash64(F.struct(F.lit(0), *other_cols).cast("string"))
