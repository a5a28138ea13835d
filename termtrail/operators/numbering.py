"""Assign global row numbers without shuffling the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.operators.histories import Histories
from termtrail.operators.measures import running_total
from termtrail.operators.skew import skew_aware_join
from termtrail.sources.scratch import materialize


def number_rows(
    stored_df: DataFrame, block_cols: Sequence[str], index_col: str, output_col: str
) -> DataFrame:
    """Replace ``block_cols`` and ``index_col`` with ``output_col``, a 1-based row number ordered by those columns.

    A block is a file or file split within which ``index_col`` increases without gaps. Only the per-block row
    counts are shuffled.
    """
    stored_df = stored_df.withColumn("_block", F.struct(*block_cols)).drop(*block_cols)
    block_sizes = materialize(
        stored_df.groupBy("_block").agg(
            F.count("*").alias("_rows"), F.max(index_col).alias("_last")
        )
    )
    blocks = Histories.of(
        block_sizes.withColumn("_table", F.lit(0)), ["_table"], ["_block"]
    )
    cumulative_sizes = blocks.measure(_end=running_total(F.col("_rows"))).rows
    offsets = materialize(
        cumulative_sizes.select(
            "_block", (F.col("_end") - F.col("_last")).alias("_offset")
        )
    )
    numbered = skew_aware_join(stored_df, offsets, ["_block"]).withColumn(
        output_col, F.col("_offset") + F.col(index_col)
    )
    return numbered.drop("_block", "_offset", index_col)
