"""Interleave sources so that every span of the training order matches their target weights.

This is proportionate-fair scheduling. A source's documents are shuffled and split into blocks. If its weight is
``w``, its zero-based block ``j`` is released at slot ``floor(j / w)`` and due at ``ceil((j + 1) / w)``. Each slot is
assigned to the released block with the earliest deadline. This meets every deadline, so after any number ``t`` of
slots every source is less than one block away from ``w * t``.

With integer weights the schedule is periodic, and the period is the sum of the weights. Only one period is computed,
distributed across tasks; each document's slot is derived from it arithmetically. Only SQL functions are used.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtrail.errors import InvalidInputError, require_columns
from termtrail.llm.columns import tie_breaker, unwrap_rows, wrap_rows
from termtrail.llm.file_order import with_stored_positions
from termtrail.llm.slots import assign_slots, div
from termtrail.sources.scratch import broadcast_if_small, stage, stage_result

# Limit for weights passed as a mapping, which is inlined in the query plan. A weights DataFrame has no limit.
MAX_PERIOD = 20_000
# Sources are ranked in hash ranges of about this many documents, so that no task has to sort an entire source.
_RANGE_ROWS = 200_000
_MIN_RANGE_BITS = 8
# Schedule entries are generated in chunks of this size, so that no task has to generate all entries of a source.
_RUN_TURNS = 256

Weights = Mapping[str | None, int] | DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 1,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``weight``, ``epoch``, ``block``, ``release``, ``deadline``, ``slot`` and ``position``.

    ``weights`` maps sources to relative weights, such as ``{"web": 7, "code": 3}``; use None for the null source.
    It may also be a DataFrame of ``source`` and ``parts``, with one row per source and any number of sources.

    Every row is returned once per epoch. The mixture ends at the first slot whose source has no full block left, so
    positions are contiguous from 0. Rows past that point have a null slot and position. Rows from an unweighted
    source also have a null block. A weighted source with no rows raises an error.

    Duplicate rows count as separate documents, and text content is ignored. The order depends only on the rows and
    the ``seed``. Existing columns with the same name as an output column are overwritten.
    """
    positioned = _assign_positions(
        wrap_rows(docs, ["doc_id", "source"], "mixing sources"),
        weights,
        block_size,
        epochs,
        seed,
    )
    return unwrap_rows(
        positioned,
        "weight",
        "epoch",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
    )


def sort_by_mix_position(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 1,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that :func:`mix_sources` assigns a position, sorted by position, with columns unchanged."""
    wrapped = wrap_rows(docs, ["doc_id", "source"], "mixing sources")
    positioned = _assign_positions(wrapped, weights, block_size, epochs, seed)
    return unwrap_rows(positioned.where(F.isnotnull("position")).orderBy("position"))


def compute_temperature_weights(docs: DataFrame, temperature: float = 2.0) -> DataFrame:
    """Compute weights that downsample a corpus's dominant sources without oversampling any source.

    ``parts`` is the target document count of each ``source``. A source of at most average size keeps its full count.
    One that is ``r`` times the average is scaled to ``r ** (1 / temperature)`` times the average, rounded up.
    Empty input returns no weights.
    """
    require_columns(docs, ["source"], "weighting sources")
    if temperature < 1:
        raise InvalidInputError("The temperature must be at least 1")
    source_counts = stage(docs.groupBy("source").count())
    mean_count = source_counts.agg(F.avg("count")).first()[0] or 1.0
    target_count = F.least(
        "count",
        F.ceil(mean_count * F.pow(F.col("count") / mean_count, 1 / temperature)),
    )
    return source_counts.select("source", target_count.alias("parts"))


def build_period_schedule(
    spark: SparkSession, parts: list[int] | DataFrame
) -> DataFrame:
    """Build one period of the earliest-deadline-first schedule: an ``offset`` per ``stream`` and ``nth`` block.

    ``parts`` is a DataFrame of ``stream`` and ``parts``, or a list of weights for streams numbered from 0. Deadline
    ties are broken by ascending stream.
    """
    if not isinstance(parts, DataFrame):
        exploded_parts = F.posexplode(F.lit(parts).cast("array<bigint>"))
        parts = spark.range(1, numPartitions=1).select(
            exploded_parts.alias("stream", "parts")
        )
    period = parts.agg(F.sum("parts")).first()[0] or 0
    nth, weight = F.col("nth"), F.col("parts")
    chunks = parts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), weight - 1, F.lit(_RUN_TURNS)))
    )
    block_indices = F.sequence(
        "first", F.least(F.col("first") + _RUN_TURNS, weight) - 1
    )
    blocks = chunks.repartition("stream", "first").withColumn(
        "nth", F.explode(block_indices)
    )
    by_deadline = blocks.orderBy(_deadline_slot(nth, weight, period), "stream")
    staged = stage(
        by_deadline.select(
            "stream", "nth", _release_slot(nth, weight, period).alias("release")
        )
    )
    jobs = with_stored_positions(staged).withColumnRenamed("position", "priority")
    return assign_slots(jobs, period).select(
        "stream", "nth", F.col("slot").alias("offset")
    )


def _assign_positions(
    rows: DataFrame, weights: Weights, block_size: int, epochs: int, seed: int
) -> DataFrame:
    if block_size < 1 or epochs < 1:
        raise InvalidInputError(
            "The block size and the number of epochs must be at least 1"
        )
    spark = rows.sparkSession
    parts, period = _reduce_weights(
        weights
        if isinstance(weights, DataFrame)
        else _weights_to_dataframe(spark, weights)
    )
    rows = rows.withColumn("stream", _stream_key())
    streams = stage(parts.join(rows.groupBy("stream").count(), "stream", "full"))
    max_stream_size, n_missing = streams.agg(
        F.max("count"), F.count_if(F.isnull("count"))
    ).first()
    if n_missing and max_stream_size:
        missing = [
            str(row.source)
            for row in streams.where(F.isnull("count")).orderBy("stream").head(10)
        ]
        raise InvalidInputError(
            f"No documents of {n_missing:,} of the weighted sources, such as {', '.join(missing)}"
        )

    weighted_streams = streams.where(F.isnotnull("parts"))
    schedule = stage_result(
        spark,
        lambda: build_period_schedule(
            spark, weighted_streams.select("stream", "parts")
        ),
    )
    schedule = broadcast_if_small(schedule)
    first_incomplete_blocks = weighted_streams.withColumn(
        "block", div(F.col("count") * epochs, block_size)
    )
    end_slot = (
        _with_slots(first_incomplete_blocks, schedule, period)
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )

    ranked = _with_ranks(
        rows, weighted_streams.select("stream", "parts"), max_stream_size or 0, seed
    )
    stream_position = F.col("epoch") * F.col("size") + F.col("rank")
    epoch_rows = ranked.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
    )
    scheduled = _with_slots(
        epoch_rows.withColumn("block", div(stream_position, block_size)),
        schedule,
        period,
    )
    slot = F.when(F.col("slot") < end_slot, F.col("slot"))
    output_columns = {
        "weight": F.coalesce("parts", F.lit(0)) / period,
        "release": _release_slot(F.col("block"), F.col("parts"), period),
        "deadline": _deadline_slot(F.col("block"), F.col("parts"), period),
        "slot": slot,
        "position": slot * block_size + stream_position % block_size,
    }
    return scheduled.withColumns(output_columns)


def _weights_to_dataframe(
    spark: SparkSession, weights: Mapping[str | None, int]
) -> DataFrame:
    if any(not isinstance(weight, int) or weight < 0 for weight in weights.values()):
        raise InvalidInputError("Weights must be whole numbers, and not negative")
    divisor = math.gcd(*weights.values())
    parts = {source: weight // divisor for source, weight in weights.items() if weight}
    if sum(parts.values()) > MAX_PERIOD:
        raise InvalidInputError(
            f"In lowest terms, a mapping may add up to {MAX_PERIOD:,} at most; use a table"
        )
    sources = F.lit(list(parts)).cast("array<string>")
    shares = F.lit(list(parts.values())).cast("array<bigint>")
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(sources, shares)))
        .toDF("source", "parts")
    )


def _reduce_weights(weights: DataFrame) -> tuple[DataFrame, int]:
    """Return the positive weights divided by their GCD and keyed by ``stream``, along with the period (their sum)."""
    require_columns(weights, ["source", "parts"], "weighting sources")
    # Safe to collect: the number of distinct integer weights is at most the square root of twice their sum.
    weight_counts = dict(weights.groupBy("parts").count().collect())
    if any(not isinstance(parts, int) or parts < 0 for parts in weight_counts):
        raise InvalidInputError("Weights must be whole numbers, and not negative")
    if weights.select("source").distinct().count() < sum(weight_counts.values()):
        raise InvalidInputError("A source may have only one weight")
    divisor = math.gcd(*weight_counts) or 1
    period = (
        sum(parts * n_sources for parts, n_sources in weight_counts.items()) // divisor
    )
    reduced = weights.select(
        "source",
        _stream_key().alias("stream"),
        div(F.col("parts"), divisor).alias("parts"),
    )
    return reduced.where(F.col("parts") > 0), max(period, 1)


def _stream_key() -> Column:
    """Return a non-null join key that sorts sources by name, with the null source last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _with_ranks(
    rows: DataFrame, parts: DataFrame, max_stream_size: int, seed: int
) -> DataFrame:
    """Add each weighted row's zero-based ``rank`` in its shuffled stream, and the stream's ``size`` and ``parts``.

    The leading bits of the shuffle key partition a stream into ranges. Rows are numbered within their range, and a
    cumulative sum of the range sizes gives each range's starting rank.
    """
    range_bits = max(_MIN_RANGE_BITS, (max_stream_size // _RANGE_ROWS).bit_length())
    fallback_key = tie_breaker(rows, "doc_id", "source", "text")
    row_key = F.coalesce(F.col("doc_id").cast("string"), fallback_key.cast("string"))
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), row_key))
    rows = rows.withColumn("range", F.shiftright("draw", 64 - range_bits))

    stream_window = Window.partitionBy("stream")
    range_counts = rows.groupBy("stream", "range").count().join(parts, "stream")
    range_offsets = range_counts.select(
        "stream",
        "range",
        "parts",
        (F.sum("count").over(stream_window.orderBy("range")) - F.col("count")).alias(
            "first"
        ),
        F.sum("count").over(stream_window).alias("size"),
    )
    range_window = Window.partitionBy("stream", "range").orderBy(
        "draw", tie_breaker(rows)
    )
    numbered = rows.withColumn("number", F.row_number().over(range_window))
    with_offsets = numbered.join(
        broadcast_if_small(stage(range_offsets)), ["stream", "range"], "left"
    )
    return with_offsets.withColumn("rank", F.col("first") + F.col("number") - 1)


def _with_slots(blocks: DataFrame, schedule: DataFrame, period: int) -> DataFrame:
    keyed_blocks = blocks.withColumn("nth", F.col("block") % F.col("parts"))
    slot = div(F.col("block"), F.col("parts")) * period + F.col("offset")
    return keyed_blocks.join(schedule, ["stream", "nth"], "left").withColumn(
        "slot", slot
    )


def _release_slot(block: Column, parts: Column, period: int) -> Column:
    return div(_multiply_without_overflow(block, period), parts)


def _deadline_slot(block: Column, parts: Column, period: int) -> Column:
    return div(_multiply_without_overflow(block + 1, period) + parts - 1, parts)


def _multiply_without_overflow(block: Column, period: int) -> Column:
    """Multiply as decimals: both factors can be as large as the corpus, so the product may overflow 64 bits."""
    return block.cast("decimal(19, 0)") * period
