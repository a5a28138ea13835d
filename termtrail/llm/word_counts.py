"""Exact corpus word counts, with the most frequent words collected into a lookup table for use in tasks.

Text is split on ASCII whitespace and ASCII-lowercased. Null text is treated as empty.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.llm.batches import (
    SLICE_BYTES,
    get_bytes_and_offsets,
    slice_batches,
    split_words,
)
from termtrail.llm.columns import text_or_empty
from termtrail.sources.scratch import stage

# Words are hashed into this many buckets by their last three bytes.
N_SUFFIX_BUCKETS = 1024
_MAX_LISTED_WORD_BYTES = 64


class WordCounts(NamedTuple):
    """Two disjoint tables of ``word``, ``ending`` and ``count``: the collected top words and all remaining words."""

    listed: pa.Table
    unlisted: DataFrame


def count_words(docs: DataFrame, max_top_words: int) -> WordCounts:
    """Count all words and collect up to ``max_top_words`` of the most frequent short ones, by descending count."""
    partial_counts = docs.select(text_or_empty()).mapInArrow(
        _count_partition_words, "word string, ending int, count bigint"
    )
    counts = stage(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    is_top_word = _build_top_words_filter(counts, max_top_words)
    top_words = (
        counts.where(is_top_word)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return WordCounts(top_words, counts.where(~is_top_word))


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts))


def hash_suffixes(words: pa.Array) -> np.ndarray:
    content, offsets = get_bytes_and_offsets(words)
    hashes = np.zeros(len(words), np.int32)
    for offset_from_end in (3, 2, 1):
        hashes = hashes * 37 + content.take(
            np.maximum(offsets[1:] - offset_from_end, offsets[:-1])
        )
    return hashes & (N_SUFFIX_BUCKETS - 1)


def _count_partition_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 0, 4 * SLICE_BYTES):
        words, counts = pc.value_counts(
            split_lowercase_words(batch.column(0))[0]
        ).flatten()
        yield pa.record_batch(
            {"word": words, "ending": hash_suffixes(words), "count": counts}
        )


def _build_top_words_filter(counts: DataFrame, max_top_words: int) -> Column:
    """Build a predicate for the top short words, taking the cutoff from a count histogram to avoid sorting words."""
    is_short = F.octet_length("word") <= _MAX_LISTED_WORD_BYTES
    histogram = counts.where(is_short).groupBy("count").agg(F.count("*").alias("words"))
    top_bins = histogram.orderBy(F.desc("count")).limit(max_top_words + 1).toArrow()
    excluded_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["words"].to_numpy()) > max_top_words
    ]
    return is_short & (F.col("count") > int(excluded_counts.max(initial=0)))
