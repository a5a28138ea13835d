"""Compute per-language text likelihoods with naive Bayes over hashed byte trigrams, trained on a labelled corpus."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.errors import require_columns
from termtrail.llm.batches import (
    get_bytes_and_offsets,
    map_column_in_arrow,
    slice_batches,
)
from termtrail.llm.columns import text_or_empty
from termtrail.sources.scratch import collect_bounded

# The model is sent to every task, so these limits cap its size at 32 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 15
_BUCKETS = 1 << _BUCKET_BITS

_SMOOTHING = 0.5
_SPACE = ord(" ")
# Lowercase A-Z, keep a-z and non-ASCII bytes, and map every other byte to a space.
_NORMALISATION_TABLE = np.frombuffer(
    bytes(b if b >= 0x80 or chr(b).isalpha() else _SPACE for b in range(256)).lower(),
    np.uint8,
)


class TextModel(NamedTuple):
    """Sorted language labels and the per-language log probability of each trigram bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit the model on trigram counts of each full ``text``, grouped by lowercased ``lang``. Skip unlabelled rows."""
    require_columns(docs, ["text", "lang"], "learning languages")
    labelled = docs.select(
        text_or_empty().alias("text"), F.lower(F.trim("lang")).alias("lang")
    ).where("lang != ''")
    language_rows = collect_bounded(
        labelled.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = tuple(sorted(row.lang for row in language_rows))
    partial_counts = labelled.mapInArrow(
        partial(_count_partition_trigrams, languages=languages),
        "cell int, count bigint",
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.full((len(languages), _BUCKETS), _SMOOTHING)
    counts.reshape(-1)[total_counts["cell"].to_numpy()] += total_counts[
        "count"
    ].to_numpy()
    return TextModel(
        languages, np.log(counts / counts.sum(axis=1)[:, None]).astype(np.float32)
    )


def with_log_likelihoods(df: DataFrame, model: TextModel) -> DataFrame:
    """Replace ``text``, which must not be null, with ``n_trigrams`` and a per-language ``log_likelihoods`` array."""
    score_batch = partial(_compute_log_likelihoods, tables=model.log_probabilities)
    return map_column_in_arrow(
        df, "text", "n_trigrams bigint, log_likelihoods array<double>", score_batch
    )


def _count_partition_trigrams(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), _BUCKETS), np.int64)
    for batch in slice_batches(batches, "text"):
        for language in batch["lang"].unique().to_pylist():
            buckets, _ = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts[languages.index(language)] += np.bincount(
                buckets, minlength=_BUCKETS
            )
    nonzero_indices = np.flatnonzero(counts).astype(np.int32)
    yield pa.record_batch(
        {"cell": nonzero_indices, "count": counts.reshape(-1)[nonzero_indices]}
    )


def _compute_log_likelihoods(
    texts: pa.Array, tables: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    buckets, offsets = _hash_trigrams(texts)
    n_trigrams = np.diff(offsets)
    log_likelihoods = np.zeros((len(texts), len(tables)))
    for lang_idx, log_probs in enumerate(tables):
        log_likelihoods[n_trigrams > 0, lang_idx] = np.add.reduceat(
            log_probs[buckets], offsets[:-1][n_trigrams > 0], dtype=np.float64
        )
    return n_trigrams, pa.ListArray.from_arrays(
        np.arange(len(texts) + 1, dtype=np.int32) * len(tables), log_likelihoods.ravel()
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and the offsets that delimit each text."""
    text_bytes, offsets = get_bytes_and_offsets(texts)
    normalised = np.insert(_NORMALISATION_TABLE[text_bytes], offsets, _SPACE)
    bytes_u32 = normalised.astype(np.uint32)
    centres = np.flatnonzero(normalised[1:-1] != _SPACE)
    trigrams = (bytes_u32[:-2] << 16 | bytes_u32[1:-1] << 8 | bytes_u32[2:])[centres]
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    return buckets.astype(np.intp), np.searchsorted(
        centres, offsets + np.arange(len(offsets))
    )
