"""Line-level features for the quality model: character composition, word statistics, repetition and context.

No feature depends on a language's vocabulary. Lines containing only ASCII whitespace are skipped.
"""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from termtrail.llm.batches import get_bytes_and_offsets, split_words

# UTF-8 byte classes. The fraction of a line's bytes in each class is a feature. Control bytes are unclassified.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:",
    b"!?",
    b"'\"()-",
    b"|/\\<>[]{}",
    b"#$%&*+=@^_`~",
)
_CLASS_OF_BYTE = np.array(
    [
        next((n for n, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0)
        for byte in range(256)
    ],
    np.uint8,
)
_N_CLASSES = len(_BYTE_CLASSES) + 1
_SHORT_WORD, _LONG_WORD = 3, 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

N_FEATURES = 2 * (_N_CLASSES + 5) + 6


class LineFeatures(NamedTuple):
    """Per-line arrays for a batch of texts: parent text index, line number, line length and feature vector."""

    owners: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    line_lists = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(line_lists.flatten())
    non_empty = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
    lines = trimmed.take(non_empty)
    text_indices = pc.list_parent_indices(line_lists).to_numpy()[non_empty]
    data, offsets = get_bytes_and_offsets(lines)
    n_bytes = np.diff(offsets)
    bins = np.repeat(np.arange(len(lines)) * _N_CLASSES, n_bytes) + _CLASS_OF_BYTE[data]
    byte_ratios = (
        np.bincount(bins, minlength=len(lines) * _N_CLASSES).reshape(-1, _N_CLASSES)
        / n_bytes[:, None]
    )

    words, line_indices = split_words(lines)
    word_ids = _dictionary_encode(words)
    word_lengths = pc.binary_length(words).to_numpy()
    prev_ids = _lag_within_group(word_ids, text_indices[line_indices], 1)
    word_flags = (
        word_lengths <= _SHORT_WORD,
        word_lengths >= _LONG_WORD,
        word_ids == prev_ids,
        _is_duplicate(line_indices, word_ids),
        _is_duplicate(
            text_indices[line_indices],
            word_ids,
            prev_ids,
            _lag_within_group(word_ids, text_indices[line_indices], 2),
        ),
    )
    n_words = np.bincount(line_indices, minlength=len(lines))
    ratios = np.column_stack(
        [
            byte_ratios,
            *(
                np.bincount(line_indices, flag, len(lines)) / n_words
                for flag in word_flags
            ),
        ]
    )
    features = np.column_stack(
        [
            ratios,
            np.sqrt(ratios),
            np.log(n_words),
            1 / n_words,
            np.log(n_bytes / n_words),
            np.isin(data[offsets[:-1]], list(string.ascii_lowercase.encode())),
            np.isin(data[offsets[1:] - 1], list(b".!?\"'")),
            _is_duplicate(text_indices, _dictionary_encode(lines)),
        ]
    )
    line_numbers = non_empty - line_lists.offsets.to_numpy()[text_indices]
    return LineFeatures(
        text_indices,
        line_numbers,
        pc.utf8_length(lines).to_numpy(),
        features.astype(np.float32),
    )


def add_context_features(features: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a bias term, each line's features, and the deltas to the previous and next lines in the same text."""
    deltas = (
        np.diff(features, axis=0) * (text_indices[1:] == text_indices[:-1])[:, None]
    )
    pad = np.zeros_like(features[:1])
    return np.hstack(
        [
            np.ones_like(features[:, :1]),
            features,
            np.vstack([pad, -deltas]),
            np.vstack([deltas, pad]),
        ]
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Map each distinct value to an integer id, starting at 1."""
    return pc.dictionary_encode(values).indices.to_numpy() + 1


def _lag_within_group(
    ids: np.ndarray, group_ids: np.ndarray, offset: int
) -> np.ndarray:
    """Return the id ``offset`` positions earlier in the same group, or 0 if there is none."""
    lagged = np.zeros_like(ids)
    lagged[offset:] = ids[:-offset] * (group_ids[offset:] == group_ids[:-offset])
    return lagged


def _is_duplicate(*key_parts: np.ndarray) -> np.ndarray:
    key = np.zeros(len(key_parts[0]), np.uint64)
    for part in key_parts:
        key = (key ^ key >> np.uint64(31)) * _HASH_MULTIPLIER + part.astype(np.uint64)
    return pd.Series(key).duplicated().to_numpy()
