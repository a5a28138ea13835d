"""Word shingling, with MinHash and parity bitmap sketches of the shingle sets.

Texts are handled as UTF-8 bytes, so lowercasing affects only A-Z and splitting uses only ASCII whitespace.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from termtrail.errors import InvalidInputError

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_HASH_BITS = np.uint64(32)
_SHINGLE_BATCH_SIZE = 2_048
_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilaritySettings:
    """MinHash LSH settings. Texts match if their ``words``-word shingle sets reach ``percent`` Jaccard similarity.

    A signature has ``collections`` bands of ``hashes`` MinHash values, and each pair of bands forms the key of one LSH
    table. The defaults give 276 tables of 8 values from 96 hash functions, where standard banding would need 2,208.
    """

    words: int = 5
    percent: int = 80
    collections: int = 24
    hashes: int = 4
    seed: int = 0

    @property
    def miss_rate(self) -> float:
        """The false negative rate at the similarity threshold: the probability that fewer than two bands match."""
        p_match = (self.percent / 100) ** self.hashes
        n_bands = self.collections
        return (1 - p_match) ** n_bands + n_bands * p_match * (1 - p_match) ** (
            n_bands - 1
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of word shingles. A text with too few words yields one short shingle, or none if blank."""
        words = text.lower().split()
        return set(
            zip(*(words[start:] for start in range(min(self.words, len(words)))))
        )

    def are_linked(self, left: set, right: set) -> bool:
        n_common = len(left & right)
        return n_common > 0 and 100 * n_common >= self.percent * (
            len(left) + len(right) - n_common
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of :meth:`shingles`."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        n_shingles = max(len(word_hashes) - self.words + 1, 1)
        hashes = np.zeros(n_shingles, np.uint64)
        for start in range(len(word_hashes) - n_shingles + 1):
            hashes = (
                hashes + word_hashes[start : start + n_shingles]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> _HALF_HASH_BITS
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def half_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return one hash per band. Two sets share it if their MinHash values in that band are equal."""
        permutations, band_multipliers, salts = self._hash_functions
        values = (hashes >> _HALF_HASH_BITS).astype(np.uint32) | np.uint32(1)
        signature = np.full(len(permutations), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            np.minimum(
                signature,
                (permutations * values[start : start + _SHINGLE_BATCH_SIZE]).min(
                    axis=1
                ),
                out=signature,
            )
        return (
            (signature.reshape(band_multipliers.shape) * band_multipliers).sum(axis=1)
            + salts
        ).view(np.int64)

    @cached_property
    def _hash_functions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        return (
            rng.integers(
                1 << 32, size=(self.collections * self.hashes, 1), dtype=np.uint32
            )
            | np.uint32(1),
            rng.integers(1 << 64, size=(self.collections, self.hashes), dtype=np.uint64)
            | np.uint64(1),
            rng.integers(1 << 64, size=self.collections, dtype=np.uint64),
        )


def validate_similarity_settings(similarity: SimilaritySettings) -> None:
    """Reject settings that are out of range or have a false negative rate above 1% at the threshold."""
    if (
        min(similarity.words, similarity.hashes, similarity.collections - 1) < 1
        or not 0 < similarity.percent <= 100
    ):
        raise InvalidInputError(
            "Shingles need a word, a table two collections, and a percentage lies in 1 to 100"
        )
    if similarity.miss_rate > 0.01:
        raise InvalidInputError(
            f"These tables would miss {similarity.miss_rate:.0%} of the weakest links; take more or smaller collections"
        )


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle hash toggles one bit.

    The Hamming distance between equal-width bitmaps is a lower bound on the size of their sets' symmetric difference.
    The width is a power of two, and XORing a bitmap's two halves gives the bitmap of half the width.
    """
    width = 1 << max(6, (_BITS_PER_SHINGLE * len(hashes) - 1).bit_length())
    flip_counts = np.bincount(
        (hashes & np.uint64(width - 1)).astype(np.intp), minlength=width
    )
    return np.packbits(flip_counts & 1, bitorder="little").tobytes()
