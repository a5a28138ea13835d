"""Collision-counting index for one shard of vectors (query-aware LSH, based on Huang et al., 2015).

Each hash table is a single random projection stored as a sorted array. A vector collides with a query in a table
if it falls in a window centred on the query's projection. Virtual rehashing widens all windows incrementally
without rebuilding the index. Vectors that collide in enough tables are verified by exact scoring, and a query
terminates when its k-th neighbour is within the search radius. A query that already has results from other shards
knows that radius up front, and needs only one pass over the tables.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

# Window half-width in radii, chosen to roughly maximise the collision probability gap between near and far vectors.
_BUCKET_HALF_WIDTH = 1.5
_N_PAGES = 128
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class LshSettings:
    """LSH parameters. ``miss_rate`` is the false negative probability for a vector exactly at the final radius.

    Each rehash multiplies the radius by at least ``growth``, unless a smaller increase completes the search.
    """

    projections: int = 192
    first_radius: float = 0.25
    growth: float = 1.1
    miss_rate: float = 0.05
    seed: int = 0

    @property
    def threshold(self) -> int:
        """Minimum number of collisions for a vector to become a candidate."""
        prob = math.erf(_BUCKET_HALF_WIDTH / math.sqrt(2))
        collision_dist = NormalDist(
            self.projections * prob, math.sqrt(self.projections * prob * (1 - prob))
        )
        return max(1, math.floor(collision_dist.inv_cdf(self.miss_rate)))


class SearchResult(NamedTuple):
    """Neighbour ids and inner products in descending score order, plus the number of candidates verified."""

    ids: np.ndarray
    scores: np.ndarray
    n_verified: int


class TopKResults:
    """Running top-``k`` results for a batch of queries, accumulated across shards.

    Results are sorted by query, then by descending score. ``floors`` holds a lower bound on each query's k-th best
    score, or negative infinity if none is known.
    """

    def __init__(self, k: int, min_scores: np.ndarray) -> None:
        self.k, self.floors = k, min_scores.copy()
        self.owners = np.empty(0, np.intp)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self.n_verified = np.zeros(len(min_scores), np.int64)

    @property
    def offsets(self) -> np.ndarray:
        """Offsets delimiting each query's results."""
        return self.owners.searchsorted(np.arange(len(self.floors) + 1))

    def add(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge verified candidates into the results. ``query_indices`` maps each candidate to its query."""
        self.n_verified += np.bincount(query_indices, minlength=len(self.floors))
        eligible = np.flatnonzero(~(scores < self.floors[query_indices]))
        query_indices = np.append(self.owners, query_indices[eligible])
        ids = np.append(self.ids, ids[eligible])
        scores = np.append(self.scores, scores[eligible])
        order = np.lexsort((ids, -scores, query_indices))
        sizes = np.bincount(query_indices)
        ranks = np.arange(len(order)) - np.repeat(sizes.cumsum() - sizes, sizes)
        top_k = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        self.owners, self.ids, self.scores = (
            query_indices[top_k],
            ids[top_k],
            scores[top_k],
        )
        self.floors[query_indices[kth]] = scores[kth]


class CollisionIndex:
    """LSH index for maximum inner product search.

    An extra dimension maps all vectors onto the unit sphere, reducing inner products to distances. The sorted arrays
    are split into pages. Each page stores its first value and a prefix bitset of the preceding vectors, so a window
    of any width is the difference of two bitsets.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: LshSettings
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._hashing = settings
        norms = _norms(vectors)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._directions = _directions(settings, augmented.shape[1])
        projected = self._directions @ augmented.T
        order = np.argsort(projected, axis=1)
        page_size = -(-len(ids) // _N_PAGES)
        self._page_starts = np.take_along_axis(projected, order[:, ::page_size], axis=1)
        pages = np.full(
            (settings.projections, -(-len(ids) // 64) * 64), _N_PAGES, np.uint8
        )
        np.put_along_axis(pages, order, np.arange(len(ids)) // page_size, axis=1)
        boundaries = np.arange(_N_PAGES + 1, dtype=np.uint8)[:, None]
        self._before = np.stack(
            [np.packbits(row < boundaries, axis=1) for row in pages]
        ).view(np.uint64)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[SearchResult]:
        """Return the approximate top ``k`` neighbours of each query, excluding self-matches."""
        top_k = TopKResults(k, np.full(len(queries), -np.inf))
        self.improve(query_ids, queries, top_k)
        splits = top_k.offsets[1:-1]
        return list(
            map(
                SearchResult,
                np.split(top_k.ids, splits),
                np.split(top_k.scores, splits),
                top_k.n_verified.tolist(),
            )
        )

    def improve(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKResults
    ) -> None:
        """Update ``top_k`` with this shard's matches that meet each query's minimum score, excluding self-matches."""
        norms = _norms(queries)
        centres = self._directions[:, :-1] @ (queries / norms[:, None]).T

        def required_radii() -> np.ndarray:
            return np.sqrt(np.fmax(0.0, 2 - 2 * top_k.floors / self._scale / norms))

        full_bitset = self._before[0, _N_PAGES]
        verified = np.zeros((len(queries), len(full_bitset)), np.uint64)
        active = np.arange(len(queries))
        radii = np.maximum(
            np.nan_to_num(required_radii(), posinf=0.0), self._hashing.first_radius
        )
        threshold = self._hashing.threshold
        while len(active):
            passing = [
                _threshold_bitset(_sum_bitsets(bitsets), threshold)
                for bitsets in self._windows(centres[:, active], radii)
            ]
            unverified = np.concatenate(passing) & ~verified[active]
            verified[active] |= unverified
            rows, candidates = np.divmod(
                np.flatnonzero(_unpack_bits(unverified).view(bool)),
                64 * len(full_bitset),
            )
            is_not_self = self._ids[candidates] != query_ids[active][rows]
            query_indices = active[rows[is_not_self]]
            candidates = candidates[is_not_self]
            top_k.add(
                query_indices,
                self._ids[candidates],
                self._verify(queries, query_indices, candidates),
            )
            needs_rehash = (required_radii()[active] > radii) & (
                verified[active] != full_bitset
            ).any(axis=1)
            active, radii = active[needs_rehash], radii[needs_rehash]
            if len(active):
                collisions = self._count_collisions(centres[:, active], radii)
                radii = np.minimum(
                    radii * self._widening(collisions, top_k.k),
                    required_radii()[active],
                )

    def _widening(self, collisions: np.ndarray, k: int) -> np.ndarray:
        """Estimate the radius multiplier at which the top ``k`` vectors by collision count reach the threshold.

        This skips rehashing rounds that would produce no candidates.
        """
        kth = max(collisions.shape[1] - k - 1, 0)
        probs = (np.partition(collisions.astype(np.int32), kth)[:, kth] + 1) / (
            self._hashing.projections + 2
        )
        half_widths = np.array([NormalDist().inv_cdf((1 + prob) / 2) for prob in probs])
        return np.maximum(_BUCKET_HALF_WIDTH / half_widths, self._hashing.growth)

    def _count_collisions(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Count the hash tables in which each (query, vector) pair collides."""
        return np.concatenate(
            [
                _count_bits_by_position(bitsets)
                for bitsets in self._windows(centres, radii)
            ]
        )[:, : len(self._ids)]

    def _windows(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> Iterator[Iterator[np.ndarray]]:
        """Yield per-table window bitsets for each query batch, with windows expanded to page boundaries."""
        half_widths = _BUCKET_HALF_WIDTH * radii
        tables = list(zip(self._page_starts, centres))
        first = np.array(
            [starts[1:].searchsorted(centre - half_widths) for starts, centre in tables]
        )
        end = np.array(
            [
                starts.searchsorted(centre + half_widths, "right")
                for starts, centre in tables
            ]
        )
        for start in range(0, len(radii), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            yield map(_window_bitsets, self._before, first[:, batch], end[:, batch])

    def _verify(
        self, queries: np.ndarray, query_indices: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Compute each candidate's exact inner product with its query. ``query_indices`` must be sorted ascending."""
        scores = np.empty(len(query_indices))
        offsets = query_indices.searchsorted(np.arange(len(queries) + 1)).tolist()
        for query, start, end in zip(queries, offsets, offsets[1:]):
            if start < end:
                scores[start:end] = np.einsum(
                    "ij,j->i", self._vectors.take(candidates[start:end], axis=0), query
                )
        return scores


def _window_bitsets(
    before: np.ndarray, first: np.ndarray, end: np.ndarray
) -> np.ndarray:
    windows = before.take(end, axis=0)
    windows ^= before.take(first, axis=0)
    return windows


def _sum_bitsets(bitsets: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Sum bitsets by position and return the counts as bit planes, least significant first. Overwrites the inputs.

    Carry-save addition reduces three bitsets of equal weight to a sum of that weight and a carry of twice the weight.
    At most two bitsets per weight are buffered at a time, so the working set stays in the CPU cache.
    """
    buffers: list[list[np.ndarray]] = []

    def add(carry: np.ndarray, level: int) -> None:
        while level < len(buffers) and len(buffers[level]) == 2:
            addend = buffers[level].pop()
            total = buffers[level][0]
            carry ^= addend
            addend ^= total
            total ^= carry
            carry |= addend
            carry ^= total
            level += 1
        if level == len(buffers):
            buffers.append([])
        buffers[level].append(carry)

    for bitset in bitsets:
        add(bitset, 0)
    for level, pending in enumerate(buffers):
        if len(pending) == 2:
            add(np.zeros_like(pending[0]), level)
    return [total for (total,) in buffers]


def _threshold_bitset(bit_planes: list[np.ndarray], threshold: int) -> np.ndarray:
    """Return a bitset of the positions whose count, encoded in ``bit_planes``, is at least ``threshold``."""
    mask = ~np.zeros_like(bit_planes[0])
    for bit, plane in enumerate(bit_planes):
        mask = mask & plane if threshold >> bit & 1 else mask | plane
    return np.zeros_like(mask) if threshold >> len(bit_planes) else mask


def _count_bits_by_position(bitsets: Iterable[np.ndarray]) -> np.ndarray:
    """Return the result of :func:`_sum_bitsets` as integer counts."""
    bit_planes = _sum_bitsets(bitsets)
    count_type = np.min_scalar_type((1 << len(bit_planes)) - 1).type
    return sum(
        _unpack_bits(plane) * count_type(1 << bit)
        for bit, plane in enumerate(bit_planes)
    )


def _unpack_bits(bitsets: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitsets.view(np.uint8), axis=1)


def _directions(settings: LshSettings, dimensions: int) -> np.ndarray:
    """Generate random projection directions, scaled to preserve distances on average.

    Directions are drawn in orthogonal blocks, which gives collision counts lower variance than independent draws.
    """
    rng = np.random.default_rng(settings.seed)
    block_size = min(dimensions, settings.projections)
    blocks = [
        np.linalg.qr(rng.normal(size=(dimensions, block_size))).Q.T
        for _ in range(0, settings.projections, block_size)
    ]
    return np.concatenate(blocks)[: settings.projections] * math.sqrt(dimensions)


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling to avoid overflow and underflow on extreme values."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
