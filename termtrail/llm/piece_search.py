"""Streaming Viterbi search over a SentencePiece vocabulary, vectorised across many text segments.

A *hypothesis* is a start boundary whose text still matches a prefix of some piece, so it never spans more than the
longest piece. At each character, the best-scoring hypothesis that completes a piece becomes the backpointer of the
new boundary. Whenever the paths of all hypotheses in a segment converge on one boundary, the pieces before it are
committed and their backpointers dropped.

In a unigram model, a piece's weight is its log probability. BPE scores are merge priorities, which cannot be
meaningfully summed. For BPE, the weight is therefore 0 if merging would leave the piece and its predecessor
unchanged, and negative infinity otherwise. Exactly one path to any boundary consists only of such pairs, and it is
the BPE tokenisation (Berglund and van der Merwe, 2023).
"""

import math
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

NO_PIECE = -1

_CODE_BITS = 21
_CHARACTER_CLASSES = 1024
_REMEMBERED_PAIRS = 999_983
# Segments longer than this are too rare to benefit from vectorisation, so they are searched one at a time.
_LONGEST_IN_LOCKSTEP = 256


class BpeMerges(NamedTuple):
    """The sequence of merge states for each piece of a BPE model, beginning at index ``starts[piece]``.

    A state holds the priority of its next merge (negative infinity if none remains) and its first and last parts.
    ``joinable_parts`` holds packed pairs of parts, each of which merges into the piece at the same index in ``joined``.
    """

    starts: np.ndarray
    priorities: np.ndarray
    first_parts: np.ndarray
    last_parts: np.ndarray
    joinable_parts: np.ndarray
    joined: np.ndarray


class Lattice(NamedTuple):
    """An array-backed vocabulary. ``edges[n]`` packs the parent and character of the edge into trie node ``n + 1``.

    ``spellings``, ``lengths`` and ``scores`` end with a sentinel entry for ``NO_PIECE``.
    """

    spellings: list[str]
    lengths: np.ndarray
    scores: np.ndarray
    merges: BpeMerges | None
    edges: np.ndarray
    node_pieces: np.ndarray
    node_depths: np.ndarray
    joinable: np.ndarray


def build_lattice(spellings: list[str], scores: list[float], is_bpe: bool) -> Lattice:
    """Build the lattice for a vocabulary. Piece ids are indices into ``spellings``; empty pieces never match."""
    merges, spellings = (
        _build_bpe_merges(spellings, scores) if is_bpe else (None, spellings)
    )
    nodes, edges = {"": 0}, []
    joinable = np.zeros((_CHARACTER_CLASSES, _CHARACTER_CLASSES), bool)
    for spelling in spellings:
        for end in range(1, len(spelling) + 1):
            if spelling[:end] not in nodes:
                edges.append(
                    nodes[spelling[: end - 1]] << _CODE_BITS | ord(spelling[end - 1])
                )
                nodes[spelling[:end]] = len(edges)
        for left, right in pairwise(spelling):
            joinable[
                ord(left) % _CHARACTER_CLASSES, ord(right) % _CHARACTER_CLASSES
            ] = True
    piece_ids = {
        spelling: piece for piece, spelling in enumerate(spellings) if spelling
    }
    return Lattice(
        [*spellings, ""],
        np.array([*map(len, spellings), 0]),
        np.array([*scores, -math.inf]),
        merges,
        np.array(edges, np.int64),
        np.array([piece_ids.get(prefix, NO_PIECE) for prefix in nodes]),
        np.array([len(prefix) for prefix in nodes]),
        joinable.ravel(),
    )


def find_forced_boundaries(lattice: Lattice, code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the boundaries no piece can span, with one entry before each character and one at the end."""
    char_classes = code_points & (_CHARACTER_CLASSES - 1)
    is_forced = np.ones(len(code_points) + 1, bool)
    is_forced[1:-1] = ~lattice.joinable.take(
        char_classes[:-1] * _CHARACTER_CLASSES + char_classes[1:]
    )
    return is_forced


class PieceSearch:
    """Viterbi search over a lattice, with lookup tables built per task."""

    def __init__(self, lattice: Lattice) -> None:
        self._lattice = lattice
        self._edges = pd.Index(lattice.edges)
        self._joinable_parts = pd.Index(
            lattice.merges.joinable_parts if lattice.merges else []
        )
        self._known_pairs = np.full(_REMEMBERED_PAIRS, -1)
        self._window = int(lattice.lengths.max())

    @cached_property
    def _steps(self) -> dict[int, tuple[int, int]]:
        """The trie transition table, mapping each packed edge to its target node and that node's piece."""
        return dict(
            zip(
                self._lattice.edges.tolist(),
                enumerate(self._lattice.node_pieces[1:].tolist(), start=1),
            )
        )

    def best_pieces(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the best-path piece ending at each character, or ``NO_PIECE`` if none ends there.

        ``offsets`` delimits the segments. Every character must itself be a piece in the vocabulary.
        """
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        n_long = (lengths > _LONGEST_IN_LOCKSTEP).sum()
        output_ids = np.full(len(code_points), NO_PIECE, np.int32)
        self._search_in_lockstep(
            code_points, starts[n_long:], lengths[n_long:], output_ids
        )
        for start, length in zip(starts[:n_long], lengths):
            for boundary, piece in self._search_alone(
                code_points[start : start + length]
            ):
                output_ids[start + boundary - 1] = piece
        return output_ids

    def _search_alone(self, code_points: np.ndarray) -> Iterator[tuple[int, int]]:
        """Search a single segment, yielding ``(end boundary, piece)`` pairs as soon as they are committed."""
        hypotheses, backpointers, best_score, last_piece = [], {}, 0.0, NO_PIECE
        next_commit = self._window
        get_weight = lru_cache(maxsize=1 << 17)(self._weight)
        for end, code_point in enumerate(memoryview(code_points), start=1):
            hypotheses = [
                (*transition, start, prev_piece, score)
                for node, _, start, prev_piece, score in (
                    *hypotheses,
                    (0, NO_PIECE, end - 1, last_piece, best_score),
                )
                if (transition := self._steps.get(node << _CODE_BITS | code_point))
            ]
            best_score, _, last_piece = max(
                (score + get_weight(prev_piece, piece), -start, piece)
                for _, piece, start, prev_piece, score in hypotheses
                if piece != NO_PIECE
            )
            backpointers[end] = (
                end - len(self._lattice.spellings[last_piece]),
                last_piece,
            )
            if end >= next_commit or end == len(code_points):
                frontier = {
                    end,
                    *(
                        start
                        for _, _, start, *_ in hypotheses
                        if end < len(code_points)
                    ),
                }
                while len(frontier) > 1:
                    frontier.remove(rightmost := max(frontier))
                    frontier.add(backpointers[rightmost][0])
                boundary = convergence_point = frontier.pop()
                while boundary in backpointers:
                    yield boundary, backpointers[boundary][1]
                    boundary = backpointers[boundary][0]
                backpointers = {
                    boundary: backpointers[boundary]
                    for boundary in range(convergence_point + 1, end + 1)
                }
                next_commit = end + max(self._window, len(backpointers))

    def _search_in_lockstep(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        output_ids: np.ndarray,
    ) -> None:
        """Run the vectorised search with one lane per segment, longest first, writing the pieces to ``output_ids``."""
        n_active_lanes = (len(ends) - np.cumsum(np.bincount(ends))).tolist()
        lane = node = prev_piece = np.empty(0, np.int64)
        score = np.empty(0)
        last_piece = np.full(len(ends), NO_PIECE)
        best_score = np.zeros(len(ends))
        backpointers = []
        n_committed = 0
        next_commit = self._window
        for position, (n_lanes, next_n_lanes) in enumerate(pairwise(n_active_lanes)):
            lane = np.append(lane, np.arange(n_lanes))
            node = np.append(node, np.zeros(n_lanes, np.int64))
            prev_piece = np.append(prev_piece, last_piece[:n_lanes])
            score = np.append(score, best_score[:n_lanes])
            node = (
                self._edges.get_indexer(
                    node << _CODE_BITS | code_points[starts[:n_lanes] + position][lane]
                )
                + 1
            )
            last_piece, best_score = self._compete(
                lane, self._lattice.node_pieces[node], prev_piece, score, n_lanes
            )
            backpointers.append(last_piece)
            active = np.flatnonzero((node > 0) & (lane < next_n_lanes))
            lane = lane[active]
            node = node[active]
            prev_piece = prev_piece[active]
            score = score[active]
            if position + 1 >= next_commit or not next_n_lanes:
                paths = np.zeros(
                    (len(backpointers) + 1, len(backpointers[0])), np.int16
                )
                paths[len(backpointers) - self._lattice.node_depths[node], lane] = 1
                paths[
                    np.minimum(ends[: paths.shape[1]] - n_committed, len(backpointers)),
                    np.arange(paths.shape[1]),
                ] = 1
                convergence_points = self._commit(
                    backpointers, paths, starts + n_committed, output_ids
                )
                n_converged = int(
                    convergence_points[:next_n_lanes].min(initial=len(backpointers))
                )
                del backpointers[:n_converged]
                n_committed = n_committed + n_converged
                next_commit = position + 1 + max(self._window, len(backpointers))

    def _compete(
        self,
        lane: np.ndarray,
        piece: np.ndarray,
        before: np.ndarray,
        score: np.ndarray,
        n_lanes: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last piece and score of each lane's best path. Ties go to the longer last piece."""
        complete = np.flatnonzero(piece != NO_PIECE)
        last_piece = np.empty(n_lanes, np.int64)
        best_score = np.zeros(n_lanes)
        if self._lattice.merges:
            best_indices = complete[self._stay_apart(before[complete], piece[complete])]
        else:
            path_scores = score[complete] + self._lattice.scores[piece[complete]]
            order = np.lexsort((-path_scores, lane[complete]))
            first_per_lane = order[
                np.flatnonzero(np.diff(lane[complete][order], prepend=-1))
            ]
            best_indices = complete[first_per_lane]
            best_score = path_scores[first_per_lane]
        last_piece[lane[best_indices]] = piece[best_indices]
        return last_piece, best_score

    def _commit(
        self,
        backpointers: list[np.ndarray],
        paths: np.ndarray,
        lane_offsets: np.ndarray,
        output_ids: np.ndarray,
    ) -> np.ndarray:
        """Backtrack the surviving ``paths`` and return the boundary where each lane's paths converge.

        Pieces shared by all paths of a lane are written to ``output_ids``.
        """
        n_paths = paths.sum(axis=0)
        convergence_points = np.zeros(paths.shape[1], np.int64)
        for boundary in range(len(backpointers), 0, -1):
            lanes = np.flatnonzero(paths[boundary])
            pieces = backpointers[boundary - 1][lanes]
            path_counts = paths[boundary, lanes]
            paths[
                np.maximum(boundary - self._lattice.lengths[pieces], 0), lanes
            ] += path_counts
            is_converged = path_counts == n_paths[lanes]
            converged_lanes = lanes[is_converged]
            output_ids[lane_offsets[converged_lanes] + boundary - 1] = pieces[
                is_converged
            ]
            convergence_points[converged_lanes] = np.maximum(
                convergence_points[converged_lanes], boundary
            )
        return convergence_points

    def _weight(self, before: int, piece: int) -> float:
        if not self._lattice.merges:
            return float(self._lattice.scores[piece])
        return (
            0.0
            if self._stay_apart(np.array([before]), np.array([piece]))[0]
            else -math.inf
        )

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE encodes each pair's concatenated text as the same two pieces. Results are cached."""
        n_pieces = len(self._lattice.spellings)
        pair_keys = (left + 1) * n_pieces + right
        cache_entries = self._known_pairs[pair_keys % _REMEMBERED_PAIRS]
        cache_misses = np.flatnonzero(cache_entries >> 1 != pair_keys)
        if len(cache_misses):
            inverse_indices, new_keys = pd.factorize(pair_keys[cache_misses])
            new_entries = new_keys << 1 | self._merge_separately(
                new_keys // n_pieces - 1, new_keys % n_pieces
            )
            self._known_pairs[new_keys % _REMEMBERED_PAIRS] = new_entries
            cache_entries[cache_misses] = new_entries[inverse_indices]
        return cache_entries & 1 == 1

    def _merge_separately(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in priority order and check that no cross-boundary merge takes precedence.

        Priority ties go to the leftmost merge.
        """
        merges = self._lattice.merges
        scores = self._lattice.scores
        is_separate = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left = merges.starts[left]
        right = merges.starts[right]
        while len(pair_indices):
            boundary_keys = (
                merges.last_parts[left] * len(scores) + merges.first_parts[right]
            )
            cross_priority = scores[
                merges.joined[self._joinable_parts.get_indexer(boundary_keys)]
            ]
            left_priority = merges.priorities[left]
            right_priority = merges.priorities[right]
            is_separate[pair_indices] = (cross_priority <= left_priority) | (
                cross_priority < right_priority
            )
            is_active = is_separate[pair_indices] & (
                np.maximum(left_priority, right_priority) > -math.inf
            )
            left = left + (left_priority >= right_priority)
            right = right + (left_priority < right_priority)
            pair_indices = pair_indices[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_separate


def _build_bpe_merges(
    spellings: list[str], scores: list[float]
) -> tuple[BpeMerges, list[str]]:
    """Return the BPE merge tables and the spellings, with pieces unreachable by merging replaced by empty strings."""
    piece_ids = {spelling: piece for piece, spelling in enumerate(spellings)} | {
        "": NO_PIECE
    }
    priorities = {
        spelling: scores[piece] for spelling, piece in piece_ids.items() if spelling
    }
    starts = []
    states = []
    merge_rules = {}
    reachable = []
    for piece, spelling in enumerate([*spellings, ""]):
        starts.append(len(states))
        parts = list(spelling) or [""]
        while True:
            pair_priorities = [
                priorities.get(first + second, -math.inf)
                for first, second in pairwise(parts)
            ]
            best_priority = max(pair_priorities, default=-math.inf)
            states.append(
                (
                    best_priority,
                    piece_ids.get(parts[0], NO_PIECE),
                    piece_ids.get(parts[-1], NO_PIECE),
                )
            )
            if best_priority == -math.inf:
                break
            merge_index = pair_priorities.index(best_priority)
            parts[merge_index] += parts.pop(merge_index + 1)
        reachable.append(spelling if len(parts) == 1 else "")
        for split in range(1, len(spelling)):
            if spelling[:split] in piece_ids and spelling[split:] in piece_ids:
                merge_rules[
                    piece_ids[spelling[:split]] * (len(spellings) + 1)
                    + piece_ids[spelling[split:]]
                ] = piece
    columns = (
        starts,
        *zip(*states),
        list(merge_rules),
        [*merge_rules.values(), NO_PIECE],
    )
    return BpeMerges(*map(np.array, columns)), reachable[:-1]
