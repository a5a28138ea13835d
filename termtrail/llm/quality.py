"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its potential depends on its own features and on those of its neighbours, and a
transition matrix couples adjacent labels. The forward-backward algorithm gives each line's marginal probability of
being good, and a document's score is the mean of these marginals, weighted by line length.

Training labels are document-level and are inherited by every line. The CRF is fitted on a sample bounded by
``QualitySettings``. Features are extracted on the executors, and scoring is a single pass with no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.errors import InvalidInputError, require_columns
from termtrail.llm import trellis
from termtrail.llm.batches import (
    apply_arrow_udf,
    lengths_to_offsets,
    map_column_in_arrow,
)
from termtrail.llm.columns import text_or_empty, unwrap_rows, wrap_rows
from termtrail.llm.line_features import (
    N_FEATURES,
    extract_line_features,
    add_context_features,
)
from termtrail.sources.scratch import stage, temporary_stages

THRESHOLD = 0.3

_QUALITY_SCHEMA = (
    "struct<score: double, lines: array<struct<line: int, p_good: double>>>"
)
_SLICE_BYTES = 1 << 20
_MAX_LOG_ODDS = 50.0
# Assumed fraction of adjacent lines with different labels. Document-level labels never contain such transitions.
_SWITCH_RATE = 0.002
_LBFGS_HISTORY_SIZE = 12


@dataclass(frozen=True)
class QualitySettings:
    """Training settings. The sample is capped at ``max_documents`` whole documents and ``max_lines`` total lines."""

    max_documents: int = 10_000
    max_lines: int = 80_000
    penalty: float = 5.0
    iterations: int = 80
    seed: int = 0


class QualityModel(NamedTuple):
    """``weights`` map a line's features to its log odds of being good; ``moves`` holds log transition potentials."""

    weights: np.ndarray
    moves: np.ndarray


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit the CRF on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Null labels and null ids are ignored. Duplicate labels are resolved by majority vote, and ties are dropped.
    Duplicate documents count once. If there are no labelled lines, the model gives every line a probability of 0.5.
    """
    require_columns(docs, ["doc_id", "text"], "training the quality model")
    require_columns(labels, ["doc_id", "quality"], "training the quality model")
    if (
        min(settings.max_documents, settings.max_lines, settings.iterations) < 1
        or settings.penalty <= 0
    ):
        raise InvalidInputError(
            "The bounds, the iterations and the penalty of the quality model must be positive"
        )
    with temporary_stages(docs.sparkSession):
        sample = _sample_features(docs, labels, settings)
    lengths = pc.list_value_length(sample["features"]).to_numpy() // N_FEATURES
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, N_FEATURES)
    return _fit_crf(features, lengths, sample["is_good"].to_numpy(), settings)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted`` and ``lines`` columns, replacing any existing columns with those names.

    Only ``text`` is read. ``predicted`` is 1 if the score is at least ``threshold``. ``lines`` holds each non-blank
    line's zero-based line number and probability of being good. A null, empty or blank text scores 0.
    """
    quality_col = apply_arrow_udf(
        text_or_empty(),
        _QUALITY_SCHEMA,
        partial(_score_batch, model=model),
        _SLICE_BYTES,
    )
    scored = (
        wrap_rows(docs, ["text"], "scoring quality")
        .withColumn("judgement", quality_col)
        .select("*", "judgement.*")
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return unwrap_rows(
        scored.withColumn("predicted", predicted), "score", "predicted", "lines"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_quality` predicts to be good, with all their columns unchanged."""
    return unwrap_rows(
        score_quality(
            wrap_rows(docs, ["text"], "filtering by quality"), model, threshold
        ).where("predicted = 1")
    )


def _score_batch(texts: pa.Array, model: QualityModel) -> pa.Array:
    lines = extract_line_features(texts)
    n_lines = np.bincount(lines.owners, minlength=len(texts))
    sequences = trellis.PackedSequences(n_lines)
    log_odds = (add_context_features(lines.features, lines.owners) * model.weights).sum(
        axis=1, dtype=np.float64
    )
    p_good = np.empty(len(log_odds))
    p_good[sequences.items] = (
        _compute_marginals(sequences, log_odds[sequences.items], model.moves)
        .states[1]
        .clip(0, 1)
    )
    total_lengths = np.maximum(np.bincount(lines.owners, lines.lengths, len(texts)), 1)
    scores = (
        np.bincount(lines.owners, lines.lengths * p_good, len(texts)) / total_lengths
    )
    line_scores = pa.StructArray.from_arrays(
        [lines.numbers.astype(np.int32), p_good], ["line", "p_good"]
    )
    lines_by_text = pa.ListArray.from_arrays(
        lengths_to_offsets(n_lines).astype(np.int32), line_scores
    )
    return pa.StructArray.from_arrays([scores, lines_by_text], ["score", "lines"])


def _compute_marginals(
    sequences: trellis.PackedSequences,
    log_odds: np.ndarray,
    log_transitions: np.ndarray,
) -> trellis.Posteriors:
    potentials = np.exp(
        np.outer([0.0, 1.0], log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    )
    return trellis.compute_posteriors(
        sequences, np.ones(2), np.exp(log_transitions), potentials
    )


def _sample_features(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> pa.Table:
    """Sample the labelled documents with the lowest id hashes and collect ``is_good`` and flattened ``features``."""
    votes = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("vote"))
    )
    sample_key = F.xxhash64(F.lit(settings.seed), "doc_id") / 2.0**64 + 0.5
    valid_votes = votes.where("vote != 0.5").join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    labelled = stage(
        valid_votes.select(
            "doc_id", (F.col("vote") > 0.5).alias("is_good"), sample_key.alias("draw")
        )
    )
    # Downsample to about twice the cap first, so the limit does not pull rows from every partition into one task.
    candidates = labelled.where(
        F.col("draw") <= 2 * settings.max_documents / max(labelled.count(), 1)
    )
    sampled = F.broadcast(candidates.orderBy("draw").limit(settings.max_documents))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(sampled, "doc_id")
    texts = texts.groupBy("doc_id", "is_good", "draw").agg(F.max("text").alias("text"))
    doc_features = stage(
        map_column_in_arrow(
            texts, "text", "n_lines int, features array<float>", _extract_flat_features
        )
    )
    doc_features = doc_features.where(F.col("n_lines") <= settings.max_lines)

    line_counts = doc_features.select("draw", "n_lines").toArrow().sort_by("draw")
    keys_in_budget = line_counts["draw"].to_numpy()[
        np.cumsum(line_counts["n_lines"].to_numpy()) <= settings.max_lines
    ]
    return (
        doc_features.where(F.col("draw") <= float(keys_in_budget.max(initial=-1)))
        .toArrow()
        .sort_by("draw")
    )


def _extract_flat_features(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    lines = extract_line_features(texts)
    n_lines = np.bincount(lines.owners, minlength=len(texts))
    return n_lines, pa.ListArray.from_arrays(
        lengths_to_offsets(n_lines * N_FEATURES).astype(np.int32),
        lines.features.ravel(),
    )


def _fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    is_good: np.ndarray,
    settings: QualitySettings,
) -> QualityModel:
    """Maximise the L2-regularised conditional likelihood of the inherited line labels, on standardised features."""
    sequences = trellis.PackedSequences(lengths)
    design_matrix = add_context_features(
        features, np.repeat(np.arange(len(lengths)), lengths)
    )[sequences.items]
    if not len(design_matrix):
        return QualityModel(
            np.zeros(design_matrix.shape[1], np.float32), np.zeros((2, 2))
        )
    mean = design_matrix.mean(axis=0)
    std = np.maximum(design_matrix.std(axis=0), np.float32(0.05))
    mean[0], std[0] = 0, 1
    design_matrix -= mean
    design_matrix /= std
    line_labels = is_good[sequences.owners]
    pair_counts = np.bincount(is_good, np.maximum(lengths - 1, 0), 2)
    n_switches = _SWITCH_RATE * pair_counts.min()
    transition_counts = np.diag(pair_counts - 2 * n_switches) + n_switches

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = (
            (design_matrix @ params[4:].astype(np.float32))
            .astype(np.float64)
            .clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        )
        log_transitions = params[:4].reshape(2, 2)
        marginals = _compute_marginals(sequences, log_odds, log_transitions)
        loss = (
            marginals.log_weights.sum()
            - log_odds[line_labels].sum()
            - (transition_counts * log_transitions).sum()
        )
        residuals = (marginals.states[1] - line_labels).astype(np.float32)
        grad = np.concatenate(
            [(marginals.moves - transition_counts).ravel(), residuals @ design_matrix]
        )
        return (
            loss + settings.penalty * params @ params / 2,
            grad + settings.penalty * params,
        )

    best_params = _minimise_lbfgs(
        objective, np.zeros(4 + design_matrix.shape[1]), settings.iterations
    )
    weights = best_params[4:] / std
    weights[0] -= weights @ mean
    return QualityModel(weights.astype(np.float32), best_params[:4].reshape(2, 2))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS and a backtracking line search, capping each step at unit length."""
    loss, grad = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iterations):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        step = direction / max(1.0, np.linalg.norm(direction))
        while (trial := objective(params + step))[0] >= loss:
            step = step / 2
            if np.linalg.norm(step) < 1e-5:
                return params
        if step @ (trial[1] - grad) > 0:
            history = [*history, (step, trial[1] - grad)][-_LBFGS_HISTORY_SIZE:]
        params, (loss, grad) = params + step, trial
    return params
