"""Hidden Markov language model with full-corpus Baum-Welch training and exact likelihood scoring.

Each text is tokenised into words followed by an end token. Hidden states emit *symbols*: the end token, one of the
most frequent words, or the suffix bucket of any other word. Within a bucket, word probabilities use add-0.1
smoothing, with one extra pseudo-count reserved for out-of-vocabulary (OOV) words. This bounds the size of the
emission matrix while giving every word in the corpus, however rare, its own probability.

Each Baum-Welch iteration is one Spark job: tasks run forward-backward over their partitions, a shuffle aggregates
the expected counts, and only the totals are collected to update the model.
"""

from collections.abc import Iterator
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
    lengths_to_offsets,
    get_bytes_and_offsets,
    map_column_in_arrow,
    slice_batches,
)
from termtrail.llm.columns import text_or_empty
from termtrail.llm.word_counts import (
    N_SUFFIX_BUCKETS,
    WordCounts,
    count_words,
    hash_suffixes,
    split_lowercase_words,
)
from termtrail.operators.skew import skew_aware_join
from termtrail.sources.scratch import stage, temporary_stages

SMOOTHING = 0.1
# End token symbol id. Lower ids are suffix buckets; higher ids are words with a dedicated symbol.
END = N_SUFFIX_BUCKETS

_SYMBOL_DTYPE = np.dtype("<u2")
_INITIAL_SELF_TRANSITION_PROB = 0.95
_TRAINING_CELLS = 4 << 20
_TEXT_SLICE_BYTES = 6 << 20
_SCORED_SCHEMA = "n_tokens bigint, n_listed bigint, listed_sum double, model_sum double, unlisted array<string>"


@dataclass(frozen=True)
class HmmSettings:
    """HMM training settings.

    Up to ``own_symbols`` words get a dedicated symbol. Counts for the top ``listed_words`` words are sent to the
    tasks and the rest are joined, which affects the query plan but not the results. Training and scoring both
    process each text as a whole sequence, so task memory grows with the longest text.
    """

    states: int = 8
    iterations: int = 5
    own_symbols: int = 8_000
    listed_words: int = 250_000
    seed: int = 0


class HmmParameters(NamedTuple):
    """``transition[i, j]`` is P(next state j | state i), and ``emission[i, s]`` is P(symbol s | state i)."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


class Vocabulary(NamedTuple):
    """Listed (in-memory) words, their counts, the number with a dedicated symbol, and each symbol's smoothed count."""

    words: pa.Array
    counts: np.ndarray
    n_own: int
    symbol_mass: np.ndarray


class LanguageModel(NamedTuple):
    """A fitted model. ``log_likelihoods`` holds the log likelihood of the training symbols per iteration, in nats."""

    parameters: HmmParameters
    alphabet: Vocabulary
    unlisted: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    log_likelihoods: tuple[float, ...]


def fit_language_model(
    docs: DataFrame, settings: HmmSettings = HmmSettings()
) -> LanguageModel:
    """Fit a model on ``text``. Nulls are treated as empty, duplicates are counted, and empty input gives a flat model."""
    require_columns(docs, ["text"], "training a language model")
    if min(settings.states, settings.iterations) < 1:
        raise InvalidInputError(
            "A language model needs at least one state and one iteration"
        )
    if (
        not 0
        <= settings.own_symbols
        <= min(settings.listed_words, np.iinfo(_SYMBOL_DTYPE).max - END)
    ):
        raise InvalidInputError(
            "The words with their own symbol must be among the listed ones, and at most 64,000"
        )
    counts = count_words(docs, settings.listed_words)
    n_texts = docs.count()
    vocab, n_words, n_distinct = _build_vocabulary(
        counts, n_texts, settings.own_symbols
    )
    parameters = _initialise_parameters(vocab, settings)
    history = []
    with temporary_stages(docs.sparkSession):
        encode = partial(
            _encode_sequences, own=vocab.words.take(np.arange(vocab.n_own))
        )
        encoded = docs.select(text_or_empty()).mapInArrow(encode, "symbols binary")
        # A batch takes one step per token of its longest sequence, so sort to batch similar lengths together.
        sequences = stage(encoded.sortWithinPartitions(F.length("symbols")))
        for _ in range(settings.iterations):
            parameters, log_likelihood = _run_baum_welch_step(sequences, parameters)
            history.append(log_likelihood)
    corpus_stats = (n_texts, n_words + n_texts, n_distinct + bool(n_texts))
    return LanguageModel(
        parameters, vocab, counts.unlisted, *corpus_stats, tuple(history)
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text under the model. ``base_score`` is its log10 probability
    under an add-0.1 unigram baseline with the same counts. A null or empty text is scored as just the end token.
    Duplicate rows are preserved; extra columns are ignored.
    """
    require_columns(docs, ["doc_id", "text"], "scoring texts")
    score = partial(
        _score,
        alphabet=model.alphabet,
        parameters=model.parameters,
        n_texts=model.n_texts,
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    scored = map_column_in_arrow(
        texts, "text", _SCORED_SCHEMA, score, _TEXT_SLICE_BYTES
    )
    scored = stage(scored.withColumn("row", F.monotonically_increasing_id()))

    # The tasks scored all unlisted words as OOV. Those seen in training add the same correction to both scores.
    rare_words = scored.select("row", F.explode("unlisted").alias("word"))
    known_by_row = skew_aware_join(
        rare_words, model.unlisted.select("word", "count"), ["word"]
    ).groupBy("row")
    corrections = known_by_row.agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("gain"),
    )
    correction = F.coalesce("gain", F.lit(0.0))
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_listed") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (
            F.col("listed_sum")
            + correction
            - F.col("n_tokens") * _log10_smoothed_total(model)
        ).alias("base_score"),
        (F.col("model_sum") + correction).alias("score"),
    )


def _log10_smoothed_total(model: LanguageModel) -> float:
    return float(np.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1)))


def _build_vocabulary(
    counts: WordCounts, n_texts: int, max_dedicated: int
) -> tuple[Vocabulary, int, int]:
    """Return the vocabulary, the total word count and the distinct word count."""
    listed_counts = counts.listed["count"].to_numpy()
    suffix_buckets = counts.listed["ending"].to_numpy()
    unlisted = (
        counts.unlisted.groupBy("ending")
        .agg(F.sum("count").alias("count"), F.count("*").alias("words"))
        .toArrow()
    )
    unlisted_counts = unlisted["count"].to_numpy()
    unlisted_distinct = unlisted["words"].to_numpy()
    # Cut off by count so tied words are treated alike. Words seen once or twice serve as a proxy for OOV words.
    n_dedicated = int(
        (listed_counts > listed_counts[max_dedicated:].max(initial=2)).sum()
    )
    bucket_mass = (
        SMOOTHING
        + np.bincount(
            suffix_buckets[n_dedicated:],
            listed_counts[n_dedicated:] + SMOOTHING,
            N_SUFFIX_BUCKETS,
        )
        + np.bincount(
            unlisted["ending"].to_numpy(),
            unlisted_counts + SMOOTHING * unlisted_distinct,
            N_SUFFIX_BUCKETS,
        )
    )
    symbol_mass = np.concatenate(
        (bucket_mass, [n_texts + SMOOTHING], listed_counts[:n_dedicated] + SMOOTHING)
    )
    vocab = Vocabulary(
        counts.listed["word"].combine_chunks(), listed_counts, n_dedicated, symbol_mass
    )
    return (
        vocab,
        int(listed_counts.sum() + unlisted_counts.sum()),
        int(len(listed_counts) + unlisted_distinct.sum()),
    )


def _initialise_parameters(
    alphabet: Vocabulary, settings: HmmSettings
) -> HmmParameters:
    """Initialise with high self-transition probabilities and randomly perturbed symbol frequencies to break symmetry."""
    n = settings.states
    noise = np.random.default_rng(settings.seed).exponential(
        size=(n, len(alphabet.symbol_mass))
    )
    transition = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(n)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / n
    )
    return _normalise_parameters(np.ones(n), transition, alphabet.symbol_mass * noise)


def _normalise_parameters(*weights: np.ndarray) -> HmmParameters:
    return HmmParameters(*(rows / rows.sum(axis=-1, keepdims=True) for rows in weights))


def _run_baum_welch_step(
    sequences: DataFrame, parameters: HmmParameters
) -> tuple[HmmParameters, float]:
    """Run one Baum-Welch iteration.

    Statistics are packed in one matrix with a row per state: log likelihood, then initial, transition and emission
    counts.
    """
    n = len(parameters.initial)
    columns = [f"state_{state}" for state in range(n)]
    schema = ", ".join(["entry int", *(f"{column} double" for column in columns)])
    expected = sequences.mapInArrow(
        partial(_compute_expected_counts, parameters=parameters, columns=columns),
        schema,
    )
    totals = (
        expected.groupBy("entry")
        .agg(*(F.sum(column).alias(column) for column in columns))
        .toArrow()
    )
    stats = np.zeros((n, 2 + n + parameters.emission.shape[1]))
    stats[:, totals["entry"].to_numpy()] = [
        totals[column].to_numpy() for column in columns
    ]
    counts = stats + SMOOTHING
    return _normalise_parameters(
        counts[:, 1], counts[:, 2 : 2 + n], counts[:, 2 + n :]
    ), float(stats[0, 0])


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], parameters: HmmParameters, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    """Run the E-step on one partition.

    Scaling keeps all weights near 1, so float32 is sufficient for forward-backward. Totals accumulate in float64.
    """
    initial, transition, emission = (
        weights.astype(np.float32) for weights in parameters
    )
    n, n_symbols = emission.shape
    stats = np.zeros((n, 2 + n + n_symbols))
    for batch in slice_batches(
        batches, 0, _TRAINING_CELLS // n * _SYMBOL_DTYPE.itemsize
    ):
        data, offsets = get_bytes_and_offsets(batch.column(0))
        sequences = trellis.PackedSequences(np.diff(offsets) // _SYMBOL_DTYPE.itemsize)
        symbols = data.view(_SYMBOL_DTYPE)[sequences.items].astype(np.intp)
        posteriors = trellis.compute_posteriors(
            sequences, initial, transition, emission.take(symbols, axis=1)
        )
        stats[0, 0] += posteriors.log_weights.sum()
        stats[:, 1] += posteriors.starts
        stats[:, 2 : 2 + n] += posteriors.moves
        stats[:, 2 + n :] += [
            np.bincount(symbols, probs, n_symbols) for probs in posteriors.states
        ]
    entries = np.flatnonzero(stats.any(axis=0)).astype(np.int32)
    yield pa.record_batch({"entry": entries, **dict(zip(columns, stats[:, entries]))})


def _encode_sequences(
    batches: Iterator[pa.RecordBatch], own: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Encode each text as symbol ids followed by ``END``. ``own`` holds the words with a dedicated symbol."""
    for batch in slice_batches(batches, 0):
        words, text_indices = split_lowercase_words(batch.column(0))
        word_ids = pc.index_in(words, own).fill_null(len(own)).to_numpy()
        symbols, lengths = _append_end_symbols(
            _words_to_symbols(words, word_ids, len(own)), text_indices, len(batch)
        )
        offsets = (lengths_to_offsets(lengths) * _SYMBOL_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(symbols)]
        yield pa.record_batch(
            {"symbols": pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)}
        )


def _score(
    texts: pa.Array, alphabet: Vocabulary, parameters: HmmParameters, n_texts: int
) -> tuple:
    """Compute the ``_SCORED_SCHEMA`` columns. Sums are over log10 values, and unlisted words get a count of 0."""
    words, text_indices = split_lowercase_words(texts)
    matches = pc.index_in(words, alphabet.words)
    word_ids = matches.fill_null(len(alphabet.words)).to_numpy()
    is_unlisted = matches.is_null()
    word_symbols = _words_to_symbols(words, word_ids, alphabet.n_own)
    symbols, lengths = _append_end_symbols(word_symbols, text_indices, len(texts))
    sequences = trellis.PackedSequences(lengths)
    packed = symbols[sequences.items].astype(np.intp)
    initial, transition, emission = parameters
    log_probs = trellis.log_weights(
        sequences, initial, transition, lambda step: emission.take(packed[step], axis=1)
    )

    word_sums = np.bincount(
        text_indices,
        np.log10(np.append(alphabet.counts, 0) + SMOOTHING)[word_ids],
        len(texts),
    )
    symbol_sums = np.bincount(
        text_indices, np.log10(alphabet.symbol_mass)[word_symbols], len(texts)
    )
    n_unlisted = np.bincount(
        text_indices[is_unlisted.to_numpy(zero_copy_only=False)], minlength=len(texts)
    )
    return (
        lengths,
        lengths - n_unlisted - (n_texts == 0),
        word_sums + np.log10(n_texts + SMOOTHING),
        log_probs / np.log(10) + word_sums - symbol_sums,
        pa.ListArray.from_arrays(
            lengths_to_offsets(n_unlisted).astype(np.int32), words.filter(is_unlisted)
        ),
    )


def _words_to_symbols(
    words: pa.Array, word_ids: np.ndarray, n_dedicated: int
) -> np.ndarray:
    return np.where(word_ids < n_dedicated, END + 1 + word_ids, hash_suffixes(words))


def _append_end_symbols(
    word_symbols: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``END`` to each text and return the concatenated symbols and per-text token counts."""
    symbols = np.full(len(text_indices) + n_texts, END, _SYMBOL_DTYPE)
    symbols[np.arange(len(text_indices)) + text_indices] = word_symbols
    return symbols, np.bincount(text_indices, minlength=n_texts) + 1
