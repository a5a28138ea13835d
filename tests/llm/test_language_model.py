"""Tests of forward-backward against brute-force path enumeration, and of scores against reference calculations."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from termtrail.llm import queries, trellis
from termtrail.llm.language_model import (
    END,
    HmmSettings,
    fit_language_model,
    score_texts,
)
from termtrail.llm.word_counts import hash_suffixes
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_tuples, write_table

TEXTS = [*EDGE_CASE_TEXTS, *(prose(n, 80, ["en", "de"][n % 2]) for n in range(60))]


def split_words(text):
    return [word.decode() for word in (text or "").encode().lower().split()]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    initial = rng.random(3)
    transition = rng.random((3, 3))
    emissions = rng.random((lengths.sum(), 3))
    posteriors = np.zeros_like(emissions)
    start_counts = np.zeros(3)
    transition_counts = np.zeros((3, 3))
    totals = []
    for offset, length in zip(np.cumsum(lengths) - lengths, lengths):
        positions, paths = np.arange(offset, offset + length), (
            list(product(range(3), repeat=length)) if length else []
        )
        weights = [
            initial[path[0]]
            * math.prod(transition[pair] for pair in pairwise(path))
            * emissions[positions, path].prod()
            for path in paths
        ]
        totals.append(sum(weights) or 1)
        for path, weight in zip(paths, weights):
            posteriors[positions, path] += weight / totals[-1]
            start_counts[path[0]] += weight / totals[-1]
            for pair in pairwise(path):
                transition_counts[pair] += weight / totals[-1]
    packed = trellis.PackedSequences(lengths)
    result = trellis.compute_posteriors(
        packed, initial, transition, emissions[packed.items].T
    )
    for actual, expected in zip(
        result,
        (posteriors[packed.items].T, start_counts, transition_counts, np.log(totals)),
    ):
        assert actual == pytest.approx(expected)


def test_query_counts_and_unigram_scores_match_reference(spark, tmp_path):
    rows = make_document_rows([*TEXTS, prose("long", 30_000)])
    rows += [rows[9], (None, "unseen words", None, None, None)]

    def is_held_out(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0

    counts = Counter(
        token
        for row in rows
        if not is_held_out(row[0])
        for token in [*split_words(row[1]), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def compute_expected_row(doc_id, text):
        token_counts = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        return (
            doc_id,
            is_held_out(doc_id),
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            base_score,
        )

    scored = queries.text_likelihoods(
        spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
    )
    assert_same_rows(
        scored.drop("score"), [compute_expected_row(*row[:2]) for row in rows]
    )


def test_score_matches_exact_likelihood_regardless_of_vocabulary_limit(
    spark, as_if_huge
):
    docs = documents(spark, TEXTS)
    small_model, full_model = (
        fit_language_model(docs, HmmSettings(3, 2, 10, vocab_limit))
        for vocab_limit in (20, 10_000)
    )
    assert (
        0 < small_model.alphabet.n_own <= 10
        and len(small_model.alphabet.words) <= 20
        and full_model.unlisted.isEmpty()
    )
    initial, transition, emission = small_model.parameters
    counts = Counter(word for text in TEXTS for word in split_words(text))
    top_words = small_model.alphabet.words.to_pylist()[: small_model.alphabet.n_own]
    class_mass = Counter()
    for word, suffix_class in zip(counts, hash_suffixes(pa.array(counts))):
        class_mass[suffix_class] += (counts[word] + 0.1) * (word not in top_words)

    def compute_emission_probs(word):
        suffix_class = hash_suffixes(pa.array([word]))[0]
        prob_in_class = (counts[word] + 0.1) / (class_mass[suffix_class] + 0.1)
        return (
            emission[:, END + 1 + top_words.index(word)]
            if word in top_words
            else emission[:, suffix_class] * prob_in_class
        )

    def compute_expected_score(text):
        forward_probs = initial
        for word in split_words(text):
            forward_probs = (forward_probs * compute_emission_probs(word)) @ transition
        return math.log10(forward_probs @ emission[:, END])

    eval_texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 40, "de"),
        prose("new", 40),
        "unheard " * 30,
    ]
    for model in (small_model, full_model):
        scored = score_texts(
            with_conflicting_columns(documents(spark, eval_texts), "score", "unlisted"),
            model,
        )
        assert_same_rows(
            scored.select("doc_id", "score"),
            [(n, compute_expected_score(text)) for n, text in enumerate(eval_texts)],
        )


def test_training_increases_likelihood_and_is_independent_of_partitioning(spark):
    docs = documents(spark, TEXTS)
    settings = HmmSettings(states=4, iterations=4)
    single_partition, multi_partition = (
        fit_language_model(df, settings)
        for df in (docs.coalesce(1), docs.repartition(5))
    )
    assert all(
        previous < current
        for previous, current in pairwise(single_partition.log_likelihoods)
    )
    assert multi_partition.parameters.emission == pytest.approx(
        single_partition.parameters.emission, rel=1e-4
    )


def test_long_text_is_trained_as_single_sequence(spark):
    text = prose("long", 5_000)
    first, second = (
        fit_language_model(documents(spark, [text]), HmmSettings(3, n)) for n in (1, 2)
    )
    initial, transition, emission = first.parameters
    words = split_words(text)
    top_words = first.alphabet.words.to_pylist()[: first.alphabet.n_own]
    word_to_symbol = dict(zip(words, hash_suffixes(pa.array(words)))) | {
        word: END + 1 + n for n, word in enumerate(top_words)
    }
    symbols = [*map(word_to_symbol.get, words), END]
    posteriors = trellis.compute_posteriors(
        trellis.PackedSequences(np.array([len(symbols)])),
        initial,
        transition,
        emission[:, symbols],
    )
    start_counts = posteriors.starts + 0.1
    transition_counts = posteriors.moves + 0.1
    assert second.parameters.initial == pytest.approx(
        start_counts / start_counts.sum(), rel=1e-3
    )
    assert second.parameters.transition == pytest.approx(
        transition_counts / transition_counts.sum(axis=1, keepdims=True), rel=1e-3
    )
    assert second.log_likelihoods[1] == pytest.approx(posteriors.log_weights[0])


def test_hmm_outperforms_unigram_baseline_on_held_out_texts(spark, tables):
    held_out = (
        queries.text_likelihoods(spark, tables("sf0.01")).where("held_out").toPandas()
    )
    assert (held_out.score > held_out.base_score).mean() > 0.8


def test_handles_empty_training_corpus(spark):
    docs = documents(spark, ["a b", None])
    model = fit_language_model(docs.limit(0), HmmSettings(iterations=1))
    scored = to_sorted_tuples(score_texts(docs, model))
    assert [row[:4] for row in scored] == [(0, 3, 0, 0.0), (1, 1, 0, 0.0)]
    assert all(-20 < row[4] < 0 for row in scored)
    assert score_texts(docs.limit(0), model).isEmpty()
