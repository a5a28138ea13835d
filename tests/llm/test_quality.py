"""Tests for the random field quality model: held-out accuracy, line labels and training data selection."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from termtrail.llm import quality, queries
from termtrail.llm.quality import (
    QualitySettings,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from termtrail.sources.tables import read_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_dataframe,
    to_sorted_tuples,
    write_table,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed, n_words=60):
    # Deliberately corrupted for the test.
    return prose(seed, n_words).replace(" ", "### ")


TEXTS = [junk(n) if n % 3 == 0 else prose(n) for n in range(90)]
TRUE_LABELS = [(n, int(n % 3 > 0)) for n in range(90)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        documents(spark, TEXTS), make_dataframe(spark, LABELS_SCHEMA, TRUE_LABELS)
    )


def test_classifies_held_out_documents_accurately(spark, tables):
    scores = queries.quality_scores(spark, tables("sf0.1"))
    labelled = scores.join(
        read_table(spark, tables("sf0.1"), "labels"), "doc_id"
    ).toPandas()
    assert list(labelled.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in labelled.doc_id
    ]
    assert (
        labelled.score.between(0, 1).all()
        and (labelled.predicted == (labelled.score >= 0.3)).all()
    )
    pass_rates = labelled[labelled.held_out].groupby("quality").predicted.mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.2


def test_lines_are_labelled_individually_and_weighted_by_length(spark, model):
    lines = [*prose("a", 72).split("\n"), "", *junk("b", 54).split("\n")]
    scored_row = score_quality(documents(spark, ["\n".join(lines)]), model).first()
    assert [(line, p_good > 0.5) for line, p_good in scored_row.lines] == [
        (n, n < 4) for n in (0, 1, 2, 3, 5, 6, 7)
    ]
    weights = [len(lines[line]) for line, _ in scored_row.lines]
    assert scored_row.score == pytest.approx(
        np.average([p_good for _, p_good in scored_row.lines], weights=weights)
    )


def test_ambiguous_line_takes_label_of_adjacent_lines(spark, model):
    texts = [
        "\n".join(
            [make_context(1, 36), "Ther onan### heed ining an es.", make_context(2, 36)]
        )
        for make_context in (prose, junk)
    ]
    scored_rows = sorted(score_quality(documents(spark, texts), model).collect())
    good_context_score, bad_context_score = (row.lines[2].p_good for row in scored_rows)
    assert good_context_score > 0.5 > bad_context_score
    assert np.trace(model.moves) > model.moves.sum() / 2


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(name, labels):
        write_table(
            tmp_path / name, "documents", DOCUMENTS_SCHEMA, make_document_rows(TEXTS)
        )
        return queries.quality_scores(
            spark, write_table(tmp_path / name, "labels", LABELS_SCHEMA, labels)
        )

    flipped = [
        (n, label ^ (zlib.crc32(str(n).encode()) % 5 == 0)) for n, label in TRUE_LABELS
    ]
    assert_same_rows(
        compute_scores("true", TRUE_LABELS), compute_scores("flipped", flipped)
    )


def test_training_sample_respects_size_limits_and_skips_invalid_labels(spark):
    docs = documents(spark, TEXTS + TEXTS[:5], [*range(90), *range(5)])
    labels = make_dataframe(spark, LABELS_SCHEMA, TRUE_LABELS)
    assert (
        len(quality._sample_features(docs, labels, QualitySettings(max_documents=20)))
        == 20
    )
    assert quality._sample_features(docs, labels, QualitySettings(max_lines=10))[
        "n_lines"
    ].to_pylist() == [4, 4]
    noisy_labels = make_dataframe(
        spark,
        LABELS_SCHEMA,
        [
            (1, 1),
            (1, 1),
            (1, 0),
            (2, 1),
            (2, 0),
            (3, None),
            (4, 7),
            (None, 1),
            (999, 0),
        ],
    )
    assert quality._sample_features(docs, noisy_labels, QualitySettings()).select(
        ["doc_id", "is_good"]
    ).to_pylist() == [{"doc_id": 1, "is_good": True}]


def test_edge_case_scores_depend_only_on_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose("long", 100_000), TEXTS[1], TEXTS[1]]
    docs = with_conflicting_columns(
        documents(spark, texts), "score", "judgement", "lines"
    )
    scores = dict(
        to_sorted_tuples(score_quality(docs, model).select("doc_id", "score"))
    )
    assert [scores[n] for n in range(3)] == [0, 0, 0] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[len(texts) - 1] == pytest.approx(scores[len(texts) - 2])
    passing_ids = [doc_id for doc_id, score in scores.items() if score >= 0.3]
    assert_same_rows(
        filter_by_quality(docs, model), docs.where(F.col("doc_id").isin(passing_ids))
    )
    assert (
        get_executed_plan(filter_by_quality(docs, model)).count("ArrowEvalPython") == 1
    )


def test_model_fitted_without_labels_rejects_nothing(spark):
    docs = documents(spark, TEXTS[:3])
    neutral_model = fit_quality_model(
        docs.limit(0), make_dataframe(spark, LABELS_SCHEMA, [])
    )
    assert (
        to_sorted_tuples(
            score_quality(docs, neutral_model).select("score", "predicted")
        )
        == [(0.5, 1)] * 3
    )
    assert filter_by_quality(docs.limit(0), neutral_model).isEmpty()
