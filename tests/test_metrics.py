"""Tests for confusion matrix metrics and for serializing and parsing metrics documents."""

import json

import pytest
from termtrail.operators import metrics_reading
from termtrail.queries import evaluation, evaluation_sql
from termtrail.sources.tables import read_table
from tests.support import assert_same_rows, make_dataframe, run_sql, to_sorted_tuples

# Confusion matrix over the served states (rows are true labels) and its expected classification report.
CONFUSION_MATRIX = [
    [12391, 0, 335, 0, 42],
    [0, 260, 0, 37, 0],
    [502, 0, 1581, 71, 0],
    [0, 35, 209, 1019, 0],
    [2, 0, 0, 0, 2426],
]
EXPECTED_REPORT = """\
                            precision    recall  f1-score   support

          Continuo regular       0.96      0.97      0.97     12768
                 Exclusión       0.88      0.88      0.88       297
                       PAP       0.74      0.73      0.74      2154
                       PAT       0.90      0.81      0.85      1263
Primera vez en una carrera       0.98      1.00      0.99      2428

                  accuracy                           0.93     18910
                 macro avg       0.89      0.88      0.89     18910
              weighted avg       0.93      0.93      0.93     18910
"""
FOLD_CORRECT_COUNTS = [9242, 9268, 9442, 9355, 9317]


def test_metrics_documents_match_metric_tables(spark, awkward_tables):
    def index_by_run_id(sql):
        return {row["run_id"]: row for row in run_sql(sql, awkward_tables).to_pylist()}

    accuracy_gaps = index_by_run_id(evaluation_sql.ACCURACY_GAP)
    cv_summaries = index_by_run_id(evaluation_sql.CV_SUMMARY)
    macro_averages = index_by_run_id(
        f"SELECT * FROM ({evaluation_sql.CLASSIFICATION_REPORT}) WHERE kind = 'macro avg'"
    )
    cells = []
    for run_id, labels, matrix, n_train, n_test, text in evaluation.metrics_document(
        spark, awkward_tables
    ).collect():
        document, scores = json.loads(text), accuracy_gaps[run_id] | cv_summaries.get(
            run_id, {}
        )
        expected = {
            k: v
            for k, v in scores.items()
            if v is not None and not k.startswith(("n_", "run_"))
        }
        assert "\\u" not in text
        assert (n_train, n_test) == (scores["n_train"], scores["n_test"])
        assert document["validacion"] == {
            key: pytest.approx(value, abs=6e-5) for key, value in expected.items()
        }
        assert document["resultado"]["recall_macro"] == pytest.approx(
            macro_averages[run_id]["recall"], abs=6e-5
        )
        assert document["resultado"]["n_clases_target"] == sum(map(any, matrix))
        assert document["matriz_confusion"] == {
            "valores_absolutos": matrix,
            "etiquetas": sorted(labels),
        }
        cells += [
            (run_id, y_true, y_pred, n)
            for y_true, row in zip(labels, matrix)
            for y_pred, n in zip(labels, row)
        ]
    assert_same_rows(cells, run_sql(evaluation_sql.CONFUSION_COUNTS, awkward_tables))


def test_duplicate_json_keys_do_not_affect_other_entries(spark):
    document = r"""{
        "importancias_features": {"a": {"x": 1, "x": 2}, "b": 0.5, "c": 9, "q\\\"" : "1", "c": 0.25},
        "validacion": {"cross_val_scores": [0.5, {"a": 1, "a": 2}, 0.7, "0.9", null], "accuracy_test": 0.75},
        "reporte_clasificacion": "say \\\"x\": {1}"
    }"""
    documents_df = make_dataframe(
        spark, "report_id bigint, document string", [(1, document)]
    )
    assert to_sorted_tuples(metrics_reading.importances(documents_df)) == [
        (1, "b", "b", 0.5, 2),
        (1, "c", "c", 0.25, 1),
    ]
    scores = sorted(metrics_reading.fold_scores(documents_df).collect())
    assert [row.score for row in scores] == [0.5, None, 0.7, None, None]
    summary = metrics_reading.summary_metrics(documents_df).first()
    assert (summary.accuracy_test, summary.reporte_clasificacion) == (
        0.75,
        json.loads(document)["reporte_clasificacion"],
    )
