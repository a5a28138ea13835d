"""End-to-end tests for CLI job outputs and exit codes."""

import csv
import json

import pytest
from pyspark.sql import functions as F

from termtrail.cli import main
from termtrail.queries.records_sql import TYPED_RECORDS
from termtrail.queries.transitions_sql import TRANSITION_MATRIX
from termtrail.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, to_sorted_tuples, write_table

SMALL_FOREST_ARGS = ("--trees", "15")


def run(*args):
    return main([str(arg) for arg in args])


def read_metrics(output_dir):
    return json.loads(
        "".join(part.read_text() for part in (output_dir / "metrics").glob("part-*"))
    )


def test_full_run_and_retraining_from_checkpoint(spark, tables, tmp_path):
    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    input_dir = tables("sf0.01")
    assert (
        run(
            "run",
            "-i",
            f"{input_dir}/term_records.parquet",
            "-o",
            tmp_path,
            *SMALL_FOREST_ARGS,
        )
        == 0
    )
    summary = read_output("summary").first()
    correct_df = read_output("confusion").where("y_true = y_pred")
    assert [summary[:2]] == to_sorted_tuples(
        run_sql(
            f"SELECT count(*), count(DISTINCT id) FROM ({TYPED_RECORDS})", input_dir
        )
    )
    assert (
        summary.n_test
        == -(-summary.n_samples // 5)
        == read_output("confusion").agg(F.sum("n")).first()[0]
    )
    assert summary[-2:] == pytest.approx(
        tuple(correct_df.agg(F.sum("n") / summary.n_test, F.avg("share")).first())
    )
    assert summary.recall_macro >= 0.65
    assert (
        read_output("rejected_records").count() + summary.n_records
        == read_table(spark, input_dir, "term_records").count()
    )
    assert (
        read_output("class_report").count(),
        read_output("importances").count(),
    ) == (summary.n_classes + 3, 4)
    assert_same_rows(
        read_output("transition_matrix"), run_sql(TRANSITION_MATRIX, input_dir)
    )

    assert (
        run(
            "train", "--archive", tmp_path, "-o", tmp_path / "again", *SMALL_FOREST_ARGS
        )
        == 0
    )
    retrain_summary = read_output("again/summary").first()
    metrics = read_metrics(tmp_path / "again")
    assert retrain_summary.accuracy_test == round(summary.accuracy, 4)
    assert metrics["validacion"] == {
        key: retrain_summary[key] for key in metrics["validacion"]
    }
    assert len(retrain_summary.cross_val_scores) == 5
    assert metrics["hiperparametros"]["n_estimators"] == 15
    assert sum(metrics["importancias_features"].values()) == pytest.approx(1, abs=1e-3)
    assert metrics["duracion_segundos"] > 0

    assert run("panel", "-i", tmp_path / "again" / "metrics", "-o", tmp_path) == 0
    assert to_sorted_tuples(
        read_output("panel").select("recall_macro", "max_features")
    ) == [(retrain_summary.recall_macro, "sqrt")]


def test_runs_query_by_name(spark, tables, tmp_path):
    assert (
        run("query", "preview_clean_records", "-i", tables("sf0.001"), "-o", tmp_path)
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "preview_clean_records")).count() == 10


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("run -i {folder}/absent.csv", "No source"),
        ("run -i {folder}/single.csv", "No transitions"),
        ("run -i {folder}/single.csv --ppa-threshold 0", "above zero"),
        ("train --archive {folder}", "No checkpoint"),
        ("train -i {folder}/single.csv", "Missing columns for training samples"),
        ("train-folder -i {folder}/absent", "No checkpoint folder"),
    ],
)
def test_failed_job_logs_error_and_exits_with_code_1(
    spark, tmp_path, caplog, arguments, message
):
    (tmp_path / "single.csv").write_text(
        "ID,PERIODO,PROGRAMA,PPA\n1,20191,A,4\n2,20191,A,4\n"
    )
    assert run(*arguments.format(folder=tmp_path).split(), "-o", tmp_path / "out") == 1
    assert message in caplog.text
