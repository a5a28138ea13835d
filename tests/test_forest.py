"""Tests for random forest holdout accuracy, reproducibility and model persistence."""

import shutil
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from termtrail.domain import CONTINUING
from termtrail.operators import evaluation, forest, validation
from termtrail.operators.forest import ForestSettings, count_samples, fit_forest
from termtrail.operators.samples import build_samples
from termtrail.queries.checkpoints_sql import CHECKPOINT_DISCOVERY
from termtrail.queries.cohorts_sql import CURRENT_STANDING
from termtrail.sources.tables import read_table
from tests.support import configured, make_dataframe, to_sorted_tuples

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=20)


@pytest.fixture(scope="module")
def samples(spark, tables):
    return build_samples(read_table(spark, tables("sf0.01"), "checkpoint_rows"))


def test_fit_is_independent_of_partitioning_and_parallelism(
    spark, samples, monkeypatch
):
    counts_df = count_samples(samples.rows)
    first_model = fit_forest(counts_df, samples.dictionary, SMALL_FOREST_SETTINGS)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": 3, "spark.sql.leafNodeDefaultParallelism": 2},
    ):
        second_model = fit_forest(
            counts_df.repartition(5), samples.dictionary, SMALL_FOREST_SETTINGS
        )
    assert all(
        row.n_same == row.n_samples
        for row in validation.compare_models(
            samples, first_model, second_model
        ).collect()
    )


def test_rare_feature_combination_gets_its_own_leaf(spark, samples):
    schema = "target_estado string, ppp double, ppa double, estado_actual_encoded int, programa_encoded int, count long"
    rows = [
        ("A", 4.0, 4.0, 0, 0, 450_000),
        ("B", 4.0, 4.0, 1, 0, 450_000),
        ("A", 4.0, 4.0, 2, 0, 20),
    ]
    counts_df = make_dataframe(spark, schema, rows)
    model = fit_forest(
        counts_df, samples.dictionary, ForestSettings(n_trees=20, max_features="all")
    )
    assert to_sorted_tuples(
        model.predict(counts_df)
        .where("count = 20")
        .select("prediccion", "probabilities")
    ) == [("A", (1, 0))]
    assert (
        forest._expand_counts(counts_df, model.settings.columns, 8).count() == 900_020
    )


def test_single_class_model_always_predicts_that_class(samples):
    model = fit_forest(
        count_samples(samples.rows.where("target_estado = 'PAT'")),
        samples.dictionary,
        SMALL_FOREST_SETTINGS,
    )
    assert to_sorted_tuples(
        model.predict(samples.rows).select("prediccion", "probabilities").distinct()
    ) == [("PAT", (1.0,))]
    assert [row.importance for row in model.importances().collect()] == [0, 0, 0, 0]


def test_cross_validation_predicts_every_sample_once(samples):
    folds = validation.fold_scores(
        validation.cross_validate(samples, SMALL_FOREST_SETTINGS)
    ).toPandas()
    assert sorted(folds.fold) == [1, 2, 3, 4, 5]
    assert folds.n_test.sum() == samples.size
    assert set(folds.n_train + folds.n_test) == {samples.size}
    assert list(folds.cross_val_std) == pytest.approx([folds.accuracy.std(ddof=0)] * 5)
    assert folds.recall_macro.mean() >= 0.6


def test_temporal_validation_scores_latest_terms(samples):
    term_counts = sorted(samples.rows.groupBy("target_periodo").count().collect())
    scores = sorted(
        validation.validate_on_latest_terms(samples, 3, SMALL_FOREST_SETTINGS).collect()
    )
    assert [row[:2] for row in scores] == term_counts[-3:]
    assert all(row.accuracy > 0.7 for row in scores)


def test_temporal_validation_does_not_leak_latest_terms_into_training(samples):
    cutoff = sorted(samples.rows.select("target_periodo").distinct().collect())[-2][0]
    is_latest = F.col("target_periodo") >= cutoff
    # If any of these samples leaked into training, the model would identify them all by the sentinel grade.
    sentinels = {"target_estado": "unheard of", "ppp": -7.0}
    marked_df = samples.rows.withColumns(
        {
            name: F.when(is_latest, sentinels[name]).otherwise(F.col(name))
            for name in sentinels
        }
    )
    scores_df = validation.validate_on_latest_terms(
        replace(samples, rows=marked_df), 2, SMALL_FOREST_SETTINGS
    )
    assert [row.accuracy for row in scores_df.collect()] == [0, 0]


def test_program_scores_aggregate_to_overall_metrics(samples):
    program_scores = validation.program_scores(
        samples, SMALL_FOREST_SETTINGS
    ).toPandas()
    overall = evaluation.compute_run_metrics(
        validation.evaluate_hold_out(samples, SMALL_FOREST_SETTINGS).tally
    ).first()
    assert program_scores.n_test.sum() == overall.support
    assert (program_scores.n_test * program_scores.accuracy).sum() == pytest.approx(
        overall.support * overall.accuracy
    )
