"""Random forest training and evaluation: hold-out validation, cross-validation and model comparison."""

import time
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrail.domain import TARGET_COLUMN
from termtrail.errors import InvalidInputError
from termtrail.operators import evaluation
from termtrail.operators.forest import (
    SHALLOW_FOREST,
    ForestSettings,
    NextStateModel,
    count_samples,
    fit_forest,
)
from termtrail.operators.samples import TARGET_PERIOD, Samples, with_features
from termtrail.operators.splits import (
    N_FOLDS,
    TEST,
    TEST_SHARE,
    TRAIN,
    assign_folds,
    stratified_split,
)
from termtrail.session import run_concurrently
from termtrail.sources.scratch import materialize, coalesce_if_small

# Two copies of a model agree if no probability differs by more than this.
PROBABILITY_TOLERANCE = 1e-9


@dataclass(frozen=True)
class HoldOutResult:
    """A model fitted on the training set, with its prediction counts and the elapsed time."""

    model: NextStateModel
    tally: DataFrame
    seconds: float


def fit_on_split(
    samples: Samples,
    settings: ForestSettings = SHALLOW_FOREST,
    test_share: float = TEST_SHARE,
) -> tuple[NextStateModel, DataFrame]:
    """Split the samples and fit on the training set. Return the model and the samples with a ``split`` column."""
    split_df = stratified_split(samples, test_share, settings.seed)
    return (
        fit_forest(
            count_samples(_training_samples(split_df)), samples.dictionary, settings
        ),
        split_df,
    )


def evaluate_hold_out(
    samples: Samples,
    settings: ForestSettings = SHALLOW_FOREST,
    test_share: float = TEST_SHARE,
    eval_splits: tuple[str, ...] = (TEST,),
) -> HoldOutResult:
    """Split the samples, fit on the training set, and predict on ``eval_splits``."""
    start_time = time.perf_counter()
    split_counts = count_samples(
        stratified_split(samples, test_share, settings.seed), "split"
    )
    model = fit_forest(_training_samples(split_counts), samples.dictionary, settings)
    prediction_counts = _count_predictions_by_split(
        model, split_counts.where(F.col("split").isin(*eval_splits))
    )
    return HoldOutResult(model, prediction_counts, time.perf_counter() - start_time)


def cross_validate(
    samples: Samples, settings: ForestSettings = SHALLOW_FOREST, n_folds: int = N_FOLDS
) -> DataFrame:
    """Run k-fold cross-validation and return prediction counts per fold. The models are fitted concurrently."""
    if samples.size < n_folds:
        raise InvalidInputError(f"{samples.size} samples cannot fill {n_folds} folds")
    fold_counts = count_samples(assign_folds(samples, n_folds), "fold")

    def evaluate_fold(fold: int) -> DataFrame:
        model = fit_forest(
            fold_counts.where(F.col("fold") != fold), samples.dictionary, settings
        )
        prediction_counts = model.tally(fold_counts.where(F.col("fold") == fold))
        return _to_evaluation_counts(
            prediction_counts, F.lit(evaluation.CROSS_VALIDATION), fold
        )

    results = run_concurrently(
        fold_counts.sparkSession,
        *(partial(evaluate_fold, fold) for fold in range(1, n_folds + 1)),
    )
    return reduce(DataFrame.unionByName, results)


def fold_scores(prediction_counts: DataFrame) -> DataFrame:
    """Score each fold of :func:`cross_validate`, adding the mean and standard deviation of the accuracies."""
    all_folds = Window.partitionBy("validation")
    return (
        _scores_by_group(prediction_counts, "fold")
        .withColumn("validation", F.lit(0))
        .select(
            "fold",
            (F.sum("n_test").over(all_folds) - F.col("n_test")).alias("n_train"),
            "n_test",
            "accuracy",
            "recall_macro",
            F.avg("accuracy").over(all_folds).alias("cross_val_mean"),
            F.stddev_pop("accuracy").over(all_folds).alias("cross_val_std"),
        )
    )


def validate_on_latest_terms(
    samples: Samples, n_terms: int, settings: ForestSettings = SHALLOW_FOREST
) -> DataFrame:
    """Run out-of-time validation: score each of the latest ``n_terms`` terms with a model fitted on earlier ones.

    Unlike a random split, this keeps student outcomes in the test terms from leaking into training.
    """
    period = F.col(TARGET_PERIOD)
    term_counts = count_samples(samples.rows, TARGET_PERIOD)
    cutoff = (
        term_counts.select(period)
        .distinct()
        .orderBy(period.desc())
        .limit(n_terms)
        .agg(F.min(period))
        .first()[0]
    )
    model = fit_forest(term_counts.where(period < cutoff), samples.dictionary, settings)
    scores = _scores_by_group(
        model.tally(term_counts.where(period >= cutoff), [TARGET_PERIOD]), TARGET_PERIOD
    )
    return scores.withColumnRenamed(TARGET_PERIOD, "periodo")


def program_scores(
    samples: Samples, settings: ForestSettings = SHALLOW_FOREST
) -> DataFrame:
    """Compute the model's hold-out scores for each programme."""
    model, split_df = fit_on_split(samples, settings)
    test_counts = count_samples(split_df.where(F.col("split") == TEST), "programa")
    return _scores_by_group(model.tally(test_counts, ["programa"]), "programa")


def compare_variants(
    samples: Samples,
    variants: Mapping[ForestSettings, str],
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Fit and evaluate several models on the same split. ``variants`` maps settings to a feature set name."""
    split_counts = count_samples(stratified_split(samples, test_share), "split")

    def evaluate_variant(settings: ForestSettings) -> DataFrame:
        counts = _count_predictions_by_split(
            fit_forest(_training_samples(split_counts), samples.dictionary, settings),
            split_counts,
        )
        return (
            evaluation.compute_accuracy_gap(counts)
            .join(evaluation.compute_run_metrics(counts), "run_id")
            .select(
                F.lit(settings.n_trees).alias("n_trees"),
                F.lit(settings.max_depth).alias("max_depth"),
                F.lit(variants[settings]).alias("features"),
                "n_train",
                "n_test",
                "accuracy_train",
                "accuracy_test",
                F.col("brecha_overfitting").alias("gap"),
                F.col("balanced_accuracy").alias("recall_macro"),
            )
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            split_counts.sparkSession, *(partial(evaluate_variant, v) for v in variants)
        ),
    )


def compare_models(
    samples: Samples, original: NextStateModel, copy: NextStateModel
) -> DataFrame:
    """Count, per target class, how often the models agree and how often ``copy`` is correct with its own dictionary."""
    baseline = original.predict_stored(samples.rows).withColumnsRenamed(
        {"probabilities": "before", "prediccion": "said"}
    )
    comparison = copy.predict_stored(with_features(baseline, copy.dictionary))
    within_tolerance = F.zip_with(
        "before", "probabilities", lambda a, b: F.abs(a - b) <= PROBABILITY_TOLERANCE
    )
    return comparison.groupBy(TARGET_COLUMN).agg(
        F.count("*").alias("n_samples"),
        F.count_if(
            (F.col("said") == F.col("prediccion"))
            & F.forall(within_tolerance, lambda x: x)
        ).alias("n_same"),
        F.count_if(F.col("prediccion") == F.col(TARGET_COLUMN)).alias("n_correct"),
    )


def _scores_by_group(counts: DataFrame, group_col: str) -> DataFrame:
    """Score the held-out predictions, treating each group as a separate run."""
    return evaluation.compute_run_metrics(
        counts.withColumns({"run_id": F.col(group_col), "stage": F.lit(TEST)})
    ).select(
        F.col("run_id").alias(group_col),
        F.col("support").alias("n_test"),
        "accuracy",
        F.col("balanced_accuracy").alias("recall_macro"),
    )


def _training_samples(split_df: DataFrame) -> DataFrame:
    return split_df.where(F.col("split") == TRAIN)


def _count_predictions_by_split(
    model: NextStateModel, split_counts: DataFrame
) -> DataFrame:
    return _to_evaluation_counts(
        model.tally(split_counts, ["split"]), F.col("split"), None
    )


def _to_evaluation_counts(
    counts: DataFrame, stage_name: Column, fold: int | None
) -> DataFrame:
    """Convert prediction counts to the schema used by :mod:`termtrail.operators.evaluation`, as a single run."""
    run_columns = (
        F.lit(0).alias("run_id"),
        stage_name.alias("stage"),
        F.lit(fold).cast("int").alias("fold"),
    )
    return coalesce_if_small(
        materialize(counts.select(*run_columns, "y_true", "y_pred", "n"))
    )
