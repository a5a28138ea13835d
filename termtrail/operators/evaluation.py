"""Classification metrics for any number of training runs.

Metrics are derived from prediction counts: the count ``n`` per ``run_id``, ``stage``, ``fold``, ``y_true`` and
``y_pred``. These are partially aggregated before the shuffle, so run size does not affect downstream steps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrail.domain import REPORTED_STATES
from termtrail.functions.numbers import ratio_or_zero, sum_where
from termtrail.operators.splits import TEST, TRAIN

CROSS_VALIDATION = "cv"
METRIC_NAMES = ("precision", "recall", "f1")
N_CONFIDENCE_BINS = 10

_LABEL_COLUMNS = ["y_true", "y_pred"]


def count_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("run_id", "stage", "fold", *_LABEL_COLUMNS).agg(
        F.count("*").alias("n")
    )


def compute_class_weights(counts: DataFrame) -> DataFrame:
    """Compute balanced class weights per run, so that every training class has the same total weight."""
    train_counts = counts.where((F.col("stage") == TRAIN) & F.col("y_true").isNotNull())
    class_counts = train_counts.groupBy("run_id", F.col("y_true").alias("label")).agg(
        F.sum("n").alias("n")
    )
    run_window = Window.partitionBy("run_id")
    return class_counts.withColumn(
        "weight",
        F.sum("n").over(run_window) / (F.count("*").over(run_window) * F.col("n")),
    )


def build_confusion_matrices(counts: DataFrame) -> DataFrame:
    """Return each run's sorted test ``labels`` and square confusion ``matrix``, with true labels as rows."""
    matrix_rows = (
        _filter_stages(counts, TEST)
        .groupBy("run_id", *_LABEL_COLUMNS)
        .agg(F.sum("n").alias("n"))
        .groupBy("run_id", "y_true")
        .agg(_collect_map("y_pred", "n").alias("row"))
    )
    runs = matrix_rows.groupBy("run_id").agg(
        _collect_map("y_true", "row").alias("rows")
    )
    predicted_labels = F.flatten(
        F.transform(F.map_values("rows"), lambda row: F.map_keys(row))
    )

    def get_count(y_true: Column, y_pred: Column) -> Column:
        return F.coalesce(
            F.try_element_at(F.try_element_at("rows", y_true), y_pred), F.lit(0)
        )

    matrix = F.transform(
        "labels",
        lambda y_true: F.transform("labels", lambda y_pred: get_count(y_true, y_pred)),
    )
    labelled_runs = runs.withColumn(
        "labels", F.sort_array(F.array_union(F.map_keys("rows"), predicted_labels))
    )
    return labelled_runs.select("run_id", "labels", matrix.alias("matrix"))


def explode_matrix_cells(matrices: DataFrame, key: str) -> DataFrame:
    """Explode ``labels`` and ``matrix`` into one row per cell, with 1-based row and column numbers."""
    return (
        matrices.select(key, "labels", F.posexplode("matrix").alias("i", "row"))
        .select(key, "labels", "i", F.posexplode("row").alias("j", "n"))
        .select(
            key,
            (F.col("i") + 1).alias("row_no"),
            (F.col("j") + 1).alias("column_no"),
            F.get("labels", "i").alias("y_true"),
            F.get("labels", "j").alias("y_pred"),
            "n",
        )
    )


def compute_confusion_counts(counts: DataFrame) -> DataFrame:
    """Return the test count for every (true, predicted) label pair in each run, including zero counts."""
    return explode_matrix_cells(build_confusion_matrices(counts), "run_id").drop(
        "row_no", "column_no"
    )


def compute_confusion_rates(
    counts: DataFrame, labels: Sequence[str] = REPORTED_STATES
) -> DataFrame:
    """Compute test counts (``n``) and row-normalised rates for a fixed list of labels, excluding all others."""
    in_labels = F.col("y_true").isin(*labels) & F.col("y_pred").isin(*labels)
    cells = (
        counts.where(F.col("stage") == TEST)
        .repartition("run_id")
        .groupBy("run_id", F.when(in_labels, F.struct(*_LABEL_COLUMNS)).alias("cell"))
        .agg(F.sum("n").alias("n"))
    )
    exploded_labels = F.explode(F.lit(list(labels)))
    n = F.coalesce(F.try_element_at("cells", F.struct(*_LABEL_COLUMNS)), F.lit(0))
    return (
        cells.groupBy("run_id")
        .agg(_collect_map("cell", "n").alias("cells"))
        .withColumn("y_true", exploded_labels)
        .withColumn("y_pred", exploded_labels)
        .select("run_id", *_LABEL_COLUMNS, n.alias("n"))
        .withColumn(
            "share",
            ratio_or_zero(
                F.col("n"), F.sum("n").over(Window.partitionBy("run_id", "y_true"))
            ),
        )
    )


def compute_accuracy_gap(counts: DataFrame) -> DataFrame:
    """Compute training and test accuracy per run. A wide gap between them is a sign of overfitting."""
    sizes, accuracies = [], []
    for stage in (TRAIN, TEST):
        in_stage = F.col("stage") == stage
        size = sum_where(in_stage, F.col("n"))
        sizes.append(size.alias(f"n_{stage}"))
        accuracies.append(
            F.try_divide(sum_where(in_stage & _is_correct(), F.col("n")), size).alias(
                f"accuracy_{stage}"
            )
        )
    runs = (
        _filter_stages(counts, TRAIN, TEST).groupBy("run_id").agg(*sizes, *accuracies)
    )
    return runs.withColumn(
        "brecha_overfitting", F.abs(F.col("accuracy_train") - F.col("accuracy_test"))
    )


def compute_class_metrics(counts: DataFrame) -> DataFrame:
    """Compute true positives (``right``), precision, recall, F1 and support per run and true or predicted test label."""
    label, n = F.col("label"), F.col("n")
    true_positives = sum_where(_is_correct(), n)
    support = sum_where(label == F.col("y_true"), n)
    n_predicted = sum_where(label == F.col("y_pred"), n)
    return (
        _filter_stages(counts, TEST)
        .withColumn("label", F.explode(F.array_distinct(F.array(*_LABEL_COLUMNS))))
        .groupBy("run_id", "label")
        .agg(
            true_positives.alias("right"),
            ratio_or_zero(true_positives, n_predicted).alias("precision"),
            ratio_or_zero(true_positives, support).alias("recall"),
            ratio_or_zero(2 * true_positives, n_predicted + support).alias("f1"),
            support.alias("support"),
        )
    )


def compute_run_metrics(counts: DataFrame) -> DataFrame:
    """Return one row of test metrics per run: overall, ``<metric>_macro``, ``<metric>_weighted`` and per class.

    Macro averages include classes that were only predicted; ``balanced_accuracy`` is the mean recall of the
    classes present in ``y_true``.
    """
    support = F.col("support")
    return (
        compute_class_metrics(counts)
        .groupBy("run_id")
        .agg(
            F.sum(support).alias("support"),
            F.count_if(support > 0).cast("int").alias("n_classes"),
            (F.sum("right") / F.sum(support)).alias("accuracy"),
            F.avg(F.when(support > 0, F.col("recall"))).alias("balanced_accuracy"),
            *(F.avg(metric).alias(f"{metric}_macro") for metric in METRIC_NAMES),
            *(
                (F.sum(F.col(metric) * support) / F.sum(support)).alias(
                    f"{metric}_weighted"
                )
                for metric in METRIC_NAMES
            ),
            F.sort_array(
                F.collect_list(F.struct("label", *METRIC_NAMES, "support"))
            ).alias("classes"),
        )
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Build each run's report: one row per class, plus accuracy, macro average and weighted average rows."""

    def build_row(
        kind: str, label: Column, scores: Sequence[Column], support: Column
    ) -> Column:
        metric_columns = (
            score.alias(metric) for metric, score in zip(METRIC_NAMES, scores)
        )
        return F.struct(
            F.lit(kind).alias("kind"),
            label.alias("label"),
            *metric_columns,
            support.alias("support"),
        )

    def build_summary(kind: str, template: str) -> Column:
        return build_row(
            kind,
            F.lit(""),
            [F.col(template.format(metric)) for metric in METRIC_NAMES],
            F.col("support"),
        )

    classes = F.transform(
        "classes",
        lambda c: build_row(
            "class", c["label"], [c[m] for m in METRIC_NAMES], c["support"]
        ),
    )
    summaries = F.array(
        build_summary("accuracy", "accuracy"),
        build_summary("macro avg", "{}_macro"),
        build_summary("weighted avg", "{}_weighted"),
    )
    return compute_run_metrics(counts).select(
        "run_id", F.inline(F.concat(classes, summaries))
    )


def summarise_cross_validation(counts: DataFrame) -> DataFrame:
    """Return each run's fold accuracies in fold order, with their mean and population standard deviation."""
    fold_scores = (
        _filter_stages(counts, CROSS_VALIDATION)
        .dropna(subset=["fold"])
        .groupBy("run_id", "fold")
        .agg((sum_where(_is_correct(), F.col("n")) / F.sum("n")).alias("score"))
    )
    return fold_scores.groupBy("run_id").agg(
        F.count("*").cast("int").alias("n_folds"),
        F.sort_array(F.collect_list(F.struct("fold", "score")))["score"].alias(
            "cross_val_scores"
        ),
        F.avg("score").alias("cross_val_mean"),
        F.stddev_pop("score").alias("cross_val_std"),
    )


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of held-out predictions per predicted state and confidence bin."""
    confidence = F.col("certeza")
    confidence_bin = F.least(
        F.floor(confidence * N_CONFIDENCE_BINS), F.lit(N_CONFIDENCE_BINS - 1)
    ).cast("int")
    return (
        predictions.where(
            F.col("stage").isin(TEST, CROSS_VALIDATION)
            & _is_labelled()
            & confidence.between(0, 1)
        )
        .groupBy("y_pred", confidence_bin.alias("band"))
        .agg(
            F.count("*").alias("n"),
            F.avg(confidence).alias("mean_certeza"),
            (F.count_if(_is_correct()) / F.count("*")).alias("accuracy"),
        )
    )


def _filter_stages(counts: DataFrame, *stages: str) -> DataFrame:
    """Filter to labelled counts in ``stages``, repartitioned so that all per-run aggregations share one shuffle."""
    return counts.where(F.col("stage").isin(*stages) & _is_labelled()).repartition(
        "run_id"
    )


def _is_labelled() -> Column:
    return F.col("y_true").isNotNull() & F.col("y_pred").isNotNull()


def _is_correct() -> Column:
    return F.col("y_true") == F.col("y_pred")


def _collect_map(key: str, value: str) -> Column:
    return F.map_from_entries(
        F.collect_list(F.when(F.col(key).isNotNull(), F.struct(key, value)))
    )
