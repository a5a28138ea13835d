"""Dashboard tables built from the metrics documents of all past runs."""

from pyspark.sql import DataFrame, SparkSession

from termtrail.operators import metrics_reading
from termtrail.sources.tables import read_table


def metrics_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary metrics of every readable document, supporting legacy and current schemas."""
    return metrics_reading.summary_metrics(read_table(spark, folder, "metrics_files"))


def metrics_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cross-validation scores, one row per fold."""
    return metrics_reading.fold_scores(read_table(spark, folder, "metrics_files"))


def metrics_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's feature importances, ordered and labelled for a bar chart."""
    return metrics_reading.importances(read_table(spark, folder, "metrics_files"))


def metrics_confusion_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's confusion matrix as labelled cells."""
    return metrics_reading.confusion_cells(read_table(spark, folder, "metrics_files"))
