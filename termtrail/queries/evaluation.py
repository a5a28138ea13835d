"""Evaluation metrics for past training runs, computed from their logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrail.operators import evaluation
from termtrail.operators.metrics_writing import SECTIONS
from termtrail.plans import training
from termtrail.sources.scratch import new_folder
from termtrail.sources.tables import read_table


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute balanced class weights from each run's training labels."""
    return evaluation.compute_class_weights(_prediction_counts(spark, folder))


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full confusion matrix of true and predicted states for each run's test set."""
    return evaluation.compute_confusion_counts(_prediction_counts(spark, folder))


def confusion_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's row-normalized confusion matrix over the six reported states, for the heat map."""
    return evaluation.compute_confusion_rates(_prediction_counts(spark, folder)).drop(
        "n"
    )


def accuracy_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each run's training and test accuracy to detect overfitting."""
    return evaluation.compute_accuracy_gap(_prediction_counts(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall, F1 and support per run and class, plus accuracy and averages."""
    return evaluation.classification_report(_prediction_counts(spark, folder))


def cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's cross-validation accuracy per fold, with the mean and standard deviation."""
    return evaluation.summarise_cross_validation(_prediction_counts(spark, folder))


def certainty_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the prediction confidence shown to advisors with the observed accuracy."""
    return evaluation.compute_calibration(
        read_table(spark, folder, "logged_predictions")
    )


def metrics_document(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each run's scores and confusion matrix as a JSON document."""
    predictions = read_table(spark, folder, "logged_predictions")
    documents = training.write_run_documents(predictions, new_folder(spark, "metrics"))
    return documents.select(
        "run_id",
        "matriz_confusion.etiquetas",
        "matriz_confusion.valores_absolutos",
        "resultado.n_muestras_train",
        "resultado.n_muestras_test",
        F.to_json(F.struct(*SECTIONS)).alias("document"),
    )


def _prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.count_predictions(read_table(spark, folder, "logged_predictions"))
