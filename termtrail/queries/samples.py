"""Training samples, category codes, train/test split and folds built from the archived checkpoints."""

from pyspark.sql import DataFrame, SparkSession

from termtrail.domain import TARGET_COLUMN
from termtrail.operators import samples, splits
from termtrail.plans import training
from termtrail.sources.scratch import new_folder
from termtrail.sources.tables import read_table


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lookup table that maps states and programmes to the model's integer codes."""
    return samples.category_codes(read_table(spark, folder, "checkpoint_rows"))


def next_state_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build samples from each term's grades and category codes, with the student's next state as the target."""
    return training.export_samples(
        read_table(spark, folder, "checkpoint_rows"), new_folder(spark, "samples")
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign samples to a deterministic 80/20 train/test split, stratified by class."""
    dataset = samples.build_samples(read_table(spark, folder, "checkpoint_rows"))
    return splits.stratified_split(dataset).select("row_id", TARGET_COLUMN, "split")


def cv_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each sample to one of five stratified, unshuffled cross-validation folds."""
    dataset = samples.build_samples(read_table(spark, folder, "checkpoint_rows"))
    return splits.assign_folds(dataset).select("row_id", TARGET_COLUMN, "fold")
