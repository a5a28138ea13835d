"""Build training samples from each term's grades and encoded categories, with the next state as the target."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.domain import FEATURES, GRADES, STATE_COLUMN, TARGET_COLUMN
from termtrail.errors import InvalidInputError, require_columns
from termtrail.functions.numbers import finite_or_zero
from termtrail.operators.cohorts import build_student_histories
from termtrail.operators.histories import Histories
from termtrail.operators.measures import next_value, running_total
from termtrail.operators.skew import skew_aware_join
from termtrail.session import run_concurrently
from termtrail.sources.scratch import collect_bounded, materialize, stage

STATE_DIMENSION = "estado"
PROGRAM_DIMENSION = "programa"
NULL_CODE = -1
MAX_CLASSES = 10_000

REQUIRED_COLUMNS = ("id", "periodo", "programa", *GRADES, STATE_COLUMN)
SAMPLE_COLUMNS = (
    "row_id",
    "id",
    "periodo",
    *(feature.column for feature in FEATURES),
    TARGET_COLUMN,
)
TARGET_PERIOD = "target_periodo"
# Stored with the samples for reporting; not used as model features.
CONTEXT_COLUMNS = ("programa", STATE_COLUMN, TARGET_PERIOD)


@dataclass(frozen=True)
class Samples:
    """Stored samples, their encoding dictionary, and the size of each target class."""

    rows: DataFrame
    dictionary: DataFrame
    class_sizes: dict[str, int]

    @property
    def size(self) -> int:
        return sum(self.class_sizes.values())


def category_codes(checkpoint: DataFrame) -> DataFrame:
    """Build the encoding dictionary for states and programmes. Codes follow sort order, and null maps to -1."""
    values = F.create_map(
        F.lit(STATE_DIMENSION), STATE_COLUMN, F.lit(PROGRAM_DIMENSION), "programa"
    )
    counts = materialize(
        checkpoint.select(F.explode(values).alias("dimension", "value"))
        .groupBy("dimension", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    # Null sorts first and does not increment the count.
    running_non_null_count = running_total(F.col("value").isNotNull().cast("int"))
    ranked = (
        Histories.of(counts, ["dimension"], ["value"])
        .measure(rank=running_non_null_count)
        .rows
    )
    return ranked.select(
        "dimension",
        (F.col("rank") + NULL_CODE).cast("int").alias("code"),
        "value",
        "n_rows",
    )


def encode_names(
    df: DataFrame, dictionary: DataFrame, state: str, program: str
) -> DataFrame:
    """Label-encode the given state and programme columns. Null or unknown values get a null code."""
    for dimension, input_col, output_col in (
        (STATE_DIMENSION, state, "estado_actual_encoded"),
        (PROGRAM_DIMENSION, program, "programa_encoded"),
    ):
        lookup = (
            dictionary.where(F.col("dimension") == dimension)
            .select("value", "code")
            .toDF(input_col, output_col)
        )
        df = skew_aware_join(
            df.drop(output_col), materialize(lookup), [input_col], "left"
        )
    return df


def with_features(checkpoint: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the model's four feature columns to checkpoint rows, filling any nulls."""
    encoded = encode_names(checkpoint, dictionary, STATE_COLUMN, "programa")
    return encoded.withColumns(
        {grade: finite_or_zero(F.col(grade)) for grade in GRADES}
    ).fillna(NULL_CODE, ["estado_actual_encoded", "programa_encoded"])


def with_targets(checkpoint: DataFrame) -> DataFrame:
    """Add the state of the student's next row as the target, and drop rows with a null target."""
    require_columns(checkpoint, REQUIRED_COLUMNS, "training samples")
    targets = {
        TARGET_COLUMN: next_value(F.col(STATE_COLUMN)),
        TARGET_PERIOD: next_value(F.col("periodo")),
    }
    return (
        build_student_histories(checkpoint)
        .measure(**targets)
        .rows.dropna(subset=[TARGET_COLUMN])
    )


def build_samples(
    checkpoint: DataFrame, store: Callable[[DataFrame], DataFrame] = stage
) -> Samples:
    """Build the samples and persist them with ``store``. The dictionary also covers rows that yield no sample."""
    require_columns(checkpoint, REQUIRED_COLUMNS, "training samples")
    labelled, dictionary = run_concurrently(
        checkpoint.sparkSession,
        lambda: with_targets(checkpoint),
        lambda: materialize(category_codes(checkpoint)),
    )
    samples_df = store(
        with_features(labelled, dictionary).select(*SAMPLE_COLUMNS, *CONTEXT_COLUMNS)
    )
    class_sizes = dict(
        sorted(
            collect_bounded(
                samples_df.groupBy(TARGET_COLUMN).count(), MAX_CLASSES, "target classes"
            )
        )
    )
    if not class_sizes:
        raise InvalidInputError(
            "No samples. No transitions were found, as no row is followed by a row with a state"
        )
    return Samples(samples_df, dictionary, class_sizes)
