"""Rank active students by risk of probation or exclusion next term and compute the grades they need."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.domain import (
    ACTIVE_STATES,
    CONTINUING,
    FEATURES,
    GRADES,
    RISK_STATES,
    STATE_COLUMN,
)
from termtrail.operators.cohorts import get_latest_records
from termtrail.operators.forest import NextStateModel
from termtrail.operators.histories import Histories
from termtrail.operators.measures import row_number
from termtrail.operators.samples import REQUIRED_COLUMNS, with_features
from termtrail.operators.skew import skew_aware_join
from termtrail.sources.scratch import stage

# The dashboard's grade sliders run from 0 to 5 in steps of 0.1.
_TOP_TENTH = 50


def rank_by_risk(checkpoint: DataFrame, model: NextStateModel) -> DataFrame:
    """Score each active student's latest term and rank students within each programme by descending risk."""
    probabilities = F.col("probabilities")
    risk = sum(
        (
            probabilities[i]
            for i, label in enumerate(model.labels)
            if label in RISK_STATES
        ),
        F.lit(0.0),
    )
    scored = model.predict(_active_students(checkpoint, model)).select(
        "id",
        "periodo",
        "programa",
        F.col(STATE_COLUMN).alias("state"),
        "prediccion",
        F.array_max(probabilities).alias("certeza"),
        F.least(risk, F.lit(1.0)).alias("risk"),
    )
    by_program = Histories.of(
        stage(scored).withColumn("safety", -F.col("risk")),
        ["programa"],
        ["safety", "id"],
    )
    return by_program.measure(risk_rank=row_number()).rows.drop("safety")


def minimum_required_grades(checkpoint: DataFrame, model: NextStateModel) -> DataFrame:
    """For each active student and grade, find the lowest value at and above which the model predicts good standing.

    The result is null if good standing is not predicted at 5.0. The grade sweep runs once per distinct
    combination of the other features, rather than once per student.
    """
    students = stage(
        model.predict(_active_students(checkpoint, model)).drop("probabilities")
    )
    result = students
    for grade in GRADES:
        other_features = [
            feature.column for feature in FEATURES if feature.column != grade
        ]
        tenth = F.col("tenth")
        grid = stage(students.select(*other_features).distinct())
        grid = grid.withColumn(
            "tenth", F.explode(F.sequence(F.lit(0), F.lit(_TOP_TENTH)))
        )
        min_tenths = F.max(
            F.when(F.col("prediccion") == CONTINUING, 0).otherwise(tenth + 1)
        )
        min_grade = F.when(min_tenths <= _TOP_TENTH, min_tenths / 10).alias(
            f"needed_{grade}"
        )
        min_grades = (
            model.predict_stored(grid.withColumn(grade, tenth / 10))
            .groupBy(*other_features)
            .agg(min_grade)
        )
        result = skew_aware_join(result, stage(min_grades), other_features, "left")
    state = F.col(STATE_COLUMN).alias("state")
    return result.select(
        "id",
        "periodo",
        "programa",
        state,
        *GRADES,
        "prediccion",
        *(f"needed_{g}" for g in GRADES),
    )


def _active_students(checkpoint: DataFrame, model: NextStateModel) -> DataFrame:
    active = get_latest_records(checkpoint.select("row_id", *REQUIRED_COLUMNS)).where(
        F.col(STATE_COLUMN).isin(*ACTIVE_STATES)
    )
    return with_features(active, model.dictionary)
