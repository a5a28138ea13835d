"""Data quality reports for a batch of raw term records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from termtrail.domain import GRADES, Thresholds
from termtrail.functions.grades import grades_equal
from termtrail.functions.numbers import nan_to_null
from termtrail.operators.cleaning import (
    CLEAN_COLUMNS,
    STUDENT_KEY,
    TERM_ORDER,
    clean_program,
    forward_fill_grades,
    build_term_histories,
)
from termtrail.operators.histories import Histories
from termtrail.operators.measures import last_non_null, previous_value
from termtrail.sources.scratch import materialize

PERCENTILES = (5, 25, 50, 75, 95)
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def preview(typed_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` cleaned records, ordered by student and term.

    Grades are only forward-filled, so these rows can be cleaned on their own without shuffling the table.
    """
    sort_cols = (*STUDENT_KEY, *TERM_ORDER)
    head = forward_fill_grades(
        build_term_histories(materialize(typed_df.orderBy(*sort_cols).limit(limit)))
    ).rows
    return head.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("position"),
        *CLEAN_COLUMNS,
    )


def missing_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count null or NaN values per group and column. An empty table reports 0 percent missing."""

    def is_missing(name: str) -> Column:
        is_float = isinstance(df.schema[name].dataType, DoubleType | FloatType)
        return (nan_to_null(F.col(name)) if is_float else F.col(name)).isNull()

    missing_counts = F.array(*(F.count_if(is_missing(name)) for name in columns))
    return (
        df.groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.map_from_arrays(F.lit(list(columns)), missing_counts).alias("missing"),
        )
        .select(*by, "n_rows", F.explode("missing").alias("column_name", "n_missing"))
        .select(*by, "column_name", "n_rows", "n_missing")
        .withColumn(
            "missing_percent", 100 * F.col("n_missing") / F.greatest("n_rows", F.lit(1))
        )
    )


def imputation_audit(cleaned: Histories) -> DataFrame:
    """Count observed, forward-filled and zero-filled values per programme and grade, with the longest forward fill."""
    last_observed_steps = {
        f"{grade}_at": last_non_null(F.when(F.col(f"{grade}_given"), F.col("step")))
        for grade in GRADES
    }
    fill_distances = [
        F.struct(
            F.lit(grade).alias("grade"),
            (F.col("step") - F.col(f"{grade}_at")).alias("distance"),
        )
        for grade in GRADES
    ]
    distance = F.col("distance")
    return (
        cleaned.measure(**last_observed_steps)
        .rows.select("programa", F.inline(F.array(*fill_distances)))
        .groupBy("programa", "grade")
        .agg(
            F.count_if(distance == 0).alias("n_given"),
            F.count_if(distance > 0).alias("n_carried"),
            F.count_if(distance.isNull()).alias("n_zeroed"),
            F.coalesce(F.max(distance), F.lit(0)).alias("max_carry"),
        )
    )


def repeated_periods(typed_df: DataFrame) -> DataFrame:
    """Find terms in which a student has multiple records, and classify them as duplicates or conflicts."""

    def has_conflicting_values(grade: str) -> Column:
        value = F.coalesce(grade, F.lit(float("nan")))
        return F.min(value) != F.max(value)

    per_program = typed_df.groupBy("id", "periodo", "programa").agg(
        F.count("*").alias("n"),
        F.min("record_id").alias("first"),
        (has_conflicting_values("ppp") | has_conflicting_values("ppa")).alias("varies"),
    )
    duplicate_kind = (
        F.when(F.count("*") > 1, "several_programs")
        .when(F.bool_or("varies"), "conflicting_grades")
        .otherwise("copies")
    )
    return (
        per_program.groupBy("id", "periodo")
        .agg(
            F.sum("n").alias("n_records"),
            F.count("*").alias("n_programs"),
            F.min("first").alias("first_record_id"),
            duplicate_kind.alias("kind"),
        )
        .where(F.col("n_records") > 1)
    )


def implausible_cumulative_grades(
    typed_histories: Histories, tolerance: float = 0.015
) -> DataFrame:
    """Find records whose cumulative grade is not between the previous cumulative grade and the current term grade.

    A weighted mean of the two must fall in that range. ``reason`` gives the first benign explanation that applies: the
    previous row belongs to another student with the all-zero placeholder id (``shared_id``), is from the ``same_term``,
    or precedes a ``skipped_term``. Records marked ``unexplained`` probably have a typo in one of the three grades.
    ``tolerance`` allows for rounding to two decimals. Records missing any of the three grades are excluded.
    """
    term_index = F.floor(F.col("periodo") / 10) * 2 + F.col("periodo") % 10
    lagged = typed_histories.measure(
        previous_ppa=previous_value(F.col("ppa")),
        previous_term=previous_value(term_index),
    )
    excess_above = F.col("ppa") - F.greatest("previous_ppa", "ppp")
    excess_below = F.least("previous_ppa", "ppp") - F.col("ppa")
    reason = (
        F.when(F.col("id").rlike(r"\A0+\z"), "shared_id")
        .when(term_index == F.col("previous_term"), "same_term")
        .when(term_index > F.col("previous_term") + 1, "skipped_term")
        .otherwise("unexplained")
    )
    df = lagged.rows.dropna(subset=["previous_ppa", *GRADES])
    df = df.withColumns(
        {
            "excess": nan_to_null(F.greatest(excess_above, excess_below)),
            "reason": reason,
        }
    )
    report = df.select(
        "record_id", "id", "periodo", "previous_ppa", *GRADES, "excess", "reason"
    )
    return report.where(F.col("excess") > tolerance)


def proxy_grades(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flag groups where the term grade always equals the cumulative grade, which makes probation unreachable."""
    return (
        cleaned.groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(grades_equal(F.col("ppp"), F.col("ppa"))).alias("n_equal"),
        )
        .withColumn("is_proxy", F.col("n_equal") == F.col("n_rows"))
    )


def student_counts(typed_df: DataFrame) -> DataFrame:
    """Count records and approximate distinct students by programme, by term, by both and overall.

    Each record is added to one HyperLogLog sketch. Subtotals and the grand total merge those sketches.
    """
    sketches = typed_df.groupBy("programa", "periodo").agg(
        F.count("*").alias("n"), F.hll_sketch_agg("id", _SKETCH_BITS).alias("sketch")
    )
    aggregations = (
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_students"),
    )
    grouping_sets = [("programa", "periodo"), ("programa",), ("periodo",)]
    # Compute the grand total separately because a cube would omit that row for empty input.
    subtotals = sketches.groupingSets(grouping_sets, "programa", "periodo").agg(
        *aggregations
    )
    return subtotals.unionByName(sketches.agg(*aggregations), allowMissingColumns=True)


def grade_quantiles(
    aligned_df: DataFrame,
    thresholds: Thresholds = Thresholds(),
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles of observed grades per programme, with the exact count of failing grades."""
    summaries = []
    for grade, threshold in zip(GRADES, (thresholds.ppp, thresholds.ppa)):
        value = nan_to_null(F.col(grade).cast("double"))
        summaries.append(
            F.struct(
                F.lit(grade).alias("grade"),
                F.count(value).alias("n_values"),
                F.count_if(value < threshold).alias("n_below"),
                F.percentile_approx(
                    value, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
                ).alias("values"),
            )
        )
    return (
        aligned_df.groupBy(clean_program(F.col("programa")).alias("programa"))
        .agg(F.array(*summaries).alias("summaries"))
        .select("programa", F.inline("summaries"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "values")).alias(
                "percentile", "value"
            ),
        )
        .select("programa", "grade", "percentile", "n_values", "n_below", "value")
    )
