"""Validate JSON prediction requests, parse them into typed features, score them and measure grade drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrail.domain import CODE_FEATURES, FEATURES, GRADE_FEATURES, GRADES
from termtrail.errors import require_columns
from termtrail.functions import json_text
from termtrail.functions.evaluate_once import evaluate_once
from termtrail.functions.json_text import as_integer, as_number, is_json, is_json_object
from termtrail.functions.lookups import literal_array
from termtrail.functions.numbers import finite_or_zero, is_finite, ratio_or_zero
from termtrail.operators.forest import NextStateModel
from termtrail.operators.responses import ACCEPTED, with_ranking

PREFLIGHT = "preflight"
# HTTP response status codes.
ANSWERED, REFUSED = 200, 400
BANDS_PER_POINT = 2
N_GRADE_BANDS = 10
VALIDATED_COLUMNS = (
    "request_id",
    "outcome",
    "detail",
    *(feature.column for feature in FEATURES),
)
_FIELDS = [feature.name for feature in FEATURES]


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Validate and deduplicate requests, adding ``n_deliveries``. Only rejected requests keep their body.

    Redeliveries are identical rows, so they are partially aggregated before the shuffle.
    """
    validated = validate_requests(deliveries).withColumn(
        "body", F.when(_is_rejected(), F.col("body"))
    )
    return validated.groupBy(*validated.columns).agg(F.count("*").alias("n_deliveries"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``outcome``, plus the error ``detail`` if rejected or the four features if accepted."""
    require_columns(
        requests, ("request_id", "http_method", "body"), "validating requests"
    )
    body, fields = F.col("body"), F.col("_fields")
    format_error = (
        F.when(F.col("http_method") == "OPTIONS", PREFLIGHT)
        .when(body.isNotNull() & ~is_json(body), "bad_json")
        .when(body.isNull() | ~is_json_object(body), "not_object")
    )
    numeric_fields = [
        as_number(fields[name], booleans=True).alias(name) for name in _FIELDS
    ]
    feature_values = {f.column: F.col("_numbers")[f.name] for f in GRADE_FEATURES}
    feature_values |= {
        f.column: as_integer(fields[f.name], F.col("_numbers")[f.name])
        for f in CODE_FEATURES
    }
    typed_df = (
        _with_parsed_fields(requests.withColumn("_fault", format_error))
        .withColumn("_numbers", evaluate_once(F.struct(*numeric_fields)))
        .withColumns(feature_values)
    )

    # The validation error is an array of the outcome and optional detail, or null for an accepted request.
    missing_fields = F.concat_ws(
        ", ", *(F.when(fields[name].isNull(), name) for name in _FIELDS)
    )
    validation_error = F.when(F.col("_fault").isNotNull(), F.array("_fault"))
    validation_error = validation_error.when(
        missing_fields != "", F.array(F.lit("missing_fields"), missing_fields)
    )
    for name in _FIELDS:
        validation_error = validation_error.when(
            ~is_finite(F.col("_numbers")[name]), literal_array(["not_numeric", name])
        )
    for feature in CODE_FEATURES:
        validation_error = validation_error.when(
            F.col(feature.column).isNull(), literal_array(["not_integer", feature.name])
        )

    outcome = F.coalesce(F.get("_verdict", 0), F.lit(ACCEPTED))
    return typed_df.withColumn("_verdict", evaluate_once(validation_error)).select(
        *requests.columns,
        outcome.alias("outcome"),
        F.get("_verdict", 1).alias("detail"),
        *(
            F.when(outcome == ACCEPTED, F.col(name)).alias(name)
            for name in feature_values
        ),
    )


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests as received, with the rejection reason and detail."""
    rejected = validated.where(_is_rejected()).withColumnRenamed("outcome", "reason")
    return rejected.drop(*(feature.column for feature in FEATURES))


def score_requests(
    validated: DataFrame,
    model: NextStateModel,
    passthrough_cols: Sequence[str] = ("request_id", "outcome"),
) -> DataFrame:
    """Build a response for every stored, validated request. Accepted requests are scored without re-encoding."""
    scored = with_ranking(
        model.predict_stored(validated, only=F.col("outcome") == ACCEPTED), model.labels
    )
    status_code = (
        F.when(_is_rejected(), REFUSED).otherwise(ANSWERED).alias("status_code")
    )
    return scored.select(
        *passthrough_cols, status_code, "prediccion", "certeza", "probabilidades"
    )


def grade_drift(validated: DataFrame, samples: DataFrame) -> DataFrame:
    """Build histograms of both grades, in half-point bins, for the accepted requests and the training samples."""

    def build_histogram(df: DataFrame, count_col: str) -> DataFrame:
        bins = F.map_from_arrays(
            F.lit(list(GRADES)),
            F.array(*(_grade_band(F.col(grade)) for grade in GRADES)),
        )
        binned = df.select(F.explode(bins).alias("feature", "band"))
        return binned.groupBy("feature", "band").agg(F.count("*").alias(count_col))

    def normalize_counts(count_col: str) -> Column:
        return ratio_or_zero(
            F.col(count_col), F.sum(count_col).over(Window.partitionBy("feature"))
        )

    all_bins = samples.sparkSession.range(N_GRADE_BANDS, numPartitions=1).select(
        F.explode(F.lit(list(GRADES))).alias("feature"),
        F.col("id").cast("int").alias("band"),
    )
    accepted = validated.where(F.col("outcome") == ACCEPTED)
    return (
        all_bins.unionByName(
            build_histogram(accepted, "n_requests"), allowMissingColumns=True
        )
        .unionByName(build_histogram(samples, "n_samples"), allowMissingColumns=True)
        .groupBy("feature", "band")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("n_requests", "n_samples")
            )
        )
        .withColumns(
            {
                "request_share": normalize_counts("n_requests"),
                "sample_share": normalize_counts("n_samples"),
            }
        )
    )


def _with_parsed_fields(requests: DataFrame) -> DataFrame:
    """Add ``_fields``, a struct with a variant for each expected field in a well-formed body.

    Schema-based parsing is fast, but fails when a field contains an object with duplicate keys. Only those rare
    bodies fall back to entry-by-entry parsing.
    """
    body = F.col("body")
    parsed = F.col("_by_schema")
    entries = F.col("_members")
    schema = ", ".join(
        [
            *(f"{name} variant" for name in _FIELDS),
            f"{json_text.CORRUPT_RECORD_COLUMN} string",
        ]
    )
    fallback_fields = F.struct(
        *(json_text.get_last_value(entries, name).alias(name) for name in _FIELDS)
    )
    fields = F.when(
        entries.isNull(), parsed.dropFields(json_text.CORRUPT_RECORD_COLUMN)
    ).otherwise(fallback_fields)
    return (
        requests.withColumn(
            "_by_schema",
            F.when(F.col("_fault").isNull(), json_text.parse_object(body, schema)),
        )
        .withColumn(
            "_members",
            F.when(
                parsed[json_text.CORRUPT_RECORD_COLUMN].isNotNull(),
                json_text.parse_object_entries(body),
            ),
        )
        .withColumn("_fields", evaluate_once(fields))
    )


def _is_rejected() -> Column:
    return ~F.col("outcome").isin(ACCEPTED, PREFLIGHT)


def _grade_band(grade: Column) -> Column:
    scaled = finite_or_zero(grade) * BANDS_PER_POINT
    return F.greatest(F.least(scaled, F.lit(N_GRADE_BANDS - 1)), F.lit(0)).cast("int")
