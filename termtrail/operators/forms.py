"""Validate, encode and score advisors' forms, which specify a programme and a state by name rather than code."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrail.domain import FEATURES, GRADES, SERVED_STATES
from termtrail.errors import require_columns
from termtrail.functions.lookups import normalized_index_of
from termtrail.functions.numbers import is_finite, truncate_to_bigint
from termtrail.functions.text import strip
from termtrail.operators.forest import NextStateModel
from termtrail.operators.histories import Histories
from termtrail.operators.measures import row_number
from termtrail.operators.responses import ACCEPTED, N_TOP_STATES, with_ranking
from termtrail.operators.samples import PROGRAM_DIMENSION, STATE_DIMENSION, encode_names
from termtrail.sources.scratch import materialize

_VALIDATED_COLUMNS = ("form_id", "outcome", "programa_encoded", "estado_actual_encoded")


def menu_codes(program_menu: DataFrame) -> DataFrame:
    """Build the dashboard's code dictionary, encoding each programme and state as its 0-based menu index."""
    menu = materialize(
        program_menu.select(
            F.lit(PROGRAM_DIMENSION).alias("dimension"), "menu_order", "programa"
        )
    )
    numbered_menu = (
        Histories.of(menu, ["dimension"], ["menu_order", "programa"])
        .measure(place=row_number())
        .rows
    )
    programs = numbered_menu.select(
        "dimension",
        F.col("programa").alias("value"),
        (F.col("place") - 1).cast("int").alias("code"),
    )
    states = pa.table(
        {
            "value": SERVED_STATES,
            "code": pa.array(range(len(SERVED_STATES)), pa.int32()),
        }
    )
    return programs.unionByName(
        menu.sparkSession.createDataFrame(states).withColumn(
            "dimension", F.lit(STATE_DIMENSION)
        )
    )


def validate_forms(forms: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add each form's codes and validation ``outcome``. Names must match the dictionary exactly."""
    require_columns(
        forms, ("form_id", "carrera", "estado_actual", *GRADES), "checking forms"
    )
    outcome = (
        F.when(F.col("programa_encoded").isNull(), "unknown_program")
        .when(F.col("estado_actual_encoded").isNull(), "unknown_state")
        .when(~is_finite(F.col("ppp")) | ~is_finite(F.col("ppa")), "bad_grade")
        .otherwise(ACCEPTED)
    )
    return encode_names(
        forms, dictionary, state="estado_actual", program="carrera"
    ).withColumn("outcome", outcome)


def rejected_forms(validated_forms: DataFrame) -> DataFrame:
    return validated_forms.where(F.col("outcome") != ACCEPTED).withColumnRenamed(
        "outcome", "reason"
    )


def form_payloads(validated_forms: DataFrame) -> DataFrame:
    """Serialise each accepted form as the JSON body of a prediction request."""
    body = F.to_json(
        F.struct(*(F.col(feature.column).alias(feature.name) for feature in FEATURES))
    )
    return validated_forms.select(
        *_VALIDATED_COLUMNS, F.when(F.col("outcome") == ACCEPTED, body).alias("payload")
    )


def predict_forms(validated_forms: DataFrame, model: NextStateModel) -> DataFrame:
    """Predict the top next states for each accepted form. Forms must be encoded with the model's dictionary."""
    scored = with_ranking(
        model.predict_stored(validated_forms, only=F.col("outcome") == ACCEPTED),
        model.labels,
    )
    return scored.select(
        *_VALIDATED_COLUMNS,
        "prediccion",
        "certeza",
        F.slice("probabilidades", 1, N_TOP_STATES).alias("top3")
    )


def parse_state_codes(forms: DataFrame) -> DataFrame:
    """Parse free-text states as numeric codes, falling back to names. ``source`` records the method or a rejection."""
    text = F.col("text")
    parsed = forms.withColumn("text", strip(F.col("estado_actual"))).withColumns(
        {
            "number": truncate_to_bigint(text),
            "label": normalized_index_of(text, SERVED_STATES),
        }
    )
    source = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in ("number", "label")),
        F.lit("rejected")
    )
    return parsed.select(
        "form_id", F.coalesce("number", "label").alias("code"), source.alias("source")
    )


def code_drift(
    serving_dictionary: DataFrame, fitted_dictionary: DataFrame
) -> DataFrame:
    """Compare dashboard codes with a fitted dictionary. A shifted code is silently scored as the wrong category."""
    serving_code = F.col("serving_code")
    fitted_code = F.col("fitted_code")
    status = (
        F.when(serving_code.isNull(), "not_served")
        .when(fitted_code.isNull(), "not_fitted")
        .when(serving_code == fitted_code, "same")
        .otherwise("shifted")
    )
    fitted_entries = fitted_dictionary.dropna(subset=["value"]).withColumnRenamed(
        "code", "fitted_code"
    )
    return (
        serving_dictionary.withColumnRenamed("code", "serving_code")
        .join(fitted_entries, ["dimension", "value"], "full")
        .select(
            "dimension",
            "value",
            serving_code,
            fitted_code,
            status.alias("status"),
            "n_rows",
        )
        .fillna(0, ["n_rows"])
    )
