"""Build dashboard tables from stored metrics documents of any schema version.

The input has ``report_id`` and the JSON string ``document``. Documents are parsed row by row without a shuffle.
Malformed documents produce no rows, and values of the wrong type are treated as missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termtrail.domain import FEATURES
from termtrail.functions import json_text
from termtrail.functions.evaluate_once import evaluate_once
from termtrail.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    as_integer,
    as_number,
    as_text,
    is_json,
    is_json_object,
    parse_object,
)
from termtrail.functions.lookups import translate
from termtrail.operators.evaluation import explode_matrix_cells

_SCORES_SCHEMA = """struct<
    accuracy_test: variant, accuracy: variant, precision_macro: variant, recall_macro: variant,
    n_muestras_test: variant, cross_val_mean: variant, cross_val_std: variant, cross_val_scores: array<variant>
>"""
_SCORE_SECTIONS_SCHEMA = f"validacion {_SCORES_SCHEMA}, resultado {_SCORES_SCHEMA}"
_PARAMETERS_SCHEMA = "struct<n_estimators: variant, max_depth: variant, max_features: variant, min_samples_leaf: variant>"
_CONFUSION_SCHEMA = (
    "struct<etiquetas: array<variant>, valores_absolutos: array<array<variant>>>"
)


def summary_metrics(documents: DataFrame) -> DataFrame:
    """Return one row per document with its main scores (0 if missing) and random forest hyperparameters."""
    validation = _validation_scores()
    result = F.coalesce("resultado", "validacion")
    hyperparameters = F.col("hiperparametros")

    def get_score(section: Column, *keys: str) -> Column:
        return F.coalesce(*(as_number(section[key]) for key in keys), F.lit(0.0)).alias(
            keys[0]
        )

    def get_int_param(key: str) -> Column:
        return as_integer(hyperparameters[key]).try_cast("int").alias(key)

    schema = f"{_SCORE_SECTIONS_SCHEMA}, hiperparametros {_PARAMETERS_SCHEMA}, reporte_clasificacion variant"
    return _members(documents, schema).select(
        "report_id",
        get_score(validation, "accuracy_test", "accuracy"),
        get_score(result, "precision_macro"),
        get_score(result, "recall_macro"),
        F.coalesce(as_integer(result["n_muestras_test"]), F.lit(0)).alias(
            "n_muestras_test"
        ),
        get_score(validation, "cross_val_mean"),
        get_score(validation, "cross_val_std"),
        get_int_param("n_estimators"),
        get_int_param("max_depth"),
        as_text(hyperparameters["max_features"]).alias("max_features"),
        get_int_param("min_samples_leaf"),
        F.coalesce(as_text(F.col("reporte_clasificacion")), F.lit("")).alias(
            "reporte_clasificacion"
        ),
    )


def fold_scores(documents: DataFrame) -> DataFrame:
    """Return one row per cross-validation score."""
    scores = F.posexplode(_validation_scores()["cross_val_scores"]).alias(
        "place", "score"
    )
    return (
        _members(documents, _SCORE_SECTIONS_SCHEMA)
        .select("report_id", scores)
        .select(
            "report_id",
            (F.col("place") + 1).alias("fold"),
            as_number(F.col("score")).alias("score"),
        )
    )


def importances(documents: DataFrame) -> DataFrame:
    """Return one row per feature with a numeric importance, ranked in ascending order of importance."""
    entries = F.transform(
        F.map_entries("importancias_features"),
        lambda entry, index: F.struct(
            entry["key"].alias("feature"),
            index,
            as_number(entry["value"]).alias("value"),
        ),
    )
    # Keep the last entry per key. Entries are sorted by feature and index, so comparing with the next key is enough.
    deduplicated = F.filter(
        "entries",
        lambda entry, i: ~entry["feature"].eqNullSafe(
            F.get("entries", i + 1)["feature"]
        )
        & entry["value"].isNotNull(),
    )
    ranked = F.sort_array(
        F.transform(
            deduplicated,
            lambda entry: F.struct(
                entry["value"].alias("value"), entry["feature"].alias("feature")
            ),
        )
    )
    feature = F.col("entry.feature")
    return (
        _members(documents, "importancias_features map<string, variant>")
        .withColumn("entries", F.sort_array(entries))
        .select("report_id", F.posexplode(ranked).alias("place", "entry"))
        .select(
            "report_id",
            feature,
            F.coalesce(
                translate(feature, {f.name: f.display_name for f in FEATURES}), feature
            ).alias("display_name"),
            F.col("entry.value").alias("importance"),
            (F.col("place") + 1).alias("position"),
        )
    )


def confusion_cells(documents: DataFrame) -> DataFrame:
    """Explode every well-formed, square confusion matrix into labelled cells."""
    section = F.col("matriz_confusion")
    counts = F.transform(
        section["valores_absolutos"],
        lambda row: F.transform(row, lambda n: as_integer(n)),
    )
    matrices = _members(documents, f"matriz_confusion {_CONFUSION_SCHEMA}").select(
        "report_id",
        F.transform(section["etiquetas"], as_text).alias("labels"),
        evaluate_once(counts).alias("matrix"),
    )

    def is_complete(values: Column) -> Column:
        return (F.array_size(values) == F.array_size("labels")) & F.forall(
            values, lambda value: value.isNotNull()
        )

    is_well_formed = (
        is_complete(F.col("labels"))
        & is_complete(F.col("matrix"))
        & F.forall("matrix", is_complete)
    )
    return explode_matrix_cells(matrices.where(is_well_formed), "report_id")


def _members(documents: DataFrame, schema: str) -> DataFrame:
    """Parse the top-level fields in ``schema`` from each document that is a single valid JSON object.

    Only the rare documents flagged as corrupt by the first parse are parsed again, one leaf field at a time.
    """
    document = F.col("document")
    valid_documents = documents.where(is_json_object(document) & is_json(document))
    parse_failed = F.col("direct")[CORRUPT_RECORD_COLUMN].isNotNull()
    fallback_fields = json_text.leaves_as_variants(
        F.col("texts"), StructType.fromDDL(schema)
    )
    return (
        valid_documents.withColumn(
            "direct",
            evaluate_once(
                parse_object(document, f"{schema}, {CORRUPT_RECORD_COLUMN} string")
            ),
        )
        .withColumn(
            "texts",
            evaluate_once(
                F.when(parse_failed, json_text.parse_leaf_texts(document, schema))
            ),
        )
        .withColumn(
            "members",
            evaluate_once(
                F.when(parse_failed, fallback_fields).otherwise(
                    F.col("direct").dropFields(CORRUPT_RECORD_COLUMN)
                )
            ),
        )
        .select("report_id", "members.*")
    )


def _validation_scores() -> Column:
    """Return the validation scores, falling back to the results section used by older schemas."""
    return F.coalesce("validacion", "resultado")
