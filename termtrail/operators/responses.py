"""Format predictions for advisors: resolve class labels, then round and rank the probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.domain import MODEL_NAME, SERVED_STATES
from termtrail.functions.lookups import normalized_index_of, lookup_by_index, index_of

ACCEPTED = "ok"
PROBABILITY_DECIMALS = 4
N_TOP_STATES = 3


def with_ranking(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add the response fields derived from ``prediccion`` and ``probabilities`` (ordered like ``labels``).

    ``certeza`` is the predicted class's probability, and ``probabilidades`` lists all classes by descending
    rounded probability, with ties broken by label order. Both are null for rows without a prediction.
    """

    def get_rounded_probability(index: Column | int) -> Column:
        return F.round(F.get("probabilities", index), PROBABILITY_DECIMALS)

    entries = [
        F.struct(
            get_rounded_probability(index).alias("prob"),
            F.lit(-index).alias("precedence"),
            F.lit(label).alias("label"),
        )
        for index, label in enumerate(labels)
    ]
    ranked = F.when(
        F.col("prediccion").isNotNull(), F.sort_array(F.array(*entries), asc=False)
    )
    label_probabilities = F.arrays_zip("_ranked.label", "_ranked.prob").cast(
        "array<struct<label: string, prob: double>>"
    )
    confidence = get_rounded_probability(index_of(F.col("prediccion"), labels))
    return (
        scored.withColumn("_ranked", ranked)
        .withColumns({"certeza": confidence, "probabilidades": label_probabilities})
        .drop("_ranked")
    )


def format_outputs(
    outputs: DataFrame, labels: Sequence[str] = SERVED_STATES
) -> DataFrame:
    """Build responses from raw model outputs, resolving the class from ``raw_index`` or, if null, ``raw_label``."""
    label = lookup_by_index(
        labels, F.coalesce("raw_index", normalized_index_of(F.col("raw_label"), labels))
    )
    in_range = F.array(
        *(F.get("probabilities", index).between(0, 1) for index in range(len(labels)))
    )
    outcome = (
        F.when(F.col("label").isNull(), "unknown_class")
        .when(in_range == F.array_repeat(F.lit(True), len(labels)), ACCEPTED)
        .otherwise("bad_probabilities")
    )
    resolved = (
        outputs.withColumn("label", label)
        .withColumn("outcome", outcome)
        .withColumn("prediccion", F.when(F.col("outcome") == ACCEPTED, F.col("label")))
    )
    return with_ranking(resolved, labels).select(
        "output_id", "outcome", "prediccion", "certeza", "probabilidades"
    )


def response_bodies(responses: DataFrame, key_col: str) -> DataFrame:
    """Serialize each response to the JSON body that prediction service clients expect, or to an error object."""
    ranking = F.map_from_entries("probabilidades").alias("probabilidades")
    success_body = F.to_json(
        F.struct("prediccion", "certeza", ranking, F.lit(MODEL_NAME).alias("modelo"))
    )
    error_body = F.to_json(F.struct(F.col("outcome").alias("error")))
    return responses.select(
        key_col,
        F.when(F.col("outcome") == ACCEPTED, success_body)
        .otherwise(error_body)
        .alias("body"),
    )


def top_states(
    responses: DataFrame, key_col: str, top_n: int = N_TOP_STATES
) -> DataFrame:
    """Return the ``top_n`` most probable states per response, with rank labels, bar lengths and percentages."""
    rank = F.col("place") + 1
    probability = F.col("entry.prob")
    exact_percent = probability.cast("decimal(5, 4)") * 100
    return responses.select(
        key_col,
        F.posexplode(F.slice("probabilidades", 1, top_n)).alias("place", "entry"),
    ).select(
        key_col,
        rank.alias("rank"),
        F.concat(F.lit("#"), rank).alias("rank_label"),
        "entry.*",
        (probability * 100).cast("int").alias("bar_percent"),
        F.concat(F.round(exact_percent, 1).cast("string"), F.lit("%")).alias(
            "percent_text"
        ),
    )
