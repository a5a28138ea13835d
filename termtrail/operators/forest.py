"""Class-balanced Spark ML random forest that predicts a student's next state.

Distributed trees only split between quantile bins of a feature. Binning the grades beforehand makes many
samples identical, so they can be shuffled and evaluated as distinct rows with counts. The number of distinct rows
is bounded regardless of the number of students. Training itself always uses one row per sample.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.domain import FEATURES, GRADES, TARGET_COLUMN, Feature
from termtrail.errors import InvalidInputError
from termtrail.functions.lookups import (
    literal_array,
    lookup_by_index,
    index_of,
    translate,
)
from termtrail.functions.numbers import ratio_or_zero
from termtrail.operators.samples import MAX_CLASSES
from termtrail.session import run_concurrently
from termtrail.sources.scratch import cached, collect_bounded, stage

# Up to this many rows, scoring every row is faster than deduplicating first.
MAX_DIRECT_SCORING_ROWS = 400_000

_MAX_BROADCAST_PROBABILITIES = 8_000_000
# Spark seeds the bootstrap per partition, so the partition count must depend on the sample count, never on the
# hardware. A small fit uses up to ``_SMALL_FIT_TASKS`` tasks in total, and a large one as many as it needs.
_SMALL_FIT_TASKS = 8
_MIN_ROWS_PER_TASK = 2_000
_MAX_ROWS_PER_TASK = 250_000
# Spark adds the partition index to the seed, so the gap between subforest seeds must exceed any partition index.
_SEED_STRIDE = 1 << 32
# Beyond this depth, per-node overhead outweighs row processing. Deeper trees are trained as concurrent
# subforests, with node IDs cached to avoid recomputing each row's node at every level.
_SHALLOW_DEPTH = 5
MAX_SUBFORESTS = 4


@dataclass(frozen=True)
class ForestSettings:
    """``max_features`` is the number of features tried per split: a count, ``sqrt``, ``log2`` or ``all``."""

    n_trees: int = 150
    max_depth: int = 5
    max_features: str = "sqrt"
    min_samples_leaf: int = 5
    seed: int = 42
    max_bins: int = 64
    features: tuple[Feature, ...] = FEATURES

    def __post_init__(self) -> None:
        if min(self.n_trees, self.max_depth, self.min_samples_leaf) < 1:
            raise InvalidInputError(
                "The number of trees, their depth and the leaf size must be at least 1"
            )

    @property
    def columns(self) -> list[str]:
        return [feature.column for feature in self.features]

    @property
    def groves(self) -> list[ForestSettings]:
        """The settings of the independently seeded subforests that make up the forest."""
        n_subforests = min(
            self.n_trees, MAX_SUBFORESTS if self.max_depth > _SHALLOW_DEPTH else 1
        )
        sizes = [len(range(i, self.n_trees, n_subforests)) for i in range(n_subforests)]
        return [
            replace(self, n_trees=size, seed=self.seed + i * _SEED_STRIDE)
            for i, size in enumerate(sizes)
        ]


SHALLOW_FOREST = ForestSettings()
DEEP_FOREST = ForestSettings(n_trees=100, max_depth=10)


@dataclass(frozen=True)
class NextStateModel:
    """A fitted forest with the metadata needed for inference: class labels, grade bins and the code dictionary."""

    groves: tuple[RandomForestClassificationModel, ...]
    labels: tuple[str, ...]
    bin_edges: Mapping[str, Sequence[float]]
    dictionary: DataFrame
    settings: ForestSettings

    def predict(self, df: DataFrame, only: Column | None = None) -> DataFrame:
        """Add ``probabilities``, in the order of :attr:`labels`, and the most probable class as ``prediccion``.

        Rows that do not satisfy ``only`` get null predictions, and their feature values are ignored.
        """
        scored = self._score(self._with_inputs(df, only), self._inputs)
        return _mask_predictions(scored.drop(*self._inputs), only)

    def predict_stored(self, df: DataFrame, only: Column | None = None) -> DataFrame:
        """Like :meth:`predict`, for a materialised table. For large tables, score each distinct input only once.

        The predictions are joined back by broadcast. If they would be too large, every row is scored directly.
        """
        if df.count() <= MAX_DIRECT_SCORING_ROWS:
            return self.predict(df, only)
        binned = self._with_inputs(df, only)
        distinct_inputs = stage(binned.select(*self._inputs).distinct())
        if distinct_inputs.count() * len(self.labels) > _MAX_BROADCAST_PROBABILITIES:
            return self.predict(df, only)
        predictions = stage(
            self._score(
                _repartition_for_scoring(distinct_inputs, self._inputs), self._inputs
            )
        )
        return _mask_predictions(
            binned.join(F.broadcast(predictions), self._inputs).drop(*self._inputs),
            only,
        )

    def tally(
        self, sample_counts: DataFrame, group_by: Sequence[str] = ()
    ) -> DataFrame:
        """Sum sample counts into ``n`` by true and predicted class, scoring each distinct sample once."""
        binned_counts = _aggregate_binned_counts(
            sample_counts, self.bin_edges, [*group_by, *self.settings.columns]
        )
        return (
            self._score(
                _repartition_for_scoring(binned_counts, self.settings.columns),
                self.settings.columns,
            )
            .groupBy(
                *group_by,
                F.col(TARGET_COLUMN).alias("y_true"),
                F.col("prediccion").alias("y_pred"),
            )
            .agg(F.sum("count").alias("n"))
        )

    def feature_importances(self) -> dict[Feature, float]:
        """Return each feature's normalised mean decrease in impurity, or all zeros if no tree has a split."""
        totals = sum(
            subforest.featureImportances.toArray() * subforest.getNumTrees
            for subforest in self.groves
        )
        return dict(
            zip(self.settings.features, (totals / (totals.sum() or 1)).tolist())
        )

    def importances(self) -> DataFrame:
        """Return the feature importances as a DataFrame, with display names and ranks."""
        ranked = sorted(self.feature_importances().items(), key=lambda item: -item[1])
        table = {
            "feature": [feature.name for feature, _ in ranked],
            "display_name": [feature.display_name for feature, _ in ranked],
            "importance": [importance for _, importance in ranked],
            "rank": pa.array(range(1, len(ranked) + 1), pa.int32()),
        }
        return self.dictionary.sparkSession.createDataFrame(pa.table(table))

    @property
    def _inputs(self) -> list[str]:
        return [f"_{name}" for name in self.settings.columns]

    def _with_inputs(self, df: DataFrame, only: Column | None) -> DataFrame:
        """Add the binned features as new columns, using zeros as placeholder inputs for rows excluded by ``only``."""
        should_score = F.lit(True) if only is None else only
        inputs = {
            f"_{name}": F.when(should_score, F.col(name)).otherwise(0)
            for name in self.settings.columns
        }
        return _apply_bins(
            df.withColumns(inputs),
            {f"_{name}": edges for name, edges in self.bin_edges.items()},
        )

    def _score(self, binned: DataFrame, columns: Sequence[str]) -> DataFrame:
        vote_cols = [f"_votes_{n}" for n in range(len(self.groves))]
        scored = binned.withColumn("_features", _feature_vector(columns))
        for name, subforest in zip(vote_cols, self.groves):
            # A subforest's raw prediction is the sum of its trees' class distributions.
            scored = (
                subforest.transform(scored)
                .withColumn(name, vector_to_array(F.col("_raw")))
                .drop("_raw")
            )
        class_votes = [
            sum(F.col(name)[n] for name in vote_cols) for n in range(len(self.labels))
        ]
        argmax_position = F.array_position(
            "probabilities", F.array_max("probabilities")
        ).cast("int")
        return (
            scored.withColumn("_total", sum(class_votes))
            .withColumn(
                "probabilities",
                F.array(
                    *(ratio_or_zero(votes, F.col("_total")) for votes in class_votes)
                ),
            )
            .withColumn("prediccion", lookup_by_index(self.labels, argmax_position - 1))
            .drop("_features", "_total", *vote_cols)
        )


def count_samples(samples: DataFrame, *group_by: str) -> DataFrame:
    """Stage each distinct sample with its ``count``, so that training and evaluation do not rescan the samples."""
    return stage(
        samples.groupBy(
            *group_by, TARGET_COLUMN, *(feature.column for feature in FEATURES)
        ).count()
    )


def fit_forest(
    train: DataFrame, dictionary: DataFrame, settings: ForestSettings = SHALLOW_FOREST
) -> NextStateModel:
    """Fit a forest on sample counts, weighting them so that every class has the same total weight."""
    class_counts = dict(
        sorted(
            collect_bounded(
                train.groupBy(TARGET_COLUMN).sum("count"), MAX_CLASSES, "target classes"
            )
        )
    )
    if not class_counts:
        raise InvalidInputError("No samples are left for training")
    n_samples = sum(class_counts.values())
    labels = tuple(class_counts)
    weight = translate(
        F.col(TARGET_COLUMN),
        {
            label: n_samples / (len(class_counts) * n)
            for label, n in class_counts.items()
        },
    )
    edges = _compute_bin_edges(train, weight, settings)

    n_tasks = min(
        math.ceil(_SMALL_FIT_TASKS / len(settings.groves)),
        math.ceil(n_samples / _MIN_ROWS_PER_TASK),
    )
    n_tasks = max(n_tasks, math.ceil(n_samples / _MAX_ROWS_PER_TASK))
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(labels), 2)}}
    samples = _expand_counts(
        _aggregate_binned_counts(train, edges, settings.columns),
        settings.columns,
        n_tasks,
    ).select(
        index_of(F.col(TARGET_COLUMN), labels)
        .cast("double")
        .alias("label", metadata=label_metadata),
        weight.alias("weight"),
        _feature_vector(settings.columns).alias("_features"),
    )
    with cached(samples):
        subforests = run_concurrently(
            samples.sparkSession,
            *(partial(_build_classifier(s).fit, samples) for s in settings.groves),
        )
    return NextStateModel(tuple(subforests), labels, edges, dictionary, settings)


def _build_classifier(settings: ForestSettings) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        featureSubsetStrategy=str(settings.max_features),
        minInstancesPerNode=settings.min_samples_leaf,
        maxBins=settings.max_bins,
        seed=settings.seed,
        impurity="gini",
        bootstrap=True,
        cacheNodeIds=settings.max_depth > _SHALLOW_DEPTH,
        checkpointInterval=-1,
        featuresCol="_features",
        weightCol="weight",
        rawPredictionCol="_raw",
        probabilityCol="",
        predictionCol="",
    )


def _compute_bin_edges(
    train: DataFrame, weight: Column, settings: ForestSettings
) -> dict[str, list[float]]:
    """Compute exact class-weighted quantiles of each grade, after clamping and rounding to three decimals."""
    grade_cols = [name for name in settings.columns if name in GRADES]
    if not grade_cols:
        return {}
    levels = literal_array([n / settings.max_bins for n in range(1, settings.max_bins)])
    frequency = F.ceil(weight * 1000) * F.col("count")

    def to_thousandths(name: str) -> Column:
        return F.rint(F.greatest(F.least(name, F.lit(1000.0)), F.lit(-1000.0)) * 1000)

    quantiles = train.agg(
        *(F.percentile(to_thousandths(name), levels, frequency) for name in grade_cols)
    ).first()
    return {
        name: sorted({value / 1000 for value in values})
        for name, values in zip(grade_cols, quantiles)
    }


def _apply_bins(df: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Replace each column named in ``edges`` with its bin index."""
    for name, inner_edges in edges.items():
        bucketizer = Bucketizer(
            splits=[-math.inf, *inner_edges, math.inf], inputCol=name, outputCol="_bin"
        )
        df = (
            bucketizer.transform(df)
            .withColumn(name, F.col("_bin").cast("int"))
            .drop("_bin")
        )
    return df


def _aggregate_binned_counts(
    sample_counts: DataFrame,
    edges: Mapping[str, Sequence[float]],
    columns: Sequence[str],
) -> DataFrame:
    """Sum the counts of samples that are identical after binning."""
    return (
        _apply_bins(sample_counts, edges)
        .groupBy(TARGET_COLUMN, *columns)
        .agg(F.sum("count").alias("count"))
    )


def _expand_counts(
    binned_counts: DataFrame, columns: Sequence[str], n_tasks: int
) -> DataFrame:
    """Explode counts into one row per sample, salting and repartitioning first to spread the work across tasks.

    Deterministic partition contents and row order keep the fit reproducible, even if a lost partition is recomputed.
    """
    n_salts = F.least("count", F.lit(4 * n_tasks))
    salted = binned_counts.withColumn("share", F.explode(F.sequence(F.lit(1), n_salts)))
    partition_keys = [*reversed(columns), TARGET_COLUMN, "share"]
    repartitioned = salted.repartition(n_tasks, *partition_keys).sortWithinPartitions(
        *partition_keys
    )
    return repartitioned.withColumn(
        "sample", F.explode(F.sequence("share", "count", n_salts))
    )


def _repartition_for_scoring(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition to the default parallelism. Scoring is expensive per byte, so small inputs must not be coalesced."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)


def _mask_predictions(scored: DataFrame, only: Column | None) -> DataFrame:
    if only is None:
        return scored
    return scored.withColumns(
        {name: F.when(only, F.col(name)) for name in ("probabilities", "prediccion")}
    )


def _feature_vector(columns: Sequence[str]) -> Column:
    """Assemble a feature vector without metadata, so that the trees treat categorical codes as continuous."""
    return array_to_vector(F.array(*(F.col(name).cast("double") for name in columns)))
