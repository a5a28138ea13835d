"""Exact deduplication that resolves the largest duplicate groups before the shuffle.

A Misra-Gries sketch of the texts' SHA-256 digests finds candidate heavy hitters. An exact count confirms them and
selects a canonical row for each. That table, bounded by the sketch size, is broadcast, so duplicates in those groups
are handled map-side. All other rows are shuffled by digest, with no large groups left to cause skew.

Texts must match exactly; null is treated as empty. The row with the largest ``doc_id`` is kept, with null ids
ranked lowest. If several rows share that id and text, exactly one is kept. Only SQL functions are used.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtrail.errors import InvalidInputError, require_columns
from termtrail.functions.evaluate_once import evaluate_once
from termtrail.llm.columns import text_or_empty, tie_breaker, unwrap_rows, wrap_rows
from termtrail.sources.scratch import stage, stage_result

# Enough counters to detect every digest in at least 0.05% of rows, while keeping the broadcast table under 2 MB.
COUNTERS = 10_000
MAX_COUNTERS = 100_000
_PARTITIONS_PER_SUMMARY = 128


def mark_exact_duplicates(docs: DataFrame, n_counters: int = COUNTERS) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are read once and never shuffled. Empty input returns no rows; extra columns are ignored.
    """
    digests = stage(
        _compute_digests(docs).withColumn("row", F.monotonically_increasing_id())
    )
    sort_key = F.struct("doc_id", "row")
    hot_groups = _filter_heavy_hitters(digests, n_counters).groupBy("text_sha256")
    canonical = stage(
        hot_groups.agg(
            F.max(sort_key).alias("winner"), F.count("*").alias("group_size")
        ).where("group_size > 1")
    )

    window = Window.partitionBy("text_sha256")
    hot_rows = digests.join(F.broadcast(canonical), "text_sha256")
    remaining_rows = digests.join(
        F.broadcast(canonical), "text_sha256", "left_anti"
    ).withColumns(
        {
            "winner": F.max(sort_key).over(window),
            "group_size": F.count("*").over(window),
        }
    )
    return hot_rows.unionByName(remaining_rows).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, n_counters: int = COUNTERS) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` marks as kept, with all columns unchanged."""

    def find_canonical_ids() -> DataFrame:
        hot_groups = _filter_heavy_hitters(
            stage(_compute_digests(docs)), n_counters
        ).groupBy("text_sha256")
        return hot_groups.agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        ).where("group_size > 1")

    canonical = stage_result(docs.sparkSession, find_canonical_ids)
    wrapped = wrap_rows(docs, ["doc_id", "text"], "exact deduplication")
    candidates = (
        wrapped.withColumn("text_sha256", evaluate_once(F.sha2(text_or_empty(), 256)))
        .join(F.broadcast(canonical), "text_sha256", "left")
        .where(
            F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))
        )
    )
    # Spark applies the window group limit before and after the shuffle, so each task emits a repeated row only once.
    window = Window.partitionBy("text_sha256").orderBy(
        F.desc_nulls_last("doc_id"), "has_no_text", "tie"
    )
    with_sort_keys = candidates.withColumns(
        {"has_no_text": F.isnull("text"), "tie": tie_breaker(wrapped, "doc_id", "text")}
    )
    return unwrap_rows(
        with_sort_keys.withColumn("place", F.row_number().over(window)).where(
            "place = 1"
        )
    )


def find_frequent_digests(digests: DataFrame, n_counters: int) -> DataFrame:
    """Return up to ``n_counters`` ``text_sha256`` values, including all with frequency at least ``5 / n_counters``.

    ``approx_top_k`` is Spark's Misra-Gries sketch. Each task builds one, and sketches from adjacent partitions are
    merged in groups so that no single task receives them all. The groups are then merged the same way: sum the counts
    per digest, subtract the largest count that does not fit in the sketch, and keep those that remain positive.
    """
    if not 4 <= n_counters <= MAX_COUNTERS:
        raise InvalidInputError(
            f"The summary needs between 4 and {MAX_COUNTERS:,} counters"
        )
    sketch = F.call_function(
        "approx_top_k", F.col("text_sha256"), F.lit(n_counters), F.lit(n_counters)
    )
    top_counts = (
        digests.select(
            "text_sha256",
            F.floor(F.spark_partition_id() / _PARTITIONS_PER_SUMMARY).alias("tasks"),
        )
        .groupBy("tasks")
        .agg(sketch.alias("summary"))
        .select(F.inline("summary"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "item")
        .limit(n_counters + 1)
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "item")), asc=False).alias(
                "counters"
            )
        )
    )
    decrement = F.coalesce(F.get("counters", n_counters)["count"], F.lit(0))
    heavy_hitters = F.filter("counters", lambda counter: counter["count"] > decrement)
    return top_counts.select(F.explode(heavy_hitters["item"]).alias("text_sha256"))


def _compute_digests(docs: DataFrame) -> DataFrame:
    require_columns(docs, ["doc_id", "text"], "exact deduplication")
    return docs.select("doc_id", F.sha2(text_or_empty(), 256).alias("text_sha256"))


def _filter_heavy_hitters(digests: DataFrame, n_counters: int) -> DataFrame:
    return digests.join(
        F.broadcast(find_frequent_digests(digests, n_counters)),
        "text_sha256",
        "left_semi",
    )
