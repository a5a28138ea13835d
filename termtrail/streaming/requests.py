"""Streaming jobs that score and monitor prediction requests, which may be duplicated or arrive weeks late."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.operators import requests
from termtrail.operators.forest import NextStateModel
from termtrail.plans.scoring import REJECTED_REQUESTS, RESPONSES
from termtrail.session import run_concurrently
from termtrail.sources.scratch import broadcast_if_small, stage
from termtrail.sources.tables import spread
from termtrail.sources.versioned import VersionedTable
from termtrail.streaming.batches import StreamJob

_HOURLY_KEY = ("day", "hour", "outcome")
_SEEN_SORT_COLUMNS = ("day", "request_id")


@dataclass(frozen=True)
class ScoringStream(StreamJob):
    """Deduplicates and scores requests, using a model that is loaded once for the whole stream."""

    model: NextStateModel

    def answers(self) -> DataFrame:
        """Return all responses written so far, unioned with the quarantined requests in the same schema."""
        rejected = (
            self.table(REJECTED_REQUESTS)
            .read()
            .select("request_id", F.col("reason").alias("outcome"))
        )
        error_responses = rejected.withColumn("status_code", F.lit(requests.REFUSED))
        return (
            self.table(RESPONSES)
            .read()
            .unionByName(error_responses, allowMissingColumns=True)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        validated = stage(requests.validate_deliveries(spread(batch)))
        new_requests = _deduplicate_across_batches(
            validated, self.table("seen", order=_SEEN_SORT_COLUMNS), batch_id
        )
        responses = requests.score_requests(new_requests, self.model).where(
            F.col("status_code") != requests.REFUSED
        )
        run_concurrently(
            self.spark,
            lambda: self.table(RESPONSES).write(responses, batch_id),
            lambda: self.table(REJECTED_REQUESTS).write(
                requests.rejected_requests(new_requests), batch_id
            ),
        )


@dataclass(frozen=True)
class OutcomeStream(StreamJob):
    """Counts requests and deliveries by hour received and outcome."""

    def counts(self) -> DataFrame:
        return self.table("hourly_outcomes", *_HOURLY_KEY).read()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        validated = requests.validate_deliveries(spread(batch))
        outcomes = stage(
            validated.select("request_id", "received_at", "outcome", "n_deliveries")
        )
        new_requests = _deduplicate_across_batches(
            outcomes, self.table("seen", order=_SEEN_SORT_COLUMNS), batch_id
        )
        request_counts = _aggregate_hourly(
            new_requests, n_requests=F.count("*"), n_deliveries=F.lit(0)
        )
        delivery_counts = _aggregate_hourly(
            outcomes, n_requests=F.lit(0), n_deliveries=F.sum("n_deliveries")
        )

        hourly_table = self.table("hourly_outcomes", *_HOURLY_KEY, order=_HOURLY_KEY)
        partial_counts = request_counts.unionByName(delivery_counts)
        if (
            previous := hourly_table.before(batch_id, near=delivery_counts)
        ) is not None:
            partial_counts = partial_counts.unionByName(
                previous.join(delivery_counts, list(_HOURLY_KEY), "left_semi")
            )
        totals = (F.sum(name).alias(name) for name in ("n_requests", "n_deliveries"))
        hourly_table.write(partial_counts.groupBy(*_HOURLY_KEY).agg(*totals), batch_id)


def _aggregate_hourly(outcomes: DataFrame, **aggregations: Column) -> DataFrame:
    with_hour = outcomes.withColumns(
        {"day": F.to_date("received_at"), "hour": F.hour("received_at")}
    )
    return with_hour.groupBy(*_HOURLY_KEY).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )


def _deduplicate_across_batches(
    batch_requests: DataFrame, seen_table: VersionedTable, batch_id: int
) -> DataFrame:
    """Record all of this batch's request IDs in ``seen_table`` and return the requests not seen in earlier batches.

    A duplicate delivery keeps the original ``received_at``, so the scan of ``seen_table`` is pruned to the parts
    that contain this batch's dates.
    """
    batch_keys = seen_table.write(
        batch_requests.select("request_id", F.to_date("received_at").alias("day")),
        batch_id,
    )
    previous_keys = seen_table.before(batch_id, near=batch_keys)
    if previous_keys is None:
        return batch_requests
    duplicate_keys = previous_keys.join(
        broadcast_if_small(batch_keys), "request_id", "left_semi"
    )
    return stage(batch_requests.join(duplicate_keys, "request_id", "left_anti"))
