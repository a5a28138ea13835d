"""Exactly-once micro-batch processing.

These jobs must not drop late data, so they use no watermark and store their state in versioned tables
instead of on the executors. Each batch reads the tables as of the start of that batch and writes under
its own batch ID. This makes replays idempotent: when Spark reruns a batch after a restart, the job
computes the same changes and skips any that were already committed.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termtrail.sources import files
from termtrail.sources.scratch import temporary_stages
from termtrail.sources.tables import stream_parquet
from termtrail.sources.versioned import (
    STREAM_PROGRESS,
    VersionedTable,
    require_sole_numbering,
)

_BYTES_PER_BATCH = 64 << 30


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size limit for a stream.

    With an ``interval`` such as ``"1 minute"``, the stream keeps polling; otherwise it processes the available
    data and stops. Batches are limited to ``files_per_batch`` files if set, or to 64 GiB by default.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    @property
    def source_options(self) -> dict[str, str | int]:
        # By default, Spark ignores files more than a week older than the newest file.
        options = {"maxFileAge": "36500d"}
        if self.files_per_batch:
            return options | {"maxFilesPerTrigger": self.files_per_batch}
        return options | {"maxBytesPerTrigger": _BYTES_PER_BATCH}


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in ``folder`` and resume on restart."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(self, source: str, trigger_settings: Pace = Pace()) -> StreamingQuery:
        """Start streaming from the Parquet table at ``source``."""
        return self.consume(
            stream_parquet(self.spark, source, **trigger_settings.source_options),
            trigger_settings,
        )

    def catch_up(self, source: str, files_per_batch: int | None = None) -> Self:
        """Process all data currently available at ``source``, then stop."""
        self.start(source, Pace(files_per_batch=files_per_batch)).awaitTermination()
        return self

    def consume(
        self, stream_df: DataFrame, trigger_settings: Pace = Pace()
    ) -> StreamingQuery:
        """Start the job on any streaming DataFrame that has the required input columns."""
        self.require_resumable()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_stages(self.spark):
                self.process(batch_df, batch_id)

        trigger = (
            {"processingTime": trigger_settings.interval}
            if trigger_settings.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option(
            "checkpointLocation", files.join(self.folder, STREAM_PROGRESS)
        ).start()

    def table(
        self, name: str, *key_columns: str, order: tuple[str, ...] = ()
    ) -> VersionedTable:
        """Return the job's versioned table ``name``. Without ``key_columns``, the table is append-only."""
        return VersionedTable(
            self.spark, files.join(self.folder, name), key_columns, order
        )

    def require_resumable(self) -> None:
        """Raise an error if the job cannot resume from the state in its folder."""
        require_sole_numbering(self.spark, self.folder, as_stream=True)
