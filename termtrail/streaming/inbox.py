"""Streaming ingestion of inbox files into a trajectory table. A corrected file replaces its previous version."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termtrail.domain import EXCLUDED, STATE_COLUMN, Thresholds
from termtrail.operators import sheets
from termtrail.operators.sheets import VALID, SheetFormat
from termtrail.plans.ingestion import FAILED_FILES, REJECTED_LINES, TRAJECTORIES
from termtrail.session import run_concurrently
from termtrail.sources.checkpoints import require_thresholds, with_thresholds
from termtrail.sources.inbox import stream_inbox
from termtrail.sources.scratch import stage
from termtrail.sources.tables import spread
from termtrail.streaming.batches import Pace, StreamJob


@dataclass(frozen=True)
class InboxStream(StreamJob):
    """Publishes the latest valid file per path by arrival time. Failed or older files never overwrite it."""

    kind: SheetFormat = sheets.CSV
    thresholds: Thresholds = Thresholds()

    def start(self, source: str, trigger: Pace = Pace()) -> StreamingQuery:
        return self.consume(
            stream_inbox(self.spark, source, self.kind, **trigger.source_options),
            trigger,
        )

    def require_resumable(self) -> None:
        super().require_resumable()
        require_thresholds(self.table(TRAJECTORIES, "path"), self.thresholds)

    def trajectories(self) -> DataFrame:
        """Return the trajectory rows of the published files."""
        return self.table(TRAJECTORIES, "path").read().dropna(subset=["line_no"])

    def ledger(self) -> DataFrame:
        """Return each received file with its status, disposition, and published row and student counts."""
        file_id_column = self.kind.id_column
        student_stats = (
            self.table(TRAJECTORIES, "path")
            .read()
            .groupBy(file_id_column, "id")
            .agg(
                F.count("line_no").alias("n"),
                F.bool_or(F.col(STATE_COLUMN) == EXCLUDED).alias("excluded"),
            )
        )
        file_stats = student_stats.groupBy(file_id_column).agg(
            F.sum("n").alias("n_rows"),
            F.count("id").alias("n_students"),
            F.count_if("excluded").alias("n_excluded"),
        )
        disposition = (
            F.when(F.col("n_rows").isNotNull(), "published")
            .when(F.col("status") == VALID, "superseded")
            .otherwise("quarantined")
        )
        count_columns = ["n_rows", "n_students", "n_excluded"]
        received = (
            self.table("received").read().join(file_stats, file_id_column, "left")
        )
        return received.select(
            file_id_column,
            "path",
            "status",
            disposition.alias("disposition"),
            *count_columns,
        ).fillna(0, count_columns)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        inspected = stage(sheets.inspect(spread(batch), self.kind))
        received = inspected.select(self.kind.id_column, "path", "arrived_at", "status")
        run_concurrently(
            self.spark,
            lambda: self._publish(inspected, received, batch_id),
            lambda: self.table("received").write(received, batch_id),
            lambda: self.table(FAILED_FILES).write(
                sheets.failed_files(inspected), batch_id
            ),
            lambda: self.table(REJECTED_LINES).write(
                sheets.rejected_lines(inspected, self.kind), batch_id
            ),
        )

    def _publish(
        self, inspected: DataFrame, received: DataFrame, batch_id: int
    ) -> None:
        file_id_column = self.kind.id_column
        files_to_publish = inspected.join(
            self._newly_published(received, batch_id), file_id_column, "left_semi"
        )
        trajectories = sheets.file_trajectories(
            files_to_publish, self.kind, self.thresholds
        )
        # Write a placeholder row for a file with no usable lines so it still replaces its previous version.
        placeholders = files_to_publish.where(~sheets.has_students()).select(
            "path", file_id_column
        )
        trajectories = with_thresholds(
            trajectories.unionByName(placeholders, allowMissingColumns=True),
            self.thresholds,
        )
        self.table(TRAJECTORIES, "path").write(trajectories, batch_id)

    def _newly_published(self, received: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return the files in this batch that are now the latest valid version of their path."""
        published_table = self.table("published", "path", order=("path",))
        version = F.struct("arrived_at", self.kind.id_column)
        latest = (
            received.where(F.col("status") == VALID)
            .groupBy("path")
            .agg(F.max(version).alias("offered"))
        )
        if (previous := published_table.before(batch_id, near=received)) is not None:
            latest = latest.join(
                previous.select("path", version.alias("held")), "path", "left"
            )
            latest = latest.where(
                F.col("held").isNull() | (F.col("offered") > F.col("held"))
            )
        return published_table.write(latest.select("path", "offered.*"), batch_id)
