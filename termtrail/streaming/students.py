"""Streaming job that maintains each student's current academic state from raw term records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from termtrail.domain import GRADES, STATE_COLUMN, SYMBOL_COLUMN, Thresholds
from termtrail.operators import cleaning
from termtrail.plans.merging import upsert_aligned_records
from termtrail.plans.trajectories import REJECTED_RECORDS
from termtrail.session import run_concurrently
from termtrail.sources.checkpoints import require_thresholds, trajectory_histories
from termtrail.streaming.batches import StreamJob


@dataclass(frozen=True)
class StudentStateStream(StreamJob):
    """Merges each batch into a trajectory checkpoint and upserts the students whose rows changed."""

    thresholds: Thresholds = Thresholds()

    def students(self) -> DataFrame:
        """Return the record count and latest trajectory row for each student."""
        latest = trajectory_histories(self.spark, self.folder).latest.read()
        return latest.select(
            "id",
            "n_records",
            "periodo",
            "programa",
            *GRADES,
            STATE_COLUMN,
            SYMBOL_COLUMN
        )

    def require_resumable(self) -> None:
        super().require_resumable()
        require_thresholds(
            trajectory_histories(self.spark, self.folder).rows, self.thresholds
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        histories = trajectory_histories(self.spark, self.folder)
        aligned = cleaning.align_columns(batch)
        run_concurrently(
            self.spark,
            lambda: upsert_aligned_records(
                histories, aligned, self.thresholds, batch_id
            ),
            lambda: self.table(REJECTED_RECORDS).write(
                cleaning.rejected_records(batch), batch_id
            ),
        )
