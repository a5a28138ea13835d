"""Streaming job that incrementally updates the Markov transition matrix from labelled rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from termtrail.domain import STATE_COLUMN
from termtrail.operators import markov
from termtrail.operators.cohorts import ROW_ORDER, build_student_histories
from termtrail.operators.late_rows import updated_pair_counts
from termtrail.sources import files
from termtrail.sources.history_table import HistoryTable
from termtrail.streaming.batches import StreamJob


@dataclass(frozen=True)
class TransitionStream(StreamJob):
    """Adds each batch's transitions to the stored matrix and retracts those split by late-arriving rows."""

    def matrix(self) -> DataFrame:
        """Return the observed transitions with their count ``n`` and probability ``p``."""
        return self.table("matrix").read()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        history = HistoryTable(
            self.table("states", order=("id", *ROW_ORDER)),
            files.join(self.folder, "latest_states"),
        )
        new_rows = history.write(batch.select("id", *ROW_ORDER, STATE_COLUMN), batch_id)
        matrix = self.table("matrix")
        if (history_tails := history.tails(new_rows, batch_id)) is None:
            counts = markov.pair_counts(build_student_histories(new_rows))
        else:
            counts = updated_pair_counts(
                matrix.before(batch_id), history_tails, new_rows
            )
        matrix.replace(markov.with_probabilities(counts), batch_id)
