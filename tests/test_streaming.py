"""Tests that streams match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from termtrail.queries import streams_sql
from termtrail.queries.records_sql import REJECTED_RECORDS
from termtrail.sources.outputs import Output
from termtrail.sources.tables import read_table
from termtrail.streaming.batches import Pace
from termtrail.streaming.inbox import InboxStream
from termtrail.streaming.requests import OutcomeStream
from termtrail.streaming.students import StudentStateStream
from termtrail.streaming.transitions import TransitionStream
from tests import awkward
from tests.support import assert_same_rows, run_sql, to_sorted_tuples, write_table


@pytest.fixture
def deliver_roughly(tmp_path, monkeypatch):
    """Return a helper that streams an edge-case table as three shuffled files, fails in the second, then restarts."""

    def run_with_failure(job, table, failing_table):
        rows = awkward.generate_rows(table)
        source = tmp_path / "feed.parquet"
        original_write = Output.table
        random.Random(7).shuffle(rows)

        def write_or_fail(output, *args, **kwargs):
            if output.folder.endswith(failing_table):
                raise OSError("storage is away")
            return original_write(output, *args, **kwargs)

        write_table(source, "first", awkward.SCHEMAS[table], rows[::3])
        job.catch_up(str(source))
        write_table(source, "second", awkward.SCHEMAS[table], rows[1::3])
        write_table(source, "third", awkward.SCHEMAS[table], rows[2::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="storage is away"
        ):
            patch.setattr(Output, "table", write_or_fail)
            job.catch_up(str(source), files_per_batch=1)
        return job.catch_up(str(source), files_per_batch=1)

    return run_with_failure


def test_student_states_match_batch_after_restart(
    spark, awkward_tables, tmp_path, deliver_roughly
):
    job = deliver_roughly(
        StudentStateStream(spark, str(tmp_path / "out")), "term_records", "students"
    )
    assert_same_rows(
        job.students(), run_sql(streams_sql.STREAM_STUDENT_STATES, awkward_tables)
    )
    rejected_df = (
        job.table("rejected_records")
        .read()
        .select("record_id", "source_file", "id", "periodo", "reason")
    )
    assert_same_rows(rejected_df, run_sql(REJECTED_RECORDS, awkward_tables))


def test_transition_counts_match_batch_after_restart(
    spark, awkward_tables, tmp_path, deliver_roughly, at_either_size
):
    job = deliver_roughly(
        TransitionStream(spark, str(tmp_path / "out")), "checkpoint_rows", "matrix"
    )
    assert_same_rows(
        job.matrix(), run_sql(streams_sql.STREAM_TRANSITION_COUNTS, awkward_tables)
    )


def test_request_outcomes_match_batch_after_restart(
    spark, awkward_tables, tmp_path, deliver_roughly
):
    job = deliver_roughly(
        OutcomeStream(spark, str(tmp_path / "out")), "score_requests", "hourly_outcomes"
    )
    assert_same_rows(
        job.counts(), run_sql(streams_sql.STREAM_REQUEST_OUTCOMES, awkward_tables)
    )


def test_uploads_match_batch_after_restart(
    spark, awkward_tables, tmp_path, deliver_roughly
):
    job = deliver_roughly(
        InboxStream(spark, str(tmp_path / "out")), "uploads", "trajectories"
    )
    expected_ledger = to_sorted_tuples(
        run_sql(streams_sql.STREAM_INGEST_UPLOADS, awkward_tables)
    )
    assert_same_rows(job.ledger(), expected_ledger)
    failed_df = job.table("failed_files").read().select("upload_id", "path", "status")
    assert_same_rows(
        failed_df, [row[:3] for row in expected_ledger if row[3] == "quarantined"]
    )


def test_valid_file_without_students_supersedes_previous_version(spark, tmp_path):
    job = InboxStream(spark, str(tmp_path / "out"))
    source = tmp_path / "feed.parquet"
    for day, student_id in enumerate(["7", "NA"], start=1):
        upload = (
            day,
            "a.csv",
            datetime(2025, 1, day),
            f"ID,PERIODO,PROGRAMA\n{student_id},20191,A",
        )
        write_table(source, str(day), awkward.SCHEMAS["uploads"], [upload])
        job.catch_up(str(source))
    assert job.trajectories().isEmpty()
    assert [row[3:5] for row in to_sorted_tuples(job.ledger())] == [
        ("superseded", 0),
        ("published", 0),
    ]


def test_running_stream_ingests_corrected_inbox_file(spark, tmp_path):
    job = InboxStream(spark, str(tmp_path / "out"))
    inbox = tmp_path / "inbox"
    (inbox / "delivery=2").mkdir(parents=True)
    (inbox / "a.csv").write_text("ID,PERIODO,PROGRAMA\nold,20191,A\nold,20192,A\n")
    query = job.start(str(inbox), Pace(interval="1 second"))
    try:
        query.processAllAvailable()
        (tmp_path / "a.csv").write_text("ID,PERIODO,PROGRAMA\nnew,20191,A\n")
        (tmp_path / "a.csv").rename(inbox / "delivery=2" / "a.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(job.trajectories().select("path", "id")) == [
        ("a.csv", "new")
    ]
