"""Queries that run each streaming job until it has processed all available data in its source table."""

from pyspark.sql import DataFrame, SparkSession

from termtrail.domain import STATE_COLUMN, SYMBOL_COLUMN
from termtrail.operators.cleaning import TERM_COLUMNS
from termtrail.operators.sheets import CSV, WORKBOOK
from termtrail.queries.serving import train_and_save_model
from termtrail.sources.model_store import load_model
from termtrail.sources.scratch import new_folder
from termtrail.sources.tables import table_path
from termtrail.streaming.inbox import InboxStream
from termtrail.streaming.requests import OutcomeStream, ScoringStream
from termtrail.streaming.students import StudentStateStream
from termtrail.streaming.transitions import TransitionStream


def stream_ingest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest CSV uploads and return the ledger that marks each as published, superseded or quarantined."""
    job = InboxStream(spark, new_folder(spark, "inbox"), CSV)
    return job.catch_up(table_path(folder, "uploads")).ledger()


def stream_ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest workbooks and return the trajectories from the latest valid version of each."""
    job = InboxStream(spark, new_folder(spark, "inbox"), WORKBOOK)
    published = job.catch_up(table_path(folder, "workbooks")).trajectories()
    return published.select(
        "path", "line_no", "workbook_id", *TERM_COLUMNS, STATE_COLUMN, SYMBOL_COLUMN
    )


def stream_student_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's current state, with late-arriving records applied in period order."""
    job = StudentStateStream(spark, new_folder(spark, "students"))
    return job.catch_up(table_path(folder, "term_records")).students()


def stream_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Markov transition matrix for all labelled rows received so far."""
    job = TransitionStream(spark, new_folder(spark, "transitions"))
    return job.catch_up(table_path(folder, "checkpoint_rows")).matrix()


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score requests and return one response for each, regardless of duplicate or late deliveries."""
    job = ScoringStream(
        spark,
        new_folder(spark, "requests"),
        load_model(spark, train_and_save_model(spark, folder)),
    )
    return job.catch_up(table_path(folder, "score_requests")).answers()


def stream_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted and rejected requests by hour and validation outcome."""
    job = OutcomeStream(spark, new_folder(spark, "outcomes"))
    return job.catch_up(table_path(folder, "score_requests")).counts()
