"""Batch validation and scoring of prediction requests and advisor forms."""

from pyspark.sql import DataFrame, SparkSession

from termtrail.operators import forms, requests
from termtrail.session import run_concurrently
from termtrail.sources.events import read_events
from termtrail.sources.model_store import load_model, require_model
from termtrail.sources.outputs import Output
from termtrail.sources.scratch import stage, temporary_stages

RESPONSES = "responses"
REJECTED_REQUESTS = "rejected_requests"
REJECTED_FORMS = "rejected_forms"
UNREADABLE_EVENTS = "unreadable_events"


def validate_backlog(deliveries: DataFrame, folder: str) -> DataFrame:
    """Write and return each request's validation result and features. Quarantine rejected requests with their body."""
    output = Output(folder)
    validated = output.table(
        "validated_requests", requests.validate_deliveries(deliveries)
    )
    output.table(REJECTED_REQUESTS, requests.rejected_requests(validated))
    return validated.select(*requests.VALIDATED_COLUMNS)


def score_backlog(deliveries: DataFrame, model_folder: str, folder: str) -> DataFrame:
    """Write a JSON response for every request using the saved model. Quarantine rejected requests with their body."""
    spark = deliveries.sparkSession
    require_model(spark, model_folder)
    model, validated = run_concurrently(
        spark,
        lambda: load_model(spark, model_folder),
        lambda: validate_backlog(deliveries, folder),
    )
    return Output(folder).json(RESPONSES, requests.score_requests(validated, model))


def score_event_files(
    spark: SparkSession,
    source: str,
    model_folder: str,
    folder: str,
    whole_files: bool = False,
) -> DataFrame:
    """Score each distinct event in the JSON files at ``source`` with the saved model and write JSON responses.

    Rejected requests and unreadable events are quarantined with a reason and do not fail the job.
    """
    model = load_model(spark, model_folder)
    output = Output(folder)
    with temporary_stages(spark):
        events = read_events(spark, source, whole_files)
        validated = stage(requests.validate_deliveries(events.requests))
        passthrough_columns = ("request_id", "form", *requests.VALIDATED_COLUMNS[1:])
        responses, *_ = run_concurrently(
            spark,
            lambda: output.json(
                RESPONSES,
                requests.score_requests(validated, model, passthrough_columns),
            ),
            lambda: output.table(
                REJECTED_REQUESTS, requests.rejected_requests(validated)
            ),
            lambda: output.table(UNREADABLE_EVENTS, events.unreadable),
        )
    return responses


def score_forms(submissions: DataFrame, model_folder: str, folder: str) -> DataFrame:
    """Score forms with the saved model and its encoding dictionary. Rejected forms are also quarantined."""
    model = load_model(submissions.sparkSession, model_folder)
    return forms.predict_forms(
        _validate_and_quarantine_forms(submissions, model.dictionary, folder), model
    )


def forms_to_requests(
    submissions: DataFrame, program_menu: DataFrame, folder: str
) -> DataFrame:
    """Convert forms to request bodies using the dashboard's menu codes. Rejected forms are also quarantined."""
    return forms.form_payloads(
        _validate_and_quarantine_forms(
            submissions, forms.menu_codes(program_menu), folder
        )
    )


def _validate_and_quarantine_forms(
    submissions: DataFrame, dictionary: DataFrame, folder: str
) -> DataFrame:
    validated = forms.validate_forms(submissions, dictionary)
    Output(folder).table(REJECTED_FORMS, forms.rejected_forms(validated))
    return validated
