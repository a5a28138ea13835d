"""Model serving queries for prediction requests, advisor forms and responses."""

from pyspark.sql import DataFrame, SparkSession

from termtrail.operators import forms, requests, responses, samples
from termtrail.plans import scoring, training
from termtrail.sources.scratch import new_folder
from termtrail.sources.tables import read_table, spread


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each request and return its typed features or rejection reason."""
    deliveries = spread(read_table(spark, folder, "score_requests"))
    return scoring.validate_backlog(deliveries, new_folder(spark, "requests"))


def score_requests_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload a model, then batch-score the requests and return a response for each."""
    deliveries = spread(read_table(spark, folder, "score_requests"))
    return scoring.score_backlog(
        deliveries, train_and_save_model(spark, folder), new_folder(spark, "requests")
    )


def request_grade_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare grade distributions in requests and training samples. Drift means the model needs retraining."""
    validated = requests.validate_deliveries(
        spread(read_table(spark, folder, "score_requests"))
    )
    return requests.grade_drift(
        validated, samples.with_targets(read_table(spark, folder, "checkpoint_rows"))
    )


def score_advisor_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload a model, then predict the three most likely next states for each form."""
    advisor_forms = read_table(spark, folder, "advisor_forms")
    return scoring.score_forms(
        advisor_forms, train_and_save_model(spark, folder), new_folder(spark, "forms")
    )


def form_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each form to a request body, encoding categories with the dashboard's menu codes."""
    advisor_forms = read_table(spark, folder, "advisor_forms")
    menu = read_table(spark, folder, "program_menu")
    return scoring.forms_to_requests(advisor_forms, menu, new_folder(spark, "forms"))


def safe_integer_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each manually entered state, given as a number or a name, into its integer code."""
    return forms.parse_state_codes(read_table(spark, folder, "advisor_forms"))


def serving_code_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the dashboard's fixed category codes with those a newly trained model would use."""
    fitted_codes = samples.category_codes(read_table(spark, folder, "checkpoint_rows"))
    return forms.code_drift(
        forms.menu_codes(read_table(spark, folder, "program_menu")), fitted_codes
    )


def ranked_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Format raw model outputs as responses with the predicted class, confidence and ranked class probabilities."""
    return responses.format_outputs(read_table(spark, folder, "model_outputs"))


def response_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize responses as JSON bodies for clients, with the classes in ranked order."""
    return responses.response_bodies(ranked_responses(spark, folder), "output_id")


def top3_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most likely states per response, formatted for display to advisors."""
    return responses.top_states(ranked_responses(spark, folder), "output_id")


def train_and_save_model(spark: SparkSession, folder: str) -> str:
    """Train the default random forest on the archived checkpoints and return the saved model's folder."""
    model_folder = new_folder(spark, "model")
    training.train_model(read_table(spark, folder, "checkpoint_rows"), model_folder)
    return model_folder
