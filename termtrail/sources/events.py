"""Read prediction requests from JSON files of gateway events."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from termtrail.functions.json_text import STRICT_JSON_OPTIONS, CORRUPT_RECORD_COLUMN
from termtrail.sources import files
from termtrail.sources.scratch import stage


class Events(NamedTuple):
    """Valid ``requests`` (``request_id``, ``form``, ``http_method``, ``body``) and rejected ``unreadable`` events."""

    requests: DataFrame
    unreadable: DataFrame


def read_events(spark: SparkSession, path: str, multiline: bool = False) -> Events:
    """Read one event per line or, with ``multiline``, one event or array of events per file.

    A body may be a JSON-encoded string or a nested object. Spark preserves an object's raw text when reading it
    as a string, so both forms produce the same value. A missing body defaults to ``{}``.
    """
    files.require_exists(spark, path, "request files")
    schema = StructType.fromDDL(
        f"request_id bigint, form string, httpMethod string, {CORRUPT_RECORD_COLUMN} string"
    )
    # The column default applies to a missing key, but not to an explicit null.
    schema.add(
        "body",
        StringType(),
        metadata={"EXISTS_DEFAULT": "'{}'", "CURRENT_DEFAULT": "'{}'"},
    )
    reader = files.recursive_reader(spark, "*").options(
        **STRICT_JSON_OPTIONS, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    )
    events = reader.json(files.escape_glob(path), schema, multiLine=multiline)
    events = stage(
        events.select("*", F.col("_metadata.file_path").alias("path")).withMetadata(
            "body", {}
        )
    )
    reject_reason = F.when(F.col(CORRUPT_RECORD_COLUMN).isNotNull(), "bad_event").when(
        F.col("request_id").isNull(), "missing_request_id"
    )
    return Events(
        events.where(reject_reason.isNull()).select(
            "request_id", "form", F.col("httpMethod").alias("http_method"), "body"
        ),
        events.where(reject_reason.isNotNull()).select(
            "path",
            reject_reason.alias("reason"),
            CORRUPT_RECORD_COLUMN,
            "httpMethod",
            "body",
        ),
    )
