"""Clean raw registrar data into typed student-term records and fill missing grades."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from termtrail import domain
from termtrail.domain import GRADES
from termtrail.errors import InvalidInputError, require_columns
from termtrail.functions.numbers import is_period, nan_to_null, to_period
from termtrail.functions.text import deduplicate_column_names, is_blank, strip
from termtrail.operators.histories import Histories
from termtrail.operators.measures import WindowMeasure, last_non_null, row_number

logger = logging.getLogger(__name__)

STUDENT_KEY = ("id",)
TERM_ORDER = ("periodo", "record_id")
TERM_COLUMNS = tuple(domain.COLUMN_ALIASES)
CLEAN_COLUMNS = ("record_id", *TERM_COLUMNS)
GIVEN_FLAGS = tuple(f"{grade}_given" for grade in GRADES)


def resolve_aliases(
    header: Sequence[str], aliases: Mapping[str, Sequence[str]] = domain.COLUMN_ALIASES
) -> dict[str, int]:
    """Map each known column in ``header`` to the index of its highest-priority alias. Matching is case-sensitive."""
    positions = {
        name: [header.index(a) for a in candidates if a in header]
        for name, candidates in aliases.items()
    }
    return {name: matches[0] for name, matches in positions.items() if matches}


def align_columns(raw: DataFrame, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Rename known columns to their canonical names and drop all others except those in ``keep``.

    A missing term grade column falls back to the cumulative grade; if both are missing, both default to zero.
    If only the cumulative grade column is missing, it is not added, and the automaton rejects the table.
    """
    require_columns(raw, keep, "cleaning")
    positional_df, columns = _rename_by_position(raw)
    if "ppp" not in columns:
        logger.warning(
            "No term grade column; using %s",
            "the cumulative grade" if "ppa" in columns else "zeros",
        )
        columns["ppp"] = columns.setdefault("ppa", F.lit(0.0))
    passthrough_columns = [
        positional_df[raw.columns.index(name)].alias(name) for name in keep
    ]
    return positional_df.select(
        *passthrough_columns,
        *(columns[name].alias(name) for name in TERM_COLUMNS if name in columns),
    )


def rejected_records(raw: DataFrame) -> DataFrame:
    """Return rows without a valid student id or period, with all raw columns and a rejection ``reason``."""
    positional_df, columns = _rename_by_position(raw)
    student_id = columns["id"].cast("string")
    period = columns["periodo"].cast("string")
    reason = (
        F.when(is_blank(student_id), "missing_id")
        .when(is_blank(period), "missing_period")
        .otherwise("bad_period")
    )
    rejected_df = positional_df.where(~_has_valid_keys(student_id, period)).select(
        reason, "*"
    )
    return rejected_df.toDF(*deduplicate_column_names(["reason", *raw.columns]))


def to_typed_records(aligned: DataFrame) -> DataFrame:
    """Return the valid rows of an aligned table with values trimmed and cast. Missing grades are null."""
    return _parse_valid_records(aligned).withColumns(_clean_text_columns(aligned))


def clean_program(program: Column) -> Column:
    return F.coalesce(strip(program.cast("string")), F.lit(domain.UNKNOWN_PROGRAM))


def build_term_histories(typed_df: DataFrame) -> Histories:
    """Group typed records into one history per student, sorted by period and then input order."""
    return Histories.of(typed_df, STUDENT_KEY, TERM_ORDER)


def forward_fill_grades(
    histories: Histories, **extra_measures: WindowMeasure
) -> Histories:
    """Forward-fill each student's missing grades, defaulting to 0.0 when there is no earlier grade.

    Adds ``step``, the row number within the history, and the flags ``ppp_given`` and ``ppa_given``, which
    distinguish recorded grades from filled ones. ``extra_measures`` are computed in the same window pass.
    """
    grades = [grade for grade in GRADES if grade in histories.rows.columns]
    return (
        histories.with_columns(
            **{f"{grade}_given": F.col(grade).isNotNull() for grade in grades}
        )
        .measure(
            step=row_number(),
            **{grade: last_non_null(F.col(grade)) for grade in grades},
            **extra_measures,
        )
        .with_columns(**{grade: F.coalesce(grade, F.lit(0.0)) for grade in grades})
    )


def clean_histories(
    raw: DataFrame, keep: Sequence[str] = (), **extra_measures: WindowMeasure
) -> Histories:
    """Run the full cleaning pipeline. ``raw`` must have a unique ``record_id`` to order rows within a period."""
    aligned = align_columns(raw, ("record_id", *keep))
    histories = Histories.of(
        aligned, STUDENT_KEY, TERM_ORDER, prepare=_parse_valid_records
    )
    return forward_fill_grades(histories, **extra_measures).with_columns(
        **_clean_text_columns(aligned)
    )


def _parse_valid_records(aligned: DataFrame) -> DataFrame:
    """Filter to valid rows and parse the columns needed to sort and forward-fill: student id, period and grades."""
    student_id = F.col("id").cast("string")
    period = F.col("periodo").cast("string")
    grades = {
        grade: _parse_grade(aligned, grade)
        for grade in GRADES
        if grade in aligned.columns
    }
    valid_df = aligned.where(_has_valid_keys(student_id, period))
    return valid_df.withColumns(
        {"id": strip(student_id), "periodo": to_period(period), **grades}
    )


def _clean_text_columns(aligned: DataFrame) -> dict[str, Column]:
    """Return cleaned programme and standing expressions. Standing is null only if the input lacks that column."""
    standing = F.lit(None).cast("string")
    if "estado_original" in aligned.columns:
        recorded_standing = F.upper(strip(F.col("estado_original").cast("string")))
        standing = F.coalesce(recorded_standing, F.lit(domain.UNKNOWN_STANDING))
    return {"programa": clean_program(F.col("programa")), "estado_original": standing}


def _rename_by_position(raw: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Rename columns by position to avoid case-insensitive clashes (``ID`` vs ``id``), and resolve known ones."""
    positions = resolve_aliases(raw.columns)
    missing = [name for name in domain.MANDATORY_COLUMNS if name not in positions]
    if missing:
        raise InvalidInputError(
            f"Missing mandatory columns: {', '.join(missing)} (found: {', '.join(raw.columns)})"
        )
    positional_df = raw.toDF(*(f"_{position}" for position in range(len(raw.columns))))
    return positional_df, {
        name: positional_df[position] for name, position in positions.items()
    }


def _has_valid_keys(student_id: Column, period: Column) -> Column:
    return ~is_blank(student_id) & is_period(period)


def _parse_grade(aligned: DataFrame, name: str) -> Column:
    is_string = isinstance(aligned.schema[name].dataType, StringType)
    grade = F.nullif(strip(F.col(name)), F.lit("")) if is_string else F.col(name)
    return nan_to_null(grade.cast("double"))
