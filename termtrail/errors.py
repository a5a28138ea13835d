"""Exceptions for missing or invalid input, and a shared check for required columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingSourceError(FileNotFoundError):
    """An input file, folder, table or model does not exist."""


class InvalidInputError(ValueError):
    """The input exists, but its structure, content or settings are invalid."""


def require_columns(rows: DataFrame, names: Iterable[str], purpose: str) -> None:
    """Raise ``InvalidInputError`` listing any columns in ``names`` that are missing from ``rows``."""
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise InvalidInputError(
            f"Missing columns for {purpose}: {', '.join(missing)} (found: {', '.join(rows.columns)})"
        )
