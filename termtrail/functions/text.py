"""Text normalisation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace (the highest code point is U+3000). Spark's built-in trim removes only ASCII spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Strings that represent missing values in spreadsheets and CSV exports.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace.

    Trimming by a character list is slow, so it is skipped for strings that start and end with visible ASCII.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = _starts_with_visible_ascii(text) & last_byte.between(
        F.lit(b"!"), F.lit(b"~")
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only whitespace; never null."""
    return text.isNull() | (
        ~_starts_with_visible_ascii(text) & (F.btrim(text, F.lit(WHITE_SPACE)) == "")
    )


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def has_suffix(path: Column, suffix: str) -> Column:
    """Return whether ``path`` ends with the lowercase ``suffix``, ignoring case."""
    return path.rlike(rf"(?i)\Q{suffix}\E\z")


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Make column names unique for Spark by appending underscores to case-insensitive duplicates."""
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())


def _starts_with_visible_ascii(text: Column) -> Column:
    return text.between("!", "~")
