"""Strict parsing of untrusted JSON.

By default, ``from_json`` accepts single quotes, unquoted NaN and trailing text, and coerces ``"3"`` to a
number. These helpers validate the whole document and parse leaf values as variants to preserve their types.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BIGINT_RANGE = 2.0**63
# If the schema has a string field with this name, it is populated when any other field fails to parse.
CORRUPT_RECORD_COLUMN = "_unparsed"

_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
# Capture groups: text through the opening quote of the next non-key string, and the rest of that string.
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|"{_REST_OF_STRING}\s*+:)*+")({_REST_OF_STRING})'


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one valid JSON value; never null.

    The text is parsed as the first of two array elements, with its hash as a sentinel. The sentinel only ends up
    as the second and last element if the text contains one complete value and nothing else.
    """
    sentinel = F.xxhash64(text).cast("string")
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return F.slice(elements, 2, 2).eqNullSafe(F.array(sentinel))


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is a JSON object, assuming it passes :func:`is_json`."""
    return text.rlike(r"\A[ \t\r\n]*+\{")


def parse_object(text: Column, schema: str) -> Column:
    """Parse the fields in ``schema``. Fields with a mismatched type become null; the rest are preserved."""
    return F.from_json(
        text,
        schema,
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN},
    )


def parse_leaf_texts(text: Column, schema: str) -> Column:
    """Like :func:`parse_object`, but return variant leaves as text, with string values prefixed by a quote.

    This is slower, but handles leaves containing objects with duplicate keys, which variants cannot represent.
    """
    return parse_object(
        F.regexp_replace(text, _UP_TO_STRING_VALUE, r'$1\\"$2'),
        schema.replace("variant", "string"),
    )


def leaves_as_variants(parsed: Column, data_type: DataType) -> Column:
    """Convert :func:`parse_leaf_texts` output to ``data_type``. Object and array leaves become empty objects."""
    if isinstance(data_type, StructType):
        fields = (
            leaves_as_variants(parsed[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(parsed.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            parsed, lambda element: leaves_as_variants(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            parsed, lambda _, value: leaves_as_variants(value, data_type.valueType)
        )
    leaf_json = F.when(parsed.rlike(r"\A[\[{]"), "{}").otherwise(parsed)
    return F.when(
        parsed.startswith('"'), F.substr(parsed, F.lit(2)).cast("variant")
    ).otherwise(F.try_parse_json(leaf_json))


def parse_object_entries(text: Column) -> Column:
    """Parse a valid JSON object into a variant array of alternating keys and values.

    Variants do not support duplicate keys at any depth, so objects are parsed as arrays by replacing braces with
    brackets and colons with commas. This alters strings containing those characters, but no other scalars.
    """
    for old, new in ("{[", "}]", ":,"):
        text = F.replace(text, F.lit(old), F.lit(new))
    return F.from_json(text, "array<variant>", STRICT_JSON_OPTIONS)


def get_last_value(entries: Column, key: str) -> Column:
    """Return the last value for ``key`` in the output of :func:`parse_object_entries`, or null if absent."""
    values = F.filter(
        entries,
        lambda _, index: (index % 2 == 1)
        & (F.get(entries, index - 1).cast("string") == key),
    )
    return F.try_element_at(values, F.lit(-1))


def as_number(value: Column, booleans: bool = False) -> Column:
    """Cast a numeric variant (or a boolean one, if ``booleans`` is set) to double; otherwise return null."""
    allowed_types = ("BIGINT", "DECIMAL", "DOUBLE", *(("BOOLEAN",) if booleans else ()))
    return F.when(
        _variant_type(value).isin(*allowed_types),
        F.try_variant_get(value, "$", "double"),
    )


def as_integer(value: Column, number: Column | None = None) -> Column:
    """Cast a variant to bigint if it is an in-range integer, such as 2 or 2.0; otherwise return null.

    Pass ``number`` to reuse a precomputed :func:`as_number` result.
    """
    number = as_number(value) if number is None else number
    integer = F.try_variant_get(value, "$", "bigint")
    # Casting the double 2^63 saturates to the maximum bigint instead of failing.
    in_range = (number < _BIGINT_RANGE) | (_variant_type(value) != "DOUBLE")
    # A decimal can have a fractional part that is lost at double precision.
    is_exact = (_variant_type(value) != "DECIMAL") | ~value.cast("string").rlike(
        r"\.0*+[1-9]"
    )
    return F.when(
        number.isNotNull() & (number == integer) & in_range & is_exact, integer
    )


def as_text(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return F.when(_variant_type(value) == "STRING", value.cast("string"))


def _variant_type(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1)
