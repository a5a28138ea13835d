"""Lookups against small, static collections embedded in the query plan."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from termtrail.functions.text import strip

_SQL_TYPES = {str: "string", bool: "boolean", int: "int", float: "double"}


def literal_array(values: Sequence) -> Column:
    """Build an array literal from one JSON string, since ``lit`` would send each element to the JVM separately."""
    return F.from_json(
        F.lit(json.dumps(list(values))), f"array<{_SQL_TYPES[type(values[0])]}>"
    )


def lookup_by_index(values: Sequence, index: Column) -> Column:
    """Return the element of ``values`` at the zero-based ``index``, or null if out of bounds."""
    return F.get(literal_array(values), index)


def index_of(text: Column, names: Sequence[str]) -> Column:
    """Return the zero-based index of ``text`` in ``names``, or null if not found."""
    return translate(text, {name: index for index, name in enumerate(names)})


def normalized_index_of(text: Column, names: Sequence[str]) -> Column:
    """Like :func:`index_of`, but ignore case and surrounding whitespace. Matching remains accent-sensitive."""
    return index_of(F.lower(strip(text)), [name.lower() for name in names])


def translate(key: Column, mapping: Mapping) -> Column:
    """Return the value for ``key`` in ``mapping``, or null if not found."""
    return F.try_element_at(
        F.map_from_arrays(
            literal_array(list(mapping)), literal_array(list(mapping.values()))
        ),
        key,
    )
