"""Serialize and parse review messages, which are flat JSON objects with string fields."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    lit,
    map_from_arrays,
    to_json,
    transform,
    when,
)

# Spark accepts non-standard JSON by default.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
# Last key of the envelope that wraps a message for parsing. Randomized so that a message cannot spoof it.
END_SENTINEL = f"end_{uuid.uuid4().hex[:12]}"


def to_json_object(keys: Column, values: Column) -> Column:
    """Build a JSON object from an array of distinct keys and an array of string values."""
    return to_json(map_from_arrays(keys, values))


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def parse_json_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields into a struct of strings. Return null unless ``text`` is exactly one JSON object.

    Non-string values are returned as compact JSON: integers are unchanged, -0 becomes 0, and other numbers are
    formatted as doubles, so 1e2 becomes '100.0'.

    ``from_json`` ignores anything after the first value. To detect trailing content, the input is wrapped in an
    envelope ending in a sentinel field, which is parsed only if everything before it is well formed.
    """

    def extract_single_object(envelope: Column) -> Column:
        is_valid = (
            envelope[END_SENTINEL]
            & envelope["unparsed"].isNull()
            & (array_size(envelope["objects"]) == 1)
        )
        return when(is_valid, get(envelope["objects"], 0))

    wrapped = concat(lit('{"objects":['), text, lit(f'],"{END_SENTINEL}":true}}'))
    fields_ddl = ", ".join(f"`{name}` string" for name in field_names)
    schema = (
        f"objects array<struct<{fields_ddl}>>, {END_SENTINEL} boolean, unparsed string"
    )
    return _bind(from_json(wrapped, schema, STRICT_JSON_OPTIONS), extract_single_object)
