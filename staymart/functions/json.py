"""Strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    schema_of_variant,
    transform,
    when,
)

from staymart.functions.names import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_json(text: ColumnOrName, schema: str) -> Column:
    """Parse a JSON document, returning null unless the whole text is valid and matches `schema`.

    `from_json` alone returns partial results for malformed input and ignores text after the first
    value. Wrapping the document in an object makes both detectable. Trailing text that forms extra
    object members would still pass, so the text must also parse as a single array element.
    """
    wrapped = concat(lit('{"value":'), as_column(text), lit(',"complete":true}'))
    parsed = from_json(
        wrapped, f"value {schema}, complete boolean, fault string", _STRICT_JSON_OPTIONS
    )
    valid = F.filter(
        array(parsed), lambda result: result["complete"] & result["fault"].isNull()
    )
    is_single_value = (
        json_array_length(concat(lit("["), as_column(text), lit("]"))) == 1
    )
    return when(is_single_value, get(valid, 0)["value"])


def parse_json_strings(text: ColumnOrName) -> Column:
    """Return the string elements of a JSON array, or null if the text is not a valid array."""
    elements = parse_json(text, "array<variant>")
    strings = F.filter(elements, lambda element: schema_of_variant(element) == "STRING")
    return transform(strings, lambda element: element.cast("string"))
