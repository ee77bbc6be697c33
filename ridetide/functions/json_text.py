"""Strict JSON validation and price record serialisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetide.functions import ColumnOrName, as_column
from ridetide.schemas import PRICE_FIELDS

JSON_WHITESPACE = " \t\r\n"

# Price records use UTC timestamps truncated to milliseconds and omit null fields.
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def trim_json_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing JSON whitespace."""
    return F.btrim(text, F.lit(JSON_WHITESPACE))


def encode_price() -> Column:
    """Serialise the row's price fields as a compact JSON object."""
    return F.to_json(F.struct(*PRICE_FIELDS), JSON_WRITE_OPTIONS)


def is_single_json_value(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one valid JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with its own hash appended as a sentinel, and is valid only if the sentinel is parsed as the second element.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text).cast("string")
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(parsed, 1).eqNullSafe(sentinel)


def extract_array_objects(text: ColumnOrName) -> Column:
    """Extract the objects in a valid JSON array as strings, preserving order and skipping non-object elements."""
    text = as_column(text)
    elements = F.from_json(text, "array<string>")
    # A string element can also start with a brace. A space inserted before each brace survives only in strings.
    padded = F.from_json(
        F.regexp_replace(text, r"\{|(?<=\")\\u007[bB]", " $0"), "array<string>"
    )
    return F.array_compact(
        F.zip_with(
            elements,
            padded,
            lambda item, padded_item: F.when(padded_item.startswith("{"), item),
        )
    )
