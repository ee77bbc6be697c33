"""Serialize ride events to JSON messages and back. Supports both batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from ridetide.functions.clock import parse_event_time
from ridetide.schemas import EVENT_FIELDS, WIRE_EVENT

# Producers send UTC without an offset, and omit fractional seconds when they are zero.
_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
_MICROSECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_CORRUPT_RECORD_COLUMN = "_fault"


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a ``payload``: a single-line JSON object with all ten fields, including nulls."""
    is_whole_second = F.unix_micros("event_time") % 1_000_000 == 0
    payload = F.when(is_whole_second, _encode_payload(_SECONDS_FORMAT)).otherwise(
        _encode_payload(_MICROSECONDS_FORMAT)
    )
    return events.select(payload.alias("payload"))


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS, strict_time: bool = False
) -> DataFrame:
    """Parse each payload with the declared schema and add the event fields as columns. No message is dropped.

    If a payload is not a JSON object, all its fields are null. A coordinate of the wrong type nulls only that
    field. Two diagnostic columns are also added: ``is_object`` and ``event_time_text``, the raw timestamp string.

    Args:
        fields: The event fields to parse. All others are skipped.
        strict_time: Fail the job on an unparseable event time instead of returning null.
    """
    parsed = with_columns_no_pushdown(messages, {"_event": _parse_payload(fields)})
    event = F.col("_event")
    # The parser flags both type mismatches and malformed JSON as corrupt. String fields accept any type, so
    # reparsing the few corrupt records with a single string field distinguishes the two cases.
    well_formed = (
        event[_CORRUPT_RECORD_COLUMN].isNull()
        | _parse_payload(["request_id"])[_CORRUPT_RECORD_COLUMN].isNull()
    )
    validated = parsed.withColumn("is_object", event.isNotNull() & well_formed)

    values = {name: _field_value(event, name) for name in fields}
    if "event_time" in values:
        values["event_time_text"] = values["event_time"]
        values["event_time"] = parse_event_time(values["event_time"], strict_time)
    columns = {
        name: F.when(F.col("is_object"), value) for name, value in values.items()
    }
    return with_columns_no_pushdown(validated, columns).drop("_event")


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns through a single-row generator to block predicate pushdown.

    Spark would push downstream filters below a plain projection, reparsing the same text in each filter.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


def _encode_payload(time_format: str) -> Column:
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": time_format,
    }
    return F.to_json(F.struct(*EVENT_FIELDS), options)


def _parse_payload(fields: Sequence[str]) -> Column:
    schema = StructType([WIRE_EVENT[name] for name in fields]).add(
        _CORRUPT_RECORD_COLUMN, "string"
    )
    return F.from_json(
        "payload", schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )


def _field_value(event: Column, name: str) -> Column:
    value = event[name]
    if WIRE_EVENT[name].dataType == DoubleType():
        # The parser accepts NaN and Infinity as numbers, even when quoted.
        return F.when(F.abs(value) < float("inf"), value)
    return value
