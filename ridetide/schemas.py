"""Explicit schemas for messages, records and tables. The library never uses schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_NUMBER = DoubleType()
_WHOLE = LongType()
_INSTANT = TimestampType()
_FLAG = BooleanType()


def _schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_EVENT_BODY = {
    "request_id": _TEXT,
    "rider_id": _TEXT,
    "driver_id": _TEXT,
    "event_type": _TEXT,
    "pickup_lat": _NUMBER,
    "pickup_lon": _NUMBER,
    "dropoff_lat": _NUMBER,
    "dropoff_lon": _NUMBER,
    "zone_id": _TEXT,
}
_ZONE_WINDOW = {"window_start": _INSTANT, "window_end": _INSTANT, "zone_id": _TEXT}
_PRICE_VALUES = {
    "demand_count": _WHOLE,
    "supply_count": _WHOLE,
    "surge_multiplier": _NUMBER,
    "is_hotspot": _FLAG,
}

WIRE_EVENT = _schema(**_EVENT_BODY, event_time=_TEXT)
RIDE_EVENT = _schema(**_EVENT_BODY, event_time=_INSTANT)
RIDE_MESSAGE = _schema(
    partition_id=_WHOLE, msg_offset=_WHOLE, arrived_at=_INSTANT, payload=_TEXT
)
PRICE = _schema(**_ZONE_WINDOW, **_PRICE_VALUES)
LOG_ROW = _schema(batch_id=_WHOLE, written_at=_INSTANT, **_ZONE_WINDOW, **_PRICE_VALUES)
LOG_OBJECT = _schema(object_path=_TEXT, updated_at=_INSTANT, body=_TEXT)
BOARD_CARD = _schema(board_id=_WHOLE, drawn_at=_INSTANT, zone_id=_TEXT, **_PRICE_VALUES)

EVENT_FIELDS = tuple(RIDE_EVENT.names)
PRICE_FIELDS = tuple(PRICE.names)
PRICE_VALUES = tuple(_PRICE_VALUES)
PRICING_INPUTS = ("event_type", "zone_id", "event_time")
MESSAGE_KEY = ("partition_id", "msg_offset")
PRICE_KEY = ("window_start", "zone_id")
