"""Helpers for building small test tables and comparing results."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridetide import schemas

TABLE_SCHEMAS = {
    "ride_events": schemas.RIDE_EVENT,
    "ride_messages": schemas.RIDE_MESSAGE,
    "surge_log": schemas.LOG_ROW,
    "log_objects": schemas.LOG_OBJECT,
    "board_cards": schemas.BOARD_CARD,
}

START_TIME = datetime(2025, 3, 15, tzinfo=UTC)


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return ``START_TIME`` offset by ``minutes`` and any other ``timedelta`` arguments."""
    return START_TIME + timedelta(minutes=minutes, **timedelta_kwargs)


def event(
    time: datetime | None,
    kind: str | None = "ride_request",
    zone: str | None = "ZONE-A1",
    **fields,
) -> dict:
    """Build a ride event. Omitted fields are null."""
    return {"event_time": time, "event_type": kind, "zone_id": zone, **fields}


def payload(fields: Mapping) -> str:
    """Serialize an event to JSON as a producer would."""
    return json.dumps(
        fields, default=lambda time: time.replace(tzinfo=None).isoformat()
    )


def message(
    offset: int,
    body: Mapping | str | None,
    arrived_at: datetime = START_TIME,
    partition: int = 0,
) -> dict:
    """Build a topic message from an event or a raw payload."""
    text = payload(body) if isinstance(body, Mapping) else body
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "arrived_at": arrived_at,
        "payload": text,
    }


def make_log_row(
    batch_id: int,
    window: datetime,
    demand: int,
    supply: int,
    zone: str | None = "ZONE-A1",
    **fields,
) -> dict:
    """Build a log row priced by the standard rule and written ``batch_id`` minutes after ``START_TIME``."""
    multiplier = min(max(demand / max(supply, 1), 1.0), 5.0)
    return {
        "batch_id": batch_id,
        "written_at": at(batch_id),
        "window_start": window,
        "window_end": window + timedelta(minutes=5),
        "zone_id": zone,
        "demand_count": demand,
        "supply_count": supply,
        "surge_multiplier": multiplier,
        "is_hotspot": multiplier > 2,
        **fields,
    }


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    schema: StructType = schemas.RIDE_EVENT,
) -> DataFrame:
    """Create a DataFrame from the rows, using the ride event schema by default."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def records(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last and timestamps in UTC."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    return [tuple(row.values()) for row in _sort_table(table).to_pylist()]


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted ``explain`` output without capturing stdout, which is not thread-safe."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written within the context, by any thread or stream."""
    plans, df_class = [], type(spark.range(0))
    original = df_class.write.fget
    with patch.object(
        df_class,
        "write",
        property(lambda rows: plans.append(get_physical_plan(rows)) or original(rows)),
    ):
        yield plans


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture plans like ``written_plans``, also including ``count`` and ``collect`` actions."""
    df_class = type(spark.range(0))

    def patch_action(action: str):
        original = getattr(df_class, action)
        return patch.object(
            df_class,
            action,
            lambda rows: plans.append(get_physical_plan(rows)) or original(rows),
        )

    with written_plans(spark) as plans, patch_action("count"), patch_action("collect"):
        yield plans


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write the five input tables as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement over the input tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name, schema in TABLE_SCHEMAS.items():
            columns = ", ".join(schema.names)
            connection.execute(
                f"CREATE VIEW {name} AS SELECT {columns} FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type_name(field.type) for field in actual.schema] == [
        _normalize_type_name(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col.cast(actual_col.type)):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(
                f"{name} differs, first at {next(pair for pair in pairs if pair[0] != pair[1])}"
            )


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _normalize_type_name(kind: pa.DataType) -> str:
    return str(kind).removeprefix("large_").split("[")[0]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
