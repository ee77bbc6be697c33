"""Test KafkaTopic using a fake, file-backed connector that needs no broker."""

import json
import uuid
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from ridetide.operators.wire import encode_events
from ridetide.schemas import RIDE_MESSAGE
from ridetide.sources.result_log import ResultLog
from ridetide.sources.topics import KafkaTopic, from_kafka_records
from ridetide.streaming.pricing import build_pricing_job
from tests.helpers import at, event, make_df, records

RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset long, timestamp timestamp"
)


def make_fake_kafka_source(folder: Path) -> type[DataSource]:
    """Return a file-backed data source that exposes Kafka record columns and records the options it receives."""
    arrival_time = at()

    class Writer(DataSourceWriter):
        def write(self, rows):
            for row in rows:
                assert list(row.asDict()) == ["value"]
                (folder / f"{uuid.uuid4()}.message").write_bytes(row.value.encode())
            return WriterCommitMessage()

    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            end = {"next": len(list(folder.glob("*.message")))}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            files = sorted(folder.glob("*.message"))
            return iter(
                [
                    (None, files[n].read_bytes(), 0, n, arrival_time)
                    for n in range(start["next"], end["next"])
                ]
            )

    class Connector(DataSource):
        def schema(self):
            return RECORD_SCHEMA

        def writer(self, schema, overwrite):
            (folder / "write.json").write_text(json.dumps(dict(self.options)))
            return Writer()

        def simpleStreamReader(self, schema):
            (folder / "read.json").write_text(json.dumps(dict(self.options)))
            return Reader()

    return Connector


def test_published_events_are_priced_from_earliest_offset(spark, tmp_path, monkeypatch):
    connector = make_fake_kafka_source(tmp_path)
    spark.dataSource.register(connector)
    monkeypatch.setattr("ridetide.sources.topics.KAFKA_FORMAT", connector.name())
    topic = KafkaTopic("broker.invalid:9092", "rides")
    log = ResultLog(spark, str(tmp_path / "log"))
    topic.publish(encode_events(make_df(spark, [event(at(), zone="ZONE-É2")] * 3)))

    query = build_pricing_job(
        topic.stream(spark), log, str(tmp_path / "checkpoint")
    ).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert records(log.read(), "zone_id", "demand_count", "is_hotspot") == [
        ("ZONE-É2", 3, True)
    ]
    for operation, options in [
        ("write", topic.write_options()),
        ("read", topic.read_options()),
    ]:
        received_options = json.loads((tmp_path / f"{operation}.json").read_text())
        assert {
            key.lower(): value for key, value in options.items()
        }.items() <= received_options.items()


def test_builds_read_and_write_options():
    topic = KafkaTopic(
        "broker.invalid:9092", "rides", {"kafka.security.protocol": "SSL"}
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
    }
    assert topic.read_options() == {
        **common_options,
        "subscribe": "rides",
        "startingOffsets": "earliest",
    }
    assert topic.write_options() == {
        **common_options,
        "topic": "rides",
        "kafka.acks": "all",
        "kafka.retries": "3",
    }


def test_converts_kafka_records_to_ride_messages(spark):
    record = (None, '{"zone_id": "é"}'.encode(), 2, 9, at())
    messages = from_kafka_records(spark.createDataFrame([record], RECORD_SCHEMA))
    assert messages.schema == RIDE_MESSAGE
    assert records(messages) == [(2, 9, at(), '{"zone_id": "é"}')]
