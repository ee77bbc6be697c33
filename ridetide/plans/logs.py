"""Jobs that store, serve, expire, migrate and audit the typed and legacy price logs."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.functions.clock import EPOCH
from ridetide.operators import legacy_logs, log_history
from ridetide.operators.joins import broadcast_if_small
from ridetide.plans.shared_sql import MULTIPLIER, PRICE_JSON
from ridetide.schemas import LOG_OBJECT, PRICE_KEY
from ridetide.sources import tables
from ridetide.sources.result_log import ResultLog
from ridetide.sources.scratch import materialize, new_scratch_path
from ridetide.sources.versioned_table import VersionedTable

_VALID_FRAGMENTS_CTE = r"""contents AS (
    SELECT *, trim(regexp_replace(trim(coalesce(body, ''), E' \t\r\n'), '^\[\]', ''), E' \t\r\n') AS content
    FROM log_objects
), parts AS (
    SELECT object_path, updated_at,
           CASE WHEN content[1] = '[' THEN if(json_valid(content), content, '[]') END AS whole,
           [line FOR line IN [trim(part, E' \t\r\n') FOR part IN string_split(content, E'\n')]
            IF line[1] = '{' AND json_valid(line)] AS lines
    FROM contents
)"""

_RECORDS_CTE = f"""{_VALID_FRAGMENTS_CTE}, listed AS (
    SELECT *, if(whole IS NULL, lines,
                 [item::VARCHAR FOR item IN json_extract(whole, '$[*]') IF json_type(item) = 'OBJECT']) AS docs
    FROM parts
), records AS (
    SELECT object_path, updated_at, record_no,
           (doc ->> 'window_start')::TIMESTAMPTZ AS window_start, (doc ->> 'window_end')::TIMESTAMPTZ AS window_end,
           doc ->> 'zone_id' AS zone_id,
           (doc ->> 'demand_count')::BIGINT AS demand_count, (doc ->> 'supply_count')::BIGINT AS supply_count,
           (doc ->> 'surge_multiplier')::DOUBLE AS surge_multiplier, (doc ->> 'is_hotspot')::BOOLEAN AS is_hotspot
    FROM (SELECT object_path, updated_at, unnest(docs) AS doc, generate_subscripts(docs, 1) AS record_no FROM listed)
)"""


def append_log_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Idempotently append the typed log's batches to a JSON Lines log, and return its lines.

    Delivery is at-least-once. The last batch is redelivered to simulate a retry after a crash, which is a no-op.
    """
    prices = tables.surge_log(spark, data_dir)
    log = ResultLog(spark, output or new_scratch_path(spark, "log"))
    last_batch_id = prices.agg(F.max("batch_id")).first()[0]
    for delivery in (prices, prices.filter(F.col("batch_id") == last_batch_id)):
        log.append_batches(delivery)
    return log.read_lines().select("batch_id", "window_start", "zone_id", "line")


APPEND_LOG_BATCHES_SQL = f"SELECT DISTINCT batch_id, window_start, zone_id, {PRICE_JSON} AS line FROM surge_log"


def maintain_live_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clear_at: datetime = datetime(2025, 1, 24, tzinfo=UTC),
    as_of: datetime | None = None,
) -> DataFrame:
    """Load, clear and run maintenance on a new live log, and report what remains stored for each batch.

    The typed log's batches from before ``clear_at`` are appended and cleared, then the rest are appended.
    Maintenance runs at ``as_of`` (default: the last write time). A batch's age is based on its latest row.
    """
    log = ResultLog(spark, f"{output or new_scratch_path(spark, 'upkeep')}/log")
    if not log.is_new():
        raise ValueError(f"{output} already holds a log, which this job would clear.")
    prices = tables.surge_log(spark, data_dir)
    written_at = F.col("written_at")
    by_batch = (
        prices.select("batch_id", written_at, *PRICE_KEY).distinct().groupBy("batch_id")
    )
    batches = materialize(
        by_batch.agg(
            F.max(written_at).alias("written_at"), F.count("*").alias("delivered_rows")
        )
    )
    as_of = as_of or EPOCH + timedelta(
        microseconds=batches.agg(F.max(F.unix_micros(written_at))).first()[0] or 0
    )

    is_before_clear = written_at < clear_at
    cleared_ids = broadcast_if_small(batches.filter(is_before_clear).select("batch_id"))
    log.start_over()
    log.append_batches(
        prices.join(cleared_ids, "batch_id", "left_semi"),
        batches.filter(is_before_clear),
    )
    log.clear()
    log.free_own()
    log.start_over()
    log.append_batches(
        prices.join(cleared_ids, "batch_id", "left_anti"),
        batches.filter(~is_before_clear | written_at.isNull()),
    )
    log.upkeep(as_of)

    size_aggs = F.count("*").alias("stored_rows"), F.sum(F.octet_length("line")).alias(
        "line_bytes"
    )
    report = batches.join(
        log.read_lines(parse=False).groupBy("batch_id").agg(*size_aggs),
        "batch_id",
        "left",
    ).fillna(0)
    is_expired = log_history.is_expired(written_at, F.lit(as_of))
    outcome = (
        F.when(written_at < clear_at, "cleared")
        .when(is_expired, "expired")
        .otherwise("kept")
        .alias("outcome")
    )
    return report.select(
        "batch_id", written_at, outcome, "delivered_rows", "stored_rows", "line_bytes"
    )


MAINTAIN_LIVE_LOG_SQL = f"""
WITH batches AS (
    SELECT batch_id, max(written_at) AS written_at, count(*) AS delivered_rows, sum(strlen({PRICE_JSON})) AS bytes
    FROM (SELECT DISTINCT * FROM surge_log) GROUP BY batch_id
)
SELECT batch_id, written_at,
       CASE WHEN written_at < TIMESTAMPTZ '2025-01-24 00:00:00+00' THEN 'cleared'
            WHEN written_at <= newest - INTERVAL 720 HOUR THEN 'expired' ELSE 'kept' END AS outcome,
       delivered_rows, if(outcome = 'kept', delivered_rows, 0) AS stored_rows,
       if(outcome = 'kept', bytes, 0)::BIGINT AS line_bytes
FROM (SELECT *, max(written_at) OVER () AS newest FROM batches)
"""


def export_log_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed log as one JSON array per batch, in log order."""
    return log_history.serialize_batches(tables.surge_log(spark, data_dir, spread=True))


EXPORT_LOG_BATCHES_SQL = f"""
SELECT batch_id, count(*) AS record_count,
       '[' || string_agg({PRICE_JSON}, ',' ORDER BY window_start, zone_id NULLS LAST) || ']' AS json_array
FROM surge_log GROUP BY batch_id
"""


def export_log_pages(
    spark: SparkSession, data_dir: str, page_size: int = log_history.PAGE_SIZE
) -> DataFrame:
    """Paginate the typed log, in log order, into JSON arrays of bounded size regardless of log or batch size."""
    return log_history.log_pages(tables.surge_log(spark, data_dir), page_size)


EXPORT_LOG_PAGES_SQL = f"""
SELECT (row_no - 1) // 500 + 1 AS page_no, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       count(*) AS record_count, '[' || string_agg({PRICE_JSON}, ',' ORDER BY row_no) || ']' AS json_array
FROM (SELECT *, row_number() OVER (ORDER BY batch_id, window_start, zone_id NULLS LAST) AS row_no FROM surge_log)
GROUP BY page_no
"""


def log_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Copy the log rows under 30 days old at ``as_of`` (default: the last write time) to a new table."""
    log = tables.surge_log(spark, data_dir)
    as_of_col = (
        F.lit(as_of) if as_of else log_history.collect_max_as_literal(log, "written_at")
    )
    return tables.write_table(
        log_history.retained(log, as_of_col),
        output or new_scratch_path(spark, "retained"),
    )


LOG_RETENTION_SQL = """
SELECT * FROM surge_log WHERE written_at > (SELECT max(written_at) FROM surge_log) - INTERVAL 720 HOUR
"""


def compact_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the final version of each window and zone to a new table."""
    compacted = log_history.compacted(tables.surge_log(spark, data_dir))
    return tables.write_table(compacted, output or new_scratch_path(spark, "compacted"))


COMPACT_LOG_SQL = """
SELECT * EXCLUDE (batch_id, written_at), batch_id, written_at, count(*) OVER versions AS version_count
FROM (SELECT DISTINCT * FROM surge_log) WINDOW versions AS (PARTITION BY window_start, zone_id)
QUALIFY batch_id = max(batch_id) OVER versions
"""


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the log by day for duplicate batches, prices that violate the current rule, and decreasing counts."""
    return log_history.build_daily_audit(tables.surge_log(spark, data_dir))


AUDIT_LOG_SQL = f"""
WITH versions AS (
    SELECT *, demand_count < lag(demand_count) OVER same_key OR supply_count < lag(supply_count) OVER same_key AS fell
    FROM (SELECT *, count(*) AS copies FROM surge_log GROUP BY ALL)
    WINDOW same_key AS (PARTITION BY window_start, zone_id ORDER BY batch_id)
)
SELECT written_at::DATE AS log_date, sum(copies)::BIGINT AS row_count, count(DISTINCT batch_id) AS batch_count,
       sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (abs(surge_multiplier - {MULTIPLIER}) > 1e-9 OR is_hotspot <> (surge_multiplier > 2))
           AS mispriced_rows,
       count(*) FILTER (fell) AS falling_rows
FROM versions GROUP BY log_date
"""


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each window's published price changed between its first and final versions."""
    return log_history.summarize_revisions(tables.surge_log(spark, data_dir))


PRICE_REVISIONS_SQL = """
WITH versions AS (
    SELECT *, is_hotspot <> lag(is_hotspot) OVER (PARTITION BY window_start, zone_id ORDER BY batch_id) AS flipped
    FROM (SELECT DISTINCT * FROM surge_log)
)
SELECT window_start, zone_id, count(*) AS version_count,
       arg_min(surge_multiplier, batch_id) AS first_multiplier,
       arg_max(surge_multiplier, batch_id) AS final_multiplier,
       min(surge_multiplier) AS min_multiplier, max(surge_multiplier) AS max_multiplier,
       count(*) FILTER (flipped) AS hotspot_flips, count(*) FILTER (written_at >= window_end) AS late_versions
FROM versions GROUP BY ALL HAVING count(*) > 1
"""


def serve_log_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored log object, regardless of format, to the JSON array that the dashboard fetches."""
    return legacy_logs.as_json_arrays(tables.log_objects(spark, data_dir, spread=True))


SERVE_LOG_ARRAYS_SQL = f"""
WITH {_VALID_FRAGMENTS_CTE}
SELECT object_path, json_array_length(json_array)::BIGINT AS record_count, json_array
FROM (SELECT *, coalesce(whole, concat('[', array_to_string(lines, ','), ']')) AS json_array FROM parts)
"""


def read_log_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored log objects, regardless of format, into one typed row per record."""
    return legacy_logs.read_records(tables.log_objects(spark, data_dir)).drop(
        "updated_at"
    )


READ_LOG_OBJECTS_SQL = f"WITH {_RECORDS_CTE} SELECT * EXCLUDE (updated_at) FROM records"


def expire_log_objects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Copy the log objects under 30 days old at ``as_of``, and return the expiry status of every object.

    ``as_of`` defaults to the last write time.
    """
    objects = tables.log_objects(spark, data_dir)
    as_of_col = (
        F.lit(as_of)
        if as_of
        else log_history.collect_max_as_literal(objects, "updated_at")
    )
    flagged = legacy_logs.with_expiry(objects, as_of_col)
    tables.write_table(
        flagged.filter(~F.col("expired")).select(LOG_OBJECT.names),
        output or new_scratch_path(spark, "objects"),
    )
    return flagged.drop("body")


EXPIRE_LOG_OBJECTS_SQL = """
SELECT object_path, updated_at, coalesce(strlen(body), 0) AS body_bytes,
       updated_at <= max(updated_at) OVER () - INTERVAL 720 HOUR AS expired
FROM log_objects
"""


def migrate_log_objects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the legacy and typed logs into a table with one price per window and zone. The job is idempotent."""
    merged = legacy_logs.merge_log_history(
        tables.log_objects(spark, data_dir), tables.surge_log(spark, data_dir)
    )
    history = VersionedTable(
        spark, output or new_scratch_path(spark, "history"), merged.schema
    )
    history.write(merged, "migration")
    return history.read()


MIGRATE_LOG_OBJECTS_SQL = f"""
WITH {_RECORDS_CTE}
SELECT window_start, window_end, zone_id, demand_count, supply_count, surge_multiplier, is_hotspot,
       coalesce(object_path, 'surge_log') AS origin
FROM (SELECT * FROM surge_log UNION ALL BY NAME SELECT * FROM records WHERE window_start IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY window_start, zone_id
                           ORDER BY batch_id DESC NULLS LAST, updated_at DESC, object_path DESC, record_no DESC) = 1
"""
