"""Alerts for zones that become, or stop being, a hotspot, from a stream of log rows.

A per-key stateful operator would send all of a zone's rows in a batch to one task. Instead, each zone's latest row
is stored in a state table under the checkpoint, so each batch runs as a regular distributed query.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridetide.functions import floor_div
from ridetide.operators.joins import join_null_safe
from ridetide.operators.ordering import get_last_per_key
from ridetide.schemas import LOG_ROW
from ridetide.sources.batch_log import BatchLog
from ridetide.sources.versioned_table import VersionedTable
from ridetide.streaming.job import StreamJob
from ridetide.streaming.sinks import build_table_sink

BATCHES_PER_BUCKET = 16_384

ALERT_SCHEMA = (
    StructType()
    .add("zone_id", "string")
    .add("price_batch_id", "long")
    .add("window_start", "timestamp")
    .add("alert", "string")
    .add("surge_multiplier", "double")
)

_ZONE_STATE_SCHEMA = StructType(
    [
        LOG_ROW[name]
        for name in (
            "zone_id",
            "batch_id",
            "window_start",
            "surge_multiplier",
            "is_hotspot",
        )
    ]
)


def build_alerts_job(
    log_rows: DataFrame, alerts: BatchLog, checkpoint: str
) -> StreamJob:
    """Build a job that appends each hotspot alert once. Each zone's log rows must arrive in batch order."""
    state = VersionedTable(
        log_rows.sparkSession, f"{checkpoint}/zones", _ZONE_STATE_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        state_df = state.read()
        alerts.append_batch(detect_hotspot_changes(state_df, batch_df), batch_id)
        alerts.roll_up_when_due()
        return get_last_per_key(
            state_df.union(batch_df), ["zone_id"], ["window_start", "batch_id"]
        )

    return StreamJob(
        log_rows.select(_ZONE_STATE_SCHEMA.names),
        build_table_sink(state, process_batch),
        checkpoint,
        [alerts],
    )


def detect_hotspot_changes(
    state_df: DataFrame, batch_df: DataFrame, bucket_size: int = BATCHES_PER_BUCKET
) -> DataFrame:
    """Return an alert for each hotspot state change, given each zone's latest previous row in ``state_df``.

    Rows are sorted only within buckets of ``bucket_size`` batch IDs. Each run of updates to a window is aggregated
    to one row, and only those rows are ordered per zone, to drop stale runs and find each run's initial state.
    """
    # Progress is tracked per zone, so file arrival order across zones does not matter.
    position = F.struct("window_start", "batch_id")
    joined_df = join_null_safe(
        batch_df,
        state_df.select("zone_id", position.alias("reached")),
        ["zone_id"],
        "left",
    )
    new_rows = joined_df.filter(
        F.col("reached").isNull() | (position > F.col("reached"))
    ).select(batch_df.columns)
    new_rows = new_rows.distinct().withColumn(
        "stretch", floor_div("batch_id", bucket_size)
    )
    bucket_window = Window.partitionBy("zone_id", "stretch").orderBy(
        "batch_id", "window_start"
    )
    updates = _drop_stale_window_updates(new_rows, bucket_window)

    run_keys = ["zone_id", "stretch", "window_start"]
    runs = updates.groupBy(*run_keys).agg(
        *[
            F.min_by(name, "batch_id").alias(name)
            for name in ("batch_id", "surge_multiplier", "is_hotspot")
        ],
        F.max_by("is_hotspot", "batch_id").alias("ends_hot"),
    )
    combined_df = runs.unionByName(
        state_df.withColumn("ends_hot", F.col("is_hotspot")), allowMissingColumns=True
    )
    zone_window = Window.partitionBy("zone_id").orderBy(
        F.asc_nulls_first("stretch"), "window_start"
    )
    lagged_df = _drop_stale_window_updates(combined_df, zone_window).withColumn(
        "was_hot", F.lag("ends_hot", 1, False).over(zone_window)
    )
    valid_runs = lagged_df.filter(F.col("stretch").isNotNull())

    has_changed = F.col("is_hotspot") != F.col("was_hot")
    is_same_run = F.lag("window_start").over(bucket_window) == F.col("window_start")
    in_run_changes = updates.withColumn(
        "was_hot", F.when(is_same_run, F.lag("is_hotspot").over(bucket_window))
    ).filter(has_changed)
    alerts = (
        valid_runs.filter(has_changed)
        .select(in_run_changes.columns)
        .union(join_null_safe(in_run_changes, valid_runs.select(*run_keys), run_keys))
    )
    return alerts.select(
        "zone_id",
        F.col("batch_id").alias("price_batch_id"),
        "window_start",
        F.when(F.col("is_hotspot"), "start").otherwise("end").alias("alert"),
        "surge_multiplier",
    )


def _drop_stale_window_updates(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
    """Drop updates to a window that arrive after a later window has been seen."""
    with_running_max = df.withColumn(
        "newest_window", F.max("window_start").over(window_spec)
    )
    return with_running_max.filter(
        F.col("window_start") == F.col("newest_window")
    ).drop("newest_window")
