"""Jobs that build and refresh the dashboard's tables and cards, and audit what it displayed."""

from pyspark.sql import DataFrame, SparkSession

from ridetide.operators import board
from ridetide.operators.log_history import newest
from ridetide.plans.shared_sql import MULTIPLIER_LABEL, TIER
from ridetide.sources import tables
from ridetide.sources.scratch import materialize, new_scratch_path
from ridetide.sources.versioned_table import VersionedTable

_LOG_ORDER = "batch_id, window_start, zone_id NULLS LAST"
_SURGE_ORDER = f"surge_multiplier DESC, {_LOG_ORDER}"
_LAST_APPENDED_ORDER = "batch_id DESC, window_start DESC"

_TABLE_TEMPLATE = f"""
SELECT row_number() OVER (ORDER BY {{order}}) AS row_no, batch_id, window_start, zone_id, demand_count, supply_count,
       {TIER} AS tier, {MULTIPLIER_LABEL} AS surge_label, if(is_hotspot, '🔥 Yes', 'No') AS hotspot_label
FROM surge_log
"""

_CARDS_TEMPLATE = f"""
SELECT row_number() OVER (ORDER BY {{order}}) AS card_no, zone_id, batch_id, window_start, demand_count,
       supply_count, surge_multiplier, is_hotspot, {TIER} AS tier, {MULTIPLIER_LABEL} AS surge_label
FROM (SELECT * FROM surge_log QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY {{choice}}) = 1)
"""

_BATCH_CARDS_CTE = """cards AS (
    SELECT * FROM surge_log QUALIFY row_number() OVER (PARTITION BY zone_id, batch_id ORDER BY window_start DESC) = 1
)"""


def dashboard_table_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default table: the full log sorted by zone and formatted for display."""
    return board.table_by_zone(tables.surge_log(spark, data_dir))


DASHBOARD_TABLE_BY_ZONE_SQL = _TABLE_TEMPLATE.format(
    order=f"zone_id COLLATE en NULLS LAST, {_LOG_ORDER}"
)


def dashboard_table_by_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the highest-surge table: the full log sorted by multiplier and formatted for display."""
    return board.table_by_surge(tables.surge_log(spark, data_dir))


DASHBOARD_TABLE_BY_SURGE_SQL = _TABLE_TEMPLATE.format(order=_SURGE_ORDER)


def dashboard_cards_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default card grid: one card per zone, showing its last appended row."""
    return board.build_cards(
        board.get_last_appended_per_zone(tables.surge_log(spark, data_dir)),
        board.zone_order(),
    )


DASHBOARD_CARDS_LATEST_SQL = _CARDS_TEMPLATE.format(
    choice=_LAST_APPENDED_ORDER, order="zone_id COLLATE en NULLS LAST, zone_id"
)


def dashboard_cards_lowest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the card grid for the highest-surge sort, where each card ends up showing its zone's lowest multiplier."""
    return board.build_cards(
        board.get_lowest_multiplier_per_zone(tables.surge_log(spark, data_dir)),
        board.surge_order(),
    )


DASHBOARD_CARDS_LOWEST_SQL = _CARDS_TEMPLATE.format(
    choice=f"surge_multiplier, {_LAST_APPENDED_ORDER}", order=_SURGE_ORDER
)


def surge_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by the multiplier of their latest window, to show where prices are currently highest."""
    return board.build_cards(
        board.newest_window(tables.surge_log(spark, data_dir)), board.surge_order()
    )


SURGE_LEADERBOARD_SQL = _CARDS_TEMPLATE.format(
    choice="window_start DESC, batch_id DESC", order=_SURGE_ORDER
)


def dashboard_refresh_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh a stored copy of all open dashboards from the log, and return the changes that were applied."""
    displayed_cards = tables.board_cards(spark, data_dir).drop("drawn_at")
    cards_table = VersionedTable(
        spark, output or new_scratch_path(spark, "cards"), displayed_cards.schema
    )
    if cards_table.is_new():
        cards_table.write(displayed_cards, "copy")
    changes = materialize(
        board.compute_card_changes(
            cards_table.read(), tables.surge_log(spark, data_dir)
        )
    )
    cards_table.write(board.apply_card_changes(changes), "refresh")
    return changes


DASHBOARD_REFRESH_MERGE_SQL = f"""
WITH latest AS (
    SELECT * FROM surge_log QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY {_LAST_APPENDED_ORDER}) = 1
), wanted AS (
    SELECT board_id, unnest((SELECT list(latest) FROM latest), recursive := true)
    FROM (SELECT DISTINCT board_id FROM board_cards)
)
SELECT coalesce(w.board_id, c.board_id) AS board_id, coalesce(w.zone_id, c.zone_id) AS zone_id,
       CASE WHEN c.board_id IS NULL THEN 'insert' WHEN w.board_id IS NULL THEN 'remove' ELSE 'update' END AS action,
       w.demand_count, w.supply_count, w.surge_multiplier, w.is_hotspot
FROM wanted w FULL JOIN board_cards c ON c.board_id = w.board_id AND c.zone_id IS NOT DISTINCT FROM w.zone_id
"""


def active_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone in the log with its row and window counts and its first and last write times."""
    return board.active_zones(tables.surge_log(spark, data_dir))


ACTIVE_ZONES_SQL = """
SELECT zone_id, count(*) AS row_count, count(DISTINCT window_start) AS window_count,
       min(written_at) AS first_written_at, max(written_at) AS last_written_at
FROM surge_log GROUP BY zone_id
"""


def stale_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones that dashboards still display but that have no log rows within the 30-day retention period."""
    log = tables.surge_log(spark, data_dir)
    return board.find_stale_zones(
        tables.board_cards(spark, data_dir), log, newest(log, "written_at")
    )


STALE_ZONES_SQL = """
WITH retained AS (
    SELECT * FROM surge_log WHERE written_at > (SELECT max(written_at) FROM surge_log) - INTERVAL 720 HOUR
)
SELECT *, (SELECT max(written_at) FROM surge_log l WHERE l.zone_id IS NOT DISTINCT FROM c.zone_id) AS last_logged_at
FROM (SELECT zone_id, count(*) AS board_count FROM board_cards GROUP BY zone_id) c
WHERE NOT EXISTS (SELECT 1 FROM retained r WHERE r.zone_id IS NOT DISTINCT FROM c.zone_id)
"""


def daily_board_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build end-of-day snapshots of the dashboard, for auditing what was displayed."""
    return board.build_daily_snapshots(tables.surge_log(spark, data_dir))


DAILY_BOARD_HISTORY_SQL = f"""
SELECT board_date, zone_id, batch_id, window_start, demand_count, supply_count, surge_multiplier, is_hotspot
FROM (SELECT DISTINCT written_at::DATE AS board_date FROM surge_log) JOIN surge_log ON written_at::DATE <= board_date
QUALIFY row_number() OVER (PARTITION BY board_date, zone_id ORDER BY {_LAST_APPENDED_ORDER}) = 1
"""


def card_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the updates in which a late event rolled a zone's card back to an older window."""
    return board.find_card_rollbacks(tables.surge_log(spark, data_dir))


CARD_ROLLBACKS_SQL = f"""
WITH {_BATCH_CARDS_CTE}
SELECT zone_id, batch_id, window_start, surge_multiplier,
       lag(window_start) OVER shown AS previous_window_start, lag(surge_multiplier) OVER shown AS previous_multiplier
FROM cards WINDOW shown AS (PARTITION BY zone_id ORDER BY batch_id)
QUALIFY window_start < previous_window_start
"""


def displayed_tier_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each zone's card displayed each price tier, up to the log's last write."""
    log = tables.surge_log(spark, data_dir)
    return board.compute_tier_display_time(log, newest(log, "written_at"))


DISPLAYED_TIER_TIME_SQL = f"""
WITH {_BATCH_CARDS_CTE}, shown AS (
    SELECT *, coalesce(lead(written_at) OVER (PARTITION BY zone_id ORDER BY written_at, batch_id),
                       (SELECT max(written_at) FROM surge_log)) AS replaced_at
    FROM cards
)
SELECT zone_id, {TIER} AS tier, count(*) AS card_count,
       sum(epoch_us(replaced_at) - epoch_us(written_at)) / 1e6 AS shown_seconds
FROM shown GROUP BY ALL
"""
