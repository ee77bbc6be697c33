"""Check that the skew-resistant operators match standard window functions and split hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridetide.operators.ordering import (
    get_last_per_key,
    number_rows,
    with_last_non_null,
    with_previous,
)
from ridetide.session import session_settings
from tests.helpers import assert_same_rows, records

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed rows: half share one key, a sixth have a null key, and the first sort column has ties and nulls."""
    return spark.range(ROW_COUNT).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 499) END AS key",
        "nullif(hash(id) % 7, 0) AS major",
        "id",
    )


def make_window_spec():
    return Window.partitionBy("key").orderBy("major", "id")


def compute_max_task_share(df) -> float:
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        rows_per_task = Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.parametrize("partitions", ["1", "8", "4000"])
def test_with_previous_matches_lag(spark, rows, partitions):
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        lagged_df = with_previous(rows, ["key"], ["major", "id"], ["id"])
    actual = lagged_df.withColumn("previous", F.col("previous.id"))
    assert_same_rows(
        actual.toArrow(),
        rows.withColumn("previous", F.lag("id").over(make_window_spec())).toArrow(),
    )


@pytest.mark.parametrize("partitions", ["1", "8", "4000"])
def test_with_last_non_null_forward_fills_sparse_values_across_partitions(
    spark, rows, partitions
):
    sparse_cols = {
        f"every_{step}": F.when(F.col("id") % step == 0, F.col("id"))
        for step in (5, 9000)
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        actual = with_last_non_null(rows, ["key"], ["major", "id"], sparse_cols)
    preceding_window = make_window_spec().rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.withColumns(
        {
            name: F.last(col, True).over(preceding_window)
            for name, col in sparse_cols.items()
        }
    )
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_hot_key_is_distributed_across_tasks(rows):
    single_key_df = rows.withColumn("key", F.col("id") < 0)
    assert (
        compute_max_task_share(with_previous(single_key_df, ["key"], ["id"], ["id"]))
        < 0.3
    )
    assert (
        compute_max_task_share(
            with_last_non_null(single_key_df, ["key"], ["id"], {"seen": F.col("major")})
        )
        < 0.3
    )


def test_results_are_stable_after_shuffle_output_loss(spark, rows):
    results = [
        with_previous(rows, ["key"], ["id"], ["id"]),
        with_last_non_null(rows, ["key"], ["id"], {"seen": F.col("major")}),
        number_rows(rows, ["major"], "row_no"),
    ]
    expected = [Counter(result.collect()) for result in results]
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    map_output_tracker.removeOutputsOnHost(spark.conf.get("spark.driver.host"))
    assert [Counter(result.collect()) for result in results] == expected


def test_number_rows_matches_row_number_across_partitions(spark, rows):
    duplicates_df = rows.drop("id")
    order = [F.desc_nulls_last("key"), F.col("major")]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = number_rows(duplicates_df, order, "row_no")
    expected = duplicates_df.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*order)).cast("long")
    )
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_number_rows_distributes_duplicates_across_partitions(spark, rows):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = number_rows(
            rows.repartition(8).select((F.col("id") < 0).alias("same")),
            ["same"],
            "row_no",
        )
    assert len(numbered_df.inputFiles()) >= 4
    assert records(numbered_df, "row_no") == [
        (row_no,) for row_no in range(1, ROW_COUNT + 1)
    ]


@pytest.mark.parametrize("order", [["id"], ["major", "id"]])
def test_get_last_per_key_matches_window_deduplication(rows, order):
    rank = F.row_number().over(Window.partitionBy("key").orderBy(*map(F.desc, order)))
    expected = rows.withColumn("rank", rank).filter("rank = 1").drop("rank")
    assert_same_rows(
        get_last_per_key(rows, ["key"], order).toArrow(), expected.toArrow()
    )
