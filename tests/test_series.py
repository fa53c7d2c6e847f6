"""Test that skew handling splits hot keys across tasks and exactly matches plain window and join results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from closecall.functions.columns import ascending
from closecall.operators import skew
from closecall.operators.series import (
    with_bounded_window,
    with_global_row_number,
    with_running_aggregates,
)
from closecall.operators.skew import hot_keys, join_summary, salted_left_join
from tests.support import assert_rows, get_query_plan, settings

ORDER_COLUMNS = ("time", "value")


@pytest.fixture
def rows(spark):
    """Return a DataFrame with a hot key, a hot null key, duplicate rows and several small groups."""
    rng = random.Random(3)
    keys = ["hot"] * 90 + [None] * 25 + ["a", "b", "b", "c", "c", "c"]
    rows = [
        (key, rng.choice([None, *range(60)]), rng.choice([None, *range(9)]))
        for key in keys
    ]
    rows += [("copies", 1, 1)] * 60
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "key string, time int, value int")


def neighbourhood(part, window):
    return part.withColumns(
        {
            "earlier": F.lag("value", 7).over(window),
            "later": F.lead("value", 2).over(window),
            "nearby": F.sum("value").over(window.rowsBetween(-7, 2)),
        }
    )


def test_small_groups_are_not_hot(rows):
    assert hot_keys(rows, "key") is None


def test_only_large_groups_are_hot(rows, tiny_groups):
    assert_rows(
        rows.where(hot_keys(rows, "key")).select("key").distinct(),
        [("hot",), (None,), ("copies",)],
    )


def test_all_keys_are_treated_as_hot_when_hot_key_limit_is_exceeded(
    rows, tiny_groups, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 2)
    assert rows.where(hot_keys(rows, "key")).count() == rows.count()


@pytest.mark.parametrize("segments", [1, 4, 50], ids="{} segments".format)
def test_bounded_window_matches_plain_window_across_segments(
    spark, rows, tiny_groups, segments
):
    order = ascending(*ORDER_COLUMNS)
    with settings(spark, {"spark.sql.shuffle.partitions": str(segments)}):
        actual = with_bounded_window(
            rows,
            ["key"],
            order,
            neighbourhood,
            hot=hot_keys(rows, "key"),
            before=7,
            after=2,
        )
        assert_rows(
            actual, neighbourhood(rows, Window.partitionBy("key").orderBy(*order))
        )


@pytest.mark.parametrize("segments", [1, 4, 50], ids="{} segments".format)
def test_running_aggregates_accumulate_across_segments(
    spark, rows, tiny_groups, segments
):
    aggregates = {
        "sums": {"number": F.lit(1), "total": "value"},
        "maxima": {"best": F.struct("value", "time")},
    }
    order = [F.desc("time"), F.asc("value")]
    with settings(spark, {"spark.sql.shuffle.partitions": str(segments)}):
        actual = with_running_aggregates(
            rows, ["key"], order, hot=hot_keys(rows, "key"), **aggregates
        )
        assert_rows(
            actual,
            with_running_aggregates(rows, ["key"], order, hot=None, **aggregates),
        )


def test_global_row_numbers_are_consecutive_across_segments(rows, tiny_groups):
    order = ascending("key", *ORDER_COLUMNS)
    assert_rows(
        with_global_row_number(rows, order),
        [
            (row_number, *row)
            for row_number, row in enumerate(rows.orderBy(*order).collect(), 1)
        ],
    )


def test_salted_join_matches_plain_join(rows, tiny_groups):
    right = rows.where("value = 2").select("key", F.col("time").alias("matched"))
    assert_rows(
        salted_left_join(rows, right, ["key"], hot_keys(rows, "key")),
        rows.join(right, "key", "left"),
    )


def test_identical_rows_are_distributed_across_tasks(spark):
    duplicates_df = spark.range(0, 8_000, 1, 8).select(
        *[F.floor(F.col("id") / 8_000).alias(name) for name in ("key", *ORDER_COLUMNS)]
    )
    with settings(
        spark,
        {
            skew.GROUP_LIMIT_CONF_KEY: "100",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        is_hot = hot_keys(duplicates_df, "key")
        for result in (
            with_bounded_window(
                duplicates_df,
                ["key"],
                ORDER_COLUMNS,
                neighbourhood,
                hot=is_hot,
                before=7,
                after=2,
            ),
            with_running_aggregates(
                duplicates_df,
                ["key"],
                ORDER_COLUMNS,
                hot=is_hot,
                sums={"number": F.lit(1)},
            ),
            salted_left_join(
                duplicates_df,
                spark.range(1).select(F.col("id").alias("key"), "id"),
                ["key"],
                is_hot,
            ),
        ):
            partition_ids = [
                row.task
                for row in result.withColumn("task", F.spark_partition_id()).collect()
            ]
            assert (
                len(partition_ids) == 8_000
                and max(map(partition_ids.count, set(partition_ids))) <= 4_000
            )


def test_join_summary_uses_aqe_skew_join_for_hot_key(spark):
    skewed_df = spark.range(0, 30_000, 1, 8).withColumn(
        "key", F.greatest("id", F.lit(20_000))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined = join_summary(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert len(joined.collect()) == 30_000 and "skew=true" in get_query_plan(joined)
