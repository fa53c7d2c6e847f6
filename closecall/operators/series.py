"""Exact window computations that stay distributed when keys are skewed.

A Spark window sends all rows of a key to one task. That is the cheapest plan for small groups,
such as a series with one row per day. Stored rows have no such bound: one symbol, or duplicates
of a single row, may make up a third of the table.

Keys that ``skew.hot_keys`` doesn't flag use a plain window. Hot keys are range-partitioned into
consecutive segments, each computed by its own task. Only a few rows per segment are then
exchanged across segments: its boundary rows or its totals.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closecall.functions.columns import ColumnOrName
from closecall.operators.skew import task_count
from closecall.session import materialize


def _assign_segments(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort the rows, adding a ``_segment`` ID and a ``_position`` that is consecutive within it.

    The source partition ID breaks ties, so even a run of duplicates can be split across segments.
    The result is materialized because range boundaries differ from one evaluation to the next.
    """
    tagged = rows.withColumn("_origin", F.spark_partition_id())
    partitioned = tagged.repartitionByRange(task_count(rows), *order, "_origin")
    segment_columns = {
        "_segment": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return materialize(
        partitioned.drop("_origin")
        .sortWithinPartitions(*order)
        .withColumns(segment_columns)
    )


def _repartition_by_segment(segments: DataFrame) -> DataFrame:
    return segments.repartitionById(task_count(segments), "_segment")


def _segment_bounds(segments: DataFrame) -> DataFrame:
    """Return each segment's first and last position. There is at most one row per shuffle partition."""
    return segments.groupBy("_segment").agg(
        F.min("_position").alias("_first"), F.max("_position").alias("_last")
    )


def with_bounded_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
    *,
    hot: Column | None,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Apply ``compute(rows, window)`` over a bounded window per key, splitting hot keys across tasks.

    ``compute`` must preserve every row and column, and look at most ``before`` rows back and ``after``
    rows ahead in total. ``hot`` is the predicate from ``hot_keys``.
    """
    key_window = Window.partitionBy(*keys).orderBy(*order)
    if hot is None:
        return compute(rows, key_window)

    def is_near_boundary(head_rows: int, tail_rows: int) -> Column:
        return (F.col("_position") - F.col("_first") < head_rows) | (
            F.col("_last") - F.col("_position") < tail_rows
        )

    segments = _assign_segments(rows.where(hot), [*keys, *order])
    segments = segments.join(F.broadcast(_segment_bounds(segments)), "_segment")
    segment_results = compute(
        _repartition_by_segment(segments),
        Window.partitionBy("_segment", *keys).orderBy("_position"),
    )
    # The frame of any row near a boundary lies within ``before + after`` rows of a boundary.
    boundary_rows = segments.where(is_near_boundary(before + after, before + after))
    boundary_results = compute(
        boundary_rows, Window.partitionBy(*keys).orderBy("_position")
    )
    hot_results = segment_results.where(~is_near_boundary(before, after)).unionByName(
        boundary_results.where(is_near_boundary(before, after))
    )
    return compute(rows.where(~hot), key_window).unionByName(
        hot_results.drop("_segment", "_position", "_first", "_last")
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    hot: Column | None,
    sums: Mapping[str, ColumnOrName] | None = None,
    maxima: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` per key, including the current row. Both map output column names to inputs.

    Nulls are ignored. ``hot`` is the predicate from ``hot_keys``.
    """
    measures = [
        (name, F.sum, _null_safe_add, value) for name, value in (sums or {}).items()
    ]
    measures += [
        (name, F.max, F.greatest, value) for name, value in (maxima or {}).items()
    ]

    def add_aggregates(df: DataFrame, window: WindowSpec) -> DataFrame:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {
                name: aggregate(value).over(running_window)
                for name, aggregate, _, value in measures
            }
        )

    key_window = Window.partitionBy(*keys).orderBy(*order)
    if hot is None:
        return add_aggregates(rows, key_window)

    segments = _assign_segments(rows.where(hot), [*keys, *order]).withColumn(
        "_key", F.struct(*keys)
    )
    segment_totals = segments.groupBy("_key", "_segment").agg(
        *[aggregate(value).alias(name) for name, aggregate, _, value in measures]
    )
    prefix_window = (
        Window.partitionBy("_key")
        .orderBy("_segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = F.struct(
        *[
            aggregate(name).over(prefix_window).alias(name)
            for name, aggregate, _, _ in measures
        ]
    )
    prefix_totals = segment_totals.select(
        "_key",
        "_segment",
        F.when(F.count("*").over(prefix_window) > 0, prefix_aggs).alias("_carry"),
    )
    # Only a segment's first key can start in an earlier segment, so at most one row per segment is broadcast.
    prefix_totals = F.broadcast(prefix_totals.where(F.col("_carry").isNotNull()))
    hot_results = (
        add_aggregates(
            _repartition_by_segment(segments),
            Window.partitionBy("_segment", *keys).orderBy("_position"),
        )
        .join(prefix_totals, ["_key", "_segment"], "left")
        .withColumns(
            {
                name: combine(F.col(name), F.col("_carry")[name])
                for name, _, combine, _ in measures
            }
        )
    )
    return add_aggregates(rows.where(~hot), key_window).unionByName(
        hot_results.drop("_key", "_segment", "_position", "_carry")
    )


def with_global_row_number(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add a 1-based global row number as ``place``, without sorting in a single task."""
    segments = _assign_segments(rows, order)
    bounds = sorted(_segment_bounds(segments).collect())
    first_row_numbers = accumulate(
        (last - first + 1 for _, first, last in bounds), initial=1
    )
    offsets = pa.table(
        {
            "_segment": pa.array([segment for segment, _, _ in bounds], pa.int32()),
            "_shift": pa.array(
                [
                    row_number - first
                    for (_, first, _), row_number in zip(bounds, first_row_numbers)
                ],
                pa.int64(),
            ),
        }
    )
    joined = segments.join(
        F.broadcast(rows.sparkSession.createDataFrame(offsets)), "_segment"
    )
    return joined.select(
        (F.col("_position") + F.col("_shift")).alias("place"), *rows.columns
    )
