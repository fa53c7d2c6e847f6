"""Hot key detection and joins that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.functions.columns import with_column_once

GROUP_LIMIT_CONF_KEY = "spark.closecall.maxRowsPerGroup"
DEFAULT_GROUP_LIMIT = 250_000

# With more hot keys than this, listing them saves little and every key is treated as hot.
MAX_LISTED_KEYS = 1_000

# A hot join key is salted across at most this many tasks, with its matching rows replicated to each.
MAX_SALTS = 256


def hot_keys(rows: DataFrame, *keys: str, weight: int = 1) -> Column | None:
    """Return a predicate matching the keys with too many rows for one task, or None if there are none.

    It reads only the key columns, and stays valid for any table with no more rows per key and for
    any finer-grained key. ``weight`` is the processing cost of each row relative to an ordinary row.
    """
    group_limit = int(
        rows.sparkSession.conf.get(GROUP_LIMIT_CONF_KEY, str(DEFAULT_GROUP_LIMIT))
    )
    key_hash = F.xxhash64(*keys)
    hot_groups = (
        rows.groupBy(key_hash.alias("key"))
        .count()
        .where(F.col("count") * weight > group_limit)
    )
    hot_hashes = [
        row["key"]
        for row in hot_groups.orderBy("key").limit(MAX_LISTED_KEYS + 1).collect()
    ]
    if not hot_hashes:
        return None
    return (
        key_hash.isin(hot_hashes) if len(hot_hashes) <= MAX_LISTED_KEYS else F.lit(True)
    )


def task_count(rows: DataFrame) -> int:
    """Return the number of partitions to distribute hot keys across.

    An explicit count keeps Spark from coalescing the partitions again, which it would otherwise do
    because duplicate rows compress to almost nothing.
    """
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def salted_left_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], hot: Column | None
) -> DataFrame:
    """Left join on ``join_keys``, salting ``hot`` keys to distribute their left-side rows across tasks."""
    if hot is None:
        return left.join(right, list(join_keys), "left")
    n_partitions = task_count(left)
    n_salts = F.when(hot, min(n_partitions, MAX_SALTS)).otherwise(1)
    salted_left = left.withColumn(
        "_salt",
        F.pmod(F.hash(*left.columns) % n_salts + F.spark_partition_id(), n_salts),
    )
    replicated_right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_left.repartition(n_partitions, *join_keys, "_salt")
        .join(replicated_right, [*join_keys, "_salt"], "left")
        .drop("_salt")
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key aggregate so that adaptive query execution can split skewed partitions.

    Spark only optimizes a skew join if both sides come straight from a shuffle, and would otherwise
    reuse the aggregate's partitioning. Recreating the summary's key column forces another shuffle.
    """
    return rows.join(with_column_once(summary, key, F.col(key)), key, how)
