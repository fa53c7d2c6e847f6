"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from closecall.functions.columns import all_of
from closecall.session import new_scratch_path

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20
# Kernels with small outputs can process this much input at a time.
BATCH_GROUP_BYTES = 4 << 20

# Maximum row count for broadcasting a table of a few numeric columns; larger tables use a shuffle join.
MAX_BROADCAST_KEYS = 1_000_000

SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 8,
}

Kernel = Callable[[pa.Array], pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 1 MB, unless the session already sets a limit.

    Text operators allocate arrays roughly twenty times the size of their input, so this setting
    bounds worker memory. A single row that exceeds the limit is not split.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def group_batches[B: (pa.Array, pa.RecordBatch)](
    batches: Iterator[B],
) -> Iterator[list[B]]:
    """Group consecutive batches into lists of about ``BATCH_GROUP_BYTES`` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BATCH_GROUP_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def cache_kernel_per_worker(
    spark: SparkSession, build: Callable[..., Kernel], **model: Any
) -> Kernel:
    """Return a kernel that calls ``build(**model)`` once per Python worker and reuses the result across tasks.

    ``model`` is broadcast, so it must be plain data that doesn't grow with the corpus.
    """
    broadcast_state = spark.sparkContext.broadcast({"model": model})

    def kernel(batch: pa.Array) -> pa.Array:
        worker_cache = broadcast_state.value
        if "kernel" not in worker_cache:
            worker_cache["kernel"] = build(**worker_cache["model"])
        return worker_cache["kernel"](batch)

    return kernel


def apply_kernel(
    spark: SparkSession,
    kernel: Kernel,
    values: Column,
    result: pa.DataType,
    gather: bool = False,
) -> Column:
    """Apply ``kernel`` to ``values`` as an Arrow UDF, concatenating consecutive batches if ``gather`` is set."""
    limit_arrow_batch_size(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            kernel, map(pa.concat_arrays, group_batches(batches)) if gather else batches
        )

    return F.arrow_udf(process_batches, from_arrow_type(result))(values)


def unused_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a column name that doesn't collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing existing columns with the same names."""
    temp_col = unused_column_name(rows, "record")
    struct_df = rows.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def materialize(rows: DataFrame, label: str, long_rows: bool = False) -> DataFrame:
    """Write ``rows`` to Parquet in the shared scratch directory and read it back, so it is computed once.

    Like a checkpoint, the result survives executor loss. Unlike one, it supports column pruning and
    gives Spark an accurate size for broadcast decisions. Set ``long_rows`` to write small row groups,
    since a reader decodes thousands of rows from a group at a time regardless of their size.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.options(
        compression="zstd", **(SMALL_ROW_GROUP_OPTIONS if long_rows else {})
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_lookup(
    rows: DataFrame, key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join ``lookup_df`` where its first column equals ``key``, adding the match as struct column ``name``.

    The join is null-safe, and unmatched rows get a null struct. ``lookup_df`` should be materialized
    so that Spark can broadcast it if it is small, or otherwise split skewed join keys.
    """
    struct_df = lookup_df.select(F.struct("*").alias(name))
    return rows.join(
        struct_df, key.eqNullSafe(F.col(name)[lookup_df.columns[0]]), "left"
    )


def filter_by_keys(
    rows: DataFrame, key: Sequence[Column], keys_df: DataFrame, keep: bool
) -> DataFrame:
    """Keep or drop rows whose numeric ``key`` appears in ``keys_df``, using a null-safe semi or anti join.

    The distinct keys are counted first. A small key set is broadcast to avoid shuffling the text data.
    """
    key_names = [unused_column_name(rows, f"key{index}") for index in range(len(key))]
    keys_df = materialize(keys_df.toDF(*key_names).distinct(), "keys")
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        keys_df = F.broadcast(keys_df)
    join_condition = all_of(
        key_col.eqNullSafe(F.col(name)) for key_col, name in zip(key, key_names)
    )
    return rows.join(keys_df, join_condition, "left_semi" if keep else "left_anti")
