"""Parquet sinks with atomic writes.

Every write goes to a hidden temporary directory that is renamed into place once Spark finishes, so a
failed job leaves the previous table readable and can be rerun. An overwrite creates a new
numbered version and leaves the old one intact for in-flight readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from itertools import accumulate
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from closecall.functions.times import end_of
from closecall.schemas import PERIOD_END
from closecall.sources.folders import Folder

_BATCH_PREFIX = "batch-"
_STATE_FILE = "_state.json"
_VERSION = "table_version"
_BUCKET = "symbol_bucket"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PERIODS = ("week", "month", "quarter", "year")
DEFAULT_PERIOD = "month"
DEFAULT_BUCKETS = 4

# Reader options for discovering the files of all batches, with and without partition directories.
PARTITIONED_READ_OPTIONS = {"ignoreInvalidPartitionPaths": "true"}
UNPARTITIONED_READ_OPTIONS = {"recursiveFileLookup": "true"}

# Raw rows repeat their JSON payload, which zstd stores in 1/20 of the space of Spark's default codec.
COMPRESSION = "zstd"

# Target bytes for each task to sort and write when rows contain highly repetitive text.
WRITE_BYTES_KEY = "spark.closecall.bytesPerWriteTask"
DEFAULT_WRITE_BYTES = 128 << 20
# Rows from a response up to this size go to the same task, so the payload is stored once.
_WHOLE_RESPONSE_BYTES = 16 << 10


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's column names or types don't match the table schema."""


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` against ``schema`` and return its columns in schema order.

    Mismatched names or types raise immediately. A null in a required column fails at write time.
    """
    expected_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    if sorted(df.dtypes) != sorted(expected_dtypes):
        raise SchemaMismatchError(
            f"Expected the columns {expected_dtypes} but got {df.dtypes}"
        )

    def require_not_null(name: str) -> Column:
        return F.coalesce(
            name, F.raise_error(F.lit(f"Required column {name} is null"))
        ).alias(name)

    return df.select(
        *[
            field.name if field.nullable else require_not_null(field.name)
            for field in schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from unions and joins."""
    return (
        spark.range(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def _repartition_by_size(
    df: DataFrame, partition_columns: Collection[str]
) -> DataFrame:
    """Measure each output partition in one pass, then assign equal, contiguous byte ranges to tasks.

    Adaptive query execution uses compressed size, so it would give one task gigabytes of highly repetitive
    rows. The total size of a long response's bars is quadratic in its length, so they are salted accordingly.
    """
    bytes_per_task = int(
        df.sparkSession.conf.get(WRITE_BYTES_KEY, str(DEFAULT_WRITE_BYTES))
    )
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    partition_hash = F.xxhash64(*partition_columns)
    string_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_columns),
        F.lit(0).cast("long"),
    )
    sizes = dict(
        sorted(
            df.groupBy(partition_hash)
            .agg(F.sum(string_bytes + 8 * len(df.columns)))
            .collect()
        )
    )
    if not sizes:
        return df
    *start_offsets, total_bytes = accumulate(sizes.values(), initial=0)
    sc = df.sparkSession.sparkContext
    # Above this many tasks, Spark buffers each input split uncompressed instead of streaming its rows.
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    parallelism = sc.defaultParallelism
    num_tasks = min(
        max(total_bytes // bytes_per_task + 1, min(len(sizes), parallelism)),
        max(bypass_threshold, parallelism),
    )

    def lookup_by_partition(values: Collection[int]) -> Column:
        lookup = F.str_to_map(
            F.lit(",".join(f"{key}:{value}" for key, value in zip(sizes, values)))
        )
        return lookup.cast("map<bigint, bigint>")[partition_hash]

    num_salts = F.floor((string_bytes / _WHOLE_RESPONSE_BYTES) ** 2) + 1
    salt = F.pmod(F.xxhash64(*df.drop(*string_columns).columns), num_salts)
    offset = F.pmod(
        F.xxhash64(*string_columns, salt, F.spark_partition_id()),
        lookup_by_partition(sizes.values()),
    )
    task_id = F.floor(
        (lookup_by_partition(start_offsets) + offset) / total_bytes * num_tasks
    ).cast("int")
    return (
        df.withColumn("_task", task_id)
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


def _build_partitioned_writer(
    df: DataFrame, *partition_columns: str, by_size: bool = False
) -> DataFrameWriter:
    """Build a writer that uses one task per partition (several for large ones) and sorts files by symbol.

    Without repartitioning, every task would write a small file to every partition. Sorting lets a
    single-symbol read skip most of each file.
    """
    sort_columns = (
        [*partition_columns, "symbol"] if "symbol" in df.columns else partition_columns
    )
    repartitioned_df = (
        _repartition_by_size(df, partition_columns)
        if by_size
        else df.hint("rebalance", *partition_columns)
    )
    return repartitioned_df.sortWithinPartitions(*sort_columns).write.partitionBy(
        *partition_columns
    )


class ParquetSource(NamedTuple):
    """The location, schema and options needed to read a Parquet dataset or register it in a catalog."""

    location: str
    schema: StructType
    options: dict[str, str]


class _VersionedFolder:
    _prefix = "version-"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def _versions(self) -> list[str]:
        return [name for name in self._folder.names() if name.startswith(self._prefix)]

    def _version(self) -> str | None:
        return max(self._versions(), default=None)

    def _existing_version(self) -> str:
        version = self._version()
        if version is None:
            raise FileNotFoundError(f"No table has been written at {self._folder.path}")
        return version

    def _commit_after(self, version: str | None, temp_dir: str, state: dict) -> None:
        self._folder.write_json(state, temp_dir, _STATE_FILE)
        version_number = int(version.removeprefix(self._prefix)) if version else 0
        self._folder.commit(temp_dir, f"{self._prefix}{version_number + 1:010d}")

    def exists(self) -> bool:
        """Return whether any version, even an empty one, has been committed."""
        return self._version() is not None

    def replaced_at(self) -> int:
        """Return the write time of the current version, in epoch milliseconds."""
        return self._folder.written_at(self._existing_version(), _STATE_FILE)


class Table(_VersionedFolder):
    """A table that supports appends in named batches and full overwrites.

    If ``schema`` is omitted, it is inferred from the DataFrame that creates or overwrites the table. With
    ``date_column``, each batch is partitioned by that column's month. ``on_commit`` is called after
    every change to keep the catalog entry in sync. ``by_size`` is for date-partitioned tables with
    highly repetitive text: the input is read twice, first to determine the number of write tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        date_column: Column | str | None = None,
        on_commit: Callable[[Table], None] = lambda table: None,
        by_size: bool = False,
    ):
        super().__init__(spark, path)
        self._declared = schema
        self._dated_by = date_column
        self._on_commit = on_commit
        self._by_size = by_size

    @property
    def schema(self) -> StructType:
        """The declared schema, falling back to the stored one."""
        if self._declared:
            return self._declared
        return StructType.fromJson(
            self._folder.read_json(self._existing_version(), _STATE_FILE)["schema"]
        )

    @property
    def files(self) -> ParquetSource:
        """The Parquet source for the current version, with one subdirectory per batch."""
        location = self._folder.path_of(self._existing_version())
        if self._dated_by is None:
            return ParquetSource(location, self.schema, UNPARTITIONED_READ_OPTIONS)
        return ParquetSource(
            location,
            StructType([*self.schema, StructField(PERIOD_END, DateType())]),
            PARTITIONED_READ_OPTIONS,
        )

    def read(
        self, batch_name: str | None = None, with_periods: bool = False
    ) -> DataFrame:
        """Read a snapshot of all committed rows, or of one batch. Later writes don't change the result.

        ``with_periods`` includes the date partition column, if any, so that filters can prune partitions.
        """
        location, schema, options = self.files
        path = (
            location
            if batch_name is None
            else f"{location}/{_batch_folder_name(batch_name)}"
        )
        df = self.spark.read.schema(schema).options(**options).parquet(path)
        return df if with_periods else df.drop(PERIOD_END)

    def batches(self) -> list[str]:
        """Return the sorted names of the committed batches."""
        version = self._version()
        names = self._folder.names(version) if version else []
        return [
            unquote(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        ]

    def superseded(self) -> list[str]:
        """Return the directories of previous versions, which new readers no longer use."""
        return [self._folder.path_of(version) for version in self._versions()[:-1]]

    def create(self) -> Table:
        """Create an empty table if it doesn't exist."""
        if self.exists():
            self._on_commit(self)
            return self
        return self.reset()

    def reset(self) -> Table:
        """Truncate the table by committing an empty version."""
        return self._start_version(self.schema, None)

    def replace(self, df: DataFrame) -> Table:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._start_version(self._declared or df.schema.toNullable(), df)

    def append(self, df: DataFrame, batch_name: str | None = None) -> Table:
        """Append ``df``, creating the table if needed. Appending a named batch is idempotent."""
        if not self.exists():
            schema = self._declared or df.schema.toNullable()
            self._commit_after(
                None, self._folder.draft_name(), {"schema": schema.jsonValue()}
            )
        df = enforce_schema(df, self.schema)
        target = (
            self._existing_version(),
            _batch_folder_name(batch_name or uuid.uuid4().hex),
        )
        if not self._folder.holds(*target):
            temp_dir = self._folder.draft_name()
            self._write(df, temp_dir)
            self._folder.commit(temp_dir, *target)
        self._on_commit(self)
        return self

    def _write(self, df: DataFrame, *folder: str) -> None:
        writer = df.write
        if self._dated_by is not None:
            with_period_df = df.withColumn(PERIOD_END, end_of("month", self._dated_by))
            writer = _build_partitioned_writer(
                with_period_df, PERIOD_END, by_size=self._by_size
            )
        writer.parquet(self._folder.path_of(*folder), compression=COMPRESSION)

    def _start_version(self, schema: StructType, df: DataFrame | None) -> Table:
        version = self._version()
        temp_dir = self._folder.draft_name()
        if df is not None:
            self._write(
                enforce_schema(df, schema), temp_dir, _batch_folder_name("base")
            )
        self._commit_after(version, temp_dir, {"schema": schema.jsonValue()})
        self._on_commit(self)
        return self


def _batch_folder_name(batch_name: str) -> str:
    return _BATCH_PREFIX + quote(batch_name, safe="")


class KeyedTable(_VersionedFolder):
    """A table updated by copy-on-write merges that rewrite only the affected partitions.

    Rows are partitioned by calendar ``period`` of ``date_column`` and into ``num_buckets`` hash buckets
    of the symbol; either level is unused if its column is absent. Both must be determined by the row's
    key, and an existing table retains its original partitioning. Each version records its partition
    locations and the writer's progress marker (``mark``), so progress and data are committed
    atomically. ``view`` is an optional SQL template over ``{rows}`` that exposes the table to readers.
    """

    _prefix = f"{_VERSION}="

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        date_column: Column | str | None = None,
        period: str = DEFAULT_PERIOD,
        num_buckets: int = DEFAULT_BUCKETS,
        view: str | None = None,
        on_commit: Callable[[KeyedTable], None] = lambda table: None,
    ):
        super().__init__(spark, path)
        if period not in PERIODS or num_buckets < 1:
            raise ValueError(
                f"Can't divide a table by {period!r} and into {num_buckets} buckets"
            )
        state = self._state(self._version())
        self.schema = schema or StructType.fromJson(state.get("schema", {"fields": []}))
        self.view = view or state.get("view")
        self._on_commit = on_commit
        self._division = state.get("division", [period, num_buckets])
        period, num_buckets = self._division
        self._period = (
            F.lit(None).cast("date")
            if date_column is None
            else end_of(period, date_column)
        )
        self._bucket = (
            F.pmod(F.xxhash64("symbol"), F.lit(num_buckets))
            if "symbol" in self.schema.names
            else F.lit(0)
        )
        period_value = F.coalesce(self._period.cast("string"), F.lit(_NULL_PARTITION))
        self._part = F.concat(
            F.lit(f"{PERIOD_END}="),
            period_value,
            F.lit(f"/{_BUCKET}="),
            self._bucket.cast("string"),
        )

    def _state(self, version: str | None) -> dict:
        return (
            self._folder.read_json(version, _STATE_FILE)
            if version
            else {"parts": {}, "mark": None}
        )

    def _versions_by_part(self, version: str | None) -> dict[str, str]:
        return {
            partition: data_version or version
            for partition, data_version in self._state(version)["parts"].items()
        }

    @property
    def mark(self) -> int | str | None:
        """The most recently committed progress marker."""
        return self._state(self._version())["mark"]

    @property
    def files(self) -> ParquetSource:
        """The Parquet source spanning all versions, to be filtered with ``current_rows``."""
        partition_fields = [
            StructField(_VERSION, StringType()),
            StructField(PERIOD_END, DateType()),
        ]
        return ParquetSource(
            self._folder.path,
            StructType(
                [*self.schema, *partition_fields, StructField(_BUCKET, StringType())]
            ),
            {},
        )

    def current_rows(self, versions_table: str) -> str:
        """Return SQL that selects the current rows from a table over ``files``, using only partition pruning."""
        period_sql = f"coalesce(string({PERIOD_END}), '{_NULL_PARTITION}')"
        path_sql = f"concat('{_VERSION}=', {_VERSION}, '/{PERIOD_END}=', {period_sql}, '/{_BUCKET}=', {_BUCKET})"
        active_paths = "', '".join(
            f"{version}/{partition}"
            for partition, version in self._versions_by_part(self._version()).items()
        )
        return f"(SELECT * EXCEPT ({_VERSION}, {_BUCKET}) FROM {versions_table} WHERE {path_sql} IN ('{active_paths}'))"

    def superseded(self) -> list[str]:
        """Return the directories of previous versions or rewritten partitions that new readers no longer use."""
        *previous_versions, latest_version = self._versions() or [None]
        active_versions, stale_dirs = self._versions_by_part(latest_version), []
        for version in previous_versions:
            written = [
                partition
                for partition, data_version in self._versions_by_part(version).items()
                if data_version == version
            ]
            rewritten = [
                (version, partition)
                for partition in written
                if active_versions.get(partition) != version
            ]
            stale_dirs += (
                rewritten if version in active_versions.values() else [(version,)]
            )
        return [self._folder.path_of(*segments) for segments in stale_dirs]

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that ``df`` maps to. The result is bounded by the number of periods and buckets."""
        return [
            partition for (partition,) in df.select(self._part).distinct().collect()
        ]

    def parts_of_symbols(self, symbols_df: DataFrame) -> list[str]:
        """Return the existing partitions, across all periods, that may contain the given symbols."""
        bucket_suffixes = tuple(
            f"={bucket}"
            for (bucket,) in symbols_df.select(self._bucket).distinct().collect()
        )
        return [
            partition
            for partition in self._versions_by_part(self._version())
            if partition.endswith(bucket_suffixes)
        ]

    def within(self, partitions: Collection[str]) -> Column:
        """Return a predicate matching rows that belong to any of ``partitions``."""
        return self._part.isin(list(partitions))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given partitions. Later writes don't change the result."""
        active_versions = self._versions_by_part(self._version())
        selected_partitions = (
            active_versions
            if partitions is None
            else sorted(active_versions.keys() & partitions)
        )
        paths = [
            self._folder.path_of(active_versions[partition], partition)
            for partition in selected_partitions
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _commit(
        self,
        version: str | None,
        temp_dir: str,
        partition_versions: dict[str, str | None],
        mark: Any,
    ) -> KeyedTable:
        metadata = {
            "schema": self.schema.jsonValue(),
            "division": self._division,
            "view": self.view,
        }
        self._commit_after(
            version, temp_dir, metadata | {"parts": partition_versions, "mark": mark}
        )
        self._on_commit(self)
        return self

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        mark: int | str | None = None,
    ) -> KeyedTable:
        """Overwrite ``partitions``, or the whole table, with ``transform`` applied to the existing rows."""
        version = self._version()
        temp_dir = self._folder.draft_name()
        df = enforce_schema(transform(self.read(partitions)), self.schema)
        df = df.withColumns({PERIOD_END: self._period, _BUCKET: self._bucket})
        _build_partitioned_writer(df, PERIOD_END, _BUCKET).parquet(
            self._folder.path_of(temp_dir), compression=COMPRESSION
        )
        list_dir = self._folder.names
        written = dict.fromkeys(
            f"{period}/{bucket}"
            for period in list_dir(temp_dir)
            for bucket in list_dir(temp_dir, period)
        )
        unchanged = {}
        if partitions is not None:
            if written.keys() - partitions:
                raise ValueError("A rewrite produced a row outside its parts")
            active_versions = self._versions_by_part(version)
            unchanged = {
                partition: active_versions[partition]
                for partition in sorted(active_versions.keys() - partitions)
            }
        return self._commit(
            version,
            temp_dir,
            unchanged | written,
            self._state(version)["mark"] if mark is None else mark,
        )

    def replace(self, df: DataFrame, mark: int | str | None = None) -> KeyedTable:
        """Overwrite the table with ``df``."""
        return self.rewrite(lambda existing_df: df, mark=mark)

    def reset(self) -> KeyedTable:
        """Truncate the table and clear its progress marker."""
        return self._commit(self._version(), self._folder.draft_name(), {}, None)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        mark: int | str | None = None,
    ) -> KeyedTable:
        """Overwrite the partitions affected by ``updates_df`` with ``merge_fn(existing_df, updates_df)``."""
        partitions = self.parts_of(updates_df) if self.exists() else None
        return self.rewrite(
            lambda existing_df: merge_fn(existing_df, updates_df), partitions, mark
        )
