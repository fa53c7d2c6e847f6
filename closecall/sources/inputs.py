"""Readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from closecall.schemas import INPUT_TABLES, RAW_TABLE_NAMES, RawTables

# Approximate processing cost per stored byte of JSON, relative to numeric data.
_PARSING_COST_FACTOR = 8


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, repartitioning it if needed to parallelize JSON parsing.

    JSON compresses so well that a table can be expensive to parse yet have too few partitions to keep
    the cluster busy. The table is shuffled only in that case.
    """
    df = read_input(spark, data_dir, table_name)
    num_partitions = df.rdd.getNumPartitions()
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(min(num_cores, num_partitions * _PARSING_COST_FACTOR))
        if 0 < 2 * num_partitions <= num_cores
        else df
    )


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Read the three raw tables from ``data_dir``."""
    return RawTables(*[read_input(spark, data_dir, name) for name in RAW_TABLE_NAMES])
