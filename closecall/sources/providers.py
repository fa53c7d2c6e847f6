"""Readers for landed provider files, with filters that mirror the provider's request parameters."""

import datetime as dt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecall.defaults import NEWS_DAYS_BACK, PRICE_PERIOD
from closecall.functions.times import utc_now
from closecall.operators.bars import bars_in_period, with_bar_timestamp
from closecall.operators.responses import EARNINGS, NEWS, published_within
from closecall.operators.selection import Symbols, include_symbols
from closecall.schemas import PROVIDER_BARS, RESPONSES

_FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {"header": "true", "enforceSchema": "false"},
}


def read_provider_bars(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a provider's bar export and add ``ts`` and ``local_date``, both null if the time cannot be parsed."""
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"Unknown format {file_format!r}; expected one of {sorted(_FORMAT_OPTIONS)}"
        )
    return with_bar_timestamp(
        spark.read.load(
            str(path), file_format, PROVIDER_BARS, **_FORMAT_OPTIONS[file_format]
        )
    )


def scan_price_history(
    spark: SparkSession,
    path: str,
    symbols: Symbols = None,
    period: str = PRICE_PERIOD,
    today: dt.date | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read each symbol's bars for the trailing period, based on the exchange's local date."""
    bars = include_symbols(read_provider_bars(spark, path, file_format), symbols)
    return bars_in_period(bars, period, today or utc_now().date())


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``symbol`` and ``payload`` of each UTF-8 file in a ``symbol=<symbol>`` directory under ``path``.

    Symbols in directory names may be percent-encoded and are always read as strings, without type inference.
    """
    files_df = spark.read.load(str(path), "binaryFile", recursiveFileLookup=True)
    file_key = F.regexp_extract(
        _percent_decode(F.col("uri")), "/symbol=([^/]*/[^/]+)$", 1
    ).alias("place")
    payloads_df = files_df.withColumn("uri", F.col("_metadata.file_path"))
    payloads_df = payloads_df.select(
        file_key, F.col("content").cast("string").alias("payload")
    )
    # Spark lists zero-byte files but returns no rows for them; add them back so they are still reported.
    listing_df = spark.createDataFrame(
        pa.table({"uri": pa.array(files_df.inputFiles(), pa.string())})
    ).select(file_key)
    empty_files_df = listing_df.join(
        payloads_df.select("place"), "place", "left_anti"
    ).withColumn("payload", F.lit(""))
    symbol = _percent_decode(F.substring_index("place", "/", 1)).alias("symbol")
    return (
        payloads_df.unionByName(empty_files_df)
        .where(F.col("place") != "")
        .select(symbol, "payload")
    )


def read_responses(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read landed responses from a ``parquet`` table, or one ``text`` file each in ``symbol=<symbol>`` directories."""
    if file_format == "parquet":
        return spark.read.schema(RESPONSES).parquet(str(path))
    if file_format != "text":
        raise ValueError(f"Unknown format {file_format!r}; expected parquet or text")
    return read_response_files(spark, path)


def scan_news(
    spark: SparkSession,
    path: str,
    symbols: Symbols = None,
    days_back: int = NEWS_DAYS_BACK,
    today: dt.date | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Each symbol's undated articles and those from ``days_back`` days ago through today."""
    articles = NEWS.unpack(
        include_symbols(read_responses(spark, path, file_format), symbols)
    )
    return articles.where(published_within(days_back, F.lit(today or utc_now().date())))


def scan_earnings(
    spark: SparkSession,
    path: str,
    symbols: Symbols = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read each symbol's earnings records, with no date filter."""
    return EARNINGS.unpack(
        include_symbols(read_responses(spark, path, file_format), symbols)
    )
