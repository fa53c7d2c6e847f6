"""Filter a provider's exported bars and serialize them as price responses."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.functions.columns import all_not_null
from closecall.functions.numeric import nan_to_null
from closecall.functions.times import month_of, offset_time_to_epoch, period_start
from closecall.operators.responses import PRICE_ARRAYS
from closecall.operators.skew import join_summary
from closecall.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS

DEFAULT_PROVIDER = "export"

PACKED_SCHEMA = "s string, t array<bigint>, o array<double>, h array<double>, l array<double>, c array<double>, v array<bigint>"


def with_bar_timestamp(provider_bars: DataFrame) -> DataFrame:
    """Parse ``bar_time`` into the epoch timestamp ``ts`` and ``local_date``, and replace NaN prices with null."""
    parsed = provider_bars.withColumns(
        {
            "ts": offset_time_to_epoch("bar_time"),
            **{name: nan_to_null(name) for name in PRICE_COLUMNS},
        }
    )
    return parsed.withColumn(
        "local_date",
        F.when(
            all_not_null("ts"), F.substring_index("bar_time", " ", 1).try_cast("date")
        ),
    )


def unparseable_bars(bars: DataFrame) -> DataFrame:
    """Return the bars whose timestamp could not be parsed, with a ``reason`` column."""
    return (
        bars.where(F.col("ts").isNull())
        .drop("ts", "local_date")
        .withColumn("reason", F.lit("unreadable_time"))
    )


def bars_in_period(bars: DataFrame, period: str, today: dt.date) -> DataFrame:
    """Filter to bars whose local date is in the period ending on ``today``, inclusive of both bounds."""
    return bars.where(
        F.col("local_date").between(period_start(period, today), F.lit(today))
    )


def _pack_bars(bars: DataFrame, *keys: str) -> DataFrame:
    # Structs sort nulls first, so put an is-null flag before each value to sort them last.
    sort_fields = [
        column
        for name in BAR_VALUE_COLUMNS
        for column in (F.col(name).isNull(), F.col(name))
    ]
    grouped = bars.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("ts", *sort_fields))).alias("bars")
    )
    arrays = [F.col("bars")[name].alias(key) for key, name in PRICE_ARRAYS.items()]
    return grouped.select(*keys, F.lit("ok").alias("s"), *arrays)


def _response_json(provider: str) -> Column:
    return F.to_json(F.struct("s", *PRICE_ARRAYS, F.lit(provider).alias("_provider")))


def pack_monthly_responses(
    bars: DataFrame, provider: str = DEFAULT_PROVIDER
) -> DataFrame:
    """Build one JSON price response in ``payload`` per symbol and local month. Duplicates are kept."""
    valid_bars = bars.where(all_not_null("ts")).withColumn(
        "month", month_of("local_date")
    )
    return _pack_bars(valid_bars, "symbol", "month").select(
        "symbol", "month", _response_json(provider).alias("payload")
    )


def bars_with_responses(bars: DataFrame, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Convert timestamped bars to raw price rows, each with a ``raw_payload`` of all the bars for its symbol."""
    responses = _pack_bars(bars, "symbol").select(
        "symbol", _response_json(provider).alias("raw_payload")
    )
    prices = bars.select("symbol", "ts", *PRICE_COLUMNS, F.col("volume").cast("double"))
    return join_summary(prices, responses, "symbol")
