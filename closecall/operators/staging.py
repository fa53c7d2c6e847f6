"""The staging layer: typed raw rows, without their JSON payload and load timestamp.

Each relation is a list of SQL expressions, so that the same SQL defines the DataFrame here and the
published view. Staging is never materialized, as that would duplicate the raw layer.
"""

from pyspark.sql import DataFrame

from closecall.functions.times import MIN_EPOCH_SECOND, MAX_EPOCH_SECOND
from closecall.schemas import BAR_VALUE_COLUMNS, EARNINGS_VALUE_COLUMNS

_FINITE = "IF(abs({0}) < double('inf'), {0}, NULL) AS {0}"
_TRADE_TIME = f"""
    CASE WHEN ts BETWEEN {MIN_EPOCH_SECOND} AND {MAX_EPOCH_SECOND}
         THEN timestampadd(SECOND, ts, TIMESTAMP_NTZ '1970-01-01 00:00:00') END AS trade_time
"""

STAGED_PRICES = ["symbol", _TRADE_TIME, *map(_FINITE.format, BAR_VALUE_COLUMNS)]
STAGED_NEWS = ["symbol", "published_at", "headline", "sentiment"]
STAGED_EARNINGS = [
    "symbol",
    "report_date",
    *map(_FINITE.format, EARNINGS_VALUE_COLUMNS),
]


def stage_prices(raw_prices: DataFrame) -> DataFrame:
    """Return every bar with a UTC ``trade_time`` in place of epoch seconds; non-finite values become null."""
    return raw_prices.selectExpr(*STAGED_PRICES)


def stage_news(raw_news: DataFrame) -> DataFrame:
    """Select every article's symbol, publication time, headline and sentiment."""
    return raw_news.selectExpr(*STAGED_NEWS)


def stage_earnings(raw_earnings: DataFrame) -> DataFrame:
    """Select every earnings record's symbol, report date and numeric values; non-finite values become null."""
    return raw_earnings.selectExpr(*STAGED_EARNINGS)
