"""Explicit schemas for the stored tables. The library never infers a schema from data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIME = DateType(), TimestampNTZType()

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
EARNINGS_VALUE_COLUMNS = ("actual_eps", "consensus_eps", "surprise_pct")

# Partition column for date-partitioned tables: the last day of the row's calendar period.
PERIOD_END = "period_end"


def _build_schema(required: tuple[str, ...], **columns: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return the named fields of ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


WATCHLIST = _build_schema(("symbol",), symbol=_TEXT, added_on=_DATE)

PROVIDER_BARS = _build_schema(
    ("symbol",),
    symbol=_TEXT,
    bar_time=_TEXT,
    **dict.fromkeys(PRICE_COLUMNS, _DOUBLE),
    volume=_LONG,
)

RESPONSES = _build_schema(
    ("payload_id", "symbol", "fetched_at"),
    payload_id=_LONG,
    symbol=_TEXT,
    fetched_at=_TIME,
    payload=_TEXT,
)

# Every raw row stores its JSON payload and load timestamp. Rows loaded from a landed response also record
# the payload ID and their index within it; these two columns read as null in older files.
_LINEAGE_COLUMNS = {
    "raw_payload": _TEXT,
    "load_ts": _TIME,
    "payload_id": _LONG,
    "record_index": _INT,
}

RAW_PRICES = _build_schema(
    ("load_ts",),
    symbol=_TEXT,
    ts=_LONG,
    **dict.fromkeys(BAR_VALUE_COLUMNS, _DOUBLE),
    **_LINEAGE_COLUMNS,
)

RAW_NEWS = _build_schema(
    ("load_ts",),
    symbol=_TEXT,
    published_at=_TIME,
    headline=_TEXT,
    sentiment=_DOUBLE,
    **_LINEAGE_COLUMNS,
)

RAW_EARNINGS = _build_schema(
    ("load_ts",),
    symbol=_TEXT,
    report_date=_DATE,
    **dict.fromkeys(EARNINGS_VALUE_COLUMNS, _DOUBLE),
    **_LINEAGE_COLUMNS,
)

# Schemas of the raw tables after deduplication across loads.
DAILY_CLOSES = _build_schema(
    (), symbol=_TEXT, date=_DATE, ts=_LONG, close=_DOUBLE, load_ts=_TIME
)
DISTINCT_ARTICLES = select_fields(RAW_NEWS, "symbol", "published_at", "headline")
CURRENT_EARNINGS = select_fields(
    RAW_EARNINGS, "symbol", "report_date", *EARNINGS_VALUE_COLUMNS, "load_ts"
)

FEATURE_MART = _build_schema(
    (),
    date=_DATE,
    symbol=_TEXT,
    close=_DOUBLE,
    ret_d1=_DOUBLE,
    ret_5d=_DOUBLE,
    vol_20d=_DOUBLE,
    articles_1d=_LONG,
    articles_3d=_LONG,
    surprise_pct=_DOUBLE,
    label_up_next_day=_INT,
)

TRAINING_FEATURES = StructType(
    [field for field in FEATURE_MART if field.name != "close"]
)

MODEL_METRICS = _build_schema(
    ("trained_at", "symbol", "n_rows", "model_version"),
    trained_at=_TIME,
    symbol=_TEXT,
    auc=_DOUBLE,
    accuracy=_DOUBLE,
    n_rows=_LONG,
    model_version=_TEXT,
)

PREDICTIONS = _build_schema(
    ("date", "symbol", "model_version", "inserted_at"),
    date=_DATE,
    symbol=_TEXT,
    p_up=_DOUBLE,
    pred_label=_INT,
    model_version=_TEXT,
    inserted_at=_TIME,
)

HEADLINE_LABELS = _build_schema(
    ("label_id", "labelled_at"),
    label_id=_LONG,
    headline=_TEXT,
    label=_INT,
    labelled_at=_TIME,
)

INPUT_TABLES = {
    "watchlist": WATCHLIST,
    "provider_bars": PROVIDER_BARS,
    "price_payloads": RESPONSES,
    "news_payloads": RESPONSES,
    "earnings_payloads": RESPONSES,
    "raw_prices": RAW_PRICES,
    "raw_news": RAW_NEWS,
    "raw_earnings": RAW_EARNINGS,
    "training_features": TRAINING_FEATURES,
    "ml_model_metrics": MODEL_METRICS,
    "ml_predictions_daily": PREDICTIONS,
    "headline_labels": HEADLINE_LABELS,
}

RAW_TABLE_NAMES = ("raw_prices", "raw_news", "raw_earnings")


class RawTables(NamedTuple):
    """DataFrames for the three feeds, each with its raw table schema."""

    prices: DataFrame
    news: DataFrame
    earnings: DataFrame

    def where(self, condition: Column) -> RawTables:
        """Apply the same filter to all three tables."""
        return RawTables(*[df.where(condition) for df in self])
