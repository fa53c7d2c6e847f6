"""Classifying provider responses and unpacking them into rows.

A price response is one object of parallel arrays. News and earnings responses are arrays of
objects. A response that can't be parsed yields no rows here; ``Feed.rejected`` lists it with a reason.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.functions.columns import (
    ColumnOrName,
    bind_once,
    all_not_null,
    with_column_once,
)
from closecall.functions.documents import (
    array_elements,
    is_complete_json,
    is_json_null,
    parse_complete_json,
)
from closecall.functions.numeric import nan_to_null
from closecall.functions.times import date_of, epoch_to_time, parse_iso_date
from closecall.operators.selection import top_per_key

# Mappings from the provider's JSON keys to column names.
PRICE_ARRAYS = {
    "t": "ts",
    "o": "open",
    "h": "high",
    "l": "low",
    "c": "close",
    "v": "volume",
}
EARNINGS_NUMBERS = {
    "actual": "actual_eps",
    "estimate": "consensus_eps",
    "surprisePercent": "surprise_pct",
}

REJECTED_STATUSES = ("missing", "malformed", "wrong_shape")

# The column that holds a response's ``status``, ``n_records`` and ``records`` once it has been parsed.
_PARSED_COLUMN = "_parsed"


def price_arrays(payload: ColumnOrName, *keys: str) -> Column:
    """Parse the named arrays of a price response into a struct of double arrays, or null if any is missing.

    Non-numeric elements become null. Payloads containing them are rare, so the slower string
    parsing is only used as a fallback.
    """

    def build_schema(element_type: str) -> str:
        return (
            "struct<" + ", ".join(f"{key}: array<{element_type}>" for key in keys) + ">"
        )

    as_numbers = parse_complete_json(payload, build_schema("double"), allow_nan=True)
    as_text = parse_complete_json(
        payload, build_schema("string"), allow_nan=True
    ).try_cast(build_schema("double"))
    return bind_once(
        F.coalesce(as_numbers, as_text),
        lambda arrays: F.when(all_not_null(*[arrays[key] for key in keys]), arrays),
    )


def _build_parse_result(
    payload: Column, records: Column, has_length_mismatch: Column, allow_nan: bool
) -> Column:
    rejection_reason = (
        F.when(payload.isNull() | (payload == ""), "missing")
        .when(is_complete_json(payload, allow_nan), "wrong_shape")
        .otherwise("malformed")
    )
    n_records = F.array_size(records)
    status = (
        F.when(records.isNull(), rejection_reason)
        .when(has_length_mismatch, "uneven")
        .when(n_records == 0, "empty")
        .otherwise("ok")
    )
    return F.struct(
        status.alias("status"), n_records.alias("n_records"), records.alias("records")
    )


def _parse_prices(payload: Column) -> Column:
    """Parse a price response by zipping its arrays into records, truncated to the shortest array."""

    def build_result(arrays: Column) -> Column:
        sizes = [F.array_size(arrays[key]) for key in PRICE_ARRAYS]
        bars = F.slice(
            F.arrays_zip(*[arrays[key].alias(key) for key in PRICE_ARRAYS]),
            1,
            F.least(*sizes),
        )
        return bind_once(
            bars,
            lambda bound_bars: _build_parse_result(
                payload,
                bound_bars,
                F.least(*sizes) < F.greatest(*sizes),
                allow_nan=True,
            ),
        )

    return bind_once(price_arrays(payload, *PRICE_ARRAYS), build_result)


def _parse_records(payload: Column) -> Column:
    """Parse a news or earnings response into one record per array element. JSON null yields no records."""
    records = F.when(is_json_null(payload), F.array().cast("array<string>")).otherwise(
        array_elements(payload)
    )
    return bind_once(
        records,
        lambda bound_records: _build_parse_result(
            payload, bound_records, F.lit(False), allow_nan=False
        ),
    )


def _explode_records(parsed: DataFrame, output_column: str) -> DataFrame:
    return parsed.select(
        "*",
        F.posexplode(f"{_PARSED_COLUMN}.records").alias("record_index", output_column),
    ).drop(_PARSED_COLUMN)


def _try_cast_bigint(value: Column) -> Column:
    return value.try_cast("double").try_cast("bigint")


def _bars(parsed: DataFrame) -> DataFrame:
    """Extract one row per price bar, each with the full response as ``raw_payload``."""
    columns = {name: nan_to_null(f"_bar.{key}") for key, name in PRICE_ARRAYS.items()}
    columns |= {
        "ts": _try_cast_bigint(F.col("_bar.t")),
        "raw_payload": F.col("payload"),
    }
    return _explode_records(parsed, "_bar").withColumns(columns).drop("_bar", "payload")


def _extract_record_fields(
    parsed: DataFrame, keys: list[str], columns: Mapping[str, Column]
) -> DataFrame:
    """Extract each record's fields, keeping its own JSON as ``raw_payload``. Non-object records get null fields."""
    records = _explode_records(parsed.drop("payload"), "raw_payload")
    # Parse every field as a string so that one type mismatch doesn't invalidate the rest of the record.
    fields = F.from_json("raw_payload", ", ".join(f"{key} string" for key in keys))
    fields = F.when(F.col("raw_payload").startswith("{"), fields)
    return (
        with_column_once(records, "_record", fields)
        .withColumns(dict(columns))
        .drop("_record")
    )


def _extract_articles(parsed: DataFrame) -> DataFrame:
    """Extract one row per article. ``sentiment`` is null because the provider doesn't supply it."""
    columns = {
        "published_at": epoch_to_time(_try_cast_bigint(F.col("_record.datetime"))),
        "headline": F.col("_record.headline"),
        "sentiment": F.lit(None).cast("double"),
    }
    return _extract_record_fields(parsed, ["datetime", "headline"], columns)


def _extract_earnings(parsed: DataFrame) -> DataFrame:
    """Extract one row per earnings record, without deriving missing values."""
    numeric_columns = {
        name: nan_to_null(F.col(f"_record.{key}").try_cast("double"))
        for key, name in EARNINGS_NUMBERS.items()
    }
    columns = {"report_date": parse_iso_date("_record.period"), **numeric_columns}
    return _extract_record_fields(parsed, ["period", *EARNINGS_NUMBERS], columns)


def published_within(days_back: int, until: ColumnOrName) -> Column:
    """Check whether an article is undated, or dated from ``days_back`` days before ``until`` through that day."""
    return ~all_not_null("published_at") | F.datediff(
        date_of(until), date_of("published_at")
    ).between(0, days_back)


@dataclass(frozen=True)
class Feed:
    """A provider feed, with its landing table, raw table and parsing functions."""

    name: str
    landing_table: str
    raw_table: str
    parse_body: Callable[[Column], Column]
    rows_of: Callable[[DataFrame], DataFrame]

    def parsed(self, responses: DataFrame) -> DataFrame:
        """Parse the response payloads. Cache the result and pass it to the other methods to avoid reparsing."""
        if _PARSED_COLUMN in responses.columns:
            return responses
        return with_column_once(
            responses, _PARSED_COLUMN, self.parse_body(F.col("payload"))
        )

    def audit(self, responses: DataFrame) -> DataFrame:
        """Return every response with its ``feed``, ``status`` and ``n_records``."""
        audit_columns = (f"{_PARSED_COLUMN}.status", f"{_PARSED_COLUMN}.n_records")
        return (
            self.parsed(responses)
            .select(F.lit(self.name).alias("feed"), "*", *audit_columns)
            .drop(_PARSED_COLUMN)
        )

    def rejected(self, responses: DataFrame) -> DataFrame:
        """Return the responses that can't be loaded, unchanged, with the rejection ``reason``."""
        classified = (
            self.parsed(responses)
            .withColumn("reason", F.col(f"{_PARSED_COLUMN}.status"))
            .drop(_PARSED_COLUMN)
        )
        return classified.where(F.col("reason").isin(*REJECTED_STATUSES))

    def latest_accepted(self, responses: DataFrame) -> DataFrame:
        """Return each symbol's most recently fetched accepted response, parsed."""
        accepted = self.parsed(responses).where(
            all_not_null(f"{_PARSED_COLUMN}.records")
        )
        return top_per_key(
            accepted, ["symbol"], [F.desc("fetched_at"), F.desc("payload_id")], 1
        ).drop("place")

    def unpack(self, responses: DataFrame) -> DataFrame:
        """Explode accepted responses into one row per record, with its ``record_index`` and ``raw_payload``."""
        return self.rows_of(self.parsed(responses))

    def raw_rows(self, responses: DataFrame) -> DataFrame:
        """Return the rows of all accepted responses, using the fetch time as ``load_ts``."""
        return self.unpack(responses).withColumnRenamed("fetched_at", "load_ts")


PRICES = Feed("prices", "price_payloads", "raw_prices", _parse_prices, _bars)
NEWS = Feed("news", "news_payloads", "raw_news", _parse_records, _extract_articles)
EARNINGS = Feed(
    "earnings", "earnings_payloads", "raw_earnings", _parse_records, _extract_earnings
)
FEEDS = (PRICES, NEWS, EARNINGS)
