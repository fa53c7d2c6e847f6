"""DuckDB SQL for the results of the loading queries."""

from closecall.queries.shared_sql import TRADE_DATE, nan_to_null

_WATCHED = "symbol IN (SELECT symbol FROM watchlist)"
_PARSED = (
    "SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM {}"
)
_HAS_PRICE_ARRAYS = " AND ".join(
    f"json_type(body, '$.{key}') = 'ARRAY'" for key in "tohlcv"
)
_PRICE_ARRAY_SIZES = ", ".join(
    f"json_array_length(body, '$.{key}')::INT" for key in "tohlcv"
)
_RECORDS = f"""
    SELECT payload_id, symbol, fetched_at AS load_ts,
           unnest(range(json_array_length(body)::INT))::INT AS record_index, unnest(body -> '$[*]') AS record
    FROM ({_PARSED}) WHERE json_type(body) = 'ARRAY'
"""


def _price_at(key: str) -> str:
    return nan_to_null(f"((body -> '{key}') ->> record_index)::DOUBLE")


PARSED_PROVIDER_BARS = rf"""
    SELECT symbol, try_cast(bar_time[:10] AS DATE) AS local_date,
           epoch(try_cast(bar_time AS TIMESTAMPTZ))::BIGINT AS ts, {nan_to_null("open")} AS open,
           {nan_to_null("high")} AS high, {nan_to_null("low")} AS low, {nan_to_null("close")} AS close, volume
    FROM provider_bars
    WHERE regexp_full_match(bar_time, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d')
      AND try_cast(bar_time AS TIMESTAMPTZ) IS NOT NULL
"""

LAST_MONTH_OF_BARS = f"""
    SELECT * FROM ({PARSED_PROVIDER_BARS}) WHERE {_WATCHED} AND local_date BETWEEN '2025-08-30' AND '2025-09-30'
"""

EXTRACTED_BARS = f"""
    SELECT symbol, ts, open, high, low, close, volume::DOUBLE AS volume, TIMESTAMP '2025-09-30 22:00:00' AS load_ts
    FROM ({LAST_MONTH_OF_BARS})
"""

_BAR_ORDER_BY = "ORDER BY ts, open, high, low, close, volume"
PACKED_RESPONSES = f"""
    SELECT symbol, date_trunc('month', local_date)::DATE AS month, 'ok' AS s,
           list(ts {_BAR_ORDER_BY}) AS t, list(open {_BAR_ORDER_BY}) AS o, list(high {_BAR_ORDER_BY}) AS h,
           list(low {_BAR_ORDER_BY}) AS l, list(close {_BAR_ORDER_BY}) AS c, list(volume {_BAR_ORDER_BY}) AS v
    FROM ({PARSED_PROVIDER_BARS})
    GROUP BY ALL
"""

LANDED_BARS = f"""
    SELECT payload_id, record_index, symbol, {_price_at("t")}::BIGINT AS ts, {_price_at("o")} AS open,
           {_price_at("h")} AS high, {_price_at("l")} AS low, {_price_at("c")} AS close, {_price_at("v")} AS volume,
           fetched_at AS load_ts
    FROM (
        SELECT *, unnest(range(least({_PRICE_ARRAY_SIZES})))::INT AS record_index
        FROM ({_PARSED.format("price_payloads")}) WHERE {_HAS_PRICE_ARRAYS}
    )
"""

LANDED_ARTICLES = f"""
    SELECT payload_id, record_index, symbol, make_timestamp((record ->> 'datetime')::BIGINT * 1000000) AS published_at,
           record ->> 'headline' AS headline, NULL::DOUBLE AS sentiment, load_ts
    FROM ({_RECORDS.format("news_payloads")})
"""

LANDED_EARNINGS = rf"""
    SELECT payload_id, record_index, symbol,
           try_cast(regexp_extract(record ->> 'period', '^\d\d\d\d-\d\d-\d\d$') AS DATE) AS report_date,
           (record ->> 'actual')::DOUBLE AS actual_eps, (record ->> 'estimate')::DOUBLE AS consensus_eps,
           (record ->> 'surprisePercent')::DOUBLE AS surprise_pct, load_ts
    FROM ({_RECORDS.format("earnings_payloads")})
"""

REQUESTED_ARTICLES = f"""
    SELECT * FROM ({LANDED_ARTICLES})
    WHERE {_WATCHED} AND (published_at IS NULL OR published_at::DATE BETWEEN load_ts::DATE - 30 AND load_ts::DATE)
"""

REQUESTED_EARNINGS = f"SELECT * FROM ({LANDED_EARNINGS}) WHERE {_WATCHED}"

LAST_MONTH_OF_ARTICLES = f"""
    SELECT * EXCLUDE (sentiment, load_ts) FROM ({LANDED_ARTICLES})
    WHERE {_WATCHED} AND (published_at IS NULL OR published_at::DATE BETWEEN '2025-08-31' AND '2025-09-30')
"""

WATCHED_EARNINGS = f"SELECT * EXCLUDE (load_ts) FROM ({REQUESTED_EARNINGS})"

EARNINGS_AFTER_APPEND = f"""
    SELECT symbol, report_date, actual_eps, consensus_eps, surprise_pct, load_ts FROM raw_earnings
    UNION ALL
    SELECT symbol, report_date, actual_eps, consensus_eps, surprise_pct, TIMESTAMP '2025-09-30 22:00:00'
    FROM ({LANDED_EARNINGS})
"""

RESPONSE_STATUSES = f"""
    WITH responses AS (
        SELECT 'prices' AS feed, *, {_HAS_PRICE_ARRAYS} AS fits,
               least({_PRICE_ARRAY_SIZES}) AS fewest, greatest({_PRICE_ARRAY_SIZES}) AS most
        FROM ({_PARSED.format("price_payloads")})
        UNION ALL
        SELECT *, json_type(body) IN ('ARRAY', 'NULL'), json_array_length(body)::INT, json_array_length(body)::INT
        FROM (
            SELECT 'news', * FROM ({_PARSED.format("news_payloads")})
            UNION ALL
            SELECT 'earnings', * FROM ({_PARSED.format("earnings_payloads")})
        )
    )
    SELECT feed, payload_id, symbol,
           CASE WHEN coalesce(payload, '') = '' THEN 'missing' WHEN body IS NULL THEN 'malformed'
                WHEN fits IS NOT TRUE THEN 'wrong_shape' WHEN fewest < most THEN 'uneven'
                WHEN most = 0 THEN 'empty' ELSE 'ok' END AS status,
           CASE WHEN fits THEN fewest END AS n_records
    FROM responses
"""

_REQUESTED_ROWS = f"""
    SELECT 'prices' AS feed, symbol, payload_id, load_ts, {TRADE_DATE} AS date FROM ({LANDED_BARS})
    UNION ALL SELECT 'news', symbol, payload_id, load_ts, published_at::DATE FROM ({REQUESTED_ARTICLES})
    UNION ALL SELECT 'earnings', symbol, payload_id, load_ts, report_date FROM ({REQUESTED_EARNINGS})
"""

RAW_TABLES_AFTER_REFRESH = f"""
    SELECT 'raw_' || feed AS table_name, symbol, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
    FROM ({_REQUESTED_ROWS}) WHERE load_ts::DATE = '2025-09-30' GROUP BY ALL
"""

LOADED_ROW_COUNTS = f"""
    SELECT feed, symbol, load_ts::DATE AS load_date, count(DISTINCT payload_id) AS n_responses, count(*) AS n_rows
    FROM ({_REQUESTED_ROWS}) GROUP BY ALL
"""

LATEST_BARS_TEMPLATE = """
    SELECT symbol, ts, open, high, low, close, volume, load_ts FROM ({})
    WHERE symbol IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, ts ORDER BY load_ts DESC, close DESC, open DESC, high DESC, low DESC, volume DESC
    ) = 1
"""

MERGED_BARS = LATEST_BARS_TEMPLATE.format(f"""
    SELECT symbol, ts, {nan_to_null("open")} AS open, {nan_to_null("high")} AS high, {nan_to_null("low")} AS low,
           {nan_to_null("close")} AS close, {nan_to_null("volume")} AS volume, load_ts
    FROM raw_prices UNION ALL BY NAME ({LANDED_BARS})
""")

MERGED_ARTICLES = f"""
    SELECT symbol, published_at, headline, min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
    FROM (SELECT * FROM raw_news UNION ALL BY NAME ({LANDED_ARTICLES}))
    WHERE symbol IS NOT NULL AND published_at IS NOT NULL
    GROUP BY ALL
"""

MERGED_EARNINGS = f"""
    SELECT symbol, report_date, actual_eps, consensus_eps, surprise_pct, load_ts
    FROM (
        SELECT symbol, report_date, {nan_to_null("actual_eps")} AS actual_eps, {nan_to_null("consensus_eps")} AS consensus_eps,
               {nan_to_null("surprise_pct")} AS surprise_pct, load_ts
        FROM raw_earnings UNION ALL BY NAME ({LANDED_EARNINGS})
    )
    WHERE symbol IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, report_date ORDER BY load_ts DESC, surprise_pct DESC, actual_eps DESC, consensus_eps DESC
    ) = 1
"""
