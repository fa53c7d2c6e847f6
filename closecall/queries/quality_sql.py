"""DuckDB SQL for the results of the data quality checks and audits."""

from closecall.queries.marts_sql import FEATURE_MART, PUBLISHED_RELATIONS, STAGED_PRICES
from closecall.queries.shared_sql import (
    DAILY_CLOSES,
    FINITE_BARS,
    TRADE_DATE,
    TRADING_DAYS,
    nan_to_null,
)

_TIME_COLUMNS = {
    "stg_prices": "trade_time",
    "stg_news": "published_at",
    "stg_earnings": "report_date",
    "fct_prices_daily": "date",
    "fct_news_daily": "date",
    "fct_earnings": "date",
    "features_daily": "date",
}
_NULL_COUNTS = [
    f"SELECT '{name}', 'not_null', '{column}', count(*) FROM ({PUBLISHED_RELATIONS[name]}) WHERE {column} IS NULL"
    for name, time_column in _TIME_COLUMNS.items()
    for column in ("symbol", time_column)
]
_DUPLICATE_COUNTS = [f"""
    SELECT '{name}', 'unique', 'symbol,{_TIME_COLUMNS[name]}', count(*)
    FROM (SELECT 1 FROM ({PUBLISHED_RELATIONS[name]}) GROUP BY symbol, {_TIME_COLUMNS[name]} HAVING count(*) > 1)
    """ for name in ("stg_prices", "features_daily")]
CHECK_RESULTS = f"""
    SELECT *, failures = 0 AS passed, failures > 0 AND NOT starts_with(relation, 'stg_') AS blocks_training
    FROM ({" UNION ALL ".join(_NULL_COUNTS + _DUPLICATE_COUNTS)}) AS checks(relation, check_name, column_names, failures)
"""

_EVENTS = f"""
    SELECT 'prices' AS feed, 'trade_time' AS time_column, symbol, {TRADE_DATE} AS date, load_ts FROM raw_prices
    UNION ALL SELECT 'news', 'published_at', symbol, published_at::DATE, load_ts FROM raw_news
    UNION ALL SELECT 'earnings', 'report_date', symbol, report_date, load_ts FROM raw_earnings
"""

STAGED_NULL_ROWS = f"""
    SELECT 'stg_' || feed AS relation, 'symbol' AS column_name, symbol, date AS event_date, load_ts
    FROM ({_EVENTS}) WHERE symbol IS NULL
    UNION ALL
    SELECT 'stg_' || feed, time_column, symbol, date, load_ts FROM ({_EVENTS}) WHERE date IS NULL
"""

DUPLICATE_KEYS = f"""
    SELECT relation, symbol, key_time, count(*) AS n_rows
    FROM (
        SELECT 'stg_prices' AS relation, symbol, trade_time AS key_time FROM ({STAGED_PRICES})
        UNION ALL SELECT 'features_daily', symbol, date::TIMESTAMP FROM ({FEATURE_MART})
    )
    GROUP BY ALL HAVING count(*) > 1
"""

INVALID_BARS = f"""
    SELECT symbol, ts, load_ts,
           CASE WHEN symbol IS NULL OR ts IS NULL THEN 'missing_key'
                WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'missing_price'
                WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price'
                WHEN open > high OR close > high OR open < low OR close < low THEN 'bad_range'
                WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END AS reason
    FROM ({FINITE_BARS}) WHERE reason IS NOT NULL
"""

LOAD_LATENESS = f"""
    SELECT feed, load_date, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
           count(*) - count(date) AS n_undated, max(date) AS newest_event_date,
           list(days ORDER BY days)[(count(days) + 1) // 2] AS median_lag_days, max(days) AS max_lag_days
    FROM (SELECT *, load_ts::DATE AS load_date, (load_ts::DATE - date)::INT AS days FROM ({_EVENTS}))
    GROUP BY feed, load_date
"""

CLOSE_VERSIONS = f"""
    WITH loads AS (
        SELECT symbol, ts, load_ts, max({nan_to_null("close")}) AS close
        FROM raw_prices WHERE symbol IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
    ), changes AS (
        SELECT * FROM loads WINDOW bar AS (PARTITION BY symbol, ts ORDER BY load_ts)
        QUALIFY row_number() OVER bar = 1 OR lag(close) OVER bar IS DISTINCT FROM close
    )
    SELECT symbol, ts, (row_number() OVER bar)::INT AS version, close, load_ts AS valid_from,
           lead(load_ts) OVER bar AS valid_to
    FROM changes WINDOW bar AS (PARTITION BY symbol, ts ORDER BY load_ts)
"""

PRICE_SERIES_GAPS = f"""
    SELECT symbol, earlier.date AS last_date, later.date AS resume_date,
           len([day FOR day IN range(earlier.date + 1, later.date, INTERVAL 1 DAY) IF isodow(day) < 6])::INT
               AS missing_weekdays,
           later.close / earlier.close - 1 AS gap_return
    FROM (SELECT *, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS since FROM ({DAILY_CLOSES})) AS later
    JOIN (SELECT *, date AS since FROM ({DAILY_CLOSES})) AS earlier USING (symbol, since)
    WHERE later.date - earlier.date > 4
"""

EVENT_MATCH_COUNTS = f"""
    WITH days AS ({TRADING_DAYS}), fates AS (
        SELECT feed, symbol,
               CASE WHEN date IS NULL THEN 'undated' WHEN traded THEN 'matched'
                    WHEN date BETWEEN first_day AND last_day THEN 'between' ELSE 'outside' END AS fate
        FROM ({_EVENTS})
        LEFT JOIN (SELECT *, true AS traded FROM days) USING (symbol, date)
        LEFT JOIN (SELECT symbol, min(date) AS first_day, max(date) AS last_day FROM days GROUP BY 1) USING (symbol)
        WHERE feed <> 'prices' AND symbol IS NOT NULL
    )
    SELECT feed, symbol,
           count(*) FILTER (fate = 'matched') AS n_matched, count(*) FILTER (fate = 'between') AS n_between,
           count(*) FILTER (fate = 'outside') AS n_outside, count(*) FILTER (fate = 'undated') AS n_undated
    FROM fates GROUP BY ALL
"""

CHANGES_SINCE_CUTOFF = f"""
    WITH early AS (SELECT * FROM raw_prices WHERE load_ts < '2025-07-01'), articles AS (
        SELECT symbol, published_at::DATE AS date, count(*) FILTER (load_ts < '2025-07-01') AS n_then, count(*) AS n_now
        FROM raw_news GROUP BY ALL
    )
    SELECT symbol, date, past.close AS close_then, today.close AS close_now,
           coalesce(n_then, 0) AS articles_then, coalesce(n_now, 0) AS articles_now
    FROM ({DAILY_CLOSES}) AS today
    LEFT JOIN ({DAILY_CLOSES.replace("raw_prices", "early")}) AS past USING (symbol, date)
    LEFT JOIN articles USING (symbol, date)
    WHERE date < '2025-07-01' AND (close_then IS DISTINCT FROM close_now OR articles_then <> articles_now)
"""

JSON_KEY_PROFILE = """
    WITH records AS (
        SELECT feed, load_ts, CASE WHEN json_valid(raw_payload) THEN raw_payload::JSON END AS body
        FROM (
            SELECT 'news' AS feed, raw_payload, load_ts FROM raw_news
            UNION ALL SELECT 'earnings', raw_payload, load_ts FROM raw_earnings
        )
    )
    SELECT feed, json_key,
           CASE json_type(body -> json_key)
                WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
                WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
           count(*) AS n_rows, min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
    FROM (SELECT *, unnest(json_keys(body)) AS json_key FROM records WHERE json_type(body) = 'OBJECT')
    GROUP BY ALL
"""

# DuckDB accepts an unquoted Infinity, which is not valid JSON.
_IS_JSON = r"""json_valid(raw_payload) AND regexp_replace(raw_payload, '"([^"\\]|\\.)*"', '', 'g') NOT ILIKE '%inf%'"""

CLOSE_RECONCILIATION = f"""
    WITH unpacked AS (
        SELECT *, try_cast(body -> 't' AS DOUBLE[]) AS t, try_cast(body -> 'c' AS DOUBLE[]) AS c
        FROM (SELECT *, CASE WHEN {_IS_JSON} THEN raw_payload::JSON END AS body FROM raw_prices)
    )
    SELECT load_ts::DATE AS load_date,
           CASE WHEN t IS NULL OR c IS NULL THEN 'no_payload'
                WHEN list_contains(t, ts) IS NOT TRUE THEN 'no_bar'
                WHEN len([i FOR i IN range(1, len(t) + 1)
                          IF t[i] = ts AND ({nan_to_null("c[i]")}) IS NOT DISTINCT FROM ({nan_to_null("close")})]) > 0 THEN 'ok'
                ELSE 'close_differs' END AS status,
           count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols
    FROM unpacked GROUP BY 1, 2
"""
