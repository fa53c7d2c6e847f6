"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from closecall.queries.loading_sql import (
    LANDED_ARTICLES,
    LANDED_BARS,
    LATEST_BARS_TEMPLATE,
)
from closecall.queries.marts_sql import NEWS_FACT, PRICE_FEATURES_TEMPLATE
from closecall.queries.shared_sql import (
    DAILY_CLOSES,
    DISTINCT_ARTICLES,
    RESOLVED_PREDICTIONS,
)

LATEST_LANDED_BARS = LATEST_BARS_TEMPLATE.format(LANDED_BARS)

DISTINCT_LANDED_ARTICLES = f"""
    SELECT DISTINCT symbol, published_at, headline FROM ({LANDED_ARTICLES}) WHERE published_at IS NOT NULL
"""

DATED_NEWS_COUNTS = (
    f"SELECT * FROM ({NEWS_FACT}) WHERE symbol IS NOT NULL AND date IS NOT NULL"
)

NEWS_BURSTS = f"""
    WITH gaps AS (
        SELECT *, published_at > lag(published_at) OVER in_time + INTERVAL 1 HOUR AS opens
        FROM ({DISTINCT_ARTICLES}) WINDOW in_time AS (PARTITION BY symbol ORDER BY published_at)
    )
    SELECT symbol, min(published_at) AS started_at, max(published_at) AS ended_at, count(*) AS n_articles
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY published_at) AS burst FROM gaps)
    GROUP BY symbol, burst HAVING count(*) >= 3
"""

LATEST_PRICE_FEATURES = f"""
    SELECT symbol, date, close, ret_d1, ret_5d, vol_20d
    FROM ({PRICE_FEATURES_TEMPLATE.format(bars=DAILY_CLOSES, order="date")})
    QUALIFY date = max(date) OVER (PARTITION BY symbol)
"""

BAR_KEY_VIOLATIONS_PER_LOAD = """
    SELECT load_ts::DATE AS load_date, count(*) AS n_rows, count(*) - count(symbol) AS null_symbols,
           count(*) - count(ts) AS null_times,
           count(*) FILTER (sighting > 1 AND symbol IS NOT NULL AND ts IS NOT NULL) AS repeated_rows
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY load_ts) AS sighting FROM raw_prices)
    GROUP BY ALL
"""

DAILY_SCORECARD = f"""
    SELECT model_version, date, count(*) AS n_resolved, count(*) FILTER ((p_up >= 0.55) = (outcome = 1)) AS n_correct
    FROM ({RESOLVED_PREDICTIONS}) GROUP BY ALL
"""
