"""DuckDB SQL for the results of the staging and mart queries."""

from closecall.queries.shared_sql import (
    CURRENT_EARNINGS,
    DAILY_CLOSES,
    DISTINCT_ARTICLES,
    FINITE_BARS,
    FINITE_EARNINGS,
    SURPRISE,
    TRADE_TIME,
)

STAGED_PRICES = f"SELECT symbol, {TRADE_TIME} AS trade_time, open, high, low, close, volume FROM ({FINITE_BARS})"
STAGED_NEWS = "SELECT symbol, published_at, headline, sentiment FROM raw_news"
STAGED_EARNINGS = f"SELECT * EXCLUDE (load_ts) FROM ({FINITE_EARNINGS})"
EARNINGS_WITH_SURPRISE = (
    f"SELECT * REPLACE ({SURPRISE} AS surprise_pct) FROM ({STAGED_EARNINGS})"
)
EARNINGS_FACT = f"SELECT * RENAME (report_date AS date) FROM ({EARNINGS_WITH_SURPRISE})"

PRICE_FEATURES_TEMPLATE = """
    WITH numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY {order}) AS bar FROM ({bars})
    ), returns AS (
        SELECT *, close / nullif(lag(close) OVER bars, 0) - 1 AS ret_d1,
               close / nullif(lag(close, 5) OVER bars, 0) - 1 AS ret_5d,
               coalesce(lead(close) OVER bars > close, false)::INT AS label_up_next_day
        FROM numbered WINDOW bars AS (PARTITION BY symbol ORDER BY bar)
    )
    SELECT *, avg(abs(ret_d1)) OVER (PARTITION BY symbol ORDER BY bar ROWS 19 PRECEDING) AS vol_20d FROM returns
"""
_ENRICHED_BARS = PRICE_FEATURES_TEMPLATE.format(
    bars=FINITE_BARS, order="ts, load_ts, close, open, high, low, volume"
)

ONE_BAR_RETURNS = f"SELECT symbol, date, close, ret_d1 FROM ({_ENRICHED_BARS})"
FIVE_BAR_RETURNS = f"SELECT symbol, date, close, ret_5d FROM ({_ENRICHED_BARS})"
VOLATILITIES = f"SELECT symbol, date, close, vol_20d FROM ({_ENRICHED_BARS})"
NEXT_BAR_LABELS = (
    f"SELECT symbol, date, close, label_up_next_day FROM ({_ENRICHED_BARS})"
)
PRICE_FACT = f"SELECT symbol, date, open, high, low, close, volume, ret_d1, ret_5d, vol_20d FROM ({_ENRICHED_BARS})"

_NEWS_FACT_TEMPLATE = """
    SELECT *, (sum(articles_1d) OVER (PARTITION BY symbol ORDER BY date ROWS 2 PRECEDING))::BIGINT AS articles_3d
    FROM (SELECT symbol, published_at::DATE AS date, count(*) AS articles_1d FROM ({}) GROUP BY ALL)
"""
NEWS_FACT = _NEWS_FACT_TEMPLATE.format(STAGED_NEWS)
DAILY_ARTICLE_COUNTS = f"SELECT symbol, date, articles_1d FROM ({NEWS_FACT})"
ROLLING_ARTICLE_COUNTS = f"SELECT symbol, date, articles_3d FROM ({NEWS_FACT})"

ARTICLE_FACT = """
    SELECT published_at, symbol,
           CASE WHEN json_type(body, '$.source') = 'VARCHAR' THEN body ->> 'source' END AS source, headline,
           CASE WHEN json_type(body, '$.url') = 'VARCHAR' THEN body ->> 'url' END AS url
    FROM (SELECT *, CASE WHEN json_valid(raw_payload) THEN raw_payload::JSON END AS body FROM raw_news)
"""

BARS_WITH_NEWS = f"""
    SELECT symbol, date, close, coalesce(articles_1d, 0) AS articles_1d, coalesce(articles_3d, 0) AS articles_3d
    FROM ({FINITE_BARS}) LEFT JOIN ({NEWS_FACT}) USING (symbol, date)
"""

BARS_WITH_EARNINGS = f"""
    SELECT symbol, date, close, surprise_pct FROM ({FINITE_BARS}) LEFT JOIN ({EARNINGS_FACT}) USING (symbol, date)
"""

_FEATURE_MART_TEMPLATE = """
    SELECT date, symbol, close, ret_d1, ret_5d, vol_20d,
           coalesce(articles_1d, 0) AS articles_1d, coalesce(articles_3d, 0) AS articles_3d, surprise_pct,
           coalesce(lead(close) OVER (PARTITION BY symbol ORDER BY bar, surprise_pct) > close, false)::INT
               AS label_up_next_day
    FROM ({bars}) LEFT JOIN ({news}) USING (symbol, date) LEFT JOIN ({earnings}) USING (symbol, date)
"""
FEATURE_MART = _FEATURE_MART_TEMPLATE.format(
    bars=_ENRICHED_BARS, news=NEWS_FACT, earnings=EARNINGS_FACT
)

RESOLVED_FEATURE_MART = _FEATURE_MART_TEMPLATE.format(
    bars=PRICE_FEATURES_TEMPLATE.format(bars=DAILY_CLOSES, order="date"),
    news=_NEWS_FACT_TEMPLATE.format(DISTINCT_ARTICLES),
    earnings=f"SELECT symbol, report_date AS date, {SURPRISE} AS surprise_pct FROM ({CURRENT_EARNINGS})",
)

PUBLISHED_RELATIONS = {
    "stg_prices": STAGED_PRICES,
    "stg_news": STAGED_NEWS,
    "stg_earnings": STAGED_EARNINGS,
    "int_prices_enriched": PRICE_FACT,
    "int_news_daily": NEWS_FACT,
    "int_earnings_clean": EARNINGS_WITH_SURPRISE,
    "fct_prices_daily": PRICE_FACT,
    "fct_news_daily": NEWS_FACT,
    "fct_earnings": EARNINGS_FACT,
    "features_daily": FEATURE_MART,
}

RELATION_COUNTS = " UNION ALL ".join(f"""
    SELECT '{"staging" if name.startswith(("stg_", "int_")) else "mart"}' AS layer, '{name}' AS relation,
           count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols
    FROM ({sql})
    """ for name, sql in PUBLISHED_RELATIONS.items())

TRADING_ON_HEAVY_NEWS_DAYS = f"""
    SELECT symbol, count(*) AS n_bars, count(DISTINCT date) AS n_days, max(articles_1d) AS max_articles,
           sum(volume) AS total_volume
    FROM ({FINITE_BARS}) JOIN ({NEWS_FACT}) USING (symbol, date)
    WHERE date >= '2025-01-01' AND articles_1d >= 3
    GROUP BY symbol
"""
