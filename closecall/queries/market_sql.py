"""DuckDB SQL for the results of the market context queries."""

from closecall.queries.marts_sql import ARTICLE_FACT
from closecall.queries.shared_sql import (
    CURRENT_EARNINGS,
    DAILY_CLOSES,
    DISTINCT_ARTICLES,
    FINITE_EARNINGS,
    SURPRISE,
    TRADING_DAYS,
)

EXPLAINED_MOVES = f"""
    WITH moves AS (
        SELECT symbol, date, lag(date) OVER days + 1 AS since, close / lag(close) OVER days - 1 AS ret_d1
        FROM ({DAILY_CLOSES}) WINDOW days AS (PARTITION BY symbol ORDER BY date) QUALIFY abs(ret_d1) >= 0.05
    )
    SELECT m.symbol, date, ret_d1, count(n.symbol) AS n_articles,
           first(headline ORDER BY published_at DESC, headline DESC) FILTER (headline IS NOT NULL) AS headline,
           EXISTS (FROM raw_earnings WHERE symbol = m.symbol AND report_date BETWEEN since AND date) AS has_earnings
    FROM moves AS m LEFT JOIN raw_news AS n ON n.symbol = m.symbol AND published_at::DATE BETWEEN since AND date
    GROUP BY m.symbol, date, since, ret_d1
"""

ARTICLES_PER_TRADING_DAY = f"""
    WITH days AS (
        SELECT *, coalesce(lag(date) OVER (PARTITION BY symbol ORDER BY date) + 1, date) AS since FROM ({TRADING_DAYS})
    )
    SELECT days.symbol, date, count(*) FILTER (published_at::DATE >= since) AS articles_since_last_bar,
           count(*) FILTER (published_at::DATE >= date - 2) AS articles_3_calendar_days
    FROM days LEFT JOIN ({DISTINCT_ARTICLES}) AS n
    ON n.symbol = days.symbol AND published_at::DATE BETWEEN least(since, date - 2) AND date
    GROUP BY ALL
"""

AS_OF_SURPRISES = f"""
    SELECT days.symbol, date, report_date, (date - report_date)::INT AS age_days, {SURPRISE} AS surprise_pct
    FROM ({TRADING_DAYS}) AS days
    LEFT JOIN ({FINITE_EARNINGS}) AS e ON e.symbol = days.symbol AND report_date <= date AND load_ts::DATE <= date
    QUALIFY row_number() OVER (
        PARTITION BY days.symbol, date
        ORDER BY report_date DESC, load_ts DESC, e.surprise_pct DESC, actual_eps DESC, consensus_eps DESC
    ) = 1
"""

EARNINGS_REACTIONS = f"""
    WITH bases AS (
        SELECT symbol, date, lead(close) OVER days / close - 1 AS ret_1, lead(close, 5) OVER days / close - 1 AS ret_5
        FROM ({DAILY_CLOSES}) WINDOW days AS (PARTITION BY symbol ORDER BY date)
    )
    SELECT e.symbol, report_date, {SURPRISE} AS surprise_pct, date AS base_date, ret_1, ret_5
    FROM ({CURRENT_EARNINGS}) AS e ASOF JOIN bases ON bases.symbol = e.symbol AND report_date > date
    WHERE report_date - date <= 7
"""

PEER_GROUPS = f"""
    WITH RECURSIVE filings AS (SELECT DISTINCT symbol, url FROM ({ARTICLE_FACT}) WHERE symbol IS NOT NULL), links AS (
        SELECT a.symbol, b.symbol AS peer FROM filings AS a JOIN filings AS b USING (url)
        WHERE url <> '' AND a.symbol <> b.symbol GROUP BY ALL HAVING count(*) >= 3
    ), reached AS (
        SELECT DISTINCT symbol, symbol AS member FROM filings
        UNION
        SELECT reached.symbol, peer FROM reached JOIN links ON links.symbol = member
    )
    SELECT symbol, (SELECT count(*) FROM links WHERE links.symbol = reached.symbol) AS n_peers,
           min(member) AS group_symbol, count(*) AS group_size
    FROM reached GROUP BY symbol
"""

EXACT_DISTINCT_ARTICLES = f"""
    WITH links AS (
        SELECT date_trunc('month', published_at)::DATE AS month, nullif(url, '') AS url
        FROM ({ARTICLE_FACT}) WHERE published_at IS NOT NULL
    )
    SELECT month, count(*) AS n_rows, count(DISTINCT url) AS articles,
           (SELECT count(DISTINCT url) FROM links AS earlier WHERE earlier.month <= links.month) AS articles_to_date
    FROM links GROUP BY month
"""

EXACT_MONTHLY_NEWS_COUNTS = """
    SELECT *, (sum(articles) OVER (PARTITION BY month))::BIGINT AS month_rows
    FROM (
        SELECT date_trunc('month', published_at)::DATE AS month, symbol, count(*) AS articles
        FROM raw_news WHERE symbol IS NOT NULL AND published_at IS NOT NULL GROUP BY ALL
    )
"""

SPLIT_ADJUSTED_CLOSES = f"""
    WITH neighbours AS (
        SELECT symbol, date, close, date - lag(date) OVER days AS gap,
               lag(close) OVER days AS previous, lag(close, 2) OVER days AS older, lead(close) OVER days AS next
        FROM ({DAILY_CLOSES}) WINDOW days AS (PARTITION BY symbol ORDER BY date)
    ), judged AS (
        SELECT *, greatest(close, previous) / least(close, previous) AS q, floor(q + 0.5) AS k,
               if(close < previous, least(previous, older) / greatest(close, next),
                                    least(close, next) / greatest(previous, older)) AS least_step,
               if(gap <= 30 AND k >= 2 AND abs(q - k) <= 0.1::DOUBLE * k AND least_step > 1.5,
                  if(close < previous, k, 1 / k), 1) AS split_ratio
        FROM neighbours
    ), adjusted AS (
        SELECT symbol, date, close, split_ratio, close / coalesce(product(split_ratio) OVER later, 1) AS adj_close
        FROM judged WINDOW later AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    )
    SELECT *, adj_close / lag(adj_close) OVER days - 1 AS adj_ret_d1,
           adj_close / lag(adj_close, 5) OVER days - 1 AS adj_ret_5d
    FROM adjusted WINDOW days AS (PARTITION BY symbol ORDER BY date)
"""
