"""DuckDB SQL for intermediate results shared by several queries."""


def finite_or_null(value: str) -> str:
    """Return a SQL expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def nan_to_null(value: str) -> str:
    """Return a SQL expression that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


TRADE_TIME = "make_timestamp(ts * 1000000)"
TRADE_DATE = f"{TRADE_TIME}::DATE"
SURPRISE = "coalesce(surprise_pct, (actual_eps - consensus_eps) / nullif(consensus_eps, 0) * 100)"
CONFIDENCE = """
    CASE WHEN p_up IS NULL THEN '—' WHEN p_up >= 0.7 THEN 'STRONG' WHEN p_up >= 0.6 THEN 'MODERATE' ELSE 'WEAK' END
"""

FINITE_BARS = f"""
    SELECT symbol, ts, load_ts, {TRADE_DATE} AS date, {finite_or_null("open")} AS open, {finite_or_null("high")} AS high,
           {finite_or_null("low")} AS low, {finite_or_null("close")} AS close, {finite_or_null("volume")} AS volume
    FROM raw_prices
"""

FINITE_EARNINGS = f"""
    SELECT symbol, report_date, {finite_or_null("actual_eps")} AS actual_eps, {finite_or_null("consensus_eps")} AS consensus_eps,
           {finite_or_null("surprise_pct")} AS surprise_pct, load_ts
    FROM raw_earnings
"""

TRADING_DAYS = f"""
    SELECT DISTINCT symbol, {TRADE_DATE} AS date FROM raw_prices WHERE symbol IS NOT NULL AND ts IS NOT NULL
"""

DAILY_CLOSES = f"""
    SELECT symbol, date, ts, load_ts, close
    FROM ({FINITE_BARS})
    WHERE symbol IS NOT NULL AND ts IS NOT NULL AND close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY load_ts DESC, ts DESC, close DESC) = 1
"""

DISTINCT_ARTICLES = """
    SELECT DISTINCT symbol, published_at, headline FROM raw_news WHERE symbol IS NOT NULL AND published_at IS NOT NULL
"""

CURRENT_EARNINGS = f"""
    SELECT * FROM ({FINITE_EARNINGS})
    WHERE symbol IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, report_date ORDER BY load_ts DESC, surprise_pct DESC, actual_eps DESC, consensus_eps DESC
    ) = 1
"""

FINAL_PREDICTIONS = """
    SELECT symbol, date, model_version, p_up
    FROM ml_predictions_daily
    WHERE p_up BETWEEN 0 AND 1 AND NOT isnan(p_up)
    QUALIFY row_number() OVER (PARTITION BY symbol, date, model_version ORDER BY inserted_at DESC, p_up DESC) = 1
"""

RESOLVED_PREDICTIONS = f"""
    SELECT symbol, date, model_version, p_up, close, next_close, (next_close > close)::INT AS outcome
    FROM ({FINAL_PREDICTIONS})
    JOIN (SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY date) AS next_close FROM ({DAILY_CLOSES}))
    USING (symbol, date)
    WHERE next_close IS NOT NULL
"""
