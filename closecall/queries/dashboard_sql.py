"""DuckDB reference SQL for the dashboard queries."""

from closecall.queries import SYMBOL
from closecall.queries.marts_sql import (
    ARTICLE_FACT,
    EARNINGS_WITH_SURPRISE,
    STAGED_NEWS,
)
from closecall.queries.shared_sql import CONFIDENCE, finite_or_null, nan_to_null

_PREDICTIONS = (
    f"SELECT * REPLACE ({nan_to_null('p_up')} AS p_up) FROM ml_predictions_daily"
)
_METRICS = f"SELECT * REPLACE ({nan_to_null('auc')} AS auc, {nan_to_null('accuracy')} AS accuracy) FROM ml_model_metrics"


def _round_to_two_decimals(expr: str) -> str:
    scaled = f"(({expr}) * 100)"
    return f"CASE WHEN {scaled} - floor({scaled}) = 0.5 THEN 2 * round({scaled} / 2) ELSE round({scaled}) END / 100"


LATEST_PREDICTIONS = f"""
    SELECT date, symbol, p_up, pred_label, model_version FROM ({_PREDICTIONS})
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY date DESC, inserted_at DESC, model_version DESC, p_up DESC, pred_label DESC
    ) = 1
"""

LAST_TRAINING_TIMES = (
    "SELECT symbol, max(trained_at) AS trained_at FROM ml_model_metrics GROUP BY symbol"
)
LATEST_METRICS = f"SELECT * FROM ({_METRICS}) QUALIFY rank() OVER (PARTITION BY symbol ORDER BY trained_at DESC) = 1"

SIGNALS = f"""
    SELECT date, symbol, p_up, pred_label, auc, accuracy, n_rows, prediction.model_version
    FROM ({LATEST_PREDICTIONS}) AS prediction LEFT JOIN ({LATEST_METRICS}) USING (symbol)
"""
SYMBOLS_WITH_SIGNALS = f"SELECT DISTINCT symbol FROM ({SIGNALS})"
PASSING_SIGNALS = f"SELECT * FROM ({SIGNALS}) WHERE auc >= 0.65"
SIGNALS_WITH_CONFIDENCE = f"SELECT *, {CONFIDENCE} AS confidence FROM ({SIGNALS})"

_FILTERED_KPIS = f"""
    count(DISTINCT symbol) AS passing_symbols,
    count(*) FILTER (pred_label = 1) / nullif(count(symbol), 0) AS up_rate, avg({finite_or_null("auc")}) AS mean_auc
"""
SIGNAL_KPIS = f"""
    SELECT (SELECT count(*) FROM ({SYMBOLS_WITH_SIGNALS})) AS total_symbols, {_FILTERED_KPIS} FROM ({PASSING_SIGNALS})
"""
KPIS_BY_AUC_THRESHOLD = f"""
    SELECT percent::INT AS min_auc_pct, {_FILTERED_KPIS}
    FROM range(50, 96) AS slider(percent) LEFT JOIN ({SIGNALS}) ON auc >= percent / 100
    GROUP BY percent
"""

LEADERBOARD = f"""
    SELECT row_number() OVER (ORDER BY p_up_pct DESC, symbol, auc, accuracy, n_rows) AS place,
           date, symbol, p_up_pct, pred_label, {CONFIDENCE} AS confidence, auc, accuracy, n_rows, model_version
    FROM (SELECT *, {_round_to_two_decimals("p_up * 100")} AS p_up_pct FROM ({PASSING_SIGNALS}))
"""

SYMBOL_CARDS = f"""
    SELECT symbol, date, p_up, pred_label, confidence, auc, accuracy, model_version FROM ({SIGNALS_WITH_CONFIDENCE})
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY auc DESC, accuracy DESC) = 1
"""

PREDICTIONS_WITH_POINT_IN_TIME_QC = f"""
    WITH runs AS (
        SELECT * FROM ({_METRICS})
        QUALIFY row_number() OVER (PARTITION BY symbol, model_version, trained_at ORDER BY auc DESC, accuracy DESC) = 1
    )
    SELECT p.symbol, date, p.model_version, inserted_at, p_up, trained_at, auc, accuracy,
           coalesce(auc >= 0.65, false) AS passed
    FROM ({_PREDICTIONS}) AS p
    ASOF LEFT JOIN runs ON p.symbol = runs.symbol AND p.model_version = runs.model_version AND inserted_at >= trained_at
"""

RECENT_PREDICTIONS = f"""
    SELECT date, symbol, p_up, {_round_to_two_decimals("p_up * 100")} AS p_up_pct, pred_label, model_version
    FROM ({_PREDICTIONS}) WHERE date >= '2025-04-03'
"""

NEWEST_TRAINING_RESULTS = f"""
    SELECT (row_number() OVER (ORDER BY trained_at DESC, symbol, model_version, auc, accuracy, n_rows))::INT AS place, *
    FROM ({_METRICS}) QUALIFY place <= 300
"""

TRAINING_RESULTS_OVER_TIME = f"""
    SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY age DESC))::INT AS run_number,
           trained_at, auc, accuracy, n_rows, model_version
    FROM (
        SELECT *, row_number() OVER newest AS age FROM ({_METRICS})
        WINDOW newest AS (PARTITION BY symbol ORDER BY trained_at DESC, model_version, auc, accuracy, n_rows)
    )
    WHERE age <= 300
"""

NEWS_PANELS = f"""
    SELECT symbol, (row_number() OVER newest)::INT AS place, published_at, source, headline, url
    FROM ({ARTICLE_FACT}) WHERE symbol IS NOT NULL AND published_at >= '2025-08-01'
    WINDOW newest AS (PARTITION BY symbol ORDER BY published_at DESC, headline, source, url)
    QUALIFY place <= 200
"""

EARNINGS_PANELS = f"""
    SELECT symbol, (row_number() OVER newest)::INT AS place, report_date, surprise_pct,
           {_round_to_two_decimals("surprise_pct")} AS surprise_rounded, actual_eps AS eps_actual, consensus_eps AS eps_estimate
    FROM ({EARNINGS_WITH_SURPRISE}) WHERE symbol IS NOT NULL
    WINDOW newest AS (
        PARTITION BY symbol ORDER BY report_date DESC NULLS FIRST, surprise_pct, actual_eps, consensus_eps
    )
    QUALIFY place <= 160
"""

RECENT_ARTICLES = f"SELECT * FROM ({STAGED_NEWS}) WHERE published_at >= '2025-08-01'"
SINGLE_SYMBOL_ARTICLES = f"SELECT * FROM ({STAGED_NEWS}) WHERE symbol = '{SYMBOL}'"

_PANEL_SUMMARY_TEMPLATE = f"""
    WITH passing AS (FROM ({SIGNALS_WITH_CONFIDENCE}) WHERE auc >= {{min_auc}}), figures AS (
        SELECT (SELECT count(*) FROM ({SYMBOLS_WITH_SIGNALS})) AS total_symbols, {_FILTERED_KPIS} FROM passing
    )
    SELECT 'signal_leaderboard' AS panel, symbol, date::TIMESTAMP AS event_time,
           {_round_to_two_decimals("p_up * 100")} AS value, confidence AS label
    FROM passing
    UNION ALL
    SELECT 'signal_kpis', NULL, NULL, unnest([total_symbols, passing_symbols, up_rate, mean_auc]),
           unnest(['total_symbols', 'passing_symbols', 'up_rate', 'mean_auc'])
    FROM figures
    UNION ALL
    FROM (
        SELECT 'symbol_snapshot', symbol, date, p_up, confidence FROM ({SYMBOL_CARDS})
        UNION ALL
        SELECT 'prediction_history', symbol, date, {_round_to_two_decimals("p_up * 100")}, model_version
        FROM ({_PREDICTIONS}) WHERE date >= DATE '{{today}}' - {{days}}
        UNION ALL
        SELECT 'metric_trend', symbol, trained_at, auc, model_version FROM ({TRAINING_RESULTS_OVER_TIME})
        UNION ALL
        SELECT 'recent_earnings', symbol, report_date, surprise_rounded, NULL FROM ({EARNINGS_PANELS})
        UNION ALL
        SELECT 'recent_news', symbol, published_at, NULL, headline
        FROM raw_news WHERE published_at >= DATE '{{today}}' - 60
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY published_at DESC, headline) <= 200
    )
    WHERE symbol IN (SELECT symbol FROM ml_predictions_daily WHERE '{{symbol}}' IN ('', symbol))
"""

TWO_REQUEST_PANELS = f"""
    SELECT 1 AS request, * FROM ({_PANEL_SUMMARY_TEMPLATE.format(symbol="", today="2025-10-15", days=90, min_auc=0.55)})
    UNION ALL
    SELECT 2, * FROM ({_PANEL_SUMMARY_TEMPLATE.format(symbol=SYMBOL, today="2025-09-30", days=180, min_auc=0.65)})
"""
