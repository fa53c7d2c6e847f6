"""DuckDB SQL for the results of the model evaluation queries."""

from closecall.defaults import FEATURES
from closecall.queries.modelling_sql import LATEST_FEATURE_DATE, TRAINING_MATRIX
from closecall.queries.shared_sql import (
    CONFIDENCE,
    DAILY_CLOSES,
    FINAL_PREDICTIONS,
    RESOLVED_PREDICTIONS,
    TRADE_DATE,
    finite_or_null,
)

_IS_CORRECT = "((p_up >= 0.55) = (outcome = 1))"

# ROC AUC via the rank-sum (Mann-Whitney U) formula. Each input row needs its mid-rank within the group.
_MID_RANK = "rank() OVER (PARTITION BY {0} ORDER BY p_up) + (count(*) OVER (PARTITION BY {0}, p_up) - 1) / 2"
_RANK_SUM_AUC = """
    (sum(mid_rank * outcome) - sum(outcome) * (sum(outcome) + 1) / 2) / nullif(sum(outcome) * sum(1 - outcome), 0)
"""

PREDICTION_OUTCOMES = f"""
    WITH closes AS ({DAILY_CLOSES})
    SELECT p.*, today.close, later.date AS next_date, later.close AS next_close,
           (later.close > today.close)::INT AS outcome, {_IS_CORRECT} AS correct
    FROM ({FINAL_PREDICTIONS}) AS p
    LEFT JOIN closes AS today ON today.symbol = p.symbol AND today.date = p.date
    ASOF LEFT JOIN closes AS later ON later.symbol = p.symbol AND p.date < later.date
"""

REALIZED_METRICS = f"""
    SELECT symbol, model_version, count(*) AS n_predictions, {_RANK_SUM_AUC} AS auc,
           CASE WHEN count(DISTINCT outcome) = 2 THEN avg({_IS_CORRECT}::INT) END AS accuracy,
           avg(pow(p_up - outcome, 2)) AS brier
    FROM (SELECT *, {_MID_RANK.format("symbol, model_version")} AS mid_rank FROM ({RESOLVED_PREDICTIONS}))
    GROUP BY symbol, model_version
"""

ROC_CURVES = f"""
    WITH ranked AS (SELECT *, {_MID_RANK.format("model_version")} AS mid_rank FROM ({RESOLVED_PREDICTIONS}))
    SELECT DISTINCT model_version, dense_rank() OVER downward AS point, p_up AS threshold,
           (sum(outcome) OVER downward)::BIGINT AS true_positives,
           (sum(1 - outcome) OVER downward)::BIGINT AS false_positives, auc
    FROM ranked JOIN (SELECT model_version, {_RANK_SUM_AUC} AS auc FROM ranked GROUP BY 1) USING (model_version)
    WINDOW downward AS (PARTITION BY model_version ORDER BY p_up DESC)
"""

METRICS_PER_THRESHOLD = f"""
    SELECT model_version, threshold_pct, count(*) FILTER (up) AS n_up, avg(outcome) FILTER (up) AS up_precision,
           avg(up::INT) FILTER (outcome = 1) AS up_recall, avg((up::INT = outcome)::INT) AS accuracy
    FROM (
        SELECT *, p_up >= threshold_pct / 100 AS up
        FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM ({RESOLVED_PREDICTIONS}))
    )
    GROUP BY ALL
"""

HIT_RATES_PER_BAND = f"""
    SELECT model_version, confidence, month, count(*) AS n_predictions, avg(p_up) AS mean_p_up, avg(outcome) AS up_rate
    FROM (SELECT *, {CONFIDENCE} AS confidence, date_trunc('month', date)::DATE AS month FROM ({RESOLVED_PREDICTIONS}))
    GROUP BY model_version, confidence, ROLLUP (month)
"""

TRIAL_VS_CURRENT = f"""
    WITH judged AS (SELECT *, p_up >= 0.55 AS up, {_IS_CORRECT} AS hit FROM ({RESOLVED_PREDICTIONS}))
    SELECT symbol, count(*) AS n_pairs, count(*) FILTER (a.up = b.up) AS n_agree,
           count(*) FILTER (a.hit AND NOT b.hit) AS v1_only_right,
           count(*) FILTER (b.hit AND NOT a.hit) AS v2_only_right,
           avg(abs(a.p_up - b.p_up)) AS mean_abs_diff
    FROM judged AS a JOIN judged AS b USING (symbol, date)
    WHERE a.model_version = 'v1' AND b.model_version = 'v2'
    GROUP BY symbol
"""

COMPOUNDED_RETURNS = f"""
    WITH daily AS (
        SELECT model_version, date, count(*) FILTER (p_up >= 0.55) AS n_up,
               coalesce(avg(next_close / close - 1) FILTER (p_up >= 0.55), 0) AS up_return,
               avg(next_close / close - 1) AS all_return
        FROM ({RESOLVED_PREDICTIONS}) GROUP BY ALL
    )
    SELECT *, greatest(max(growth) OVER (PARTITION BY model_version ORDER BY date), 1) AS peak
    FROM (SELECT *, product(1 + up_return) OVER (PARTITION BY model_version ORDER BY date) AS growth FROM daily)
"""

DIRECTION_STREAKS = f"""
    WITH islands AS (
        SELECT *, max(date) OVER (PARTITION BY symbol, model_version) AS newest,
               row_number() OVER (PARTITION BY symbol, model_version ORDER BY date)
               - row_number() OVER (PARTITION BY symbol, model_version, direction ORDER BY date) AS island
        FROM (SELECT *, (p_up >= 0.55)::INT AS direction FROM ({FINAL_PREDICTIONS}))
    )
    SELECT symbol, model_version, min(date) AS start_date, max(date) AS end_date, direction, count(*) AS n_predictions,
           avg(p_up) AS mean_p_up, max(date) = max(newest) AS is_current
    FROM islands GROUP BY symbol, model_version, direction, island
"""

EXACT_ROLLING_AUC = f"""
    WITH resolved AS ({RESOLVED_PREDICTIONS}), windows AS (
        SELECT model_version, ends.date, p_up, outcome
        FROM (SELECT DISTINCT model_version, date FROM resolved) AS ends JOIN resolved USING (model_version)
        WHERE ends.date - resolved.date BETWEEN 0 AND 29
    )
    SELECT model_version, date, count(*) AS n_predictions, {_RANK_SUM_AUC} AS auc
    FROM (SELECT *, {_MID_RANK.format("model_version, date")} AS mid_rank FROM windows)
    GROUP BY model_version, date
"""

AUC_DECAY = f"""
    WITH runs AS (
        SELECT symbol, model_version, trained_at, max({finite_or_null("auc")}) AS run_auc, (run_auc >= 0.65) IS TRUE AS passes
        FROM ml_model_metrics GROUP BY 1, 2, 3
    ), aged AS (
        SELECT *, row_number() OVER newest AS age, lead(passes) OVER newest AS passed_before
        FROM runs WINDOW newest AS (PARTITION BY symbol, model_version ORDER BY trained_at DESC)
    )
    SELECT symbol, model_version, count(*) AS n_runs, max(run_auc) FILTER (age = 1) AS latest_auc,
           avg(run_auc) FILTER (age <= 7) AS recent_auc, avg(run_auc) FILTER (age BETWEEN 8 AND 37) AS earlier_auc,
           count(*) FILTER (passes <> passed_before) AS n_crossings
    FROM aged GROUP BY ALL
"""

WATCHLIST_COVERAGE = f"""
    SELECT *, CASE WHEN last_bar_date IS NULL THEN 'no_bars' WHEN last_prediction_date IS NULL THEN 'no_prediction'
                   WHEN last_prediction_date < (SELECT max(date) FROM ml_predictions_daily) THEN 'stale'
                   WHEN last_trained_at IS NULL THEN 'no_metrics' ELSE 'current' END AS status
    FROM (
        SELECT symbol, (SELECT max({TRADE_DATE}) FROM raw_prices WHERE symbol = watched.symbol) AS last_bar_date,
               (SELECT max(date) FROM ml_predictions_daily WHERE symbol = watched.symbol) AS last_prediction_date,
               (SELECT max(trained_at) FROM ml_model_metrics WHERE symbol = watched.symbol) AS last_trained_at
        FROM watchlist AS watched
    )
"""

FEATURE_PROFILES = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(x) AS n_values, count(*) - count(x) AS n_missing, min(x) AS min_value,
           max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
           {finite_or_null("corr(x, y) FILTER (y IN (0, 1))")} AS label_correlation
    FROM (SELECT {finite_or_null(name + "::DOUBLE")} AS x, label_up_next_day AS y FROM training_features)
    """ for name in FEATURES)

STABILITY_INDEXES = f"""
    WITH sided AS (
        SELECT unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]) AS x,
               ({LATEST_FEATURE_DATE}) - date >= 30 AS baseline
        FROM ({TRAINING_MATRIX})
    ), deciles AS (
        SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
        FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM sided WHERE baseline GROUP BY feature)
    ), binned AS (
        SELECT feature, baseline, coalesce(len([edge FOR edge IN edges IF edge < x]), 0) AS bin
        FROM sided LEFT JOIN deciles USING (feature)
    ), counted AS (
        SELECT feature, count(*) FILTER (baseline) AS earlier, count(*) FILTER (NOT baseline) AS later
        FROM (SELECT unnest({list(FEATURES)}) AS feature, range AS bin FROM range(10))
        LEFT JOIN binned USING (feature, bin)
        GROUP BY feature, bin
    ), shares AS (
        SELECT *, (earlier + 0.5::DOUBLE) / (sum(earlier) OVER bins + 5) AS p,
               (later + 0.5::DOUBLE) / (sum(later) OVER bins + 5) AS q
        FROM counted WINDOW bins AS (PARTITION BY feature)
    )
    SELECT feature, sum(earlier)::BIGINT AS n_baseline, sum(later)::BIGINT AS n_recent,
           CASE WHEN n_baseline > 0 AND n_recent > 0 THEN sum((q - p) * ln(q / p)) END AS psi
    FROM shares GROUP BY feature
"""
