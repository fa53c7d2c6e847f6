"""Reference DuckDB SQL for each query whose result can be expressed in SQL."""

from closecall.queries import (
    dashboard,
    dashboard_sql,
    evaluation,
    evaluation_sql,
    loading,
    loading_sql,
    market,
    market_sql,
    marts,
    marts_sql,
    modelling,
    modelling_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
)

EXPECTED_SQL = {
    loading.scan_price_history: loading_sql.LAST_MONTH_OF_BARS,
    loading.scan_news: loading_sql.LAST_MONTH_OF_ARTICLES,
    loading.scan_earnings: loading_sql.WATCHED_EARNINGS,
    loading.extract_prices: loading_sql.EXTRACTED_BARS,
    loading.pack_price_payload: loading_sql.PACKED_RESPONSES,
    loading.ingest_prices: loading_sql.LANDED_BARS,
    loading.ingest_news: loading_sql.REQUESTED_ARTICLES,
    loading.ingest_earnings: loading_sql.REQUESTED_EARNINGS,
    loading.append_audited: loading_sql.EARNINGS_AFTER_APPEND,
    loading.payload_audit: loading_sql.RESPONSE_STATUSES,
    loading.full_refresh: loading_sql.RAW_TABLES_AFTER_REFRESH,
    loading.resume_raw_load: loading_sql.LOADED_ROW_COUNTS,
    loading.upsert_prices: loading_sql.MERGED_BARS,
    loading.upsert_news: loading_sql.MERGED_ARTICLES,
    loading.upsert_earnings: loading_sql.MERGED_EARNINGS,
    marts.stg_prices: marts_sql.STAGED_PRICES,
    marts.stg_news: marts_sql.STAGED_NEWS,
    marts.stg_earnings: marts_sql.STAGED_EARNINGS,
    marts.earnings_surprise: marts_sql.EARNINGS_WITH_SURPRISE,
    marts.return_1d: marts_sql.ONE_BAR_RETURNS,
    marts.return_5d: marts_sql.FIVE_BAR_RETURNS,
    marts.volatility_20d: marts_sql.VOLATILITIES,
    marts.next_day_label: marts_sql.NEXT_BAR_LABELS,
    marts.fct_prices_daily: marts_sql.PRICE_FACT,
    marts.news_daily_counts: marts_sql.DAILY_ARTICLE_COUNTS,
    marts.news_rolling_3d: marts_sql.ROLLING_ARTICLE_COUNTS,
    marts.fct_news_daily: marts_sql.NEWS_FACT,
    marts.fct_earnings: marts_sql.EARNINGS_FACT,
    marts.fct_news: marts_sql.ARTICLE_FACT,
    marts.join_news: marts_sql.BARS_WITH_NEWS,
    marts.join_earnings: marts_sql.BARS_WITH_EARNINGS,
    marts.features_daily: marts_sql.FEATURE_MART,
    marts.incremental_features: marts_sql.RESOLVED_FEATURE_MART,
    marts.publish_layers: marts_sql.RELATION_COUNTS,
    marts.scan_table: marts_sql.STAGED_PRICES,
    marts.query_marts: marts_sql.TRADING_ON_HEAVY_NEWS_DAYS,
    quality.quality_report: quality_sql.CHECK_RESULTS,
    quality.check_not_null: quality_sql.STAGED_NULL_ROWS,
    quality.check_unique_key: quality_sql.DUPLICATE_KEYS,
    quality.bar_validation: quality_sql.INVALID_BARS,
    quality.feed_freshness: quality_sql.LOAD_LATENESS,
    quality.price_revisions: quality_sql.CLOSE_VERSIONS,
    quality.price_gaps: quality_sql.PRICE_SERIES_GAPS,
    quality.unmatched_events: quality_sql.EVENT_MATCH_COUNTS,
    quality.late_data_impact: quality_sql.CHANGES_SINCE_CUTOFF,
    quality.payload_key_census: quality_sql.JSON_KEY_PROFILE,
    quality.payload_reconciliation: quality_sql.CLOSE_RECONCILIATION,
    dashboard.latest_predictions: dashboard_sql.LATEST_PREDICTIONS,
    dashboard.last_trained_at: dashboard_sql.LAST_TRAINING_TIMES,
    dashboard.latest_metrics: dashboard_sql.LATEST_METRICS,
    dashboard.predictions_with_qc: dashboard_sql.SIGNALS,
    dashboard.latest_signals: dashboard_sql.SIGNALS,
    dashboard.symbol_universe: dashboard_sql.SYMBOLS_WITH_SIGNALS,
    dashboard.filter_by_auc: dashboard_sql.PASSING_SIGNALS,
    dashboard.confidence_band: dashboard_sql.SIGNALS_WITH_CONFIDENCE,
    dashboard.signal_kpis: dashboard_sql.SIGNAL_KPIS,
    dashboard.auc_filter_sweep: dashboard_sql.KPIS_BY_AUC_THRESHOLD,
    dashboard.signal_leaderboard: dashboard_sql.LEADERBOARD,
    dashboard.symbol_snapshot: dashboard_sql.SYMBOL_CARDS,
    dashboard.point_in_time_qc: dashboard_sql.PREDICTIONS_WITH_POINT_IN_TIME_QC,
    dashboard.prediction_history: dashboard_sql.RECENT_PREDICTIONS,
    dashboard.recent_metrics: dashboard_sql.NEWEST_TRAINING_RESULTS,
    dashboard.metric_trend: dashboard_sql.TRAINING_RESULTS_OVER_TIME,
    dashboard.recent_news: dashboard_sql.NEWS_PANELS,
    dashboard.recent_earnings: dashboard_sql.EARNINGS_PANELS,
    dashboard.filter_recent: dashboard_sql.RECENT_ARTICLES,
    dashboard.filter_symbol: dashboard_sql.SINGLE_SYMBOL_ARTICLES,
    dashboard.serve_dashboard: dashboard_sql.TWO_REQUEST_PANELS,
    modelling.latest_feature_date: modelling_sql.LATEST_FEATURE_DATE,
    modelling.latest_cross_section: modelling_sql.LATEST_CROSS_SECTION,
    modelling.training_window: modelling_sql.TRAINING_WINDOW,
    modelling.prepare_training_rows: modelling_sql.TRAINING_MATRIX,
    modelling.class_profile: modelling_sql.CLASS_PROFILES,
    modelling.eligible_symbols: modelling_sql.SYMBOL_ELIGIBILITY,
    modelling.chronological_split: modelling_sql.WEIGHTED_SPLIT,
    modelling.balanced_weights: modelling_sql.CLASS_WEIGHTS,
    evaluation.prediction_outcomes: evaluation_sql.PREDICTION_OUTCOMES,
    evaluation.live_model_quality: evaluation_sql.REALIZED_METRICS,
    evaluation.version_roc_curve: evaluation_sql.ROC_CURVES,
    evaluation.threshold_sweep: evaluation_sql.METRICS_PER_THRESHOLD,
    evaluation.band_hit_rates: evaluation_sql.HIT_RATES_PER_BAND,
    evaluation.version_comparison: evaluation_sql.TRIAL_VS_CURRENT,
    evaluation.signal_returns: evaluation_sql.COMPOUNDED_RETURNS,
    evaluation.signal_streaks: evaluation_sql.DIRECTION_STREAKS,
    evaluation.model_quality_drift: evaluation_sql.AUC_DECAY,
    evaluation.signal_coverage: evaluation_sql.WATCHLIST_COVERAGE,
    evaluation.feature_profile: evaluation_sql.FEATURE_PROFILES,
    evaluation.feature_drift: evaluation_sql.STABILITY_INDEXES,
    market.explain_price_moves: market_sql.EXPLAINED_MOVES,
    market.news_by_trading_day: market_sql.ARTICLES_PER_TRADING_DAY,
    market.earnings_carry_forward: market_sql.AS_OF_SURPRISES,
    market.earnings_reaction: market_sql.EARNINGS_REACTIONS,
    market.adjust_splits: market_sql.SPLIT_ADJUSTED_CLOSES,
    market.news_peer_groups: market_sql.PEER_GROUPS,
    streams.stream_ingest_prices: streams_sql.LATEST_LANDED_BARS,
    streams.stream_ingest_news: streams_sql.DISTINCT_LANDED_ARTICLES,
    streams.stream_news_daily: streams_sql.DATED_NEWS_COUNTS,
    streams.stream_news_bursts: streams_sql.NEWS_BURSTS,
    streams.stream_price_features: streams_sql.LATEST_PRICE_FEATURES,
    streams.stream_quality_monitor: streams_sql.BAR_KEY_VIOLATIONS_PER_LOAD,
    streams.stream_signals_with_qc: dashboard_sql.SIGNALS,
    streams.stream_hit_rates: streams_sql.DAILY_SCORECARD,
}
