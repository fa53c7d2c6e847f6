"""The serving layer's signals: each symbol's latest prediction joined to its latest training metrics.

The three relations that are also published as views are written in SQL, so that one query defines
both the view and the DataFrame.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecall.defaults import MIN_AUC
from closecall.functions.columns import ascending
from closecall.functions.numeric import finite, nan_to_null
from closecall.functions.signals import as_percent, confidence_band, meets_min_auc
from closecall.operators.selection import filter_symbol, max_row_per_key, union_by_name
from closecall.operators.series import with_global_row_number, with_running_aggregates
from closecall.operators.skew import hot_keys

LATEST_PREDICTIONS_VIEW = """
    SELECT latest.date, symbol, latest.p_up, latest.pred_label, latest.model_version
    FROM (
        SELECT symbol, max(struct(date, inserted_at, model_version, nanvl(p_up, NULL) AS p_up, pred_label)) AS latest
        FROM {ml_predictions_daily}
        GROUP BY symbol
    )
"""

LATEST_METRICS_VIEW = """
    SELECT trained_at, symbol, nanvl(auc, NULL) AS auc, nanvl(accuracy, NULL) AS accuracy, n_rows, model_version
    FROM {ml_model_metrics}
    LEFT SEMI JOIN (SELECT symbol, max(trained_at) AS trained_at FROM {ml_model_metrics} GROUP BY symbol)
    USING (symbol, trained_at)
"""

# A left join written as an inner join plus an anti join, because Spark can split a hot key only on a left join's
# preserved side. The explode forces a separate shuffle of the predictions, which skew join optimization requires.
SIGNALS_VIEW = """
    SELECT date, symbol, p_up, pred_label, auc, accuracy, n_rows, prediction.model_version
    FROM {latest_metrics}
    JOIN (SELECT explode(array(symbol)) AS symbol, * EXCEPT (symbol) FROM {latest_predictions}) AS prediction
    USING (symbol)
    UNION ALL
    SELECT date, symbol, p_up, pred_label, NULL, NULL, NULL, model_version
    FROM {latest_predictions}
    LEFT ANTI JOIN (SELECT DISTINCT symbol FROM {ml_model_metrics} WHERE trained_at IS NOT NULL) USING (symbol)
"""

# The thresholds on the dashboard's minimum-AUC slider, in percent.
SLIDER_PERCENTS = range(50, 96)


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return each symbol's prediction for its latest date. Rescoring an older date never supersedes it."""
    return predictions.sparkSession.sql(
        LATEST_PREDICTIONS_VIEW, ml_predictions_daily=predictions
    )


def last_trained_at(metrics: DataFrame) -> DataFrame:
    """Return each symbol's latest training time across all model versions."""
    return metrics.groupBy("symbol").agg(F.max("trained_at").alias("trained_at"))


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return all rows logged at each symbol's latest training time, even if their scores are null."""
    return metrics.sparkSession.sql(LATEST_METRICS_VIEW, ml_model_metrics=metrics)


def predictions_with_qc(predictions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join the latest predictions to the latest metrics on symbol alone. Tied metrics rows each yield a signal."""
    latest = {
        "latest_predictions": latest_predictions(predictions),
        "latest_metrics": latest_metrics(metrics),
    }
    return predictions.sparkSession.sql(
        SIGNALS_VIEW, ml_model_metrics=metrics, **latest
    )


def signals_by_symbol(signals: DataFrame) -> DataFrame:
    """Sort the signals in dashboard display order."""
    return signals.orderBy(*ascending("symbol", "auc", "accuracy", "n_rows"))


def distinct_symbols(rows: DataFrame) -> DataFrame:
    """Return the sorted distinct symbols in predictions or signals."""
    return rows.select("symbol").distinct().orderBy("symbol")


def filter_by_auc(signals: DataFrame, min_auc: float = MIN_AUC) -> DataFrame:
    """Keep the signals whose model meets the minimum AUC."""
    return signals.where(meets_min_auc("auc", min_auc))


def with_confidence(signals: DataFrame) -> DataFrame:
    """Add the ``confidence`` band of each probability."""
    return signals.withColumn("confidence", confidence_band())


def _predicted_up_flag() -> Column:
    return F.col("pred_label").eqNullSafe(1).cast("int")


def signal_kpis(signals: DataFrame, min_auc: float = MIN_AUC) -> DataFrame:
    """Return one row with the total and passing symbol counts, and the up rate and mean AUC of passing signals."""
    is_passing = meets_min_auc("auc", min_auc)
    per_symbol = signals.groupBy("symbol").agg(*_kpi_sums(is_passing))
    return per_symbol.agg(
        F.count("*").alias("total_symbols"),
        F.count_if(F.col("signals") > 0).alias("passing_symbols"),
        *_kpi_ratios()
    )


def _kpi_sums(condition: Column) -> list[Column]:
    auc = F.when(condition, finite("auc"))
    return [
        F.count_if(condition).alias("signals"),
        F.sum(F.when(condition, _predicted_up_flag())).alias("called_up"),
        F.sum(auc).alias("auc_sum"),
        F.count(auc).alias("auc_count"),
    ]


def _kpi_ratios() -> list[Column]:
    return [
        F.try_divide(F.sum("called_up"), F.sum("signals")).alias("up_rate"),
        F.try_divide(F.sum("auc_sum"), F.sum("auc_count")).alias("mean_auc"),
    ]


def auc_filter_sweep(
    signals: DataFrame, percents: range = SLIDER_PERCENTS
) -> DataFrame:
    """Compute the KPIs of passing signals at every threshold of the minimum-AUC slider.

    Signals are pre-aggregated by the highest threshold that they meet, so only those few aggregates
    are exploded across the lower thresholds.
    """
    thresholds = F.lit(list(percents))
    highest_threshold = F.array_max(
        F.filter(thresholds, lambda percent: nan_to_null("auc") >= percent / 100)
    )
    per_symbol = signals.groupBy("symbol", highest_threshold.alias("highest")).agg(
        *_kpi_sums(F.lit(True))
    )
    is_symbol_max = F.col("highest") == F.max("highest").over(
        Window.partitionBy("symbol")
    )
    sum_columns = ["symbols", "signals", "called_up", "auc_sum", "auc_count"]
    per_threshold = (
        per_symbol.withColumn("symbols", is_symbol_max.cast("long"))
        .groupBy("highest")
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
    )
    passed_thresholds = F.filter(
        thresholds, lambda percent: percent <= F.col("highest")
    )
    all_thresholds = signals.sparkSession.range(1).select(
        F.explode(thresholds).alias("min_auc_pct")
    )
    return (
        union_by_name(
            [
                per_threshold.withColumn("min_auc_pct", F.explode(passed_thresholds)),
                all_thresholds,
            ]
        )
        .groupBy("min_auc_pct")
        .agg(
            F.coalesce(F.sum("symbols"), F.lit(0)).alias("passing_symbols"),
            *_kpi_ratios()
        )
    )


def signal_leaderboard(signals: DataFrame, min_auc: float = MIN_AUC) -> DataFrame:
    """Rank all passing signals by their up probability as a rounded percentage, highest first."""
    passing_signals = with_confidence(filter_by_auc(signals, min_auc)).withColumn(
        "p_up_pct", as_percent()
    )
    columns = [
        "date",
        "symbol",
        "p_up_pct",
        "pred_label",
        "confidence",
        "auc",
        "accuracy",
        "n_rows",
        "model_version",
    ]
    return with_global_row_number(
        passing_signals.select(columns),
        [F.desc("p_up_pct"), *ascending("symbol", "auc", "accuracy", "n_rows")],
    )


def symbol_snapshot(signals: DataFrame, symbol: str | None = None) -> DataFrame:
    """Return each symbol's best signal by AUC, then accuracy. The minimum-AUC filter doesn't apply."""
    best_signals = with_confidence(
        max_row_per_key(filter_symbol(signals, symbol), ["symbol"], ["auc", "accuracy"])
    )
    return best_signals.select(
        "symbol",
        "date",
        "p_up",
        "pred_label",
        "confidence",
        "auc",
        "accuracy",
        "model_version",
    )


def point_in_time_qc(
    predictions: DataFrame, metrics: DataFrame, min_auc: float = MIN_AUC
) -> DataFrame:
    """Join every logged prediction to the latest metrics for its symbol and model version as of its insert time.

    The as-of join unions both logs into one timeline and takes the running maximum of the metrics.
    Each prediction matches at most one training run.
    """
    model_keys = ["symbol", "model_version"]
    run_metrics = F.struct(
        "trained_at",
        nan_to_null("auc").alias("auc"),
        nan_to_null("accuracy").alias("accuracy"),
    )
    timeline = union_by_name(
        [
            metrics.select(
                *model_keys,
                F.col("trained_at").alias("at"),
                F.lit(False).alias("asks"),
                run_metrics.alias("run")
            ),
            predictions.select(
                *model_keys,
                F.col("inserted_at").alias("at"),
                F.lit(True).alias("asks"),
                "date",
                "p_up"
            ),
        ]
    )
    asof_joined = with_running_aggregates(
        timeline,
        model_keys,
        ["at", "asks"],
        hot=hot_keys(timeline, *model_keys),
        maxima={"known": "run"},
    )
    return asof_joined.where("asks").select(
        "symbol",
        "date",
        "model_version",
        F.col("at").alias("inserted_at"),
        nan_to_null("p_up").alias("p_up"),
        "known.*",
        meets_min_auc("known.auc", min_auc).alias("passed"),
    )
