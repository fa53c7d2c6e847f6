"""Evaluation of logged predictions against realized prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecall.defaults import UP_THRESHOLD
from closecall.functions.columns import all_not_null
from closecall.functions.numeric import relative_change, sum_where
from closecall.functions.signals import confidence_band, predicted_label
from closecall.functions.times import month_of
from closecall.operators.metrics import roc_auc, classification_metrics, roc_points
from closecall.operators.selection import union_by_name
from closecall.operators.skew import join_summary
from closecall.operators.versions import PREDICTION_KEY

SWEEP_PERCENTS = range(5, 100, 5)


def prediction_outcomes(
    final: DataFrame, closes: DataFrame, threshold: float = UP_THRESHOLD
) -> DataFrame:
    """Return each final prediction with its same-day close, the next close and whether it was correct.

    ``outcome`` and ``correct`` are null while either close is missing. Both inputs have one row per symbol
    and date (and version), so their union is windowed in one shuffle, with partitions bounded by the date range.
    """
    timeline = union_by_name(
        [
            final.select(*PREDICTION_KEY, "p_up"),
            closes.select("symbol", "date", "close", F.col("date").alias("traded")),
        ]
    )
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("day"))
    same_day = newest_first.rangeBetween(Window.currentRow, Window.currentRow)
    later_days = newest_first.rangeBetween(Window.unboundedPreceding, -1)
    matched = timeline.withColumn("day", F.unix_date("date")).select(
        *PREDICTION_KEY,
        "p_up",
        F.max("close").over(same_day).alias("close"),
        F.last("traded", ignorenulls=True).over(later_days).alias("next_date"),
        F.last("close", ignorenulls=True).over(later_days).alias("next_close"),
    )
    outcomes = matched.where(all_not_null("p_up")).withColumn(
        "outcome", (F.col("next_close") > F.col("close")).cast("int")
    )
    return outcomes.withColumn(
        "correct", predicted_label("p_up", threshold) == F.col("outcome")
    )


def resolved_predictions(final: DataFrame, closes: DataFrame) -> DataFrame:
    """Filter ``prediction_outcomes`` to known outcomes. This is the ``resolved`` input of the functions below."""
    return prediction_outcomes(final, closes).where(all_not_null("outcome"))


def live_model_quality(resolved: DataFrame) -> DataFrame:
    """Compute realized AUC, accuracy and Brier score per symbol and model version."""
    metrics = classification_metrics(resolved, ["symbol", "model_version"], "outcome")
    return metrics.withColumnRenamed("n_scored", "n_predictions")


def version_roc_curve(resolved: DataFrame) -> DataFrame:
    """Compute each model version's exact ROC curve over all symbols, with one point per distinct score."""
    points = roc_points(resolved, ["model_version"], "outcome", large_groups=True)
    auc_by_version = points.groupBy("model_version").agg(roc_auc().alias("auc"))
    return join_summary(points, auc_by_version, "model_version").select(
        "model_version",
        "point",
        F.col("p_up").alias("threshold"),
        "true_positives",
        "false_positives",
        "auc",
    )


def threshold_sweep(resolved: DataFrame, percents: range = SWEEP_PERCENTS) -> DataFrame:
    """Compute precision, recall and accuracy per model version at each decision threshold.

    Predictions are pre-aggregated by the highest threshold they meet, so only the counts are exploded.
    """
    thresholds_met = [
        F.when(F.col("p_up") >= percent / 100, percent)
        for percent in sorted(percents, reverse=True)
    ]
    counts = resolved.groupBy(
        "model_version",
        F.coalesce(*thresholds_met, F.lit(-1)).alias("highest"),
        "outcome",
    ).count()
    predicted_up = F.col("highest") >= F.col("threshold_pct")
    actual_up = F.col("outcome") == 1
    true_positives = sum_where(predicted_up & actual_up, "count")
    return (
        counts.withColumn("threshold_pct", F.explode(F.lit(list(percents))))
        .groupBy("model_version", "threshold_pct")
        .agg(
            sum_where(predicted_up, "count").alias("n_up"),
            F.try_divide(true_positives, sum_where(predicted_up, "count")).alias(
                "up_precision"
            ),
            F.try_divide(true_positives, sum_where(actual_up, "count")).alias(
                "up_recall"
            ),
            (sum_where(predicted_up == actual_up, "count") / F.sum("count")).alias(
                "accuracy"
            ),
        )
    )


def band_hit_rates(resolved: DataFrame) -> DataFrame:
    """Compare mean predicted probability with the realized up rate per version, confidence band and month.

    Rows with a null month are rollups over all months.
    """
    banded = resolved.withColumns(
        {"confidence": confidence_band(), "month": month_of("date")}
    )
    keys = ["model_version", "confidence", "month"]
    monthly = banded.groupBy(*keys).agg(
        F.count("*").alias("predictions"),
        F.sum("p_up").alias("stated"),
        F.sum("outcome").alias("rises"),
    )
    return monthly.groupingSets([keys, keys[:-1]], *keys).agg(
        F.sum("predictions").alias("n_predictions"),
        (F.sum("stated") / F.sum("predictions")).alias("mean_p_up"),
        (F.sum("rises") / F.sum("predictions")).alias("up_rate"),
    )


def version_comparison(
    resolved: DataFrame, champion: str = "v1", challenger: str = "v2"
) -> DataFrame:
    """Compare two model versions per symbol on the dates where both have a prediction."""

    def value_for_version(version: str, column: str) -> Column:
        return F.max(F.when(F.col("model_version") == version, F.col(column)))

    pairs = resolved.groupBy("symbol", "date").agg(
        value_for_version(champion, "correct").alias("current_right"),
        value_for_version(challenger, "correct").alias("trial_right"),
        F.abs(
            value_for_version(champion, "p_up") - value_for_version(challenger, "p_up")
        ).alias("difference"),
    )
    champion_correct = F.col("current_right")
    challenger_correct = F.col("trial_right")
    return (
        pairs.where(all_not_null("difference"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(champion_correct == challenger_correct).alias("n_agree"),
            F.count_if(champion_correct & ~challenger_correct).alias(
                f"{champion}_only_right"
            ),
            F.count_if(challenger_correct & ~champion_correct).alias(
                f"{challenger}_only_right"
            ),
            F.avg("difference").alias("mean_abs_diff"),
        )
    )


def signal_returns(resolved: DataFrame, threshold: float = UP_THRESHOLD) -> DataFrame:
    """Compute the mean next-bar return and compounded growth of symbols predicted up, per version and date."""
    next_return = relative_change("next_close", "close")
    predicted_up = F.col("p_up") >= threshold
    daily = resolved.groupBy("model_version", "date").agg(
        F.count_if(predicted_up).alias("n_up"),
        F.coalesce(F.avg(F.when(predicted_up, next_return)), F.lit(0.0)).alias(
            "up_return"
        ),
        F.avg(next_return).alias("all_return"),
    )
    running_window = Window.partitionBy("model_version").orderBy("date")
    compounded = daily.withColumn(
        "growth", F.product(1 + F.col("up_return")).over(running_window)
    )
    return compounded.withColumn(
        "peak", F.greatest(F.max("growth").over(running_window), F.lit(1.0))
    )


def daily_scorecard(resolved: DataFrame) -> DataFrame:
    """Count resolved and correct predictions per version and date."""
    return resolved.groupBy("model_version", "date").agg(
        F.count("*").alias("n_resolved"), F.count_if("correct").alias("n_correct")
    )


def signal_streaks(final: DataFrame, threshold: float = UP_THRESHOLD) -> DataFrame:
    """Find streaks of consecutive final predictions in the same direction, per symbol and version."""
    model_key = ["symbol", "model_version"]
    by_date = Window.partitionBy(*model_key).orderBy("date")
    direction = predicted_label("p_up", threshold)
    flagged = final.withColumns(
        {
            "direction": direction,
            "flips": direction != F.lag(direction).over(by_date),
            "is_last": F.lead("date").over(by_date).isNull(),
        }
    )
    streaks = (
        flagged.withColumn("streak", F.count_if("flips").over(by_date))
        .groupBy(*model_key, "streak")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.max("direction").alias("direction"),
            F.count("*").alias("n_predictions"),
            F.avg("p_up").alias("mean_p_up"),
            F.bool_or("is_last").alias("is_current"),
        )
    )
    return streaks.drop("streak")
