"""Model and feature monitoring: performance decay, signal coverage, feature profiles and drift."""

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from closecall.defaults import FEATURES, LABEL, MIN_AUC
from closecall.functions.columns import all_not_null
from closecall.functions.numeric import finite, total
from closecall.functions.signals import meets_min_auc
from closecall.functions.times import epoch_to_date
from closecall.operators.selection import union_by_name
from closecall.operators.series import with_bounded_window, with_running_aggregates
from closecall.operators.serving import last_trained_at
from closecall.operators.skew import hot_keys
from closecall.session import materialize

DRIFT_BINS = 10

_SKETCH_ACCURACY = 5_000


def model_quality_drift(
    metrics: DataFrame,
    recent_runs: int = 7,
    earlier_runs: int = 30,
    min_auc: float = MIN_AUC,
) -> DataFrame:
    """Compare recent and earlier AUC per symbol and version, and count how often it crossed ``min_auc``."""
    model_key = ["symbol", "model_version"]
    lookback_runs = recent_runs + earlier_runs

    def rank_runs(df: DataFrame, newest_first: WindowSpec) -> DataFrame:
        meets_threshold = meets_min_auc("auc", min_auc)
        # Cap the rank so that it depends only on rows within the bounded window.
        recency_rank = F.least(
            F.row_number().over(newest_first), F.lit(lookback_runs + 1)
        )
        return df.withColumns(
            {
                "age": recency_rank,
                "crosses": meets_threshold != F.lag(meets_threshold).over(newest_first),
            }
        )

    def mean_auc(min_rank: int, max_rank: int) -> Column:
        return F.avg(F.when(F.col("age").between(min_rank, max_rank), F.col("auc")))

    runs = metrics.groupBy(*model_key, "trained_at").agg(
        F.max(finite("auc")).alias("auc")
    )
    hot = hot_keys(metrics, *model_key)
    ranked = with_bounded_window(
        runs,
        model_key,
        [F.desc("trained_at")],
        rank_runs,
        hot=hot,
        before=lookback_runs,
    )
    return ranked.groupBy(*model_key).agg(
        F.count("*").alias("n_runs"),
        mean_auc(1, 1).alias("latest_auc"),
        mean_auc(1, recent_runs).alias("recent_auc"),
        mean_auc(recent_runs + 1, lookback_runs).alias("earlier_auc"),
        F.count_if("crosses").alias("n_crossings"),
    )


def log_summary(metrics: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return row counts and latest timestamps for each symbol in the metrics or predictions log."""
    entries = union_by_name(
        [
            metrics.select("symbol", "trained_at"),
            predictions.select("symbol", "inserted_at", "date"),
        ]
    )
    return entries.groupBy("symbol").agg(
        F.count("trained_at").alias("metric_rows"),
        F.count("inserted_at").alias("prediction_rows"),
        F.max("trained_at").alias("last_trained_at"),
        F.max("inserted_at").alias("last_inserted_at"),
        F.max("date").alias("last_date"),
    )


def signal_coverage(
    watchlist: DataFrame,
    raw_prices: DataFrame,
    predictions: DataFrame,
    metrics: DataFrame,
) -> DataFrame:
    """Report whether each watchlist symbol has a current signal and, if not, the first check it fails."""
    last_bars = raw_prices.groupBy("symbol").agg(
        F.max(epoch_to_date("ts")).alias("last_bar_date")
    )
    last_predictions = predictions.groupBy("symbol").agg(
        F.max("date").alias("last_prediction_date")
    )
    last_runs = last_trained_at(metrics).withColumnRenamed(
        "trained_at", "last_trained_at"
    )
    status = (
        F.when(~all_not_null("last_bar_date"), "no_bars")
        .when(~all_not_null("last_prediction_date"), "no_prediction")
        .when(
            F.col("last_prediction_date") < predictions.agg(F.max("date")).scalar(),
            "stale",
        )
        .when(~all_not_null("last_trained_at"), "no_metrics")
        .otherwise("current")
    )
    joined = (
        watchlist.select("symbol")
        .join(last_bars, "symbol", "left")
        .join(last_predictions, "symbol", "left")
    )
    return joined.join(last_runs, "symbol", "left").withColumn("status", status)


def _unpivot_features(
    df: DataFrame, feature_cols: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot the feature columns into ``feature`` and ``value`` pairs, casting values to double."""
    return df.unpivot(
        list(id_cols),
        [F.col(name).cast("double").alias(name) for name in feature_cols],
        "feature",
        "value",
    )


def feature_profile(
    features: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's missing count, summary statistics and label correlation in one pass.

    Non-finite values count as missing.
    """
    value = F.col("value")
    x = F.col("x")
    y = F.col("y")
    is_valid_pair = all_not_null(value) & F.col(LABEL).isin(0, 1)
    values = (
        _unpivot_features(features, feature_cols, LABEL)
        .withColumn("value", finite(value))
        .withColumns(
            {
                "missing": value.isNull(),
                "x": F.when(is_valid_pair, value),
                "y": F.when(is_valid_pair, F.col(LABEL)),
            }
        )
    )
    all_features = features.sparkSession.range(1).select(
        F.explode(F.lit(list(feature_cols))).alias("feature")
    )
    # Computed manually because corr raises on a constant column in ANSI mode.
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (
        union_by_name([values, all_features])
        .groupBy("feature")
        .agg(
            F.count(value).alias("n_values"),
            F.count_if("missing").alias("n_missing"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("stddev_value"),
            F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), correlation).alias(
                "label_correlation"
            ),
        )
    )


def feature_drift(
    df: DataFrame, is_recent: Column, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the population stability index (PSI) of each imputed feature, with non-recent rows as the baseline.

    Bins are the exact deciles of the baseline, assigned from a cumulative count instead of an edge lookup:
    a value is above the k-th edge if and only if at least k tenths of the baseline are below it.
    """
    values = _unpivot_features(
        _collapse_values_between_edges(
            df.withColumn("is_recent", is_recent), feature_cols
        ),
        feature_cols,
        "is_recent",
    )
    counts = materialize(
        values.groupBy("feature", "value").agg(
            F.count_if(~F.col("is_recent")).alias("baseline"),
            F.count_if("is_recent").alias("recent"),
        )
    )
    n_baseline = (
        counts.where(F.col("feature") == feature_cols[0])
        .agg(F.sum("baseline"))
        .scalar()
    )
    cumulative = with_running_aggregates(
        counts,
        ["feature"],
        ["value"],
        hot=hot_keys(counts, "feature"),
        sums={"through": "baseline"},
    )
    decile = F.floor(
        F.try_divide((F.col("through") - F.col("baseline")) * DRIFT_BINS, n_baseline)
    )
    binned = cumulative.withColumn("bin", F.least(decile, F.lit(DRIFT_BINS - 1)))
    return _population_stability_index(binned, feature_cols)


def _collapse_values_between_edges(
    df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Collapse values known to fall in the same bin into one value, to reduce cardinality before sorting.

    A quantile sketch gives an interval around each bin edge. Values inside an interval are kept and the
    rest are rounded up to the start of the next one, which preserves all edges and bin assignments.
    """
    tolerance = 2 / _SKETCH_ACCURACY
    probabilities = [
        edge / DRIFT_BINS + sign * tolerance
        for edge in range(1, DRIFT_BINS)
        for sign in (-1, 1)
    ]
    sketches = [
        F.percentile_approx(name, probabilities, _SKETCH_ACCURACY)
        for name in feature_cols
    ]

    def quantize(name: str, bounds: list[float]) -> Column:
        cases = [
            F.when(F.col(name) <= high, F.greatest(name, F.lit(low)))
            for low, high in batched(bounds, 2)
        ]
        return F.coalesce(*cases, F.lit(math.inf))

    edge_bounds = df.where(~F.col("is_recent")).agg(*sketches).first()
    return df.withColumns(
        {
            name: quantize(name, bounds or [])
            for name, bounds in zip(feature_cols, edge_bounds)
        }
    )


def _population_stability_index(
    binned: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    all_bins = binned.sparkSession.range(DRIFT_BINS).select(
        F.explode(F.lit(list(feature_cols))).alias("feature"), F.col("id").alias("bin")
    )
    bins = (
        union_by_name([binned.select("feature", "bin", "baseline", "recent"), all_bins])
        .groupBy("feature", "bin")
        .agg(*[total(period).alias(period) for period in ("baseline", "recent")])
    )
    features = bins.groupBy("feature").agg(
        F.sum("baseline").alias("n_baseline"),
        F.sum("recent").alias("n_recent"),
        F.sort_array(F.collect_list(F.struct("bin", "baseline", "recent"))).alias(
            "bins"
        ),
    )

    def add_psi_term(acc: Column, bin_counts: Column) -> Column:
        # Add a pseudocount of 0.5 to every bin so that the logarithm is defined for empty bins.
        baseline = (bin_counts["baseline"] + 0.5) / (
            F.col("n_baseline") + DRIFT_BINS / 2
        )
        recent = (bin_counts["recent"] + 0.5) / (F.col("n_recent") + DRIFT_BINS / 2)
        return acc + (recent - baseline) * F.log(recent / baseline)

    psi = F.when(
        F.least("n_baseline", "n_recent") > 0,
        F.aggregate("bins", F.lit(0.0), add_psi_term),
    )
    return features.select("feature", "n_baseline", "n_recent", psi.alias("psi"))
