"""Approximate aggregates with a stated error, from mergeable sketches whose size doesn't grow with the data."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecall.functions.columns import all_not_null
from closecall.functions.documents import top_level_strings
from closecall.functions.numeric import finite
from closecall.functions.summaries import auc_from_summaries
from closecall.functions.times import month_of

RETURN_PERCENTILES = (1, 5, 50, 95, 99)

# 2**16 registers give a standard error of about 0.4% in 64 KB.
_DISTINCT_PRECISION = 16

# Spark's frequent-items sketch overcounts by at most this factor times (rows / items tracked).
_FREQUENT_ITEMS_ERROR = 3.5


def return_quantiles(features: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate monthly percentiles of the one-bar return. Each is an observed value within ``rank_error`` of its rank."""
    fractions = [percent / 100 for percent in RETURN_PERCENTILES]
    quantiles = F.percentile_approx("ret_d1", fractions, round(1 / rank_error))
    monthly = (
        features.where(all_not_null(finite("ret_d1")))
        .groupBy(month_of("date").alias("month"))
        .agg(F.count("*").alias("n_values"), quantiles.alias("found"))
    )
    percentile_columns = [
        F.col("found")[index].alias(f"p{percent:02d}")
        for index, percent in enumerate(RETURN_PERCENTILES)
    ]
    return monthly.select("month", "n_values", *percentile_columns)


def distinct_article_counts(raw_news: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative counts of distinct article URLs, from one HyperLogLog sketch per month."""
    # The sketch itself ignores null and empty URLs.
    url = top_level_strings("raw_payload", "url")["url"]
    monthly = (
        raw_news.where(all_not_null("published_at"))
        .select(month_of("published_at").alias("month"), url.alias("url"))
        .groupBy("month")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("url", _DISTINCT_PRECISION).alias("sketch"),
        )
    )
    # Only one row per month remains, so this window needs no partitioning.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("month"))
    return monthly.select(
        "month",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("articles"),
        F.hll_sketch_estimate(cumulative_sketch).alias("articles_to_date"),
    )


def top_news_symbols(
    raw_news: DataFrame, min_share: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Return every symbol with at least ``min_share`` of a month's news rows, and none below ``min_share - max_error``.

    Counts are never underestimated, and are overestimated by at most ``max_error`` of the month's rows.
    """
    top_k = math.ceil(1 / (min_share - max_error))
    max_items_tracked = max(top_k, math.ceil(_FREQUENT_ITEMS_ERROR / max_error))
    frequent_items = F.call_function(
        "approx_top_k", "symbol", F.lit(top_k), F.lit(max_items_tracked)
    )
    monthly = (
        raw_news.where(all_not_null("symbol", "published_at"))
        .groupBy(month_of("published_at").alias("month"))
        .agg(F.count("*").alias("month_rows"), frequent_items.alias("frequent"))
    )
    symbol_counts = monthly.select(
        "month", F.inline("frequent").alias("symbol", "articles"), "month_rows"
    )
    return symbol_counts.where(F.col("articles") / F.col("month_rows") >= min_share)


def rolling_auc(
    labeled_predictions: DataFrame, days: int = 30, max_error: float = 0.005
) -> DataFrame:
    """Estimate each model version's realized AUC over the trailing ``days``, within ``max_error`` for any distribution.

    Each day's scores are summarized per outcome by evenly spaced quantiles. That misranks at most
    ``1 / (2 * n_quantiles)`` of either class, and the quantile sketch a little more, so the AUC error
    stays below ``max_error``. Fixed score bins would give no such bound, as scores cluster around 0.5.
    """
    n_quantiles = math.ceil(1.25 / max_error)
    midpoints = [(index + 0.5) / n_quantiles for index in range(n_quantiles)]
    summaries = labeled_predictions.groupBy("model_version", "date", "outcome").agg(
        F.count("*").alias("rows"),
        F.percentile_approx("p_up", midpoints, math.ceil(25 / max_error)).alias(
            "scores"
        ),
    )
    daily = summaries.groupBy("model_version", "date").agg(
        F.sum("rows").alias("rows"),
        F.collect_list(F.struct("outcome", "rows", "scores")).alias("summaries"),
    )
    trailing_window = (
        Window.partitionBy("model_version")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    rolling = daily.select(
        "model_version",
        "date",
        F.sum("rows").over(trailing_window).alias("n_predictions"),
        F.flatten(F.collect_list("summaries").over(trailing_window)).alias("summaries"),
    )
    return rolling.select(
        "model_version",
        "date",
        "n_predictions",
        auc_from_summaries("summaries").alias("auc"),
    )
