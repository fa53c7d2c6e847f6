"""Build the marts that give context to signals: split-adjusted prices and news sentiment."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.functions.times import midnight
from closecall.models.headlines import (
    latest_headline_labels,
    fit_headline_model,
    score_headlines,
)
from closecall.operators.sentiment import daily_sentiment, scored_articles
from closecall.operators.splits import adjust_for_splits, extract_splits
from closecall.operators.versions import daily_closes
from closecall.plans.training import RunSettings, append_run, load_models
from closecall.session import materialize
from closecall.sources.tables import Table
from closecall.sources.warehouse import MART, Warehouse

SENTIMENT_VERSION = "headlines-v1"
_SENTIMENT_MODELS_TABLE = "ml_sentiment_models"


def publish_adjusted_prices(warehouse: Warehouse, raw_prices: DataFrame) -> Table:
    """Overwrite ``stock_splits`` and ``fct_prices_adjusted``, and return the latter. Stored closes are unchanged."""
    adjusted = warehouse.table(MART, "fct_prices_adjusted").replace(
        adjust_for_splits(daily_closes(raw_prices))
    )
    warehouse.table(MART, "stock_splits").replace(extract_splits(adjusted.read()))
    return adjusted


def train_sentiment(
    warehouse: Warehouse, labels: DataFrame, holdout_start: dt.date, run: RunSettings
) -> DataFrame:
    """Fit and save a model on labels assigned before ``holdout_start``, and return the scored holdout set.

    Holdout accuracy is logged to ``ml_sentiment_metrics`` with the model's version and training time.
    """
    latest_labels = materialize(latest_headline_labels(labels))
    is_holdout = F.col("labelled_at") >= midnight(holdout_start)
    fitted = fit_headline_model(latest_labels.where(~is_holdout))
    model = append_run(
        warehouse.table(MART, _SENTIMENT_MODELS_TABLE), fitted, "trained_at", run
    ).read(run.name)
    holdout = latest_labels.where(is_holdout)
    scored = holdout.join(score_headlines(holdout, model), "headline")
    scored = materialize(scored.select("label_id", "label", "sentiment", "pred_label"))
    is_correct = (F.col("pred_label") == F.col("label")).cast("int")
    metrics = scored.agg(
        F.avg(is_correct).alias("accuracy"), F.count("*").alias("n_held_out")
    )
    append_run(
        warehouse.table(MART, "ml_sentiment_metrics"), metrics, "trained_at", run
    )
    return scored


def publish_sentiment(warehouse: Warehouse, raw_news: DataFrame) -> Table:
    """Replace ``fct_news_sentiment`` and ``fct_sentiment_daily``, and return the latter.

    Headlines are scored by the latest saved model, or by the built-in word list if there is none.
    """
    model_batches = warehouse.table(MART, _SENTIMENT_MODELS_TABLE).batches()
    scores = (
        score_headlines(raw_news, load_models(warehouse, name=_SENTIMENT_MODELS_TABLE))
        if model_batches
        else None
    )
    articles = warehouse.table(MART, "fct_news_sentiment").replace(
        scored_articles(raw_news, scores)
    )
    return warehouse.table(MART, "fct_sentiment_daily").replace(
        daily_sentiment(articles.read())
    )
