"""Queries that backfill each streaming job from the stored tables, restarting the job between batches."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from closecall.models.per_symbol import fit_models, split_features
from closecall.plans.training import RunSettings, save_models
from closecall.queries import RUN_TIME
from closecall.sources.inputs import read_input
from closecall.sources.warehouse import Warehouse
from closecall.streaming import news, prices, signals
from closecall.streaming.job import StreamJob
from closecall.streaming.replay import replay


def _backfill(job: StreamJob, data_dir: str) -> DataFrame:
    tables = {name: read_input(job.spark, data_dir, name) for name in job.inputs}
    return replay(job, tables, job.warehouse.root.path_of("landing"))


def stream_ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of price responses and return the latest version of each bar."""
    return _backfill(prices.IngestPrices(Warehouse.scratch(spark)), data_dir)


def stream_ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of overlapping news responses and return the deduplicated articles."""
    return _backfill(news.IngestNews(Warehouse.scratch(spark)), data_dir)


def stream_news_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling article counts from a stream of articles."""
    return _backfill(news.NewsDaily(Warehouse.scratch(spark)), data_dir)


def stream_news_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a news stream into bursts of three or more articles with gaps of at most an hour."""
    return _backfill(news.NewsBursts(Warehouse.scratch(spark)), data_dir)


def stream_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's latest returns and volatility from a stream of bars and corrections."""
    return _backfill(prices.PriceFeatures(Warehouse.scratch(spark)), data_dir)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate bar keys per load date in a stream of price loads."""
    return _backfill(prices.QualityMonitor(Warehouse.scratch(spark)), data_dir)


def stream_signals_with_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the served signals from streams of predictions and training metrics."""
    return _backfill(signals.SignalsWithQc(Warehouse.scratch(spark)), data_dir)


def stream_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resolved and correct predictions per model version and date from streams of predictions and bars."""
    return _backfill(signals.HitRates(Warehouse.scratch(spark)), data_dir)


def stream_score_features(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Fit and save the models, then use them to score a stream of feature rows."""
    warehouse = Warehouse.scratch(spark)
    models = fit_models(
        split_features(read_input(spark, data_dir, "training_features"))
    )
    return _backfill(
        signals.ScoreFeatures(
            warehouse, save_models(warehouse, models, RunSettings(run_time))
        ),
        data_dir,
    )
