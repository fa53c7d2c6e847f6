"""The command line: one subcommand per job, for a scheduler or a shell to call."""

import argparse
import datetime as dt
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from closecall import defaults
from closecall.functions.times import utc_now
from closecall.models.pooled import CHALLENGER_VERSION, POOLED_VERSION
from closecall.operators.outcomes import resolved_predictions
from closecall.operators.quality import QualityError
from closecall.operators.responses import FEEDS
from closecall.operators.selection import Symbols
from closecall.operators.versions import daily_closes, final_predictions
from closecall.plans import (
    backfill,
    checks,
    context,
    ingest,
    nightly,
    publish,
    training,
)
from closecall.plans.dashboard import PANELS, Dashboard
from closecall.plans.incremental import IncrementalFeatures
from closecall.plans.resumable import resume_load
from closecall.plans.upsert import UpsertTable
from closecall.queries.catalog import named_queries
from closecall.schemas import RAW_TABLE_NAMES
from closecall.session import build_session
from closecall.sources.inputs import (
    input_path,
    read_for_parsing,
    read_input,
    read_raw_tables,
)
from closecall.sources.tables import DEFAULT_BUCKETS, DEFAULT_PERIOD, PERIODS
from closecall.sources.warehouse import LAYERS, MART, STAGING, Warehouse
from closecall.streaming import news, prices, signals

Options = argparse.Namespace

_FEEDS = {feed.name: feed for feed in FEEDS}
_MODELS = {
    "per-symbol": (training.train_and_predict, defaults.MODEL_VERSION),
    "pooled": (training.train_pooled_model, POOLED_VERSION),
    "forest": (training.train_challenger, CHALLENGER_VERSION),
}
_STREAMS = {
    job.name: job
    for job in (
        prices.IngestPrices,
        prices.PriceFeatures,
        prices.QualityMonitor,
        news.IngestNews,
        news.NewsDaily,
        news.NewsBursts,
        signals.ScoreFeatures,
        signals.SignalsWithQc,
        signals.HitRates,
    )
}


def _warehouse(spark: SparkSession, options: Options) -> Warehouse:
    layers = (options.raw_layer, options.staging_layer, options.mart_layer)
    warehouse = Warehouse(
        spark, options.output, *layers, options.merge_period, options.merge_buckets
    )
    publish.restore_catalog(warehouse)
    return warehouse


def _build_run_settings(
    options: Options, default_version: str = defaults.MODEL_VERSION
) -> training.RunSettings:
    version = options.model_version or default_version
    return training.RunSettings(
        options.run_time, version, options.lookback_days, options.min_rows
    )


def _resolve_symbols(spark: SparkSession, options: Options) -> Symbols:
    if options.all_symbols or not (options.symbols or options.input):
        return None
    return options.symbols or read_input(spark, options.input, "watchlist")


def _read_source_table(warehouse: Warehouse, options: Options, name: str) -> DataFrame:
    """A table of --input, or else the warehouse's own."""
    return (
        read_input(warehouse.spark, options.input, name)
        if options.input
        else publish.scan(warehouse, name)
    )


def _nightly(spark: SparkSession, options: Options) -> DataFrame:
    """Load the latest responses, build and check the marts, train, and serve the signals."""
    return nightly.daily_signals(
        _warehouse(spark, options), options.input, _build_run_settings(options)
    )


def _rebuild(spark: SparkSession, options: Options) -> DataFrame:
    """Run the nightly flow over the whole stored history."""
    return nightly.rebuild_signals(
        _warehouse(spark, options), options.input, _build_run_settings(options)
    )


def _advance(spark: SparkSession, options: Options) -> DataFrame:
    """Merge the landed responses into the stored history, repair the features, retrain and serve."""
    landed = ingest.read_landed(spark, options.input)
    return nightly.incremental_signals(
        _warehouse(spark, options), landed, _build_run_settings(options)
    )


def _backfill(spark: SparkSession, options: Options) -> DataFrame:
    """Train and score the nights of a range that the logs lack."""
    return backfill.backfill_signals(
        _warehouse(spark, options),
        options.first,
        options.last,
        _build_run_settings(options),
    )


def _import_history(spark: SparkSession, options: Options) -> None:
    """Copy the raw tables and model logs of --input into the warehouse, once."""
    warehouse = _warehouse(spark, options)
    nightly.import_history(warehouse, options.input, options.tables)
    publish.publish_serving_views(warehouse)


def _load_files(spark: SparkSession, options: Options) -> None:
    """Load a landing folder of bare responses, one per feed and symbol, into the raw tables."""
    warehouse = _warehouse(spark, options)
    symbols = _resolve_symbols(spark, options)
    ingest.load_response_files(
        warehouse, options.landing, symbols, options.run_time, options.days_back
    )


def _extract_prices(spark: SparkSession, options: Options) -> None:
    """Append a provider's exported bars to the raw price table."""
    path = options.bars or input_path(options.input, "provider_bars")
    warehouse = _warehouse(spark, options)
    symbols = _resolve_symbols(spark, options)
    ingest.extract_prices(
        warehouse, path, symbols, options.period, options.run_time, options.format
    )


def _ingest(spark: SparkSession, options: Options) -> None:
    """Append one feed's landed responses to its raw table."""
    feed = _FEEDS[options.feed]
    responses = read_for_parsing(spark, options.input, feed.landing_table)
    symbols = _resolve_symbols(spark, options)
    ingest.ingest(
        _warehouse(spark, options),
        feed,
        responses,
        symbols,
        options.days_back,
        options.batch,
    )


def _audit(spark: SparkSession, options: Options) -> DataFrame:
    """Classify every landed response, and quarantine those that can't be loaded."""
    return ingest.audit_landed(
        _warehouse(spark, options), ingest.read_landed(spark, options.input)
    )


def _validate_bars(spark: SparkSession, options: Options) -> DataFrame:
    """Separate sound stored bars from impossible ones, and count the latter by reason."""
    _, invalid = checks.quarantine_invalid_bars(
        _warehouse(spark, options), read_raw_tables(spark, options.input).prices
    )
    return invalid.read().groupBy("reason").count()


def _load(spark: SparkSession, options: Options) -> None:
    """Load whatever has landed and isn't loaded yet, resuming a load that stopped."""
    resume_load(_warehouse(spark, options), ingest.read_requested(spark, options.input))


def _upsert(spark: SparkSession, options: Options) -> None:
    """Merge one feed's landed responses into its table of current rows."""
    feed = _FEEDS[options.feed]
    current = UpsertTable(_warehouse(spark, options), feed)
    if options.with_history:
        current.merge_rows(read_input(spark, options.input, feed.raw_table), "history")
    current.merge_responses(
        read_for_parsing(spark, options.input, feed.landing_table), options.batch
    )


def _refresh(spark: SparkSession, options: Options) -> None:
    """Replace the raw tables with one night's responses and rebuild the marts."""
    nightly.full_refresh(
        _warehouse(spark, options), options.input, options.night, options.reset_logs
    )


def _publish(spark: SparkSession, options: Options) -> DataFrame:
    """Build and publish staging and marts from the raw tables of --input, or the warehouse's own."""
    warehouse = _warehouse(spark, options)
    publish.publish_layers(warehouse, options.input)
    publish.publish_article_fact(warehouse, publish.scan(warehouse, "raw_news"))
    return publish.relation_counts(warehouse)


def _update_features(spark: SparkSession, options: Options) -> None:
    """Repair the feature mart from what is new in the raw tables of --input, or the warehouse's own."""
    IncrementalFeatures(_warehouse(spark, options)).catch_up(options.input)


def _check(spark: SparkSession, options: Options) -> DataFrame:
    """Run the data checks on the raw tables of --input, or on the published relations."""
    if options.input:
        verdict = checks.check_unpublished(
            read_raw_tables(spark, options.input), options.layers
        )
    else:
        verdict = checks.check_published(_warehouse(spark, options), options.layers)
    verdict.enforce()
    return verdict.report


def _train(spark: SparkSession, options: Options) -> DataFrame:
    """Train and predict from the training features of --input, or from the published feature mart."""
    warehouse = _warehouse(spark, options)
    if options.input:
        features = read_input(spark, options.input, "training_features")
    else:
        checks.check_published(warehouse, [MART]).enforce()
        features = publish.scan(warehouse, "features_daily", with_periods=True)
    job, default_version = _MODELS[options.model]
    return job(warehouse, features, _build_run_settings(options, default_version))


def _calibrate(spark: SparkSession, options: Options) -> DataFrame:
    """Learn and save each model version's correction from the prediction log and prices of --input."""
    final = final_predictions(read_input(spark, options.input, "ml_predictions_daily"))
    closes = daily_closes(read_input(spark, options.input, "raw_prices"))
    return training.calibrate(
        _warehouse(spark, options), resolved_predictions(final, closes)
    ).read()


def _adjust_splits(spark: SparkSession, options: Options) -> DataFrame:
    """Publish the splits in the stored closes, and the prices adjusted for them."""
    warehouse = _warehouse(spark, options)
    context.publish_adjusted_prices(
        warehouse, _read_source_table(warehouse, options, "raw_prices")
    )
    return publish.scan(warehouse, "stock_splits")


def _train_sentiment(spark: SparkSession, options: Options) -> DataFrame:
    """Learn and save a headline model from the judgements of --input, and show its held-out accuracy."""
    warehouse = _warehouse(spark, options)
    labels = read_input(spark, options.input, "headline_labels")
    run = training.RunSettings(options.run_time, context.SENTIMENT_VERSION)
    context.train_sentiment(
        warehouse,
        labels,
        options.held_out_from or options.run_time.date().replace(day=1),
        run,
    )
    return publish.scan(warehouse, "ml_sentiment_metrics")


def _score_news(spark: SparkSession, options: Options) -> DataFrame:
    """Publish every article's sentiment and its average per symbol and day."""
    warehouse = _warehouse(spark, options)
    return context.publish_sentiment(
        warehouse, _read_source_table(warehouse, options, "raw_news")
    ).read()


def _panel(spark: SparkSession, options: Options) -> DataFrame:
    """Fetch one dashboard panel from the published relations."""
    request = Dashboard(
        _warehouse(spark, options),
        options.symbol,
        options.today,
        options.days,
        options.min_auc,
    )
    return getattr(request, options.name)()


def _stream(spark: SparkSession, options: Options) -> None:
    """Follow the folders under --input with a streaming job."""
    warehouse = _warehouse(spark, options)
    kind = _STREAMS[options.job]
    job = (
        kind(warehouse, training.load_models(warehouse))
        if kind is signals.ScoreFeatures
        else kind(warehouse)
    )
    job.start(options.input, options.interval, options.max_files).awaitTermination()


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run SQL with named parameters over the published relations."""
    return _warehouse(spark, options).query(options.statement, options.parameters)


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a named query over the tables of --input."""
    return named_queries()[options.name](spark, options.input)


def _superseded(spark: SparkSession, options: Options) -> None:
    """Print the warehouse's folders that can be removed once running jobs have finished."""
    for folder in _warehouse(spark, options).superseded():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closecall", description="Daily market signals on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, needs_input: bool = True, has_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        sub.set_defaults(action=action)
        sub.add_argument(
            "--input", required=needs_input, help="folder of the input tables"
        )
        sub.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        if has_warehouse:
            sub.add_argument(
                "--output", required=True, help="root folder of the warehouse"
            )
            sub.add_argument(
                "--merge-period",
                choices=PERIODS,
                default=DEFAULT_PERIOD,
                help="of new keyed tables",
            )
            sub.add_argument(
                "--merge-buckets",
                type=int,
                default=DEFAULT_BUCKETS,
                help="of symbols, in those tables",
            )
            for layer in LAYERS:
                sub.add_argument(
                    f"--{layer}-layer", help=f"catalog database of the {layer} layer"
                )
        return sub

    extract = command(_extract_prices)
    load_feed = command(_ingest)
    upsert = command(_upsert)
    train = command(_train, needs_input=False)
    train.add_argument("--model", choices=_MODELS, default="per-symbol")
    fill = command(_backfill, needs_input=False)
    files = command(_load_files, needs_input=False)
    trainers = [command(_nightly), command(_rebuild), command(_advance), fill, train]
    headlines = command(_train_sentiment)
    for sub in (extract, files, headlines, *trainers):
        sub.add_argument(
            "--run-time",
            type=dt.datetime.fromisoformat,
            default=utc_now(),
            help="UTC; default now",
        )
    for sub in trainers:
        sub.add_argument("--model-version")
        sub.add_argument("--lookback-days", type=int, default=defaults.LOOKBACK_DAYS)
        sub.add_argument("--min-rows", type=int, default=defaults.MIN_ROWS)
    for sub in (extract, load_feed, files):
        sub.add_argument(
            "--symbols", nargs="+", help="default: the watchlist of --input"
        )
        sub.add_argument("--all-symbols", action="store_true")
    for sub in (load_feed, upsert):
        sub.add_argument("feed", choices=_FEEDS)
        sub.add_argument(
            "--batch", help="a name for this load, which makes a retry harmless"
        )
    extract.add_argument(
        "--bars", help="the export; default: the provider bars of --input"
    )
    extract.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    extract.add_argument("--period", default=defaults.PRICE_PERIOD)
    for sub in (load_feed, files):
        sub.add_argument("--days-back", type=int, default=defaults.NEWS_DAYS_BACK)
    files.add_argument(
        "landing", help="the folder that holds <feed>/symbol=<symbol>/<file>"
    )
    for end in ("first", "last"):
        fill.add_argument(
            end, type=dt.date.fromisoformat, help=f"the {end} night of the range"
        )
    headlines.add_argument(
        "--held-out-from",
        type=dt.date.fromisoformat,
        help="default: the first of the run's month",
    )
    upsert.add_argument(
        "--with-history",
        action="store_true",
        help="merge the feed's raw table of --input first",
    )

    for action in (_load, _audit, _validate_bars, _calibrate):
        command(action)
    for action in (
        _publish,
        _update_features,
        _adjust_splits,
        _score_news,
        _superseded,
    ):
        command(action, needs_input=False)
    command(_check, needs_input=False).add_argument(
        "--layers", nargs="+", choices=[STAGING, MART]
    )
    command(_query, has_warehouse=False).add_argument(
        "name", choices=sorted(named_queries()), metavar="name"
    )

    history = [*RAW_TABLE_NAMES, *publish.LOG_NAMES]
    command(_import_history).add_argument(
        "--tables", nargs="+", choices=history, default=history
    )

    panel = command(_panel, needs_input=False)
    panel.add_argument("name", choices=PANELS)
    panel.add_argument("--symbol", help="default: all")
    panel.add_argument("--today", type=dt.date.fromisoformat, default=utc_now().date())
    panel.add_argument(
        "--days", type=int, default=defaults.HISTORY_DAYS, help="of prediction history"
    )
    panel.add_argument("--min-auc", type=float, default=defaults.MIN_AUC)

    refresh = command(_refresh)
    refresh.add_argument(
        "--night", type=dt.date.fromisoformat, default=utc_now().date()
    )
    refresh.add_argument(
        "--reset-logs",
        action="store_true",
        help="also empty the metric and prediction logs",
    )

    stream = command(_stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--interval",
        help="keep running, such as '5 minutes'; default: stop when caught up",
    )
    stream.add_argument("--max-files", type=int, help="files per input and batch")

    sql = command(_sql, needs_input=False)
    sql.add_argument("statement")
    sql.add_argument(
        "--parameters",
        type=json.loads,
        help="a JSON object with the values of :name markers",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a data check blocks training."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(level=logging.WARNING)
    try:
        result = options.action(build_session(), options)
    except QualityError as error:
        error.report.show(truncate=False)
        print(error, file=sys.stderr)
        return 1
    if result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(truncate=False)
    return 0
