"""Build the staging and mart layers from the raw tables and register them in the catalog.

Relations that require a shuffle or JSON parsing are materialized. Projections and serving relations
are views, so they always reflect their underlying tables.
"""

from collections.abc import Iterable
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.functions.numeric import total
from closecall.operators import serving, staging
from closecall.operators.facts import (
    PRICE_FACT_COLUMNS,
    article_fact,
    enrich_prices,
    news_daily_fact,
    with_surprise,
)
from closecall.operators.features import assemble_features, daily_features
from closecall.operators.selection import union_by_name
from closecall.operators.skew import hot_keys
from closecall.schemas import (
    EARNINGS_VALUE_COLUMNS,
    INPUT_TABLES,
    PERIOD_END,
    RAW_TABLE_NAMES,
    RawTables,
)
from closecall.session import cached, run_concurrently
from closecall.sources.inputs import input_path
from closecall.sources.tables import UNPARTITIONED_READ_OPTIONS, ParquetSource, Table
from closecall.sources.warehouse import MART, RAW, STAGING, Warehouse

LOG_NAMES = ("ml_model_metrics", "ml_predictions_daily")
STAGING_VIEWS = ("stg_prices", "stg_news", "stg_earnings")
SERVING_VIEWS = ("latest_predictions", "latest_metrics", "vw_predictions_with_qc")
TRANSFORMED_RELATIONS = (
    *STAGING_VIEWS,
    "int_prices_enriched",
    "int_news_daily",
    "int_earnings_clean",
    "fct_prices_daily",
    "fct_news_daily",
    "fct_earnings",
    "features_daily",
)


def _build_select_sql(columns: Iterable[str], source: str) -> str:
    return f"SELECT {', '.join(columns)} FROM {{{source}}}"


# Listed in dependency order. Each {name} placeholder resolves to that relation's qualified name.
_VIEWS = {
    "stg_prices": _build_select_sql(staging.STAGED_PRICES, "raw_prices"),
    "stg_news": _build_select_sql(staging.STAGED_NEWS, "raw_news"),
    "stg_earnings": _build_select_sql(staging.STAGED_EARNINGS, "raw_earnings"),
    "fct_prices_daily": _build_select_sql(
        [*PRICE_FACT_COLUMNS, PERIOD_END], "int_prices_enriched"
    ),
    "fct_news_daily": _build_select_sql(
        ["symbol", "date", "articles_1d", "articles_3d", PERIOD_END], "int_news_daily"
    ),
    "fct_earnings": _build_select_sql(
        ["symbol", "report_date AS date", *EARNINGS_VALUE_COLUMNS, PERIOD_END],
        "int_earnings_clean",
    ),
    "latest_predictions": serving.LATEST_PREDICTIONS_VIEW,
    "latest_metrics": serving.LATEST_METRICS_VIEW,
    "vw_predictions_with_qc": serving.SIGNALS_VIEW,
}


def layer_of(relation: str) -> str:
    """Return a relation's warehouse layer based on its name prefix."""
    return {"raw": RAW, "stg": STAGING, "int": STAGING}.get(
        relation.partition("_")[0], MART
    )


def scan(warehouse: Warehouse, relation: str, with_periods: bool = False) -> DataFrame:
    """Read a published relation by name from its layer."""
    return warehouse.scan(layer_of(relation), relation, with_periods)


def _view_dependencies(view: str) -> set[str]:
    return {name for _, name, _, _ in Formatter().parse(_VIEWS[view]) if name}


def publish_views(warehouse: Warehouse, *views: str) -> None:
    """Publish the named views. Their dependencies must already be published."""
    for view in views:
        qualified_names = {
            name: warehouse.qualified(layer_of(name), name)
            for name in _view_dependencies(view)
        }
        warehouse.publish_view(
            layer_of(view), view, _VIEWS[view].format(**qualified_names)
        )


def restore_catalog(warehouse: Warehouse) -> None:
    """Register all stored tables in a new session, along with every view whose dependencies exist."""
    warehouse.publish_stored_tables()
    for view in _VIEWS:
        if all(
            warehouse.holds(layer_of(name), name) for name in _view_dependencies(view)
        ):
            publish_views(warehouse, view)


def register_external_tables(
    warehouse: Warehouse, data_dir: str, table_names: Iterable[str]
) -> None:
    """Register tables in ``data_dir`` as read-only external tables."""
    for name in table_names:
        warehouse.attach(
            layer_of(name),
            name,
            ParquetSource(
                input_path(data_dir, name),
                INPUT_TABLES[name],
                UNPARTITIONED_READ_OPTIONS,
            ),
        )


def _overwrite_relation(warehouse: Warehouse, relation: str, df: DataFrame) -> Table:
    return warehouse.table(layer_of(relation), relation).replace(df)


def publish_price_fact(
    warehouse: Warehouse, raw_prices: DataFrame, hot: Column | None
) -> None:
    """Materialize the enriched price bars and publish the ``fct_prices_daily`` view over them."""
    _overwrite_relation(
        warehouse, "int_prices_enriched", enrich_prices(raw_prices, hot)
    )
    publish_views(warehouse, "fct_prices_daily")


def publish_news_fact(warehouse: Warehouse, raw_news: DataFrame) -> None:
    """Materialize the daily article counts and publish the ``fct_news_daily`` view over them."""
    _overwrite_relation(warehouse, "int_news_daily", news_daily_fact(raw_news))
    publish_views(warehouse, "fct_news_daily")


def publish_earnings_fact(warehouse: Warehouse, raw_earnings: DataFrame) -> None:
    """Materialize earnings with their surprise values and publish the ``fct_earnings`` view over them."""
    _overwrite_relation(
        warehouse,
        "int_earnings_clean",
        with_surprise(staging.stage_earnings(raw_earnings)),
    )
    publish_views(warehouse, "fct_earnings")


def publish_article_fact(warehouse: Warehouse, raw_news: DataFrame) -> Table:
    """Materialize and publish ``fct_news`` so the news panel does not have to parse JSON."""
    with cached(article_fact(raw_news)) as articles:
        return _overwrite_relation(warehouse, "fct_news", articles)


def publish_features(warehouse: Warehouse, raw: RawTables) -> Table:
    """Overwrite only the feature mart, computing it from the raw tables in one pass."""
    return _overwrite_relation(warehouse, "features_daily", daily_features(raw))


def publish_marts(warehouse: Warehouse, raw: RawTables, hot: Column | None) -> Table:
    """Overwrite the three facts and the feature mart, and return the mart. ``hot`` flags skewed price symbols."""
    features_table, *_ = run_concurrently(
        warehouse.spark,
        lambda: _overwrite_relation(
            warehouse, "features_daily", assemble_features(raw, hot)
        ),
        lambda: publish_price_fact(warehouse, raw.prices, hot),
        lambda: publish_news_fact(warehouse, raw.news),
        lambda: publish_earnings_fact(warehouse, raw.earnings),
    )
    return features_table


def publish_layers(warehouse: Warehouse, raw_dir: str | None = None) -> Table:
    """Publish all ten transformed relations and return the feature mart.

    Raw tables are read from ``raw_dir`` if given, otherwise from the warehouse.
    """
    if raw_dir is None:
        for name in RAW_TABLE_NAMES:
            warehouse.table(RAW, name).create()
    else:
        register_external_tables(warehouse, raw_dir, RAW_TABLE_NAMES)
    publish_views(warehouse, *STAGING_VIEWS)
    raw = RawTables(*[scan(warehouse, name) for name in RAW_TABLE_NAMES])
    return publish_marts(warehouse, raw, hot_keys(raw.prices, "symbol"))


def publish_serving_views(warehouse: Warehouse) -> DataFrame:
    """Create any missing log tables, publish the serving views and return the signals."""
    for name in LOG_NAMES:
        if not warehouse.holds(MART, name):
            warehouse.table(MART, name).create()
    publish_views(warehouse, *SERVING_VIEWS)
    return scan(warehouse, "vw_predictions_with_qc")


def relation_counts(
    warehouse: Warehouse, relations: Iterable[str] = TRANSFORMED_RELATIONS
) -> DataFrame:
    """Read the named relations from the catalog and return their row and distinct symbol counts."""

    def scan_with_labels(relation: str) -> DataFrame:
        # Add a placeholder row with a null weight so empty relations still appear in the result.
        weighted_df = scan(warehouse, relation).select(
            "symbol", F.lit(1).alias("weight")
        )
        padded_df = union_by_name([weighted_df, warehouse.spark.range(1).select()])
        return padded_df.withColumns(
            {"layer": F.lit(layer_of(relation)), "relation": F.lit(relation)}
        )

    return (
        union_by_name(map(scan_with_labels, relations))
        .groupBy("layer", "relation")
        .agg(
            total("weight").alias("n_rows"),
            F.count_distinct("symbol").alias("n_symbols"),
        )
    )
