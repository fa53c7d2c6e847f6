"""Run the declared data quality checks and quarantine invalid bars."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.operators.facts import earnings_fact, enrich_closes, news_daily_fact
from closecall.operators.features import daily_features
from closecall.operators.quality import (
    QualityResult,
    checks_for_layers,
    quality_report,
    validate_bars,
    evaluate_quality_report,
)
from closecall.operators.staging import stage_earnings, stage_news, stage_prices
from closecall.schemas import RawTables
from closecall.session import run_concurrently
from closecall.sources.tables import Table
from closecall.sources.warehouse import RAW, Warehouse


def check_published(
    warehouse: Warehouse, layers: Collection[str] | None = None
) -> QualityResult:
    """Run quality checks on the published relations in the given layers (all by default).

    The feature mart is required. Staging and fact relations are checked only if they exist, since they
    may be absent when the mart is maintained incrementally.
    """
    applicable_checks = [
        checks
        for checks in checks_for_layers(layers)
        if checks.relation == "features_daily"
        or warehouse.holds(checks.layer, checks.relation)
    ] or checks_for_layers(layers)
    relations = {
        checks.relation: warehouse.scan(checks.layer, checks.relation)
        for checks in applicable_checks
    }
    return evaluate_quality_report(quality_report(relations, applicable_checks))


def check_unpublished(
    raw: RawTables, layers: Collection[str] | None = None
) -> QualityResult:
    """Run quality checks on the relations derived from the raw tables, without writing them.

    No check reads a return or a label, so Spark optimizes away the window functions over the bars.
    """
    relations = {
        "stg_prices": stage_prices(raw.prices),
        "stg_news": stage_news(raw.news),
        "stg_earnings": stage_earnings(raw.earnings),
        "fct_prices_daily": enrich_closes(raw.prices, hot=None),
        "fct_news_daily": news_daily_fact(raw.news),
        "fct_earnings": earnings_fact(raw.earnings),
        "features_daily": daily_features(raw),
    }
    return evaluate_quality_report(quality_report(relations, checks_for_layers(layers)))


def quarantine_invalid_bars(
    warehouse: Warehouse, raw_prices: DataFrame
) -> tuple[Table, Table]:
    """Write valid bars to ``valid_prices``, quarantine the rest with a reason, and return both tables."""
    validated = validate_bars(raw_prices)
    valid_table, quarantine_table = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(RAW, "valid_prices").replace(
            validated.where(F.col("reason").isNull()).drop("reason")
        ),
        lambda: warehouse.quarantine("invalid_prices").replace(
            validated.where(F.col("reason").isNotNull())
        ),
    )
    return valid_table, quarantine_table
