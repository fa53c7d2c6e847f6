"""Declarative data quality checks, queries for failing rows, and the quality gate for training."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.functions.columns import any_of, all_not_null
from closecall.functions.numeric import finite, total
from closecall.functions.times import date_of, epoch_to_date, epoch_to_time
from closecall.operators.selection import union_by_name
from closecall.schemas import PRICE_COLUMNS, RawTables
from closecall.session import materialize


@dataclass(frozen=True)
class RelationChecks:
    """Constraints for one relation: not-null columns and an optional unique key."""

    relation: str
    layer: str
    not_null: tuple[str, ...]
    unique: tuple[str, ...] = ()


DECLARED_CHECKS = (
    RelationChecks(
        "stg_prices",
        "staging",
        ("symbol", "trade_time"),
        unique=("symbol", "trade_time"),
    ),
    RelationChecks("stg_news", "staging", ("symbol", "published_at")),
    RelationChecks("stg_earnings", "staging", ("symbol", "report_date")),
    RelationChecks("fct_prices_daily", "mart", ("symbol", "date")),
    RelationChecks("fct_news_daily", "mart", ("symbol", "date")),
    RelationChecks("fct_earnings", "mart", ("symbol", "date")),
    RelationChecks(
        "features_daily", "mart", ("symbol", "date"), unique=("symbol", "date")
    ),
)


class QualityError(RuntimeError):
    """Raised when a check that blocks training fails. ``report`` holds the results of all checks."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class QualityResult:
    """An evaluated quality report with a description of each failure that blocks training."""

    report: DataFrame
    blocking: tuple[str, ...]

    @property
    def allows_training(self) -> bool:
        """Whether every blocking check has passed."""
        return not self.blocking

    def enforce(self) -> None:
        """Raise ``QualityError`` if any blocking check failed."""
        if self.blocking:
            raise QualityError(
                "Training is blocked by " + "; ".join(self.blocking), self.report
            )


def null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with the failing column in ``column_name``."""
    null_columns = F.array_compact(
        F.array(*[F.when(F.col(name).isNull(), name) for name in columns])
    )
    return df.where(~all_not_null(*columns)).withColumn(
        "column_name", F.explode(null_columns)
    )


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its count as ``n_rows``. Nulls are treated as equal."""
    return df.groupBy(*key).agg(F.count("*").alias("n_rows")).where(F.col("n_rows") > 1)


def _count_failures(df: DataFrame, checks: RelationChecks) -> DataFrame:
    """Count the failures of every check on a relation in a single pass."""
    null_counts = [
        F.count_if(F.col(name).isNull()).alias(f"null_{name}")
        for name in checks.not_null
    ]
    if checks.unique:
        per_key = df.groupBy(*checks.unique).agg(
            F.count("*").alias("n_rows"), *null_counts
        )
        null_totals = [
            total(f"null_{name}").alias(f"null_{name}") for name in checks.not_null
        ]
        totals = per_key.agg(
            F.count_if(F.col("n_rows") > 1).alias("repeated"), *null_totals
        )
    else:
        totals = df.agg(*null_counts)

    def build_result(check_name: str, column_names: str, failures_col: str) -> Column:
        return F.struct(
            F.lit(checks.relation).alias("relation"),
            F.lit(check_name).alias("check_name"),
            F.lit(column_names).alias("column_names"),
            F.col(failures_col).alias("failures"),
            (F.col(failures_col) == 0).alias("passed"),
            ((F.col(failures_col) > 0) & (checks.layer == "mart")).alias(
                "blocks_training"
            ),
        )

    results = [
        build_result("not_null", name, f"null_{name}") for name in checks.not_null
    ]
    if checks.unique:
        results.append(build_result("unique", ",".join(checks.unique), "repeated"))
    return totals.select(F.inline(F.array(*results)))


def checks_for_layers(layers: Collection[str] | None = None) -> list[RelationChecks]:
    """Return the checks declared for ``layers``, or all checks if no layers are given."""
    unknown = set(layers or ()) - {checks.layer for checks in DECLARED_CHECKS}
    if unknown:
        raise ValueError(f"No checks are declared for {sorted(unknown)}")
    return [
        checks for checks in DECLARED_CHECKS if not layers or checks.layer in layers
    ]


def quality_report(
    relations: Mapping[str, DataFrame],
    relation_checks: Sequence[RelationChecks] = DECLARED_CHECKS,
) -> DataFrame:
    """Return one row per check with its failure count. Failed mart checks block training."""
    return union_by_name(
        _count_failures(relations[checks.relation], checks)
        for checks in relation_checks
    )


def evaluate_quality_report(report: DataFrame) -> QualityResult:
    """Materialize a quality report so that it is computed once, and collect the failures that block training."""
    report = materialize(report)
    failed = report.where("blocks_training").collect()
    messages = (
        f"{row.check_name}({row.column_names}) on {row.relation}: {row.failures} failures"
        for row in failed
    )
    return QualityResult(report, tuple(sorted(messages)))


def staged_null_rows(raw: RawTables) -> DataFrame:
    """Return the raw rows that fail each staging not-null check, with their load timestamp."""
    sources = {
        "stg_prices": (
            raw.prices.withColumn("trade_time", epoch_to_time("ts")),
            "trade_time",
        ),
        "stg_news": (raw.news, "published_at"),
        "stg_earnings": (raw.earnings, "report_date"),
    }

    def find_violations(checks: RelationChecks) -> DataFrame:
        df, event_time_col = sources[checks.relation]
        return null_violations(df, checks.not_null).select(
            F.lit(checks.relation).alias("relation"),
            "column_name",
            "symbol",
            date_of(event_time_col).alias("event_date"),
            "load_ts",
        )

    return union_by_name(map(find_violations, checks_for_layers(["staging"])))


def feature_rows_per_day(raw_prices: DataFrame, raw_earnings: DataFrame) -> DataFrame:
    """Compute the feature mart's ``n_rows`` per symbol and date from input counts, without building the mart."""
    bar_counts = raw_prices.groupBy("symbol", epoch_to_date("ts").alias("date")).agg(
        F.count("*").alias("bars")
    )
    report_counts = raw_earnings.groupBy(
        "symbol", F.col("report_date").alias("date")
    ).agg(F.count("*").alias("reports"))
    n_rows = F.col("bars") * F.coalesce("reports", F.lit(1))
    return bar_counts.join(report_counts, ["symbol", "date"], "left").select(
        "symbol", "date", n_rows.alias("n_rows")
    )


def unique_key_failures(raw_prices: DataFrame, raw_earnings: DataFrame) -> DataFrame:
    """Return the keys that fail the uniqueness checks on staged prices and on the feature mart."""
    staging_duplicates = duplicate_keys(
        raw_prices.withColumn("key_time", epoch_to_time("ts")), ["symbol", "key_time"]
    )
    mart_duplicates = feature_rows_per_day(raw_prices, raw_earnings).where(
        F.col("n_rows") > 1
    )
    mart_duplicates = mart_duplicates.withColumn(
        "key_time", F.col("date").cast("timestamp_ntz")
    )
    return union_by_name(
        keys.select(F.lit(relation).alias("relation"), "symbol", "key_time", "n_rows")
        for relation, keys in (
            ("stg_prices", staging_duplicates),
            ("features_daily", mart_duplicates),
        )
    )


def symbols_failing_mart_checks(raw: RawTables) -> DataFrame:
    """Return the symbols that would fail a mart check, with one row per symbol and ``reason``."""
    daily_counts = feature_rows_per_day(raw.prices, raw.earnings)
    day_reason = F.when(F.col("date").isNull(), "undated_bar").when(
        F.col("n_rows") > 1, "repeated_date"
    )
    violations = [
        daily_counts.select("symbol", day_reason.alias("reason")).where(
            all_not_null("reason")
        ),
        raw.news.where(~all_not_null("published_at")).select(
            "symbol", F.lit("undated_article").alias("reason")
        ),
        raw.earnings.where(~all_not_null("report_date")).select(
            "symbol", F.lit("undated_earnings").alias("reason")
        ),
    ]
    return union_by_name(violations).distinct()


def validate_bars(raw_prices: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first validation rule each bar fails, or null if the bar is valid."""
    low = F.col("low")
    high = F.col("high")
    volume = finite("volume")
    reason = (
        F.when(~all_not_null("symbol", "ts"), "missing_key")
        .when(~all_not_null(*map(finite, PRICE_COLUMNS)), "missing_price")
        .when(F.least(*PRICE_COLUMNS) <= 0, "nonpositive_price")
        .when(
            any_of(~F.col(name).between(low, high) for name in ("open", "close")),
            "bad_range",
        )
        .when(volume.isNull() | (volume < 0), "bad_volume")
    )
    return raw_prices.withColumn("reason", reason)
