"""Training and test set preparation from the feature mart.

The mart has one row per symbol and date, which the quality gate enforces. The lookback therefore
bounds each symbol's row count, so windows partitioned by symbol are safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecall.defaults import FEATURES, LABEL, LOOKBACK_DAYS, MIN_ROWS, TRAIN_FRACTION
from closecall.functions.columns import all_not_null
from closecall.functions.numeric import finite
from closecall.operators.selection import on_or_after
from closecall.schemas import PERIOD_END

TRAIN, TEST = "train", "test"
HOLDOUT_DAYS = 30


def latest_feature_date(features: DataFrame) -> DataFrame:
    """Return a single row with the ``latest_date`` across all symbols, including unlabelled rows."""
    if PERIOD_END in features.columns:
        features = features.where(
            F.col(PERIOD_END) == features.agg(F.max(PERIOD_END)).scalar()
        )
    return features.agg(F.max("date").alias("latest_date"))


def _latest_date(features: DataFrame) -> Column:
    return latest_feature_date(features).scalar()


def _in_lookback_window(features: DataFrame, lookback_days: int) -> Column:
    return on_or_after(
        features, "date", F.date_sub(_latest_date(features), lookback_days)
    )


def in_last_days(features: DataFrame, days: int = HOLDOUT_DAYS) -> Column:
    """Return a predicate for rows dated less than ``days`` before the latest date in ``features``."""
    return F.col("date") > F.date_sub(_latest_date(features), days)


def training_window(
    features: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Select the model columns for rows at most ``lookback_days`` before the latest date."""
    return features.where(_in_lookback_window(features, lookback_days)).select(
        "date", "symbol", *FEATURES, LABEL
    )


def rows_on_latest_date(features: DataFrame) -> DataFrame:
    """Return the rows for the latest date overall. Symbols that didn't trade that day are omitted."""
    return features.where(on_or_after(features, "date", _latest_date(features)))


def fill_features(df: DataFrame) -> DataFrame:
    """Cast features to double and impute null and non-finite values with 0. No scaling is applied."""
    return df.withColumns(
        {
            name: F.coalesce(finite(F.col(name).cast("double")), F.lit(0.0))
            for name in FEATURES
        }
    )


def _is_labelled() -> Column:
    return F.col(LABEL).isin(0, 1)


def prepare_training_rows(
    features: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the labelled rows in the training window, with features cast to double and imputed."""
    return fill_features(
        training_window(features, lookback_days).where(
            _is_labelled() & all_not_null("symbol")
        )
    )


def _class_counts(condition: Column) -> list[Column]:
    n_rows = F.count_if(condition)
    n_up = F.count_if(condition & (F.col(LABEL) == 1))
    return [
        n_rows.alias("n_rows"),
        n_up.alias("n_up"),
        ((n_up > 0) & (n_up < n_rows)).alias("both_classes"),
    ]


def class_distribution(df: DataFrame) -> DataFrame:
    """Count labelled and positive rows per symbol, and flag whether both classes are present."""
    return df.groupBy("symbol").agg(*_class_counts(_is_labelled()))


def eligible_symbols(
    features: DataFrame, lookback_days: int = LOOKBACK_DAYS, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Return each symbol's class distribution over the training window and its eligibility for training."""
    is_trainable = _is_labelled() & _in_lookback_window(features, lookback_days)
    flagged_df = features.withColumns(
        {"counts": is_trainable, "is_latest": F.col("date") == _latest_date(features)}
    )
    symbol_stats = flagged_df.groupBy("symbol").agg(
        *_class_counts(F.col("counts")), F.bool_or("is_latest").alias("on_latest_date")
    )
    status = (
        F.when(F.col("n_rows") < min_rows, "too_few_rows")
        .when(~F.col("both_classes"), "one_class")
        .otherwise("eligible")
    )
    return symbol_stats.select(
        "symbol",
        "n_rows",
        "n_up",
        "both_classes",
        status.alias("status"),
        "on_latest_date",
    )


def with_history_position(df: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Number each symbol's prepared rows by date, keeping symbols with enough rows and both classes.

    Adds a 1-based ``position``, the symbol's ``n_rows``, and ``mixed_from``: the length of the
    shortest prefix of its history that contains both classes.
    """
    date_window = Window.partitionBy("symbol").orderBy("date")
    history_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = df.withColumns(
        {
            "position": F.row_number().over(date_window),
            "n_rows": F.count("*").over(history_window),
            "_differs": F.col(LABEL) != F.first(LABEL).over(history_window),
        }
    )
    annotated_df = numbered_df.withColumn(
        "mixed_from",
        F.min(F.when(F.col("_differs"), F.col("position"))).over(history_window),
    )
    return annotated_df.where(
        (F.col("n_rows") >= min_rows) & all_not_null("mixed_from")
    ).drop("_differs")


def chronological_split(
    df: DataFrame, min_rows: int = MIN_ROWS, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Split each eligible symbol's rows chronologically into training and test sets, and add class weights.

    If a symbol's training set would contain only one class, all its rows are used for training and it has no test set.
    """
    cutoff = F.floor(F.col("n_rows") * train_fraction)
    is_train = (F.col("position") <= cutoff) | (cutoff < F.col("mixed_from"))
    split_df = with_history_position(df, min_rows).withColumn(
        "split", F.when(is_train, TRAIN).otherwise(TEST)
    )
    return with_balanced_weights(split_df.drop("position", "mixed_from"))


def with_balanced_weights(
    split_df: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Add a ``weight`` that balances the two classes in each key's training rows. Test rows get null."""
    key_window = Window.partitionBy(*keys)
    is_train = F.col("split") == TRAIN
    n_train = F.count_if(is_train).over(key_window)
    n_up = F.count_if(is_train & (F.col(LABEL) == 1)).over(key_window)
    class_count = F.when(F.col(LABEL) == 1, n_up).otherwise(n_train - n_up)
    return split_df.withColumn(
        "weight", F.when(is_train, F.try_divide(n_train, 2 * class_count))
    )


def training_rows(split_df: DataFrame) -> DataFrame:
    """Return the training set of a split."""
    return split_df.where(F.col("split") == TRAIN)


def holdout_rows(split_df: DataFrame) -> DataFrame:
    """Return the test set of a split."""
    return split_df.where(F.col("split") == TEST)


def pooled_split(
    features: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    holdout_days: int = HOLDOUT_DAYS,
) -> tuple[DataFrame, int]:
    """Return a single split across all symbols, holding out the last ``holdout_days``, and its training row count.

    Class weights are balanced over all training rows. If those don't contain both classes, no model
    can be fitted and the split is empty.
    """
    split_name = F.when(in_last_days(features, holdout_days), TEST).otherwise(TRAIN)
    split_df = prepare_training_rows(features, lookback_days).withColumn(
        "split", split_name
    )
    n_train, n_up, has_both_classes = (
        training_rows(split_df).agg(*_class_counts(F.lit(True))).first()
    )
    if not has_both_classes:
        return split_df.withColumn("weight", F.lit(0.0)).limit(0), 0
    class_count = F.when(F.col(LABEL) == 1, n_up).otherwise(n_train - n_up)
    return (
        split_df.withColumn(
            "weight", F.when(F.col("split") == TRAIN, n_train / (2.0 * class_count))
        ),
        n_train,
    )
