"""Test the solvers against Spark ML and known values, and verify the training jobs' guarantees."""

import datetime as dt

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from closecall.defaults import FEATURES, LABEL
from closecall.models import clusters, dataset, logistic, per_symbol, pooled
from closecall.models.newton import fit_batch
from closecall.operators.metrics import classification_metrics
from closecall.operators.quality import QualityError
from closecall.plans import nightly, publish, training
from closecall.plans.training import RunSettings
from closecall.queries import marts_sql
from closecall.sources.inputs import read_input
from closecall.sources.warehouse import MART, Warehouse
from tests.model_expectations import assert_clusters_converged
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_datetime,
    make_date,
    stop_before_commit,
    table,
)

RUN_SETTINGS = RunSettings(make_datetime("02-01", 22))


@pytest.fixture
def features(spark, messy_dir):
    return read_input(spark, messy_dir, "training_features")


def test_solver_finds_known_optimum(spark):
    rows = [
        {
            "symbol": "A",
            "date": make_date(f"01-{n:02d}"),
            LABEL: n % 2,
            "articles_1d": 2 * (n % 2),
        }
        for n in range(1, 21)
    ]
    (model,) = per_symbol.train_per_symbol(
        table(spark, "training_features", rows)
    ).collect()
    assert (model.intercept, model.coef_articles_1d) == pytest.approx(
        (-2.051044, 2.051044), abs=1e-6
    )
    assert (
        model.coef_ret_d1,
        model.n_train,
        model.n_rows,
        model.auc,
        model.accuracy,
    ) == (0, 18, 20, 1, 1)


def test_per_symbol_training_edge_cases(features):
    models = {
        model.symbol: model for model in per_symbol.train_per_symbol(features).collect()
    }
    assert not {"SHORT", "ONECLASS", "GONE"} & set(models)
    assert (models["EDGE"].n_train, models["EDGE"].n_rows) == (10, 12)
    assert (models["LATE"].n_train, models["LATE"].auc, models["LATE"].accuracy) == (
        20,
        None,
        None,
    )
    assert (
        models["ONETEST"].n_train,
        models["ONETEST"].auc,
        models["ONETEST"].accuracy,
    ) == (18, None, None)
    assert (models["FLAT"].intercept, models["FLAT"].auc) == pytest.approx((0, 0.5))


def test_auc_gives_ties_half_credit_and_decision_threshold_is_inclusive(spark):
    rows = zip("AAAAA", [0.1, 0.4, 0.4, 0.55, 0.8], [0, 0, 1, 0, 1])
    metrics = classification_metrics(
        spark.createDataFrame(rows, "symbol string, p_up double, y int"),
        ["symbol"],
        "y",
    )
    assert_rows(metrics.select("auc", "accuracy"), [(0.75, 0.6)])


def test_both_solvers_agree_with_spark_ml(features):
    train_df = dataset.training_rows(
        per_symbol.split_features(features.where("symbol = 'LONG'"))
    )
    train_df = train_df.withColumn("surprise_pct", F.signum("surprise_pct"))
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df)
    options = {
        "labelCol": LABEL,
        "weightCol": "weight",
        "standardization": False,
        "tol": 1e-14,
    }
    model = LogisticRegression(regParam=1 / train_df.count(), **options).fit(
        assembled_df
    )
    for fitted in (
        logistic.fit_small_models(train_df),
        logistic.fit_large_models(train_df, "symbol"),
    ):
        parameters = fitted.select(logistic.parameter_columns())
        assert_rows(
            parameters, [(model.intercept, *model.coefficients)], tolerance=1e-6
        )


def test_all_large_models_are_fitted_across_multiple_batches(features, monkeypatch):
    monkeypatch.setattr(logistic, "_MODELS_PER_WAVE", 2)
    train_df = dataset.training_rows(per_symbol.split_features(features)).where(
        "symbol IN ('EDGE', 'FLAT', '📈')"
    )
    expected = logistic.fit_small_models(train_df).drop("n_train")
    assert_rows(logistic.fit_large_models(train_df, "symbol"), expected, tolerance=1e-7)


@examples(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.floats(-1e12, 1e12), min_size=3, max_size=3),
        min_size=2,
        max_size=30,
    )
)
@example([[999999999999.0, 1e12, -5.960464477539063e-08], [1e12, 999999856799.0, 0.0]])
@example(
    [
        [500200670877.2754, 909253431192.7244, 158478427930.24634],
        [10.0, 1 - 1e12, 0.0],
        [0.0, 1 - 1e12, 0.0],
    ]
)
def test_solver_converges_to_stationary_point_on_arbitrary_inputs(rows):
    x, y = np.array(rows).T, np.arange(len(rows)) % 2
    (theta,), (converged,) = fit_batch(x, y, np.ones(y.size), np.array([y.size]), 500)
    residual = np.exp(-np.logaddexp(0, -(theta[0] + theta[1:] @ x))) - y
    assert converged and abs(residual.sum()) < 1e-6
    assert np.all(
        np.abs(theta[1:] + x @ residual) < 1e-6 * np.maximum(np.abs(x).max(axis=1), 1)
    )


def test_unconverged_models_are_kept_and_reported(warehouse, features, caplog):
    models = training.train_and_log(warehouse, features, RunSettings(max_iterations=2))
    assert not models.where("symbol = 'LONG'").first().converged
    assert "did not converge" in caplog.text and "LONG" in caplog.text


def test_restarted_run_is_idempotent_and_new_run_appends_history(warehouse, features):
    with stop_before_commit("ml_predictions_daily"):
        training.train_and_predict(warehouse, features, RUN_SETTINGS)
    metrics_count = publish.scan(warehouse, "ml_model_metrics").count()
    # Null labels rule out retraining, so these predictions must come from the saved models.
    restarted = training.train_and_predict(
        warehouse, features.withColumn(LABEL, F.lit(None).cast("int")), RUN_SETTINGS
    )
    assert publish.scan(warehouse, "ml_model_metrics").count() == metrics_count > 0

    next_run = RunSettings(RUN_SETTINGS.run_time + dt.timedelta(minutes=5))
    assert_rows(training.train_and_predict(warehouse, features, next_run), restarted)
    assert publish.scan(warehouse, "ml_model_metrics").count() == 2 * metrics_count
    assert_rows(
        training.load_models(warehouse).select("trained_at").distinct(),
        [(next_run.run_time,)],
    )


def test_nightly_run_quarantines_failing_symbols_and_serves_the_rest(
    warehouse, messy_dir
):
    served = {
        row.symbol
        for row in nightly.daily_signals(warehouse, messy_dir, RUN_SETTINGS).collect()
    }
    quarantined = {
        row.symbol for row in warehouse.quarantine("symbols").read().collect()
    }
    assert served and quarantined == {"HOT", "aaa"} and not served & quarantined
    assert warehouse.quarantine("price_payloads").read().count() > 0


def test_rebuild_quarantines_invalid_rows(warehouse, messy_dir):
    nightly.rebuild_signals(warehouse, messy_dir, RUN_SETTINGS)
    invalid_predicates = {
        "raw_prices": "ts IS NULL OR (isfinite(close) AND close > 0) IS NOT TRUE",
        "raw_news": "published_at IS NULL",
        "raw_earnings": "report_date IS NULL",
    }
    for name, predicate in invalid_predicates.items():
        quarantined = warehouse.quarantine(name).read().drop("reason")
        assert_matches_sql(
            quarantined, f"FROM {name} WHERE symbol IS NULL OR {predicate}", messy_dir
        )
    assert_matches_sql(
        publish.scan(warehouse, "features_daily"),
        marts_sql.RESOLVED_FEATURE_MART,
        messy_dir,
    )


def test_unquarantined_quality_failure_aborts_run_before_training(
    warehouse, messy_dir, monkeypatch
):
    monkeypatch.setattr(
        nightly,
        "symbols_failing_mart_checks",
        lambda raw: raw.prices.select("symbol").limit(0),
    )
    with pytest.raises(QualityError):
        nightly.daily_signals(warehouse, messy_dir, RUN_SETTINGS)
    assert not warehouse.table(MART, "ml_models").exists()


def test_challenger_ignores_test_labels_and_is_saved_and_logged(
    spark, warehouse, features
):
    run = RunSettings(RUN_SETTINGS.run_time, pooled.CHALLENGER_VERSION)
    scored = training.train_challenger(warehouse, features, run).drop(LABEL)
    label = F.col(LABEL)
    flipped = features.withColumn(
        LABEL, F.when(dataset.in_last_days(features), 1 - label).otherwise(label)
    )
    assert_rows(
        training.train_challenger(
            Warehouse.scratch(spark), flipped.repartition(3), run
        ).drop(LABEL),
        scored,
    )

    # A restarted run reuses its saved forest; retraining on inverted labels would change the scores.
    restarted = training.train_challenger(
        warehouse, features.withColumn(LABEL, 1 - label), run
    )
    assert_rows(restarted.drop(LABEL), scored)
    assert not warehouse.holds("mart", "ml_model_metrics")
    (metrics,) = publish.scan(warehouse, "ml_pooled_metrics").collect()
    assert metrics.model_version == pooled.CHALLENGER_VERSION and metrics.auc > 0.6


def test_mean_calibrated_probability_matches_base_rate(spark):
    labeled_predictions = spark.range(1_000).select(
        F.when(F.col("id") < 900, "v1").otherwise("never up").alias("model_version"),
        (0.4 + F.col("id") % 20 / 100).alias("p_up"),
        ((F.col("id") % 20 >= 16) & (F.col("id") < 900)).cast("int").alias("outcome"),
    )
    calibrated = pooled.apply_calibration(
        labeled_predictions, pooled.fit_calibration(labeled_predictions)
    )
    assert_rows(
        calibrated.groupBy("model_version").avg("p_calibrated"),
        [("v1", 0.2), ("never up", None)],
        1e-9,
    )


def test_pooled_models_require_both_classes(warehouse, features):
    single_class_df = features.withColumn(LABEL, F.lit(1))
    assert training.train_pooled_model(
        warehouse, single_class_df, RUN_SETTINGS
    ).isEmpty()
    assert training.train_challenger(warehouse, single_class_df, RUN_SETTINGS).isEmpty()


@pytest.mark.parametrize("distinct_points", [1, 3, 6])
def test_duplicate_points_produce_no_empty_clusters(spark, distinct_points):
    volatility = F.least(F.col("id"), F.lit(distinct_points - 1)) * 0.1
    df = spark.range(500).withColumns(
        {"symbol": F.col("id"), "vol_20d": volatility, "articles_1d": F.lit(0.3)}
    )
    assignments = np.array(clusters.cluster_symbols(df, min_rows=1).collect())
    assert_clusters_converged(assignments[:, 1:3], assignments[:, 3].astype(int))
