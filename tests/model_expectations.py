"""Validate queries that have no reference SQL against brute-force results or their guaranteed bounds.

Each check is named after its query and takes the query result and the data directory.
"""

import bisect
import datetime as dt
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import numpy as np

from closecall.queries import (
    RUN_TIME,
    evaluation_sql,
    loading_sql,
    market_sql,
    marts_sql,
    shared_sql,
)
from closecall.queries.modelling import BACKFILL_RANGE
from tests import brute_force as slow
from tests.support import assert_rows, connect, run_sql

TOLERANCE = 1e-8


@cache
def _rows(data_dir):
    return slow.load_examples(run_sql("FROM training_features", data_dir))


@cache
def _models(data_dir):
    return slow.train(_rows(data_dir))


def _predictions(models):
    return [
        (m.latest.date, m.symbol, *slow.predict_row(m.theta, m.latest))
        for m in models
        if m.latest
    ]


def _assert_signals(result, features):
    serving_models = [m for m in slow.train(slow.load_examples(features)) if m.latest]
    assert_rows(
        result,
        [
            (*prediction, *m.metrics, "v1")
            for prediction, m in zip(_predictions(serving_models), serving_models)
        ],
        TOLERANCE,
    )


def daily_signals(result, data_dir):
    db = connect(data_dir)
    db.execute(f"""
        CREATE TABLE accepted AS FROM ({loading_sql.RESPONSE_STATUSES})
        WHERE n_records IS NOT NULL AND symbol IN (SELECT symbol FROM watchlist)
    """)
    for feed, payload_table, records_sql in [
        ("prices", "price_payloads", loading_sql.LANDED_BARS),
        ("news", "news_payloads", loading_sql.REQUESTED_ARTICLES),
        ("earnings", "earnings_payloads", loading_sql.REQUESTED_EARNINGS),
    ]:
        db.execute(f"""
            CREATE OR REPLACE TABLE raw_{feed} AS FROM ({records_sql}) WHERE payload_id IN (
                SELECT last(payload_id ORDER BY fetched_at, payload_id) FROM {payload_table}
                WHERE payload_id IN (SELECT payload_id FROM accepted WHERE feed = '{feed}') GROUP BY symbol
            )
        """)
    valid_features_sql = f"""
        WITH mart AS ({marts_sql.FEATURE_MART}) FROM mart WHERE symbol NOT IN (
            SELECT symbol FROM mart GROUP BY symbol, date HAVING date IS NULL OR count(*) > 1
            UNION SELECT symbol FROM raw_news WHERE published_at IS NULL
            UNION SELECT symbol FROM raw_earnings WHERE report_date IS NULL
        )
    """
    _assert_signals(result, db.sql(valid_features_sql))


def rebuild_signals(result, data_dir):
    _assert_signals(result, run_sql(marts_sql.RESOLVED_FEATURE_MART, data_dir))


def incremental_signals(result, data_dir):
    expected = []
    for run_date, fetch_cutoff in (
        (dt.date(2025, 9, 29), "2025-09-29"),
        (dt.date(2025, 9, 30), "9999-12-31"),
    ):
        db = connect(data_dir)
        for raw_table, payload_table, merge_sql in [
            ("raw_prices", "price_payloads", loading_sql.MERGED_BARS),
            ("raw_news", "news_payloads", loading_sql.MERGED_ARTICLES),
            ("raw_earnings", "earnings_payloads", loading_sql.MERGED_EARNINGS),
        ]:
            db.execute(
                f"DELETE FROM {payload_table} WHERE fetched_at::DATE > '{fetch_cutoff}'"
            )
            db.execute(f"CREATE OR REPLACE TABLE {raw_table} AS {merge_sql}")
        serving_models = [
            m
            for m in slow.train(
                slow.load_examples(db.sql(marts_sql.RESOLVED_FEATURE_MART))
            )
            if m.latest
        ]
        expected += [
            (
                run_date,
                m.symbol,
                m.latest.date,
                *slow.predict_row(m.theta, m.latest),
                *m.metrics,
                "v1",
            )
            for m in serving_models
        ]
    assert_rows(result, expected, TOLERANCE)


def backfill_signals(result, data_dir):
    db, expected, (start_date, end_date) = connect(data_dir), [], BACKFILL_RANGE
    trained_dates = {
        run_date
        for (run_date,) in db.sql(
            "SELECT trained_at::DATE FROM ml_model_metrics"
        ).fetchall()
    }
    date_exprs = {
        "raw_prices": shared_sql.TRADE_DATE,
        "raw_news": "published_at::DATE",
        "raw_earnings": "report_date",
    }
    for run_date in (
        end_date - dt.timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ):
        if run_date not in trained_dates:
            for raw_table, date_expr in date_exprs.items():
                db.execute(f"DELETE FROM {raw_table} WHERE {date_expr} > '{run_date}'")
            for m in slow.train(
                slow.load_examples(db.sql(marts_sql.RESOLVED_FEATURE_MART))
            ):
                prediction = (
                    (m.latest.date, *slow.predict_row(m.theta, m.latest))
                    if m.latest
                    else (None,) * 3
                )
                expected.append((run_date, m.symbol, *m.metrics, *prediction, "v1"))
    assert_rows(result, expected, TOLERANCE)


def fit_models(result, data_dir):
    assert_rows(
        result,
        [(m.symbol, len(m.train), *m.theta) for m in _models(data_dir)],
        TOLERANCE,
    )


def _get_rows_with_coefficients(data_dir):
    thetas = {m.symbol: m.theta for m in _models(data_dir)}
    return [
        (row, thetas[row.symbol]) for row in _rows(data_dir) if row.symbol in thetas
    ]


def attach_models(result, data_dir):
    assert_rows(
        result,
        [
            (row.symbol, row.date, *row.x, *theta)
            for row, theta in _get_rows_with_coefficients(data_dir)
        ],
        TOLERANCE,
    )


def stream_score_features(result, data_dir):
    expected = [
        (row.symbol, row.date, *slow.predict_row(theta, row))
        for row, theta in _get_rows_with_coefficients(data_dir)
    ]
    assert_rows(result, expected, TOLERANCE)


def score_rows(result, data_dir):
    expected = [
        (m.symbol, row.date, *slow.predict_row(m.theta, row), row.y)
        for m in _models(data_dir)
        for row in m.test
    ]
    assert_rows(result, expected, TOLERANCE)


def holdout_auc(result, data_dir):
    assert_rows(
        result,
        [(m.symbol, len(m.test), m.metrics[0]) for m in _models(data_dir) if m.test],
    )


def holdout_accuracy(result, data_dir):
    assert_rows(
        result,
        [(m.symbol, len(m.test), m.metrics[1]) for m in _models(data_dir) if m.test],
    )


def train_per_symbol(result, data_dir):
    assert_rows(
        result, [(m.symbol, *m.metrics, *m.theta) for m in _models(data_dir)], TOLERANCE
    )


def predict_latest(result, data_dir):
    assert_rows(result, _predictions(_models(data_dir)), TOLERANCE)


def prediction_contributions(result, data_dir):
    expected = [
        (
            m.symbol,
            name,
            value,
            value * coefficient,
            slow.probability(m.theta, m.latest),
        )
        for m in _models(data_dir)
        if m.latest
        for name, value, coefficient in zip(slow.FEATURES, m.latest.x, m.theta[1:])
    ]
    assert_rows(result, expected, TOLERANCE)


def write_metrics(result, data_dir):
    assert_rows(
        result, [(RUN_TIME, m.symbol, *m.metrics, "v1") for m in _models(data_dir)]
    )


def write_predictions(result, data_dir):
    assert_rows(
        result,
        [
            (*prediction, "v1", RUN_TIME)
            for prediction in _predictions(_models(data_dir))
        ],
        TOLERANCE,
    )


def train_and_predict(result, data_dir):
    predictions = {
        symbol: (date, *scores)
        for date, symbol, *scores in _predictions(_models(data_dir))
    }
    expected = [
        (m.symbol, *m.metrics, *predictions.get(m.symbol, [None] * 3), "v1")
        for m in _models(data_dir)
    ]
    assert_rows(result, expected, TOLERANCE)


def append_model_history(result, data_dir):
    db = connect(data_dir)
    for run_time in (RUN_TIME, RUN_TIME + dt.timedelta(minutes=5)):
        for m in _models(data_dir):
            db.execute(
                "INSERT INTO ml_model_metrics (symbol, trained_at) VALUES (?, ?)",
                [m.symbol, run_time],
            )
        for date, symbol, *_ in _predictions(_models(data_dir)):
            params = [symbol, date, run_time]
            db.execute(
                "INSERT INTO ml_predictions_daily (symbol, date, inserted_at) VALUES (?, ?, ?)",
                params,
            )
    summary_sql = """
        SELECT symbol, count(trained_at), count(inserted_at), max(trained_at), max(inserted_at), max(date)
        FROM (FROM ml_model_metrics UNION ALL BY NAME FROM ml_predictions_daily) GROUP BY symbol
    """
    assert_rows(result, db.sql(summary_sql).fetchall())


def walk_forward_validation(result, data_dir):
    expected = []
    for symbol, history in slow.get_eligible_histories(_rows(data_dir)).items():
        for fold in (6, 7, 8, 9):
            train_end = fold * len(history) // 10
            test_end = (fold + 1) * len(history) // 10
            if slow.has_both_classes(history[:train_end]):
                metrics = slow.compute_metrics(
                    slow.fit(history[:train_end]), history[train_end:test_end]
                )
                expected.append(
                    (symbol, fold, train_end, test_end - train_end, *metrics)
                )
    assert_rows(result, expected)


def tune_regularization(result, data_dir):
    def log_loss(theta, rows):
        return np.mean(
            [
                -math.log(max(1e-9, slow.probability(theta if row.y else -theta, row)))
                for row in rows
            ]
        )

    expected = []
    for symbol, (train, test) in slow.split_per_symbol(_rows(data_dir)).items():
        if test:
            losses = {
                exponent: log_loss(slow.fit(train, 10.0**exponent), test)
                for exponent in range(-2, 3)
            }
            best_exponent = min(
                exponent
                for exponent, loss in losses.items()
                if loss <= min(losses.values()) + 1e-9
            )
            expected += [
                (symbol, exponent, loss, exponent == best_exponent)
                for exponent, loss in losses.items()
            ]
    assert_rows(result, expected, TOLERANCE)


def feed_ablation(result, data_dir):
    def compute_subset_auc(model, feature_indices):
        train, test = (
            [row._replace(x=[row.x[i] for i in feature_indices]) for row in rows]
            for rows in (model.train, model.test)
        )
        theta = slow.fit(train)
        return slow.pairwise_auc(
            [round(slow.probability(theta, row), 9) for row in test],
            [row.y for row in test],
        )

    indices_without_feed = {
        "prices": (3, 4, 5),
        "news": (0, 1, 2, 5),
        "earnings": (0, 1, 2, 3, 4),
    }
    expected = [
        (
            m.symbol,
            feed,
            compute_subset_auc(m, range(6)),
            compute_subset_auc(m, feature_indices),
        )
        for m in _models(data_dir)
        if slow.has_both_classes(m.test)
        for feed, feature_indices in indices_without_feed.items()
    ]
    assert_rows(result, expected)


def pooled_model(result, data_dir):
    train, test = slow.pooled_split(_rows(data_dir))
    expected = []
    if slow.has_both_classes(train):
        theta = slow.fit(train)
        auc, _ = slow.compute_metrics(theta, test)
        latest_rows = slow.latest(_rows(data_dir)).values()
        expected = [
            (row.symbol, row.date, *slow.predict_row(theta, row), auc)
            for row in latest_rows
        ]
    assert_rows(result, expected, TOLERANCE)


def challenger_model(result, data_dir):
    train, test = slow.pooled_split(_rows(data_dir))
    predictions = {(row.symbol, row.date): row for row in result.collect()}
    assert result.count() == (len(test) if slow.has_both_classes(train) else 0)
    p_up_by_features = {}
    for row in test if predictions else []:
        _, _, p_up, pred_label, label = predictions[row.symbol, row.date]
        assert 0 <= p_up <= 1 and pred_label == (p_up >= 0.55) and label == row.y
        assert p_up_by_features.setdefault(row.x, p_up) == p_up
    if len(predictions) >= 500:
        labels = [row.y for row in test]
        best_single_feature_auc = max(
            slow.pairwise_auc([row.x[i] for row in test], labels) for i in range(6)
        )
        assert (
            slow.pairwise_auc([p_up_by_features[row.x] for row in test], labels)
            >= best_single_feature_auc - 0.05
        )


def symbol_clusters(result, data_dir):
    rows = result.collect()
    histories = slow.get_eligible_histories(_rows(data_dir))
    means = {
        symbol: np.mean([row.x for row in history], axis=0)
        for symbol, history in histories.items()
    }
    assert_rows(
        [row[:3] for row in rows],
        [(symbol, mean[2], mean[3]) for symbol, mean in means.items()],
    )
    if rows:
        assert_clusters_converged(
            np.array([row[1:3] for row in rows]),
            np.array([row.cluster for row in rows]),
        )


def assert_clusters_converged(features, clusters):
    """Assert that no cluster is empty and at least 99% of points are assigned to their nearest centroid."""
    points = (features - features.mean(axis=0)) / np.where(
        np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf
    )
    k = min(5, len(np.unique(points, axis=0)))
    assert set(clusters) == set(range(k))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(k)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (
        np.mean(
            distances[np.arange(len(points)), clusters] <= distances.min(axis=1) + 1e-6
        )
        >= 0.99
    )


def calibrate_probabilities(result, data_dir):
    examples_by_version = defaultdict(list)
    resolved = run_sql(shared_sql.RESOLVED_PREDICTIONS, data_dir)
    for version, p_up, outcome in resolved.select(
        "model_version, p_up, outcome"
    ).fetchall():
        examples_by_version[version].append(slow.Example("", None, (p_up,), outcome))
    expected = []
    for version, rows in examples_by_version.items():
        if slow.has_both_classes(rows):
            theta = slow.fit(rows, balanced=False)
            errors = [
                (row.x[0] - row.y, slow.probability(theta, row) - row.y) for row in rows
            ]
            expected.append(
                (version, len(rows), *theta, *np.mean(np.square(errors), axis=0))
            )
    assert_rows(result, expected, TOLERANCE)


def _pair_with_exact_rows(result, sql, data_dir, n_key_columns):
    """Pair each approximate row with its exact row, using the first `n_key_columns` columns as the join key."""
    exact_by_key = {
        row[:n_key_columns]: row for row in run_sql(sql, data_dir).fetchall()
    }
    approx_rows = result.collect()
    assert_rows([row[:n_key_columns] for row in approx_rows], exact_by_key)
    return [(row, exact_by_key[row[:n_key_columns]]) for row in approx_rows]


def approx_rolling_auc(result, data_dir):
    for row, (*_, auc) in _pair_with_exact_rows(
        result, evaluation_sql.EXACT_ROLLING_AUC, data_dir, 3
    ):
        assert row.auc is None if auc is None else abs(row.auc - auc) <= 0.005


def approx_distinct_articles(result, data_dir):
    for row, exact in _pair_with_exact_rows(
        result, market_sql.EXACT_DISTINCT_ARTICLES, data_dir, 2
    ):
        assert all(
            abs(estimate - count) <= max(2, 0.02 * count)
            for estimate, count in zip(row[2:], exact[2:])
        )


def approx_return_quantiles(result, data_dir):
    monthly_returns_sql = """
        SELECT date_trunc('month', date)::DATE, count(*), list(ret_d1 ORDER BY ret_d1)
        FROM training_features WHERE isfinite(ret_d1) GROUP BY 1
    """
    for row, (_, n, values) in _pair_with_exact_rows(
        result, monthly_returns_sql, data_dir, 2
    ):
        assert list(row[2:]) == sorted(row[2:])
        for estimate, quantile in zip(row[2:], (0.01, 0.05, 0.5, 0.95, 0.99)):
            min_rank = bisect.bisect_left(values, estimate) + 1
            max_rank = bisect.bisect_right(values, estimate)
            rank_tolerance = 0.001 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * n
                <= max_rank + rank_tolerance
            )


def approx_top_news_symbols(result, data_dir):
    exact_by_key = {
        row[:2]: row[2:]
        for row in run_sql(market_sql.EXACT_MONTHLY_NEWS_COUNTS, data_dir).fetchall()
    }
    approx_by_key = {row[:2]: row for row in result.collect()}
    assert {
        key
        for key, (articles, month_rows) in exact_by_key.items()
        if 100 * articles >= month_rows
    } <= set(approx_by_key)
    for key, row in approx_by_key.items():
        articles, month_rows = exact_by_key[key]
        assert row.month_rows == month_rows and articles >= 0.009 * month_rows
        assert 0 <= row.articles - articles <= 0.001 * month_rows


def headline_sentiment(result, data_dir):
    daily_headlines_sql = f"SELECT symbol, published_at::DATE, list(headline) FROM ({shared_sql.DISTINCT_ARTICLES}) GROUP BY ALL"
    expected = []
    for symbol, date, headlines in run_sql(daily_headlines_sql, data_dir).fetchall():
        scores = [
            score for score in map(slow.sentiment, headlines) if score is not None
        ]
        polarity_counts = sum(score > 0 for score in scores), sum(
            score < 0 for score in scores
        )
        expected.append(
            (
                symbol,
                date,
                len(headlines),
                len(scores),
                *polarity_counts,
                np.mean(scores) if scores else None,
            )
        )
    assert_rows(result, expected)


def train_sentiment(result, data_dir):
    latest_labels_sql = """
        SELECT label_id, headline, label, labelled_at < '2025-09-01' FROM headline_labels
        WHERE label IN (-1, 0, 1) AND headline <> ''
        QUALIFY row_number() OVER (PARTITION BY headline ORDER BY labelled_at DESC, label_id DESC) = 1
    """
    class_counts = Counter()
    word_counts = defaultdict(Counter)
    held_out = []
    for label_id, headline, label, is_train in run_sql(
        latest_labels_sql, data_dir
    ).fetchall():
        words = [word.lower() for word in re.findall("[A-Za-z]+", headline)]
        if is_train:
            class_counts[label] += 1
            word_counts[label].update(words)
        else:
            held_out.append((label_id, label, words))
    vocabulary = set().union(*word_counts.values())
    smoothed_totals = {
        label: word_counts[label].total() + len(vocabulary) for label in (-1, 0, 1)
    }
    expected = []
    for label_id, label, words in held_out:
        negative, neutral, positive = (
            class_counts[k]
            * math.prod(
                Fraction(word_counts[k][word] + 1, total)
                for word in words
                if word in vocabulary
            )
            for k, total in smoothed_totals.items()
        )
        margin = float((positive - negative) / (negative + neutral + positive))
        pred_label = int(np.sign(margin)) if max(positive, negative) > neutral else 0
        expected.append(
            (label_id, label, pred_label * max(abs(margin), 0.5) or margin, pred_label)
        )
    assert_rows(result, expected, TOLERANCE)
