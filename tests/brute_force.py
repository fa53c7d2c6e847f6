"""Plain Python reference implementations of the models, sharing only word lists with the library."""

import datetime as dt
import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import regex

from closecall.functions import sentiment as lexicon

FEATURES = ("ret_d1", "ret_5d", "vol_20d", "articles_1d", "articles_3d", "surprise_pct")


class Example(NamedTuple):
    symbol: str
    date: dt.date
    x: tuple
    y: int | None


def load_examples(relation):
    """Load a DuckDB feature relation sorted by symbol and date, filling null and non-finite features with zero."""
    rows = relation.select("symbol", "date", "label_up_next_day", *FEATURES).fetchall()
    return sorted(
        Example(
            symbol,
            date,
            tuple(
                float(v) if v is not None and math.isfinite(v) else 0.0 for v in values
            ),
            label,
        )
        for symbol, date, label, *values in rows
    )


def latest(rows):
    latest_date = max((row.date for row in rows), default=None)
    return {row.symbol: row for row in rows if row.date == latest_date}


def filter_training_rows(rows):
    latest_date = max((row.date for row in rows), default=None)
    return [
        row for row in rows if row.y in (0, 1) and (latest_date - row.date).days <= 730
    ]


def has_both_classes(rows):
    return len({row.y for row in rows}) == 2


def get_eligible_histories(rows):
    by_symbol = defaultdict(list)
    for row in filter_training_rows(rows):
        by_symbol[row.symbol].append(row)
    return {
        symbol: history for symbol, history in by_symbol.items() if len(history) >= 12
    }


def split_per_symbol(rows):
    """Return the train/test split for each eligible symbol."""
    splits = {}
    for symbol, history in get_eligible_histories(rows).items():
        n_train = len(history) * 9 // 10
        if has_both_classes(history):
            splits[symbol] = (
                (history[:n_train], history[n_train:])
                if has_both_classes(history[:n_train])
                else (history, [])
            )
    return splits


def pooled_split(rows):
    latest_date = max((row.date for row in rows), default=None)
    return tuple(
        [
            row
            for row in filter_training_rows(rows)
            if ((latest_date - row.date).days >= 30) == is_train
        ]
        for is_train in (True, False)
    )


def fit(rows, c=1.0, balanced=True):
    """Fit the logistic regression intercept and coefficients using Newton's method with a bisection line search."""
    x = np.array([(1.0, *row.x) for row in rows])
    y = np.array([row.y for row in rows])
    sample_weight = c * (
        len(y) / (2 * np.bincount(y)[y]) if balanced else np.ones(len(y))
    )
    ridge = np.diag([0.0] + [1.0] * (x.shape[1] - 1))

    def predict_probabilities(theta):
        z = x @ theta
        return np.exp(-np.logaddexp(0, -z)), np.exp(-np.logaddexp(0, z))

    def gradient(theta):
        p_up, p_down = predict_probabilities(theta)
        return ridge @ theta + x.T @ (sample_weight * np.where(y == 1, -p_down, p_up))

    theta = np.zeros(x.shape[1])
    for _ in range(200):
        p_up, p_down = predict_probabilities(theta)
        step = -np.linalg.solve(
            ridge + (x.T * (sample_weight * p_up * p_down)) @ x, gradient(theta)
        )
        if np.abs(step).max() < 1e-12 and np.abs(x @ step).max() < 1e-8:
            return theta + step
        low, high = 0.0, 1.0
        for _ in range(12):
            mid = (low + high) / 2
            low, high = (
                (mid, high) if gradient(theta + mid * step) @ step < 0 else (low, mid)
            )
        theta = theta + high * step
    raise AssertionError("The brute-force fit did not converge")


def probability(theta, row):
    z = theta[0] + sum(
        value * coefficient for value, coefficient in zip(row.x, theta[1:])
    )
    return float(np.exp(-np.logaddexp(0, -z)))


def predict_row(theta, row):
    p_up = probability(theta, row)
    return p_up, int(p_up >= 0.55)


def pairwise_auc(scores, labels):
    """Compute ROC AUC by comparing every positive example with every negative example."""
    scores = np.array(scores)
    labels = np.array(labels)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return (
        float(((score_diffs > 0) + (score_diffs == 0) / 2).mean())
        if score_diffs.size
        else None
    )


def compute_metrics(theta, rows):
    """Return AUC and accuracy, or ``(None, None)`` if either class is missing."""
    if not has_both_classes(rows):
        return None, None
    accuracy = sum(predict_row(theta, row)[1] == row.y for row in rows) / len(rows)
    return (
        pairwise_auc(
            [probability(theta, row) for row in rows], [row.y for row in rows]
        ),
        accuracy,
    )


class TrainedModel(NamedTuple):
    symbol: str
    theta: list
    train: list
    test: list
    latest: Example | None

    @property
    def metrics(self):
        return *compute_metrics(self.theta, self.test), len(self.train) + len(self.test)


def train(rows):
    """Train one model per eligible symbol."""
    latest_by_symbol = latest(rows)
    return [
        TrainedModel(
            symbol,
            fit(train_rows).tolist(),
            train_rows,
            test_rows,
            latest_by_symbol.get(symbol),
        )
        for symbol, (train_rows, test_rows) in split_per_symbol(rows).items()
    ]


def sentiment(headline):
    """Compute a headline's sentiment score from the polarity of the words in each clause."""
    text = (headline or "").lower().replace("’", "'")
    clauses = [
        regex.findall(r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?", part)
        for part in regex.split("[,;:.!?]", text)
    ]
    polarities = []
    for words in clauses:
        for i, word in enumerate(words):
            polarity = (word in lexicon.POSITIVE_WORDS) - (
                word in lexicon.NEGATIVE_WORDS
            )
            if direction := (word in lexicon.UP_WORDS) - (word in lexicon.DOWN_WORDS):
                inverse_metrics = set(words[max(i - 1, 0) : i + 2]) & set(
                    lexicon.INVERSE_METRIC_WORDS
                )
                polarity = -direction if inverse_metrics else direction
            if polarity:
                polarities.append(
                    -polarity
                    if set(words[max(i - 2, 0) : i]) & set(lexicon.NEGATIONS)
                    else polarity
                )
    return sum(polarities) / (len(polarities) + 1) if any(clauses) else None
