"""Generate a small dataset of edge cases. All symbols, headlines and malformed payloads are synthetic.

It includes nulls in every nullable column, NaN and infinite values, ties, late-arriving and duplicate loads,
one heavily skewed symbol and one row with many duplicates.
"""

import datetime as dt
import json
import math
import random

from tests.support import INF, NAN, to_epoch_seconds

TODAY = dt.date(2025, 9, 30)
SYMBOLS = ["HOT", "AAA", "aaa", " AAA", "0700", "B/WS", "É=X", "📈", "Ａ", ""]
HEADLINES = [
    None,
    "",
    "Wins order",
    "wins order",
    'Says "no"\nagain',
    "Café",
    "Café",
    "📈 up",
    "Ａ down",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "<html>busy</html>",
    '{"error": "limit"}',
    '[{"datetime": 1',
    "[1] x",
    "7",
]


def _midnight(date):
    return dt.datetime.combine(date, dt.time())


class _MessyDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def mostly(self, default, *edge_cases, share=0.12):
        return (
            self.random.choice(edge_cases) if self.random.random() < share else default
        )

    def symbol(self):
        return self.mostly(self.random.choice(SYMBOLS), "HOT", share=0.35)

    def date(self):
        return TODAY - dt.timedelta(
            days=self.mostly(self.random.randrange(130), 200, 400, share=0.02)
        )

    def number(self, low, high):
        return self.mostly(
            round(self.random.uniform(low, high), 1), None, NAN, INF, -INF, 0.0, -1.0
        )

    def loaded(self, date):
        return _midnight(date) + dt.timedelta(
            days=self.random.choice([-1, 0, 0, 0, 1, 30, 70]), hours=22
        )

    def probability(self):
        return self.mostly(
            round(self.random.random(), 2),
            None,
            NAN,
            0.0,
            0.55,
            0.6,
            0.65,
            0.7,
            1.0,
            1.5,
            share=0.3,
        )

    def repeated(self, make_row, count):
        rows = [make_row() for _ in range(count)]
        rows += self.random.choices(rows, k=count // 8) + [rows[0]] * (count // 10)
        self.random.shuffle(rows)
        return rows

    def raw_price(self):
        date, close = self.date(), self.number(9, 11)
        ts = to_epoch_seconds(_midnight(date)) + self.mostly(14_400, 0, 86_399)
        payload = json.dumps(
            {
                "t": [ts - 1, ts, self.mostly(ts + 1, ts, None)],
                "c": [1, self.mostly(close, None, 9.5)],
            }
        )
        prices = {
            "open": self.number(9, 11),
            "high": self.number(10, 12),
            "low": self.number(8, 10),
            "close": close,
        }
        return prices | {
            "symbol": self.mostly(self.symbol(), None, share=0.04),
            "ts": self.mostly(ts, None, share=0.04),
            "volume": self.number(0, 500),
            "raw_payload": self.mostly(payload, *MALFORMED_PAYLOADS),
            "load_ts": self.loaded(date),
        }

    def article(self, date):
        published_at = _midnight(date) + dt.timedelta(
            minutes=self.random.choice([0, 30, 60, 120, 181, 1410, 1439])
        )
        record = {
            "datetime": self.mostly(to_epoch_seconds(published_at), None, 0, share=0.04)
        }
        record["headline"] = self.random.choice(HEADLINES)
        record["url"] = self.mostly(
            f"https://news.example/{self.random.randrange(900)}", None, "", 5
        )
        record["source"] = self.mostly("Wire", None, "", {"name": "nested"})
        extra_fields = [
            {"meta": {"url": "inner"}},
            {"tags": [1], "URL": "x"},
            {"paid": True, "id": 1.5},
        ]
        return record | self.mostly({}, *extra_fields)

    def raw_article(self):
        date = self.date()
        record = self.article(date)
        seconds = record["datetime"]
        return {
            "symbol": self.mostly(self.symbol(), None, "NOBARS", share=0.05),
            "published_at": (
                None
                if seconds is None
                else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)
            ),
            "headline": record["headline"],
            "raw_payload": self.mostly(json.dumps(record), *MALFORMED_PAYLOADS),
            "load_ts": self.loaded(date),
        }

    def raw_report(self):
        date = TODAY - dt.timedelta(days=9 * self.random.randrange(15))
        return {
            "symbol": self.mostly(self.symbol(), None, "NOBARS"),
            "report_date": self.mostly(date, None),
            "actual_eps": self.number(-2, 2),
            "consensus_eps": self.number(-2, 2),
            "surprise_pct": self.mostly(None, 0.0, 7.125, -3.5, NAN, INF, share=0.5),
            "raw_payload": self.mostly(
                '{"actual": 1, "period": null}', *MALFORMED_PAYLOADS
            ),
            "load_ts": self.loaded(date),
        }

    def provider_bar(self):
        time = f"{self.date()} 00:00:00{self.random.choice(['-04:00', '+09:00'])}"
        edge_case_times = [
            None,
            "n/a",
            "2025-09-31 00:00:00-04:00",
            "2025-09-02T00:00:00Z",
            time + " ",
            time[:19],
        ]
        prices = {
            name: self.number(9, 9.3) for name in ("open", "high", "low", "close")
        }
        bar = {
            "symbol": self.symbol(),
            "bar_time": self.mostly(time, *edge_case_times),
            "volume": self.mostly(5, None, 2),
        }
        return bar | prices

    def price_body(self, well_formed):
        timestamps = [
            to_epoch_seconds(_midnight(TODAY)) - 86_400 * days_ago
            for days_ago in range(60)
        ]
        payload = {
            key: [
                self.mostly(round(self.random.uniform(9, 11), 1), None, NAN)
                for _ in timestamps
            ]
            for key in "ohlcv"
        }
        if well_formed:
            return json.dumps(payload | {"t": timestamps})
        payload["t"] = [
            self.mostly(ts, None, timestamps[0], share=0.05) for ts in timestamps
        ]
        return json.dumps(
            payload
            | self.mostly(
                {}, {"c": []}, {"c": [1, 2]}, {"c": None}, {"c": 3}, share=0.4
            )
        )

    def news_body(self, well_formed):
        articles = [
            self.article(TODAY - dt.timedelta(days=self.random.randrange(-1, 36)))
            for _ in range(20)
        ]
        records = (
            [record for record in articles if record["datetime"]]
            if well_formed
            else [*articles, None, 3, {}]
        )
        return json.dumps(
            records,
            ensure_ascii=self.random.random() < 0.5,
            indent=self.mostly(None, 1),
        )

    def earnings_body(self, well_formed):
        periods = ["2025-09-15", "2025-06-30"] + (
            [] if well_formed else ["2025-09-15", None, "2025-02-30", "2025-6-30", ""]
        )
        numbers = [None, 0, -0.5, 1.25, 2]
        keys = ("actual", "estimate", "surprisePercent")
        records = [
            {"period": period} | {key: self.random.choice(numbers) for key in keys}
            for period in periods
        ]
        return json.dumps(records)

    def responses(self, make_payload):
        symbols = SYMBOLS * 3 + ["HOT"] * 12
        payloads = (
            [
                make_payload(well_formed=symbol not in ("HOT", "aaa"))
                for symbol in symbols
            ]
            + MALFORMED_PAYLOADS
            + ["[]"]
        )
        symbols += [self.symbol() for _ in payloads[len(symbols) :]]
        ids = self.random.sample(range(1000), len(payloads))
        fetch_times = [
            _midnight(TODAY) + dt.timedelta(hours=self.random.choice([-2, 22, 22]))
            for _ in payloads
        ]
        columns = ("payload_id", "symbol", "fetched_at", "payload")
        return [
            dict(zip(columns, row)) for row in zip(ids, symbols, fetch_times, payloads)
        ]

    def metric(self):
        return {
            "trained_at": _midnight(TODAY)
            - dt.timedelta(days=2 * self.random.randrange(60), hours=2),
            "symbol": self.mostly(self.symbol(), "UNSERVED").replace("0700", "HOT"),
            "auc": self.mostly(self.probability(), INF, share=0.02),
            "accuracy": self.probability(),
            "n_rows": self.random.randrange(12, 15),
            "model_version": self.mostly("v1", "v2", "v3", share=0.4),
        }

    def judgement(self, label_id):
        words = self.random.choices(
            ["wins", "gains", "loses", "falls", "says", "Acme", "é7", "📈"], k=4
        )
        polarity = sum(
            (word in ("wins", "gains")) - (word in ("loses", "falls")) for word in words
        )
        return {
            "label_id": label_id,
            "headline": self.mostly(
                " ".join(words), f" {' '.join(words).upper()} ", *HEADLINES
            ),
            "label": self.mostly(max(-1, min(1, polarity)), None, 9, 0),
            "labelled_at": _midnight(self.date()),
        }

    def prediction(self):
        date = self.date()
        return {
            "date": date,
            "symbol": self.mostly(self.symbol(), "NOBARS", share=0.03),
            "p_up": self.probability(),
            "pred_label": self.random.choice([None, 0, 1, 1]),
            "model_version": self.mostly("v1", "v2", "v2", "v3", share=0.5),
            "inserted_at": self.loaded(date),
        }

    def feature_series(self, symbol, length, ends=0, step=1, labels=None, **overrides):
        def make_row(index):
            daily_return = round(self.random.gauss(0, 0.03), 3)
            n_articles = self.random.randrange(4)
            is_up = self.random.random() < 1 / (
                1 + math.exp(-20 * daily_return - n_articles + 1.5)
            )
            return {
                "date": TODAY - dt.timedelta(days=ends + step * (length - 1 - index)),
                "symbol": symbol,
                "ret_d1": self.mostly(daily_return, None, NAN, INF),
                "ret_5d": self.mostly(round(self.random.gauss(0, 0.05), 3), None, -INF),
                "vol_20d": round(self.random.uniform(0, 0.05), 3),
                "articles_1d": n_articles,
                "articles_3d": n_articles + self.random.randrange(3),
                "surprise_pct": self.mostly(None, 3.5, -8_000.0, 250_000.0, share=0.05),
                "label_up_next_day": (
                    labels[index]
                    if labels
                    else self.mostly(int(is_up), None, 2, share=0.04)
                ),
            } | overrides

        return [make_row(index) for index in range(length)]

    def features(self):
        constant_features = dict.fromkeys(
            ("ret_d1", "ret_5d", "vol_20d", "surprise_pct")
        ) | {"articles_1d": 2, "articles_3d": 0}
        series = [
            self.feature_series(symbol, self.random.randrange(25, 90))
            for symbol in SYMBOLS
        ]
        series += [
            self.feature_series("LONG", 160, step=5),
            self.feature_series("STALE", 40, ends=1),
            self.feature_series("GONE", 30, ends=900),
            self.feature_series("SHORT", 11, labels=[0, 1] * 6),
            self.feature_series("EDGE", 12, labels=[1, 0] * 6),
            self.feature_series("ONECLASS", 20, labels=[0] * 20),
            self.feature_series("LATE", 20, labels=[0] * 18 + [1, 0]),
            self.feature_series("ONETEST", 20, labels=[1, 0] * 9 + [0, 0]),
            self.feature_series("UNLABELLED", 21, labels=[1, 0] * 10 + [None]),
            self.feature_series(
                "FLAT", 20, labels=[1, 0, 0] * 6 + [1, 0], **constant_features
            ),
        ]
        return [row for rows in series for row in rows]


def generate_messy_tables(seed=1):
    """Return generated rows for every input table, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    return {
        "watchlist": [
            {"symbol": symbol} for symbol in [*SYMBOLS[:-2], "NOBARS", "UNKNOWN"]
        ],
        "provider_bars": generator.repeated(generator.provider_bar, 400),
        "price_payloads": generator.responses(generator.price_body),
        "news_payloads": generator.responses(generator.news_body),
        "earnings_payloads": generator.responses(generator.earnings_body),
        "raw_prices": generator.repeated(generator.raw_price, 1200),
        "raw_news": generator.repeated(generator.raw_article, 900),
        "raw_earnings": generator.repeated(generator.raw_report, 200),
        "training_features": generator.features(),
        "ml_model_metrics": generator.repeated(generator.metric, 700),
        "ml_predictions_daily": generator.repeated(generator.prediction, 1200),
        "headline_labels": [generator.judgement(label_id) for label_id in range(900)],
    }
