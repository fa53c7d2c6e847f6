"""Edge-case tests for column expressions. All malformed inputs are synthetic."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from closecall.functions import documents, signals, times
from closecall.functions.sentiment import sentiment_score
from tests.support import NAN, make_datetime, make_date, settings


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_epoch_conversion_ignores_session_time_zone(spark, zone):
    cases = {
        1704171600: make_datetime("01-02", 5),
        1710037800: make_datetime("03-10", 2, 30),
        -1: make_datetime("1969-12-31", 23, 59, 59),
        4102444800: make_datetime("2100-01-01"),
        2**62: None,
        None: None,
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_maps(spark, times.epoch_to_time, cases)
        assert_maps(
            spark,
            times.epoch_to_date,
            {
                epoch: timestamp and timestamp.date()
                for epoch, timestamp in cases.items()
            },
        )


def test_offset_time_to_epoch_requires_exact_provider_format(spark):
    invalid = [
        "2025-09-31 00:00:00-04:00",
        "2025-09-02 24:00:00-04:00",
        "2025-09-02 00:00:60-04:00",
        "2025-09-02 00:00:00-25:00",
        "2025-09-02T00:00:00-04:00",
        "2025-09-02 00:00:00Z",
        "2025-09-02 00:00:00-04:00\n",
        "2025-09-02 00:00:00",
        None,
    ]
    valid = {
        "2025-09-02 00:00:00-04:00": 1756785600,
        "2025-09-02 00:00:00+05:45": 1756750500,
    }
    assert_maps(spark, times.offset_time_to_epoch, valid | dict.fromkeys(invalid))


def test_parse_iso_date_requires_exact_format(spark):
    invalid = [
        "2023-02-29",
        "2024-2-29",
        "2024-02",
        " 2024-02-29",
        "2024-02-29T00:00",
        "",
    ]
    assert_maps(
        spark,
        times.parse_iso_date,
        {"2024-02-29": make_date("02-29")} | dict.fromkeys(invalid),
    )


def test_period_start_resolves_known_periods_and_rejects_unknown(spark):
    expected_starts = {
        "5d": "03-26",
        "2wk": "03-17",
        "1mo": "02-29",
        "2y": "2022-03-31",
        "ytd": "01-01",
        "max": "0001-01-01",
    }
    actual = (
        spark.range(1)
        .select(
            *[
                times.period_start(period, make_date("03-31"))
                for period in expected_starts
            ]
        )
        .first()
    )
    assert list(actual) == [
        make_date(date_str) for date_str in expected_starts.values()
    ]
    with pytest.raises(ValueError, match="Unknown period"):
        times.period_start("1 month", make_date("03-31"))


def test_weekdays_between_matches_brute_force_count(spark):
    dates = [
        make_date("1969-12-20") + dt.timedelta(days=offset) for offset in range(25)
    ]
    index_pairs = [(start, end) for start in range(25) for end in range(start + 1, 25)]
    date_ranges = [[dates[start], dates[end]] for start, end in index_pairs]
    actual = evaluate(
        spark, lambda bounds: times.weekdays_between(bounds[0], bounds[1]), date_ranges
    )
    assert actual == [
        sum(date.weekday() < 5 for date in dates[start + 1 : end])
        for start, end in index_pairs
    ]


def test_is_complete_json_requires_single_valid_value(spark):
    valid = ["null", " [1]\n", '"text"', "7", '{"a": 1, "a": 2}']
    invalid = [None, "", " ", "[1", "[1] x", "[1][2]", "[1],[2]", "[1]]", "[1,]"]
    invalid += ["{'a': 1}", '["\\q"]', "[NaN]", '["a\nb"]']
    assert_maps(
        spark,
        documents.is_complete_json,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )
    assert_maps(
        spark,
        lambda json_col: documents.is_complete_json(json_col, allow_nan=True),
        {"[NaN]": True},
    )


def test_extracts_only_top_level_string_fields(spark):
    string_cases = {
        '{"url": "\\u00e9 "}': "é ",
        '{"url": ""}': "",
        '{"url": "null"}': "null",
        '{"url": "5"}': "5",
    }
    null_cases = ['{"url": 5}', '{"url": null}', '{"URL": "a"}', '{"m": {"url": "a"}}']
    null_cases += ['[{"url": "a"}]', '{"url": "a"', None]
    assert_maps(
        spark,
        lambda json_col: documents.top_level_strings(json_col, "url")["url"],
        string_cases | dict.fromkeys(null_cases),
    )


def test_as_percent_matches_numpy_rounding(spark):
    probabilities = np.arange(20_001) / 20_000
    assert (
        evaluate(spark, signals.as_percent, probabilities)
        == np.round(probabilities * 100, 2).tolist()
    )


def test_predicted_label_and_confidence_band_lower_bounds_are_inclusive(spark):
    probabilities = [0.05, 0.5499, 0.55, 0.6, 0.7, NAN, None]
    assert evaluate(spark, signals.predicted_label, probabilities) == [
        0,
        0,
        1,
        1,
        1,
        None,
        None,
    ]
    assert evaluate(spark, signals.confidence_band, probabilities) == ["WEAK"] * 3 + [
        "MODERATE",
        "STRONG",
        "—",
        "—",
    ]


def test_sentiment_score_handles_direction_cost_terms_and_negation(spark):
    # These headlines are synthetic.
    expected_scores = {
        "Acme WINS export order": 1 / 2,
        "Acme raises outlook as orders climb": 2 / 3,
        "Acme halts line after weak quarter, shares slip": -3 / 4,
        "Acme cuts dividend": -1 / 2,
        "Acme cuts costs": 1 / 2,
        "Acme's losses widen": -1 / 2,
        "Acme doesn’t win approval": -2 / 3,
        "Chair says no, shares rise": 1 / 2,
        "Acme wins deal despite higher costs": 0.0,
        "Acme names a Winston Upton as chief": 0.0,
        "word " * 5_000 + "fraud": -1 / 2,
        "決算速報": 0.0,
        "?!": None,
        "": None,
        None: None,
    }
    assert_maps(spark, sentiment_score, expected_scores)
