"""Tests for CLI commands, invoked as a scheduler would: state is shared only through warehouse files."""

import uuid

import pytest

from closecall.cli import main
from tests.messy import generate_messy_tables
from tests.support import table


@pytest.fixture
def run(spark, tmp_path):
    def invoke_cli(*args):
        fresh_catalog_args = [
            f"--{layer}-layer={layer}_{uuid.uuid4().hex}"
            for layer in ("raw", "staging", "mart")
        ]
        return main(
            [*args, "--output", str(tmp_path / "warehouse"), *fresh_catalog_args]
        )

    return invoke_cli


def test_nightly_retrain_score_and_sql_end_to_end(spark, run, messy_dir, tmp_path):
    assert run("nightly", "--input", messy_dir, "--run-time", "2025-09-30T22:00") == 0
    assert run("train", "--model-version", "v2", "--run-time", "2025-09-30T23:00") == 0
    features_df = table(
        spark, "training_features", generate_messy_tables()["training_features"]
    )
    features_df.write.parquet(str(tmp_path / "landing" / "training_features"))
    assert run("stream", "score_features", "--input", str(tmp_path / "landing")) == 0

    statement = (
        "SELECT DISTINCT model_version FROM vw_predictions_with_qc WHERE n_rows > :rows"
    )
    assert (
        run(
            "sql",
            statement,
            "--parameters",
            '{"rows": 1}',
            "--save",
            str(tmp_path / "answer"),
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "answer")).collect() == [("v2",)]


def test_incremental_mart_propagates_loads_to_training_and_panels(
    spark, run, messy_dir, tmp_path
):
    def run_and_collect(*args):
        output_dir = str(tmp_path / uuid.uuid4().hex)
        assert run(*args, "--save", output_dir) == 0
        return spark.read.parquet(output_dir).collect()

    assert run("load", "--input", messy_dir) == run("update-features") == 0
    training_results = run_and_collect("train", "--run-time", "2025-09-30T22:00")
    scored_rows = [row for row in training_results if row.p_up is not None]
    # The empty symbol also has a prediction, but an empty --symbol filter selects all symbols.
    empty_symbol_card, named_card, *_ = cards = sorted(
        (row.symbol, row.p_up) for row in scored_rows
    )
    for (symbol, _), expected in (
        (named_card, [named_card]),
        (empty_symbol_card, cards),
    ):
        snapshot = run_and_collect(
            "panel", "symbol_snapshot", f"--symbol={symbol}", "--min-auc", "0.99"
        )
        assert sorted((card.symbol, card.p_up) for card in snapshot) == expected
    (kpis,) = run_and_collect("panel", "signal_kpis", "--min-auc", "0.5")
    assert kpis[:2] == (
        len(scored_rows),
        sum((row.auc or 0) >= 0.5 for row in scored_rows),
    )

    assert run("refresh", "--input", messy_dir, "--night", "2020-01-01") == 0
    assert run_and_collect("sql", "SELECT count(*) AS n FROM features_daily") == [(0,)]


def test_overlapping_loads_fail_quality_checks_and_block_training(
    run, messy_dir, capsys
):
    assert run("extract-prices", "--input", messy_dir, "--period", "max") == 0
    assert (
        run("ingest", "prices", "--input", messy_dir, "--symbols", "AAA", "0700") == 0
    )
    assert run("publish") == 0
    assert run("check", "--layers", "staging") == 0
    assert run("check") == run("train") == 1
    assert (
        "Training is blocked by unique(symbol,date) on features_daily"
        in capsys.readouterr().err
    )


@pytest.mark.parametrize(
    "command",
    [
        "adjust-splits",
        "audit",
        "calibrate",
        "load",
        "refresh --night 2025-09-30",
        "score-news",
        "train --model pooled",
        "train-sentiment",
        "update-features",
        "upsert earnings --with-history",
        "validate-bars",
    ],
)
def test_maintenance_commands_write_their_tables(run, messy_dir, tmp_path, command):
    assert run(*command.split(), "--input", messy_dir) == 0
    assert list((tmp_path / "warehouse").glob("*/*/*version*/**/*.parquet"))


def test_query_command_runs_named_query(spark, messy_dir, capsys):
    assert main(["query", "signal_kpis", "--input", messy_dir]) == 0
    assert "passing_symbols" in capsys.readouterr().out
