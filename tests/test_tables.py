"""Table commits are atomic, and the catalog stays in sync with them."""

from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from closecall.operators.selection import max_row_per_key
from closecall.session import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
)
from closecall.sources.folders import Folder
from closecall.sources.tables import DEFAULT_BUCKETS, KeyedTable, SchemaMismatchError
from closecall.sources.warehouse import (
    SELECT_ALL_TEMPLATE,
    MART,
    RAW,
    Warehouse,
    append_with_audit_timestamp,
)
from tests.support import (
    assert_rows,
    make_datetime,
    make_date,
    list_warehouse_files,
    stop_before_commit,
    table,
)


def test_named_batch_append_is_idempotent(spark, warehouse):
    numbers_table = warehouse.table(RAW, "numbers")
    for batch_name in ("a/b: c", "a/b: c", "d"):
        numbers_table.append(spark.range(2), batch_name)
    assert numbers_table.batches() == ["a/b: c", "d"]
    assert numbers_table.read("a/b: c").count() == 2
    assert warehouse.scan(RAW, "numbers").count() == 4
    assert (
        numbers_table.append(spark.range(1)).append(spark.range(1)).read().count() == 6
    )


def test_replace_preserves_snapshot_for_existing_readers(spark, warehouse):
    numbers_table = warehouse.table(RAW, "numbers").replace(spark.range(3))
    snapshot_df = numbers_table.read()
    numbers_table.replace(snapshot_df.where("id = 1"))
    assert_rows(warehouse.scan(RAW, "numbers"), [(1,)])
    assert snapshot_df.count() == 3
    assert (
        numbers_table.reset().read().count()
        == warehouse.scan(RAW, "numbers").count()
        == 0
    )


def test_writes_one_file_per_month_sorted_by_symbol_regardless_of_input_partitions(
    spark, warehouse
):
    df = spark.range(0, 900, 1, 10).selectExpr(
        "string(id % 7) symbol", "DATE'2025-01-01' + int(id % 90) date"
    )
    stored_df = warehouse.table(MART, "features_daily").replace(df).read()
    symbols_per_file = [
        pq.ParquetFile(file.removeprefix("file:")).read()["symbol"].to_pylist()
        for file in stored_df.inputFiles()
    ]
    assert sorted(map(len, symbols_per_file)) == [280, 310, 310]
    assert all(symbols == sorted(symbols) for symbols in symbols_per_file)


@pytest.mark.parametrize("write", ["append", "replace"])
def test_uncommitted_write_is_not_visible(spark, warehouse, write):
    numbers_table = warehouse.table(RAW, "numbers").replace(spark.range(3))
    with stop_before_commit("numbers"):
        getattr(numbers_table, write)(spark.range(50))
    assert numbers_table.read().count() == warehouse.scan(RAW, "numbers").count() == 3


def test_log_table_enforces_schema_on_append(spark, warehouse):
    log_table = warehouse.table(MART, "ml_model_metrics")
    df = table(
        spark,
        "ml_model_metrics",
        [{"symbol": "A", "n_rows": 12, "model_version": "v1"}],
    )
    for mismatched_df in (
        df.drop("auc"),
        df.withColumn("extra", F.lit(1)),
        df.withColumn("n_rows", F.lit("12")),
    ):
        with pytest.raises(SchemaMismatchError):
            log_table.append(mismatched_df)
    with pytest.raises(PySparkException, match="trained_at is null"):
        log_table.append(df)
    append_with_audit_timestamp(
        log_table, df.drop("trained_at"), "trained_at", make_datetime("01-02", 22)
    )
    assert_rows(
        log_table.read(), [(make_datetime("01-02", 22), "A", None, None, 12, "v1")]
    )


def test_second_commit_to_same_name_fails(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    drafts = [folder.draft_name(), folder.draft_name()]
    for draft in drafts:
        folder.write_json(draft, draft, "owner.json")
    folder.commit(drafts[0], "final")
    with pytest.raises(FileExistsError):
        folder.commit(drafts[1], "final")
    assert folder.read_json("final", "owner.json") == drafts[0]


@pytest.fixture
def keyed(spark, tmp_path):
    df = spark.createDataFrame(
        [(make_date("01-05"), 1), (make_date("02-05"), 1), (None, 1)],
        "date date, value int",
    )
    return KeyedTable(spark, tmp_path, df.schema, "date", "month").replace(
        df, mark="first"
    )


def test_merge_rewrites_only_affected_partitions(spark, keyed):
    unaffected_files = keyed.read(
        keyed.parts_of(keyed.read().where("date IS DISTINCT FROM '2024-02-05'"))
    ).inputFiles()
    updates_df = spark.createDataFrame(
        [(make_date("02-05"), 2), (make_date("03-05"), 2)], keyed.schema
    )
    keyed.merge(
        updates_df,
        lambda existing_df, new_df: max_row_per_key(
            existing_df.union(new_df), ["date"], ["value"]
        ),
    )
    assert_rows(
        keyed.read(),
        [
            (make_date("01-05"), 1),
            (make_date("02-05"), 2),
            (make_date("03-05"), 2),
            (None, 1),
        ],
    )
    assert set(unaffected_files) < set(keyed.read().inputFiles())
    assert keyed.mark == "first"


def test_single_row_merge_rewrites_one_month_of_one_bucket_and_updates_catalog(
    spark, warehouse
):
    columns = (
        "string(id % 200) AS symbol",
        "date_add('2024-01-01', int(id / 200)) AS date",
        "0 AS value",
    )
    df = spark.range(200 * 90).selectExpr(*columns)
    keyed_table = warehouse.keyed(
        "merged", df.schema, "date", SELECT_ALL_TEMPLATE
    ).replace(df)
    initial_files = set(keyed_table.read().inputFiles())
    update_df = df.where("symbol = '7' AND date = '2024-02-10'").withColumn(
        "value", F.lit(1)
    )
    keyed_table.merge(
        update_df,
        lambda existing_df, new_df: max_row_per_key(
            existing_df.union(new_df), ["symbol", "date"], ["value"]
        ),
    )

    rewritten_df = spark.read.parquet(
        *set(keyed_table.read().inputFiles()) - initial_files
    )
    assert keyed_table.parts_of(rewritten_df) == keyed_table.parts_of(update_df)
    assert rewritten_df.count() < 1.5 * 200 * 29 / DEFAULT_BUCKETS
    assert_rows(
        warehouse.query("SELECT count(*), sum(value) FROM merged"), [(200 * 90, 1)]
    )


def test_rewrite_can_empty_target_partitions_but_rejects_rows_outside_them(keyed):
    january_partitions = keyed.parts_of(keyed.read().where("month(date) = 1"))
    with pytest.raises(ValueError, match="outside its parts"):
        keyed.rewrite(lambda existing_df: keyed.read(), january_partitions)
    keyed.rewrite(lambda existing_df: existing_df.limit(0), january_partitions)
    assert_rows(keyed.read(), [(make_date("02-05"), 1), (None, 1)])


def test_superseded_folders_contain_exactly_the_unreferenced_files(spark, warehouse):
    df = spark.createDataFrame(
        [(make_date("01-05"),), (make_date("07-05"),)], "date date"
    )
    plain_table = warehouse.table(RAW, "plain").replace(df).replace(df).append(df)
    keyed_table = warehouse.keyed("merged", df.schema, "date").replace(df).replace(df)
    keyed_table.merge(
        df.where("month(date) = 7"),
        lambda existing_df, new_df: existing_df.union(new_df),
    )

    superseded_dirs = tuple(
        folder.removeprefix("file:") + "/" for folder in warehouse.superseded()
    )
    all_files = [
        str(path)
        for path in list_warehouse_files(warehouse)
        if path.suffix == ".parquet"
    ]
    active_files = {
        path.removeprefix("file://")
        for stored_table in (plain_table, keyed_table)
        for path in stored_table.read().inputFiles()
    }
    assert (
        {path for path in all_files if not path.startswith(superseded_dirs)}
        == active_files
        < set(all_files)
    )


def test_reopened_keyed_table_keeps_original_partition_granularity(
    spark, tmp_path, keyed
):
    reopened_table = KeyedTable(spark, tmp_path, keyed.schema, "date", "year")
    assert len(reopened_table.parts_of(reopened_table.read())) == 3


def test_shared_mart_name_resolves_to_last_written_table_in_every_session(
    spark, warehouse
):
    plain_table = warehouse.table(MART, "shared")
    keyed_table = warehouse.keyed("shared", "id bigint", view=SELECT_ALL_TEMPLATE)
    for row_count, target_table in enumerate(
        (plain_table, keyed_table, plain_table), 1
    ):
        target_table.replace(spark.range(row_count))
        reopened_warehouse = Warehouse(
            spark,
            warehouse.root.path,
            *[f"{name}_{row_count}" for name in warehouse.databases.values()],
        )
        reopened_warehouse.publish_stored_tables()
        assert (
            warehouse.scan(MART, "shared").count()
            == reopened_warehouse.scan(MART, "shared").count()
            == row_count
        )


def test_warehouse_trims_layer_names_and_allows_special_characters_in_root(
    spark, tmp_path
):
    warehouse = Warehouse(
        spark, tmp_path / "it's 100% here", raw="  landing_zone ", staging=" "
    )
    assert warehouse.databases == {
        "raw": "landing_zone",
        "staging": "staging",
        "mart": "mart",
    }
    for row_count in (1, 2):
        warehouse.table(RAW, "numbers").replace(spark.range(row_count))
        assert spark.table("landing_zone.numbers").count() == row_count


def test_scratch_path_is_under_session_shared_dir(spark):
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or get_shared_dir(spark)
    assert new_scratch_path(spark, "work").startswith(shared_dir)


def test_cluster_without_shared_dir_raises():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(session)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
