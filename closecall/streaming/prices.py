"""Streaming jobs over price responses and stored bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.defaults import LONG_RETURN_BARS, VOLATILITY_BARS
from closecall.functions.columns import all_not_null
from closecall.functions.numeric import total
from closecall.functions.times import date_of, epoch_to_date
from closecall.operators.facts import symbol_date_window, with_price_features
from closecall.operators.responses import PRICES
from closecall.operators.selection import (
    exclude_symbols,
    include_symbols,
    union_by_name,
    top_per_key,
)
from closecall.operators.versions import BAR_KEY, daily_closes
from closecall.plans.upsert import UpsertTable
from closecall.schemas import RAW_PRICES, RESPONSES, select_fields
from closecall.session import measured
from closecall.sources.warehouse import SELECT_ALL_TEMPLATE, Warehouse
from closecall.streaming.job import MergingJob, is_batch_applied

CLOSE_COLUMNS = select_fields(RAW_PRICES, "symbol", "ts", "close", "load_ts")


class IngestPrices(MergingJob):
    """Ingest price responses as they land, upserting the latest version of each bar."""

    name = "ingest_prices"
    inputs = {"price_payloads": RESPONSES}

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._bars = UpsertTable(warehouse, PRICES)

    def apply(self, batch_id: int, responses_df: DataFrame) -> None:
        self._bars.merge_responses(responses_df, self.batch_name(batch_id))

    def read(self) -> DataFrame:
        return self._bars.read()


class PriceFeatures(MergingJob):
    """Incrementally update each symbol's latest close, returns and volatility.

    Closes are updated but never deleted, so dates older than a symbol's latest 21 can't affect the
    result. Those 21 closes are the only state needed and are stored in the symbol's row.
    """

    name = "price_features"
    inputs = {"raw_prices": CLOSE_COLUMNS}

    _SCHEMA = """
        symbol string, date date, close double, ret_d1 double, ret_5d double, vol_20d double,
        recent array<struct<ts: bigint, close: double, load_ts: timestamp_ntz>>
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        view_sql = "SELECT * EXCEPT (recent) FROM {rows}"
        self._latest = warehouse.keyed(
            "latest_price_features", self._SCHEMA, view=view_sql
        )

    def apply(self, batch_id: int, bars_df: DataFrame) -> None:
        with measured(bars_df.select("symbol").distinct()) as symbols_df:

            def upsert_features(df: DataFrame) -> DataFrame:
                return exclude_symbols(df, symbols_df).unionByName(
                    self._advance(include_symbols(df, symbols_df), bars_df)
                )

            self._latest.rewrite(upsert_features, self._latest.parts_of(symbols_df))

    @staticmethod
    def _advance(existing_df: DataFrame, bars_df: DataFrame) -> DataFrame:
        closes_df = daily_closes(
            existing_df.select("symbol", F.inline("recent")).unionByName(bars_df)
        )
        recent_df = top_per_key(
            closes_df,
            ["symbol"],
            [F.desc("date")],
            max(VOLATILITY_BARS, LONG_RETURN_BARS) + 1,
        )
        features_by_symbol = with_price_features(
            recent_df, symbol_date_window()
        ).groupBy("symbol")
        return features_by_symbol.agg(
            F.max(F.struct("date", "close", "ret_d1", "ret_5d", "vol_20d")).alias(
                "latest"
            ),
            F.collect_list(F.struct("ts", "close", "load_ts")).alias("recent"),
        ).select("symbol", "latest.*", "recent")

    def read(self) -> DataFrame:
        return self._latest.read().drop("recent")


class QualityMonitor(MergingJob):
    """Count null and duplicate bar keys per load date as price loads arrive.

    A bar's earliest load is treated as the original. If an earlier load arrives late, the previous
    original is reclassified as a duplicate on its own load date.
    """

    name = "quality_monitor"
    inputs = {"raw_prices": select_fields(RAW_PRICES, "symbol", "ts", "load_ts")}

    _COUNTS = ("n_rows", "null_symbols", "null_times", "repeated_rows")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        counts_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
        self._report = warehouse.keyed(
            "price_load_quality",
            f"load_date date, {counts_ddl}",
            view=SELECT_ALL_TEMPLATE,
        )
        originals_ddl = "symbol string, ts bigint, load_date date"
        self._originals = warehouse.keyed(
            "bar_originals", originals_ddl, epoch_to_date("ts")
        )

    def apply(self, batch_id: int, bars_df: DataFrame) -> None:
        bars_df = bars_df.select(*BAR_KEY, date_of("load_ts").alias("load_date"))
        partitions = self._originals.parts_of(bars_df)
        # Update the report first: its deltas are computed against the originals from before this batch.
        if not is_batch_applied(self._report, batch_id):
            self._report.merge(
                self._changes(bars_df, self._originals.read(partitions)),
                self._add_up,
                mark=batch_id,
            )
        self._originals.rewrite(
            lambda existing_df: self._earliest(existing_df.unionByName(bars_df)),
            partitions,
        )

    @staticmethod
    def _earliest(bars_df: DataFrame) -> DataFrame:
        return (
            bars_df.where(all_not_null(*BAR_KEY))
            .groupBy(*BAR_KEY)
            .agg(F.min("load_date").alias("load_date"))
        )

    def _changes(self, bars_df: DataFrame, originals_df: DataFrame) -> DataFrame:
        """Compute the batch's count deltas per load date.

        Count every row with a non-null key as a duplicate, then subtract one for each key's earliest load
        in the batch. If the key already has an original, add one on the later of the two load dates.
        """
        batch_counts_df = bars_df.groupBy("load_date").agg(
            F.count("*").alias("n_rows"),
            F.count_if(~all_not_null("symbol")).alias("null_symbols"),
            F.count_if(~all_not_null("ts")).alias("null_times"),
            F.count_if(all_not_null(*BAR_KEY)).alias("repeated_rows"),
        )
        candidates_df = self._earliest(bars_df).join(
            originals_df.withColumnRenamed("load_date", "known"), list(BAR_KEY), "left"
        )
        duplicate_date = F.when(all_not_null("known"), F.greatest("load_date", "known"))
        adjustments = F.stack(
            F.lit(2), "load_date", F.lit(-1), duplicate_date, F.lit(1)
        ).alias("load_date", "repeated_rows")
        return union_by_name(
            [
                batch_counts_df,
                candidates_df.select(adjustments).where(all_not_null("load_date")),
            ]
        )

    def _add_up(self, existing_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        return (
            union_by_name([existing_df, deltas_df])
            .groupBy("load_date")
            .agg(*[total(name).alias(name) for name in self._COUNTS])
        )

    def read(self) -> DataFrame:
        return self._report.read()
