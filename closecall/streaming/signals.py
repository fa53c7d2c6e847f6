"""Streaming jobs for features, predictions and training metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from closecall.defaults import FEATURES
from closecall.models.per_symbol import score_rows
from closecall.operators.outcomes import daily_scorecard, resolved_predictions
from closecall.operators.repairs import first_change_dates
from closecall.operators.selection import union_by_name
from closecall.operators.serving import latest_metrics, predictions_with_qc
from closecall.operators.versions import (
    daily_closes,
    final_predictions,
    make_merge_function,
    newest_predictions,
    usable_bars,
)
from closecall.schemas import (
    DAILY_CLOSES,
    MODEL_METRICS,
    PREDICTIONS,
    TRAINING_FEATURES,
    select_fields,
)
from closecall.session import cached, measured, run_concurrently
from closecall.sources.warehouse import SELECT_ALL_TEMPLATE, CURRENT, Warehouse
from closecall.streaming.job import MergingJob, StreamJob, is_batch_applied
from closecall.streaming.prices import CLOSE_COLUMNS


class ScoreFeatures(StreamJob):
    """Score incoming feature rows with saved per-symbol models.

    Scoring is a stateless stream-static join with the models. Spark's file sink appends each
    micro-batch exactly once.
    """

    name = "score_features"
    inputs = {
        "training_features": select_fields(
            TRAINING_FEATURES, "symbol", "date", *FEATURES
        )
    }

    _SCHEMA = select_fields(PREDICTIONS, "symbol", "date", "p_up", "pred_label")

    def __init__(self, warehouse: Warehouse, models: DataFrame):
        super().__init__(warehouse)
        self._models = models
        warehouse.root.create(CURRENT, "scored_features")
        self._output = warehouse.root.path_of(CURRENT, "scored_features")

    def writer(self, streams: Mapping[str, DataFrame]) -> DataStreamWriter:
        scored = score_rows(streams["training_features"], self._models).select(
            self._SCHEMA.names
        )
        return scored.writeStream.format("parquet").option("path", self._output)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(self._output)


class SignalsWithQc(MergingJob):
    """Update the served signals from the prediction and metrics streams, either of which may lag.

    The state holds each symbol's latest prediction and the metrics from its latest training time.
    """

    name = "signals_with_qc"
    inputs = {"ml_predictions_daily": PREDICTIONS, "ml_model_metrics": MODEL_METRICS}

    _SCHEMA = """
        date date, symbol string, p_up double, pred_label int,
        auc double, accuracy double, n_rows bigint, model_version string
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._predictions = warehouse.keyed("newest_predictions", PREDICTIONS)
        self._metrics = warehouse.keyed("newest_metrics", MODEL_METRICS)
        self._signals = warehouse.keyed(
            "signals", self._SCHEMA, view=SELECT_ALL_TEMPLATE
        )

    def apply(self, batch_id: int, predictions: DataFrame, metrics: DataFrame) -> None:
        merge_tasks = [
            lambda: self._predictions.merge(
                predictions, make_merge_function(newest_predictions)
            )
        ]
        # Metrics rows are not deduplicated, so a replayed batch must not be merged again.
        if not is_batch_applied(self._metrics, batch_id):
            merge_tasks.append(
                lambda: self._metrics.merge(
                    metrics, make_merge_function(latest_metrics), mark=batch_id
                )
            )
        run_concurrently(self.spark, *merge_tasks)
        # The three tables are created together, so a symbol maps to the same partition in each.
        partitions = self._signals.parts_of(
            union_by_name(df.select("symbol") for df in (predictions, metrics))
        )
        signals = predictions_with_qc(
            self._predictions.read(partitions), self._metrics.read(partitions)
        )
        self._signals.rewrite(lambda existing: signals, partitions)

    def read(self) -> DataFrame:
        return self._signals.read()


class HitRates(MergingJob):
    """Incrementally update a scorecard per model version and date as predictions and closes arrive.

    The state holds final predictions and daily closes. Counts for a batch's symbols are computed with and
    without the batch, starting at the earliest date it could affect, and the delta is added to the scorecard.
    """

    name = "hit_rates"
    inputs = {
        "ml_predictions_daily": select_fields(
            PREDICTIONS, "symbol", "date", "model_version", "p_up", "inserted_at"
        ),
        "raw_prices": CLOSE_COLUMNS,
    }

    _COUNTS = ("n_resolved", "n_correct")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._final = warehouse.keyed(
            "final_predictions", self.inputs["ml_predictions_daily"], "date"
        )
        self._closes = warehouse.keyed("daily_closes", DAILY_CLOSES, "date")
        scorecard_schema = (
            "model_version string, date date, n_resolved bigint, n_correct bigint"
        )
        self._scorecard = warehouse.keyed(
            "hit_rates", scorecard_schema, view=SELECT_ALL_TEMPLATE
        )

    def apply(self, batch_id: int, predictions: DataFrame, prices: DataFrame) -> None:
        bars = usable_bars(prices)
        # Update the scorecard first: its delta is computed against the state before this batch is merged.
        if not is_batch_applied(self._scorecard, batch_id):
            self._recount(predictions, bars, batch_id)
        run_concurrently(
            self.spark,
            lambda: self._final.merge(
                predictions, make_merge_function(final_predictions)
            ),
            lambda: self._closes.merge(bars, make_merge_function(daily_closes)),
        )

    def _recount(self, predictions: DataFrame, bars: DataFrame, batch_id: int) -> None:
        def filter_from_start_date(df: DataFrame, start_dates: DataFrame) -> DataFrame:
            return (
                df.join(start_dates, "symbol")
                .where(F.col("date") >= F.col("since"))
                .drop("since")
            )

        with measured(
            first_change_dates(
                union_by_name(df.select("symbol", "date") for df in (predictions, bars))
            )
        ) as change_dates:
            final_preds, closes = (
                table.read(table.parts_of_symbols(change_dates))
                for table in (self._final, self._closes)
            )
            # A new close also resolves the prediction made on the symbol's previous close, however old that is.
            earlier_closes = closes.join(change_dates, "symbol").where(
                F.col("date") < F.col("since")
            )
            previous_close_dates = earlier_closes.groupBy("symbol").agg(
                F.max("date").alias("date")
            )
            with (
                measured(
                    first_change_dates(
                        union_by_name(
                            [previous_close_dates, change_dates.toDF("symbol", "date")]
                        )
                    )
                ) as start_dates,
                cached(filter_from_start_date(final_preds, start_dates)) as final_preds,
                cached(filter_from_start_date(closes, start_dates)) as closes,
            ):
                merged = make_merge_function(final_predictions)(
                    final_preds, predictions
                ), make_merge_function(daily_closes)(closes, bars)
                old_counts = daily_scorecard(resolved_predictions(final_preds, closes))
                retractions = old_counts.withColumns(
                    {name: -F.col(name) for name in self._COUNTS}
                )
                delta = union_by_name(
                    [retractions, daily_scorecard(resolved_predictions(*merged))]
                )
                self._scorecard.rewrite(
                    lambda existing: self._add_up(union_by_name([existing, delta])),
                    mark=batch_id,
                )

    def _add_up(self, counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("model_version", "date").agg(
            *[F.sum(name).alias(name) for name in self._COUNTS]
        )
        return totals.where(F.col("n_resolved") > 0)

    def read(self) -> DataFrame:
        return self._scorecard.read()
