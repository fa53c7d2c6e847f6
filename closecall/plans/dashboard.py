"""Serve dashboard queries from the relations published by the nightly run."""

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from closecall.defaults import HISTORY_DAYS, MIN_AUC
from closecall.functions.times import utc_now
from closecall.operators import panels, serving
from closecall.operators.selection import filter_symbol, include_symbols
from closecall.sources.warehouse import MART, Warehouse

PANELS = (
    "signal_kpis",
    "signal_leaderboard",
    "symbol_universe",
    "symbol_snapshot",
    "prediction_history",
    "metric_trend",
    "recent_news",
    "recent_earnings",
)


@dataclass(frozen=True)
class Dashboard:
    """A dashboard request. Each panel is a method that reads its relations by name and returns sorted rows.

    A missing or empty ``symbol`` selects all symbols. The KPIs and the leaderboard always cover all
    symbols and are the only panels filtered by ``min_auc``. The other panels show only symbols with a
    prediction. ``days`` is the lookback window and applies only to the prediction history.
    """

    warehouse: Warehouse
    symbol: str | None = None
    today: dt.date = field(default_factory=lambda: utc_now().date())
    days: int = HISTORY_DAYS
    min_auc: float = MIN_AUC

    def _mart(self, name: str) -> DataFrame:
        return self.warehouse.scan(MART, name, with_periods=True)

    def _predicted(self, panel: DataFrame) -> DataFrame:
        predictions = filter_symbol(self._mart("ml_predictions_daily"), self.symbol)
        return include_symbols(panel, predictions.select("symbol").distinct())

    def signal_kpis(self) -> DataFrame:
        """Return the four summary KPIs."""
        return serving.signal_kpis(self._mart("vw_predictions_with_qc"), self.min_auc)

    def signal_leaderboard(self) -> DataFrame:
        """Return the signals that pass QC, highest probability first."""
        return serving.signal_leaderboard(
            self._mart("vw_predictions_with_qc"), self.min_auc
        ).orderBy("place")

    def symbol_universe(self) -> DataFrame:
        """Return the symbols that can be requested."""
        return serving.distinct_symbols(self._mart("ml_predictions_daily"))

    def symbol_snapshot(self) -> DataFrame:
        """Return the data for the symbol explorer's summary card."""
        return serving.symbol_snapshot(
            self._mart("vw_predictions_with_qc"), self.symbol
        ).orderBy("symbol")

    def prediction_history(self) -> DataFrame:
        """Return predictions from the last ``days`` days, oldest first."""
        history = panels.prediction_history(
            self._mart("ml_predictions_daily"), self.symbol, self.days, self.today
        )
        return history.orderBy("symbol", "date")

    def metric_trend(self) -> DataFrame:
        """Return the latest training metrics, oldest first."""
        trend = panels.metric_trend(self._mart("ml_model_metrics"), self.symbol)
        return self._predicted(trend).orderBy("symbol", "run_number")

    def recent_news(self) -> DataFrame:
        """Return the latest articles, newest first."""
        articles = panels.recent_news(
            self._mart("fct_news"), self.symbol, today=self.today
        )
        return self._predicted(articles).orderBy("symbol", "place")

    def recent_earnings(self) -> DataFrame:
        """Return the latest earnings records, newest first."""
        earnings = panels.recent_earnings(self._mart("fct_earnings"), self.symbol)
        return self._predicted(earnings).orderBy("symbol", "place")
