"""DuckDB SQL for the training input. Fitted models are tested against an independent solver instead."""

from closecall.defaults import FEATURES
from closecall.queries.shared_sql import finite_or_null

LATEST_FEATURE_DATE = "SELECT max(date) AS latest_date FROM training_features"
LATEST_CROSS_SECTION = (
    f"SELECT * FROM training_features WHERE date = ({LATEST_FEATURE_DATE})"
)
TRAINING_WINDOW = (
    f"SELECT * FROM training_features WHERE ({LATEST_FEATURE_DATE}) - date <= 730"
)

_FILLED_FEATURES = ", ".join(
    f"coalesce({finite_or_null(name + '::DOUBLE')}, 0) AS {name}" for name in FEATURES
)
TRAINING_MATRIX = f"""
    SELECT date, symbol, {_FILLED_FEATURES}, label_up_next_day
    FROM ({TRAINING_WINDOW}) WHERE label_up_next_day IN (0, 1)
"""

CLASS_PROFILES = f"""
    SELECT symbol, count(*) AS n_rows, sum(label_up_next_day)::BIGINT AS n_up,
           count(DISTINCT label_up_next_day) = 2 AS both_classes
    FROM ({TRAINING_MATRIX}) GROUP BY symbol
"""

SYMBOL_ELIGIBILITY = f"""
    SELECT symbol, coalesce(p.n_rows, 0) AS n_rows, coalesce(p.n_up, 0) AS n_up, p.both_classes IS TRUE AS both_classes,
           CASE WHEN coalesce(p.n_rows, 0) < 12 THEN 'too_few_rows' WHEN p.both_classes THEN 'eligible'
                ELSE 'one_class' END AS status,
           symbol IN (SELECT symbol FROM ({LATEST_CROSS_SECTION})) AS on_latest_date
    FROM (SELECT DISTINCT symbol FROM training_features) LEFT JOIN ({CLASS_PROFILES}) AS p USING (symbol)
"""

WEIGHTED_SPLIT = f"""
    WITH placed AS (
        SELECT symbol, date, label_up_next_day,
               row_number() OVER (PARTITION BY symbol ORDER BY date) <= n_rows * 9 // 10 AS early
        FROM ({TRAINING_MATRIX}) JOIN ({CLASS_PROFILES}) USING (symbol) WHERE n_rows >= 12 AND both_classes
    ), sided AS (
        SELECT *, early OR count(DISTINCT label_up_next_day) FILTER (early) OVER (PARTITION BY symbol) = 1 AS trains
        FROM placed
    )
    SELECT symbol, date, label_up_next_day, CASE WHEN trains THEN 'train' ELSE 'test' END AS split,
           CASE WHEN trains THEN count(*) OVER (PARTITION BY symbol, trains)
                / (2 * count(*) OVER (PARTITION BY symbol, trains, label_up_next_day)) END AS weight
    FROM sided
"""

CLASS_WEIGHTS = f"""
    SELECT symbol, label_up_next_day, weight, count(*) AS n_rows
    FROM ({WEIGHTED_SPLIT}) WHERE split = 'train' GROUP BY ALL
"""
