"""Daily market signals on Spark.

Prices, news and earnings are loaded into raw tables and transformed into a validated feature mart, which
is used to train one next-day direction model per symbol. Predictions are served with model quality metrics.
"""

__version__ = "0.1.0"
