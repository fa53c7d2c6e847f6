"""Business constants shared by all jobs. Operators use them as parameter defaults."""

# Provider requests: lookback period of each nightly extract.
PRICE_PERIOD = "1mo"
NEWS_DAYS_BACK = 30

# Feature window sizes, in rows rather than calendar days.
LONG_RETURN_BARS = 5
VOLATILITY_BARS = 20
NEWS_ROLLING_DAYS = 3

# Feature columns, in model input order, and the label column.
FEATURES = ("ret_d1", "ret_5d", "vol_20d", "articles_1d", "articles_3d", "surprise_pct")
LABEL = "label_up_next_day"

# Training.
LOOKBACK_DAYS = 730
MIN_ROWS = 12
TRAIN_FRACTION = 0.9
MAX_ITERATIONS = 500
MODEL_VERSION = "v1"

# Signals: thresholds for an "up" prediction, the confidence bands and the model quality filter.
UP_THRESHOLD = 0.55
MODERATE_FROM = 0.60
STRONG_FROM = 0.70
MIN_AUC = 0.65

# Dashboard panels.
HISTORY_DAYS = 180
METRIC_ROWS = 300
NEWS_PANEL_DAYS = 60
NEWS_PANEL_ROWS = 200
EARNINGS_QUARTERS = 8
EARNINGS_ROWS_PER_QUARTER = 20
