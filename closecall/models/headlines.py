"""Multinomial naive Bayes sentiment classifier trained on reader-labelled headlines.

The model is a DataFrame with one row per word, so neither fitting nor scoring collects data to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.functions.numeric import sum_where
from closecall.operators.selection import max_row_per_key

CLASSES = {"negative": -1, "neutral": 0, "positive": 1}
SENTIMENT_THRESHOLD = 0.5

# Sentinel token appended once to every headline, so its model row holds the class prior.
_PRIOR_TOKEN = ""


def latest_headline_labels(labels: DataFrame) -> DataFrame:
    """Return the latest valid label for each headline, matched by exact text."""
    valid_labels = labels.where(
        F.col("label").isin(*CLASSES.values()) & (F.col("headline") != "")
    )
    return max_row_per_key(valid_labels, ["headline"], ["labelled_at", "label_id"])


def _tokenize_headlines(headlines: DataFrame) -> DataFrame:
    tokens = F.array_append(
        F.regexp_extract_all("headline", F.lit("[A-Za-z]+"), 0), _PRIOR_TOKEN
    )
    return headlines.withColumn("word", F.explode(tokens)).withColumn(
        "word", F.lower("word")
    )


def fit_headline_model(labels: DataFrame) -> DataFrame:
    """Return each ``word`` with its Laplace-smoothed log probability per class, or null for an unseen class."""
    word_label_counts = _tokenize_headlines(labels).groupBy("word", "label").count()
    counts = word_label_counts.groupBy("word").agg(
        *[
            sum_where(F.col("label") == label, "count").alias(name)
            for name, label in CLASSES.items()
        ]
    )
    smoothed_totals = F.struct(
        *[F.sum(F.col(name) + 1).alias(name) for name in CLASSES]
    )
    totals = counts.where(F.col("word") != _PRIOR_TOKEN).agg(smoothed_totals).scalar()

    def log_probability(name: str) -> Column:
        probability = F.when(F.col("word") == _PRIOR_TOKEN, F.col(name)).otherwise(
            (F.col(name) + 1) / F.col("totals")[name]
        )
        return F.log(probability).alias(name)

    return counts.withColumn("totals", totals).select(
        "word", *map(log_probability, CLASSES)
    )


def score_headlines(df: DataFrame, model: DataFrame) -> DataFrame:
    """Return each distinct ``headline`` with its ``sentiment`` from -1 to 1 and the resulting ``pred_label``.

    Sentiment is P(positive) - P(negative), with its magnitude raised to at least ``SENTIMENT_THRESHOLD``
    if either is the most likely class. Out-of-vocabulary words are ignored, and an empty model gives 0.
    """
    words = _tokenize_headlines(df.select("headline").dropna().distinct()).join(
        model, "word", "left"
    )
    n_in_vocab = F.count(F.coalesce(*CLASSES))
    log_scores = words.groupBy("headline").agg(
        *[
            F.when(F.count(name) == n_in_vocab, F.sum(name)).alias(name)
            for name in CLASSES
        ]
    )
    negative, neutral, positive = (
        F.coalesce(F.exp(F.col(name) - F.greatest(*CLASSES)), F.lit(0.0))
        for name in CLASSES
    )
    margin = F.coalesce(
        F.try_divide(positive - negative, negative + neutral + positive), F.lit(0.0)
    )
    min_magnitude = F.when(
        F.greatest(positive, negative) > neutral, SENTIMENT_THRESHOLD
    ).otherwise(0.0)
    scored_df = log_scores.select(
        "headline",
        (F.signum(margin) * F.greatest(F.abs(margin), min_magnitude)).alias(
            "sentiment"
        ),
    )
    pred_label = F.when(
        F.abs("sentiment") >= SENTIMENT_THRESHOLD, F.signum("sentiment").cast("int")
    ).otherwise(0)
    return scored_df.withColumn("pred_label", pred_label)
