"""Headline sentiment per article, and per symbol and day as a model feature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.functions.columns import all_not_null
from closecall.functions.numeric import finite
from closecall.functions.sentiment import sentiment_score
from closecall.functions.times import date_of
from closecall.operators.skew import join_summary
from closecall.operators.versions import ARTICLE_KEY


def scored_articles(news: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Deduplicate the articles that have a symbol and publication time, and fill in their ``sentiment``.

    Existing scores are kept. The rest come from ``scores`` by headline, or from the lexicon if it is None.
    """
    valid_news = news.where(all_not_null("symbol", "published_at"))
    articles = valid_news.groupBy(*ARTICLE_KEY).agg(
        F.max(finite("sentiment")).alias("supplied")
    )
    if scores is None:
        scored = articles.withColumn("sentiment", sentiment_score("headline"))
    else:
        scored = join_summary(articles, scores, "headline", "left")
    return scored.select(
        *ARTICLE_KEY, F.coalesce("supplied", "sentiment").alias("sentiment")
    )


def daily_sentiment(articles: DataFrame) -> DataFrame:
    """Compute mean sentiment and positive and negative counts of ``scored_articles`` per symbol and publication date."""
    return articles.groupBy("symbol", date_of("published_at").alias("date")).agg(
        F.count("*").alias("n_articles"),
        F.count("sentiment").alias("n_scored"),
        F.count_if(F.col("sentiment") > 0).alias("n_positive"),
        F.count_if(F.col("sentiment") < 0).alias("n_negative"),
        F.avg("sentiment").alias("mean_sentiment"),
    )
