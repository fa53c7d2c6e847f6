"""Lexicon-based sentiment scoring for English business headlines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from closecall.functions.columns import ColumnOrName, bind_once

# Words whose polarity does not depend on the subject.
POSITIVE_WORDS = """
    approval approved awarded beat beats breakthrough buyback completes launches outperforms profitable
    rebound rebounds recovers revives secures strong success tops upbeat upgraded upgrades win wins won
""".split()
NEGATIVE_WORDS = """
    bankruptcy breach default delay delayed delays downgrade downgraded downgrades fails fined fraud halt halted
    halts lawsuit layoffs miss missed misses probe recall recalls scandal sued suspends warning warns weak
""".split()

# Directional words. Up is positive and down is negative, except next to an inverse metric such as cost or debt.
UP_WORDS = """
    boosts climb climbs expands gain gains grow grows growth higher jump jumps lifts raised raises rallies
    rise rises rising rose soar soars surge surges up widen widens
""".split()
DOWN_WORDS = """
    cut cuts decline declines down drop drops fall falling falls fell lower lowers narrow narrows plunge
    plunges reduces sink sinks slashes slip slips slump slumps tumble tumbles
""".split()
INVERSE_METRIC_WORDS = "cost costs debt deficit expenses loss losses risk risks".split()

# Negations flip the polarity of a sentiment word within the next two tokens.
NEGATIONS = "no not never without denies avoids won't doesn't didn't isn't".split()

# Matches a word or a clause delimiter. A delimiter ends the scope of a negation or inverse metric.
_TOKEN = r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?|[,;:.!?]"
_CLAUSE_DELIMITERS = list(",;:.!?")


def _score_token(tokens: Column, token: Column, index: Column) -> Column:
    prev_token, prev2_token, next_token = (
        F.get(tokens, index + offset) for offset in (-1, -2, 1)
    )
    up_polarity = F.when(
        prev_token.isin(INVERSE_METRIC_WORDS) | next_token.isin(INVERSE_METRIC_WORDS),
        -1,
    ).otherwise(1)
    is_negated = prev_token.isin(NEGATIONS) | (
        prev2_token.isin(NEGATIONS) & ~prev_token.isin(_CLAUSE_DELIMITERS)
    )
    polarity = (
        F.when(token.isin(POSITIVE_WORDS), 1)
        .when(token.isin(NEGATIVE_WORDS), -1)
        .when(token.isin(UP_WORDS), up_polarity)
        .when(token.isin(DOWN_WORDS), -up_polarity)
    )
    return polarity * F.when(is_negated, -1).otherwise(1)


def sentiment_score(headline: ColumnOrName) -> Column:
    """Score a headline from its word counts as ``(positive - negative) / (positive + negative + 1)``.

    The score is strictly between -1 and 1, and its magnitude grows as more words agree. It is 0 if
    the headline has no sentiment words and null if it has no words at all.
    """

    def aggregate_scores(scores: Column) -> Column:
        return F.aggregate(scores, F.lit(0), lambda acc, x: acc + x) / (
            F.array_size(scores) + 1
        )

    def score_tokens(tokens: Column) -> Column:
        scores = F.array_compact(
            F.transform(tokens, lambda token, index: _score_token(tokens, token, index))
        )
        return F.when(
            F.exists(tokens, lambda token: ~token.isin(_CLAUSE_DELIMITERS)),
            bind_once(scores, aggregate_scores),
        )

    text = F.replace(F.lower(headline), F.lit("’"), F.lit("'"))
    return bind_once(F.regexp_extract_all(text, F.lit(_TOKEN), 0), score_tokens)
