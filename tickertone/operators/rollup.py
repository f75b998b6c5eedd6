"""Aggregations of the scored post history by ticker and day.

The history is append-only: a post fetched by multiple runs is stored once per run. The default rollup counts such a
post once in ``posts`` but includes every stored row in the sums and means.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickertone.functions.scores import SENTIMENT_THRESHOLD, mean_score, tone
from tickertone.functions.text import normalize_ticker
from tickertone.functions.times import month_start, post_date
from tickertone.operators.groups import max_row_per_group

TICKER_DAY_KEY = ["ticker", "post_date"]

# Map each rollup column to its source column in the history. Engagement is summed and polarity is averaged.
ENGAGEMENT_COLUMNS = {
    "upvotes": "upvote",
    "downvotes": "downvote",
    "comments": "comments",
}
POLARITY_COLUMNS = {"negative": "neg", "positive": "pos", "compound": "compound"}

_LATEST_ROW_ORDER = (
    "saved_dt_utc",
    "created_utc",
    "compound",
    "upvote",
    "downvote",
    "comments",
    "neg",
    "pos",
)

_BREAKDOWN_COLUMNS = ("ticker", "post_month", "subreddit")
_BREAKDOWN_LEVELS = {
    "detail": ("ticker", "post_month", "subreddit"),
    "ticker_month": ("ticker", "post_month"),
    "ticker": ("ticker",),
    "forum": ("subreddit",),
    "total": (),
}


def with_ticker_day(scored: DataFrame) -> DataFrame:
    """Add the grouping keys ``ticker`` (an unnormalised copy of ``stock``) and ``post_date``."""
    return scored.withColumns({"ticker": F.col("stock"), "post_date": post_date()})


def current_posts(
    scored: DataFrame, tiebreakers: Sequence[str] = ("created_utc", "compound")
) -> DataFrame:
    """Return the latest row for each normalised ``ticker`` and post, with ``post_date`` added.

    Ties between rows from the same run are broken by the ``tiebreakers`` columns, in descending order.
    """
    keyed_posts = scored.withColumns(
        {"ticker": normalize_ticker("stock"), "post_date": post_date()}
    )
    return max_row_per_group(
        keyed_posts, ["post_id", "ticker"], ["saved_dt_utc", *tiebreakers]
    )


def daily_tone(scored: DataFrame) -> DataFrame:
    """Deduplicate posts and compute ``posts``, ``upvotes`` and mean ``compound`` per normalised ticker and day."""
    return (
        current_posts(scored, ["created_utc", "compound", "upvote"])
        .groupBy(TICKER_DAY_KEY)
        .agg(
            F.count("*").alias("posts"),
            F.sum("upvote").alias("upvotes"),
            mean_score("compound").alias("compound"),
        )
    )


def daily_post_count(scored: DataFrame) -> DataFrame:
    """Count distinct posts per ticker and day."""
    return _group_by_ticker_day(scored).agg(_post_count_agg())


def daily_engagement(scored: DataFrame) -> DataFrame:
    """Sum votes and comments per ticker and day."""
    return _group_by_ticker_day(scored).agg(*_engagement_aggs())


def daily_polarity(scored: DataFrame) -> DataFrame:
    """Average the negative, positive and compound sentiment scores per ticker and day."""
    return _group_by_ticker_day(scored).agg(*_polarity_aggs())


def daily_sentiment(
    scored: DataFrame, latest_only: bool = False, extra_measures: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate post count, engagement and sentiment per ticker and day.

    If ``latest_only`` is set, first deduplicate to the latest row per stock and post.
    """
    if latest_only:
        return daily_sentiment_of_distinct_posts(
            _get_latest_rows(scored), *extra_measures
        )
    return _group_by_ticker_day(scored).agg(
        _post_count_agg(), *_engagement_aggs(), *_polarity_aggs(), *extra_measures
    )


def daily_sentiment_of_distinct_posts(
    scored: DataFrame, *extra_measures: Column
) -> DataFrame:
    """Compute :func:`daily_sentiment` for input that is already unique by stock and post, saving one shuffle."""
    return _group_by_ticker_day(scored).agg(
        F.count("*").alias("posts"),
        *_engagement_aggs(),
        *_polarity_aggs(),
        *extra_measures
    )


def latest_daily_sentiment(scored: DataFrame) -> DataFrame:
    """Build the daily rollup from each post's latest row, adding upvote-weighted sentiment and the source row count."""
    weight = 1.0 + F.greatest("upvote", F.lit(0))
    return daily_sentiment_of_distinct_posts(
        _get_latest_rows(scored),
        (F.sum(weight * F.col("compound")) / F.sum(weight)).alias("weighted_compound"),
        F.sum("stored_rows").alias("stored_rows"),
    )


def order_daily(daily: DataFrame) -> DataFrame:
    """Sort a rollup by ticker and date, with nulls last to match the usual SQL database ordering."""
    return daily.orderBy([F.asc_nulls_last(name) for name in TICKER_DAY_KEY])


def summarize_score_changes(rescored: DataFrame) -> DataFrame:
    """Compare ``compound`` with ``previous_compound`` per ticker and day."""
    return _group_by_ticker_day(rescored).agg(
        F.count("*").alias("row_count"),
        mean_score("previous_compound").alias("old_compound"),
        mean_score("compound").alias("new_compound"),
        F.count_if(tone("previous_compound") != tone("compound")).alias("changed_rows"),
    )


def aggregate_by_forum_and_month(scored: DataFrame) -> DataFrame:
    """Aggregate posts, authors and sentiment by ticker, month and forum, with subtotals identified by ``level``."""
    posts = current_posts(
        scored, ["created_utc", "compound", "author_name", "subreddit"]
    )
    level = F.coalesce(
        *(
            F.when(F.grouping_id() == _grouping_id(columns), name)
            for name, columns in _BREAKDOWN_LEVELS.items()
        )
    )
    measures = {
        "posts": F.count("*"),
        "authors": F.count_distinct("author_name"),
        "bullish": F.count_if(F.col("compound") >= SENTIMENT_THRESHOLD),
        "bearish": F.count_if(F.col("compound") <= -SENTIMENT_THRESHOLD),
        "compound": mean_score("compound"),
    }
    return (
        posts.withColumn("post_month", month_start("created_utc"))
        .groupingSets(list(_BREAKDOWN_LEVELS.values()), *_BREAKDOWN_COLUMNS)
        .agg(
            level.alias("level"),
            *(measure.alias(name) for name, measure in measures.items())
        )
        .select("level", *_BREAKDOWN_COLUMNS, *measures)
    )


def _grouping_id(grouping_set: Sequence[str]) -> int:
    """Return Spark's ``grouping_id`` bitmask for a grouping set, with a bit set for each rolled-up column."""
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(_BREAKDOWN_COLUMNS))
        if name not in grouping_set
    )


def _get_latest_rows(scored: DataFrame) -> DataFrame:
    return (
        scored.groupBy("post_id", "stock")
        .agg(
            F.max(F.struct(*_LATEST_ROW_ORDER)).alias("newest"),
            F.count("*").alias("stored_rows"),
        )
        .select("stock", "newest.*", "stored_rows")
    )


def _group_by_ticker_day(scored: DataFrame) -> GroupedData:
    return with_ticker_day(scored).groupBy(TICKER_DAY_KEY)


def _post_count_agg() -> Column:
    return F.count_distinct("post_id").alias("posts")


def _engagement_aggs() -> list[Column]:
    return [F.sum(source).alias(name) for name, source in ENGAGEMENT_COLUMNS.items()]


def _polarity_aggs() -> list[Column]:
    return [mean_score(source).alias(name) for name, source in POLARITY_COLUMNS.items()]
