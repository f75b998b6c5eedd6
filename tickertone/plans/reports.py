"""Reports over the scored post history."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import authors, rollup, trends
from tickertone.plans.shared import read_history, read_scored
from tickertone.sources.sinks import refresh_table
from tickertone.sources.warehouse import Warehouse


def daily_sentiment_latest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate daily sentiment over deduplicated posts, including the row count before deduplication."""
    return rollup.latest_daily_sentiment(read_scored(spark, data_dir, warehouse_dir))


def sentiment_by_forum_and_month(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count bullish and bearish posts by ticker, month and forum, with subtotals."""
    return rollup.aggregate_by_forum_and_month(
        read_scored(spark, data_dir, warehouse_dir)
    )


def rolling_sentiment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare rolling seven-day sentiment with the previous seven days, per ticker and date."""
    return trends.compute_rolling_sentiment(read_scored(spark, data_dir, warehouse_dir))


def mention_spikes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect days when a ticker's post count is far above its trailing four-week baseline."""
    return trends.detect_mention_spikes(read_scored(spark, data_dir, warehouse_dir))


def trending_tickers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each week's top ten tickers by post count."""
    return trends.rank_weekly_tickers(read_scored(spark, data_dir, warehouse_dir))


def engagement_growth(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute upvote and comment growth for each post fetched more than once."""
    return trends.compute_engagement_growth(
        read_history(spark, data_dir, warehouse_dir)
    )


def smoothed_sentiment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each ticker's exponentially smoothed daily sentiment level and trend."""
    return trends.smooth_daily_sentiment(read_scored(spark, data_dir, warehouse_dir))


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate sentiment and vote quantiles per stock, since means alone do not show the distribution."""
    return trends.compute_score_quantiles(read_scored(spark, data_dir, warehouse_dir))


def author_concentration(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure how concentrated each ticker's posts are among a few authors."""
    return authors.compute_author_concentration(
        read_scored(spark, data_dir, warehouse_dir)
    )


def promotion_bursts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find titles posted by three or more authors on the same day, a sign of coordinated promotion."""
    return authors.find_cross_author_duplicate_titles(
        read_history(spark, data_dir, warehouse_dir)
    )


def approx_author_reach(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily author sketches per stock and use them to estimate weekly and overall distinct authors."""
    sketches = authors.build_daily_author_sketches(
        read_history(spark, data_dir, warehouse_dir)
    )
    return authors.estimate_distinct_authors(
        refresh_table(
            sketches, Warehouse(spark, warehouse_dir).table("author_sketches")
        )
    )
