"""Data quality checks and audits for pipeline inputs and outputs."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.times import epoch_to_timestamp, post_date
from tickertone.operators.posts import (
    INT_RANGE,
    RAW_COUNTERS,
    drop_stickied,
    has_valid_counters,
    union_batches,
)
from tickertone.operators.search import top_posts_per_ticker
from tickertone.operators.watchlist import distinct_tickers
from tickertone.session import materialize
from tickertone.settings import DEFAULT_POST_LIMIT
from tickertone.sources.dumps import LINE_STATUSES

log = logging.getLogger(__name__)

# A post counts as late if it is first stored more than this many hours after it was created.
LATE_AFTER_HOURS = 48


class EmptyTableError(RuntimeError):
    """Raised when a strict quality check finds an empty table."""


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``passed`` (true if non-empty) for each table."""
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return union_batches(*counts).withColumn("passed", F.col("row_count") > 0)


def check_non_empty(df: DataFrame, table_name: str, strict: bool = False) -> bool:
    """Log and return whether a table has rows. If ``strict``, raise :class:`EmptyTableError` when it is empty."""
    if not df.isEmpty():
        log.info("quality check passed: %s has rows", table_name)
        return True
    if strict:
        raise EmptyTableError(f"{table_name} has no rows")
    log.error("quality check failed: %s has no rows", table_name)
    return False


def post_validation_errors() -> Column:
    """Return an array with the names of the validation checks that a fetched post fails."""
    min_counter = F.least(*RAW_COUNTERS)
    max_counter = F.greatest(*RAW_COUNTERS)
    checks = {
        "null_counter": F.greatest(*map(F.isnull, RAW_COUNTERS)),
        "counter_overflow": (min_counter < INT_RANGE[0]) | (max_counter > INT_RANGE[1]),
        "negative_counter": min_counter < 0,
        "null_title": F.isnull("title"),
        "null_text": F.isnull("selftext"),
        "no_author": F.isnull("author.name"),
        "no_subreddit": F.isnull("subreddit.display_name"),
        "created_after_fetch": epoch_to_timestamp("created_utc") > F.col("fetched_at"),
    }
    return F.array_compact(
        F.array([F.when(failed, name) for name, failed in checks.items()])
    )


def ingest_counts(watchlist: DataFrame, **named_dfs: DataFrame) -> DataFrame:
    """Count each DataFrame's rows per watchlist ``ticker``, including zeros. The totals row has a null ticker."""
    counts = distinct_tickers(watchlist)
    for name, df in named_dfs.items():
        counts = counts.join(
            df.groupBy("ticker").agg(F.count("*").alias(name)), "ticker", "left"
        )
    totals = counts.agg(*(F.sum(name).alias(name) for name in named_dfs))
    return union_batches(counts, totals).fillna(0, list(named_dfs))


def count_matched_and_staged(
    mentions: DataFrame, watchlist: DataFrame, limit: int = DEFAULT_POST_LIMIT
) -> DataFrame:
    """Count, per ticker, the posts that ``matched`` and those that a watchlist run would have ``staged``."""
    matched = materialize(
        mentions.select(
            "ticker",
            "id",
            "created_utc",
            "stickied",
            has_valid_counters().alias("usable"),
        )
    )
    staged = drop_stickied(top_posts_per_ticker(matched, "new", limit)).filter("usable")
    return ingest_counts(watchlist, matched=matched, staged=staged)


def count_missed_by_limit(
    mentions: DataFrame, limit: int = DEFAULT_POST_LIMIT
) -> DataFrame:
    """Report each ticker's peak day and the number of posts that a daily fetch capped at ``limit`` would miss."""
    daily_counts = mentions.groupBy(
        "ticker", post_date(epoch_to_timestamp("created_utc")).alias("day")
    ).count()
    post_count = F.col("count")
    return daily_counts.groupBy("ticker").agg(
        F.sum(post_count).alias("posts"),
        F.max(post_count).alias("peak_posts"),
        F.min_by("day", F.struct(-post_count, "day")).alias("peak_date"),
        F.count_if(post_count > limit).alias("days_over_limit"),
        F.sum(F.greatest(post_count - limit, F.lit(0))).alias("missed_posts"),
    )


def count_lines_by_status(parsed: DataFrame) -> DataFrame:
    """Count the lines by status and the distinct posts on valid lines for each landed post file."""
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        *(
            F.count_if(F.col("status") == status).alias(status)
            for status in LINE_STATUSES
        ),
        F.count_distinct("post.id").alias("posts"),
    )


def summarize_history_by_date(scored: DataFrame) -> DataFrame:
    """Summarise the history table by post creation date."""
    per_post = scored.groupBy(post_date().alias("post_date"), "post_id", "stock").agg(
        F.count("*").alias("row_count"),
        F.min("saved_dt_utc").alias("first"),
        F.max("saved_dt_utc").alias("last"),
    )
    return per_post.groupBy("post_date").agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct("post_id").alias("posts"),
        F.count_distinct("stock").alias("stocks"),
        F.min("first").alias("first_saved"),
        F.max("last").alias("last_saved"),
    )


def summarize_tables_by_ticker(
    scored: DataFrame, daily_sentiment: DataFrame, bars: DataFrame
) -> DataFrame:
    """Summarise the history, sentiment and price tables by ticker, without normalising the ticker values."""
    history = scored.groupBy(F.col("stock").alias("ticker")).agg(
        F.count("*").alias("history_rows"), F.max("saved_dt_utc").alias("last_saved")
    )
    sentiment = daily_sentiment.groupBy("ticker").agg(
        F.count("*").alias("sentiment_days"),
        F.sum("posts").alias("posts"),
        F.sum("upvotes").alias("upvotes"),
    )
    prices = bars.groupBy("ticker").agg(
        F.count("*").alias("bars"),
        F.max("trade_date").alias("last_trade_date"),
        F.max_by("adj_close", "trade_date").alias("adj_close"),
    )
    joined = history.join(sentiment, "ticker", "full").join(prices, "ticker", "full")
    return joined.fillna(
        0, ["history_rows", "sentiment_days", "posts", "upvotes", "bars"]
    )


def audit_runs(scored: DataFrame) -> DataFrame:
    """Count the runs and their new, refetched, duplicate and late rows for each date from the first run to the last."""
    run_date = post_date("saved_dt_utc").alias("run_date")
    runs = scored.groupBy("saved_dt_utc").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("post_id", "stock").alias("fetches"),
    )
    daily_runs = materialize(
        runs.groupBy(run_date).agg(
            F.count("*").alias("runs"),
            F.sum("row_count").alias("row_count"),
            F.sum("fetches").alias("fetches"),
        )
    )

    saved_at = F.col("saved_dt_utc")
    is_late = saved_at > F.col("created_utc") + F.expr(
        f"INTERVAL {LATE_AFTER_HOURS} HOURS"
    )
    first_loads = scored.groupBy("post_id", "stock").agg(
        F.min(saved_at).alias("saved_dt_utc"),
        F.min(F.when(is_late, saved_at)).alias("first_late"),
    )
    new_post_counts = first_loads.groupBy(run_date).agg(
        F.count("*").alias("first_fetches"),
        F.count_if(F.col("first_late") == saved_at).alias("late_posts"),
    )

    date_range = daily_runs.agg(
        F.min("run_date").alias("first"), F.max("run_date").alias("last")
    )
    date_spine = date_range.select(
        F.explode(F.sequence("first", "last")).alias("run_date")
    )
    daily_stats = (
        date_spine.join(daily_runs, "run_date", "left")
        .join(new_post_counts, "run_date", "left")
        .fillna(0)
    )
    return daily_stats.selectExpr(
        "run_date",
        "runs",
        "row_count",
        "first_fetches",
        "fetches - first_fetches AS refetches",
        "row_count - fetches AS repeats",
        "late_posts",
    )
