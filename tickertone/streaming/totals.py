"""Streaming aggregations that accept arbitrarily late data.

Spark keeps the aggregates in state and emits those updated by each batch. They are upserted into the target table, so
batch writes are idempotent. Streaming queries do not support distinct counts, so posts are deduplicated first and then
counted.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone import schemas
from tickertone.functions.scores import mean_score
from tickertone.functions.text import normalize_ticker
from tickertone.functions.times import epoch_to_timestamp, post_date, time_bucket
from tickertone.operators import prices
from tickertone.operators.posts import union_batches
from tickertone.operators.rollup import (
    ENGAGEMENT_COLUMNS,
    POLARITY_COLUMNS,
    TICKER_DAY_KEY,
    with_ticker_day,
)
from tickertone.operators.search import filter_self_posts, join_watchlist_posts
from tickertone.sources.sinks import merge_into, upsert
from tickertone.sources.table import Table
from tickertone.sources.warehouse import Warehouse, partition_by_month
from tickertone.streaming.runner import (
    process_available_updates,
    deduplicate_stream,
    read_inbox,
)

# Maximum gap between posts in a burst. It divides a day evenly, so no slot of this length spans two months.
BURST_GAP_MINUTES = 30


def track_daily_sentiment(inbox: str, warehouse: Warehouse) -> Table:
    """Incrementally update the sentiment table to match a full rebuild from all scored posts received.

    This replaces the rebuild and merge jobs, so the inbox must receive the full history.
    """
    scored_df = with_ticker_day(
        read_inbox(warehouse.spark, inbox, schemas.SCORED_POSTS)
    )
    daily_df = _aggregate_daily_totals(scored_df, ENGAGEMENT_COLUMNS, POLARITY_COLUMNS)
    return _upsert_stream(daily_df, warehouse.sentiment, TICKER_DAY_KEY)


def track_sliding_mentions(
    inbox: str,
    warehouse: Warehouse,
    watchlist: DataFrame,
    length: str = "24 hours",
    step: str = "6 hours",
) -> Table:
    """Maintain the count of distinct posts that mention each watchlist ticker per sliding window."""
    keys = ["ticker", "window_start"]
    table = warehouse.table("sliding_mentions", partition_by_month("window_start"))
    mentions_df = join_watchlist_posts(
        filter_self_posts(read_inbox(warehouse.spark, inbox, schemas.RAW_POSTS)),
        watchlist,
    )
    windowed_df = (
        mentions_df.withColumn("created", epoch_to_timestamp("created_utc"))
        .select("ticker", "id", F.window("created", length, step))
        .select("ticker", "id", F.col("window.start").alias("window_start"))
    )
    counts_df = (
        deduplicate_stream(windowed_df).groupBy(keys).agg(F.count("*").alias("posts"))
    )
    return _upsert_stream(counts_df, table, keys)


def track_activity_slots(inbox: str, warehouse: Warehouse) -> Table:
    """Maintain each stock's first and last post times and post count per half-hour slot.

    The result is the input to :func:`detect_discussion_bursts`.
    """
    table = warehouse.table("activity_slots", partition_by_month("first_post"))
    posts_df = read_inbox(warehouse.spark, inbox, schemas.SCORED_POSTS).select(
        "stock", "post_id", "created_utc"
    )
    slots_df = (
        deduplicate_stream(posts_df)
        .groupBy("stock", time_bucket("created_utc", BURST_GAP_MINUTES).alias("slot"))
        .agg(
            F.min("created_utc").alias("first_post"),
            F.max("created_utc").alias("last_post"),
            F.count("*").alias("posts"),
        )
    )
    return _upsert_stream(slots_df, table, ["stock", "slot"])


def detect_discussion_bursts(slots_df: DataFrame, min_posts: int = 3) -> DataFrame:
    """Sessionize each stock's posts received so far and return the bursts with at least ``min_posts`` posts.

    A slot is no longer than the maximum gap, so its posts always belong to one burst and only slots need merging.
    Unlike a session window, this never sends all of a hot stock's posts to one task, and late posts can still close gaps.
    """
    stock_window = Window.partitionBy("stock").orderBy("slot")
    burst_cutoff = F.lag("last_post").over(stock_window) + F.expr(
        f"INTERVAL {BURST_GAP_MINUTES} MINUTES"
    )
    return (
        slots_df.withColumn("after_silence", F.col("first_post") > burst_cutoff)
        .withColumn("burst", F.count_if("after_silence").over(stock_window))
        .groupBy("stock", "burst")
        .agg(
            F.min("first_post").alias("first_post"),
            F.max("last_post").alias("last_post"),
            F.sum("posts").alias("posts"),
        )
        .filter(F.col("posts") >= min_posts)
        .drop("burst")
    )


def track_ticker_board(
    post_inbox: str, price_inbox: str, warehouse: Warehouse
) -> Table:
    """Maintain each ticker's latest daily sentiment (``talk``) and latest ``quote``. See :func:`flatten_board`."""
    board = warehouse.table("ticker_board")
    scored_df = read_inbox(
        warehouse.spark, post_inbox, schemas.SCORED_POSTS
    ).withColumns(
        {"ticker": normalize_ticker("stock"), "post_date": post_date(), "row": F.lit(1)}
    )
    # A day's row count only increases, so max(talk) selects the latest version of the latest day.
    sentiment_df = _aggregate_daily_totals(
        scored_df, {"rows": "row"}, {"compound": "compound"}
    ).select("ticker", F.struct("post_date", "rows", "posts", "compound").alias("talk"))
    raw_prices_df = prices.with_normalized_ticker(
        read_inbox(warehouse.spark, price_inbox, schemas.RAW_PRICES)
    )
    latest_quote = F.max(
        F.struct("trade_date", *prices.ENTRY_PRECEDENCE, "close")
    ).alias("quote")
    quotes_df = (
        prices.to_typed_bars(prices.explode_price_entries(raw_prices_df))
        .groupBy("ticker")
        .agg(latest_quote)
    )

    def merge_latest(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(new_df)
            .groupBy("ticker")
            .agg(F.max("talk").alias("talk"), F.max("quote").alias("quote"))
        )

    updates_df = union_batches(sentiment_df, quotes_df)
    return process_available_updates(
        updates_df, board, lambda batch_df, _: merge_into(board, batch_df, merge_latest)
    )


def flatten_board(board_df: DataFrame) -> DataFrame:
    """Flatten the board's structs. A ticker's sentiment or quote columns are null until that data arrives."""
    return board_df.select(
        "ticker",
        "talk.post_date",
        "talk.posts",
        "talk.compound",
        "quote.trade_date",
        "quote.close",
    )


def _upsert_stream(totals_df: DataFrame, table: Table, keys: list[str]) -> Table:
    return process_available_updates(
        totals_df, table, lambda batch_df, _: upsert(table, batch_df, keys)
    )


def _aggregate_daily_totals(
    scored_df: DataFrame, sum_cols: Mapping[str, str], mean_cols: Mapping[str, str]
) -> DataFrame:
    """Count distinct ``posts`` per ticker and day, and compute the given sums and mean scores over all rows."""
    distinct_posts_df = deduplicate_stream(scored_df.select(*TICKER_DAY_KEY, "post_id"))
    combined_df = union_batches(
        scored_df.select(*TICKER_DAY_KEY, *sum_cols.values(), *mean_cols.values()),
        distinct_posts_df,
    )
    return combined_df.groupBy(TICKER_DAY_KEY).agg(
        F.count("post_id").alias("posts"),
        *(F.sum(source_col).alias(name) for name, source_col in sum_cols.items()),
        *(mean_score(source_col).alias(name) for name, source_col in mean_cols.items()),
    )
