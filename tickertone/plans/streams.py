"""Streaming job plans.

Given a ``warehouse_dir`` and an ``inbox``, a plan processes the files that have landed in the inbox since its last run.
Given neither, it replays the input table: the table is written to a new inbox in batches by arrival time, and after
each batch the job resumes from its checkpoint, processes the new files and stops, as it would under a scheduler.
"""

from collections.abc import Callable
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from tickertone.plans.shared import read_word_tables
from tickertone.settings import SettingError
from tickertone.sources.dumps import land_lines
from tickertone.sources.inputs import read_input
from tickertone.sources.replay import split_into_batches, land_rows
from tickertone.sources.table import Table
from tickertone.sources.warehouse import Warehouse
from tickertone.streaming import alerts, ingest, totals

# Arrival timestamp column of each input table.
_ARRIVAL = {
    "raw_posts": "fetched_at",
    "raw_prices": "fetched_at",
    "scored_posts": "saved_dt_utc",
    "post_dumps": "landed_at",
}

# These columns account for most of the history table's size. No stream reads them, so the replay drops them.
_HISTORY_TEXT = ("title", "text", "subreddit", "permalink", "author_name")


def build_incremental_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Build the post history incrementally, with one watchlist run per fetch date."""
    watchlist = read_input(spark, data_dir, "watchlist")
    word_tables = read_word_tables(spark, data_dir)
    job = partial(ingest.monitor_incremental, watchlist=watchlist, words=word_tables)
    return _replay_and_read(job, spark, data_dir, warehouse_dir, raw_posts=inbox)


def stream_post_dumps(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest post dump files as they land and return the deduplicated records."""
    return _replay_and_read(
        ingest.ingest_post_dumps, spark, data_dir, warehouse_dir, post_dumps=inbox
    )


def stream_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update the daily sentiment aggregates as scored posts arrive."""
    return _replay_and_read(
        totals.track_daily_sentiment, spark, data_dir, warehouse_dir, scored_posts=inbox
    )


def stream_sliding_mentions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Count posts per watchlist ticker in 24-hour windows that slide every six hours."""
    job = partial(
        totals.track_sliding_mentions,
        watchlist=read_input(spark, data_dir, "watchlist"),
    )
    return _replay_and_read(job, spark, data_dir, warehouse_dir, raw_posts=inbox)


def stream_discussion_bursts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Detect sessions of three or more posts about a stock with no gap longer than 30 minutes."""
    slots_df = _replay_and_read(
        totals.track_activity_slots, spark, data_dir, warehouse_dir, scored_posts=inbox
    )
    return totals.detect_discussion_bursts(slots_df)


def stream_sentiment_flips(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Return alerts for the runs in which a stock's sentiment changed polarity."""
    return _replay_and_read(
        alerts.track_sentiment_flips, spark, data_dir, warehouse_dir, scored_posts=inbox
    )


def stream_post_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Return a change feed of post edits, removals, author deletions, pins and unpins between fetches."""
    return _replay_and_read(
        alerts.track_post_changes, spark, data_dir, warehouse_dir, raw_posts=inbox
    )


def stream_ticker_board(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    post_inbox: str | None = None,
    price_inbox: str | None = None,
) -> DataFrame:
    """Combine the post and price streams into the latest sentiment and price for each ticker."""
    inboxes = {"scored_posts": post_inbox, "raw_prices": price_inbox}
    return totals.flatten_board(
        _replay_and_read(
            totals.track_ticker_board, spark, data_dir, warehouse_dir, **inboxes
        )
    )


def _replay_and_read(
    job: Callable[..., Table],
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    **inboxes: str | None,
) -> DataFrame:
    if warehouse_dir and all(inboxes.values()):
        return job(*inboxes.values(), Warehouse(spark, warehouse_dir)).read()
    if warehouse_dir or any(inboxes.values()):
        raise SettingError(
            "name a warehouse and every inbox, or none of them for a replay"
        )
    return _replay_job(job, data_dir, Warehouse(spark), list(inboxes)).read()


def _replay_job(
    job: Callable[..., Table],
    data_dir: str,
    warehouse: Warehouse,
    input_names: list[str],
) -> Table:
    inboxes = [warehouse.path(f"inbox/{name}") for name in input_names]
    for batches in zip_longest(
        *(_load_input_batches(warehouse.spark, data_dir, name) for name in input_names)
    ):
        for name, inbox, batch_df in zip(input_names, inboxes, batches):
            if batch_df is not None:
                write_batch = land_lines if name == "post_dumps" else land_rows
                write_batch(batch_df, inbox)
        table = job(*inboxes, warehouse)
    return table


def _load_input_batches(
    spark: SparkSession, data_dir: str, name: str
) -> list[DataFrame]:
    input_df = read_input(spark, data_dir, name)
    pruned_df = input_df.drop(*_HISTORY_TEXT) if name == "scored_posts" else input_df
    return list(split_into_batches(pruned_df, _ARRIVAL[name]).values())
