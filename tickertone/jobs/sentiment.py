"""Jobs that build derived tables from the scored post history."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.times import timestamp_literal
from tickertone.jobs.posts import monitor_watchlist
from tickertone.operators.dictionary import LookupTable
from tickertone.operators.joins import join_with_size_hint, measure_and_join
from tickertone.operators.posts import union_batches
from tickertone.operators.rollup import (
    ENGAGEMENT_COLUMNS,
    POLARITY_COLUMNS,
    TICKER_DAY_KEY,
    daily_sentiment,
    with_ticker_day,
)
from tickertone.operators.sentiment import score_sentiment
from tickertone.operators.words import Words
from tickertone.session import run_in_parallel, materialize, materialize_and_measure
from tickertone.sources.database import Database
from tickertone.sources.replay import split_by_month
from tickertone.sources.sinks import merge_into, refresh_table, upsert
from tickertone.sources.table import Table
from tickertone.sources.warehouse import BY_POST_MONTH, Warehouse

_POST_KEY = ["post_id", "stock"]


def rebuild_sentiment(
    scored_df: DataFrame, warehouse: Warehouse, latest_only: bool = False
) -> DataFrame:
    """Run the weekly full refresh of the sentiment table from the entire history and return the stored table."""
    return refresh_table(daily_sentiment(scored_df, latest_only), warehouse.sentiment)


def read_full_history(archive_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Union the archived scored posts, which are read in place, with the warehouse history if it exists."""
    return (
        union_batches(archive_df, warehouse.history.read())
        if warehouse.history.exists()
        else archive_df
    )


def run_daily_and_rebuild(
    fetches_df: DataFrame,
    watchlist: DataFrame,
    words: Words,
    archive_df: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
) -> DataFrame:
    """Run the daily job, then rebuild the sentiment table. A retry skips an append that is already committed."""
    monitor_watchlist(fetches_df, watchlist, words, warehouse, run_time)
    return rebuild_sentiment(read_full_history(archive_df, warehouse), warehouse)


def append_missing_runs(scored_df: DataFrame, target: Table) -> None:
    """Append the rows of ``scored_df`` that are missing from ``target``, batched by run month.

    Runs are compared by checksum, and only mismatched runs are compared row by row. Retries are idempotent: a new
    run, or a late-arriving row of an existing run, is written exactly once.
    """
    if target.exists():
        target_df = target.read()
        changed_runs_df = (
            _compute_run_checksums(scored_df)
            .exceptAll(_compute_run_checksums(target_df))
            .select("saved_dt_utc")
        )
        combined_df = union_batches(
            scored_df.withColumn("offered", F.lit(True)),
            target_df.withColumn("offered", F.lit(False)),
        )
        candidates_df = measure_and_join(
            combined_df,
            changed_runs_df,
            ["saved_dt_utc"],
            spread_by="post_id",
            how="left_semi",
        )
        incoming_df, existing_df = (
            candidates_df.filter(cond).select(scored_df.columns)
            for cond in ("offered", "NOT offered")
        )
        scored_df = materialize(incoming_df.exceptAll(existing_df))
    monthly_batches = split_by_month(scored_df, "saved_dt_utc").values()
    run_in_parallel(
        target.spark,
        *(partial(target.append, batch_df) for batch_df in monthly_batches)
    )


def update_sentiment(
    scored_df: DataFrame, warehouse: Warehouse, initial_since: datetime
) -> DataFrame:
    """Incrementally merge unprocessed runs into the sentiment table and return the changed ticker-days.

    Merged runs are tracked in a state table, so late-arriving runs with older timestamps are not missed. The first
    merge bootstraps the table from the runs before ``initial_since``. The table is also rebuilt if a merged run has
    been reprocessed, because there is no way to identify the days from which that run's rows were removed.
    """
    state_table = warehouse.table("state/merged_runs")
    checksums_df = materialize(_compute_run_checksums(scored_df))
    since, needs_rebuild = initial_since, True
    if state_table.exists():
        since = (
            checksums_df.exceptAll(state_table.read())
            .agg(F.min("saved_dt_utc"))
            .first()[0]
            or datetime.max
        )
        needs_rebuild = not state_table.read().exceptAll(checksums_df).isEmpty()
    if needs_rebuild:
        rebuild_sentiment(
            scored_df.filter(F.col("saved_dt_utc") < timestamp_literal(since)),
            warehouse,
        )
    changes_df = merge_sentiment(scored_df, warehouse.sentiment, since)
    state_table.replace(checksums_df)
    return changes_df


def merge_sentiment(scored_df: DataFrame, target: Table, since: datetime) -> DataFrame:
    """Upsert the ticker-days that have rows saved at or after ``since`` and return each with its ``change`` type.

    Aggregates are recomputed from history rather than incremented, so distinct counts stay exact and reruns are idempotent.
    """
    is_new = F.col("saved_dt_utc") >= timestamp_literal(since)
    history_df = with_ticker_day(scored_df)
    affected_keys_df, stats = materialize_and_measure(
        history_df.filter(is_new).select(TICKER_DAY_KEY).distinct(),
        days=F.count("*"),
        first=F.min("post_date"),
    )
    recent_df = history_df.filter(
        F.col("created_utc") >= F.lit(stats["first"]).cast("timestamp_ntz")
    )
    affected_posts_df = join_with_size_hint(
        recent_df, affected_keys_df, stats["days"], TICKER_DAY_KEY, spread_by="post_id"
    )
    change_type = (
        F.when(F.bool_and(is_new), "inserted").otherwise("updated").alias("change")
    )
    daily_df = materialize(
        daily_sentiment(affected_posts_df, extra_measures=[change_type])
    )
    upsert(target, daily_df.drop("change"), TICKER_DAY_KEY)
    return daily_df.select(*TICKER_DAY_KEY, "change")


def upsert_latest_posts(scored_df: DataFrame, target: Table) -> None:
    """Upsert the latest row for each stock and post into ``target``, tracking its ``first_saved`` timestamp.

    The remaining columns break ties within a run, so the upsert is idempotent and independent of batch order.
    """
    value_cols = [
        name for name in scored_df.columns if name not in (*_POST_KEY, "saved_dt_utc")
    ]

    def merge_latest_records(
        existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        return (
            union_batches(existing_df, incoming_df)
            .groupBy(_POST_KEY)
            .agg(
                F.max(F.struct("saved_dt_utc", *value_cols)).alias("newest"),
                F.min("first_saved").alias("first_saved"),
            )
            .select(*_POST_KEY, "newest.*", "first_saved")
            .select(*scored_df.columns, "first_saved")
        )

    # A re-fetch can correct the creation time, so a post's existing and incoming rows may be in different partitions.
    incoming_keys_df = scored_df.select(_POST_KEY).distinct()
    updates_df = scored_df.withColumn("first_saved", F.col("saved_dt_utc"))
    merge_into(
        target,
        updates_df,
        merge_latest_records,
        displaced=lambda df: df.join(incoming_keys_df, _POST_KEY, "left_semi"),
    )


def rescore_history(
    scored_df: DataFrame, lexicon: LookupTable, warehouse: Warehouse
) -> DataFrame:
    """Rescore the history into a separate table, keeping each row's old score as ``previous_compound``."""
    rescored_df = score_sentiment(
        scored_df.withColumn("previous_compound", F.col("compound")), lexicon
    )
    return refresh_table(
        rescored_df, warehouse.table("rescored_history", BY_POST_MONTH)
    )


def publish_sentiment(
    scored_df: DataFrame, database: Database, table: str = "sentiment"
) -> DataFrame:
    """Overwrite the rows of the database's sentiment table and read them back."""
    daily_df = daily_sentiment(scored_df)
    database.replace_rows(table, daily_df, keys=["ticker"])
    return database.read(table, split_by="post_date").to(daily_df.schema.toNullable())


def _compute_run_checksums(scored_df: DataFrame) -> DataFrame:
    """Compute a row count and checksum for each run. Text columns are excluded to avoid reading them."""
    row_hash = F.xxhash64(
        *_POST_KEY,
        "created_utc",
        *ENGAGEMENT_COLUMNS.values(),
        *POLARITY_COLUMNS.values()
    ).cast("decimal(20)")
    return scored_df.groupBy("saved_dt_utc").agg(
        F.count("*").alias("row_count"), F.sum(row_hash).alias("checksum")
    )
