"""Streaming ingestion of posts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone import schemas
from tickertone.functions.times import post_date, timestamp_literal
from tickertone.jobs.posts import UNUSABLE_POSTS, build_run_id, score_posts
from tickertone.operators.posts import (
    FETCH_KEY,
    drop_stickied,
    has_valid_counters,
    rejected_posts,
)
from tickertone.operators.search import (
    explode_tickers,
    top_posts_per_ticker,
    get_watchlist_posts,
)
from tickertone.operators.watchlist import build_ticker_set
from tickertone.operators.words import Words
from tickertone.session import run_in_parallel, materialize, release_materialized
from tickertone.settings import DEFAULT_POST_LIMIT
from tickertone.sources import dumps
from tickertone.sources.inputs import read_table
from tickertone.sources.table import Table
from tickertone.sources.warehouse import Warehouse
from tickertone.streaming.runner import (
    process_available,
    process_available_updates,
    create_file_stream_reader,
    deduplicate_stream,
    read_inbox,
)


def monitor_incremental(
    inbox: str,
    warehouse: Warehouse,
    watchlist: DataFrame,
    words: Words,
    limit: int = DEFAULT_POST_LIMIT,
) -> Table:
    """Run the daily watchlist job for every fetch date that has new files, and return the history table.

    Each run processes one date's fetches and is timestamped with the following midnight. All dates in a batch share
    one query plan. If more files arrive for a date that was already processed, its run is recomputed from all of that
    date's files. This replaces only that run's rows, even if other rows have the same timestamp.
    """
    spark = warehouse.spark
    history = warehouse.history
    tickers = build_ticker_set(watchlist)
    run_time_col = F.date_add(post_date("fetched_at"), 1).cast("timestamp_ntz")

    def process_batch(fetches_df: DataFrame, _batch_id: str) -> None:
        runs = {
            build_run_id("incremental", run_time): run_time
            for (run_time,) in fetches_df.select(run_time_col).distinct().collect()
        }
        run_times = [timestamp_literal(run_time) for run_time in runs.values()]
        run_id_by_time = F.map_from_arrays(F.array(run_times), F.lit(list(runs))).cast(
            "map<timestamp_ntz, string>"
        )
        run_id_col = F.try_element_at(run_id_by_time, F.col("saved_dt_utc"))
        if history.batches() & runs.keys():
            inbox_df = read_table(
                spark, inbox, schemas.RAW_POSTS, recursiveFileLookup="true"
            )
            fetches_df = inbox_df.filter(
                F.col("fetched_at")
                >= timestamp_literal(min(runs.values()) - timedelta(days=1))
            )
        fetches_df = fetches_df.withColumn("saved_dt_utc", run_time_col).filter(
            F.col("saved_dt_utc").isin(run_times)
        )

        matched_df = materialize(
            get_watchlist_posts(fetches_df, tickers, per=["saved_dt_utc"])
        )
        latest_df = drop_stickied(
            top_posts_per_ticker(
                explode_tickers(matched_df), "new", limit, per=["saved_dt_utc"]
            )
        )
        fetch_tickers_df = latest_df.groupBy(*FETCH_KEY).agg(
            F.collect_list("ticker").alias("tickers")
        )
        posts_df = matched_df.drop("tickers").join(fetch_tickers_df, list(FETCH_KEY))
        run_in_parallel(
            spark,
            lambda: history.redo(
                score_posts(posts_df.filter(has_valid_counters()), words),
                runs,
                run_id_col,
            ),
            lambda: warehouse.quarantine(UNUSABLE_POSTS).redo(
                rejected_posts(explode_tickers(posts_df)), runs, run_id_col
            ),
        )
        release_materialized(matched_df)

    stream_df = read_inbox(spark, inbox, schemas.RAW_POSTS)
    return words.load_during(
        lambda: process_available(stream_df, history, process_batch)
    )


def ingest_post_dumps(inbox: str, warehouse: Warehouse) -> Table:
    """Append previously unseen records from new JSON Lines files, and return the posts table."""
    posts_table = warehouse.table("posts")
    quarantine = warehouse.quarantine("post_lines")
    parsed_df = dumps.parse_post_lines(
        dumps.read_lines(create_file_stream_reader(warehouse.spark), inbox)
    )
    # Deduplicate valid lines by parsed record only, and malformed lines by file name and raw text.
    records_df = parsed_df.filter(F.col("status") != "blank").selectExpr(
        "status",
        *(
            f"IF(status = 'good', NULL, {name}) AS {name}"
            for name in ("file_name", "line")
        ),
        *dumps.FLAT_POST_COLUMNS,
    )
    hashed_df = records_df.withColumn(
        "fingerprint", F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        run_in_parallel(
            warehouse.spark,
            lambda: posts_table.append(
                dumps.filter_good_lines(batch_df).drop("status", "file_name", "line"),
                [batch_id],
            ),
            lambda: quarantine.append(dumps.filter_bad_lines(batch_df), [batch_id]),
        )

    return process_available_updates(
        deduplicate_stream(hashed_df, ["fingerprint"]).drop("fingerprint"),
        posts_table,
        write_batch,
    )
