"""Jobs that incrementally load JSON Lines files from landing directories.

Each job checkpoints the files it has loaded, so later calls process only new files and retries are idempotent.
It returns all rows loaded from the directory so far.
"""

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.times import epoch_seconds
from tickertone.jobs.posts import score_posts
from tickertone.operators import prices
from tickertone.operators.posts import drop_stickied, has_valid_counters, stage_posts
from tickertone.operators.quality import check_non_empty
from tickertone.operators.search import filter_self_posts, with_mentioned_tickers
from tickertone.operators.watchlist import build_ticker_set
from tickertone.operators.words import Words
from tickertone.session import run_in_parallel, materialize, release_materialized
from tickertone.sources import dumps
from tickertone.sources.files import Folder
from tickertone.sources.sinks import append_prices, append_scored, write_staging
from tickertone.sources.table import Table
from tickertone.sources.warehouse import Warehouse
from tickertone.streaming.runner import (
    BatchHandler,
    process_available,
    create_file_stream_reader,
)


def load_post_dumps(input_dir: str, warehouse: Warehouse) -> DataFrame:
    """Append posts from valid lines to ``dumped_posts`` and quarantine invalid lines."""
    table = warehouse.table("dumped_posts")

    def process_batch(lines_df: DataFrame, batch_id: str) -> None:
        parsed_df = materialize(
            dumps.drop_good_line_text(dumps.parse_post_lines(lines_df))
        )
        run_in_parallel(
            warehouse.spark,
            lambda: table.append(dumps.flatten_posts(parsed_df), [batch_id]),
            lambda: warehouse.quarantine("post_lines").append(
                dumps.filter_bad_lines(parsed_df), [batch_id]
            ),
        )
        release_materialized(parsed_df)

    return _ingest_new_files(input_dir, "posts", table, process_batch)


def score_post_dumps(
    input_dir: str, watchlist: DataFrame, words: Words, warehouse: Warehouse
) -> DataFrame:
    """Stage, validate and score unpinned text posts that mention a watchlist ticker, and append them to the history.

    Each file is treated as a run, timestamped with its arrival time. No post limit is applied, and lines are not
    deduplicated. Invalid lines and posts with invalid counters or out-of-range creation times are quarantined.
    """
    tickers = build_ticker_set(watchlist)
    created_utc = F.col("created_utc")
    is_valid = (
        has_valid_counters()
        & (created_utc >= epoch_seconds(datetime.min))
        & (created_utc < epoch_seconds(datetime.max))
    )

    def process_batch(lines_df: DataFrame, batch_id: str) -> None:
        parsed_df = materialize(
            dumps.drop_good_line_text(dumps.parse_post_lines(lines_df))
        )
        records_df = dumps.filter_good_lines(parsed_df).selectExpr(
            "post.*", "file_name", "landed_at AS saved_dt_utc"
        )
        posts_df = drop_stickied(filter_self_posts(records_df))
        mentions_df = with_mentioned_tickers(
            posts_df.filter(is_valid), tickers
        ).withColumn("tickers", F.array_distinct("named"))
        tagged_df, _, _ = run_in_parallel(
            warehouse.spark,
            lambda: materialize(mentions_df.drop("named")),
            lambda: warehouse.quarantine("scored_post_lines").append(
                dumps.filter_bad_lines(parsed_df), [batch_id]
            ),
            lambda: warehouse.quarantine("unusable_dumped_posts").append(
                posts_df.filter(~is_valid), [batch_id]
            ),
        )
        matched_df = tagged_df.filter(F.array_size("tickers") > 0)
        staging = warehouse.staging(batch_id)
        write_staging(
            stage_posts(matched_df.withColumn("ticker", F.explode("tickers"))),
            staging,
            if_exists="replace",
        )
        check_non_empty(staging.read(), f"staging table of {batch_id}")
        append_scored(score_posts(matched_df, words), warehouse.history, batch_id)
        release_materialized(parsed_df, tagged_df)

    return words.load_during(
        lambda: _ingest_new_files(input_dir, "scored", warehouse.history, process_batch)
    )


def load_price_dumps(input_dir: str, warehouse: Warehouse) -> DataFrame:
    """Append price bars from valid lines to the price table and quarantine invalid lines and entries."""

    def process_batch(lines_df: DataFrame, batch_id: str) -> None:
        parsed_df = materialize(
            dumps.drop_good_line_text(dumps.parse_price_lines(lines_df))
        )
        entries_df = prices.explode_price_entries(
            parsed_df.select("file_name", F.col("symbol").alias("ticker"), "series")
        )
        run_in_parallel(
            warehouse.spark,
            lambda: append_prices(
                prices.to_typed_bars(entries_df).select(prices.BAR_COLUMNS),
                warehouse.prices,
                batch_id,
            ),
            lambda: warehouse.quarantine("price_lines").append(
                dumps.filter_bad_lines(parsed_df), [batch_id]
            ),
            lambda: warehouse.quarantine("dumped_price_entries").append(
                prices.filter_malformed_entries(entries_df), [batch_id]
            ),
        )
        release_materialized(parsed_df)

    return _ingest_new_files(input_dir, "prices", warehouse.prices, process_batch)


def _ingest_new_files(
    input_dir: str, job_name: str, target: Table, batch_handler: BatchHandler
) -> DataFrame:
    """Ingest new files with Spark's file stream source, using a separate checkpoint per job and directory."""
    source_prefix = f"{job_name}-{hashlib.sha256(Folder(target.spark, input_dir).uri().encode()).hexdigest()[:16]}-"
    process_available(
        dumps.read_lines(
            create_file_stream_reader(target.spark), input_dir, timed=True
        ),
        target,
        batch_handler,
        source=source_prefix,
    )
    return target.read(
        batch=[
            batch_id
            for batch_id in target.batches()
            if batch_id.startswith(source_prefix)
        ]
    )
