"""Searching, staging and scoring posts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.times import timestamp_literal
from tickertone.jobs import posts as post_jobs
from tickertone.jobs import sentiment as sentiment_jobs
from tickertone.operators.posts import (
    flatten_posts,
    has_valid_counters,
    is_pinned,
    union_batches,
)
from tickertone.operators.rollup import daily_sentiment_of_distinct_posts
from tickertone.operators.search import Search, get_watchlist_posts
from tickertone.operators.sentiment import score_sentiment
from tickertone.operators.watchlist import build_ticker_set
from tickertone.operators.words import build_lexicon_dictionary
from tickertone.plans.shared import read_word_tables
from tickertone.session import run_in_parallel
from tickertone.settings import (
    DEFAULT_POST_LIMIT,
    DEFAULT_RUN_TIME,
    DEFAULT_SORT_METHOD,
    DEFAULT_TICKER,
    DEFAULT_TIME_RANGE,
)
from tickertone.sources.inputs import read_input, read_inputs
from tickertone.sources.sinks import (
    WRITE_MODES,
    TableExistsError,
    refresh_table,
    truncate_table,
    write_staging,
)
from tickertone.sources.warehouse import Warehouse


def ticker_sentiment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    ticker: str = DEFAULT_TICKER,
    limit: int = DEFAULT_POST_LIMIT,
    sort_method: str = DEFAULT_SORT_METHOD,
    time_range: str = DEFAULT_TIME_RANGE,
    run_time: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Search for one ticker, then stage, score and store the results. Settings are validated before any write."""
    search_config = Search(ticker, limit, sort_method, time_range)
    raw_posts = read_input(spark, data_dir, "raw_posts")
    word_tables = read_word_tables(spark, data_dir)
    return post_jobs.ticker_sentiment(
        raw_posts,
        search_config,
        word_tables,
        Warehouse(spark, warehouse_dir),
        run_time,
        strict,
    )


def stage_watchlist_posts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Stage the latest posts for each watchlist ticker, without scoring them."""
    raw_posts, watchlist = read_inputs(spark, data_dir, "raw_posts", "watchlist")
    return post_jobs.stage_watchlist(
        raw_posts, watchlist, Warehouse(spark, warehouse_dir), run_time
    )


def monitor_watchlist(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    limit: int = DEFAULT_POST_LIMIT,
    strict: bool = False,
) -> DataFrame:
    """Stage, score and store the latest posts for each watchlist ticker."""
    raw_posts, watchlist = read_inputs(spark, data_dir, "raw_posts", "watchlist")
    word_tables = read_word_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return post_jobs.monitor_watchlist(
        raw_posts, watchlist, word_tables, warehouse, run_time, limit, strict
    )


def backfill_watchlist(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Score and store every mention of a watchlist ticker, regardless of post age."""
    raw_posts, watchlist = read_inputs(spark, data_dir, "raw_posts", "watchlist")
    word_tables = read_word_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return post_jobs.backfill_watchlist(
        raw_posts, watchlist, word_tables, warehouse, run_time
    )


def monitor_then_rebuild(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append the daily watchlist run to the existing history, then rebuild daily sentiment from the full history."""
    raw_posts, watchlist, history = read_inputs(
        spark, data_dir, "raw_posts", "watchlist", "scored_posts"
    )
    word_tables = read_word_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return sentiment_jobs.run_daily_and_rebuild(
        raw_posts, watchlist, word_tables, history, warehouse, run_time
    )


def posts_to_daily_sentiment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the sentiment table directly from raw posts. Titles are scored once per post, not per ticker."""
    raw_posts, watchlist, lexicon = read_inputs(
        spark, data_dir, "raw_posts", "watchlist", "lexicon"
    )
    weights = build_lexicon_dictionary(lexicon)

    def find_posts() -> DataFrame:
        posts = get_watchlist_posts(
            raw_posts, build_ticker_set(watchlist), ~is_pinned() & has_valid_counters()
        )
        return flatten_posts(posts, keep=["tickers"])

    scored_df = score_sentiment(
        run_in_parallel(spark, find_posts, weights.load)[0], weights
    )
    daily_df = daily_sentiment_of_distinct_posts(
        scored_df.withColumn("stock", F.explode("tickers"))
    )
    return refresh_table(daily_df, Warehouse(spark, warehouse_dir).sentiment)


def staging_write_modes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Compare write modes, using posts fetched before ``since`` as existing staging rows and the rest as new data."""
    raw_posts = read_input(spark, data_dir, "raw_posts")
    warehouse = Warehouse(spark, warehouse_dir)
    is_new = F.col("fetched_at") >= timestamp_literal(since)

    def run_write_mode(mode: str) -> DataFrame:
        table = warehouse.staging(mode)
        write_rejected = False
        write_staging(raw_posts.filter(~is_new), table, "replace")
        if mode == "truncate":
            truncate_table(table)
        else:
            try:
                write_staging(raw_posts.filter(is_new), table, mode)
            except TableExistsError:
                write_rejected = True
        return table.read().agg(
            F.lit(mode).alias("mode"),
            F.lit(write_rejected).alias("refused"),
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("posts"),
            F.max("fetched_at").alias("last_fetched_at"),
        )

    return union_batches(
        *run_in_parallel(
            spark,
            *(partial(run_write_mode, mode) for mode in (*WRITE_MODES, "truncate"))
        )
    )
