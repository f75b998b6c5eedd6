"""Plans that search posts for tickers and company names."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.text import count_occurrences, tokenize_for_search
from tickertone.operators import discovery
from tickertone.operators.search import find_mentions, search_watchlist
from tickertone.operators.search_queue import execute_requests, validate_requests
from tickertone.session import run_in_parallel
from tickertone.settings import DEFAULT_RUN_TIME
from tickertone.sources.inputs import read_inputs
from tickertone.sources.sinks import refresh_table
from tickertone.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def ticker_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text posts that mention a watchlist ticker, with match counts for the title and body."""
    title_hits = F.coalesce(
        count_occurrences(tokenize_for_search("title"), F.col("ticker")), F.lit(0)
    )
    mentions = find_mentions(*_read_posts_and_watchlist(spark, data_dir)).withColumn(
        "title_hits", title_hits
    )
    return mentions.selectExpr(
        "ticker",
        "id AS post_id",
        "title_hits",
        "hits - title_hits AS text_hits",
        "tokens",
    )


def search_top(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each watchlist ticker's top posts by net votes from the last 30 days."""
    results = search_watchlist(
        *_read_posts_and_watchlist(spark, data_dir), "top", "month", as_of=run_time
    )
    return results.withColumnRenamed("sort_key", "score")


def search_comments(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each watchlist ticker's top posts by comment count from the last 7 days."""
    results = search_watchlist(
        *_read_posts_and_watchlist(spark, data_dir), "comments", "week", as_of=run_time
    )
    return results.withColumnRenamed("sort_key", "comments")


def search_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist ticker's top posts by hot score, which combines votes and recency."""
    return search_watchlist(
        *_read_posts_and_watchlist(spark, data_dir), "hot", "all"
    ).withColumnRenamed("sort_key", "hot")


def search_relevance(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each watchlist ticker's top posts by length-normalized term frequency from the last 365 days."""
    results = search_watchlist(
        *_read_posts_and_watchlist(spark, data_dir), "relevance", "year", as_of=run_time
    )
    return results.withColumnRenamed("sort_key", "relevance")


def run_search_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run all pending search requests in one batch. Invalid requests are reported and skipped."""
    requests, raw_posts = read_inputs(spark, data_dir, "search_requests", "raw_posts")
    report = Warehouse(spark, warehouse_dir).report("skipped_requests")

    def report_skipped_requests() -> None:
        if skipped_count := refresh_table(
            validate_requests(requests).filter(F.col("problem").isNotNull()), report
        ).count():
            log.warning(
                "%d search requests were skipped; %s says why",
                skipped_count,
                report.path,
            )

    return run_in_parallel(
        spark,
        lambda: execute_requests(requests, raw_posts, run_time),
        report_skipped_requests,
    )[0]


def mentions_by_time_range(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count matching posts per watchlist ticker and search time range."""
    raw_posts, watchlist = _read_posts_and_watchlist(spark, data_dir)
    return discovery.count_mentions_by_time_range(
        find_mentions(raw_posts, watchlist), watchlist, run_time
    )


def company_name_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that mention a watchlist company by name, with or without its ticker."""
    return discovery.find_company_mentions(*_read_posts_and_watchlist(spark, data_dir))


def unwatched_cashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cashtags (``$SYMBOL``) that are not on the watchlist, as candidates to add."""
    return discovery.find_unwatched_cashtags(
        *_read_posts_and_watchlist(spark, data_dir)
    )


def ambiguous_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each ticker's matches that may be ordinary words (false positives)."""
    return discovery.compute_ambiguous_match_share(
        *_read_posts_and_watchlist(spark, data_dir)
    )


def _read_posts_and_watchlist(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "raw_posts", "watchlist")
