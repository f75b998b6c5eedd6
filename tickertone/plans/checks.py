"""Data quality checks and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.jobs.posts import quarantine_invalid_posts
from tickertone.operators import prices, quality
from tickertone.operators.search import find_mentions
from tickertone.operators.search_queue import validate_requests
from tickertone.plans.shared import read_bars, read_history
from tickertone.sources.dumps import parse_post_lines
from tickertone.sources.inputs import read_input, read_inputs
from tickertone.sources.warehouse import Warehouse

REQUIRED_TABLES = ("raw_posts", "scored_posts", "raw_prices", "watchlist")


def check_non_empty(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the rows in each required table. Empty tables are reported, and fail the run only if ``strict``."""
    tables = {name: read_input(spark, data_dir, name) for name in REQUIRED_TABLES}
    for name, df in tables.items():
        quality.check_non_empty(df, name, strict)
    return quality.count_table_rows(tables)


def validate_posts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid fetches, quarantine invalid ones, and return one row per invalid fetch and validation error."""
    invalid_df = quarantine_invalid_posts(
        read_input(spark, data_dir, "raw_posts"), Warehouse(spark, warehouse_dir)
    )
    return invalid_df.select(
        F.col("id").alias("post_id"),
        "fetched_at",
        F.explode("problems").alias("problem"),
    ).distinct()


def validate_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to the queued search requests and report any validation errors."""
    return validate_requests(read_input(spark, data_dir, "search_requests"))


def validate_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed, duplicate and implausible entries across all price responses."""
    return prices.find_invalid_entries(read_input(spark, data_dir, "raw_prices"))


def audit_post_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, malformed, invalid and valid lines in each post dump file."""
    return quality.count_lines_by_status(
        parse_post_lines(read_input(spark, data_dir, "post_dumps"))
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that a watchlist run matches and stages, per ticker and in total."""
    raw_posts, watchlist = read_inputs(spark, data_dir, "raw_posts", "watchlist")
    return quality.count_matched_and_staged(
        find_mentions(raw_posts, watchlist), watchlist
    )


def posts_missed_by_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts missed per ticker on days that exceed the daily post limit."""
    return quality.count_missed_by_limit(
        find_mentions(*read_inputs(spark, data_dir, "raw_posts", "watchlist"))
    )


def price_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the bar count and the first and last trade date for each watchlist ticker."""
    return prices.compute_price_coverage(read_bars(spark, data_dir, warehouse_dir))


def tickers_without_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the watchlist tickers for which the price service never returned an entry."""
    return prices.find_tickers_without_prices(
        *read_inputs(spark, data_dir, "watchlist", "raw_prices")
    )


def run_history_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize the rows appended to the history per run date, including dates with no runs."""
    return quality.audit_runs(read_history(spark, data_dir, warehouse_dir))
