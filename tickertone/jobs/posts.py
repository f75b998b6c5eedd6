"""Jobs that select, stage, validate and score posts, then append them to the history table."""

import logging
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions import quoted
from tickertone.functions.text import strip_ticker
from tickertone.functions.times import as_utc
from tickertone.operators.normalize import normalize_text
from tickertone.operators.posts import (
    FETCH_KEY,
    cast_counters,
    drop_stickied,
    flatten_posts,
    has_valid_counters,
    is_pinned,
    join_fetch_details,
    rejected_posts,
    stage_posts,
    stamp_load_time,
    with_superseding_fetches,
)
from tickertone.operators.quality import (
    check_non_empty,
    ingest_counts,
    post_validation_errors,
)
from tickertone.operators.search import (
    Search,
    find_mentions,
    explode_tickers,
    search_posts,
    top_posts_per_ticker,
    get_watchlist_posts,
)
from tickertone.operators.sentiment import SCORES, score_sentiment
from tickertone.operators.watchlist import build_ticker_set
from tickertone.operators.words import Words
from tickertone.session import run_in_parallel, materialize, release_materialized
from tickertone.settings import DEFAULT_POST_LIMIT
from tickertone.sources.sinks import append_scored, write_staging
from tickertone.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UNUSABLE_POSTS = "unusable_counters"


def build_run_id(job_name: str, run_time: datetime, *params: object) -> str:
    """Build a deterministic run ID, which lets tables detect retries of the same run."""
    parts = [
        job_name,
        f"{as_utc(run_time):%Y%m%dT%H%M%S%f}",
        *(quote(str(param), safe="") for param in params),
    ]
    return "-".join(parts).replace("%", "_")


def enrich_staged_posts(staged: DataFrame, words: Words) -> DataFrame:
    """Build history rows from staged rows, grouping by post first so that each post's text is processed once."""
    post_columns = [
        name
        for name in staged.columns
        if name not in ("stock", "title_cleaned", "text_cleaned")
    ]
    return _build_history_rows(
        staged.groupBy(post_columns).agg(F.collect_list("stock").alias("tickers")),
        words,
    )


def score_posts(posts: DataFrame, words: Words) -> DataFrame:
    """Build scored history rows from fetched posts that have valid counters, ``tickers`` and ``saved_dt_utc``."""
    return _build_history_rows(
        cast_counters(flatten_posts(posts, keep=["saved_dt_utc", "tickers"])), words
    )


def select_latest_watchlist_posts(
    fetches_df: DataFrame, watchlist: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Select the latest ``limit`` posts per watchlist ticker, drop pinned posts and split by counter validity.

    Returns (valid, invalid) DataFrames with one row per post and the ``tickers`` it was selected for. Posts are
    ranked without their text, which a second scan retrieves for the selected posts. Only the rare invalid posts,
    which will be quarantined, carry all their columns through the ranking.
    """
    flagged_df = fetches_df.withColumn(
        "unusable", F.when(~has_valid_counters(), F.struct(*fetches_df.columns))
    )
    latest_df = drop_stickied(
        top_posts_per_ticker(find_mentions(flagged_df, watchlist), "new", limit)
    )
    per_post_df = latest_df.groupBy(*FETCH_KEY).agg(
        F.collect_list("ticker").alias("tickers"), F.max("unusable").alias("bad")
    )
    selected_df = materialize(per_post_df)
    valid_df = join_fetch_details(
        selected_df.filter("bad IS NULL").drop("bad"), fetches_df
    )
    return valid_df, selected_df.filter("bad IS NOT NULL").select("bad.*", "tickers")


def explode_tickers_for_run(posts: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run timestamp and explode ``tickers`` into one row per post and ``ticker``."""
    return stamp_load_time(posts, run_time).withColumn("ticker", F.explode("tickers"))


def stage_watchlist(
    fetches_df: DataFrame,
    watchlist: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    limit: int = DEFAULT_POST_LIMIT,
) -> DataFrame:
    """Stage the latest ``limit`` posts per watchlist ticker and return the staged rows."""
    valid_df, invalid_df = select_latest_watchlist_posts(fetches_df, watchlist, limit)
    return _write_staging(
        valid_df, invalid_df, warehouse, run_time, build_run_id("watchlist", run_time)
    )


def monitor_watchlist(
    fetches_df: DataFrame,
    watchlist: DataFrame,
    words: Words,
    warehouse: Warehouse,
    run_time: datetime,
    limit: int = DEFAULT_POST_LIMIT,
    strict: bool = False,
) -> DataFrame:
    """Run the daily job: append each watchlist ticker's latest posts to the history and return the appended rows."""
    run_id = build_run_id("watchlist", run_time)

    def select_posts() -> tuple[DataFrame, DataFrame]:
        valid_df, invalid_df = select_latest_watchlist_posts(
            fetches_df, watchlist, limit
        )
        return materialize(valid_df), invalid_df

    if not _is_run_complete(run_id, warehouse):
        valid_df, invalid_df = words.load_during(select_posts)
        check_non_empty(valid_df, f"staging table of {run_id}", strict)
        counts_table = warehouse.report("ingest_counts")
        run_in_parallel(
            warehouse.spark,
            lambda: _stage_and_append(
                valid_df, invalid_df, words, warehouse, run_time, run_id
            ),
            lambda: counts_table.replace(
                ingest_counts(
                    watchlist, staged=explode_tickers_for_run(valid_df, run_time)
                )
            ),
        )
        release_materialized(valid_df)
        log.info("%s is done; its rows per ticker are in %s", run_id, counts_table.path)
    return warehouse.history.read(batch=run_id)


def ticker_sentiment(
    fetches_df: DataFrame,
    config: Search,
    words: Words,
    warehouse: Warehouse,
    run_time: datetime,
    strict: bool = False,
) -> DataFrame:
    """Run an on-demand search, append its scored results to the history and return the appended rows."""
    search_params = (config.ticker, config.limit, config.sort_method, config.time_range)
    run_id = build_run_id("search", run_time, *search_params)
    if not _is_run_complete(run_id, warehouse):
        results_df = words.load_during(
            lambda: materialize(
                drop_stickied(search_posts(fetches_df, *search_params, run_time))
            )
        )
        posts_df = results_df.withColumn("tickers", F.array("ticker"))
        valid_df = posts_df.filter(has_valid_counters())
        invalid_df = posts_df.filter(~has_valid_counters())
        check_non_empty(valid_df, f"staging table of {run_id}", strict)
        _stage_and_append(valid_df, invalid_df, words, warehouse, run_time, run_id)
        release_materialized(results_df)
    return warehouse.history.read(batch=run_id)


def backfill_watchlist(
    fetches_df: DataFrame,
    watchlist: DataFrame,
    words: Words,
    warehouse: Warehouse,
    run_time: datetime,
) -> DataFrame:
    """Backfill the history with every watchlist mention in an archive and return the appended rows.

    The result is as large as the archive, so it is neither staged nor cached. A separate pass populates the
    quarantine table, filtering on the counters during the scan and shuffling only the few invalid posts.
    """
    run_id = build_run_id("backfill", run_time)
    tickers = build_ticker_set(watchlist)

    def select_posts_with_load_time(df: DataFrame, condition: Column) -> DataFrame:
        return stamp_load_time(
            get_watchlist_posts(df, tickers, ~is_pinned() & condition), run_time
        )

    def write_quarantine() -> None:
        candidates_df = with_superseding_fetches(
            fetches_df.filter(~has_valid_counters()), fetches_df
        )
        rejected_df = rejected_posts(
            explode_tickers(
                select_posts_with_load_time(candidates_df, ~has_valid_counters())
            )
        )
        warehouse.quarantine(UNUSABLE_POSTS).append(rejected_df, [run_id])

    valid_df = words.load_during(
        lambda: select_posts_with_load_time(fetches_df, has_valid_counters())
    )
    run_in_parallel(
        warehouse.spark,
        lambda: append_scored(score_posts(valid_df, words), warehouse.history, run_id),
        write_quarantine,
    )
    return warehouse.history.read(batch=run_id)


def quarantine_invalid_posts(fetches_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write valid fetches to ``clean_posts``. Quarantine and return invalid fetches with their ``problems``."""
    validated_df = fetches_df.withColumn("problems", post_validation_errors())
    has_errors = F.array_size("problems") > 0
    quarantine = warehouse.quarantine("faulty_posts")
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.table("clean_posts").replace(
            validated_df.filter(~has_errors).drop("problems")
        ),
        lambda: quarantine.replace(validated_df.filter(has_errors)),
    )
    return quarantine.read()


def _build_history_rows(posts: DataFrame, words: Words) -> DataFrame:
    """Normalize each flattened post's body and score its raw title before exploding ``tickers``.

    The raw title is scored because capitalization, punctuation and negation affect sentiment.
    """
    normalized_df = normalize_text(
        posts.withColumn("text_cleaned", F.col("text")),
        words.normal_forms,
        ["text_cleaned"],
    )
    scored_df = score_sentiment(normalized_df, words.lexicon).withColumn(
        "stock", F.explode_outer("tickers")
    )
    stripped_df = scored_df.withColumn("title_cleaned", strip_ticker("title", "stock"))
    post_columns = [
        name for name in posts.columns if name not in ("saved_dt_utc", "tickers")
    ]
    return normalize_text(
        stripped_df, words.normal_forms, ["title_cleaned"]
    ).selectExpr(
        *map(quoted, post_columns),
        "stock",
        "saved_dt_utc",
        "title_cleaned",
        "text_cleaned",
        *SCORES,
    )


def _is_run_complete(run_id: str, warehouse: Warehouse) -> bool:
    target_tables = (warehouse.history, warehouse.quarantine(UNUSABLE_POSTS))
    return (
        all(run_id in table.batches() for table in target_tables)
        and warehouse.staging(run_id).exists()
    )


def _stage_and_append(
    valid_df: DataFrame,
    invalid_df: DataFrame,
    words: Words,
    warehouse: Warehouse,
    run_time: datetime,
    run_id: str,
) -> None:
    """Write staging and history rows in parallel from the materialized posts, scoring each post once."""
    run_in_parallel(
        warehouse.spark,
        lambda: append_scored(
            score_posts(stamp_load_time(valid_df, run_time), words),
            warehouse.history,
            run_id,
        ),
        lambda: _write_staging(valid_df, invalid_df, warehouse, run_time, run_id),
    )


def _write_staging(
    valid_df: DataFrame,
    invalid_df: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    run_id: str,
) -> DataFrame:
    staging = warehouse.staging(run_id)
    quarantine = warehouse.quarantine(UNUSABLE_POSTS)
    run_in_parallel(
        warehouse.spark,
        lambda: write_staging(
            stage_posts(explode_tickers_for_run(valid_df, run_time)),
            staging,
            if_exists="replace",
        ),
        lambda: quarantine.append(
            rejected_posts(explode_tickers_for_run(invalid_df, run_time)), [run_id]
        ),
    )
    return staging.read()
