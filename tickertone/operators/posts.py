"""Transform fetched posts into flat, typed rows for the staging table."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions import quoted
from tickertone.functions.text import collapse_newlines, strip_ticker
from tickertone.functions.times import epoch_to_timestamp, timestamp_literal
from tickertone.operators import joins
from tickertone.operators.groups import max_row_per_group

# Deduplication key: rows with the same values in these columns belong to the same fetch.
FETCH_KEY = ("id", "fetched_at")

RAW_COUNTERS = ("ups", "downs", "num_comments")
STAGED_COUNTERS = ("upvote", "downvote", "comments")
INT_RANGE = (-(2**31), 2**31 - 1)

# Maps each staging column to its source field in a fetched post.
_STAGED_FIELDS = {
    "post_id": "id",
    "created_utc": "created_utc",
    "title": "title",
    "text": "selftext",
    "upvote": "ups",
    "downvote": "downs",
    "comments": "num_comments",
    "subreddit": "subreddit.display_name",
    "permalink": "permalink",
    "author_name": "author.name",
}


def get_latest_fetches(
    fetches: DataFrame, predicate: Column | None = None, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest fetch of each post, optionally within each combination of the ``group_by`` columns.

    With ``predicate``, only posts whose latest fetch satisfies it are returned. Non-matching fetches must still
    supersede older ones, so they are shuffled too, but with their non-key columns set to null.
    """
    keys = ["id", *group_by]
    if predicate is None:
        return max_row_per_group(fetches, keys, ["fetched_at"])
    columns = map(quoted, fetches.columns)
    key_columns = set(map(quoted, [*keys, "fetched_at"]))
    fields = [
        name if name in key_columns else f"CASE WHEN _wanted THEN {name} END AS {name}"
        for name in columns
    ]
    masked = fetches.withColumn("_wanted", predicate).selectExpr(*fields, "_wanted")
    return (
        max_row_per_group(masked, keys, ["fetched_at"])
        .filter("_wanted")
        .drop("_wanted")
    )


def with_superseding_fetches(candidates: DataFrame, fetches: DataFrame) -> DataFrame:
    """Union ``candidates``, a subset of ``fetches``, with key-only rows for later fetches of the same posts.

    :func:`get_latest_fetches` selects the same candidates from this result as from the full archive, but the archive
    scan is limited to key columns and to rows after the earliest candidate. ``candidates`` must be cheap to re-read.
    """
    row_count, min_fetched_at = candidates.selectExpr(
        "count(*)", "min(fetched_at)"
    ).first()
    if min_fetched_at is None:
        return candidates
    last_seen = candidates.groupBy("id").agg(F.max("fetched_at").alias("_seen"))
    keys = fetches.select(*FETCH_KEY).filter(
        F.col("fetched_at") > timestamp_literal(min_fetched_at)
    )
    newer = joins.join_with_size_hint(
        keys, last_seen, row_count, ["id"], spread_by=None
    ).filter("fetched_at > _seen")
    return union_batches(candidates, newer.drop("_seen"))


def join_fetch_details(keys: DataFrame, fetches: DataFrame) -> DataFrame:
    """Join a materialized table of distinct fetch keys and their ``tickers`` to the full fetches, and deduplicate.

    Only the text of the selected fetches is shuffled. If the table is too large to broadcast, a Bloom filter of its
    keys is broadcast instead.
    """
    size, start, end = keys.selectExpr(
        "sum(size(tickers))", "min(fetched_at)", "max(fetched_at)"
    ).first()
    if size is None:
        return fetches.join(keys.limit(0), list(FETCH_KEY))
    candidates = fetches.filter(
        F.col("fetched_at").between(timestamp_literal(start), timestamp_literal(end))
    )
    if size > joins.MAX_BROADCAST_ROWS:
        key_hash = F.xxhash64(*FETCH_KEY)
        flagged = joins.flag_bloom_matches(
            candidates, key_hash, joins.build_bloom_filter(keys, key_hash), "_likely"
        )
        candidates = flagged.filter("_likely").drop("_likely")
    return max_row_per_group(
        joins.join_with_size_hint(candidates, keys, size, FETCH_KEY, None),
        FETCH_KEY,
        ["created_utc"],
    )


def is_pinned() -> Column:
    """Return whether a fetched post is pinned, treating a null flag as false."""
    return F.expr("coalesce(stickied, false)")


def has_valid_counters() -> Column:
    """Return whether all counters of a fetched post are non-null and fit the staging table's 32-bit columns."""
    min_value, max_value = INT_RANGE
    checks = (
        f"{name} IS NOT NULL AND {name} >= {min_value} AND {name} <= {max_value}"
        for name in RAW_COUNTERS
    )
    return F.expr(" AND ".join(checks))


def drop_stickied(posts: DataFrame) -> DataFrame:
    """Drop pinned posts, which are announcements and not opinions."""
    return posts.filter(~is_pinned())


def flatten_posts(posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten fetched posts into the ten staging columns, followed by the columns in ``keep``."""
    fields = [f"{source} AS {name}" for name, source in _STAGED_FIELDS.items()]
    return posts.selectExpr(*fields, *keep).withColumn(
        "created_utc", epoch_to_timestamp("created_utc")
    )


def tag_ticker(df: DataFrame, ticker: str, column: str = "stock") -> DataFrame:
    """Add a column holding the ticker that the rows were fetched for."""
    return df.withColumn(column, F.lit(ticker))


def stamp_load_time(df: DataFrame, saved_at: datetime) -> DataFrame:
    """Set ``saved_dt_utc`` to the same load timestamp for all rows of a run."""
    return df.withColumn("saved_dt_utc", timestamp_literal(saved_at))


def cast_counters(flat_posts: DataFrame) -> DataFrame:
    """Cast the three counters to 32-bit integers. A null or out-of-range value fails the job."""

    def cast_or_fail(name: str) -> Column:
        error_sql = f"raise_error(concat('unusable {name} in post ', post_id))"
        return F.expr(f"coalesce(try_cast({name} AS INT), {error_sql})")

    return flat_posts.withColumns(
        {name: cast_or_fail(name) for name in STAGED_COUNTERS}
    )


def stage_posts(search_results: DataFrame) -> DataFrame:
    """Convert search results, which must include ``ticker`` and ``saved_dt_utc``, to staging rows.

    Rows with invalid counters are dropped; :func:`rejected_posts` returns those.
    """
    valid_posts = search_results.filter(has_valid_counters()).withColumnRenamed(
        "ticker", "stock"
    )
    flat_posts = cast_counters(
        flatten_posts(valid_posts, keep=["stock", "saved_dt_utc"])
    )
    return flat_posts.withColumns(
        {
            "title_cleaned": strip_ticker("title", "stock"),
            "text_cleaned": collapse_newlines("text"),
        }
    )


def rejected_posts(search_results: DataFrame) -> DataFrame:
    """Return the search results that :func:`stage_posts` rejects, with their raw counter values."""
    invalid_posts = search_results.filter(~has_valid_counters()).withColumnRenamed(
        "ticker", "stock"
    )
    return flatten_posts(invalid_posts, keep=["stock", "saved_dt_utc", "fetched_at"])


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
