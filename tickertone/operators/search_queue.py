"""Batch execution of queued on-demand searches in a single pass over the posts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import normalize_ticker
from tickertone.operators.groups import top_n_per_group
from tickertone.operators.joins import join_with_size_hint
from tickertone.operators.posts import drop_stickied
from tickertone.operators.search import (
    RANKING_COLUMNS,
    SORT_KEYS,
    TIME_RANGES,
    find_mentions,
    in_time_range,
)
from tickertone.session import (
    materialize,
    materialize_and_measure,
    repartition_to_cores,
)
from tickertone.settings import DEFAULT_SORT_METHOD, DEFAULT_TIME_RANGE, MAX_POST_LIMIT

# Target requests per salt bucket. A popular search's ranking is replicated to spread the skewed join across tasks.
REQUESTS_PER_COPY = 1000

_SEARCH = ["ticker", "sort_method", "time_range"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults to each request and record its first validation error in ``problem`` (null if valid)."""
    with_defaults = requests.select(
        "request_id",
        F.nullif(normalize_ticker("ticker"), F.lit("")).alias("ticker"),
        "post_limit",
        F.coalesce("sort_method", F.lit(DEFAULT_SORT_METHOD)).alias("sort_method"),
        F.coalesce("time_range", F.lit(DEFAULT_TIME_RANGE)).alias("time_range"),
    )
    limit = F.col("post_limit")
    validation_error = (
        F.when(F.col("ticker").isNull(), "no_ticker")
        .when(limit.isNull() | ~limit.between(1, MAX_POST_LIMIT), "bad_limit")
        .when(~F.col("sort_method").isin(*SORT_KEYS), "bad_sort")
        .when(~F.col("time_range").isin(*TIME_RANGES), "bad_range")
    )
    return with_defaults.withColumn("problem", validation_error)


def execute_requests(
    requests: DataFrame, fetches: DataFrame, as_of: datetime
) -> DataFrame:
    """Execute all valid requests and return ``request_id``, ``rank`` and ``post_id`` for each result.

    Requests that differ only in their limit share one ranking, so each distinct search is computed once.
    """
    valid_requests = validate_requests(requests).filter(F.col("problem").isNull())
    mentions = materialize(
        find_mentions(fetches, valid_requests.select("ticker").distinct()).select(
            *RANKING_COLUMNS
        )
    )
    searches, metrics = materialize_and_measure(
        _deduplicate_searches(valid_requests, mentions, as_of), size=F.count("*")
    )
    candidates = join_with_size_hint(
        repartition_to_cores(mentions),
        searches,
        metrics["size"],
        ["ticker"],
        spread_by="id",
    )
    rankings = _rank_candidates(candidates, as_of).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )

    salted_requests = join_with_size_hint(
        valid_requests, searches, metrics["size"], _SEARCH, spread_by="request_id"
    ).select(
        "request_id",
        "post_limit",
        "search_id",
        F.pmod(F.hash("request_id"), "copies").alias("copy"),
    )
    results = F.filter("results", lambda result: result["rank"] <= F.col("post_limit"))
    return salted_requests.join(rankings.hint("merge"), ["search_id", "copy"]).select(
        "request_id", F.inline(results)
    )


def _deduplicate_searches(
    requests: DataFrame, mentions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each distinct search with its maximum limit, salt bucket count (``copies``) and mean candidate length."""
    searches = requests.groupBy(_SEARCH).agg(
        F.min("request_id").alias("search_id"),
        F.max("post_limit").alias("depth"),
        F.ceil(F.count("*") / REQUESTS_PER_COPY).alias("copies"),
    )
    means = [
        F.avg(F.when(in_time_range(name, as_of), F.col("tokens")))
        for name in TIME_RANGES
    ]
    lengths = mentions.groupBy("ticker").agg(
        F.map_from_arrays(F.lit(list(TIME_RANGES)), F.array(means)).alias("means")
    )
    return (
        searches.join(lengths, "ticker")
        .withColumn("mean_tokens", F.col("means")[F.col("time_range")])
        .drop("means")
    )


def _rank_candidates(candidates: DataFrame, as_of: datetime) -> DataFrame:
    """Rank the mentions joined to each search and collect at most ``MAX_POST_LIMIT`` of them into ``results``."""
    in_range = F.coalesce(
        *(
            F.when(F.col("time_range") == name, in_time_range(name, as_of))
            for name in TIME_RANGES
        )
    )
    sort_keys = {
        f"key_{name}": F.when(F.col("sort_method") == name, key_fn())
        for name, key_fn in SORT_KEYS.items()
    }
    filtered = candidates.filter(in_range).withColumns(sort_keys)
    ranked = top_n_per_group(
        filtered,
        ["search_id"],
        [*map(F.desc_nulls_last, sort_keys), "id"],
        MAX_POST_LIMIT,
    )
    return (
        drop_stickied(ranked.filter(F.col("rank") <= F.col("depth")))
        .groupBy("search_id", "copies")
        .agg(
            F.collect_list(F.struct("rank", F.col("id").alias("post_id"))).alias(
                "results"
            )
        )
    )
