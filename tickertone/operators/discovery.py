"""Watchlist coverage of the ticker search: matches, missed mentions and likely false positives."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import (
    SEARCH_TOKEN_PATTERN,
    extract_matches,
    post_text,
    tokenize_for_search,
)
from tickertone.functions.times import epoch_to_timestamp
from tickertone.operators.dictionary import LookupTable
from tickertone.operators.joins import measure_and_join
from tickertone.operators.posts import get_latest_fetches
from tickertone.operators.search import TIME_RANGES, in_time_range
from tickertone.operators.watchlist import distinct_tickers, listings, build_ticker_set

# A cashtag symbol without its dollar sign: up to five letters and an optional share class.
CASHTAG_SYMBOL_PATTERN = r"^[A-Z]{1,5}(\.[A-Z])?\z"


def count_mentions_by_time_range(
    mentions: DataFrame, watchlist: DataFrame, as_of: datetime
) -> DataFrame:
    """Count posts per watchlist ticker and search time range, including zero counts."""
    counts = mentions.groupBy("ticker").agg(
        *(F.count_if(in_time_range(name, as_of)).alias(name) for name in TIME_RANGES)
    )
    watchlist_counts = (
        distinct_tickers(watchlist).join(counts, "ticker", "left").fillna(0)
    )
    return watchlist_counts.unpivot("ticker", list(TIME_RANGES), "time_range", "posts")


def find_company_mentions(fetches: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Find text posts that mention a watchlist company by name, and flag whether they also contain its ticker.

    Candidate n-grams are generated only where a token matches the first word of a company name, and only in the
    lengths of those names. They are matched with an equi-join, so the cost does not grow with the number of names
    that share a first word.
    """
    names = (
        listings(watchlist)
        .select("ticker", tokenize_for_search("name").alias("words"))
        .filter(F.array_size("words") > 0)
    )
    name_lengths = LookupTable(
        names.groupBy(F.get("words", 0).alias("word")).agg(
            F.collect_set(F.array_size("words")).alias("value")
        )
    )
    name_phrases = names.select(
        "ticker", F.array_join("words", " ").alias("phrase")
    ).distinct()

    # The separator is not a valid token, so a match cannot span the title and the body.
    title, body = (
        F.coalesce(tokenize_for_search(text_col), F.array())
        for text_col in ("title", "selftext")
    )
    words = F.when(F.col("is_self"), F.concat(title, F.array(F.lit("|")), body))
    posts = name_lengths.look_up(
        fetches.select("id", "fetched_at", words.alias("words")), lengths="words"
    )
    post_ngrams = (
        build_ticker_set(watchlist)
        .look_up(posts, named="words")
        .selectExpr(
            "id",
            "fetched_at",
            "array_distinct(array_compact(named)) AS named",
            """array_distinct(flatten(array_compact(transform(lengths, (sizes, start) ->
               transform(sizes, size -> array_join(slice(words, start + 1, size), ' ')))))) AS phrases""",
        )
    )
    candidates = get_latest_fetches(post_ngrams).select(
        "id", "named", F.explode("phrases").alias("phrase")
    )
    return (
        measure_and_join(candidates, name_phrases, ["phrase"], spread_by="id")
        .selectExpr(
            "ticker", "id AS post_id", "array_contains(named, ticker) AS has_ticker"
        )
        .distinct()
    )


def find_unwatched_cashtags(fetches: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Find cashtags that are not on the watchlist, with post and author counts and first and last seen times."""
    cashtags = extract_matches(F.upper(post_text()), rf"\$({SEARCH_TOKEN_PATTERN})", 1)
    symbols = F.filter(
        F.array_distinct(cashtags), lambda token: token.rlike(CASHTAG_SYMBOL_PATTERN)
    )
    posts = get_latest_fetches(
        fetches.withColumns({"author": F.col("author.name"), "symbols": symbols})
    )
    symbol_stats = (
        posts.withColumn("symbol", F.explode("symbols"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("author").alias("authors"),
            epoch_to_timestamp(F.min("created_utc")).alias("first_seen"),
            epoch_to_timestamp(F.max("created_utc")).alias("last_seen"),
        )
    )
    return symbol_stats.join(
        distinct_tickers(watchlist).toDF("symbol"), "symbol", "left_anti"
    )


def compute_ambiguous_match_share(
    fetches: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Compute the share of each ticker's posts in which it never appears in uppercase or as a cashtag."""
    raw_tokens = F.when(
        F.col("is_self"), extract_matches(post_text(), rf"\$?{SEARCH_TOKEN_PATTERN}")
    )
    posts = fetches.select("id", "fetched_at", raw_tokens.alias("written")).withColumn(
        "tokens",
        F.transform(
            "written", lambda token: F.upper(F.substring_index(token, "$", -1))
        ),
    )
    matches = (
        build_ticker_set(watchlist)
        .look_up(posts, named="tokens")
        .selectExpr(
            "id",
            "fetched_at",
            "array_distinct(array_compact(named)) AS tickers",
            """array_distinct(filter(named, (ticker, place) ->
               ticker IS NOT NULL AND (written[place] = ticker OR startswith(written[place], '$')))) AS firm""",
        )
    )
    mentions = get_latest_fetches(matches).select(
        "firm", F.explode("tickers").alias("ticker")
    )
    counts = mentions.groupBy("ticker").agg(
        F.count("*").alias("posts"),
        F.count_if(~F.array_contains("firm", F.col("ticker"))).alias("loose_posts"),
    )
    return counts.withColumn("loose_share", F.col("loose_posts") / F.col("posts"))
