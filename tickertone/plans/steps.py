"""Individual job steps, each applied to a full input table so its output can be inspected on real data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions import text, times
from tickertone.operators import (
    normalize,
    posts,
    prices,
    rollup,
    search,
    sentiment,
    watchlist,
    words,
)
from tickertone.operators.posts import FETCH_KEY
from tickertone.plans.shared import write_archive_as_jsonl
from tickertone.settings import DEFAULT_POST_LIMIT, DEFAULT_RUN_TIME, DEFAULT_TICKER
from tickertone.sources import dumps, inputs, sinks
from tickertone.sources.inputs import input_path, read_input, read_inputs
from tickertone.sources.warehouse import BY_POST_DATE, Warehouse

_ENTRY = ("response_id", "position")


def read_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the watchlist as stored."""
    return inputs.read_watchlist(spark, input_path(data_dir, "watchlist"))


def read_table(
    spark: SparkSession, data_dir: str, name: str = "scored_posts"
) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_input(spark, data_dir, name)


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read posts from the JSON Lines dumps and flatten them to the staging columns."""
    return posts.flatten_posts(
        dumps.read_posts(spark, write_archive_as_jsonl(spark, data_dir, "post_dumps"))
    )


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all entries from the price dumps, leaving the values as strings."""
    return dumps.read_prices(
        spark, write_archive_as_jsonl(spark, data_dir, "price_dumps")
    ).select("symbol", F.inline("series"))


def write_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all raw posts, write them to a new staging table and read it back."""
    table = Warehouse(spark).staging("all_fetches")
    sinks.write_staging(posts.flatten_posts(_read_fetches(spark, data_dir)), table)
    return table.read()


def append_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the scored posts to a new history table partitioned by ``post_date`` and read it back."""
    history = Warehouse(spark, history_layout=BY_POST_DATE).history
    sinks.append_scored(_read_scored_posts(spark, data_dir), history, "archive")
    return history.scan()


def append_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the daily bars for watchlist tickers to a new price table and read it back."""
    table = Warehouse(spark).prices
    sinks.append_prices(
        prices.build_daily_bars(
            *read_inputs(spark, data_dir, "raw_prices", "watchlist")
        ),
        table,
    )
    return table.read()


def match_ticker(
    spark: SparkSession, data_dir: str, ticker: str = DEFAULT_TICKER
) -> DataFrame:
    """Return the raw posts that mention ``ticker``."""
    return search.match_ticker(_read_fetches(spark, data_dir), ticker).select(
        *FETCH_KEY, "title"
    )


def filter_self_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw posts to text (self) posts."""
    return search.filter_self_posts(_read_fetches(spark, data_dir)).select(
        *FETCH_KEY, "title"
    )


def filter_time_range(
    spark: SparkSession,
    data_dir: str,
    time_range: str = "month",
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return the raw posts created within ``time_range`` as of ``run_time``."""
    return search.filter_time_range(
        _read_fetches(spark, data_dir), time_range, run_time
    ).select(*FETCH_KEY, "title")


def drop_stickied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw posts that are not stickied (pinned)."""
    return posts.drop_stickied(_read_fetches(spark, data_dir)).select(
        *FETCH_KEY, "title"
    )


def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw posts to the staging columns."""
    return posts.flatten_posts(_read_fetches(spark, data_dir))


def tag_ticker(
    spark: SparkSession, data_dir: str, ticker: str = DEFAULT_TICKER
) -> DataFrame:
    """Return the raw posts that mention ``ticker``, with ``stock`` set to that ticker."""
    return posts.tag_ticker(match_ticker(spark, data_dir, ticker), ticker)


def stamp_load_time(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Add ``run_time`` to each raw post as its load timestamp."""
    return posts.stamp_load_time(
        _read_fetches(spark, data_dir).select(*FETCH_KEY), run_time
    )


def cast_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast vote and comment counts to 32-bit integers, dropping raw posts with invalid counts."""
    valid_posts = posts.flatten_posts(
        _read_fetches(spark, data_dir).filter(posts.has_valid_counters())
    )
    return posts.cast_counters(valid_posts).select("post_id", *posts.STAGED_COUNTERS)


def name_price_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the date and numeric fields of each parsable price entry and apply the price table's column names."""
    bars = prices.name_price_columns(_read_parsable_entries(spark, data_dir))
    return bars.select(*_ENTRY, "trade_date", *prices.BAR_FIELDS)


def cast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the volume of each parsable price entry to an integer."""
    return prices.cast_volume(_read_parsable_entries(spark, data_dir)).select(
        *_ENTRY, "volume"
    )


def join_watchlist_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw posts to the watchlist, returning one row per fetch and mentioned ticker."""
    raw_posts, watchlist_df = read_inputs(spark, data_dir, "raw_posts", "watchlist")
    return search.join_watchlist_posts(raw_posts, watchlist_df).select(
        "ticker", *FETCH_KEY
    )


def join_watchlist_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing prices from all price responses for watchlist tickers."""
    raw_prices, watchlist_df = read_inputs(spark, data_dir, "raw_prices", "watchlist")
    entries = prices.explode_price_entries(
        prices.join_watchlist_prices(
            prices.with_normalized_ticker(raw_prices), watchlist_df
        )
    )
    return prices.to_typed_bars(entries).select(
        "ticker", *_ENTRY, "trade_date", "close"
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post counts, engagement and sentiment per ticker and day."""
    return rollup.daily_sentiment(_read_scored_posts(spark, data_dir))


def daily_post_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct posts per ticker and day."""
    return rollup.daily_post_count(_read_scored_posts(spark, data_dir))


def daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum votes and comments per ticker and day."""
    return rollup.daily_engagement(_read_scored_posts(spark, data_dir))


def daily_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment scores per ticker and day."""
    return rollup.daily_polarity(_read_scored_posts(spark, data_dir))


def order_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the daily rollup by ticker and date."""
    return rollup.order_daily(daily_sentiment(spark, data_dir))


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct watchlist tickers."""
    return watchlist.distinct_tickers(read_input(spark, data_dir, "watchlist"))


def top_posts_per_ticker(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_POST_LIMIT
) -> DataFrame:
    """Return each watchlist ticker's newest posts, including stickied posts."""
    mentions = search.find_mentions(
        *read_inputs(spark, data_dir, "raw_posts", "watchlist")
    )
    return search.top_posts_per_ticker(mentions, "new", limit).select(
        "ticker", "rank", "id", "created_utc"
    )


def sort_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all posts by creation time, descending."""
    return search.sort_new(_read_latest_posts(spark, data_dir)).select(
        "id", "created_utc"
    )


def sort_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all posts by net votes, descending."""
    return search.sort_top(_read_latest_posts(spark, data_dir)).select(
        "id", "ups", "downs"
    )


def sort_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all posts by comment count, descending."""
    return search.sort_comments(_read_latest_posts(spark, data_dir)).select(
        "id", "num_comments"
    )


def sort_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all posts by hot score, descending."""
    return search.sort_hot(_read_latest_posts(spark, data_dir)).select(
        "id", "created_utc", "ups", "downs"
    )


def sort_relevance(
    spark: SparkSession, data_dir: str, ticker: str = DEFAULT_TICKER
) -> DataFrame:
    """Sort all text posts that mention ``ticker`` by relevance, descending."""
    return search.search_posts(
        _read_fetches(spark, data_dir), ticker, None, "relevance"
    ).select("id", "title")


def search_posts(
    spark: SparkSession,
    data_dir: str,
    ticker: str = DEFAULT_TICKER,
    limit: int = DEFAULT_POST_LIMIT,
) -> DataFrame:
    """Return the newest text posts that mention ``ticker``."""
    return search.search_posts(_read_fetches(spark, data_dir), ticker, limit).select(
        "id", "created_utc", "title"
    )


def strip_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each scored post's own ticker from its title."""
    return _read_scored_posts(spark, data_dir).select(
        "post_id", "stock", text.strip_ticker("title", "stock").alias("title_cleaned")
    )


def collapse_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove newlines from each raw post's body."""
    return _read_fetches(spark, data_dir).select(
        *FETCH_KEY, text.collapse_newlines("selftext").alias("text_cleaned")
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw post's creation time from epoch seconds to a timestamp."""
    return _read_fetches(spark, data_dir).select(
        *FETCH_KEY, times.epoch_to_timestamp("created_utc").alias("created_utc")
    )


def post_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each scored post's ``post_date``, the date used for daily aggregation."""
    return _read_scored_posts(spark, data_dir).select(
        "post_id", "stock", times.post_date().alias("post_date")
    )


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each scored post's ``post_date`` as a string."""
    return post_date(spark, data_dir).withColumn(
        "post_date", times.format_date("post_date")
    )


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each raw post's body."""
    return _concat_tokens(_read_body_tokens(spark, data_dir))


def filter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each raw post's body, dropping stop words and non-alphabetic tokens."""
    stop_words = words.build_stop_word_set(read_input(spark, data_dir, "stop_words"))
    return _concat_tokens(
        normalize.filter_tokens(
            _read_body_tokens(spark, data_dir), "tokens", stop_words
        )
    )


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize all tokens in each raw post's body."""
    lemmas = words.build_lemma_dictionary(read_input(spark, data_dir, "lemmas"))
    return _concat_tokens(
        normalize.lemmatize_tokens(_read_body_tokens(spark, data_dir), "tokens", lemmas)
    )


def score_sentiment(
    spark: SparkSession, data_dir: str, column: str = "selftext"
) -> DataFrame:
    """Compute sentiment scores for a text column of the raw posts, by default the full body."""
    lexicon = words.build_lexicon_dictionary(read_input(spark, data_dir, "lexicon"))
    return sentiment.score_sentiment(
        _read_fetches(spark, data_dir), lexicon, column
    ).select(*FETCH_KEY, *sentiment.SCORES)


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_posts")


def _read_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.get_latest_fetches(_read_fetches(spark, data_dir))


def _read_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "scored_posts")


def _read_parsable_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.filter_parsable_entries(
        prices.explode_price_entries(read_input(spark, data_dir, "raw_prices"))
    )


def _read_body_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.tokenize_text(
        _read_fetches(spark, data_dir).selectExpr(*FETCH_KEY, "selftext AS tokens"),
        "tokens",
    )


def _concat_tokens(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn("tokens", F.array_join("tokens", " "))
