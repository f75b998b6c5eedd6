"""Keyword search for tickers over fetched posts: matching, time range filters, sorting and limits."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions import quoted
from tickertone.functions.text import count_occurrences, post_text, tokenize_for_search
from tickertone.functions.times import epoch_seconds
from tickertone.operators.dictionary import WordSet
from tickertone.operators.groups import top_n_per_group
from tickertone.operators.joins import join_with_size_hint
from tickertone.operators.posts import (
    drop_stickied,
    get_latest_fetches,
    tag_ticker,
    with_superseding_fetches,
)
from tickertone.operators.watchlist import distinct_tickers, build_ticker_set
from tickertone.session import materialize, materialize_and_measure
from tickertone.settings import (
    DEFAULT_POST_LIMIT,
    DEFAULT_RUN_TIME,
    DEFAULT_SORT_METHOD,
    DEFAULT_TIME_RANGE,
    MAX_POST_LIMIT,
    SettingError,
)

# Lookback period for each time range.
TIME_RANGES = {
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(days=7),
    "month": timedelta(days=30),
    "year": timedelta(days=365),
    "all": None,
}

# In the "hot" ranking, being this many seconds newer is equivalent to having ten times the net votes.
HOT_DECAY_SECONDS = 45_000

# BM25 term frequency saturation and length normalisation parameters (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75

_KEY_DECIMALS = 7

# Columns required to rank mentions.
RANKING_COLUMNS = (
    "ticker",
    "id",
    "created_utc",
    "ups",
    "downs",
    "num_comments",
    "stickied",
    "hits",
    "tokens",
)


def _net_votes() -> Column:
    return F.try_subtract("ups", "downs")


def _hot_score() -> Column:
    net_votes = F.col("ups").cast("double") - F.col("downs")
    log_votes = F.signum(net_votes) * F.log10(F.greatest(F.abs(net_votes), F.lit(1.0)))
    return F.round(log_votes + F.col("created_utc") / HOT_DECAY_SECONDS, _KEY_DECIMALS)


def _bm25_score() -> Column:
    term_freq = F.col("hits")
    length_factor = 1 - BM25_B + BM25_B * F.col("tokens") / F.col("mean_tokens")
    return F.round(
        (BM25_K1 + 1) * term_freq / (term_freq + BM25_K1 * length_factor), _KEY_DECIMALS
    )


# Sort key for each sort method. All keys are sorted in descending order.
SORT_KEYS: dict[str, Callable[[], Column]] = {
    "new": lambda: F.col("created_utc"),
    "top": _net_votes,
    "comments": lambda: F.col("num_comments"),
    "hot": _hot_score,
    "relevance": _bm25_score,
}


@dataclass(frozen=True)
class Search:
    """Settings for an on-demand search. Invalid settings raise ``SettingError``."""

    ticker: str
    limit: int = DEFAULT_POST_LIMIT
    sort_method: str = DEFAULT_SORT_METHOD
    time_range: str = DEFAULT_TIME_RANGE

    def __post_init__(self) -> None:
        _normalize_search_term(self.ticker)
        _validate_choice("sort_method", self.sort_method, SORT_KEYS)
        _validate_choice("time_range", self.time_range, TIME_RANGES)
        if not isinstance(self.limit, int) or not 1 <= self.limit <= MAX_POST_LIMIT:
            raise SettingError(
                f"limit must be a whole number from 1 to {MAX_POST_LIMIT}, not {self.limit!r}"
            )


def mentions_ticker(ticker: str) -> Column:
    """Return a predicate for posts that contain the ticker as a token.

    A substring check runs first to avoid tokenising posts that cannot match.
    """
    term = _normalize_search_term(ticker)
    return F.when(
        F.upper(post_text()).contains(term),
        F.array_contains(tokenize_for_search(post_text()), term),
    )


def in_time_range(time_range: str, as_of: datetime) -> Column:
    """Return a predicate for posts created in the time range ending at ``as_of``. The "all" range is unbounded."""
    _validate_choice("time_range", time_range, TIME_RANGES)
    lookback = TIME_RANGES[time_range]
    if lookback is None:
        return F.lit(True)
    created = F.col("created_utc")
    return (created > epoch_seconds(as_of - lookback)) & (
        created <= epoch_seconds(as_of)
    )


def match_ticker(posts: DataFrame, ticker: str) -> DataFrame:
    """Filter to posts that mention the ticker, case-insensitively and with or without a dollar sign."""
    return posts.filter(mentions_ticker(ticker))


def filter_self_posts(posts: DataFrame) -> DataFrame:
    """Filter to text posts, excluding link posts."""
    return posts.filter("is_self")


def filter_time_range(
    posts: DataFrame, time_range: str, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Filter to posts created in the hour, day, week, month or year ending at ``as_of``; "all" keeps every post."""
    return posts.filter(in_time_range(time_range, as_of))


def search_order(sort_method: str) -> list[Column]:
    """Return a deterministic sort order: the sort key descending, with post id as the tiebreaker."""
    _validate_choice("sort_method", sort_method, SORT_KEYS)
    return [SORT_KEYS[sort_method]().desc_nulls_last(), F.asc("id")]


def sort_new(posts: DataFrame) -> DataFrame:
    """Sort posts by creation time, newest first."""
    return posts.orderBy(search_order("new"))


def sort_top(posts: DataFrame) -> DataFrame:
    """Sort posts by net votes, descending."""
    return posts.orderBy(search_order("top"))


def sort_comments(posts: DataFrame) -> DataFrame:
    """Sort posts by comment count, descending."""
    return posts.orderBy(search_order("comments"))


def sort_hot(posts: DataFrame) -> DataFrame:
    """Sort posts by descending hot score, which combines net votes and recency."""
    return posts.orderBy(search_order("hot"))


def sort_relevance(posts: DataFrame, ticker: str) -> DataFrame:
    """Sort posts by BM25 relevance to the ticker, descending."""
    with_counts = posts.withColumn(
        "_words", tokenize_for_search(post_text())
    ).withColumns(
        {
            "hits": count_occurrences("_words", F.lit(_normalize_search_term(ticker))),
            "tokens": F.array_size("_words"),
        }
    )
    mean_tokens = with_counts.agg(F.avg("tokens")).scalar()
    with_mean = with_counts.withColumn("mean_tokens", F.nullif(mean_tokens, F.lit(0.0)))
    return with_mean.orderBy(search_order("relevance")).select(posts.columns)


def search_posts(
    fetches: DataFrame,
    ticker: str,
    limit: int | None = DEFAULT_POST_LIMIT,
    sort_method: str = DEFAULT_SORT_METHOD,
    time_range: str = DEFAULT_TIME_RANGE,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return sorted text posts whose latest fetch mentions the ticker, with a ``ticker`` column added.

    Stickied posts count towards ``limit``.
    """
    _validate_limit(limit)
    filtered = filter_time_range(filter_self_posts(fetches), time_range, as_of)
    predicate = mentions_ticker(ticker)
    if TIME_RANGES[time_range] is None:
        # With no time range, only the text filter narrows the search. Materialise it so the text is scanned once.
        filtered = materialize(filtered.filter(predicate))
        predicate = F.col("is_self")
    candidates = get_latest_fetches(
        with_superseding_fetches(filtered, fetches), predicate
    )
    if sort_method == "relevance":
        ordered = sort_relevance(materialize(candidates), ticker)
    else:
        ordered = candidates.orderBy(search_order(sort_method))
    return tag_ticker(
        ordered if limit is None else ordered.limit(limit),
        _normalize_search_term(ticker),
        "ticker",
    )


def join_watchlist_posts(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one row per input row and watchlist ``ticker`` it mentions. ``posts`` may be a streaming DataFrame."""
    tokens = posts.withColumn(
        "ticker", F.explode(F.array_distinct(tokenize_for_search(post_text())))
    )
    return join_with_size_hint(
        tokens,
        distinct_tickers(watchlist),
        watchlist.count(),
        ["ticker"],
        spread_by="id",
    )


def with_mentioned_tickers(
    posts: DataFrame, tickers: WordSet, predicate: Column | None = None
) -> DataFrame:
    """Add ``named`` (the ``tickers`` each post mentions, in order and with duplicates) and ``tokens`` (token count).

    Posts that do not satisfy ``predicate`` are not tokenised and get nulls in both columns.
    """
    words = tokenize_for_search(post_text())
    tokenized = posts.withColumn(
        "_words", words if predicate is None else F.when(predicate, words)
    )
    return tickers.look_up(tokenized, _words="_words").selectExpr(
        *map(quoted, posts.columns),
        "array_compact(_words) AS named",
        "array_size(_words) AS tokens",
    )


def get_watchlist_posts(
    fetches: DataFrame,
    tickers: WordSet,
    predicate: Column | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return text posts whose latest fetch mentions any of ``tickers`` and satisfies ``predicate``.

    Adds ``tickers`` (distinct tickers mentioned), ``named`` (all mentions, in order) and ``tokens`` (token count).
    Matching happens during the scan, so the text is only shuffled if the caller selects it.
    """
    matched = with_mentioned_tickers(
        fetches,
        tickers,
        F.col("is_self") if predicate is None else F.col("is_self") & predicate,
    )
    return get_latest_fetches(matched, F.array_size("named") > 0, per).withColumn(
        "tickers", F.array_distinct("named")
    )


def explode_tickers(watchlist_posts: DataFrame) -> DataFrame:
    """Explode :func:`get_watchlist_posts` output to one row per post and ``ticker``, counting mentions in ``hits``."""
    exploded = watchlist_posts.withColumn("ticker", F.explode_outer("tickers"))
    return exploded.withColumn(
        "hits", count_occurrences("named", F.col("ticker"))
    ).drop("tickers", "named")


def find_mentions(
    fetches: DataFrame,
    watchlist: DataFrame,
    predicate: Column | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return one row per watchlist ``ticker`` and text post whose latest fetch mentions it and meets ``predicate``."""
    return explode_tickers(
        get_watchlist_posts(fetches, build_ticker_set(watchlist), predicate, per)
    )


def top_posts_per_ticker(
    mentions: DataFrame,
    sort_method: str = DEFAULT_SORT_METHOD,
    limit: int | None = DEFAULT_POST_LIMIT,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit`` mentions per ticker with their ``rank``, or all mentions unranked without a limit."""
    _validate_limit(limit)
    order = search_order(sort_method)
    keys = ["ticker", *per]
    if limit is None:
        return mentions
    if sort_method == "relevance":
        mentions, metrics = materialize_and_measure(
            mentions, searches=F.count_distinct(*keys)
        )
        mean_lengths = mentions.groupBy(keys).agg(F.avg("tokens").alias("mean_tokens"))
        mentions = join_with_size_hint(
            mentions, mean_lengths, metrics["searches"], keys, spread_by="id"
        )
    return top_n_per_group(mentions, keys, order, limit)


def search_watchlist(
    fetches: DataFrame,
    watchlist: DataFrame,
    sort_method: str = DEFAULT_SORT_METHOD,
    time_range: str = DEFAULT_TIME_RANGE,
    limit: int = DEFAULT_POST_LIMIT,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Search for every watchlist ticker and return ``ticker``, ``rank``, ``post_id`` and ``sort_key``.

    Stickied posts are dropped after ranking, so ``rank`` may have gaps.
    """
    filtered = filter_time_range(filter_self_posts(fetches), time_range, as_of)
    candidates = (
        fetches
        if TIME_RANGES[time_range] is None
        else with_superseding_fetches(filtered, fetches)
    )
    mentions = find_mentions(candidates, watchlist).select(*RANKING_COLUMNS)
    ranked = drop_stickied(top_posts_per_ticker(mentions, sort_method, limit))
    return ranked.select(
        "ticker",
        "rank",
        F.col("id").alias("post_id"),
        SORT_KEYS[sort_method]().alias("sort_key"),
    )


def _normalize_search_term(ticker: str) -> str:
    term = (ticker or "").strip(" ").upper()
    if not term:
        raise SettingError("ticker must not be blank")
    return term


def _validate_choice(setting: str, value: str, choices: dict) -> None:
    if value not in choices:
        raise SettingError(
            f"{setting} must be one of {', '.join(choices)}, not {value!r}"
        )


def _validate_limit(limit: int | None) -> None:
    if limit is not None and limit < 1:
        raise SettingError(f"limit must be at least 1, not {limit}")
