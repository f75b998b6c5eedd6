"""DuckDB SQL equivalents of the plans in ``steps``."""

from tickertone.plans.loading_sql import REFRESH_PRICES
from tickertone.plans.shared_sql import (
    BASE_FORMS,
    CREATED_TIMESTAMP,
    DUMPED_PRICE_ENTRIES,
    HOT_SCORE,
    MENTIONS,
    POST_LINES,
    POSTS,
    PRICE_ENTRIES,
    RUN_TIME,
    SCORES,
    VALID_COUNTERS,
    WATCHED,
    WATCHED_MENTIONS,
    relevance,
    daily_rollup_sql,
    text_tokens,
    created_within,
    search_tokens,
)

_POST_TOKENS = search_tokens("upper(concat_ws(' ', title, selftext))")
_SINGLE_TICKER_MENTIONS = f"watched AS (SELECT 'ZORV' AS ticker), {POSTS}, {MENTIONS}"


def _transform_tokens_sql(token_expr: str, predicate: str = "true") -> str:
    return f"""
WITH {BASE_FORMS},
bodies AS (SELECT DISTINCT selftext, {text_tokens("selftext")} AS pieces FROM raw_posts),
rewritten AS (
    SELECT selftext, string_agg({token_expr}, ' ' ORDER BY place) AS words
    FROM (SELECT selftext, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM bodies)
    LEFT JOIN base_forms ON word = lower(piece) WHERE {predicate} GROUP BY selftext)
SELECT id, fetched_at, CASE WHEN selftext IS NOT NULL THEN coalesce(words, '') END AS tokens
FROM raw_posts LEFT JOIN rewritten USING (selftext)"""


READ_WATCHLIST = "SELECT ticker, name FROM watchlist"

READ_TABLE = "SELECT * FROM scored_posts"

READ_POSTS = f"""
WITH {POST_LINES}
SELECT id AS post_id, {CREATED_TIMESTAMP} AS created_utc, title, selftext AS text, ups AS upvote, downs AS downvote,
       num_comments AS comments, subreddit, permalink, author_name
FROM dumped_posts"""

READ_PRICES = (
    f"WITH {DUMPED_PRICE_ENTRIES} SELECT ticker AS symbol, entry.* FROM entries"
)

FLATTEN_POSTS = f"""
SELECT id AS post_id, {CREATED_TIMESTAMP} AS created_utc, title, selftext AS text, ups AS upvote, downs AS downvote,
       num_comments AS comments, subreddit.display_name AS subreddit, permalink, author.name AS author_name
FROM raw_posts"""

WRITE_STAGING = FLATTEN_POSTS

APPEND_SCORED = "SELECT *, created_utc::DATE AS post_date FROM scored_posts"

APPEND_PRICES = REFRESH_PRICES

MATCH_TICKER = f"SELECT id, fetched_at, title FROM raw_posts WHERE list_contains({_POST_TOKENS}, 'ZORV')"

FILTER_SELF_POSTS = "SELECT id, fetched_at, title FROM raw_posts WHERE is_self"

FILTER_TIME_RANGE = (
    f"SELECT id, fetched_at, title FROM raw_posts WHERE {created_within(30 * 86400)}"
)

DROP_STICKIED = "SELECT id, fetched_at, title FROM raw_posts WHERE stickied IS NOT TRUE"

TAG_TICKER = f"SELECT *, 'ZORV' AS stock FROM ({MATCH_TICKER})"

STAMP_LOAD_TIME = f"SELECT id, fetched_at, {RUN_TIME} AS saved_dt_utc FROM raw_posts"

CAST_COUNTERS = f"""
SELECT id AS post_id, ups::INT AS upvote, downs::INT AS downvote, num_comments::INT AS comments
FROM raw_posts WHERE {VALID_COUNTERS}"""

NAME_PRICE_COLUMNS = f"""
WITH {PRICE_ENTRIES}
SELECT response_id, position, trade_date, open, high, low, close, adj_close, exact_volume AS volume, divident_amt,
       split_coef
FROM good_entries"""

CAST_VOLUME = (
    f"WITH {PRICE_ENTRIES} SELECT response_id, position, volume FROM good_entries"
)

JOIN_WATCHLIST_POSTS = f"""
WITH {WATCHED}
SELECT ticker, id, fetched_at
FROM (SELECT *, unnest(list_distinct({_POST_TOKENS})) AS ticker FROM raw_posts) JOIN watched USING (ticker)"""

JOIN_WATCHLIST_PRICES = f"""
WITH {WATCHED}, {PRICE_ENTRIES}
SELECT ticker, response_id, position, trade_date, close FROM good_entries JOIN watched USING (ticker)"""

DAILY_SENTIMENT = daily_rollup_sql("scored_posts")

DAILY_POST_COUNT = f"SELECT ticker, post_date, posts FROM ({DAILY_SENTIMENT})"

DAILY_ENGAGEMENT = (
    f"SELECT ticker, post_date, upvotes, downvotes, comments FROM ({DAILY_SENTIMENT})"
)

DAILY_POLARITY = (
    f"SELECT ticker, post_date, negative, positive, compound FROM ({DAILY_SENTIMENT})"
)

ORDER_DAILY = f"{DAILY_SENTIMENT} ORDER BY ticker, post_date"

DISTINCT_TICKERS = f"WITH {WATCHED} SELECT * FROM watched"

TOP_POSTS_PER_TICKER = f"""
WITH {WATCHED_MENTIONS}
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY created_utc DESC, id)::INT AS rank, id, created_utc
FROM mentions QUALIFY rank <= 100"""

SORT_NEW = (
    f"WITH {POSTS} SELECT id, created_utc FROM posts ORDER BY created_utc DESC, id"
)

SORT_TOP = f"WITH {POSTS} SELECT id, ups, downs FROM posts ORDER BY ups - downs DESC NULLS LAST, id"

SORT_COMMENTS = f"WITH {POSTS} SELECT id, num_comments FROM posts ORDER BY num_comments DESC NULLS LAST, id"

SORT_HOT = f"WITH {POSTS} SELECT id, created_utc, ups, downs FROM posts ORDER BY {HOT_SCORE} DESC NULLS LAST, id"

SORT_RELEVANCE = f"WITH {_SINGLE_TICKER_MENTIONS} SELECT id, title FROM mentions ORDER BY {relevance('ticker')} DESC, id"

SEARCH_POSTS = f"WITH {_SINGLE_TICKER_MENTIONS} SELECT id, created_utc, title FROM mentions ORDER BY created_utc DESC, id LIMIT 100"

STRIP_TICKER = "SELECT post_id, stock, replace(title, stock, '') AS title_cleaned FROM scored_posts"

COLLAPSE_NEWLINES = r"SELECT id, fetched_at, regexp_replace(selftext, '\n+', ' ', 'g') AS text_cleaned FROM raw_posts"

EPOCH_TO_TIMESTAMP = (
    f"SELECT id, fetched_at, {CREATED_TIMESTAMP} AS created_utc FROM raw_posts"
)

POST_DATE = "SELECT post_id, stock, created_utc::DATE AS post_date FROM scored_posts"

FORMAT_DATE = "SELECT post_id, stock, strftime(created_utc, '%Y-%m-%d') AS post_date FROM scored_posts"

TOKENIZE_TEXT = _transform_tokens_sql("piece")

FILTER_TOKENS = _transform_tokens_sql(
    "lower(piece)",
    r"regexp_full_match(piece, '\pL+') AND lower(piece) NOT IN (SELECT word FROM stop_words)",
)

LEMMATIZE_TOKENS = _transform_tokens_sql("coalesce(lemma, lower(piece))")

SCORE_SENTIMENT = f"""
WITH to_score AS (SELECT selftext AS text FROM raw_posts), {SCORES}
SELECT id, fetched_at, neg, neut, pos, compound FROM raw_posts LEFT JOIN scores ON text = selftext"""
