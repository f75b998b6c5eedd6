"""DuckDB SQL equivalents of the plans in ``searches``."""

from tickertone.plans.checks_sql import VALIDATE_SEARCH_REQUESTS
from tickertone.plans.shared_sql import (
    CREATED_TIMESTAMP,
    HOT_SCORE,
    MENTIONS,
    POSTS,
    RANGE_SECONDS,
    WATCHED,
    WATCHED_MENTIONS,
    relevance,
    created_within,
    search_tokens,
)

_OPTIONAL_DOLLAR = r"\$?"


def _ranking_sql(sort_expr: str, alias: str, predicate: str = "true") -> str:
    return f"""
WITH {WATCHED_MENTIONS},
keyed AS (SELECT *, {sort_expr} AS sort_key FROM mentions WHERE {predicate}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY sort_key DESC NULLS LAST, id)::INT AS rank FROM keyed)
SELECT ticker, rank, id AS post_id, sort_key AS {alias} FROM ranked WHERE rank <= 100 AND stickied IS NOT TRUE"""


SEARCH_TOP = _ranking_sql("ups - downs", "score", created_within(30 * 86400))

SEARCH_COMMENTS = _ranking_sql("num_comments", "comments", created_within(7 * 86400))

SEARCH_HOT = _ranking_sql(HOT_SCORE, "hot")

SEARCH_RELEVANCE = _ranking_sql(
    relevance("ticker"), "relevance", created_within(365 * 86400)
)

TICKER_MENTIONS = f"""
WITH {WATCHED_MENTIONS}
SELECT ticker, id AS post_id, len(list_filter(title_tokens, lambda token: token = ticker))::INT AS title_hits,
       hits - title_hits AS text_hits, tokens
FROM mentions"""

RUN_SEARCH_REQUESTS = f"""
WITH requests AS (SELECT * FROM ({VALIDATE_SEARCH_REQUESTS}) WHERE problem IS NULL),
watched AS (SELECT DISTINCT ticker FROM requests), {POSTS}, {MENTIONS}, {RANGE_SECONDS},
keyed AS (
    SELECT request_id, post_limit, id, stickied, CASE sort_method
        WHEN 'new' THEN created_utc WHEN 'top' THEN ups - downs WHEN 'comments' THEN num_comments WHEN 'hot' THEN {HOT_SCORE}
        ELSE {relevance("request_id")} END AS sort_key
    FROM requests JOIN range_seconds USING (time_range) JOIN mentions USING (ticker)
    WHERE span IS NULL OR {created_within("span")}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY sort_key DESC NULLS LAST, id)::INT AS rank FROM keyed)
SELECT request_id, rank, id AS post_id FROM ranked WHERE rank <= post_limit AND stickied IS NOT TRUE"""

MENTIONS_BY_TIME_RANGE = f"""
WITH {WATCHED_MENTIONS}, {RANGE_SECONDS}
SELECT ticker, time_range, count(id) FILTER (span IS NULL OR {created_within("span")}) AS posts
FROM range_seconds, watched LEFT JOIN mentions USING (ticker) GROUP BY ticker, time_range"""

COMPANY_NAME_MENTIONS = f"""
WITH {POSTS},
names AS (
    SELECT upper(trim(ticker, ' ')) AS ticker, array_to_string({search_tokens("upper(name)")}, ' ') AS phrase
    FROM watchlist WHERE trim(ticker, ' ') <> ''),
texts AS (
    SELECT id, {search_tokens("upper(title)")} || ['|'] || {search_tokens("upper(selftext)")} AS tokens,
           ' ' || array_to_string(tokens, ' ') || ' ' AS spaced
    FROM posts WHERE is_self)
SELECT DISTINCT ticker, id AS post_id, list_contains(tokens, ticker) AS has_ticker
FROM texts JOIN names ON contains(spaced, ' ' || phrase || ' ') WHERE phrase <> ''"""

UNWATCHED_CASHTAGS = rf"""
WITH {WATCHED}, {POSTS},
tokens AS (
    SELECT *,
           unnest(list_distinct({search_tokens("upper(concat_ws(' ', title, selftext))", _OPTIONAL_DOLLAR)})) AS token
    FROM posts)
SELECT token[2:] AS symbol, count(*) AS posts, count(DISTINCT author.name) AS authors, min({CREATED_TIMESTAMP}) AS first_seen,
       max({CREATED_TIMESTAMP}) AS last_seen
FROM tokens WHERE regexp_full_match(token, '\$[A-Z]{{1,5}}(\.[A-Z])?') AND token[2:] NOT IN (SELECT ticker FROM watched)
GROUP BY symbol"""

AMBIGUOUS_TICKERS = f"""
WITH {WATCHED}, {POSTS},
tokens AS (
    SELECT id, unnest({search_tokens("concat_ws(' ', title, selftext)", _OPTIONAL_DOLLAR)}) AS token
    FROM posts WHERE is_self),
hits AS (
    SELECT ticker, id, bool_or(token = ticker OR token LIKE '$%') AS firm
    FROM tokens JOIN watched ON upper(ltrim(token, '$')) = ticker GROUP BY ticker, id)
SELECT ticker, count(*) AS posts, count(*) FILTER (NOT firm) AS loose_posts, avg((NOT firm)::INT) AS loose_share
FROM hits GROUP BY ticker"""
