"""DuckDB SQL equivalents of the plans in ``monitoring``."""

from tickertone.plans.shared_sql import (
    CREATED_TIMESTAMP,
    MENTIONS,
    NORMALIZED,
    POSTS,
    RUN_TIME,
    SCORES,
    VALID_COUNTERS,
    WATCHED_MENTIONS,
    daily_rollup_sql,
)


def staged_cte(limit: int | None = 100, saved: str = RUN_TIME) -> str:
    """Build the ``staged`` CTE from ``mentions``. ``saved`` is the SQL expression for each row's run timestamp."""
    return rf"""
runs AS (SELECT *, {saved} AS saved_dt_utc FROM mentions),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY saved_dt_utc, ticker ORDER BY created_utc DESC, id) AS place FROM runs),
staged AS (
    SELECT id AS post_id, {CREATED_TIMESTAMP} AS created_utc, title, selftext AS text, ups::INT AS upvote, downs::INT AS downvote,
           num_comments::INT AS comments, subreddit.display_name AS subreddit, permalink, author.name AS author_name,
           ticker AS stock, saved_dt_utc, replace(title, ticker, '') AS title_cleaned,
           regexp_replace(selftext, '\n+', ' ', 'g') AS text_cleaned
    FROM placed WHERE place <= {limit or "place"} AND stickied IS NOT TRUE AND {VALID_COUNTERS})"""


# Requires the staged CTE.
ENRICHED = f"""
to_normalize AS (SELECT unnest([title_cleaned, text]) AS text FROM staged), {NORMALIZED},
to_score AS (SELECT title AS text FROM staged), {SCORES},
enriched AS (
    SELECT staged.* REPLACE (titles.cleaned AS title_cleaned, bodies.cleaned AS text_cleaned), neg, neut, pos, compound
    FROM staged
    LEFT JOIN normalized titles ON titles.text = staged.title_cleaned
    LEFT JOIN normalized bodies ON bodies.text = staged.text
    LEFT JOIN scores ON scores.text = staged.title)"""

TICKER_SENTIMENT = f"""
WITH watched AS (SELECT 'ZORV' AS ticker), {POSTS}, {MENTIONS}, {staged_cte()}, {ENRICHED}
SELECT * FROM enriched"""

STAGE_WATCHLIST_POSTS = f"WITH {WATCHED_MENTIONS}, {staged_cte()} SELECT * FROM staged"

MONITOR_WATCHLIST = (
    f"WITH {WATCHED_MENTIONS}, {staged_cte()}, {ENRICHED} SELECT * FROM enriched"
)

BACKFILL_WATCHLIST = f"WITH {WATCHED_MENTIONS}, {staged_cte(limit=None)}, {ENRICHED} SELECT * FROM enriched"

MONITOR_THEN_REBUILD = f"""
WITH {WATCHED_MENTIONS}, {staged_cte()}, {ENRICHED},
history AS (SELECT * FROM scored_posts UNION ALL BY NAME SELECT * FROM enriched)
{daily_rollup_sql("history")}"""

POSTS_TO_DAILY_SENTIMENT = f"WITH {WATCHED_MENTIONS}, {staged_cte(limit=None)}, {ENRICHED} {daily_rollup_sql('enriched')}"

STAGING_WRITE_MODES = """
SELECT mode, mode = 'fail' AS refused, count(id) AS row_count, count(DISTINCT id) AS posts,
       max(fetched_at) AS last_fetched_at
FROM (VALUES ('fail', false), ('replace', true), ('append', false), ('append', true), ('truncate', NULL))
     modes(mode, is_new)
LEFT JOIN raw_posts ON is_new = (fetched_at >= TIMESTAMP '2024-03-01')
GROUP BY mode"""
