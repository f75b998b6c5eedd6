"""DuckDB SQL for the results of the plans in ``streams`` after all input has been processed."""

from tickertone.plans.monitoring_sql import ENRICHED, staged_cte
from tickertone.plans.shared_sql import (
    MENTIONS,
    POST_LINES,
    PRICE_ENTRIES,
    WATCHED,
    daily_rollup_sql,
    tone,
)

MONITOR_INCREMENTAL = f"""
WITH {WATCHED},
posts AS (
    SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY id, fetched_at::DATE ORDER BY fetched_at DESC) = 1),
{MENTIONS}, {staged_cte(saved="(fetched_at::DATE + 1)::TIMESTAMP")}, {ENRICHED}
SELECT * FROM enriched"""

STREAM_POST_DUMPS = f"WITH {POST_LINES} SELECT DISTINCT * FROM dumped_posts"

STREAM_DAILY_SENTIMENT = daily_rollup_sql("scored_posts")

STREAM_SLIDING_MENTIONS = f"""
WITH {WATCHED}, posts AS (SELECT * FROM raw_posts), {MENTIONS}
SELECT ticker, make_timestamp(slot * 21600 * 1000000) AS window_start, count(DISTINCT id) AS posts
FROM (SELECT ticker, id, floor(created_utc / 21600)::BIGINT - unnest(range(4)) AS slot FROM mentions)
GROUP BY ticker, slot"""

STREAM_DISCUSSION_BURSTS = """
WITH moments AS (
    SELECT stock, created_utc, count(DISTINCT post_id) AS posts,
           created_utc > lag(created_utc) OVER (PARTITION BY stock ORDER BY created_utc) + INTERVAL 30 MINUTES AS opens
    FROM scored_posts GROUP BY stock, created_utc),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY stock ORDER BY created_utc) AS burst FROM moments)
SELECT stock, min(created_utc) AS first_post, max(created_utc) AS last_post, sum(posts)::BIGINT AS posts
FROM numbered GROUP BY stock, burst HAVING sum(posts) >= 3"""

STREAM_SENTIMENT_FLIPS = f"""
WITH posts AS (
    SELECT stock, saved_dt_utc, max(compound) AS score FROM scored_posts GROUP BY stock, saved_dt_utc, post_id),
runs AS (
    SELECT stock, saved_dt_utc, {tone("round(avg(score), 7)")} AS tone, count(*) AS posts, avg(score) AS compound
    FROM posts GROUP BY stock, saved_dt_utc)
SELECT *, lag(saved_dt_utc) OVER in_order AS previous_run FROM runs WHERE tone <> 'neutral'
WINDOW in_order AS (PARTITION BY stock ORDER BY saved_dt_utc) QUALIFY tone <> lag(tone) OVER in_order"""

STREAM_POST_CHANGES = """
WITH fetches AS (
    SELECT DISTINCT id, fetched_at, selftext, author.name AS name, coalesce(stickied, false) AS pin FROM raw_posts),
compared AS (
    SELECT id AS post_id, fetched_at, [
        CASE WHEN selftext IS NOT DISTINCT FROM lag(selftext) OVER in_order THEN NULL
             WHEN selftext IN ('[removed]', '[deleted]') THEN 'removed' ELSE 'edited' END,
        CASE WHEN name IS NULL AND lag(name) OVER in_order IS NOT NULL THEN 'author_deleted' END,
        CASE WHEN pin > lag(pin) OVER in_order THEN 'pinned' WHEN pin < lag(pin) OVER in_order THEN 'unpinned' END
    ] AS changes, lag(fetched_at) OVER in_order AS previous_fetched_at
    FROM fetches WINDOW in_order AS (PARTITION BY id ORDER BY fetched_at))
SELECT * FROM (SELECT post_id, fetched_at, unnest(changes) AS change, previous_fetched_at FROM compared)
WHERE change IS NOT NULL AND previous_fetched_at IS NOT NULL"""

STREAM_TICKER_BOARD = f"""
WITH {PRICE_ENTRIES},
days AS (
    SELECT upper(trim(stock, ' ')) AS ticker, created_utc::DATE AS post_date, count(DISTINCT post_id) AS posts,
           avg(compound) AS compound
    FROM scored_posts GROUP BY 1, 2),
talk AS (SELECT * FROM days QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY post_date DESC) = 1),
quotes AS (
    SELECT ticker, trade_date, close FROM good_entries
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC, recency, position DESC) = 1)
SELECT * FROM talk FULL JOIN quotes USING (ticker)"""
