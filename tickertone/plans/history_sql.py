"""DuckDB SQL equivalents of the plans in ``history``."""

from tickertone.plans.monitoring_sql import MONITOR_WATCHLIST
from tickertone.plans.shared_sql import BARS, SCORES, daily_rollup_sql, tone
from tickertone.schemas import SCORED_POSTS

REBUILD_SENTIMENT = daily_rollup_sql("scored_posts")

PUBLISH_SENTIMENT_DATABASE = REBUILD_SENTIMENT

APPEND_HISTORY_DATABASE = (
    f"{MONITOR_WATCHLIST} UNION ALL BY NAME SELECT * FROM scored_posts"
)

PUBLISH_CATALOG_TABLES = f"""
WITH {BARS}, sentiment AS ({REBUILD_SENTIMENT}),
held AS (
    SELECT stock AS ticker, saved_dt_utc FROM scored_posts
    UNION ALL BY NAME SELECT ticker, posts, upvotes FROM sentiment
    UNION ALL BY NAME SELECT ticker, trade_date, adj_close FROM bars)
SELECT ticker, count(saved_dt_utc) AS history_rows, max(saved_dt_utc) AS last_saved, count(posts) AS sentiment_days,
       coalesce(sum(posts), 0)::BIGINT AS posts, coalesce(sum(upvotes), 0)::BIGINT AS upvotes,
       count(trade_date) AS bars, max(trade_date) AS last_trade_date, arg_max(adj_close, trade_date) AS adj_close
FROM held GROUP BY ticker"""

MERGE_DAILY_SENTIMENT = daily_rollup_sql(
    "scored_posts",
    """CASE WHEN min(saved_dt_utc) >= TIMESTAMP '2023-12-25' THEN 'inserted'
            WHEN max(saved_dt_utc) < TIMESTAMP '2023-12-25' THEN 'kept' ELSE 'updated' END AS change""",
)

APPEND_SCORED_HISTORY = """
SELECT created_utc::DATE AS post_date, count(*) AS row_count, count(DISTINCT post_id) AS posts,
       count(DISTINCT stock) AS stocks, min(saved_dt_utc) AS first_saved, max(saved_dt_utc) AS last_saved
FROM scored_posts GROUP BY 1"""

UPSERT_LATEST_POSTS = f"""
SELECT *, min(saved_dt_utc) OVER (PARTITION BY stock, post_id) AS first_saved FROM scored_posts
QUALIFY 1 = row_number() OVER (
    PARTITION BY stock, post_id
    ORDER BY saved_dt_utc DESC, {", ".join(f"{name} DESC NULLS LAST" for name in SCORED_POSTS.names)})"""

EXPORT_HISTORY_TEXT = """
SELECT *, replace(strftime(created_utc, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS created_text,
       replace(strftime(saved_dt_utc, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS saved_text
FROM scored_posts"""

RESCORE_HISTORY = f"""
WITH to_score AS (SELECT title AS text FROM scored_posts), {SCORES}
SELECT stock AS ticker, created_utc::DATE AS post_date, count(*) AS row_count,
       avg(scored_posts.compound) AS old_compound,
       avg(scores.compound) AS new_compound,
       count(*) FILTER ({tone("scored_posts.compound")} <> {tone("scores.compound")}) AS changed_rows
FROM scored_posts JOIN scores ON scores.text = title GROUP BY 1, 2"""
