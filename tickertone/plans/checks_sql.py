"""DuckDB SQL equivalents of the plans in ``checks``."""

from tickertone.plans.monitoring_sql import staged_cte
from tickertone.plans.shared_sql import (
    BARS,
    CREATED_TIMESTAMP,
    POST_LINES,
    PRICE_ENTRIES,
    WATCHED,
    WATCHED_MENTIONS,
)

CHECK_NON_EMPTY = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM {table}"
    for table in ("raw_posts", "scored_posts", "raw_prices", "watchlist")
)

VALIDATE_POSTS = f"""
WITH findings AS (
    SELECT id AS post_id, fetched_at, unnest([
        CASE WHEN ups IS NULL OR downs IS NULL OR num_comments IS NULL THEN 'null_counter' END,
        CASE WHEN counter NOT BETWEEN -2147483648 AND 2147483647 THEN 'counter_overflow' END,
        CASE WHEN counter < 0 THEN 'negative_counter' END,
        CASE WHEN title IS NULL THEN 'null_title' END,
        CASE WHEN selftext IS NULL THEN 'null_text' END,
        CASE WHEN author.name IS NULL THEN 'no_author' END,
        CASE WHEN subreddit.display_name IS NULL THEN 'no_subreddit' END,
        CASE WHEN {CREATED_TIMESTAMP} > fetched_at THEN 'created_after_fetch' END]) AS problem
    FROM (SELECT *, unnest([ups, downs, num_comments]) AS counter FROM raw_posts))
SELECT DISTINCT * FROM findings WHERE problem IS NOT NULL"""

VALIDATE_SEARCH_REQUESTS = """
SELECT *, CASE
    WHEN ticker IS NULL THEN 'no_ticker'
    WHEN post_limit IS NULL OR post_limit NOT BETWEEN 1 AND 1000 THEN 'bad_limit'
    WHEN sort_method NOT IN ('relevance', 'hot', 'top', 'new', 'comments') THEN 'bad_sort'
    WHEN time_range NOT IN ('all', 'hour', 'day', 'week', 'month', 'year') THEN 'bad_range' END AS problem
FROM (
    SELECT request_id, nullif(upper(trim(ticker, ' ')), '') AS ticker, post_limit,
           coalesce(sort_method, 'new') AS sort_method, coalesce(time_range, 'all') AS time_range
    FROM search_requests)"""

VALIDATE_PRICE_BARS = f"""
WITH {PRICE_ENTRIES},
findings AS (
    SELECT response_id, position, symbol,
           CASE WHEN trade_date IS NULL THEN 'bad_date' WHEN NOT well_formed THEN 'bad_number' END AS problem
    FROM checked_entries
    UNION ALL
    SELECT response_id, position, symbol, CASE
        WHEN position < max(position) OVER (PARTITION BY response_id, trade_date) THEN 'repeated_date'
        WHEN least(open, high, low, close, adj_close, split_coef) <= 0 THEN 'nonpositive_price'
        WHEN exact_volume < 0 OR divident_amt < 0 THEN 'negative_amount'
        WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'outside_range' END
    FROM good_entries)
SELECT * FROM findings WHERE problem IS NOT NULL"""

AUDIT_POST_DUMPS = f"""
WITH {POST_LINES}
SELECT file_name, count(*) AS lines, count(*) FILTER (status = 'blank') AS blank,
       count(*) FILTER (status = 'malformed') AS malformed, count(*) FILTER (status = 'invalid') AS invalid,
       count(*) FILTER (status = 'good') AS good, count(DISTINCT record ->> 'id') FILTER (status = 'good') AS posts
FROM post_lines GROUP BY file_name"""

INGEST_COUNTS = f"""
WITH {WATCHED_MENTIONS}, {staged_cte()},
counts AS (
    SELECT ticker, (SELECT count(*) FROM mentions WHERE mentions.ticker = watched.ticker) AS found,
           (SELECT count(*) FROM staged WHERE stock = watched.ticker) AS kept
    FROM watched)
SELECT ticker, coalesce(sum(found), 0)::BIGINT AS matched, coalesce(sum(kept), 0)::BIGINT AS staged
FROM counts GROUP BY ROLLUP (ticker)"""

POSTS_MISSED_BY_LIMIT = f"""
WITH {WATCHED_MENTIONS},
days AS (SELECT ticker, {CREATED_TIMESTAMP}::DATE AS day, count(*) AS n FROM mentions GROUP BY 1, 2)
SELECT ticker, sum(n)::BIGINT AS posts, max(n) AS peak_posts, first(day ORDER BY n DESC, day) AS peak_date,
       count(*) FILTER (n > 100) AS days_over_limit, sum(greatest(n - 100, 0))::BIGINT AS missed_posts
FROM days GROUP BY ticker"""

PRICE_COVERAGE = f"""
WITH {BARS}
SELECT ticker, count(*) AS bars, min(trade_date)::VARCHAR AS first_date, max(trade_date)::VARCHAR AS last_date
FROM bars GROUP BY ticker"""

TICKERS_WITHOUT_PRICES = f"""
WITH {WATCHED}
SELECT ticker, CASE WHEN count(response_id) = 0 THEN 'no_response' ELSE 'empty_series' END AS reason,
       count(response_id) AS responses, max(fetched_at) AS last_fetched_at
FROM watched LEFT JOIN raw_prices ON upper(trim(symbol, ' ')) = ticker
GROUP BY ticker HAVING count(*) FILTER (len(series) > 0) = 0"""

RUN_HISTORY_AUDIT = """
WITH fetches AS (
    SELECT saved_dt_utc, count(*) AS copies, saved_dt_utc > min(created_utc) + INTERVAL 48 HOURS AS late,
           saved_dt_utc = min(saved_dt_utc) OVER (PARTITION BY stock, post_id) AS earliest
    FROM scored_posts GROUP BY stock, post_id, saved_dt_utc),
calendar AS (
    SELECT unnest(generate_series(min(saved_dt_utc)::DATE, max(saved_dt_utc)::DATE, INTERVAL 1 DAY))::DATE AS run_date
    FROM scored_posts)
SELECT run_date, count(DISTINCT saved_dt_utc) AS runs, coalesce(sum(copies), 0)::BIGINT AS row_count,
       count(*) FILTER (earliest) AS first_fetches, count(*) FILTER (NOT earliest) AS refetches,
       coalesce(sum(copies - 1), 0)::BIGINT AS repeats, count(*) FILTER (earliest AND late) AS late_posts
FROM calendar LEFT JOIN fetches ON saved_dt_utc::DATE = run_date GROUP BY run_date"""
