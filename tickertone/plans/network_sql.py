"""DuckDB SQL equivalents of the plans in ``network``."""

from tickertone.plans.shared_sql import WATCHED_MENTIONS

# Requires the CTE named(ticker, id).
_PAIRS = """
totals AS (SELECT ticker, count(*) AS posts FROM named GROUP BY ticker),
pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS posts
    FROM named a JOIN named b ON a.id = b.id AND a.ticker <> b.ticker GROUP BY 1, 2),
recurring AS (
    SELECT pairs.*, a.posts AS posts_a, b.posts AS posts_b
    FROM pairs JOIN totals a ON a.ticker = ticker_a JOIN totals b ON b.ticker = ticker_b WHERE pairs.posts >= 2)"""

TICKER_COMENTIONS = f"""
WITH {WATCHED_MENTIONS}, named AS (SELECT ticker, id FROM mentions), {_PAIRS}
SELECT ticker_a, ticker_b, posts, posts / (posts_a + posts_b - posts) AS jaccard,
       posts * (SELECT count(DISTINCT id) FROM named) / (posts_a * posts_b) AS lift
FROM recurring WHERE ticker_a < ticker_b"""

TICKER_GROUPS = f"""
WITH RECURSIVE named AS (SELECT DISTINCT upper(trim(stock, ' ')) AS ticker, post_id AS id FROM scored_posts), {_PAIRS},
reachable AS (
    SELECT ticker, ticker AS other FROM totals
    UNION
    SELECT ticker, ticker_b
    FROM reachable JOIN recurring ON ticker_a = other WHERE 50 * posts >= posts_a + posts_b - posts)
SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM reachable GROUP BY ticker"""
