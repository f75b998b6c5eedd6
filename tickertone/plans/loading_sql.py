"""DuckDB SQL equivalents of the plans in ``loading``."""

from tickertone.plans.monitoring_sql import ENRICHED, staged_cte
from tickertone.plans.shared_sql import (
    BAR_COLUMNS,
    BARS,
    DUMPED_PRICE_ENTRIES,
    VALID_ENTRIES,
    MENTIONS,
    POST_LINES,
    PRICE_ENTRIES,
    WATCHED,
)

LOAD_WATCHLIST = """
SELECT upper(trim(ticker, ' ')) AS ticker, min(name) FILTER (name <> '') AS name, count(*) AS listings
FROM watchlist WHERE trim(ticker, ' ') <> '' GROUP BY 1"""

READ_POST_DUMPS = f"WITH {POST_LINES} SELECT * FROM dumped_posts"

SCORE_POST_DUMPS = f"""
WITH {POST_LINES}, {WATCHED},
posts AS (
    SELECT * REPLACE (struct_pack(display_name := subreddit) AS subreddit), struct_pack(name := author_name) AS author
    FROM filed_posts JOIN (SELECT file_name, max(landed_at) AS landed_at FROM post_dumps GROUP BY 1) USING (file_name)
    WHERE created_utc >= epoch(TIMESTAMP '0001-01-01') AND created_utc < epoch(TIMESTAMP '10000-01-01')),
{MENTIONS}, {staged_cte(limit=None, saved="landed_at")}, {ENRICHED}
SELECT * FROM enriched"""

READ_PRICE_DUMPS = f"WITH {DUMPED_PRICE_ENTRIES}, {VALID_ENTRIES} SELECT {BAR_COLUMNS} FROM good_entries"

REFRESH_PRICES = f"WITH {BARS} SELECT * FROM bars"

PUBLISH_PRICES_DATABASE = REFRESH_PRICES

UPSERT_PRICE_BARS = f"""
WITH {PRICE_ENTRIES}
SELECT {BAR_COLUMNS}, response_id FROM good_entries
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY recency, position DESC) = 1"""
