"""DuckDB SQL equivalents of the plans in ``markets``."""

from tickertone.plans.reports_sql import DAILY_SENTIMENT_CTE, MENTION_SPIKES
from tickertone.plans.shared_sql import BARS, PRICE_ENTRIES, current_posts

_RETURNS = f"""{BARS},
priced AS (
    SELECT *, adj_close / lag(adj_close) OVER by_date - 1 AS daily_return,
           lead(adj_close) OVER by_date / adj_close - 1 AS next_return, row_number() OVER by_date AS bar
    FROM bars WHERE adj_close > 0 WINDOW by_date AS (PARTITION BY ticker ORDER BY trade_date))"""

_BARS_WITH_SENTIMENT = f"""{_RETURNS}, {DAILY_SENTIMENT_CTE},
discussed AS (SELECT * FROM priced JOIN daily_tone USING (ticker) WHERE post_date = trade_date)"""

PRICE_RETURNS = f"""
WITH {_RETURNS}
SELECT ticker, trade_date, daily_return,
       CASE WHEN count(adj_close) OVER twenty = 20 THEN avg(adj_close) OVER twenty END AS average_20,
       CASE WHEN count(daily_return) OVER twenty = 20 THEN stddev_samp(daily_return) OVER twenty END AS volatility_20,
       adj_close / max(adj_close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS drawdown
FROM priced WINDOW twenty AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)"""

WEEKLY_PRICE_BARS = f"""
WITH {BARS}
SELECT ticker, date_trunc('week', trade_date)::DATE AS week_start, count(*)::INT AS bars,
       arg_min(open, trade_date) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, trade_date) AS close,
       arg_max(adj_close, trade_date) AS adj_close,
       sum(volume)::BIGINT AS volume, sum(divident_amt) AS divident_amt
FROM bars GROUP BY 1, 2"""

MISSING_TRADING_DAYS = f"""
WITH {BARS},
calendar AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day FROM bars GROUP BY trade_date),
steps AS (
    SELECT ticker, day, lead(day) OVER (PARTITION BY ticker ORDER BY day) AS next_day
    FROM bars JOIN calendar USING (trade_date))
SELECT ticker, opening.trade_date AS gap_start, closing.trade_date AS gap_end,
       (next_day - steps.day - 1)::INT AS missing_days
FROM steps JOIN calendar opening ON opening.day = steps.day + 1 JOIN calendar closing ON closing.day = next_day - 1
WHERE next_day > steps.day + 1"""

PRICE_RESTATEMENTS = f"""
WITH {PRICE_ENTRIES},
sides AS (
    SELECT ticker, trade_date, recency, adj_close,
           [open, high, low, close, adj_close, exact_volume, divident_amt, split_coef] AS numbers
    FROM good_entries WHERE ticker IN (SELECT ticker FROM answers WHERE recency = 2)
    QUALIFY row_number() OVER (PARTITION BY response_id, trade_date ORDER BY position DESC) = 1)
SELECT ticker, trade_date,
       CASE WHEN older.recency IS NULL THEN 'added' WHEN newer.recency IS NULL THEN 'dropped'
            ELSE 'restated' END AS change,
       older.adj_close AS old_adj_close, newer.adj_close AS new_adj_close
FROM (SELECT * FROM sides WHERE recency = 2) older
FULL JOIN (SELECT * FROM sides WHERE recency = 1) newer USING (ticker, trade_date)
WHERE older.numbers IS DISTINCT FROM newer.numbers"""

AUDIT_PRICE_ADJUSTMENTS = f"""
WITH {BARS}
SELECT ticker, trade_date, adj_close / lag(adj_close) OVER by_date AS reported_ratio,
       (close + divident_amt) * split_coef / lag(close) OVER by_date AS implied_ratio
FROM bars WHERE close > 0 AND adj_close > 0 AND split_coef > 0
WINDOW by_date AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY abs(reported_ratio - implied_ratio) > 0.001"""

SENTIMENT_PRICE_PANEL = f"""
WITH {_RETURNS}, {current_posts("created_utc", "compound", "upvote")},
assigned AS (
    SELECT priced.ticker, trade_date, upvote, compound
    FROM current_posts ASOF JOIN priced ON priced.ticker = current_posts.ticker AND post_date <= trade_date
    WHERE trade_date - post_date <= 4)
SELECT ticker, trade_date, adj_close, volume, daily_return, next_return, count(compound) AS posts,
       coalesce(sum(upvote), 0)::BIGINT AS upvotes, avg(compound) AS compound
FROM priced LEFT JOIN assigned USING (ticker, trade_date) GROUP BY ALL"""

SENTIMENT_RETURN_CORRELATION = f"""
WITH {_BARS_WITH_SENTIMENT},
shifted AS (SELECT ticker, bar, compound, unnest(range(-3, 4))::INT AS shift FROM discussed)
SELECT shifted.ticker, shift, count(*) AS pairs,
       CASE WHEN max(compound) - min(compound) > 1e-12 AND max(daily_return) > min(daily_return)
            THEN corr(compound, daily_return) END AS correlation
FROM shifted JOIN priced ON priced.ticker = shifted.ticker AND priced.bar = shifted.bar + shift
WHERE daily_return IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 10"""

SENTIMENT_QUINTILE_RETURNS = f"""
WITH {_BARS_WITH_SENTIMENT},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY round(compound, 7), ticker) AS place,
           count(*) OVER (PARTITION BY trade_date) AS field
    FROM discussed WHERE next_return IS NOT NULL)
SELECT trade_date, (5 * (place - 1) // field + 1)::INT AS quintile, count(*) AS tickers, avg(next_return) AS next_return
FROM placed WHERE field >= 5 GROUP BY 1, 2"""

AUTHOR_TRACK_RECORD = f"""
WITH {_RETURNS}, {current_posts("created_utc", "compound", "author_name")},
gains AS (
    SELECT author_name, sign(compound) * (sold.adj_close / bought.adj_close - 1) AS gain
    FROM current_posts
    ASOF JOIN priced bought ON bought.ticker = current_posts.ticker AND post_date >= bought.trade_date
    JOIN priced sold ON sold.ticker = bought.ticker AND sold.bar = bought.bar + 5
    WHERE author_name IS NOT NULL AND abs(compound) >= 0.05 AND post_date - bought.trade_date <= 4)
SELECT author_name, count(*) AS calls, avg((gain > 0)::INT) AS hit_rate, avg(gain) AS mean_gain
FROM gains GROUP BY author_name HAVING count(*) >= 5"""

SPIKE_EVENT_RETURNS = f"""
WITH {_RETURNS}, spikes AS ({MENTION_SPIKES}),
excesses AS (
    SELECT ticker, bar, daily_return - avg(daily_return) OVER (PARTITION BY trade_date) AS excess
    FROM priced WHERE daily_return IS NOT NULL),
around AS (
    SELECT spikes.ticker, bar, CASE WHEN round(compound, 7) >= 0 THEN 'bullish' ELSE 'bearish' END AS side,
           unnest(range(-5, 6))::INT AS shift
    FROM spikes ASOF JOIN priced ON priced.ticker = spikes.ticker AND post_date <= trade_date
    WHERE trade_date - post_date <= 4)
SELECT side, shift, count(*) AS events, avg(excess) AS mean_excess
FROM around JOIN excesses ON excesses.ticker = around.ticker AND excesses.bar = around.bar + shift
GROUP BY side, shift"""
