"""DuckDB SQL equivalents of the plans in ``reports``."""

from tickertone.plans.shared_sql import current_posts, daily_rollup_sql

LATEST_ROWS = """
newest_rows AS (
    SELECT *, count(*) OVER (PARTITION BY stock, post_id) AS copies, 1 + greatest(upvote::BIGINT, 0) AS weight
    FROM scored_posts
    QUALIFY 1 = row_number() OVER (
        PARTITION BY stock, post_id
        ORDER BY saved_dt_utc DESC, created_utc DESC, compound DESC, upvote DESC, downvote DESC, comments DESC,
                 neg DESC,
                 pos DESC))"""

DAILY_SENTIMENT_CTE = f"""{current_posts("created_utc", "compound")},
daily_tone AS (
    SELECT ticker, post_date, count(*) AS posts, avg(compound) AS compound FROM current_posts GROUP BY 1, 2)"""

DAILY_SENTIMENT_LATEST = f"WITH {LATEST_ROWS}" + daily_rollup_sql(
    "newest_rows",
    "sum(weight * compound) / sum(weight) AS weighted_compound",
    "sum(copies)::BIGINT AS stored_rows",
)

SENTIMENT_BY_FORUM_AND_MONTH = f"""
WITH {current_posts("created_utc", "compound", "author_name", "subreddit")}
SELECT CASE grouping(ticker, post_month, subreddit)
           WHEN 0 THEN 'detail' WHEN 1 THEN 'ticker_month' WHEN 3 THEN 'ticker' WHEN 6 THEN 'forum'
           ELSE 'total' END AS level,
       ticker, post_month, subreddit, count(*) AS posts, count(DISTINCT author_name) AS authors,
       count(*) FILTER (compound >= 0.05) AS bullish, count(*) FILTER (compound <= -0.05) AS bearish,
       avg(compound) AS compound
FROM (SELECT *, date_trunc('month', post_date)::DATE AS post_month FROM current_posts)
GROUP BY GROUPING SETS ((ticker, post_month, subreddit), (ticker, post_month), (ticker), (subreddit), ())
HAVING count(*) > 0"""

ROLLING_SENTIMENT = f"""
WITH {current_posts("created_utc", "compound")},
ends AS (SELECT DISTINCT ticker, post_date + unnest(range(7))::INT AS end_date FROM current_posts)
SELECT ticker, end_date, count(*) FILTER (post_date > end_date - 7) AS posts,
       avg(compound) FILTER (post_date > end_date - 7) AS compound,
       count(*) FILTER (post_date <= end_date - 7) AS previous_posts,
       avg(compound) FILTER (post_date <= end_date - 7) AS previous_compound
FROM ends JOIN current_posts USING (ticker)
WHERE post_date BETWEEN end_date - 13 AND end_date AND end_date <= (SELECT max(post_date) FROM current_posts)
GROUP BY ticker, end_date"""

MENTION_SPIKES = f"""
WITH {DAILY_SENTIMENT_CTE},
earlier AS (SELECT *, post_date - unnest(range(1, 29))::INT AS day FROM daily_tone WHERE posts >= 5)
SELECT earlier.ticker, earlier.post_date, earlier.posts, avg(coalesce(past.posts, 0)) AS baseline,
       stddev_pop(coalesce(past.posts, 0)) AS spread, earlier.compound
FROM earlier LEFT JOIN daily_tone past ON past.ticker = earlier.ticker AND past.post_date = day
GROUP BY ALL HAVING earlier.posts > round(baseline + 3 * spread, 9)"""

TRENDING_TICKERS = f"""
WITH {current_posts("created_utc", "compound", "upvote")},
weekly AS (
    SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, ticker)::INT AS rank, ticker,
           count(*) AS posts, avg(compound) AS compound, first(post_id ORDER BY upvote DESC, post_id) AS top_post_id
    FROM (SELECT *, date_trunc('week', post_date)::DATE AS week_start FROM current_posts) GROUP BY week_start, ticker)
SELECT weekly.*, past.rank AS previous_rank
FROM weekly LEFT JOIN weekly past ON past.ticker = weekly.ticker AND past.week_start = weekly.week_start - 7
WHERE weekly.rank <= 10"""

ENGAGEMENT_GROWTH = """
WITH fetches AS (
    SELECT stock, post_id, epoch_us(saved_dt_utc) AS micros, max(upvote)::BIGINT AS upvote,
           max(comments)::BIGINT AS comments
    FROM scored_posts GROUP BY 1, 2, 3),
paces AS (
    SELECT *, (upvote - lag(upvote) OVER runs) / ((micros - lag(micros) OVER runs) / 3.6e9) AS pace
    FROM fetches WINDOW runs AS (PARTITION BY stock, post_id ORDER BY micros))
SELECT stock, post_id, count(*) AS fetches, (max(micros) - min(micros)) / 3.6e9 AS hours,
       arg_max(upvote, micros) - arg_min(upvote, micros) AS upvote_gain,
       arg_max(comments, micros) - arg_min(comments, micros) AS comment_gain, max(pace) AS peak_upvotes_per_hour
FROM paces GROUP BY stock, post_id HAVING count(*) >= 2"""

SMOOTHED_SENTIMENT = f"""
WITH RECURSIVE {DAILY_SENTIMENT_CTE},
days AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY post_date) AS step FROM daily_tone),
smoothed AS (
    SELECT ticker, post_date, compound, compound AS level, 0::DOUBLE AS trend, step FROM days WHERE step = 1
    UNION ALL
    SELECT days.ticker, days.post_date, days.compound, 0.3 * days.compound + 0.7 * (level + trend) AS new_level,
           0.1 * (new_level - level) + 0.9 * trend, days.step
    FROM smoothed JOIN days ON days.ticker = smoothed.ticker AND days.step = smoothed.step + 1)
SELECT * EXCLUDE (step) FROM smoothed"""

AUTHOR_CONCENTRATION = f"""
WITH {current_posts("compound", "author_name")},
voices AS (
    SELECT ticker, author_name, count(*) AS written, avg(compound) AS opinion,
           count(*) / sum(count(*)) OVER (PARTITION BY ticker) AS share
    FROM current_posts WHERE author_name IS NOT NULL GROUP BY 1, 2)
SELECT ticker, sum(written)::BIGINT AS posts, count(*) AS authors,
       first(author_name ORDER BY written DESC, author_name) AS top_author, max(share) AS top_share,
       sum(share * share) AS concentration, sum(share * opinion) AS compound, avg(opinion) AS author_compound
FROM voices GROUP BY ticker"""

PROMOTION_BURSTS = f"""
WITH {current_posts("created_utc", "title", "author_name", "subreddit")},
slogans AS (
    SELECT ticker, post_date, trim(regexp_replace(lower(title), '[[:space:]]+', ' ', 'g'), ' ') AS slogan,
           count(*) AS posts,
           count(DISTINCT author_name) AS authors, count(DISTINCT subreddit) AS forums,
           count(*) / sum(count(*)) OVER (PARTITION BY ticker, post_date) AS day_share
    FROM current_posts GROUP BY 1, 2, 3)
SELECT * FROM slogans WHERE authors >= 3 AND slogan <> ''"""

EXACT_AUTHOR_REACH = """
SELECT stock, week_start, count(DISTINCT author_name) AS authors
FROM (SELECT *, date_trunc('week', created_utc)::DATE AS week_start FROM scored_posts WHERE author_name IS NOT NULL)
GROUP BY GROUPING SETS ((stock, week_start), (stock))"""
