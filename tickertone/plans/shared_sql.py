"""DuckDB common table expressions (CTEs) and SQL fragments shared by multiple plans.

DuckDB's regular expressions do not support lookahead, so these tokenizers produce the same tokens without it.
"""

RUN_TIME = "TIMESTAMP '2024-04-01 00:00:00'"

RANGE_SECONDS = """
range_seconds(time_range, span) AS (
    VALUES ('hour', 3600), ('day', 86400), ('week', 604800), ('month', 2592000), ('year', 31536000), ('all', NULL))"""

VALID_COUNTERS = " AND ".join(
    f"{column} BETWEEN -2147483648 AND 2147483647"
    for column in ("ups", "downs", "num_comments")
)

CREATED_TIMESTAMP = "make_timestamp((created_utc * 1000000)::BIGINT)"

HOT_SCORE = "round(sign(ups - downs) * log10(greatest(abs(ups - downs), 1)) + created_utc / 45000, 7)"


def created_within(seconds: str | int) -> str:
    """Build a predicate matching raw posts created in the last ``seconds`` seconds as of the run time."""
    return f"created_utc > epoch({RUN_TIME}) - {seconds} AND created_utc <= epoch({RUN_TIME})"


def relevance(partition_by: str) -> str:
    """Build a BM25-style relevance expression, using the average post length per ``partition_by`` group."""
    return f"round(2.2 * hits / (hits + 1.2 * (0.25 + 0.75 * tokens / avg(tokens) OVER (PARTITION BY {partition_by}))), 7)"


def tone(score: str) -> str:
    """Build an expression that labels a sentiment score as positive, negative or neutral."""
    return f"CASE WHEN {score} >= 0.05 THEN 'positive' WHEN {score} <= -0.05 THEN 'negative' ELSE 'neutral' END"


def search_tokens(text: str, prefix: str = "") -> str:
    """Build an expression that tokenizes text for search, keeping each token's leading ``prefix`` regex match."""
    pattern = prefix + r"(?:[\pL\pN]+\.\pL(?:[^\pL\pN_]|$)|[\pL\pN]+)"
    return rf"""list_transform(regexp_extract_all(replace(coalesce({text}, ''), '$', ' $'), '{pattern}'),
                               lambda token: regexp_replace(token, '[^\pL\pN]$', ''))"""


def text_tokens(text: str) -> str:
    """Build an expression that tokenizes text, dropping URLs and contraction suffixes. ``chr(1)`` marks word ends."""
    without_urls = rf"regexp_replace({text}, 'https?://[^[:space:]]+', ' ', 'g')"
    delimited = rf"regexp_replace({without_urls}, '[\pL\pN_]+', '\0' || chr(1), 'g')"
    cleaned = rf"regexp_replace({delimited}, '(?i)(n\x01[''’]t|[''’](s|m|d|re|ve|ll))\x01', ' ', 'g')"
    return rf"regexp_extract_all({cleaned}, '[\pL\pN]+')"


def scoring_tokens(text: str) -> str:
    """Build an expression that tokenizes text for sentiment scoring."""
    stripped = "regexp_replace(token, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')"
    return f"""list_transform(regexp_extract_all({text}, '[^[:space:]]{{2,}}'),
                              lambda token: CASE WHEN length({stripped}) >= 2 THEN {stripped} ELSE token END)"""


def current_posts(*tiebreakers: str) -> str:
    """Build the ``current_posts`` CTE, which keeps the latest stored row per ticker and post."""
    order_by = ", ".join(
        f"{column} DESC NULLS LAST" for column in ("saved_dt_utc", *tiebreakers)
    )
    return f"""
current_posts AS (
    SELECT *, upper(trim(stock, ' ')) AS ticker, created_utc::DATE AS post_date FROM scored_posts
    QUALIFY row_number() OVER (PARTITION BY ticker, post_id ORDER BY {order_by}) = 1)"""


def daily_rollup_sql(source: str, *extra_measures: str) -> str:
    """Build a query that aggregates a table of scored posts by ticker and day."""
    return f"""
SELECT stock AS ticker, created_utc::DATE AS post_date, count(DISTINCT post_id) AS posts,
       sum(upvote)::BIGINT AS upvotes, sum(downvote)::BIGINT AS downvotes, sum(comments)::BIGINT AS comments,
       {", ".join(["avg(neg) AS negative", "avg(pos) AS positive", "avg(compound) AS compound", *extra_measures])}
FROM {source} GROUP BY 1, 2"""


WATCHED = """
watched AS (SELECT DISTINCT upper(trim(ticker, ' ')) AS ticker FROM watchlist WHERE trim(ticker, ' ') <> '')"""

POSTS = """
posts AS (SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)"""

# Requires the posts and watched CTEs.
MENTIONS = f"""
searchable AS (
    SELECT *, {search_tokens("upper(title)")} AS title_tokens,
           title_tokens || {search_tokens("upper(selftext)")} AS all_tokens
    FROM posts WHERE is_self),
mentions AS (
    SELECT *, len(all_tokens)::INT AS tokens, len(list_filter(all_tokens, lambda token: token = ticker))::INT AS hits
    FROM (SELECT *, unnest(list_distinct(all_tokens)) AS ticker FROM searchable) SEMI JOIN watched USING (ticker))"""

WATCHED_MENTIONS = f"{WATCHED}, {POSTS}, {MENTIONS}"

BASE_FORMS = """
base_forms AS (SELECT word, nullif(min(lemma), '-PRON-') AS lemma FROM lemmas GROUP BY word)"""

# Requires the CTE to_normalize(text); defines normalized(text, cleaned).
NORMALIZED = rf"""{BASE_FORMS},
split_texts AS (SELECT text, {text_tokens("text")} AS pieces FROM (SELECT DISTINCT text FROM to_normalize)),
kept_words AS (
    SELECT text, string_agg(coalesce(lemma, lower(piece)), ' ' ORDER BY place) AS cleaned
    FROM (SELECT text, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM split_texts)
    LEFT JOIN base_forms ON word = lower(piece)
    WHERE regexp_full_match(piece, '\pL+') AND lower(piece) NOT IN (SELECT word FROM stop_words)
    GROUP BY text),
normalized AS (SELECT text, coalesce(cleaned, '') AS cleaned FROM split_texts LEFT JOIN kept_words USING (text))"""


def _apply_lookback_modifiers(source: str, offset: int, booster_scale: float) -> str:
    return f"""
    SELECT * REPLACE (CASE
        WHEN valence = 0 OR lag(valence, {offset}) OVER earlier IS DISTINCT FROM 0 THEN v
        WHEN lag(booster, {offset}) OVER earlier IS NOT NULL
            THEN v + sign(v) * lag(booster, {offset}) OVER earlier * {booster_scale}
        WHEN lag(negator, {offset}) OVER earlier IS NOT NULL THEN v * lag(negator, {offset}) OVER earlier
        WHEN contains(lag(word, {offset}) OVER earlier, 'n''t') THEN v * -0.74
        ELSE v END AS v)
    FROM {source} WINDOW earlier AS (PARTITION BY text ORDER BY place)"""


# Requires the CTE to_score(text); defines scores(text, neg, neut, pos, compound).
SCORES = rf"""
weights AS (
    SELECT word, max(weight) FILTER (kind = 'valence') AS listed, max(weight) FILTER (kind = 'booster') AS booster,
           max(weight) FILTER (kind = 'negator') AS negator
    FROM lexicon GROUP BY word),
scorable AS (
    SELECT text, {scoring_tokens("text")} AS pieces, len(regexp_extract_all(text, '\?')) AS questions,
           least(len(regexp_extract_all(text, '!')), 4) * 0.292
           + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN questions * 0.18 ELSE 0 END AS emphasis
    FROM (SELECT DISTINCT text FROM to_score WHERE text IS NOT NULL)),
weighed AS (
    SELECT text, place, lower(piece) AS word, coalesce(listed, 0) AS valence, booster, negator,
           regexp_matches(piece, '\p{{Lu}}') AND NOT regexp_matches(piece, '\p{{Ll}}') AS capitals
    FROM (SELECT text, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM scorable)
    LEFT JOIN weights ON weights.word = lower(piece)),
back_0 AS (
    SELECT *, min(place) FILTER (word = 'but') OVER whole AS first_but,
           valence + CASE WHEN capitals AND bool_or(NOT capitals) OVER whole THEN sign(valence) * 0.733 ELSE 0 END AS v
    FROM weighed WINDOW whole AS (PARTITION BY text)),
back_1 AS ({_apply_lookback_modifiers("back_0", 1, 1.0)}),
back_2 AS ({_apply_lookback_modifiers("back_1", 2, 0.95)}),
back_3 AS ({_apply_lookback_modifiers("back_2", 3, 0.9)}),
contrasted AS (
    SELECT text,
           (v * CASE WHEN place < first_but THEN 0.5 WHEN place > first_but THEN 1.5 ELSE 1 END)::DECIMAL(24, 12) AS v
    FROM back_3),
masses AS (
    SELECT text, emphasis, coalesce(sum(v), 0) AS total, count(*) FILTER (v = 0) AS zeros,
           coalesce(sum(v + 1) FILTER (v > 0), 0) AS up, coalesce(sum(1 - v) FILTER (v < 0), 0) AS down
    FROM scorable LEFT JOIN contrasted USING (text) GROUP BY text, emphasis),
emphasised AS (
    SELECT text, zeros, (total + sign(total) * emphasis)::DOUBLE AS strength,
           up + CASE WHEN up > down THEN emphasis ELSE 0 END AS positive,
           down + CASE WHEN down > up THEN emphasis ELSE 0 END AS negative,
           greatest(positive + negative + zeros, 1) AS mass
    FROM masses),
scores AS (
    SELECT text, round((negative / mass)::DECIMAL(18, 12), 3)::DOUBLE AS neg,
           round((zeros / mass)::DECIMAL(18, 12), 3)::DOUBLE AS neut,
           round((positive / mass)::DECIMAL(18, 12), 3)::DOUBLE AS pos,
           round(strength / sqrt(strength * strength + 15), 4) AS compound
    FROM emphasised)"""

BAR_COLUMNS = "trade_date, open, high, low, close, adj_close, volume, divident_amt, split_coef, ticker"

# Requires the entries CTE with a struct of strings named entry; defines checked_entries and good_entries.
VALID_ENTRIES = r"""
checked_entries AS (
    SELECT *,
           CASE WHEN regexp_full_match(entry.trade_date, '\d{4}-\d{2}-\d{2}') AND entry.trade_date >= '0001'
                THEN try_cast(entry.trade_date AS DATE) END AS trade_date,
           list_bool_and(list_transform(
               [entry.open, entry.high, entry.low, entry.close, entry.adjusted_close, entry.volume,
                entry.dividend_amount, entry.split_coefficient],
               lambda number: regexp_full_match(coalesce(number, ''), '-?[0-9]{1,15}(\.[0-9]+)?'))) AS well_formed
    FROM entries),
good_entries AS (
    SELECT * EXCLUDE (entry), try(entry.open::DOUBLE) AS open, try(entry.high::DOUBLE) AS high,
           try(entry.low::DOUBLE) AS low, try(entry.close::DOUBLE) AS close,
           try(entry.adjusted_close::DOUBLE) AS adj_close, try(entry.volume::DOUBLE) AS exact_volume,
           try(trunc(exact_volume)::BIGINT) AS volume, try(entry.dividend_amount::DOUBLE) AS divident_amt,
           try(entry.split_coefficient::DOUBLE) AS split_coef
    FROM checked_entries WHERE trade_date IS NOT NULL AND well_formed)"""

PRICE_ENTRIES = f"""
answers AS (
    SELECT *, upper(trim(symbol, ' ')) AS ticker,
           row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, response_id DESC) AS recency
    FROM raw_prices WHERE len(series) > 0),
entries AS (
    SELECT * EXCLUDE (series), unnest(series) AS entry, generate_subscripts(series, 1)::INT AS position FROM answers),
{VALID_ENTRIES}"""

BARS = f"""{WATCHED}, {PRICE_ENTRIES},
bars AS (
    SELECT {BAR_COLUMNS} FROM good_entries SEMI JOIN watched USING (ticker) WHERE recency = 1
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY position DESC) = 1)"""

_POST_FIELD_TYPES = {
    "'VARCHAR'": ("title", "selftext", "permalink"),
    "'BIGINT', 'UBIGINT'": ("ups", "downs", "num_comments"),
    "'BOOLEAN'": ("stickied", "is_self"),
    "'OBJECT'": ("subreddit", "author"),
}
_HAS_VALID_FIELD_TYPES = " AND ".join(
    f"coalesce(json_type(record, '$.{field}'), 'NULL') IN ('NULL', {json_types})"
    for json_types, fields in _POST_FIELD_TYPES.items()
    for field in fields
)

POST_LINES = f"""
post_lines AS (
    SELECT file_name, CASE WHEN json_valid(line) THEN line END AS record, CASE
        WHEN regexp_full_match(coalesce(line, ''), '[[:space:]]*') THEN 'blank'
        WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(record, '$.id') = 'VARCHAR'
             AND json_type(record, '$.created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             AND {_HAS_VALID_FIELD_TYPES} THEN 'good'
        ELSE 'invalid' END AS status
    FROM post_dumps),
filed_posts AS (
    SELECT file_name,
           record ->> 'id' AS id, (record ->> 'created_utc')::DOUBLE AS created_utc, record ->> 'title' AS title,
           record ->> 'selftext' AS selftext, (record ->> 'ups')::BIGINT AS ups, (record ->> 'downs')::BIGINT AS downs,
           (record ->> 'num_comments')::BIGINT AS num_comments, record ->> '$.subreddit.display_name' AS subreddit,
           record ->> 'permalink' AS permalink, record ->> '$.author.name' AS author_name,
           (record ->> 'stickied')::BOOLEAN AS stickied, (record ->> 'is_self')::BOOLEAN AS is_self
    FROM post_lines WHERE status = 'good'),
dumped_posts AS (SELECT * EXCLUDE (file_name) FROM filed_posts)"""

DUMPED_PRICE_ENTRIES = """
price_lines AS (SELECT CASE WHEN json_valid(line) THEN line END AS record FROM price_dumps),
dumped_days AS (
    SELECT record ->> 'symbol' AS ticker, unnest(map_entries((record -> 'series')::MAP(VARCHAR, JSON))) AS day
    FROM price_lines WHERE json_type(record, '$.symbol') = 'VARCHAR' AND json_type(record, '$.series') = 'OBJECT'),
entries AS (
    SELECT ticker, struct_pack(
        trade_date := day.key, open := day.value ->> '/1. open', high := day.value ->> '/2. high',
        low := day.value ->> '/3. low', close := day.value ->> '/4. close',
        adjusted_close := day.value ->> '/5. adjusted close', volume := day.value ->> '/6. volume',
        dividend_amount := day.value ->> '/7. dividend amount',
        split_coefficient := day.value ->> '/8. split coefficient') AS entry
    FROM dumped_days)"""
