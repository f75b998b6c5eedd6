"""DuckDB SQL equivalents of the plans in ``language``."""

from tickertone.plans.shared_sql import (
    BASE_FORMS,
    CREATED_TIMESTAMP,
    NORMALIZED,
    POSTS,
    SCORES,
    WATCHED_MENTIONS,
    current_posts,
    scoring_tokens,
    text_tokens,
    tone,
    search_tokens,
)

_NORMALIZED_POSTS = f"""
to_normalize AS (SELECT unnest([title, selftext]) AS text FROM posts), {NORMALIZED},
normalized_posts AS (
    SELECT id AS post_id, titles.cleaned AS title_cleaned, bodies.cleaned AS text_cleaned
    FROM posts LEFT JOIN normalized titles ON titles.text = title
    LEFT JOIN normalized bodies ON bodies.text = selftext)"""

NORMALIZE_TEXT = f"WITH {POSTS}, {_NORMALIZED_POSTS} SELECT * FROM normalized_posts"

SCORE_TITLES = f"""
WITH {POSTS}, to_score AS (SELECT title AS text FROM posts), {SCORES}
SELECT id AS post_id, neg, neut, pos, compound FROM posts LEFT JOIN scores ON text = title"""

TOKEN_VOCABULARY = rf"""
WITH {POSTS}, {BASE_FORMS},
tokens AS (
    SELECT id, unnest({text_tokens("text")}) AS token FROM (SELECT id, unnest([title, selftext]) AS text FROM posts)),
counts AS (
    SELECT lower(token) AS word, count(*) AS occurrences, count(DISTINCT id) AS posts
    FROM tokens WHERE regexp_full_match(token, '\pL+') GROUP BY 1)
SELECT counts.*,
       CASE WHEN stop THEN 'stop' WHEN lemma IS NULL THEN 'kept' ELSE 'lemma' END AS fate,
       CASE fate WHEN 'lemma' THEN lemma WHEN 'kept' THEN word END AS emitted
FROM counts LEFT JOIN base_forms USING (word)
LEFT JOIN (SELECT DISTINCT word, true AS stop FROM stop_words) USING (word)"""

TICKER_KEYWORDS = f"""
WITH {WATCHED_MENTIONS}, {_NORMALIZED_POSTS},
terms AS (
    SELECT DISTINCT * FROM (
        SELECT post_id AS id, unnest(string_split(concat_ws(' ', title_cleaned, text_cleaned), ' ')) AS term
        FROM normalized_posts WHERE post_id IN (SELECT id FROM mentions))
    WHERE term <> '' AND upper(term) NOT IN (SELECT ticker FROM watched)),
rarity AS (SELECT term, ln((SELECT count(DISTINCT id) FROM mentions) / count(*)) AS idf FROM terms GROUP BY term),
weighted AS (
    SELECT ticker, term, count(*) AS posts, round(count(*) * idf, 7) AS weight
    FROM mentions JOIN terms USING (id) JOIN rarity USING (term) GROUP BY ticker, term, idf)
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY weight DESC, term)::INT AS rank, term, posts, weight
FROM weighted QUALIFY rank <= 10"""

TICKER_SENTENCE_SENTIMENT = rf"""
WITH {WATCHED_MENTIONS},
sentences AS (
    SELECT ticker, id, unnest(list_prepend(title, regexp_split_to_array(
        regexp_replace(coalesce(selftext, ''), '([.!?]) ', '\1' || chr(10), 'g'), '[\n\r]'))) AS text
    FROM mentions),
to_score AS (SELECT * FROM sentences WHERE list_contains({search_tokens("upper(text)")}, ticker)), {SCORES}
SELECT ticker, id AS post_id, count(*)::INT AS sentences, avg(compound) AS compound, min(compound) AS lowest,
       max(compound) AS highest
FROM to_score JOIN scores USING (text) GROUP BY ticker, id"""

SENTIMENT_WORD_DRIVERS = f"""
WITH {current_posts("title")},
valences AS (SELECT word, max(weight) AS weight FROM lexicon WHERE kind = 'valence' GROUP BY word),
totals AS (
    SELECT ticker, CASE WHEN weight > 0 THEN 'positive' ELSE 'negative' END AS side, word, count(*) AS occurrences,
           round(count(*) * weight, 6) AS total
    FROM (SELECT ticker, unnest({scoring_tokens("title")}) AS piece FROM current_posts)
    JOIN valences ON word = lower(piece)
    WHERE weight <> 0 GROUP BY ticker, word, weight)
SELECT ticker, side, row_number() OVER (PARTITION BY ticker, side ORDER BY abs(total) DESC, word)::INT AS rank, word,
       occurrences, total
FROM totals QUALIFY rank <= 5"""

SCORER_LABEL_AGREEMENT = f"""
WITH {POSTS}, tones(name) AS (VALUES ('negative'), ('neutral'), ('positive')),
verdicts AS (
    SELECT post_id AS id, label FROM post_labels WHERE label IN (SELECT name FROM tones)
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY labelled_at DESC, label_id DESC) = 1),
to_score AS (SELECT label, title AS text FROM posts JOIN verdicts USING (id)), {SCORES},
judged AS (SELECT label, {tone("compound")} AS predicted FROM to_score JOIN scores USING (text))
SELECT given.name AS label, guessed.name AS predicted, count(*) FILTER (judged.predicted = guessed.name) AS posts,
       avg((judged.predicted = guessed.name)::INT) AS share
FROM tones guessed, tones given LEFT JOIN judged ON judged.label = given.name GROUP BY given.name, guessed.name"""

EXACT_WEEKLY_WORD_COUNTS = rf"""
WITH {POSTS},
words AS (
    SELECT date_trunc('week', {CREATED_TIMESTAMP})::DATE AS week_start,
           lower(unnest(regexp_extract_all(concat_ws(' ', title, selftext), '\pL+'))) AS word
    FROM posts)
SELECT week_start, word, count(*) AS occurrences, sum(count(*)) OVER (PARTITION BY week_start) AS total
FROM words WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY week_start, word"""
