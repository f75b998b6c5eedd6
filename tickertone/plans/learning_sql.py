"""DuckDB SQL equivalents of the plans in ``learning`` that have exact results."""

from tickertone.plans.shared_sql import POSTS

_NUM_ITERATIONS = 10


def _iteration_sql(iteration: int) -> str:
    return f"""
values_{iteration} AS MATERIALIZED (
    SELECT word, count(*) AS titles, avg(title_value) AS valence
    FROM (SELECT word, weight, avg(coalesce(weight, valence, 0)) OVER (PARTITION BY id) AS title_value
          FROM occurrences LEFT JOIN values_{iteration - 1} USING (word))
    WHERE weight IS NULL GROUP BY word)"""


EXPAND_LEXICON = rf"""
WITH {POSTS},
valences AS (SELECT word, max(weight) AS weight FROM lexicon WHERE kind = 'valence' GROUP BY word),
occurrences AS MATERIALIZED (
    SELECT DISTINCT id, word, weight
    FROM (SELECT id, lower(unnest(regexp_extract_all(title, '\pL+'))) AS word FROM posts)
    LEFT JOIN valences USING (word)
    WHERE word NOT IN (SELECT word FROM stop_words)),
values_0 AS (SELECT DISTINCT word, 0::DOUBLE AS valence FROM occurrences),
{", ".join(_iteration_sql(iteration) for iteration in range(1, _NUM_ITERATIONS + 1))}
SELECT * FROM values_{_NUM_ITERATIONS} WHERE titles >= 5"""
