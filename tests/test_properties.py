"""Property tests for invariants that hold for any input."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import BOOSTERS, NEGATORS, VALENCES, make_titles_df
from tickertone.operators.normalize import normalize_text
from tickertone.operators.rollup import ENGAGEMENT_COLUMNS, daily_sentiment
from tickertone.operators.search import find_mentions
from tickertone.sources.inputs import read_input, read_inputs

TOKEN_STRATEGY = st.sampled_from(
    [*VALENCES, *BOOSTERS, *NEGATORS, "but", "GOOD", "isn't", "!", "??"]
) | st.text(max_size=6)
TEXTS_STRATEGY = st.lists(
    st.lists(TOKEN_STRATEGY, max_size=10).map(" ".join), min_size=20, max_size=40
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_normalizing_repeated_text_repeats_its_tokens(spark, words, texts):
    df = make_titles_df(spark, texts).selectExpr(
        "title AS once", "concat_ws(' ', title, title) AS twice"
    )
    for once, twice in normalize_text(df, words.normal_forms, df.columns).collect():
        assert twice == f"{once} {once}".strip()


def test_duplicating_history_only_doubles_engagement_sums(spark, awkward_dir):
    history = read_input(spark, awkward_dir, "scored_posts")
    baseline = daily_sentiment(history)
    expected = baseline.withColumns(
        {name: 2 * baseline[name] for name in ENGAGEMENT_COLUMNS}
    )
    assert sorted(
        daily_sentiment(history.union(history).repartition(5)).collect()
    ) == sorted(expected.collect())


def test_mentions_are_invariant_to_duplicates_and_partitioning(spark, awkward_dir):
    tables = read_inputs(spark, awkward_dir, "raw_posts", "watchlist")
    duplicated = [df.union(df).repartition(5) for df in tables]
    expected, actual = (
        find_mentions(*inputs).select("ticker", "id", "hits").collect()
        for inputs in (tables, duplicated)
    )
    assert sorted(expected) == sorted(actual)
