import pytest
from pyspark.errors import SparkRuntimeException

from tests.builders import NOW, column, make_raw_post, make_df, make_watchlist_df
from tests.comparing import assert_matches_sql
from tickertone.operators import joins, search_queue
from tickertone.operators.posts import (
    cast_counters,
    drop_stickied,
    flatten_posts,
    stage_posts,
    stamp_load_time,
    union_batches,
)
from tickertone.operators.search import (
    Search,
    find_mentions,
    search_posts,
    top_posts_per_ticker,
)
from tickertone.plans import searches, searches_sql


def collect_mentions(spark, fetches, *tickers):
    mentions = find_mentions(
        make_df(spark, "raw_posts", fetches), make_watchlist_df(spark, *tickers)
    )
    return sorted(map(tuple, mentions.select("ticker", "id", "hits").collect()))


def test_find_mentions_returns_one_row_per_post_and_ticker(spark):
    fetches = [
        make_raw_post("a", "$acme vs QRS.B", selftext="ACME ACME"),
        make_raw_post("b", "ACMEX"),
        make_raw_post("c", "ACME", is_self=False),
    ]
    assert collect_mentions(spark, fetches, "ACME", " acme", "QRS", "QRS.B", None) == [
        ("ACME", "a", 3),
        ("QRS.B", "a", 1),
    ]


def test_post_is_excluded_when_latest_fetch_omits_ticker(spark):
    fetches = [
        make_raw_post("a", "ACME", fetched="2024-03-01"),
        make_raw_post("a", "nothing", fetched="2024-03-02"),
    ]
    assert collect_mentions(spark, fetches, "ACME") == []
    assert search_posts(make_df(spark, "raw_posts", fetches), "ACME").isEmpty()


def test_extra_columns_with_special_characters_in_names_are_preserved(spark):
    fetches = make_df(spark, "raw_posts", [make_raw_post("a", "ACME")]).selectExpr(
        "*", "1 AS `a.b`", "2 AS `c`` d`"
    )
    mention = find_mentions(fetches, make_watchlist_df(spark, "ACME")).first()
    assert (mention["a.b"], mention["c` d"]) == (1, 2)


def test_post_is_excluded_when_latest_version_is_outside_time_range(spark):
    fetches = [
        make_raw_post("a", created="2024-03-29", fetched="2024-03-30"),
        make_raw_post("a", fetched="2024-03-31"),
    ]
    assert search_posts(
        make_df(spark, "raw_posts", fetches), "ACME", time_range="week"
    ).isEmpty()


def test_stickied_post_counts_toward_limit(spark):
    fetches = [
        make_raw_post(f"p{day}", created=f"2024-03-0{day}", stickied=day == 3)
        for day in range(1, 5)
    ]
    results = search_posts(make_df(spark, "raw_posts", fetches), "acme", limit=3)
    assert column(drop_stickied(results), "id") == ["p4", "p2"]


@pytest.mark.parametrize(
    ("sort_method", "time_range", "expected"),
    [
        ("new", "all", ["future", "fresh", "liked", "old"]),
        ("new", "week", ["fresh", "liked"]),
        ("top", "year", ["old", "liked", "fresh"]),
        ("hot", "all", ["liked", "fresh", "old", "future"]),
        ("comments", "month", ["fresh", "liked"]),
        ("relevance", "year", ["liked", "fresh", "old"]),
    ],
)
def test_search_applies_sort_method_and_time_range(
    spark, sort_method, time_range, expected
):
    fetches = [
        make_raw_post(
            "old", "ACME among many other words", created="2024-01-01", ups=5000
        ),
        make_raw_post("liked", "ACME ACME", created="2024-03-31T10:00", ups=1000),
        make_raw_post("fresh", "ACME news", created="2024-03-31T12:00", num_comments=9),
        make_raw_post("future", created="2024-04-02", ups=None),
    ]
    results = search_posts(
        make_df(spark, "raw_posts", fetches), "ACME", 10, sort_method, time_range, NOW
    )
    assert column(results, "id") == expected


@pytest.mark.parametrize(
    "settings",
    [
        {"ticker": " "},
        {"limit": 0},
        {"limit": 1001},
        {"limit": None},
        {"sort_method": "NEW"},
        {"time_range": "decade"},
    ],
)
def test_search_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Search(**{"ticker": "ACME"} | settings)


def test_top_posts_are_exact_for_limits_above_1000(spark):
    mentions = spark.range(5000).selectExpr(
        "'ACME' AS ticker", "CAST(id AS STRING) AS id", "id AS created_utc"
    )
    top_posts = top_posts_per_ticker(mentions, "new", 1500)
    assert dict(top_posts.select("rank", "created_utc").collect()) == {
        rank: 5000 - rank for rank in range(1, 1501)
    }


def test_search_requests_match_sql_with_salted_join(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(search_queue, "REQUESTS_PER_COPY", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(
        searches.run_search_requests(spark, awkward_dir),
        awkward_dir,
        searches_sql.RUN_SEARCH_REQUESTS,
    )


def test_staging_strips_only_matched_ticker_from_each_row(spark):
    mentions = find_mentions(
        make_df(spark, "raw_posts", [make_raw_post("a", "ACME or QRS", author=None)]),
        make_watchlist_df(spark, "ACME", "QRS"),
    )
    staged = stage_posts(stamp_load_time(mentions, NOW)).select(
        "stock", "title_cleaned", "author_name"
    )
    assert sorted(staged.collect()) == [
        ("ACME", " or QRS", None),
        ("QRS", "ACME or ", None),
    ]


@pytest.mark.parametrize("ups", [None, 3_000_000_000])
def test_cast_counters_raises_on_null_or_overflow(spark, ups):
    with pytest.raises(SparkRuntimeException, match="unusable upvote in post a"):
        cast_counters(
            flatten_posts(make_df(spark, "raw_posts", [make_raw_post("a", ups=ups)]))
        ).collect()


def test_union_batches_aligns_columns_by_name(spark):
    combined = union_batches(
        spark.sql("SELECT 1 AS a, 2 AS b"),
        spark.sql("SELECT 2 AS b, 1 AS a"),
        spark.sql("SELECT 3 AS b"),
    )
    assert combined.collect() == [(1, 2), (1, 2), (None, 3)]
