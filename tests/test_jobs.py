"""Tests for the warehouse output of batch jobs, including failures and reruns."""

from datetime import timedelta
from itertools import permutations

import pytest

from tests.builders import (
    NOW,
    parse_datetime,
    column,
    entry,
    fail_on_evaluation,
    make_raw_post,
    make_df,
    scored,
    make_watchlist_df,
    write_tables,
)
from tests.comparing import assert_same_rows
from tickertone.jobs import posts, sentiment
from tickertone.operators.quality import EmptyTableError
from tickertone.operators.rollup import daily_sentiment
from tickertone.operators.search import Search
from tickertone.plans import checks, monitoring, reports
from tickertone.sources.sinks import compact_table
from tickertone.sources.warehouse import BY_POST_MONTH, partition_by_month


@pytest.fixture(scope="module")
def fetches(spark):
    return make_df(
        spark,
        "raw_posts",
        [
            make_raw_post("fine"),
            make_raw_post("overflowing", ups=2**31),
            make_raw_post("pinned", stickied=True),
        ],
    )


def stop(*_):
    raise InterruptedError


def test_daily_runs_append_and_retries_are_idempotent(spark, fetches, words, warehouse):
    for run_time in (NOW, NOW + timedelta(days=1), NOW):
        appended = posts.monitor_watchlist(
            fetches,
            make_watchlist_df(spark, "ACME", "QUIET"),
            words,
            warehouse,
            run_time,
        )
        assert appended.select("post_id", "saved_dt_utc").collect() == [
            ("fine", run_time)
        ]
    assert warehouse.history.read().count() == 2
    assert column(warehouse.quarantine(posts.UNUSABLE_POSTS).read(), "upvote") == [
        2**31,
        2**31,
    ]
    assert dict(warehouse.report("ingest_counts").read().collect()) == {
        "ACME": 1,
        "QUIET": 0,
        None: 1,
    }


def test_retry_after_compaction_returns_only_its_own_rows(
    spark, fetches, words, warehouse
):
    posts.backfill_watchlist(
        fetches, make_watchlist_df(spark, "GOOD"), words, warehouse, NOW
    )
    for _ in range(2):
        appended = posts.monitor_watchlist(
            fetches, make_watchlist_df(spark, "ACME"), words, warehouse, NOW
        )
        assert column(appended, "stock") == ["ACME"]
        compact_table(warehouse.history)


def test_merge_deletes_stale_dates_on_rerun(spark, warehouse):
    for created in ("2023-10-01", "2023-11-01"):
        history = make_df(spark, "scored_posts", [scored("a", created=created)])
        sentiment.update_sentiment(history, warehouse, parse_datetime("2023-12-01"))
        assert column(warehouse.sentiment.read(), "post_date") == [
            parse_datetime(created).date()
        ]


def test_score_independent_reports_include_unscored_posts(
    spark, tmp_path, words, warehouse
):
    untitled = make_df(
        spark, "raw_posts", [make_raw_post("a", title=None, selftext="ACME")]
    )
    posts.backfill_watchlist(
        untitled, make_watchlist_df(spark, "ACME"), words, warehouse, NOW
    )
    reach = reports.approx_author_reach(
        spark, write_tables(tmp_path / "inputs"), warehouse.root
    )
    assert column(reach, "authors") == [1, 1]


def test_empty_run_is_logged_and_raises_only_in_strict_mode(
    spark, fetches, words, warehouse, caplog
):
    with pytest.raises(EmptyTableError):
        posts.monitor_watchlist(
            fetches, make_watchlist_df(spark), words, warehouse, NOW, strict=True
        )
    assert not warehouse.history.exists()
    appended = posts.monitor_watchlist(
        fetches, make_watchlist_df(spark), words, warehouse, NOW
    )
    assert appended.isEmpty() and len(appended.columns) == 18
    assert "quality check failed" in caplog.text


def test_quality_check_raises_only_in_strict_mode(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_posts=[make_raw_post("a")])
    assert sorted(column(checks.check_non_empty(spark, data_dir), "passed")) == [
        False,
        False,
        False,
        True,
    ]
    with pytest.raises(EmptyTableError, match="scored_posts"):
        checks.check_non_empty(spark, data_dir, strict=True)


def test_overlapping_runs_have_isolated_staging_tables(spark, fetches, warehouse):
    posts.stage_watchlist(fetches, make_watchlist_df(spark, "ACME"), warehouse, NOW)
    posts.stage_watchlist(
        fetches, make_watchlist_df(spark, "GOOD"), warehouse, NOW + timedelta(seconds=1)
    )
    assert column(
        warehouse.staging(posts.build_run_id("watchlist", NOW)).read(), "stock"
    ) == ["ACME"]


def test_searches_with_same_run_time_are_separate_runs(fetches, words, warehouse):
    for ticker in ("acme", "good"):
        posts.ticker_sentiment(fetches, Search(ticker), words, warehouse, NOW)
    assert sorted(column(warehouse.history.read(), "stock")) == ["ACME", "GOOD"]


def test_invalid_search_writes_nothing(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError):
        monitoring.ticker_sentiment(
            spark, awkward_dir, str(tmp_path), sort_method="best"
        )
    assert not any(tmp_path.iterdir())


def test_interrupted_backfill_can_be_rerun(
    spark, fetches, words, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(posts, "rejected_posts", stop)
        posts.backfill_watchlist(
            fetches, make_watchlist_df(spark, "ACME"), words, warehouse, NOW
        )
    posts.backfill_watchlist(
        fetches, make_watchlist_df(spark, "ACME"), words, warehouse, NOW
    )
    assert column(warehouse.history.read(), "post_id") == ["fine"]
    assert column(warehouse.quarantine(posts.UNUSABLE_POSTS).read(), "post_id") == [
        "overflowing"
    ]


def test_reports_include_warehouse_runs_with_or_without_archive(
    spark, fetches, words, warehouse, tmp_path
):
    posts.monitor_watchlist(
        fetches, make_watchlist_df(spark, "ACME"), words, warehouse, NOW
    )
    archive_dir = write_tables(tmp_path / "old", scored_posts=[scored("archived")])
    assert column(
        reports.author_concentration(spark, archive_dir, warehouse.root), "posts"
    ) == [2]
    fetches.write.parquet(str(tmp_path / "new" / "raw_posts.parquet"))
    assert column(
        reports.author_concentration(spark, str(tmp_path / "new"), warehouse.root),
        "posts",
    ) == [1]


def test_quarantine_split_preserves_all_input_rows(spark, warehouse):
    rows = [
        make_raw_post("a"),
        make_raw_post("a"),
        make_raw_post("b", title=None),
        make_raw_post("b", title=None),
    ]
    quarantined = posts.quarantine_invalid_posts(
        make_df(spark, "raw_posts", rows), warehouse
    )
    assert column(warehouse.table("clean_posts").read(), "id") == ["a", "a"]
    assert column(quarantined, "problems") == [["null_title"], ["null_title"]]


@pytest.mark.parametrize(
    ("latest_only", "expected"),
    [
        (False, (2, 30, 2, 6, 0.25, 0.375, 0.25)),
        (True, (2, 20, 1, 4, 0.375, 0.3125, 0.125)),
    ],
)
def test_rollup_of_refetched_post_respects_latest_only(
    spark, warehouse, latest_only, expected
):
    rows = [
        scored("a", upvote=10, downvote=1, comments=2),
        scored("a", saved="2023-12-03", upvote=15, downvote=1, comments=3),
        scored(
            "b",
            created="2023-12-01T23:59:59",
            upvote=5,
            comments=1,
            neg=0.75,
            pos=0.125,
            compound=-0.25,
        ),
    ]
    (daily_row,) = sentiment.rebuild_sentiment(
        make_df(spark, "scored_posts", rows), warehouse, latest_only
    ).collect()
    assert daily_row[2:] == expected


def test_rebuild_output_is_sorted_and_preserved_when_next_rebuild_fails(
    spark, warehouse
):
    history = make_df(spark, "scored_posts", [scored("a", stock) for stock in "CAB"])
    sentiment.rebuild_sentiment(history, warehouse)
    with pytest.raises(Exception, match="made to fail"):
        sentiment.rebuild_sentiment(fail_on_evaluation(history), warehouse)
    assert column(warehouse.sentiment.read(), "ticker") == ["A", "B", "C"]


def test_merge_is_idempotent_and_matches_full_rebuild(spark, warehouse):
    initial_rows = [scored("a"), scored("b", created="2023-10-01")]
    history = make_df(
        spark,
        "scored_posts",
        [
            *initial_rows,
            scored("a", saved="2023-12-26"),
            scored("c", created="2022-01-01", saved="2023-12-26"),
        ],
    )
    table = warehouse.table("merged", partition_by_month("post_date"))
    table.replace(daily_sentiment(make_df(spark, "scored_posts", initial_rows)))
    for _ in range(2):
        assert sorted(
            column(
                sentiment.merge_sentiment(history, table, parse_datetime("2023-12-25")),
                "change",
            )
        ) == ["inserted", "updated"]
        assert_same_rows(table.read().collect(), daily_sentiment(history).collect())


def test_upsert_latest_posts_is_independent_of_batch_order(spark, warehouse):
    older = make_df(spark, "scored_posts", [scored("a", created="2023-10-01")])
    newer = make_df(
        spark,
        "scored_posts",
        [scored("a", created="2023-11-01", saved="2023-12-09", author_name=None)],
    )
    for i, batches in enumerate(permutations([older, newer])):
        table = warehouse.table(f"latest_{i}", BY_POST_MONTH)
        for batch in (*batches, batches[0]):
            sentiment.upsert_latest_posts(batch, table)
        with pytest.raises(Exception, match="made to fail"):
            sentiment.upsert_latest_posts(fail_on_evaluation(older), table)
        current = (
            table.read().select("created_utc", "author_name", "first_saved").collect()
        )
        assert current == [
            (parse_datetime("2023-11-01"), None, parse_datetime("2023-12-02"))
        ]
