"""Late data, restarts and failures. What the streams compute is compared with SQL elsewhere."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    NOW,
    make_price_response,
    parse_datetime,
    column,
    entry,
    make_raw_post,
    make_df,
    scored,
    make_language_resources,
    make_watchlist_df,
)
from tickertone.cli import discover_plans
from tickertone.jobs import posts
from tickertone.operators.search import Search
from tickertone.plans import streams
from tickertone.sources.replay import land_rows
from tickertone.sources.table import Table
from tickertone.streaming import alerts, ingest, runner, totals


@pytest.fixture
def deliver(spark, tmp_path):
    """Land rows in the inbox of their table, and return that inbox."""

    def land(name: str, *rows: dict) -> str:
        land_rows(make_df(spark, name, list(rows)), str(tmp_path / name))
        return str(tmp_path / name)

    return land


@contextmanager
def crashing_after_write_to(table_name: str):
    """Stop a stream just after it has changed a table, before it can record its progress."""

    def then_crash(write):
        def wrapped(table, *arguments, **options):
            write(table, *arguments, **options)
            if table.path.endswith(f"warehouse/{table_name}"):
                raise InterruptedError("made to crash")

        return wrapped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to crash"
    ):
        for write in (Table.append, Table.replace, Table.redo):
            patch.setattr(Table, write.__name__, then_crash(write))
        yield


def test_a_daily_run_is_the_same_however_its_files_arrive(spark, deliver, warehouse):
    watchlist = make_watchlist_df(spark, "ACME")
    words = make_language_resources(spark)

    def run(*rows):
        history = ingest.monitor_incremental(
            deliver("raw_posts", *rows), warehouse, watchlist, words, limit=1
        )
        return sorted(history.read().select("saved_dt_utc", "post_id").collect())

    with crashing_after_write_to("history"):
        run(
            make_raw_post("early", created="2024-01-01", fetched="2024-03-01T08:00"),
            make_raw_post("bad", fetched="2024-03-02", ups=None),
        )
    assert run() == [(parse_datetime("2024-03-02"), "early")]
    assert run(make_raw_post("newer", fetched="2024-03-01T20:00")) == [
        (parse_datetime("2024-03-02"), "newer")
    ]
    assert column(warehouse.quarantine("unusable_counters").read(), "post_id") == [
        "bad"
    ]


def test_redoing_a_date_leaves_other_runs_with_the_same_stamp_alone(
    spark, deliver, words, warehouse
):
    watchlist = make_watchlist_df(spark, "ACME")
    archive = make_df(
        spark, "raw_posts", [make_raw_post("old"), make_raw_post("old bad", ups=None)]
    )
    posts.backfill_watchlist(archive, watchlist, words, warehouse, NOW)
    posts.monitor_watchlist(archive, watchlist, words, warehouse, NOW)
    posts.ticker_sentiment(archive, Search("ACME"), words, warehouse, NOW)
    for name, time in (("am", "2024-03-31T08:00"), ("pm", "2024-03-31T20:00")):
        inbox = deliver(
            "raw_posts",
            make_raw_post(name, fetched=time),
            make_raw_post(f"{name} bad", fetched=time, ups=None),
        )
        ingest.monitor_incremental(inbox, warehouse, watchlist, words)
    expected = ["am", "old", "old", "old", "pm"]
    stored = warehouse.history.read().select("post_id", "saved_dt_utc").collect()
    assert sorted(stored) == [(name, NOW) for name in expected]
    quarantined = column(warehouse.quarantine(posts.UNUSABLE_POSTS).read(), "post_id")
    assert sorted(quarantined) == [f"{name} bad" for name in expected]


def test_redelivered_records_are_dropped_across_restarts(tmp_path, warehouse):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # The second line is cut off on purpose.
    (inbox / "1.jsonl").write_text('{"id": "a", "created_utc": 1}\n{"id": "b", "cre\n')
    with crashing_after_write_to("posts"):
        ingest.ingest_post_dumps(str(inbox), warehouse)
    (inbox / "2.jsonl").write_text(
        '{"created_utc": 1.0, "id": "a", "ups": null}\n{"id": "a", "created_utc": 1, "ups": 2}\n'
    )
    assert sorted(
        column(ingest.ingest_post_dumps(str(inbox), warehouse).read(), "ups"), key=str
    ) == [2, None]
    assert column(warehouse.quarantine("post_lines").read(), "file_name") == ["1.jsonl"]


def test_daily_totals_count_a_replayed_batch_once(deliver, warehouse):
    with crashing_after_write_to("sentiment"):
        totals.track_daily_sentiment(
            deliver("scored_posts", scored("a", upvote=10)), warehouse
        )
    table = totals.track_daily_sentiment(
        deliver("scored_posts", scored("a", saved="2024-06-01", upvote=5)), warehouse
    )
    assert table.read().select("posts", "upvotes").collect() == [(1, 15)]


def test_a_plan_drains_a_named_inbox_and_a_second_call_adds_nothing(
    spark, awkward_dir, deliver, warehouse
):
    inbox = deliver("scored_posts", scored("a", upvote=10))
    for _ in range(2):
        assert column(
            streams.stream_daily_sentiment(spark, awkward_dir, warehouse.root, inbox),
            "upvotes",
        ) == [10]
    with pytest.raises(ValueError, match="inbox"):
        streams.stream_daily_sentiment(spark, awkward_dir, warehouse.root)


@pytest.mark.parametrize("plan", discover_plans(streams).values())
def test_an_empty_inbox_gives_an_empty_table(
    spark, awkward_dir, tmp_path, warehouse, plan
):
    (tmp_path / "inbox").mkdir()
    inboxes = [str(tmp_path / "inbox")] * (
        2 if plan is streams.stream_ticker_board else 1
    )
    assert plan(spark, awkward_dir, warehouse.root, *inboxes).isEmpty()


def test_a_late_post_joins_two_bursts(deliver, warehouse):
    def bursts(*times):
        inbox = deliver(
            "scored_posts",
            *(scored(time, created=f"2023-12-01T{time}") for time in times),
        )
        return column(
            totals.detect_discussion_bursts(
                totals.track_activity_slots(inbox, warehouse).read()
            ),
            "posts",
        )

    assert bursts("10:00", "10:05", "10:10", "11:10", "11:15", "11:20") == [3, 3]
    assert bursts("10:40", "10:00") == [7]


def test_older_news_does_not_displace_newer_on_the_board(deliver, warehouse):
    for day, price in (("2023-12-05", "12"), ("2023-12-01", "10")):
        inboxes = deliver("scored_posts", scored(day, created=day)), deliver(
            "raw_prices", make_price_response(1, [entry(day, price)])
        )
        board = totals.flatten_board(
            totals.track_ticker_board(*inboxes, warehouse).read()
        )
        assert board.select("post_date", "close").collect() == [
            (parse_datetime("2023-12-05").date(), 12.0)
        ]


@pytest.mark.parametrize("table_name", ["sentiment_flips", "state/sentiment_flips"])
def test_an_alert_is_raised_once_across_neutral_runs_and_crashes(
    deliver, warehouse, table_name
):
    for saved, compound in (("2023-12-02", 0.5), ("2023-12-03", 0.0)):
        alerts.track_sentiment_flips(
            deliver("scored_posts", scored("a", saved=saved, compound=compound)),
            warehouse,
        )
    inbox = deliver("scored_posts", scored("a", saved="2023-12-04", compound=-0.5))
    with crashing_after_write_to(table_name):
        alerts.track_sentiment_flips(inbox, warehouse)
    raised = alerts.track_sentiment_flips(inbox, warehouse).read()
    assert raised.select("tone", "previous_run").collect() == [
        ("negative", parse_datetime("2023-12-02"))
    ]


@pytest.mark.parametrize(
    ("first", "rest", "expected"),
    [
        (-0.2, 0.9, []),
        (0.2, -0.8, [("negative", 2, -0.3)]),
        (-0.2, -0.4, [("negative", 2, -0.3)]),
    ],
)
def test_a_run_split_over_batches_alerts_like_the_whole_run(
    deliver, warehouse, first, rest, expected
):
    opening = scored("b", saved="2023-12-03", compound=first)
    alerts.track_sentiment_flips(
        deliver("scored_posts", scored("a", compound=0.5), opening), warehouse
    )
    inbox = deliver(
        "scored_posts",
        opening | {"compound": -1.0},
        scored("c", saved="2023-12-03", compound=rest),
    )
    raised = alerts.track_sentiment_flips(inbox, warehouse).read()
    assert raised.select("tone", "posts", "compound").collect() == expected


def test_scores_of_a_closed_run_are_quarantined_and_counted(deliver, warehouse, caplog):
    alerts.track_sentiment_flips(
        deliver("scored_posts", scored("a", saved="2023-12-05")), warehouse
    )
    feed = alerts.track_sentiment_flips(
        deliver("scored_posts", scored("late", compound=-0.5)), warehouse
    )
    assert feed.read().isEmpty() and column(
        warehouse.quarantine("late_scores").read(), "post_id"
    ) == ["late"]
    assert "1 rows came out of time order" in caplog.text


def test_a_backlog_can_be_taken_a_few_files_at_a_time(
    spark, tmp_path, warehouse, settings
):
    settings({runner.BATCH_FILES_SETTING: "2"})
    numbers = spark.range(5, numPartitions=5)
    table = warehouse.table("numbers")
    numbers.write.parquet(str(tmp_path / "inbox"))
    stream = runner.read_inbox(spark, str(tmp_path / "inbox"), numbers.schema)
    runner.process_available(
        stream, table, lambda rows, batch: table.append(rows, [batch])
    )
    assert (len(table.batches()), table.read().count()) == (3, 5)


def test_the_state_of_post_changes_holds_one_row_per_post(deliver, warehouse):
    alerts.track_post_changes(
        deliver(
            "raw_posts", make_raw_post("a", fetched="2024-03-01"), make_raw_post("b")
        ),
        warehouse,
    )
    alerts.track_post_changes(
        deliver("raw_posts", make_raw_post("a", fetched="2024-03-02")), warehouse
    )
    state = warehouse.table("state/post_changes").read().select("id", "fetched_at")
    assert sorted(state.collect()) == [
        ("a", parse_datetime("2024-03-02")),
        ("b", parse_datetime("2024-03-30")),
    ]


def test_a_fetch_that_comes_again_or_too_late_repeats_no_change(deliver, warehouse):
    first = make_raw_post("a", fetched="2024-03-01")
    removed = make_raw_post("a", fetched="2024-03-02", selftext="[removed]")
    alerts.track_post_changes(deliver("raw_posts", first, removed), warehouse)
    feed = alerts.track_post_changes(deliver("raw_posts", first, removed), warehouse)
    assert column(feed.read(), "change") == ["removed"]
    assert column(warehouse.quarantine("late_fetches").read(), "fetched_at") == [
        first["fetched_at"]
    ]
