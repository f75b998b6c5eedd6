"""Check the physical plan properties required to run at scale."""

import random
import re
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import NOW, make_price_response, entry, make_df
from tests.comparing import assert_matches_sql, assert_same_rows
from tickertone.jobs import posts
from tickertone.operators import joins, prices, search
from tickertone.operators.groups import with_group_rank, with_lag
from tickertone.operators.joins import salted_join
from tickertone.plans import (
    language,
    learning,
    markets,
    monitoring,
    monitoring_sql,
    searches,
    steps,
)
from tickertone.session import materialize, release_materialized, new_scratch_path
from tickertone.sources.inputs import read_input, read_inputs


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def own_scratch(settings, monkeypatch, tmp_path):
    """Use an isolated scratch directory. Patch the config key because Spark's setting cannot change at runtime."""
    monkeypatch.setattr("tickertone.session.SHARED_FOLDER_SETTING", "tests.scratch")
    settings({"tests.scratch": str(tmp_path)})


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange \w+", plan))


def test_search_shuffles_no_text_and_applies_group_limit_before_each_shuffle(
    spark, sample_dir, plan_of
):
    result_df = searches.search_hot(spark, sample_dir)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", plan_of(result_df, "formatted")
    )
    assert len(shuffle_inputs) == 2 and not re.search(
        "title|selftext", " ".join(shuffle_inputs)
    )
    assert len(re.findall(r"WindowGroupLimit .*Partial", plan_of(result_df))) == 2


def test_search_avoids_python_udfs_and_tokenises_once(spark, sample_dir, plan_of):
    plan = plan_of(searches.search_top(spark, sample_dir), "formatted")
    assert "Python" not in plan and plan.count("regexp_extract_all") == 1


def test_single_ticker_search_avoids_global_sort(spark, sample_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(steps.search_posts(spark, sample_dir))


def test_time_range_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert "GreaterThan(created_utc" in plan_of(
        steps.filter_time_range(spark, sample_dir), "formatted"
    )


def last_week_of_one_ticker(spark, data_dir):
    return search.search_posts(
        read_input(spark, data_dir, "raw_posts"), "ZORV", time_range="week"
    )


@pytest.mark.parametrize(
    "plan",
    [
        searches.search_top,
        searches.search_comments,
        searches.search_relevance,
        last_week_of_one_ticker,
    ],
)
def test_search_pushes_time_range_down_to_text_scan(
    spark, sample_dir, plan_of, monkeypatch, plan
):
    # Relevance search materializes its mentions, which would hide their scan from the final plan.
    monkeypatch.setattr(
        search, "materialize_and_measure", lambda df, **_: (df, {"searches": 1})
    )
    scans = re.findall(
        r"PushedFilters: (.*)\nReadSchema: (.*)",
        plan_of(plan(spark, sample_dir), "formatted"),
    )
    (text_scan_filters,) = {
        filters for filters, schema in scans if "selftext" in schema
    }
    assert (
        "GreaterThan(created_utc" in text_scan_filters
        and "EqualTo(is_self,true)" in text_scan_filters
    )
    assert all("GreaterThan(" in filters for filters, _ in scans)


def test_daily_job_filters_raw_posts_before_shuffling_text(
    spark, awkward_dir, settings, plan_of, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    valid_df, _ = posts.select_latest_watchlist_posts(
        *read_inputs(spark, awkward_dir, "raw_posts", "watchlist"), limit=100
    )
    plan_above_scan = re.split(r"FileScan parquet \S*selftext", plan_of(valid_df))[0]
    assert "_bits" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    staged_df = monitoring.stage_watchlist_posts(spark, awkward_dir)
    assert_matches_sql(staged_df, awkward_dir, monitoring_sql.STAGE_WATCHLIST_POSTS)


def test_bodies_are_normalised_and_titles_scored_before_exploding_tickers(
    spark, sample_dir, words, plan_of
):
    raw_posts_df = read_input(spark, sample_dir, "raw_posts")
    tagged_df = raw_posts_df.withColumns(
        {"saved_dt_utc": F.col("fetched_at"), "tickers": F.split("permalink", "/")}
    )
    per_ticker_plan, _, per_post_plan = plan_of(
        posts.score_posts(tagged_df, words)
    ).partition("Generate explode")
    assert (
        per_ticker_plan.count("translated(") == 1
        and "word_values(" not in per_ticker_plan
    )
    assert (
        re.search(r"translated\(.*text#", per_post_plan)
        and "word_values(" in per_post_plan
    )


def test_title_scoring_prunes_body_column_and_tokenises_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(language.score_titles(spark, sample_dir), "formatted")
    assert "selftext" not in plan and plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "step", [steps.score_sentiment, steps.filter_tokens, steps.lemmatize_tokens]
)
def test_word_lookups_add_no_shuffle(spark, sample_dir, plan_of, step):
    assert count_shuffles(plan_of(step(spark, sample_dir))) == 0


def test_price_windows_reuse_partitioning(spark, sample_dir, plan_of):
    response_and_watchlist_shuffles = 2
    assert (
        count_shuffles(plan_of(markets.price_returns(spark, sample_dir)))
        == response_and_watchlist_shuffles
    )


@pytest.mark.parametrize(
    "plan",
    [
        steps.join_watchlist_posts,
        searches.company_name_mentions,
        markets.author_track_record,
        markets.missing_trading_days,
    ],
)
def test_plans_use_equi_joins_and_respect_broadcast_limit(
    spark, sample_dir, settings, monkeypatch, plan_of, plan
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert not re.search("Broadcast|Cartesian", plan_of(plan(spark, sample_dir)))


def test_join_side_over_row_limit_is_not_broadcast_despite_low_size_estimate(
    spark, plan_of
):
    joined_df = joins.join_with_size_hint(
        spark.range(10),
        spark.range(10),
        joins.MAX_BROADCAST_ROWS + 1,
        ["id"],
        spread_by="id",
    )
    assert "Broadcast" not in plan_of(joined_df)


def test_aqe_splits_skewed_partitions_in_salted_join(spark, settings, plan_of):
    settings(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    # AQE detects skew by compressed size, so hash the ids to make them incompressible.
    facts_df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id % 5000) AS key", "xxhash64(id) AS id"
    )
    joined_df = (
        salted_join(facts_df, facts_df.groupBy("key").count(), ["key"], spread_by="id")
        .groupBy("key")
        .agg(F.max("id"), F.max("count"))
    )
    assert len(joined_df.collect()) == 2501
    assert "skew=true" in plan_of(joined_df)


def test_lag_finds_previous_row_across_hour_buckets(spark):
    rng = random.Random(1)
    times_by_key = {
        key: sorted(
            NOW + timedelta(minutes=minute) for minute in rng.sample(range(2000), size)
        )
        for key, size in (("hot", 300), ("sparse", 12), ("single", 1))
    }
    df = spark.createDataFrame(
        [(key, time) for key in times_by_key for time in times_by_key[key]],
        "key string, time timestamp_ntz",
    )
    lagged_df = with_lag(df, "key", "time", F.struct("time"), "before").select(
        "key", "time", "before.time"
    )
    assert_same_rows(
        lagged_df.collect(),
        [
            (key, *pair)
            for key, times in times_by_key.items()
            for pair in zip(times, [None, *times])
        ],
    )


def test_group_rank_is_continuous_across_bands(spark):
    rng = random.Random(1)
    groups = {
        key: sorted(rng.sample(range(1000), size))
        for key, size in (("hot", 300), ("sparse", 4), ("single", 1))
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, value int",
    )
    ranked_df = with_group_rank(df, "key", F.floor(F.col("value") / 50), ["value"])
    expected = [
        (key, value, rank, len(values))
        for key, values in groups.items()
        for rank, value in enumerate(values, 1)
    ]
    assert_same_rows(
        ranked_df.select("key", "value", "place", "field").collect(), expected
    )


def test_ticker_ranking_window_is_partitioned_by_date_and_band(
    spark, sample_dir, plan_of
):
    plan = plan_of(markets.sentiment_quintile_returns(spark, sample_dir))
    assert re.search(
        r"row_number\(\) windowspecdefinition\(trade_date#\d+, _band#", plan
    )


def test_valid_price_entries_are_filtered_out_before_shuffle(spark, plan_of):
    series = [
        entry("2024-03-01", "0"),
        entry("2024-03-04"),
        entry("2024-03-01"),
        entry("2024-03-01", "NaN"),
        None,
    ]
    invalid_df = prices.find_invalid_entries(
        materialize(
            make_df(
                spark,
                "raw_prices",
                [make_price_response(1, series), make_price_response(2, None)],
            )
        )
    )
    assert re.search(
        r"Exchange.*Filter [^\n]*array_contains\(repeated",
        plan_of(invalid_df),
        re.DOTALL,
    )
    assert dict(invalid_df.select("position", "problem").collect()) == {
        1: "repeated_date",
        4: "bad_number",
        5: "bad_date",
    }


@pytest.mark.parametrize(
    "plan", [learning.expand_lexicon, learning.learn_word_valences]
)
@pytest.mark.usefixtures("own_scratch")
def test_iterative_plans_release_unused_intermediate_tables(spark, sample_dir, plan):
    scratch_dir = Path(urlparse(new_scratch_path(spark, "any")).path).parent
    existing_paths = set(scratch_dir.glob("step-*"))
    assert plan(spark, sample_dir).count() > 0
    assert len(set(scratch_dir.glob("step-*")) - existing_paths) <= 2


def test_materialize_truncates_lineage_using_shared_scratch_dir(spark):
    scratch_dir = (
        new_scratch_path(spark, "any").rpartition("/")[0].removeprefix("file:")
    )
    assert all(scratch_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_only_materialized_dataframes_can_be_released(spark, sample_dir):
    materialized_df = materialize(spark.range(3))
    files = [Path(urlparse(uri).path) for uri in materialized_df.inputFiles()]
    release_materialized(materialized_df)
    assert files and not any(file.exists() for file in files)
    with pytest.raises(KeyError):
        release_materialized(read_input(spark, sample_dir, "watchlist"))
