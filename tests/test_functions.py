from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tickertone.functions import text, times
from tickertone.functions.scores import mean_score, tone


def evaluate_expression(spark, expression):
    return spark.range(1, numPartitions=1).select(expression).first()[0]


@pytest.mark.parametrize(
    ("title", "ticker", "expected"),
    [
        ("$ACME acme ACMEX", "ACME", "$ acme X"),
        ("QRS.B or QRSxB", "QRS.B", " or QRSxB"),
        ("AACMECME", "ACME", "ACME"),
    ],
)
def test_strip_ticker_removes_literal_occurrences_in_one_pass(
    spark, title, ticker, expected
):
    assert (
        evaluate_expression(spark, text.strip_ticker(F.lit(title), F.lit(ticker)))
        == expected
    )


def test_collapse_newlines_preserves_carriage_returns(spark):
    assert (
        evaluate_expression(spark, text.collapse_newlines(F.lit("a\n\nb\r\nc")))
        == "a b\r c"
    )


def test_search_tokens_keep_share_class_only_at_word_boundary(spark):
    tokens = evaluate_expression(
        spark, text.tokenize_for_search(F.lit("$qrs.b, QRS.BX qrs.b_ q2"))
    )
    assert tokens == ["QRS.B", "QRS", "BX", "QRS", "B", "Q2"]


@pytest.mark.parametrize(
    ("seconds", "day"),
    [(1596326399.0, date(2020, 8, 1)), (1596326400.0, date(2020, 8, 2))],
)
def test_post_date_rolls_over_at_midnight_utc(spark, seconds, day):
    assert (
        evaluate_expression(
            spark, times.post_date(times.epoch_to_timestamp(F.lit(seconds)))
        )
        == day
    )


@pytest.mark.parametrize(
    "spelled",
    ["2024-03-10T02:30:00", "2024-03-10T02:30:00.120000", "1999-12-31T23:59:59.000001"],
)
def test_timestamp_strings_round_trip_including_dst_gap(spark, spelled):
    parsed = times.parse_timestamp(F.lit(spelled))
    assert evaluate_expression(spark, parsed) == datetime.fromisoformat(spelled)
    assert evaluate_expression(spark, times.format_timestamp(parsed)) == spelled


def test_hours_between_ignores_dst(spark):
    start, end = (
        times.timestamp_literal(datetime(2024, 3, 10, hour, minute))
        for hour, minute in ((0, 0), (12, 30))
    )
    assert evaluate_expression(spark, times.hours_between(start, end)) == 12.5


def test_timezone_aware_datetime_is_converted_to_utc():
    assert times.as_utc(
        datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    ) == datetime(2024, 1, 1)


def test_tone_thresholds_are_inclusive(spark):
    tones = F.array(
        [
            tone(F.lit(score).cast("double"))
            for score in (-0.05, -0.0499, 0.0499, 0.05, None)
        ]
    )
    assert evaluate_expression(spark, tones) == [
        "negative",
        "neutral",
        "neutral",
        "positive",
        None,
    ]


def test_mean_score_is_identical_across_partition_counts(spark):
    scores = spark.range(5000).select(F.round(F.sin("id"), 4).alias("score"))
    assert (
        len(
            {
                scores.repartition(n).agg(mean_score("score")).first()[0]
                for n in (1, 3, 7)
            }
        )
        == 1
    )
