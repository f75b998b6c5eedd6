"""Time series analysis of ticker mentions, sentiment and engagement.

Posts are aggregated before any window function is applied. Each window partition therefore holds at most one row per
day, run or ticker, even when post volume is heavily skewed towards one ticker.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.scores import (
    mean_from_fixed_point,
    mean_score,
    to_fixed_point,
)
from tickertone.functions.times import hours_between, week_start
from tickertone.operators.groups import top_n_per_group
from tickertone.operators.joins import join_with_size_hint
from tickertone.operators.rollup import TICKER_DAY_KEY, current_posts, daily_tone
from tickertone.session import materialize, materialize_and_measure


def compute_rolling_sentiment(scored: DataFrame, days: int = 7) -> DataFrame:
    """Compute post count and mean sentiment over the ``days`` ending at each ``end_date`` and the previous period."""
    totals = (
        current_posts(scored)
        .groupBy(TICKER_DAY_KEY)
        .agg(
            F.count("*").alias("posts"),
            F.sum(to_fixed_point("compound")).alias("units"),
        )
    )
    daily, metrics = materialize_and_measure(totals, last=F.max("post_date"))
    exploded = daily.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1)))
    )
    in_current_period = F.col("age") < days
    measures = []
    for prefix, in_period in (
        ("", in_current_period),
        ("previous_", ~in_current_period),
    ):
        posts, score_sum = (
            F.sum(F.when(in_period, F.col(name)).otherwise(0))
            for name in ("posts", "units")
        )
        measures += [
            posts.alias(f"{prefix}posts"),
            mean_from_fixed_point(score_sum, posts).alias(f"{prefix}compound"),
        ]
    periods = exploded.groupBy(
        "ticker", F.date_add("post_date", "age").alias("end_date")
    ).agg(*measures)
    return periods.filter(
        (F.col("posts") > 0) & (F.col("end_date") <= F.lit(metrics["last"]))
    )


def detect_mention_spikes(
    scored: DataFrame, days: int = 28, min_posts: int = 5, z_threshold: int = 3
) -> DataFrame:
    """Find dates when a ticker's post count has a z-score above ``z_threshold``, relative to the preceding ``days``."""
    lookback_window = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("post_date"))
        .rangeBetween(-days, -1)
    )
    # Compare squared integers so that rounding error never flags a count that is exactly at the threshold.
    posts = F.col("posts").cast("decimal(14, 0)")
    total, sum_squares = (
        F.coalesce(F.sum(value).over(lookback_window), F.lit(0))
        for value in (posts, posts * posts)
    )
    stats = daily_tone(scored).withColumns(
        {"total": total, "scatter": days * sum_squares - total * total}
    )
    excess = days * posts - F.col("total")
    spikes = stats.filter(
        (posts >= min_posts)
        & (excess > 0)
        & (excess * excess > z_threshold**2 * F.col("scatter"))
    )
    baseline = F.col("total").cast("double") / days
    stddev = F.sqrt("scatter") / days
    return spikes.select(
        *TICKER_DAY_KEY,
        "posts",
        baseline.alias("baseline"),
        stddev.alias("spread"),
        "compound",
    )


def rank_weekly_tickers(scored: DataFrame, limit: int = 10) -> DataFrame:
    """Return each week's top tickers by post count, with mean sentiment, most-upvoted post and previous week's rank."""
    posts = current_posts(scored, ["created_utc", "compound", "upvote"])
    weekly = posts.groupBy(week_start("created_utc").alias("week_start"), "ticker").agg(
        F.count("*").alias("posts"),
        mean_score("compound").alias("compound"),
        F.min(F.struct(-F.col("upvote").cast("long"), "post_id"))["post_id"].alias(
            "top_post_id"
        ),
    )
    weekly = materialize(weekly)
    top_tickers, metrics = materialize_and_measure(
        top_n_per_group(weekly, ["week_start"], [F.desc("posts"), "ticker"], limit),
        rows=F.count("*"),
    )
    # Derive each top ticker's previous rank by counting tickers at or above it, avoiding a full sort of each week.
    keys = ["week_start", "ticker"]
    prev_week = weekly.selectExpr(
        "date_add(week_start, 7) AS week_start",
        "ticker",
        "struct(-posts, ticker) AS standing",
    )
    to_rank = prev_week.join(top_tickers, keys, "left_semi")
    pairs = join_with_size_hint(
        prev_week.selectExpr("week_start", "standing AS rival"),
        to_rank,
        metrics["rows"],
        keys[:1],
        "rival",
    )
    prev_ranks = pairs.groupBy(keys).agg(
        F.expr("int(count_if(rival <= standing)) AS previous_rank")
    )
    return top_tickers.join(prev_ranks, keys, "left").select(
        "week_start",
        "rank",
        "ticker",
        "posts",
        "compound",
        "top_post_id",
        "previous_rank",
    )


def compute_engagement_growth(scored: DataFrame) -> DataFrame:
    """Compute first-to-last engagement growth and peak hourly upvote rate for posts fetched by multiple runs."""
    fetches = scored.groupBy("post_id", "stock", "saved_dt_utc").agg(
        F.max("upvote").cast("long").alias("upvote"),
        F.max("comments").cast("long").alias("comments"),
    )
    fetch_window = Window.partitionBy("post_id", "stock").orderBy("saved_dt_utc")
    deltas = fetches.withColumns(
        {
            "step_hours": hours_between(
                F.lag("saved_dt_utc").over(fetch_window), "saved_dt_utc"
            ),
            "new_upvotes": F.col("upvote") - F.lag("upvote").over(fetch_window),
            "new_comments": F.col("comments") - F.lag("comments").over(fetch_window),
        }
    )
    growth = deltas.groupBy("stock", "post_id").agg(
        F.count("*").alias("fetches"),
        hours_between(F.min("saved_dt_utc"), F.max("saved_dt_utc")).alias("hours"),
        F.sum("new_upvotes").alias("upvote_gain"),
        F.sum("new_comments").alias("comment_gain"),
        F.max(F.col("new_upvotes") / F.col("step_hours")).alias(
            "peak_upvotes_per_hour"
        ),
    )
    return growth.filter(F.col("fetches") >= 2)


def smooth_daily_sentiment(
    scored: DataFrame, alpha: float = 0.3, beta: float = 0.1
) -> DataFrame:
    """Apply Holt's linear smoothing to each ticker's daily sentiment, skipping days without posts.

    ``alpha`` and ``beta`` are the smoothing factors for the level and trend, respectively.
    """

    # Each step depends on the previous step's output, which a window function cannot express.
    def smooth(table: pa.Table) -> pa.Table:
        table = table.sort_by("post_date")
        first, *rest = table["compound"].to_pylist()
        levels, trends = [first], [0.0]
        for compound in rest:
            level = alpha * compound + (1 - alpha) * (levels[-1] + trends[-1])
            trends.append(beta * (level - levels[-1]) + (1 - beta) * trends[-1])
            levels.append(level)
        return pa.table(table.to_pydict() | {"level": levels, "trend": trends})

    schema = (
        "ticker string, post_date date, compound double, level double, trend double"
    )
    return (
        daily_tone(scored)
        .select(*TICKER_DAY_KEY, "compound")
        .groupBy("ticker")
        .applyInArrow(smooth, schema)
    )


def compute_score_quantiles(scored: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate sentiment and upvote quantiles per stock over all stored rows.

    The relative rank error is at most 1 / ``accuracy``.
    """
    percentiles_by_column = {"compound": (10, 50, 90), "upvote": (50, 99)}
    sketches = [
        F.percentile_approx(
            name, [percentile / 100 for percentile in percentiles], accuracy
        ).alias(name)
        for name, percentiles in percentiles_by_column.items()
    ]
    quantiles = [
        F.col(name)[index].alias(f"{name}_p{percentile}")
        for name, percentiles in percentiles_by_column.items()
        for index, percentile in enumerate(percentiles)
    ]
    return (
        scored.groupBy("stock")
        .agg(F.count("*").alias("row_count"), *sketches)
        .select("stock", "row_count", *quantiles)
    )
