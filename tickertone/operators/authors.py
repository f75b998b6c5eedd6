"""Author activity metrics per ticker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.scores import mean_from_fixed_point, to_fixed_point
from tickertone.functions.times import post_date, week_start
from tickertone.operators.rollup import TICKER_DAY_KEY, current_posts
from tickertone.session import materialize

# 2^14 registers give a standard error of 0.8% and use at most 16 kB per sketch.
_SKETCH_PRECISION = 14


def compute_author_concentration(scored: DataFrame) -> DataFrame:
    """Compute each ticker's author concentration and its mean sentiment, both per post and per author.

    ``concentration`` is the Herfindahl-Hirschman index of the authors' shares of posts.
    """
    posts = current_posts(scored, ["compound", "author_name"]).filter(
        F.col("author_name").isNotNull()
    )
    by_author = posts.groupBy("ticker", "author_name").agg(
        F.count("*").alias("written"), F.sum(to_fixed_point("compound")).alias("units")
    )
    total_posts = F.sum("written")
    return by_author.groupBy("ticker").agg(
        total_posts.alias("posts"),
        F.count("*").alias("authors"),
        F.min(F.struct(-F.col("written"), "author_name"))["author_name"].alias(
            "top_author"
        ),
        (F.max("written") / total_posts).alias("top_share"),
        (F.sum(F.pow("written", 2)) / F.pow(total_posts, 2)).alias("concentration"),
        mean_from_fixed_point(F.sum("units"), total_posts).alias("compound"),
        F.avg(mean_from_fixed_point("units", "written")).alias("author_compound"),
    )


def find_cross_author_duplicate_titles(
    scored: DataFrame, min_authors: int = 3
) -> DataFrame:
    """Find titles posted by at least ``min_authors`` authors for the same ticker and day, ignoring case and spacing."""
    posts = current_posts(scored, ["created_utc", "title", "author_name", "subreddit"])
    normalized_title = F.trim(F.regexp_replace(F.lower("title"), r"\s+", " ")).alias(
        "slogan"
    )
    title_counts = materialize(
        posts.groupBy(*TICKER_DAY_KEY, normalized_title).agg(
            F.count("*").alias("posts"),
            F.count_distinct("author_name").alias("authors"),
            F.count_distinct("subreddit").alias("forums"),
        )
    )
    daily_totals = title_counts.groupBy(TICKER_DAY_KEY).agg(
        F.sum("posts").alias("day_posts")
    )
    duplicates = title_counts.filter(
        (F.col("authors") >= min_authors) & (F.col("slogan") != "")
    )
    return (
        duplicates.join(daily_totals, TICKER_DAY_KEY)
        .withColumn("day_share", F.col("posts") / F.col("day_posts"))
        .drop("day_posts")
    )


def build_daily_author_sketches(scored: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the authors for each stock and day."""
    # Hash the names first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("author_name"), _SKETCH_PRECISION)
    posts_with_author = scored.filter(F.col("author_name").isNotNull())
    return posts_with_author.groupBy("stock", post_date().alias("post_date")).agg(
        sketch.alias("sketch")
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per stock and week. Rows with a null ``week_start`` hold the all-time estimate."""
    weekly_sketches = sketches.groupBy(
        "stock", week_start("post_date").alias("week_start")
    ).agg(F.hll_union_agg("sketch").alias("sketch"))
    grouped = weekly_sketches.groupingSets(
        [["stock", "week_start"], ["stock"]], "stock", "week_start"
    )
    return grouped.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors")
    )
