"""Ticker co-occurrence counts and affinity metrics.

Posts are first aggregated into distinct ticker sets (``Circles``), each with its post count. Pairs are generated
within each set, which avoids a self-join of a ticker's posts, and large sets are pruned first.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import normalize_ticker
from tickertone.operators.joins import salted_join
from tickertone.session import materialize_and_measure

# Sets with more tickers than this count as large ("wide") and are pruned before being expanded into pairs.
MAX_NARROW_CIRCLE = 64

_PAIR = ["ticker_a", "ticker_b"]


@dataclass(frozen=True)
class Circles:
    """A materialized table of distinct ticker sets: ``tickers`` (a sorted array) and ``posts`` (the post count)."""

    table: DataFrame
    any_wide: bool

    @classmethod
    def of_posts(cls, posts: DataFrame) -> "Circles":
        """Build ticker sets from one row per post, each with an array of distinct ``tickers``."""
        set_counts = posts.groupBy(F.sort_array("tickers").alias("tickers")).agg(
            F.count("*").alias("posts")
        )
        table, stats = materialize_and_measure(
            set_counts, wide=F.count_if(F.array_size("tickers") > MAX_NARROW_CIRCLE)
        )
        return cls(table, stats["wide"] > 0)

    @classmethod
    def of_history(cls, scored: DataFrame) -> "Circles":
        """Build ticker sets from the scored history, where a post has separate rows for each of its stocks."""
        return cls.of_posts(
            scored.groupBy("post_id").agg(
                F.collect_set(normalize_ticker("stock")).alias("tickers")
            )
        )

    def narrow(self) -> DataFrame:
        """Return the ticker sets that are small enough to expand directly into pairs."""
        return self.table.filter(F.array_size("tickers") <= MAX_NARROW_CIRCLE)

    def wide_members(self) -> DataFrame:
        """Return one row per large set and ``ticker``. The set key, ``circle``, sorts by size (``width``) first."""
        set_key = F.struct(
            F.array_size("tickers").alias("width"),
            F.sha2(F.to_json("tickers"), 256).alias("digest"),
        )
        large_sets = self.table.filter(
            F.array_size("tickers") > MAX_NARROW_CIRCLE
        ).withColumn("circle", set_key)
        return large_sets.select(
            "circle", "posts", F.explode("tickers").alias("ticker")
        )

    def ticker_posts(self) -> DataFrame:
        """Return the number of ``posts`` for each ``ticker``."""
        members = self.table.select(F.explode("tickers").alias("ticker"), "posts")
        return members.groupBy("ticker").agg(F.sum("posts").alias("posts"))


def generate_small_set_pairs(ticker_sets: Circles) -> DataFrame:
    """Expand each small set into pairs with ``ticker_a`` < ``ticker_b``, keeping the set's ``posts`` count."""
    return _generate_cross_pairs(
        ticker_sets.narrow().selectExpr(
            "tickers AS firsts", "tickers AS seconds", "posts"
        )
    )


def find_recurring_pairs(ticker_sets: Circles) -> DataFrame:
    """Return the pairs that co-occur in at least two ``posts``, with each ticker's total post count."""
    pairs = (
        _count_pairs_with_prefix_filter(ticker_sets)
        if ticker_sets.any_wide
        else _sum_pair_counts(generate_small_set_pairs(ticker_sets))
    )
    totals = ticker_sets.ticker_posts()
    return (
        pairs.filter(F.col("posts") >= 2)
        .join(totals.toDF("ticker_a", "posts_a"), "ticker_a")
        .join(totals.toDF("ticker_b", "posts_b"), "ticker_b")
    )


def compute_pair_affinities(ticker_sets: Circles) -> DataFrame:
    """Compute the Jaccard index and lift of each recurring pair."""
    total_posts = ticker_sets.table.agg(F.sum("posts").cast("double")).scalar()
    shared_posts = F.col("posts")
    posts_a = F.col("posts_a")
    posts_b = F.col("posts_b")
    return find_recurring_pairs(ticker_sets).select(
        *_PAIR,
        "posts",
        (shared_posts / (posts_a + posts_b - shared_posts)).alias("jaccard"),
        (shared_posts * total_posts / (posts_a.cast("double") * posts_b)).alias("lift"),
    )


def _count_pairs_with_prefix_filter(ticker_sets: Circles) -> DataFrame:
    """Compute exact counts for all pairs that share at least two posts.

    Uses prefix filtering (Bayardo, Ma and Srikant, 2007). Among the large sets that occur only once, each ticker is
    pruned from the largest that contains it, so a post listing the whole market generates no pairs. Each pair loses at
    most one shared post: that of whichever of its two pruned sets has the smaller key. A pair with at least two shared
    posts therefore remains a candidate, and its count is corrected afterwards.
    """
    members = ticker_sets.wide_members()
    pruned_members = (
        members.filter(F.col("posts") == 1)
        .groupBy("ticker")
        .agg(F.max("circle").alias("circle"))
    )
    prefix_members = members.join(pruned_members, ["ticker", "circle"], "left_anti")
    candidates = (
        _sum_pair_counts(
            generate_small_set_pairs(ticker_sets).unionByName(
                _generate_pairs_by_block(prefix_members)
            )
        )
        .join(pruned_members.toDF("ticker_a", "out_a"), "ticker_a", "left")
        .join(pruned_members.toDF("ticker_b", "out_b"), "ticker_b", "left")
        .withColumn("circle", F.least("out_a", "out_b"))
        .withColumn(
            "ticker",
            F.when(F.col("circle") == F.col("out_a"), F.col("ticker_b")).otherwise(
                F.col("ticker_a")
            ),
        )
    )
    corrections = members.select("circle", "ticker", F.col("posts").alias("lost"))
    joined = salted_join(
        candidates, corrections, ["circle", "ticker"], spread_by="ticker_b", how="left"
    )
    return joined.select(
        *_PAIR, (F.col("posts") + F.coalesce("lost", F.lit(0))).alias("posts")
    )


def _generate_pairs_by_block(members: DataFrame) -> DataFrame:
    """Generate pairs from large sets in small blocks, to distribute each set's work across tasks."""
    block = F.pmod(
        F.hash("ticker"), F.ceil(F.col("circle.width") / MAX_NARROW_CIRCLE)
    ).alias("block")
    left = members.groupBy("circle", "posts", block).agg(
        F.collect_list("ticker").alias("firsts")
    )
    right = left.selectExpr("circle", "block AS other_block", "firsts AS seconds")
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _generate_cross_pairs(
        left.join(right, "circle").repartition(
            num_partitions, "circle", "block", "other_block"
        )
    )


def _generate_cross_pairs(ticker_arrays: DataFrame) -> DataFrame:
    pairs = ticker_arrays.withColumn("ticker_a", F.explode("firsts")).withColumn(
        "ticker_b", F.explode("seconds")
    )
    return pairs.filter(F.col("ticker_a") < F.col("ticker_b")).select(*_PAIR, "posts")


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(_PAIR).agg(F.sum("posts").alias("posts"))
