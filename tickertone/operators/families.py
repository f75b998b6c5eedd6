"""Ticker clusters: connected components of the co-mention graph, thresholded by Jaccard index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.comentions import (
    Circles,
    generate_small_set_pairs,
    find_recurring_pairs,
)
from tickertone.operators.components import connected_components
from tickertone.operators.groups import top_n_per_group
from tickertone.operators.joins import salted_join
from tickertone.session import materialize

_PAIR_KEY = ["ticker_a", "ticker_b"]


def cluster_tickers(ticker_sets: Circles, min_percent: int = 2) -> DataFrame:
    """Return each ticker with the alphabetically first ticker in its cluster and the cluster size.

    Two tickers are connected if they share at least two posts and their Jaccard index is at least ``min_percent``
    percent.
    """
    totals = materialize(ticker_sets.ticker_posts())
    pairs = (
        generate_small_set_pairs(ticker_sets)
        .groupBy(_PAIR_KEY)
        .agg(F.sum("posts").alias("posts"))
    )
    if ticker_sets.any_wide:
        pairs = _add_large_set_counts(pairs, ticker_sets).unionByName(
            _find_large_set_spanning_pairs(ticker_sets, totals, min_percent)
        )
    candidates = pairs.filter("posts >= 2 AND ticker_a != ticker_b")
    for side in "ab":
        candidates = candidates.join(
            totals.toDF(f"ticker_{side}", f"posts_{side}"), f"ticker_{side}"
        )
    similar_pairs = candidates.filter(
        f"100 * posts >= {min_percent} * (posts_a + posts_b - posts)"
    )
    edges = similar_pairs.select(
        F.greatest(*_PAIR_KEY).alias("node"), F.least(*_PAIR_KEY).alias("other")
    )
    roots = connected_components(edges).toDF("ticker", "root")
    members = totals.join(roots, "ticker", "left")
    clusters = members.select(
        "ticker", F.coalesce("root", "ticker").alias("group_ticker")
    )
    cluster_sizes = clusters.groupBy("group_ticker").agg(
        F.count("*").alias("group_size")
    )
    clusters_with_size = salted_join(
        clusters, cluster_sizes, ["group_ticker"], spread_by="ticker"
    )
    return clusters_with_size.select("ticker", "group_ticker", "group_size")


def _add_large_set_counts(pairs: DataFrame, ticker_sets: Circles) -> DataFrame:
    """Increase each pair's ``posts`` by the post counts of the large sets that contain both tickers."""
    members = ticker_sets.wide_members()
    candidates = members.withColumnRenamed("ticker", "ticker_a").join(
        pairs.select(_PAIR_KEY), "ticker_a"
    )
    matches = candidates.join(
        members.selectExpr("circle", "ticker AS ticker_b"),
        ["circle", "ticker_b"],
        "left_semi",
    )
    return (
        pairs.unionByName(matches.select(*_PAIR_KEY, "posts"))
        .groupBy(_PAIR_KEY)
        .agg(F.sum("posts").alias("posts"))
    )


def _find_large_set_spanning_pairs(
    ticker_sets: Circles, totals: DataFrame, min_percent: int
) -> DataFrame:
    """Return a subset of large-set pairs that preserves connectivity, with the ``posts`` they share in large sets.

    Tickers that belong to the same large sets form an equivalence class, represented by the one with the fewest posts.
    Replacing a ticker with its representative keeps an edge above the threshold. It is therefore enough to pair the
    representatives with each other, and every other ticker with the representative that gives the largest margin over
    the threshold. Posts that list the whole market then produce a star graph instead of a clique.
    """
    members = ticker_sets.wide_members()
    signature = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(salt), "circle")).alias(salt)
            for salt in ("low", "high")
        )
    )
    signatures = (
        members.groupBy("ticker")
        .agg(signature.alias("kind"), F.sum("posts").alias("listed"))
        .join(totals, "ticker")
    )
    representatives = materialize(
        top_n_per_group(signatures, ["kind"], ["posts", "ticker"], 1)
    )

    rep_sets = (
        members.join(representatives, "ticker", "left_semi")
        .groupBy("circle", "posts")
        .agg(F.sort_array(F.collect_list("ticker")).alias("tickers"))
    )
    rep_set_counts = materialize(
        rep_sets.groupBy("tickers").agg(F.sum("posts").alias("posts"))
    )
    rep_pairs = materialize(
        find_recurring_pairs(Circles(rep_set_counts, any_wide=True)).select(
            *_PAIR_KEY, "posts"
        )
    )

    symmetric_pairs = rep_pairs.selectExpr(
        "stack(2, ticker_a, ticker_b, ticker_b, ticker_a) AS (ticker, partner)", "posts"
    )
    candidates = symmetric_pairs.union(
        representatives.selectExpr("ticker", "ticker AS partner", "listed")
    )
    margin = (100 + min_percent) * F.col("posts") - min_percent * F.col("own")
    best_pairs = top_n_per_group(
        candidates.join(totals.toDF("partner", "own"), "partner"),
        ["ticker"],
        [margin.desc(), "partner"],
        1,
    )
    partners = best_pairs.join(
        representatives.select("ticker", "kind"), "ticker"
    ).select("kind", "partner", "posts")
    star_edges = salted_join(
        signatures.select("ticker", "kind"), partners, ["kind"], spread_by="ticker"
    )
    return rep_pairs.union(star_edges.select("ticker", "partner", "posts"))
