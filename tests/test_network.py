"""Test graph operators against brute force, lowering thresholds so small graphs use the large-scale code paths."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.builders import make_df, scored
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tickertone.operators import comentions, joins
from tickertone.operators.comentions import Circles, find_recurring_pairs
from tickertone.operators.components import connected_components
from tickertone.operators.families import cluster_tickers
from tickertone.operators.influence import compute_ticker_pagerank
from tickertone.plans import network, network_sql


def generate_random_posts(seed: int) -> list[list[str]]:
    rng = random.Random(seed)
    tickers = [f"T{i:02d}" for i in range(24)]
    posts = [rng.sample(tickers, rng.choice([1, 2, 2, 3, 6, 9])) for _ in range(30)]
    return [*posts, *posts[:5], ["ALONE"], ["LEFT", "RIGHT"]]


def make_ticker_sets(spark, posts: list[list[str]]) -> Circles:
    rows = [
        scored(str(i), stock)
        for i, post in enumerate(posts)
        for ticker in post
        for stock in (ticker, ticker.lower())
    ]
    return Circles.of_history(make_df(spark, "scored_posts", rows))


def count_cooccurrences(posts: list[list[str]]) -> Counter:
    return Counter(pair for post in posts for pair in combinations(sorted(post), 2))


def expected_pagerank(posts: list[list[str]], damping: float) -> list[tuple]:
    tickers = sorted({ticker for post in posts for ticker in post})
    weights = np.zeros((len(tickers), len(tickers)))
    for (a, b), count in count_cooccurrences(posts).items():
        weights[tickers.index(a), tickers.index(b)] = weights[
            tickers.index(b), tickers.index(a)
        ] = count
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(len(row), 1 / len(row))
            for row in weights
        ]
    )
    ranks = np.linalg.solve(
        np.eye(len(tickers)) - damping * transition_matrix.T,
        np.full(len(tickers), (1 - damping) / len(tickers)),
    )
    return list(zip(tickers, (weights > 0).sum(axis=1).tolist(), ranks.tolist()))


@pytest.mark.parametrize(("seed", "narrow"), [(1, 64), (2, 3), (3, 1)])
def test_recurring_pairs_match_brute_force(spark, monkeypatch, seed, narrow):
    monkeypatch.setattr(comentions, "MAX_NARROW_CIRCLE", narrow)
    posts = generate_random_posts(seed)
    actual = (
        find_recurring_pairs(make_ticker_sets(spark, posts))
        .select("ticker_a", "ticker_b", "posts")
        .collect()
    )
    assert_same_rows(
        actual,
        [
            (*pair, count)
            for pair, count in count_cooccurrences(posts).items()
            if count >= 2
        ],
    )


@pytest.mark.parametrize("narrow", [64, 3])
def test_pagerank_matches_exact_solution(spark, monkeypatch, narrow):
    monkeypatch.setattr(comentions, "MAX_NARROW_CIRCLE", narrow)
    posts = generate_random_posts(4)
    assert_same_rows(
        compute_ticker_pagerank(make_ticker_sets(spark, posts)).collect(),
        expected_pagerank(posts, 0.85),
    )


def test_pagerank_converges_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(comentions, "MAX_NARROW_CIRCLE", 3)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    posts = generate_random_posts(5)
    ranks = compute_ticker_pagerank(
        make_ticker_sets(spark, posts), damping=0.2, tolerance=1e-8
    )
    assert_same_rows(ranks.collect(), expected_pagerank(posts, 0.2))


def test_pagerank_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not converged"):
        compute_ticker_pagerank(
            make_ticker_sets(spark, generate_random_posts(5)), max_steps=1
        )


def test_pagerank_and_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    post_tickers = fetch_sql_rows(
        sample_dir,
        "SELECT list(DISTINCT upper(trim(stock, ' '))) FROM scored_posts GROUP BY post_id",
    )
    ranks = network.ticker_influence_rank(spark, sample_dir)
    assert_same_rows(
        ranks.collect(),
        expected_pagerank([tickers for (tickers,) in post_tickers], 0.85),
    )
    assert_matches_sql(
        network.ticker_groups(spark, sample_dir), sample_dir, network_sql.TICKER_GROUPS
    )


@pytest.mark.parametrize(("seed", "narrow", "min_percent"), [(7, 3, 40), (8, 6, 50)])
def test_clusters_match_brute_force_with_large_ticker_sets(
    spark, monkeypatch, seed, narrow, min_percent
):
    monkeypatch.setattr(comentions, "MAX_NARROW_CIRCLE", narrow)
    posts = [
        *generate_random_posts(seed),
        *[[f"T{i}" for i in range(18, 30)]] * 3,
        ["T29"],
        *[["T28"]] * 9,
    ]
    post_counts = Counter(ticker for post in posts for ticker in post)
    clusters = {ticker: {ticker} for ticker in post_counts}
    for (a, b), shared in count_cooccurrences(posts).items():
        if shared >= 2 and 100 * shared >= min_percent * (
            post_counts[a] + post_counts[b] - shared
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    expected = [
        (ticker, min(cluster), len(cluster)) for ticker, cluster in clusters.items()
    ]
    assert_same_rows(
        cluster_tickers(make_ticker_sets(spark, posts), min_percent).collect(), expected
    )


def test_two_posts_with_all_tickers_form_one_cluster_without_pair_explosion(spark):
    mentions = spark.range(120_000).selectExpr(
        "string(id % 2) AS post_id", "concat('T', id DIV 2) AS stock"
    )
    clusters = cluster_tickers(Circles.of_history(mentions))
    assert clusters.select("group_ticker", "group_size").distinct().collect() == [
        ("T0", 60_000)
    ]


def test_post_with_all_tickers_is_not_expanded_into_pairs(spark):
    mentions = spark.range(60_000).selectExpr(
        "'list' AS post_id", "concat('T', id) AS stock"
    )
    ticker_sets = Circles.of_history(
        mentions.unionByName(
            spark.sql("VALUES ('b', 'T1'), ('b', 'T2') AS rows(post_id, stock)")
        )
    )
    assert find_recurring_pairs(ticker_sets).select(
        "ticker_a", "ticker_b", "posts"
    ).collect() == [("T1", "T2", 2)]
    assert cluster_tickers(ticker_sets).filter("group_size > 1").count() == 2
    assert compute_ticker_pagerank(ticker_sets).selectExpr(
        "min(neighbours)", "round(sum(influence), 9)"
    ).first() == (59_999, 1.0)


def test_connected_components_handles_long_chains(spark):
    nodes = [f"N{i:03d}" for i in range(90)]
    random.Random(6).shuffle(nodes)
    chains = [nodes[:60], nodes[60:88], nodes[88:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "node string, other string")
    )
    assert_same_rows(
        roots.collect(),
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )
