"""Weighted PageRank over the ticker co-mention graph.

The ranks are the normalised solution of ``rank = 1 + damping * inflow``. Each iteration joins the ranks to the edges
and sums the incoming contributions per ticker.

Large ticker sets are not expanded into pairwise edges. Each is modelled as a hub node: a member receives the sum of
all members' contributions minus its own.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.comentions import Circles, generate_small_set_pairs
from tickertone.operators.joins import join_with_size_hint, salted_join
from tickertone.operators.posts import union_batches
from tickertone.session import (
    materialize,
    materialize_and_measure,
    release_materialized,
)

# Number of joins per query plan before truncating the lineage and checking for convergence.
_CHECKPOINT_INTERVAL = 6


def compute_ticker_pagerank(
    ticker_sets: Circles,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_steps: int = 500,
) -> DataFrame:
    """Return each ticker's ``neighbours`` count and PageRank (``influence``). Raise if the ranks do not converge."""
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    edges, graph_stats = materialize_and_measure(
        _build_edges(ticker_sets), nodes=F.count_if(F.col("ticker") == F.col("target"))
    )
    transitions = [
        materialize(transition)
        for transition in _build_transition_tables(edges, ticker_sets.any_wide)
    ]
    # The graph is undirected, so the eigenvalues are real and this momentum cuts the iteration count by about 75%.
    momentum = 2 / (1 + math.sqrt(1 - damping**2))

    def update_ranks(ranks: DataFrame) -> DataFrame:
        flows = ranks.selectExpr("*", "rank AS flow")
        for transition in transitions:
            contributions = join_with_size_hint(
                transition, flows, graph_stats["nodes"], ["ticker"], spread_by="target"
            )
            flows = contributions.groupBy(F.col("target").alias("ticker")).agg(
                F.expr("sum(share * flow) AS flow"),
                *(
                    F.expr(f"max(IF(ticker = target, {name}, NULL)) AS {name}")
                    for name in ("rank", "previous")
                ),
            )
        next_rank_sql = f"previous + {momentum}D * (1 + {damping}D * flow - previous)"
        return flows.selectExpr(
            "ticker", f"{next_rank_sql} AS rank", "rank AS previous"
        )

    # Initialise connected tickers to their mean rank, 1 / (1 - damping), to remove the slowest-decaying error term.
    initial_rank = F.when(F.max("reach") > 0, 1 / (1 - damping)).otherwise(1.0)
    state = materialize(
        edges.groupBy("ticker").agg(
            initial_rank.alias("rank"), initial_rank.alias("previous")
        )
    )
    max_delta = F.expr("coalesce(max(abs(rank - previous) / greatest(rank, 1D)), 0D)")
    steps_per_checkpoint = _CHECKPOINT_INTERVAL // len(transitions)
    for _ in range(0, max_steps, steps_per_checkpoint):
        ranks = previous_state = state
        for _ in range(steps_per_checkpoint):
            ranks = update_ranks(ranks)
        state, metrics = materialize_and_measure(
            ranks, change=max_delta, total=F.sum("rank")
        )
        release_materialized(previous_state)
        if metrics["change"] <= tolerance:
            release_materialized(*transitions)
            result = state.join(
                _count_neighbours(edges, ticker_sets.any_wide), "ticker"
            )
            return result.select(
                "ticker",
                "neighbours",
                (F.col("rank") / (metrics["total"] or 1.0)).alias("influence"),
            )
    raise RuntimeError(f"the ranks have not converged after {max_steps} steps")


def _build_edges(ticker_sets: Circles) -> DataFrame:
    """Build the ``ticker`` to ``target`` edges, each with a ``reach`` of 1, plus self-loops.

    A self-loop is either a ``hub`` membership, whose ``reach`` is the number of other members, or a placeholder added
    for every ticker so that isolated tickers are retained.
    """
    pairs = (
        generate_small_set_pairs(ticker_sets)
        .groupBy("ticker_a", "ticker_b")
        .agg(F.sum("posts").alias("posts"))
    )
    return union_batches(
        pairs.selectExpr(
            "stack(2, ticker_a, ticker_b, ticker_b, ticker_a) AS (ticker, target)",
            "posts",
            "1 AS reach",
        ),
        ticker_sets.ticker_posts().selectExpr(
            "ticker", "ticker AS target", "0L AS posts", "0 AS reach"
        ),
        ticker_sets.wide_members().selectExpr(
            "ticker",
            "ticker AS target",
            "posts",
            "circle.width - 1 AS reach",
            "circle.digest AS hub",
        ),
    )


def _build_transition_tables(edges: DataFrame, has_hubs: bool) -> list[DataFrame]:
    """Build the transition weights (``share``) from ``ticker`` to ``target``, plus a second hop out of any hubs."""
    strengths = edges.groupBy("ticker").agg(
        F.sum(F.col("posts") * F.col("reach")).alias("strength")
    )
    weights = salted_join(edges, strengths, ["ticker"], spread_by="target").selectExpr(
        "ticker",
        "target",
        "concat('hub ', hub) AS hub",
        "posts / greatest(strength, 1) AS share",
    )
    direct = weights.selectExpr(
        "ticker", "target", "IF(hub IS NULL, share, -share) AS share"
    )
    if not has_hubs:
        return [direct]
    members = weights.filter("hub IS NOT NULL")
    self_loops = edges.filter("reach = 0").selectExpr("ticker", "target", "1D AS share")
    to_hubs = members.select("ticker", "hub", "share")
    from_hubs = members.selectExpr("hub", "ticker", "1D")
    return [direct.union(to_hubs), self_loops.union(from_hubs)]


def _count_neighbours(edges: DataFrame, has_hubs: bool) -> DataFrame:
    """Count each ticker's distinct neighbours, using membership bitmaps to avoid expanding hubs into pairs."""
    if not has_hubs:
        return edges.groupBy("ticker").agg(F.sum("reach").alias("neighbours"))
    node_ids = materialize(
        edges.select("target")
        .distinct()
        .withColumn("number", F.monotonically_increasing_id() + 1)
    )

    def build_bitmaps(df: DataFrame, group_key: str) -> DataFrame:
        indexed = salted_join(df, node_ids, ["target"], spread_by=group_key)
        buckets = indexed.groupBy(
            group_key, F.bitmap_bucket_number("number").alias("bucket")
        )
        return buckets.agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap")
        )

    members = edges.filter(F.col("hub").isNotNull())
    hub_bitmaps = salted_join(
        members, build_bitmaps(members, "hub"), ["hub"], spread_by="ticker"
    )
    return (
        build_bitmaps(edges.filter(F.col("hub").isNull()), "ticker")
        .unionByName(hub_bitmaps.select("ticker", "bucket", "bitmap"))
        .groupBy("ticker", "bucket")
        .agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("reached"))
        .groupBy("ticker")
        .agg((F.sum("reached") - 1).alias("neighbours"))
    )
