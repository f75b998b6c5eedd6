"""Analysis of the ticker co-mention graph."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators.comentions import Circles, compute_pair_affinities
from tickertone.operators.families import cluster_tickers
from tickertone.operators.influence import compute_ticker_pagerank
from tickertone.operators.search import get_watchlist_posts
from tickertone.operators.watchlist import build_ticker_set
from tickertone.plans.shared import read_history
from tickertone.sources.inputs import read_inputs


def ticker_comentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watchlist ticker pairs co-mentioned in at least two posts, with their affinity relative to chance."""
    raw_posts, watchlist = read_inputs(spark, data_dir, "raw_posts", "watchlist")
    return compute_pair_affinities(
        Circles.of_posts(get_watchlist_posts(raw_posts, build_ticker_set(watchlist)))
    )


def ticker_influence_rank(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each ticker's PageRank in the co-mention graph."""
    return compute_ticker_pagerank(
        Circles.of_history(read_history(spark, data_dir, warehouse_dir))
    )


def ticker_groups(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster tickers that are frequently co-mentioned."""
    return cluster_tickers(
        Circles.of_history(read_history(spark, data_dir, warehouse_dir))
    )
