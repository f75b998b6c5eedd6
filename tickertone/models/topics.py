"""Topic modelling of posts using probabilistic latent semantic analysis (Hofmann, 1999) with smoothing.

In each EM iteration, tasks softly assign their posts' terms to topics and Spark sums the expected counts per topic.
MLlib's online LDA is not used because it resamples the posts, and because with a large hashed vocabulary its prior
tends to collapse all posts into one topic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.groups import top_n_per_group
from tickertone.schemas import BIGINT, DOUBLE, INT, STRING, struct_of
from tickertone.session import (
    create_empty_df,
    materialize,
    materialize_and_measure,
    release_materialized,
)

TOPICS_SCHEMA = struct_of(
    ticker=STRING,
    topic=INT,
    keywords=STRING,
    posts=BIGINT,
    share=DOUBLE,
    compound=DOUBLE,
)

_KEYWORDS_PER_TOPIC = 8
_INFERENCE_STEPS = 4
_DOC_TOPIC_SMOOTHING = 0.1
_TERM_SMOOTHING = 0.01


def extract_ticker_topics(
    posts: DataFrame,
    topics: int = 8,
    seed: int = 1,
    num_buckets: int = 2**18,
    num_iterations: int = 12,
) -> DataFrame:
    """Return ``keywords``, ``share``, sentiment and the count of ``posts`` the topic dominates, per ticker and topic.

    ``posts`` must have ``tickers``, ``terms`` and ``compound``. Each post is weighted by its topic distribution, so a
    ticker's shares sum to 1. A post without terms has a uniform distribution and no dominant topic.

    Every iteration uses all posts, regardless of corpus size. The model is broadcast to every executor, so its size is
    fixed by hashing all terms into ``num_buckets`` buckets; no terms are dropped.
    """
    buckets = F.transform(
        F.coalesce("terms", F.array()),
        lambda term: F.pmod(F.hash(term), F.lit(num_buckets)),
    )
    corpus, metrics = materialize_and_measure(
        posts.select("tickers", "terms", "compound", buckets.alias("buckets")),
        terms=F.sum(F.size("buckets")),
    )
    if not metrics["terms"]:
        return create_empty_df(posts.sparkSession, TOPICS_SCHEMA)
    broadcast = posts.sparkSession.sparkContext.broadcast
    model = broadcast(
        np.random.default_rng(seed)
        .uniform(0.8, 1.2, (topics, num_buckets))
        .astype("float32")
    )
    for _ in range(num_iterations):
        previous_model, model = model, broadcast(
            _update_topic_term_matrix(corpus, model, (topics, num_buckets))
        )
        previous_model.destroy()

    @F.arrow_udf("array<double>")
    def infer_topics(column: pa.Array) -> pa.Array:
        return pa.array(
            list(_infer_topic_distributions(column, model.value)[0].T),
            pa.list_(pa.float64()),
        )

    doc_topics = materialize(
        corpus.withColumn("mix", infer_topics("buckets")).drop("buckets")
    )
    release_materialized(corpus)
    weights = doc_topics.select("*", F.posexplode("mix").alias("topic", "weight"))
    weight = F.col("weight")
    scored_weight = F.when(F.col("compound").isNotNull(), weight)
    ticker_topics = (
        weights.withColumn("ticker", F.explode("tickers"))
        .groupBy("ticker", "topic")
        .agg(
            F.count_if(
                (weight == F.array_max("mix")) & (F.array_size("terms") > 0)
            ).alias("posts"),
            F.avg(weight).alias("share"),
            F.try_divide(F.sum(weight * F.col("compound")), F.sum(scored_weight)).alias(
                "compound"
            ),
        )
    )
    return ticker_topics.join(
        F.broadcast(_extract_topic_keywords(doc_topics, topics)), "topic", "left"
    ).select(TOPICS_SCHEMA.names)


def _infer_topic_distributions(
    posts: pa.Array, model: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Infer the topic distribution of each post and each term occurrence. Each post is a list of hash buckets."""
    doc_indices = np.repeat(np.arange(len(posts)), posts.value_lengths().to_numpy())
    likelihoods = model[:, posts.flatten().to_numpy()]
    doc_topics = np.ones((len(model), len(posts)))
    for _ in range(_INFERENCE_STEPS):
        posteriors = likelihoods * doc_topics[:, doc_indices]
        posteriors /= posteriors.sum(axis=0)
        doc_topics = (
            np.array(
                [
                    np.bincount(doc_indices, weights, len(posts))
                    for weights in posteriors
                ]
            )
            + _DOC_TOPIC_SMOOTHING
        )
    return doc_topics / doc_topics.sum(axis=0), posteriors


def _update_topic_term_matrix(
    corpus: DataFrame, model: Broadcast, shape: tuple[int, int]
) -> np.ndarray:
    """Run one EM iteration from ``model`` and return each topic's updated distribution over the hash buckets."""
    topic_cols = [f"topic_{topic}" for topic in range(shape[0])]

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for posts in (batch["buckets"] for batch in batches):
            bucket_ids, inverse = np.unique(
                posts.flatten().to_numpy(), return_inverse=True
            )
            counts = (
                np.bincount(inverse, weights).astype("float64")
                for weights in _infer_topic_distributions(posts, model.value)[1]
            )
            yield pa.record_batch([bucket_ids, *counts], ["bucket", *topic_cols])

    partial_counts = corpus.select("buckets").mapInArrow(
        compute_expected_counts,
        ", ".join(["bucket int", *(f"{name} double" for name in topic_cols)]),
    )
    bucket_ids, *totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("bucket")
        .sum(*topic_cols)
        .toArrow()
        .columns
    )
    topic_term_counts = np.zeros(shape, "float32")
    topic_term_counts[:, bucket_ids] = np.array(totals) + _TERM_SMOOTHING
    return topic_term_counts / topic_term_counts.sum(axis=1, keepdims=True)


def _extract_topic_keywords(doc_topics: DataFrame, topics: int) -> DataFrame:
    """Return each topic's top keywords, ranked by in-topic frequency times log lift over the corpus."""
    topic_sums = F.array([F.sum(F.col("mix")[topic]) for topic in range(topics)])
    occurrences = doc_topics.select(F.explode("terms").alias("term"), "mix")
    term_stats, totals = materialize_and_measure(
        occurrences.groupBy("term").agg(
            F.count("*").alias("uses"), topic_sums.alias("mix")
        ),
        sums=topic_sums,
    )
    baseline_share = F.get(F.lit(totals["sums"]), "topic") / sum(totals["sums"])
    relevance = F.col("weight") * F.ln(F.col("weight") / F.col("uses") / baseline_share)
    weights = term_stats.select(
        "term", "uses", F.posexplode("mix").alias("topic", "weight")
    )
    top_terms = top_n_per_group(
        weights, ["topic"], [relevance.desc(), "term"], _KEYWORDS_PER_TOPIC
    )
    sorted_terms = F.array_sort(F.collect_list(F.struct("rank", "term")))["term"]
    return top_terms.groupBy("topic").agg(
        F.array_join(sorted_terms, " ").alias("keywords")
    )
