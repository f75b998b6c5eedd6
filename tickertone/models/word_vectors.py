"""Word vectors and nearest-neighbour search.

Each word is represented by its positive pointwise mutual information (PPMI) with its context words, the quantity that
word2vec approximates (Levy and Goldberg, 2014), reduced to a fixed dimension by feature hashing. Unlike word2vec, this
needs only aggregations and joins, so it is deterministic and the model does not have to fit on one machine.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.groups import top_n_per_group
from tickertone.operators.joins import join_with_size_hint
from tickertone.session import (
    materialize,
    materialize_and_measure,
    repartition_to_cores,
)

# Smoothing exponent for context counts. Reduces the bias of PMI towards rare contexts.
_CONTEXT_SMOOTHING = 0.75

# Number of query words per batch. Limits the size of the similarity matrix that a task holds in memory.
_WORDS_PER_BLOCK = 128


def train_word_vectors(
    posts: DataFrame, window_size: int = 2, min_count: int = 1, dimensions: int = 256
) -> DataFrame:
    """Return ``word``, ``occurrences`` and ``vector`` for the ``terms`` that occur at least ``min_count`` times.

    Words that have no context with a positive PMI have no features and are omitted.
    """
    documents = materialize(posts.select("terms"))
    counts = (
        documents.select(F.explode("terms").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )
    vocab, stats = materialize_and_measure(
        counts.filter(F.col("occurrences") >= min_count),
        size=F.count("*"),
        mass=F.sum(F.pow("occurrences", _CONTEXT_SMOOTHING)),
    )
    contexts = [
        F.get("terms", F.col("place") + offset)
        for offset in range(-window_size, window_size + 1)
        if offset
    ]
    pairs = (
        documents.select("terms", F.posexplode("terms").alias("place", "word"))
        .select("word", F.explode(F.array(contexts)).alias("context"))
        .groupBy("word", "context")
        .count()
    )
    pairs = join_with_size_hint(
        pairs, vocab, stats["size"], ["word"], spread_by="context"
    )
    pairs = join_with_size_hint(
        pairs,
        vocab.toDF("context", "context_count"),
        stats["size"],
        ["context"],
        spread_by="word",
    )

    context_prob = F.pow("context_count", _CONTEXT_SMOOTHING) / (stats["mass"] or 1.0)
    pmi = F.ln(F.col("count") / (2 * window_size * F.col("occurrences")) / context_prob)
    sign = F.when(F.xxhash64("context") < 0, -1).otherwise(1)
    coordinates = (
        pairs.filter(pmi > 0)
        .groupBy(
            "word",
            "occurrences",
            F.pmod(F.hash("context"), F.lit(dimensions)).alias("axis"),
        )
        .agg(F.sum(sign * pmi).cast("float").alias("value"))
    )
    sparse = coordinates.groupBy("word", "occurrences").agg(
        F.map_from_entries(F.collect_list(F.struct("axis", "value"))).alias("vector")
    )
    zeros = F.map_from_arrays(
        F.sequence(F.lit(0), F.lit(dimensions - 1)),
        F.array_repeat(F.expr("0F"), dimensions),
    )
    dense = F.map_zip_with(
        zeros, "vector", lambda _, zero, value: F.coalesce(value, zero)
    )
    return sparse.withColumn("vector", F.map_values(dense))


def find_nearest_words(
    vectors: DataFrame, limit: int = 5, bucket_words: int = 8192
) -> DataFrame:
    """Return each word's ``limit`` nearest neighbours by cosine ``similarity``, breaking ties alphabetically.

    Words are hashed into buckets of up to about ``bucket_words``, and each pair of buckets is compared in one tile.
    The bucket size bounds task memory and does not affect the result. The search is exact and quadratic in the
    vocabulary size: nearest neighbours are often 60 degrees apart, too far for random projections to prune many pairs
    without losing recall.
    """
    vocab, stats = materialize_and_measure(
        vectors.select("word", "vector"), size=F.count("*")
    )
    num_cores = vocab.sparkSession.sparkContext.defaultParallelism
    num_buckets = math.ceil(max(stats["size"] / bucket_words, math.sqrt(2 * num_cores)))

    def normalize_vectors(words: pa.Table) -> np.ndarray:
        matrix = (
            words["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(words), -1)
            .astype("float64")
        )
        return matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo("float32").tiny
        )

    def find_tile_neighbours(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("word")
        words = tile["word"].cast(pa.string())
        matrix = normalize_vectors(tile)
        bucket = tile["bucket"].to_numpy()
        partner = tile["partner"].to_numpy()
        shape = (len(tile), min(limit, len(tile)))
        nearest = np.zeros(shape, "int64")
        scores = np.full(shape, -np.inf)
        for bucket_id in np.unique(bucket):
            query_idx = np.flatnonzero(partner == bucket_id)
            candidate_idx = np.flatnonzero(bucket == bucket_id)
            candidates = matrix[candidate_idx].T
            for start in range(0, len(query_idx), _WORDS_PER_BLOCK):
                batch_idx = query_idx[start : start + _WORDS_PER_BLOCK]
                # Round so that ties are consistent across tiles. argmax then picks the alphabetically first word.
                cosines = (matrix[batch_idx] @ candidates).round(9)
                cosines[batch_idx[:, None] == candidate_idx] = -np.inf
                for rank in range(shape[1]):
                    rows = np.arange(len(batch_idx))
                    columns = cosines.argmax(axis=1)
                    nearest[batch_idx, rank], scores[batch_idx, rank] = (
                        candidate_idx[columns],
                        cosines[rows, columns],
                    )
                    cosines[rows, columns] = -np.inf
        valid = np.nonzero(scores > -np.inf)
        return pa.table(
            {
                "word": words.take(valid[0]),
                "neighbour": words.take(nearest[valid]),
                "similarity": scores[valid],
            }
        )

    replicated = (
        repartition_to_cores(vocab)
        .withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(num_buckets)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))))
        .withColumn(
            "tile",
            F.least("bucket", "partner") * num_buckets
            + F.greatest("bucket", "partner"),
        )
    )
    # Tiles are CPU-intensive for their size, so set the partition count from the tile count, not the shuffle size.
    tiles = replicated.repartition(math.comb(num_buckets + 1, 2), "tile").groupBy(
        "tile"
    )
    neighbours = tiles.applyInArrow(
        find_tile_neighbours, "word string, neighbour string, similarity double"
    )
    ranked = top_n_per_group(
        neighbours, ["word"], [F.desc("similarity"), "neighbour"], limit
    )
    return ranked.select("word", "rank", "neighbour", "similarity")
