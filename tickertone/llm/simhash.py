"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and Golay-code LSH keys.

No matching pair is missed. Fingerprints are deduplicated before matching, skewed buckets are split into bounded-size
tiles across tasks, and each task emits only a spanning forest of its verified edges.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.frames import utf8_bytes, replicate_rows
from tickertone.llm.golay import KEY_BITS, MAX_DISTANCE, compute_lsh_keys
from tickertone.operators.components import connected_components
from tickertone.operators.joins import measure_and_join, salted_join
from tickertone.session import materialize, repartition_to_cores

HASH_SEED = 42
TILE_SIZE = 512


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the minimum id in its component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance`` (up to 6). A text with fewer than
    ``shingle_words`` words is a single shingle. Null, empty and blank texts have fingerprint 0 and match as usual.
    Duplicate rows are preserved. Rows with null ids take part in matching, but ``component_id`` is null only if every
    id in the component is null. Empty input gives empty output, and other columns are ignored.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(shingle_words).alias("fingerprint")
    )
    return with_component_ids(fingerprints, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep rows whose id equals their ``component_id`` from :func:`find_near_duplicates`, preserving all columns.

    This leaves one row per component, or several if they share the minimum id.
    """
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    fingerprints = docs.select(
        "doc_id", join_key.alias("key"), fingerprint(shingle_words).alias("fingerprint")
    )
    duplicates = with_component_ids(fingerprints, max_distance).filter(
        "NOT doc_id <=> component_id"
    )
    return replicate_rows(
        docs, join_key, duplicates.select("key", F.lit(0).alias("copies")).distinct()
    )


def fingerprint(shingle_words: int) -> Column:
    """Compute the SimHash of ASCII-lowercased ``text``: the bits set in over half of its XXH64 shingle hashes."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")

    def compute_simhash(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
        )
        hash_bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        return np.packbits(
            hash_bits.sum(axis=0, dtype=np.uint32) > len(hash_bits) // 2
        ).tobytes()

    @F.arrow_udf("long")
    def compute_simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(compute_simhash, texts.to_pylist())), ">i8"
            ).astype(np.int64)
        )

    return compute_simhash_batch(utf8_bytes())


def with_component_ids(
    fingerprints: DataFrame, max_distance: int, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Add ``component_id`` to a DataFrame with ``doc_id`` and ``fingerprint`` columns."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must lie between 0 and {MAX_DISTANCE}, not {max_distance}"
        )
    fingerprints = materialize(fingerprints)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least"), F.count("*").alias("rows")
        )
    )
    edges = _find_verified_edges(
        _split_buckets_into_tiles(
            _explode_lsh_keys(
                repartition_to_cores(distinct_fingerprints), max_distance
            ),
            tile_side,
        ),
        max_distance,
    )
    roots = connected_components(edges.distinct()).toDF("fingerprint", "root")

    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = with_roots.groupBy("root").agg(
        F.min("least").alias("component_id"), F.sum("rows").alias("members")
    )
    component_ids = salted_join(
        with_roots, components.filter("members > 1"), ["root"], spread_by="fingerprint"
    )
    joined = measure_and_join(
        fingerprints,
        component_ids.select("fingerprint", "component_id"),
        ["fingerprint"],
        "doc_id",
        "left",
    )
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _explode_lsh_keys(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            keys, row_indices = compute_lsh_keys(fingerprints, max_distance)
            yield pa.record_batch(
                [keys, fingerprints[row_indices]], ["key", "fingerprint"]
            )

    return distinct_fingerprints.select("fingerprint").mapInArrow(
        explode_batches, "key long, fingerprint long"
    )


def _split_buckets_into_tiles(buckets: DataFrame, tile_side: int) -> DataFrame:
    """Split each bucket into parts of about ``tile_side`` rows and assign each pair of parts to a ``tile``."""
    skewed_keys = (
        buckets.groupBy("key")
        .agg(F.ceil(F.count("*") / tile_side).alias("parts"))
        .filter("parts > 1")
    )
    with_part_counts = measure_and_join(
        buckets, skewed_keys, ["key"], "fingerprint", "left"
    ).fillna({"parts": 1})
    part_pairs = with_part_counts.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), parts) AS own",
        "explode(sequence(0L, parts - 1)) AS other",
    )
    tile_expr = f"shiftleft(least(own, other) * parts + greatest(own, other), {KEY_BITS}) | key AS tile"
    return part_pairs.selectExpr(tile_expr, "fingerprint")


def _find_verified_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Match fingerprints within each tile in one sorted pass, buffering tiles that span batch boundaries."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.empty((2, 0), np.int64)
        for batch in filter(len, batches):
            rows = np.hstack(
                [pending, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
            )
            complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
            yield _build_spanning_forest(*complete, max_distance)
        yield _build_spanning_forest(*pending, max_distance)

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_batches, "node long, other long")
    )


def _build_spanning_forest(
    tile_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return edges from each fingerprint to the minimum fingerprint in its connected component within these tiles."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    tile_ends = np.searchsorted(tile_ids, tile_ids, side="right")
    rows, stride = np.arange(len(tile_ids)), 1
    while (rows := rows[rows + stride < tile_ends[rows]]).size:
        matched_rows = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + stride]) <= max_distance
        ]
        left = node_indices[matched_rows]
        right = node_indices[matched_rows + stride]
        while (roots[left] != roots[right]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[left], roots[right]),
                np.minimum(roots[left], roots[right]),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        stride += 1
    has_parent = nodes[roots] != nodes
    return pa.record_batch(
        [nodes[has_parent], nodes[roots[has_parent]]], ["node", "other"]
    )
