"""Weighted source mixing that samples whole documents to meet each source's token budget."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.frames import (
    utf8_bytes,
    add_global_row_number,
    replicate_rows,
    text_or_empty,
)
from tickertone.operators.joins import measure_and_join
from tickertone.session import materialize, release_materialized

Weights = Mapping[str | None, float] | Sequence[float]

# Budget reserved for the exact knapsack step, in addition to the size of the longest document.
KNAPSACK_RESERVE = 16_384

# Null-safe join keys for a source. Sorting by them orders sources by code point, with the null source last.
_SOURCE_KEY = ["unnamed", "name"]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source`` for each row.

    The budget, ``budget_share`` of the total size, is allocated to sources by weight. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed. ``weights`` is either a mapping from source
    to weight (0 for unlisted sources) or a sequence assigned round-robin to the sources in code point order. ``size``
    is a token count and defaults to the word count of ``text``.

    Each source is repeated in full as many times as its target allows. For the remainder, :func:`fit_budget` sets the
    number of documents of each size, and a seeded hash selects them. ``taken`` is ``copies`` times ``size``.

    Null is a separate source and sorts last. Null, empty and blank texts have size 0 and are included only in full
    passes over their source. Duplicate rows and null ids get no special handling. Empty input yields empty output,
    and other columns are ignored.
    """
    return _compute_mix(docs, weights, budget_share, max_repeats, seed, size).drop(
        "draw"
    )


def resample_documents(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Repeat each row, with all its columns, by the number of copies that :func:`mix_sources` assigns to it.

    Rows with the same id, source and text are indistinguishable, so each gets the rounded mean of their copy counts.
    """
    mix_df = _compute_mix(docs, weights, budget_share, max_repeats, seed, size)
    copy_counts_df = mix_df.groupBy(F.struct("doc_id", "draw").alias("key")).agg(
        F.round(F.avg("copies")).alias("copies")
    )
    return replicate_rows(
        docs,
        F.struct("doc_id", _sampling_hash(seed)),
        copy_counts_df.filter("copies != 1"),
    )


def fit_budget(
    sizes: list[int], counts: list[int], budget: int, seed: int = 0
) -> list[int]:
    """Return how many documents of each size to sample, up to ``counts``, so the total is closest to ``budget``.

    ``sizes`` must be positive and ascending. The budget, less a reserve, is allocated proportionally to preserve the
    size distribution. The remainder is solved as a bounded knapsack whose DP table scales with the reserve rather
    than the source size.
    """
    total_size = sum(size * count for size, count in zip(sizes, counts))
    proportional_budget = max(0, budget - KNAPSACK_RESERVE - sizes[-1])
    carry = 0
    quotas = [0] * len(sizes)
    for i in reversed(range(len(sizes))):
        carry += sizes[i] * counts[i] * proportional_budget
        quotas[i] = min(counts[i], carry // (sizes[i] * total_size))
        carry -= quotas[i] * sizes[i] * total_size
    remaining = budget - sum(size * count for size, count in zip(sizes, quotas))

    # Binary splitting: items of 1, 2, 4, ... documents can sum to any count, reducing bounded knapsack to 0/1 knapsack.
    max_sum = remaining + min(remaining, sizes[-1])
    items = []
    for i in np.random.default_rng(abs(seed)).permutation(len(sizes)).tolist():
        available = min(counts[i] - quotas[i], max_sum // sizes[i])
        multiplier = 1
        while available > 0:
            items.append((min(multiplier, available), i))
            available = available - multiplier
            multiplier = 2 * multiplier
    items.sort(key=lambda item: item[0])

    backpointers = np.full(max_sum + 1, -1, np.int32)
    backpointers[0] = 0
    for item_idx, (num_docs, i) in enumerate(items):
        if backpointers[remaining] >= 0:
            break
        item_size = num_docs * sizes[i]
        backpointers[item_size:][
            (backpointers[:-item_size] >= 0) & (backpointers[item_size:] < 0)
        ] = item_idx

    reachable_sums = np.flatnonzero(backpointers >= 0)
    current_sum = int(reachable_sums[np.abs(reachable_sums - remaining).argmin()])
    while current_sum:
        num_docs, i = items[backpointers[current_sum]]
        quotas[i] += num_docs
        current_sum -= num_docs * sizes[i]
    return quotas


def _compute_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float,
    max_repeats: int,
    seed: int,
    size: Column | None,
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_repeats < 1
    ):
        raise ValueError(
            "there must be weights, none of them or budget_share negative, and max_repeats at least 1"
        )
    doc_sizes_df = materialize(
        docs.select(
            "doc_id",
            F.isnull("source").alias("unnamed"),
            text_or_empty("source").alias("name"),
            F.greatest(_word_count() if size is None else size, F.lit(0))
            .cast("long")
            .alias("size"),
            _sampling_hash(seed),
        )
    )
    ranked_df, _ = add_global_row_number(
        doc_sizes_df, *_SOURCE_KEY, "size", "draw", "doc_id"
    )
    release_materialized(doc_sizes_df)
    histogram_df = materialize(
        ranked_df.groupBy(*_SOURCE_KEY, "size").agg(
            F.count("*").alias("documents"), F.min("row_number").alias("first_row")
        )
    )
    sources_df = histogram_df.groupBy(*_SOURCE_KEY).agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    targets_df = _with_targets(
        _with_weights(sources_df, weights), budget_share, max_repeats
    )
    quotas_df = _compute_quotas(histogram_df.join(targets_df, _SOURCE_KEY), seed)

    copies_expr = "passes + int(row_number < first_row + quota)"
    return measure_and_join(
        ranked_df, quotas_df, [*_SOURCE_KEY, "size"], spread_by="row_number"
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"size * ({copies_expr}) AS taken",
        f"{copies_expr} AS copies",
        "IF(unnamed, NULL, name) AS source",
        "draw",
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("draw")


def _word_count() -> Column:
    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array([len(text.split()) for text in texts.to_pylist()], pa.int64())

    return count_words(utf8_bytes())


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        map_args = [
            F.lit(item)
            for name, weight in weights.items()
            if name is not None
            for item in (name, float(weight))
        ]
        mapped_weight = F.try_element_at(
            F.create_map(*map_args).cast("map<string, double>"), F.col("name")
        )
        weight = F.when(F.col("unnamed"), float(weights.get(None, 0))).otherwise(
            F.coalesce(mapped_weight, F.lit(0.0))
        )
        return materialize(sources_df.withColumn("weight", weight))
    ranked_df, _ = add_global_row_number(sources_df, *_SOURCE_KEY)
    weight_idx = (F.col("row_number") % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_idx)
    )


def _with_targets(
    sources_df: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Allocate targets by water-filling: raise ``level`` (target per unit weight) until no more sources hit their cap."""
    cap = max_repeats * F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        totals = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        total_size, capped_size, uncapped_weight = (value or 0 for value in totals)
        next_level = (
            (budget_share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources_df.select(
                *_SOURCE_KEY,
                "source_size",
                F.least(cap.cast("double"), level * weight).alias("target"),
            )
        level = next_level


def _compute_quotas(histogram_df: DataFrame, seed: int) -> DataFrame:
    """Add the number of full ``passes`` over each source and the ``quota`` of extra documents to sample per size.

    Each task holds one source's distinct sizes in memory, of which there are at most ``sqrt(2 * source_size)``.
    """

    def compute_source_quotas(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        passes, remainder = divmod(
            round(source["target"][0].as_py()), max(source["source_size"][0].as_py(), 1)
        )
        sizes = source["size"].to_pylist()
        counts = source["documents"].to_pylist()
        quotas = np.zeros(len(sizes), np.int64)
        first_nonzero = sizes.count(0)
        if remainder:
            quotas[first_nonzero:] = fit_budget(
                sizes[first_nonzero:], counts[first_nonzero:], remainder, seed
            )
        return source.append_column(
            "passes", [np.full(len(sizes), passes)]
        ).append_column("quota", [quotas])

    schema = histogram_df.selectExpr(
        "*", "0L AS passes", "0L AS quota"
    ).schema.toNullable()
    return histogram_df.groupBy(*_SOURCE_KEY).applyInArrow(
        compute_source_quotas, schema
    )
