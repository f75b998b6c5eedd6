"""Deterministic shuffling and sharding via a Feistel permutation of row numbers, using only DataFrame functions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.frames import add_global_row_number

_FEISTEL_DOUBLE_ROUNDS = 3


def assign_shards(
    docs: DataFrame, shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` in it. Shard sizes differ by at most one row.

    Rows are numbered by the id column ``key``, permuted, and assigned to shards round-robin. The result depends only
    on the ids and the seed. Calling :func:`permute` with ``inverse`` recovers the row number at position
    ``slot * shards + shard``.

    Null ids sort first. Rows with duplicate ids get distinct slots in nondeterministic order. Empty input gives empty
    output. All columns are kept regardless of content, but existing ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError(f"shards must be positive, not {shards}")
    rows = docs.drop("shard", "slot").select(F.struct("*").alias("row"))
    numbered, row_count = add_global_row_number(rows, F.col("row")[key])
    permuted = numbered.select(
        "row", permute(F.col("row_number"), max(row_count, 1), seed).alias("position")
    )
    return permuted.selectExpr(
        "row.*", f"int(position % {shards}) AS shard", f"position div {shards} AS slot"
    )


def permute(index: Column, count: int, seed: int, inverse: bool = False) -> Column:
    """Map ``index`` through a seeded permutation of ``[0, count)``, or through its inverse.

    The Feistel network permutes a nearly square grid that covers the range (Black and Rogaway, 2002). Out-of-range
    results are mapped back by cycle walking. Each out-of-range cell is visited at most once, so their number, which is
    less than the square root of ``count``, is an exact bound on the walk length.
    """
    height = math.isqrt(count - 1) + 1
    width = -(-count // height)
    rounds = [
        (side, round_index)
        for round_index in range(_FEISTEL_DOUBLE_ROUNDS)
        for side in (0, 1)
    ]

    def apply_feistel(cell: Column) -> Column:
        halves = [F.call_function("div", cell, F.lit(width)), cell % width]
        sizes = (F.lit(height), F.lit(width))
        for side, round_index in reversed(rounds) if inverse else rounds:
            shift = F.pmod(
                F.xxhash64(F.lit(f"{seed}/{round_index}/{side}"), halves[1 - side]),
                sizes[side],
            )
            halves[side] = F.pmod(
                halves[side] - shift if inverse else halves[side] + shift, sizes[side]
            )
        return halves[0] * width + halves[1]

    permuted = apply_feistel(index.cast("long"))
    steps = F.array_repeat(permuted, height * width - count)
    cycle_walked = F.aggregate(
        steps,
        permuted,
        lambda cell, _: F.when(cell < count, cell).otherwise(apply_feistel(cell)),
    )
    return F.when(permuted < count, permuted).otherwise(cycle_walked)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files by name yields rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
