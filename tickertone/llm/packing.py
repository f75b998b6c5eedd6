"""Sequence packing: fit document chunks into as few training sequences as possible without splitting them further."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.frames import add_global_row_number
from tickertone.llm.linear_grouping import Placement, plan_placements
from tickertone.session import materialize, release_materialized


def pack_pieces(
    chunks_df: DataFrame,
    capacity: int,
    num_groups: int = 512,
    large_thresholds: Sequence[float] = (1 / 3, 1 / 5),
) -> DataFrame:
    """Assign each chunk (``doc_id``, ``piece``, ``length``) a ``sequence_id``, consecutive from 0, and an ``offset``.

    Packing is global. Spark builds a length histogram of at most ``capacity`` rows, :func:`plan_placements` solves it,
    and each chunk looks up its placement by rank, so no single task has to collect all chunks of one length.

    Other columns pass through, and existing ``sequence_id`` or ``offset`` columns are overwritten. Ties on length are
    ordered by ``doc_id`` (nulls first), and duplicate rows are placed separately. Empty input yields empty output.
    Raises ``ValueError`` if a length is null or outside 1 to ``capacity``, which never happens for the output of
    :func:`~tickertone.llm.tokens.tokenize_and_chunk`.
    """
    if (
        num_groups < 1
        or not large_thresholds
        or not all(0 < threshold < 1 for threshold in large_thresholds)
    ):
        raise ValueError(
            "groups must be positive, and there must be large_shares, all between 0 and 1"
        )
    materialized_df = materialize(
        chunks_df.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    )
    length = F.col("row.length")
    histogram = dict(
        materialized_df.groupBy(F.when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    placements = plan_placements(histogram, capacity, num_groups, large_thresholds)
    plan = np.array(placements, np.int64).reshape(-1, len(Placement._fields))

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_placement(ranks: pa.Array, lengths: pa.Array) -> pa.Array:
        rank = ranks.to_numpy()
        placement = Placement(
            *plan[np.searchsorted(plan[:, 0], rank, side="right") - 1].T
        )
        sequence_idx, slot_idx = np.divmod(
            rank - placement.first_rank, placement.per_sequence
        )
        arrays = [
            placement.first_sequence + sequence_idx,
            placement.offset + slot_idx * lengths.to_numpy(),
        ]
        return pa.StructArray.from_arrays(arrays, ["sequence_id", "offset"])

    ranked_df, _ = add_global_row_number(
        materialized_df, length.desc(), "row.doc_id", "row.piece"
    )
    release_materialized(materialized_df)
    return ranked_df.select(
        "row", lookup_placement("row_number", length).alias("place")
    ).select("row.*", "place.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, chunk_ids: F.concat(acc, chunk_ids),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
