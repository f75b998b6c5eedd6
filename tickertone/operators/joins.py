"""Joins between a large fact table with a possibly skewed join key and a dimension with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.session import materialize_and_measure

# Broadcast thresholds: row count (assuming a key and a few numeric columns per row) and total free-text size.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TEXT_BYTES = 64 * 2**20

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
KEY_FILTER_WORDS = 2**20

_SALTS = 8


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting the fact rows with a hash of the ``spread_by`` column to reduce skew.

    Salting also gives both sides a dedicated shuffle that no downstream step depends on, which lets adaptive query
    execution split partitions that are still skewed. The merge hint prevents a broadcast, because the planner's size
    estimate for the dimension does not account for the replicated rows.
    """
    salted = facts.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(_SALTS)))
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def join_with_size_hint(
    facts: DataFrame,
    dimension: DataFrame,
    dimension_rows: int,
    on: Sequence[str],
    spread_by: str | None,
    how: str = "inner",
    text_bytes: int = 0,
) -> DataFrame:
    """Use a broadcast join if the dimension's measured size is within the thresholds, otherwise a shuffle join.

    ``text_bytes`` is the measured size of any free text in the dimension. ``spread_by`` salts the shuffle as in
    :func:`salted_join`; pass None if the join key cannot be skewed.
    """
    if dimension_rows <= MAX_BROADCAST_ROWS and text_bytes <= MAX_BROADCAST_TEXT_BYTES:
        return facts.join(F.broadcast(dimension), list(on), how)
    if spread_by is None:
        return facts.join(dimension.hint("merge"), list(on), how)
    return salted_join(facts, dimension, on, spread_by, how)


def measure_and_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    spread_by: str | None,
    how: str = "inner",
) -> DataFrame:
    """Materialize the dimension, measure its row count and text bytes, then call :func:`join_with_size_hint`."""
    lengths = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in dimension.dtypes
        if dtype == "string"
    ]
    materialized, stats = materialize_and_measure(
        dimension, rows=F.count("*"), text=F.sum(sum(lengths, F.lit(0)))
    )
    return join_with_size_hint(
        facts, materialized, stats["rows"], on, spread_by, how, stats["text"] or 0
    )


def build_bloom_filter(keys: DataFrame, key_hash: Column) -> DataFrame:
    """Build a size-bounded blocked Bloom filter from 64-bit key hashes, for use with :func:`flag_bloom_matches`."""
    word_index, mask = _bloom_index_and_mask(key_hash)
    return keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def flag_bloom_matches(
    rows: DataFrame, key_hash: Column, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Flag the rows whose key matches the Bloom filter, without a shuffle. False positives are possible."""
    word_index, mask = _bloom_index_and_mask(key_hash)
    joined = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return joined.withColumn(
        flag_col, F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    ).drop("_word", "_bits")


def _bloom_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return a key's word index and two-bit mask. Shifts use only the lowest six bits of the shift distance."""
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.expr("1L"),
            F.shiftrightunsigned(key_hash, offset).cast("int"),
        )
        for offset in (52, 58)
    )
    return F.pmod(key_hash, F.lit(KEY_FILTER_WORDS)), first_bit.bitwiseOR(second_bit)
