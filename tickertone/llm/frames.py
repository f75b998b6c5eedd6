"""DataFrame helpers shared by the corpus operators. All run in the JVM, without Python UDFs."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions import ColumnOrName
from tickertone.operators.joins import measure_and_join
from tickertone.session import materialize

# Word delimiters, matching the ASCII whitespace used by Python's bytes.split().
WHITESPACE = " \t\n\x0b\x0c\r"

# monotonically_increasing_id() stores the row index in this many low bits, with the partition id in the upper bits.
_ROW_BITS = 33


def text_or_empty(column: ColumnOrName = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(column, F.lit(""))


def utf8_bytes(column: ColumnOrName = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def add_global_row_number(
    df: DataFrame, *order_by: ColumnOrName
) -> tuple[DataFrame, int]:
    """Add a consecutive, zero-based ``row_number`` in the given order and return the result with its row count.

    Each range partition is sorted and counted in its own task, so rows that share leading sort keys are still
    distributed across tasks. Partitions are materialized before counting so that row numbers stay correct on task
    retries. ``df`` is evaluated twice, once to sample the range boundaries, so materialize it first if it is expensive.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("row_number", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("row_number", _ROW_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)),
            initial=0,
        )
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return (
        indexed_df.withColumn(
            "row_number", partition_offset + F.col("row_number") % 2**_ROW_BITS
        ),
        offsets[-1],
    )


def replicate_rows(df: DataFrame, key: Column, copy_counts_df: DataFrame) -> DataFrame:
    """Repeat each row of ``df`` as specified by ``copy_counts_df`` (unique ``key``, ``copies``), defaulting to once."""
    keyed_df = df.select(F.struct("*").alias("row"), key.alias("key"))
    joined_df = measure_and_join(
        keyed_df, copy_counts_df, ["key"], spread_by=None, how="left"
    )
    copies = F.array_repeat(F.lit(True), F.coalesce("copies", F.lit(1)).cast("int"))
    return joined_df.select("row", F.explode(copies)).select("row.*")
