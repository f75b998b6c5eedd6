"""Top-N, rank and lag operations within groups, designed for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions import ColumnOrName
from tickertone.functions.times import time_bucket

_PRELIMINARY_GROUPS = 1024


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a hot key's rows are never all sent to one task. That
    optimization only applies up to a configured threshold; above it, each group is salted and limited per salt first.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(_PRELIMINARY_GROUPS))
        df = _rank_and_limit(df, [*keys, salt], order_by, limit, rank_col)
    return _rank_and_limit(df, keys, order_by, limit, rank_col)


def max_row_per_group(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group when sorted by the ``order_by`` columns descending, with nulls last."""
    return top_n_per_group(
        df, keys, [F.desc_nulls_last(name) for name in order_by], 1, "_place"
    ).drop("_place")


def with_group_rank(
    df: DataFrame, key: str, bucket: Column, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 1-based rank within its key as ``place``, and the key's row count as ``field``.

    ``bucket`` must be non-null and non-decreasing along ``order_by``. Each bucket is sorted independently, and only
    the bucket sizes are combined in a single task. ``df`` is evaluated twice.
    """
    bucketed = df.withColumn("_band", bucket)
    cumulative_window = Window.partitionBy(key).orderBy("_band")
    bucket_sizes = bucketed.groupBy(key, "_band").count()
    bucket_offsets = bucket_sizes.select(
        key,
        "_band",
        (F.sum("count").over(cumulative_window) - F.col("count")).alias("_before"),
        F.sum("count").over(Window.partitionBy(key)).alias("field"),
    )
    rank = F.col("_before") + F.row_number().over(
        Window.partitionBy(key, "_band").orderBy(*order_by)
    )
    return (
        bucketed.join(bucket_offsets, [key, "_band"])
        .withColumn("place", rank)
        .drop("_band", "_before")
    )


def with_lag(
    df: DataFrame, key: str, time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the struct ``value`` from the key's previous row as ``output_col``. ``time_col`` must be unique per key.

    The lag is first computed within each hour. Only the first and last rows of each hour then share a window across
    hours, so a hot key is spread over as many tasks as it has hours.
    """
    hour_window = Window.partitionBy(key, "_hour").orderBy(time_col)
    lagged = df.withColumn("_hour", time_bucket(time_col, 60)).withColumns(
        {
            "_before": F.lag(value).over(hour_window),
            "_after": F.lead(time_col).over(hour_window),
        }
    )
    interior_row_hour = F.when(
        F.col("_before").isNotNull() & F.col("_after").isNotNull(), F.col("_hour")
    )
    cross_hour_lag = F.lag(value).over(
        Window.partitionBy(key, interior_row_hour).orderBy(time_col)
    )
    return lagged.withColumn(output_col, F.coalesce("_before", cross_hour_lag)).drop(
        "_hour", "_before", "_after"
    )


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
