"""Replay an archived table in chronological order to backfill incremental jobs."""

from datetime import date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.times import month_start, post_date, timestamp_literal

DEFAULT_BATCH_COUNT = 3


def split_into_batches(
    df: DataFrame, time_col: str, max_batches: int = DEFAULT_BATCH_COUNT
) -> dict[str, DataFrame]:
    """Split ``df`` into up to ``max_batches`` consecutive ranges of ``time_col``, aligned to date boundaries."""
    min_date, max_date = df.agg(
        post_date(F.min(time_col)), post_date(F.max(time_col))
    ).first()
    if min_date is None:
        return {"empty": df}
    num_days = (max_date - min_date).days + 1
    start_dates = sorted(
        {
            min_date + timedelta(days=num_days * i // max_batches)
            for i in range(max_batches)
        }
    )
    date_ranges = pairwise([*start_dates, max_date + timedelta(days=1)])
    return {
        f"{start}-until-{end}": _filter_time_range(df, time_col, start, end)
        for start, end in date_ranges
    }


def split_by_month(df: DataFrame, time_col: str) -> dict[str, DataFrame]:
    """Split ``df`` by calendar month of ``time_col``. Empty input produces a single empty batch."""
    months = sorted(
        month for (month,) in df.select(month_start(time_col)).distinct().collect()
    )
    batches = {
        f"{start:%Y-%m}": _filter_time_range(df, time_col, start, end)
        for start, end in pairwise([*months, None])
    }
    return batches or {"empty": df}


def land_rows(rows: DataFrame, inbox: str) -> None:
    """Append rows to a stream's inbox directory as new Parquet files."""
    rows.write.mode("append").parquet(inbox)


def _filter_time_range(
    df: DataFrame, time_col: str, start: date, end: date | None
) -> DataFrame:
    """Filter to ``[start, end)``, comparing the stored column directly to allow predicate pushdown."""
    filtered_df = df.filter(
        F.col(time_col) >= timestamp_literal(datetime.combine(start, time.min))
    )
    return (
        filtered_df.filter(
            F.col(time_col) < timestamp_literal(datetime.combine(end, time.min))
        )
        if end
        else filtered_df
    )
