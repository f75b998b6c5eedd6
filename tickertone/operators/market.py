"""Daily price bar analytics. Each ticker has at most one bar per day, which bounds the window partition size."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickertone.functions.times import week_start
from tickertone.operators.prices import (
    BAR_FIELDS,
    BAR_KEY,
    name_price_columns,
    filter_parsable_entries,
    get_latest_responses,
    explode_price_entries,
)


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def with_daily_returns(bars: DataFrame) -> DataFrame:
    """Keep the bars with a positive adjusted close and add ``daily_return`` relative to the previous such bar."""
    prev_close = F.lag("adj_close").over(ticker_date_window())
    return bars.filter(F.col("adj_close") > 0).withColumn(
        "daily_return", F.col("adj_close") / prev_close - 1
    )


def compute_return_statistics(bars: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute daily return and drawdown, plus moving average and volatility over full ``window_size``-bar windows."""
    rolling = ticker_date_window().rowsBetween(1 - window_size, Window.currentRow)
    cumulative = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    row_num = F.row_number().over(ticker_date_window())
    return with_daily_returns(bars).select(
        *BAR_KEY,
        "daily_return",
        F.when(row_num >= window_size, F.avg("adj_close").over(rolling)).alias(
            f"average_{window_size}"
        ),
        F.when(
            row_num > window_size, F.stddev_samp("daily_return").over(rolling)
        ).alias(f"volatility_{window_size}"),
        (F.col("adj_close") / F.max("adj_close").over(cumulative) - 1).alias(
            "drawdown"
        ),
    )


def aggregate_weekly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate daily bars into one bar per ticker and week, without validating their values."""
    return bars.groupBy("ticker", week_start("trade_date").alias("week_start")).agg(
        F.count("*").cast("int").alias("bars"),
        F.min_by("open", "trade_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("close"),
        F.max_by("adj_close", "trade_date").alias("adj_close"),
        F.sum("volume").alias("volume"),
        F.sum("divident_amt").alias("divident_amt"),
    )


def find_trading_gaps(bars: DataFrame) -> DataFrame:
    """Find gaps between a ticker's consecutive bars, counting only days on which other tickers traded."""
    intervals = bars.select(
        "ticker",
        F.col("trade_date").alias("after"),
        F.lead("trade_date").over(ticker_date_window()).alias("until"),
    )
    gap_dates = F.sequence(F.date_add("after", 1), F.date_sub("until", 1))
    missing_days = intervals.filter(F.datediff("until", "after") > 1).withColumn(
        "trade_date", F.explode(gap_dates)
    )
    return (
        missing_days.join(
            bars.select("trade_date").distinct(), "trade_date", "left_semi"
        )
        .groupBy("ticker", "after")
        .agg(
            F.min("trade_date").alias("gap_start"),
            F.max("trade_date").alias("gap_end"),
            F.count("*").cast("int").alias("missing_days"),
        )
        .drop("after")
    )


def find_restatements(responses: DataFrame) -> DataFrame:
    """Find the bars that were added, dropped or restated between each ticker's two latest responses."""
    latest = get_latest_responses(responses, 2).withColumn(
        "answers", F.count("*").over(Window.partitionBy("ticker"))
    )
    bars = name_price_columns(
        filter_parsable_entries(
            explode_price_entries(latest.filter(F.col("answers") == 2))
        )
    )

    def get_bar_values(recency: int) -> Column:
        return F.max_by(
            F.struct(*BAR_FIELDS),
            F.when(F.col("recency") == recency, F.col("position")),
        )

    compared = bars.groupBy(BAR_KEY).agg(
        get_bar_values(2).alias("old"), get_bar_values(1).alias("new")
    )
    return compared.filter(~F.col("old").eqNullSafe(F.col("new"))).selectExpr(
        *BAR_KEY,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped' ELSE 'restated' END AS change",
        "old.adj_close AS old_adj_close",
        "new.adj_close AS new_adj_close",
    )


def find_adjustment_mismatches(bars: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Find the days on which the adjusted close ratio differs from the ratio implied by close, dividend and split."""
    reported = F.col("adj_close") / F.lag("adj_close").over(ticker_date_window())
    implied = (
        (F.col("close") + F.col("divident_amt"))
        * F.col("split_coef")
        / F.lag("close").over(ticker_date_window())
    )
    return (
        bars.filter(F.least("close", "adj_close", "split_coef") > 0)
        .select(
            *BAR_KEY, reported.alias("reported_ratio"), implied.alias("implied_ratio")
        )
        .filter(F.abs(F.col("reported_ratio") - F.col("implied_ratio")) > tolerance)
    )
