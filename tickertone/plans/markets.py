"""Reports on prices and their relationship to sentiment."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import market, signals
from tickertone.plans.shared import read_bars, read_scored_and_bars
from tickertone.session import materialize
from tickertone.sources.inputs import read_input
from tickertone.sources.sinks import refresh_table
from tickertone.sources.warehouse import Warehouse


def price_returns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the daily return, 20-day moving average and volatility, and drawdown of each watchlist ticker."""
    return market.compute_return_statistics(read_bars(spark, data_dir, warehouse_dir))


def weekly_price_bars(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate each watchlist ticker's daily bars into weekly bars."""
    return market.aggregate_weekly_bars(read_bars(spark, data_dir, warehouse_dir))


def missing_trading_days(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the gaps in each watchlist ticker's price history."""
    return market.find_trading_gaps(
        materialize(
            read_bars(spark, data_dir, warehouse_dir).select("ticker", "trade_date")
        )
    )


def price_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bars added, dropped or restated by each symbol's latest price response."""
    return market.find_restatements(read_input(spark, data_dir, "raw_prices"))


def audit_price_adjustments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the days on which the adjusted close is inconsistent with dividends and splits."""
    return market.find_adjustment_mismatches(read_bars(spark, data_dir, warehouse_dir))


def sentiment_price_panel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a panel of sentiment and prices per ticker and trading day. Weekend posts roll forward to the next bar."""
    panel = signals.build_price_panel(
        *read_scored_and_bars(spark, data_dir, warehouse_dir)
    )
    return refresh_table(
        panel, Warehouse(spark, warehouse_dir).table("sentiment_price_panel")
    )


def sentiment_return_correlation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute lead-lag correlations between each ticker's sentiment and daily returns."""
    return signals.compute_lagged_correlations(
        *read_scored_and_bars(spark, data_dir, warehouse_dir)
    )


def sentiment_quintile_returns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the mean next-day return per trading day and sentiment quintile."""
    return signals.compute_quintile_returns(
        *read_scored_and_bars(spark, data_dir, warehouse_dir)
    )


def author_track_record(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backtest each author's bullish and bearish posts against returns over the next five trading days."""
    return signals.backtest_authors(
        *read_scored_and_bars(spark, data_dir, warehouse_dir)
    )


def spike_event_returns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run an event study of market-adjusted returns around spikes in post volume."""
    return signals.run_event_study(
        *read_scored_and_bars(spark, data_dir, warehouse_dir)
    )
