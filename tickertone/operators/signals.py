"""Analysis of sentiment signals against price returns.

As-of joins avoid comparing a post with every bar of its ticker: they either use a window over dates, or explode each
bar into the few dates it covers and use an equi-join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.scores import SENTIMENT_THRESHOLD
from tickertone.functions.text import normalize_ticker
from tickertone.functions.times import post_date
from tickertone.operators.groups import with_group_rank
from tickertone.operators.joins import salted_join
from tickertone.operators.market import ticker_date_window, with_daily_returns
from tickertone.operators.posts import union_batches
from tickertone.operators.prices import BAR_KEY
from tickertone.operators.rollup import TICKER_DAY_KEY, current_posts, daily_tone
from tickertone.operators.trends import detect_mention_spikes
from tickertone.session import materialize

# Maximum gap in days between a post and its matched bar. Large enough to cover a long weekend.
MAX_DAYS_TO_BAR = 4

_SENTIMENT_DECIMALS = 7
_BUCKETS_PER_SENTIMENT_UNIT = 32


def build_price_panel(scored: DataFrame, bars: DataFrame) -> DataFrame:
    """Return every bar with its returns and aggregates of the posts created since the previous bar."""
    price_columns = ["adj_close", "volume", "daily_return", "next_return"]
    prices = (
        with_daily_returns(bars)
        .withColumn("next_return", _lead_return(1))
        .select(*BAR_KEY, *price_columns)
    )
    # Union bars with post dates and scan in descending order to match each date to the first bar on or after it.
    day = F.coalesce("trade_date", "post_date")
    next_trade_date = F.min("trade_date").over(
        Window.partitionBy("ticker").orderBy(day.desc())
    )
    timeline = union_batches(prices, daily_tone(scored)).withColumns(
        {"day": day, "trade_date": next_trade_date}
    )
    return (
        timeline.filter(F.datediff("trade_date", "day") <= MAX_DAYS_TO_BAR)
        .groupBy(BAR_KEY)
        .agg(
            *(F.max(name).alias(name) for name in price_columns),
            F.coalesce(F.sum("posts"), F.lit(0)).alias("posts"),
            F.coalesce(F.sum("upvotes"), F.lit(0)).alias("upvotes"),
            (F.sum(F.col("compound") * F.col("posts")) / F.sum("posts")).alias(
                "compound"
            ),
        )
    )


def compute_lagged_correlations(
    scored: DataFrame, bars: DataFrame, max_lag: int = 3, min_pairs: int = 10
) -> DataFrame:
    """Correlate each ticker's daily sentiment with its return ``shift`` bars later (earlier if negative)."""
    shifts = list(range(-max_lag, max_lag + 1))
    returns = F.map_from_arrays(
        F.lit(shifts), F.array([_lead_return(shift) for shift in shifts])
    )
    panel = _join_same_day_sentiment(
        with_daily_returns(bars).withColumn("returns", returns), scored
    )
    pairs = panel.selectExpr(
        "ticker", "compound", "explode(returns) AS (shift, gain)"
    ).filter("gain IS NOT NULL")
    has_variance = (F.min("compound") < F.max("compound")) & (
        F.min("gain") < F.max("gain")
    )
    pearson = F.try_divide(
        F.covar_pop("compound", "gain"), F.stddev_pop("compound") * F.stddev_pop("gain")
    )
    return (
        pairs.groupBy("ticker", "shift")
        .agg(
            F.count("*").alias("pairs"),
            F.when(has_variance, pearson).alias("correlation"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def compute_quintile_returns(scored: DataFrame, bars: DataFrame) -> DataFrame:
    """Split each day's tickers into sentiment quintiles (1 is most negative) and average their next-bar returns."""
    returns = (
        with_daily_returns(bars)
        .withColumn("next_return", _lead_return(1))
        .filter("next_return IS NOT NULL")
    )
    sentiment = F.round("compound", _SENTIMENT_DECIMALS).alias("tone")
    panel = materialize(
        _join_same_day_sentiment(returns, scored).select(
            *BAR_KEY, sentiment, "next_return"
        )
    )
    # Split scores on a bucket boundary by ticker initial to limit skew, mainly from the common neutral score.
    lower, upper = (
        round_fn(F.col("tone") * _BUCKETS_PER_SENTIMENT_UNIT)
        for round_fn in (F.floor, F.ceil)
    )
    bucket = F.struct(
        lower + upper, F.when(lower == upper, F.substring("ticker", 1, 1)).otherwise("")
    )
    ranked = with_group_rank(panel, "trade_date", bucket, ["tone", "ticker"])
    return (
        ranked.filter(F.col("field") >= 5)
        .groupBy(
            "trade_date",
            F.expr("CAST(5L * (place - 1) DIV field + 1 AS INT)").alias("quintile"),
        )
        .agg(F.count("*").alias("tickers"), F.avg("next_return").alias("next_return"))
    )


def backtest_authors(
    scored: DataFrame, bars: DataFrame, holding_bars: int = 5, min_calls: int = 5
) -> DataFrame:
    """Compute each author's hit rate and mean return from trading on their bullish and bearish posts."""
    forward_return = (
        F.lead("adj_close", holding_bars).over(ticker_date_window())
        / F.col("adj_close")
        - 1
    )
    mention_dates = (
        scored.select(normalize_ticker("stock"), post_date())
        .toDF(*TICKER_DAY_KEY)
        .distinct()
    )
    outcomes = (
        with_daily_returns(bars)
        .withColumns({"move": forward_return, "days": _forward_fill_dates()})
        .filter(F.col("move").isNotNull())
        .select("ticker", F.explode("days").alias("post_date"), "move")
        .join(mention_dates, TICKER_DAY_KEY, "left_semi")
    )
    signals = (
        current_posts(scored, ["created_utc", "compound", "author_name"])
        .filter(
            F.col("author_name").isNotNull()
            & (F.abs("compound") >= SENTIMENT_THRESHOLD)
        )
        .select(
            *TICKER_DAY_KEY,
            "post_id",
            "author_name",
            F.signum("compound").alias("direction"),
        )
    )
    trade_return = F.col("direction") * F.col("move")
    author_stats = (
        salted_join(signals, outcomes, TICKER_DAY_KEY, spread_by="post_id")
        .groupBy("author_name")
        .agg(
            F.count("*").alias("calls"),
            (F.count_if(trade_return > 0) / F.count("*")).alias("hit_rate"),
            F.avg(trade_return).alias("mean_gain"),
        )
    )
    return author_stats.filter(F.col("calls") >= min_calls)


def run_event_study(
    scored: DataFrame, bars: DataFrame, max_offset: int = 5
) -> DataFrame:
    """Compute the mean excess return over the market for the bars around bullish and bearish mention spikes."""
    indexed_bars = materialize(
        with_daily_returns(bars).select(
            *BAR_KEY,
            "daily_return",
            F.row_number().over(ticker_date_window()).alias("bar"),
            _backfill_dates().alias("days"),
        )
    )
    side = F.when(F.round("compound", _SENTIMENT_DECIMALS) >= 0, "bullish").otherwise(
        "bearish"
    )
    event_windows = (
        detect_mention_spikes(scored)
        .join(
            indexed_bars.select("ticker", F.explode("days").alias("post_date"), "bar"),
            TICKER_DAY_KEY,
        )
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(-max_offset), F.lit(max_offset)))
        )
        .select(
            "ticker",
            side.alias("side"),
            "shift",
            (F.col("bar") + F.col("shift")).alias("bar"),
        )
    )
    returns = indexed_bars.filter(F.col("daily_return").isNotNull())
    market_returns = returns.groupBy("trade_date").agg(
        F.avg("daily_return").alias("market_return")
    )
    return (
        event_windows.join(returns, ["ticker", "bar"])
        .join(market_returns, "trade_date")
        .groupBy("side", "shift")
        .agg(
            F.count("*").alias("events"),
            F.avg(F.col("daily_return") - F.col("market_return")).alias("mean_excess"),
        )
    )


def _lead_return(shift: int) -> Column:
    return F.lead("daily_return", shift).over(ticker_date_window())


def _backfill_dates() -> Column:
    """Return the dates after the previous bar through the current one, going back at most ``MAX_DAYS_TO_BAR`` days."""
    after_previous = F.date_add(F.lag("trade_date").over(ticker_date_window()), 1)
    return F.sequence(
        F.greatest(after_previous, F.date_sub("trade_date", MAX_DAYS_TO_BAR)),
        "trade_date",
    )


def _forward_fill_dates() -> Column:
    """Return the dates from the current bar to the day before the next, at most ``MAX_DAYS_TO_BAR`` days ahead."""
    before_next = F.date_sub(F.lead("trade_date").over(ticker_date_window()), 1)
    return F.sequence(
        "trade_date", F.least(before_next, F.date_add("trade_date", MAX_DAYS_TO_BAR))
    )


def _join_same_day_sentiment(bars: DataFrame, scored: DataFrame) -> DataFrame:
    return bars.join(
        daily_tone(scored).selectExpr("ticker", "post_date AS trade_date", "compound"),
        BAR_KEY,
    )
