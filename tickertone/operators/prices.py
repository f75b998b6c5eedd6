"""Parse price service responses into typed daily bars.

A response is one row holding a symbol's full history as strings. After one response is selected per ticker, the data
stays partitioned by ticker, so exploding, deduplicating and per-ticker windows need no further shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.text import normalize_ticker
from tickertone.functions.times import format_date
from tickertone.operators.groups import max_row_per_group, top_n_per_group
from tickertone.operators.watchlist import distinct_tickers

# Maps each bar column to its source field in a series entry. Consumers of the price table rely on these spellings.
BAR_FIELDS = {
    "open": "open",
    "high": "high",
    "low": "low",
    "close": "close",
    "adj_close": "adjusted_close",
    "volume": "volume",
    "divident_amt": "dividend_amount",
    "split_coef": "split_coefficient",
}
BAR_COLUMNS = ["trade_date", *BAR_FIELDS, "ticker"]
BAR_KEY = ["ticker", "trade_date"]

# Deduplication order: for each ticker and date, the entry that sorts highest by these columns is kept.
ENTRY_PRECEDENCE = ["fetched_at", "response_id", "position"]

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_NUMBER = r"-?[0-9]{1,15}(?:\.[0-9]+)?"


def with_normalized_ticker(responses: DataFrame) -> DataFrame:
    """Add ``ticker``, the canonical form of the response's symbol."""
    return responses.withColumn("ticker", normalize_ticker("symbol"))


def get_latest_responses(responses: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest ``count`` non-empty responses per ticker; ``recency`` is 1 for the most recent."""
    non_empty = with_normalized_ticker(responses.filter(F.array_size("series") > 0))
    return top_n_per_group(
        non_empty,
        ["ticker"],
        [F.desc("fetched_at"), F.desc("response_id")],
        count,
        "recency",
    )


def join_watchlist_prices(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep the rows whose ``ticker`` is on the watchlist, using a semi join so that no row is duplicated."""
    return prices.join(distinct_tickers(watchlist), "ticker", "left_semi").select(
        prices.columns
    )


def explode_price_entries(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per ``entry``, with a 1-based ``position`` and any parse error in ``problem``."""
    entries = responses.select(
        "*", F.posexplode("series").alias("position", "entry")
    ).drop("series")
    # Valid numbers contain no spaces, so one regex match on the concatenated fields validates all eight.
    fields = ", ".join(f"coalesce(entry.{field}, '')" for field in BAR_FIELDS.values())
    concatenated = F.expr(f"concat_ws(' ', {fields})")
    well_formed = concatenated.rlike(rf"^{' '.join([_NUMBER] * len(BAR_FIELDS))}\z")
    parse_error = F.when(_parse_trade_date().isNull(), "bad_date").when(
        ~well_formed, "bad_number"
    )
    return entries.withColumns(
        {"position": F.col("position") + 1, "problem": parse_error}
    )


def filter_parsable_entries(entries: DataFrame) -> DataFrame:
    """Return the entries with a valid date and eight well-formed numbers."""
    return entries.filter(F.col("problem").isNull())


def filter_malformed_entries(entries: DataFrame) -> DataFrame:
    """Return the entries with a malformed date or number."""
    return entries.filter(F.col("problem").isNotNull())


def name_price_columns(entries: DataFrame) -> DataFrame:
    """Add each entry's date and eight numeric fields as typed columns, using the price table's column names."""
    numeric_columns = {
        name: F.expr(f"try_cast(entry.{field} AS DOUBLE)")
        for name, field in BAR_FIELDS.items()
    }
    return entries.withColumns({"trade_date": _parse_trade_date(), **numeric_columns})


def cast_volume(entries: DataFrame) -> DataFrame:
    """Cast ``volume`` to long, truncating the raw string at the decimal point to avoid precision loss."""
    return entries.withColumn(
        "volume", F.substring_index("entry.volume", ".", 1).try_cast("long")
    )


def to_typed_bars(entries: DataFrame) -> DataFrame:
    """Convert parsable entries to typed bars, keeping duplicate dates and implausible values."""
    return cast_volume(name_price_columns(filter_parsable_entries(entries))).drop(
        "entry", "problem"
    )


def get_watchlist_entries(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the entries of the latest non-empty response for each watchlist ticker."""
    return explode_price_entries(
        join_watchlist_prices(get_latest_responses(responses), watchlist).drop(
            "recency"
        )
    )


def to_deduplicated_bars(entries: DataFrame) -> DataFrame:
    """Convert entries to typed bars, keeping the last parsable entry per date. Expects one response per ticker."""
    return max_row_per_group(to_typed_bars(entries), BAR_KEY, ["position"]).select(
        BAR_COLUMNS
    )


def parse_entries(entries: DataFrame) -> DataFrame:
    """Add typed columns and keep the raw ``entry`` only if malformed, so one pass yields valid and rejected rows."""
    typed = cast_volume(name_price_columns(entries))
    return typed.withColumn(
        "entry", F.when(F.col("problem").isNotNull(), F.col("entry"))
    )


def build_daily_bars(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Build the current price history for every watchlist ticker."""
    return to_deduplicated_bars(get_watchlist_entries(responses, watchlist))


def find_tickers_without_prices(
    watchlist: DataFrame, responses: DataFrame
) -> DataFrame:
    """Find watchlist tickers with no price entries, distinguishing missing responses from empty ones."""
    response_stats = (
        with_normalized_ticker(responses)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("responses"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max(F.array_size("series.trade_date")).alias("entries"),
        )
    )
    reason = F.when(F.col("responses").isNull(), "no_response").otherwise(
        "empty_series"
    )
    return (
        distinct_tickers(watchlist)
        .join(response_stats, "ticker", "left")
        .filter(F.coalesce("entries", F.lit(0)) == 0)
        .select(
            "ticker",
            reason.alias("reason"),
            F.coalesce("responses", F.lit(0)).alias("responses"),
            "last_fetched_at",
        )
    )


def compute_price_coverage(bars: DataFrame) -> DataFrame:
    """Compute the bar count and date range for each ticker."""
    return bars.groupBy("ticker").agg(
        F.count("*").alias("bars"),
        format_date(F.min("trade_date")).alias("first_date"),
        format_date(F.max("trade_date")).alias("last_date"),
    )


def find_invalid_entries(responses: DataFrame) -> DataFrame:
    """Find malformed, superseded or implausible entries in all responses, reporting the first ``problem`` of each.

    Duplicate dates are detected within each response row, so valid entries with a unique date are never shuffled.
    """
    duplicate_dates = F.array_distinct(
        F.filter("dates", lambda date, index: date == F.get("dates", index + 1))
    )
    with_dates = responses.withColumn(
        "dates", F.sort_array("series.trade_date")
    ).withColumn("repeated", duplicate_dates)
    entries = name_price_columns(explode_price_entries(with_dates))
    range_error = (
        F.when(
            F.least("open", "high", "low", "close", "adj_close", "split_coef") <= 0,
            "nonpositive_price",
        )
        .when(F.least("volume", "divident_amt") < 0, "negative_amount")
        .when(
            (F.least("open", "close") < F.col("low"))
            | (F.greatest("open", "close") > F.col("high")),
            "outside_range",
        )
    )
    date_window = Window.partitionBy("response_id", "trade_date")
    last_parsable_position = F.max(
        F.when(F.col("problem").isNull(), F.col("position"))
    ).over(date_window)
    problem = F.coalesce(
        "problem",
        F.when(F.col("position") < last_parsable_position, "repeated_date"),
        "implausible",
    )
    return (
        entries.withColumn("implausible", range_error)
        .filter(
            F.array_contains("repeated", F.col("entry.trade_date"))
            | F.coalesce("problem", range_error).isNotNull()
        )
        .select("response_id", "position", "symbol", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def _parse_trade_date() -> Column:
    raw_date = F.col("entry.trade_date")
    return F.when(raw_date.rlike(rf"^{_DATE}\z"), raw_date.try_cast("date"))
