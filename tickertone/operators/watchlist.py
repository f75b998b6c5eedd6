"""Operators for the manually maintained ticker watchlist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import normalize_ticker
from tickertone.operators.dictionary import WordSet


def listings(watchlist: DataFrame) -> DataFrame:
    """Normalise ``ticker`` and drop rows where it is null or blank."""
    return watchlist.withColumn("ticker", normalize_ticker("ticker")).filter(
        F.col("ticker") != ""
    )


def find_rows_without_ticker(watchlist: DataFrame) -> DataFrame:
    """Return rows that are invalid because their ticker is null or blank."""
    return watchlist.filter(F.col("ticker").isNull() | (F.trim("ticker") == ""))


def distinct_tickers(watchlist: DataFrame) -> DataFrame:
    """Return the watchlist's ``ticker`` values, deduplicated case-insensitively."""
    return listings(watchlist).select("ticker").distinct()


def summarize_watchlist(watchlist: DataFrame) -> DataFrame:
    """Return each ticker with its lexicographically smallest non-empty name and its row count."""
    name = F.min(F.nullif("name", F.lit("")))
    return (
        listings(watchlist)
        .groupBy("ticker")
        .agg(name.alias("name"), F.count("*").alias("listings"))
    )


def build_ticker_set(watchlist: DataFrame) -> WordSet:
    """Build the set of watchlist tickers for token lookups."""
    return WordSet(listings(watchlist).select("ticker"))
