"""Input helpers shared by multiple plans."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.text import normalize_ticker
from tickertone.jobs.sentiment import read_full_history
from tickertone.operators.groups import max_row_per_group
from tickertone.operators.prices import BAR_FIELDS, BAR_KEY, build_daily_bars
from tickertone.operators.words import Words
from tickertone.session import new_scratch_path
from tickertone.sources.dumps import land_lines
from tickertone.sources.inputs import read_input, read_inputs, read_optional_input
from tickertone.sources.warehouse import Warehouse


def read_word_tables(spark: SparkSession, data_dir: str) -> Words:
    """Read the lexicon, stop word and lemma tables."""
    return Words.from_tables(
        *read_inputs(spark, data_dir, "lexicon", "stop_words", "lemmas")
    )


def read_bars(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Read one bar per ticker and day from the warehouse, falling back to the watchlist's latest raw prices."""
    if (
        warehouse_dir is None
        or not (price_table := Warehouse(spark, warehouse_dir).prices).exists()
    ):
        return build_daily_bars(
            *read_inputs(spark, data_dir, "raw_prices", "watchlist")
        )
    # Price files are appended as is, so they may contain duplicate bars and unnormalized tickers.
    bars = (
        price_table.read()
        .withColumn("ticker", normalize_ticker("ticker"))
        .repartition("ticker")
    )
    return max_row_per_group(bars, BAR_KEY, list(BAR_FIELDS))


def read_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Read the ``scored_posts`` input, plus the warehouse history if ``warehouse_dir`` is set.

    The input is optional when a warehouse is given, since the warehouse may have been built from scratch.
    """
    if warehouse_dir is None:
        return read_input(spark, data_dir, "scored_posts")
    return read_full_history(
        read_optional_input(spark, data_dir, "scored_posts"),
        Warehouse(spark, warehouse_dir),
    )


def read_scored(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Read the history, excluding posts whose score is null because they had no title."""
    return read_history(spark, data_dir, warehouse_dir).filter("compound IS NOT NULL")


def read_scored_and_bars(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> list[DataFrame]:
    """Read the scored posts and daily bars used to compare sentiment with prices."""
    return [
        reader(spark, data_dir, warehouse_dir) for reader in (read_scored, read_bars)
    ]


def write_archive_as_jsonl(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write a table of archived lines as JSON Lines files and return the output directory."""
    output_dir = new_scratch_path(spark, table_name)
    land_lines(read_input(spark, data_dir, table_name), output_dir)
    return output_dir
