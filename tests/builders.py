"""Test data builders with sensible defaults. All names, posts and prices are synthetic."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tickertone.functions.times import epoch_seconds
from tickertone.operators.words import Words
from tickertone.sources.inputs import INPUT_SCHEMAS, input_path

NOW = datetime(2024, 4, 1)

VALENCES = {
    "good": 2.0,
    "great": 3.0,
    "love": 3.0,
    "gains": 1.5,
    ":)": 2.0,
    "bad": -2.5,
    "terrible": -3.0,
    "hate": -2.5,
}
BOOSTERS = {"very": 0.293, "really": 0.293, "slightly": -0.293}
NEGATORS = {"not": -0.74, "never": -0.74}
LEXICON = [
    {"kind": kind, "word": word, "weight": weight}
    for kind, weights in (
        ("valence", VALENCES),
        ("booster", BOOSTERS),
        ("negator", NEGATORS),
    )
    for word, weight in weights.items()
]
STOP_WORDS = [
    {"word": word}
    for word in "a and are but i is it my not of on really the to very was".split()
]
LEMMAS = [
    {"word": word, "lemma": lemma}
    for word, lemma in {
        "bought": "buy",
        "gains": "gain",
        "shares": "share",
        "theirs": "-PRON-",
        "monday": "Monday",
    }.items()
]


def parse_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_raw_post(
    post_id: str,
    title: str | None = "ACME is good",
    created: str = "2024-03-01",
    fetched: str = "2024-03-30",
    **fields,
) -> dict:
    """Build a ``raw_posts`` row."""
    return {
        "id": post_id,
        "created_utc": epoch_seconds(parse_datetime(created)),
        "title": title,
        "selftext": "",
        "ups": 1,
        "downs": 0,
        "num_comments": 0,
        "subreddit": {"display_name": "stocks"},
        "permalink": f"/{post_id}",
        "author": {"name": "ann"},
        "stickied": False,
        "is_self": True,
        "fetched_at": parse_datetime(fetched),
    } | fields


def scored(
    post_id: str,
    stock: str = "ACME",
    created: str = "2023-12-01",
    saved: str = "2023-12-02",
    **fields,
) -> dict:
    """Build a ``scored_posts`` row."""
    return {
        "post_id": post_id,
        "created_utc": parse_datetime(created),
        "title": "good",
        "text": "",
        "upvote": 1,
        "downvote": 0,
        "comments": 0,
        "subreddit": "stocks",
        "permalink": f"/{post_id}",
        "author_name": "ann",
        "stock": stock,
        "saved_dt_utc": parse_datetime(saved),
        "neg": 0.0,
        "neut": 0.5,
        "pos": 0.5,
        "compound": 0.5,
    } | fields


def entry(trade_date: str | None, price: str = "10", **fields) -> dict:
    """Build one daily entry of a price response."""
    prices = dict.fromkeys(("open", "high", "low", "close", "adjusted_close"), price)
    return {
        "trade_date": trade_date,
        **prices,
        "volume": "100",
        "dividend_amount": "0",
        "split_coefficient": "1",
    } | fields


def make_price_response(
    response_id: int,
    series: list | None,
    symbol: str = "ACME",
    fetched: str = "2024-03-31",
) -> dict:
    """Build a ``raw_prices`` row."""
    return {
        "response_id": response_id,
        "symbol": symbol,
        "fetched_at": parse_datetime(fetched),
        "series": series,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the given input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def make_titles_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "raw_posts", [{"title": text} for text in texts]).select(
        "title"
    )


def make_watchlist_df(spark: SparkSession, *tickers: str | None) -> DataFrame:
    return make_df(spark, "watchlist", [{"ticker": ticker} for ticker in tickers])


def make_language_resources(spark: SparkSession) -> Words:
    return Words.from_tables(
        make_df(spark, "lexicon", LEXICON),
        make_df(spark, "stop_words", STOP_WORDS),
        make_df(spark, "lemmas", LEMMAS),
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            input_path(str(data_dir), table_name),
        )
    return str(data_dir)


def fail_on_evaluation(df: DataFrame) -> DataFrame:
    """Add a filter that fails any task that evaluates a row of ``df``."""
    return df.where(F.assert_true(F.spark_partition_id() < 0, "made to fail").isNull())


def column(df: DataFrame, column_name: str) -> list:
    return [row[column_name] for row in df.collect()]
