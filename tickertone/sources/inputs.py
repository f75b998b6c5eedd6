"""Readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickertone import schemas
from tickertone.session import apply_defaults, create_empty_df
from tickertone.sources.files import Folder

INPUT_SCHEMAS = {
    "raw_posts": schemas.RAW_POSTS,
    "scored_posts": schemas.SCORED_POSTS,
    "watchlist": schemas.WATCHLIST,
    "raw_prices": schemas.RAW_PRICES,
    "search_requests": schemas.SEARCH_REQUESTS,
    "post_dumps": schemas.DUMP_LINES,
    "price_dumps": schemas.DUMP_LINES,
    "post_labels": schemas.POST_LABELS,
    "lexicon": schemas.LEXICON,
    "stop_words": schemas.STOP_WORDS,
    "lemmas": schemas.LEMMAS,
    "post_replies": schemas.POST_REPLIES,
    "word_forms": schemas.WORD_FORMS,
}


def read_table(
    spark: SparkSession,
    source: str | None,
    schema: StructType | None = None,
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read any Spark data source. Passing a ``schema`` skips schema inference and reads only its columns."""
    return apply_defaults(spark).read.load(source, format, schema, **options)


def read_watchlist(
    spark: SparkSession, source: str | None, format: str = "parquet", **options: str
) -> DataFrame:
    """Read a watchlist's ``ticker`` and ``name`` columns from Parquet, CSV with a header, or a database."""
    return read_table(spark, source, format=format, **options).select("ticker", "name")


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_table(
        spark, input_path(data_dir, table_name), INPUT_SCHEMAS[table_name]
    )


def read_optional_input(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it is missing from a non-empty ``data_dir``."""
    file_names = Folder(spark, str(data_dir)).names(".")
    if file_names and f"{table_name}.parquet" not in file_names:
        return create_empty_df(spark, INPUT_SCHEMAS[table_name])
    return read_input(spark, data_dir, table_name)


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]
