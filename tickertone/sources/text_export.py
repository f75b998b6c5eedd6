"""Lossless export of tables as JSON Lines, with ISO 8601 timestamps.

JSON is used instead of CSV because it distinguishes nulls from empty strings and escapes line breaks, which keeps
large files splittable across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickertone import schemas
from tickertone.functions.times import format_timestamp, parse_timestamp


def export_text(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as JSON Lines."""
    df.withColumns(
        {name: format_timestamp(name) for name in _get_timestamp_columns(df.schema)}
    ).write.json(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export, leaving timestamps as strings. A malformed record fails the job."""
    types = {field.name: field.dataType for field in schema} | dict.fromkeys(
        _get_timestamp_columns(schema), schemas.STRING
    )
    return spark.read.json(path, schemas.struct_of(**types), mode="FAILFAST")


def parse_timestamps(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the timestamp strings returned by :func:`read_export`."""
    return df.withColumns(
        {name: parse_timestamp(name) for name in _get_timestamp_columns(schema)}
    )


def _get_timestamp_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == schemas.TIME]
