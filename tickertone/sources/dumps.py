"""Write, read and validate JSON Lines dumps of posts and prices.

Spark's JSON reader is too permissive for these files: it accepts a number or an object in a string field, accepts an
array of records as a line, and ignores trailing content after the first value. The files are therefore read as text
and each line is parsed once, with its leaf values kept as variants until their types have been validated.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType
from pyspark.sql.streaming import DataStreamReader

from tickertone import schemas
from tickertone.functions.times import epoch_microseconds, microseconds_to_timestamp
from tickertone.operators.joins import measure_and_join
from tickertone.session import apply_defaults
from tickertone.sources.files import Folder

LINE_STATUSES = ("blank", "malformed", "invalid", "good")

# Maps each series entry field to its JSON key in the price API response.
PRICE_LABELS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "adjusted_close": "5. adjusted close",
    "volume": "6. volume",
    "dividend_amount": "7. dividend amount",
    "split_coefficient": "8. split coefficient",
}

_REQUIRED_POST_FIELDS = ("id", "created_utc")
_NESTED_NAMES = {
    "subreddit": "subreddit.display_name AS subreddit",
    "author": "author.name AS author_name",
}
FLAT_POST_COLUMNS = tuple(
    f"post.{_NESTED_NAMES.get(name, name)}" for name in schemas.POST.names
)

# Maps each declared type to the variant types accepted for it.
_ACCEPTED_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "long": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "struct": "OBJECT",
}

_POST_VARIANT_SCHEMA = schemas.struct_of(
    **dict.fromkeys(schemas.POST.names, VariantType())
)
_PRICE_RESPONSE_VARIANT_SCHEMA = schemas.struct_of(
    symbol=VariantType(), series=MapType(schemas.STRING, VariantType())
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def land_lines(lines: DataFrame, folder: str) -> None:
    """Write archived lines as JSON Lines files, partitioned by ``file_name``.

    Large files are split into parts, so that no single task has to write one in full.
    """
    rebalanced_df = lines.select("file_name", "line").hint("rebalance", "file_name")
    rebalanced_df.write.mode("append").partitionBy("file_name").text(folder)


def land_new_files(lines: DataFrame, folder: str) -> None:
    """Like :func:`land_lines`, but skip existing files and record each file's latest ``landed_at`` in its path."""
    spark = lines.sparkSession
    files_df = lines.groupBy("file_name").agg(
        epoch_microseconds(F.max("landed_at")).alias("landed")
    )
    if Folder(spark, folder).has("."):
        existing_df = (
            spark.read.option("recursiveFileLookup", "true")
            .load(folder, "binaryFile")
            .select(_file_name_column())
        )
        files_df = files_df.join(existing_df, "file_name", "left_anti")
    new_df = measure_and_join(
        lines.select("file_name", "line_id", "line"),
        files_df,
        ["file_name"],
        spread_by="line_id",
    )
    rebalanced_df = new_df.drop("line_id").hint("rebalance", "file_name")
    rebalanced_df.write.mode("append").partitionBy("landed", "file_name").text(folder)


def read_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, timed: bool = False
) -> DataFrame:
    """Recursively read a folder into ``file_name`` and ``line``, using ``spark.read`` or ``spark.readStream``.

    If ``timed``, add ``landed_at``: the time recorded by :func:`land_new_files`, or else the file's modification time.
    """
    columns = [_file_name_column(), F.col("value").alias("line")]
    if timed:
        path_micros = F.regexp_extract(
            "_metadata.file_path", "/landed=(-?[0-9]+)/file_name=[^/]+/[^/]+$", 1
        ).try_cast("long")
        landed_micros = F.coalesce(
            path_micros, F.unix_micros("_metadata.file_modification_time")
        )
        columns.append(microseconds_to_timestamp(landed_micros).alias("landed_at"))
    return reader.option("recursiveFileLookup", "true").text(folder).select(columns)


def parse_post_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding a validation ``status`` and, for good lines, a typed ``post`` struct."""
    type_checks = [
        _has_type(field, field.name in _REQUIRED_POST_FIELDS) for field in schemas.POST
    ]
    parsed_df = _parse_json_objects(
        lines, _POST_VARIANT_SCHEMA, valid=reduce(and_, type_checks)
    )
    post = F.when(F.col("status") == "good", F.col("record").try_cast(schemas.POST))
    return parsed_df.withColumn("post", post).drop("record")


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding ``status`` and, for good lines, ``symbol`` and a ``series`` of string-valued entries."""
    valid = (
        _has_type(schemas.RAW_PRICES["symbol"], required=True)
        & F.col("record.series").isNotNull()
    )
    fields_sql = ", ".join(
        f"'{name}', {_string_field_sql('day.value', key)}"
        for name, key in PRICE_LABELS.items()
    )
    series_sql = f"transform(map_entries(record.series), day -> named_struct('trade_date', day.key, {fields_sql}))"
    return _parse_json_objects(lines, _PRICE_RESPONSE_VARIANT_SCHEMA, valid).selectExpr(
        "* EXCEPT (record)",
        "CASE WHEN status = 'good' THEN CAST(record.symbol AS STRING) END AS symbol",
        f"CASE WHEN status = 'good' THEN {series_sql} END AS series",
    )


def filter_good_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that contain a valid record."""
    return parsed_df.filter(F.col("status") == "good")


def filter_bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the file name, raw text and status of malformed and invalid lines."""
    return parsed_df.filter(F.col("status").isin("malformed", "invalid")).select(
        "file_name", "line", "status"
    )


def drop_good_line_text(parsed_df: DataFrame) -> DataFrame:
    """Null out the raw text of good lines, since it duplicates the parsed record."""
    return parsed_df.withColumn(
        "line", F.when(F.col("status") != "good", F.col("line"))
    )


def flatten_posts(parsed_df: DataFrame) -> DataFrame:
    """Return the valid posts, with the subreddit and author structs flattened to their names."""
    return filter_good_lines(parsed_df).selectExpr(*FLAT_POST_COLUMNS)


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid posts from a folder of JSON Lines files, keeping the forum API's nested schema."""
    return filter_good_lines(parse_post_lines(read_lines(spark.read, folder))).select(
        "post.*"
    )


def read_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``symbol`` and ``series`` from the valid price responses in a folder of JSON Lines files."""
    return filter_good_lines(parse_price_lines(read_lines(spark.read, folder))).select(
        "symbol", "series"
    )


def _parse_json_objects(
    lines: DataFrame, record_schema: StructType, valid: Column
) -> DataFrame:
    """Add ``record`` and ``status``. The ``valid`` predicate applies to lines that are exactly one JSON object.

    Each line is parsed as the first element of an array, followed by a sentinel object containing the line's hash. The
    sentinel is the second element only if the line is complete and has no trailing content. The hash is stored in the
    first field of ``record_schema``, which avoids reserving a field name that could collide with the input.
    """
    apply_defaults(lines.sparkSession)
    line_hash = F.xxhash64("line")
    sentinel_field = record_schema[0].name
    envelope = F.concat(
        F.lit('{"records":['),
        "line",
        F.lit(f',{{"{sentinel_field}":'),
        line_hash,
        F.lit("}]}"),
    )
    envelope_schema = schemas.struct_of(
        records=ArrayType(record_schema), corrupt=schemas.STRING
    )
    # Exploding a single-element array stops status filters from re-parsing the line for each field they check.
    parsed_df = lines.select(
        "*",
        F.inline(F.array(F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS))),
    )
    sentinel_matches = (
        F.get("records", 1)[sentinel_field].try_cast("long").eqNullSafe(line_hash)
    )
    is_well_formed = (
        F.col("corrupt").isNull() & F.col("record").isNotNull() & sentinel_matches
    )
    status = (
        F.when(F.col("line").isNull() | ~F.col("line").rlike(r"\S"), "blank")
        .when(~is_well_formed, "malformed")
        .when(valid, "good")
        .otherwise("invalid")
    )
    return (
        parsed_df.withColumn("record", F.get("records", 0))
        .withColumn("status", status)
        .drop("records", "corrupt")
    )


def _has_type(field: StructField, required: bool) -> Column:
    type_pattern = _ACCEPTED_TYPES[field.dataType.typeName()] + (
        "" if required else "|VOID"
    )
    return F.expr(
        f"coalesce(schema_of_variant(record.{field.name}), 'VOID') RLIKE '^({type_pattern})'"
    )


def _string_field_sql(variant_sql: str, key: str) -> str:
    value_sql = f"""try_variant_get({variant_sql}, '$["{key}"]')"""
    return f"CASE WHEN schema_of_variant({value_sql}) = 'STRING' THEN CAST({value_sql} AS STRING) END"


def _file_name_column() -> Column:
    # The partition directory name is escaped twice: once as a partition value and once as part of a URI.
    partition_value = _decode_path(
        _decode_path(
            F.regexp_extract("_metadata.file_path", "/file_name=([^/]+)/[^/]+$", 1)
        )
    )
    return F.coalesce(
        F.nullif(partition_value, F.lit("")), _decode_path(F.col("_metadata.file_name"))
    ).alias("file_name")


def _decode_path(encoded_path: Column) -> Column:
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
