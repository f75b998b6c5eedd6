"""Builders for small test corpora. All texts are synthetic, and the edge cases are intentional."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparing import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Été 𝐀𝐁 🚀 주식 ΟΔΟΣ é ́x\x00y\x1f z\x85",
]

# Column names that the operators also use for the columns they add.
CONFLICTING_COLUMN_NAMES = """
    row key found length size score kept marked word bits copies draw label shard slot position row_number offset piece
    place fingerprint component_id digest name secrets reason ratio n_words fault segments payload sha1 date""".split()


def generate_prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    syllables = "an er in on at en es or ti re st ou ing ble tion".split()
    random_words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3])))
        for _ in range(words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in random_words
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in schema.names
    }
    return (
        spark.createDataFrame(arrow_table, schema)
        .repartition(3)
        .withColumns(extra_columns)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ``doc_id``, ``text`` and optionally ``source``."""
    return table(spark, rows, "doc_id long, text string, source string")


def make_edge_case_rows(*texts: str | None) -> list[tuple]:
    """Assign ids from 0 to ``texts``, then append edge-case texts, a very long text, duplicate rows and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_prose(99, 60_000)]))
    return [
        *rows,
        (-5, generate_prose(98, 70)),
        (-5, generate_prose(98, 70)),
        (None, generate_prose(97, 70)),
    ]


def assert_columns_match_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the rows match the reference query, comparing only the columns it returns."""
    connection = duckdb.connect()
    for table_name in ("documents", "pages", "conversations"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    expected = connection.sql(sql)
    assert_same_rows(actual_df.select(expected.columns).collect(), expected.fetchall())
