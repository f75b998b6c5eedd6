"""Publish tables to a relational database over JDBC."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone import schemas
from tickertone.session import (
    create_empty_df,
    is_single_process,
    materialize_and_measure,
    release_materialized,
)
from tickertone.settings import SettingError

SETTINGS_PREFIX = "spark.tickertone.jdbc."

_DEFAULT_OPTIONS = {
    "numPartitions": "8",
    "batchsize": "10000",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}
_KEY_TYPE = "VARCHAR(4000)"
_TABLE_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?")


@dataclass(frozen=True)
class Database:
    """A database and its Spark JDBC options. ``numPartitions`` limits the number of concurrent connections."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Connect as ``spark.tickertone.jdbc.url``, ``.user``, ``.password`` and any further such settings say.

        Without a URL, a session that runs in one process gets a new in-memory database that only it sees.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            if not is_single_process(spark):
                raise RuntimeError(
                    f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
                )
            options["url"] = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        return cls(spark, _DEFAULT_OPTIONS | options)

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, optionally range-partitioned on the date, timestamp or numeric column ``split_by``."""
        reader = self.spark.read.format("jdbc").options(**self.options)
        df = reader.load(dbtable=_validate_table_name(table))
        if split_by is None:
            return df
        column = _resolve_column_name(split_by, df)
        with self._connection() as connection:
            quoted = _quote_identifier(connection, column)
            lower_bound, upper_bound = _fetch_first_row(
                connection, f"SELECT MIN({quoted}), MAX({quoted}) FROM {table}"
            )
        if lower_bound is None:
            return df
        if df.schema[column].dataType != schemas.TIME:
            return reader.load(
                dbtable=table,
                partitionColumn=column,
                lowerBound=lower_bound,
                upperBound=upper_bound,
            )
        # Spark does not support TIMESTAMP_NTZ as a JDBC partition column.
        first, last = map(datetime.fromisoformat, (lower_bound, upper_bound))
        predicates = _build_time_range_predicates(
            quoted, first, last, int(self.options["numPartitions"])
        )
        return self.spark.read.jdbc(
            self.options["url"],
            table,
            predicates=predicates,
            properties=dict(self.options),
        )

    def replace_rows(
        self, table: str, rows: DataFrame, keys: Sequence[str] = ()
    ) -> None:
        """Atomically replace a table's rows, preserving its definition. A failure leaves the old rows in place.

        A missing table is created. The non-null string columns in ``keys`` then get an indexable type, and the other
        string columns get a type with no length limit.
        """
        self._load(table, rows, keys, f"DELETE FROM {_validate_table_name(table)}")

    def append_rows(
        self, table: str, rows: DataFrame, load_name: str, keys: Sequence[str] = ()
    ) -> None:
        """Append rows, matching columns by name. A missing table is created as in :meth:`replace_rows`.

        ``load_name`` is recorded in ``<table>_loads`` in the same transaction, so retries are idempotent.
        """
        if not self.has_load(table, load_name):
            self._load(
                table, rows, keys, f"INSERT INTO {table}_loads VALUES (?)", load_name
            )

    def has_load(self, table: str, load_name: str) -> bool:
        """Return whether :meth:`append_rows` has committed the named load."""
        self._create(
            f"{table}_loads", schemas.struct_of(load_name=schemas.STRING), ["load_name"]
        )
        return (
            not self.read(f"{table}_loads")
            .filter(F.col("load_name") == load_name)
            .isEmpty()
        )

    def execute(self, statement: str) -> None:
        """Run one SQL statement in the database."""
        with self._connection() as connection:
            connection.createStatement().execute(statement)

    def _load(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        pre_insert_sql: str,
        *parameters: str,
    ) -> None:
        """Write to a staging table, then run ``pre_insert_sql`` and insert into the target in one transaction.

        A task lost after its insert is retried and writes duplicates. To deduplicate, each row gets a stable ID and each
        insert attempt a random tag, and only the lowest tag per ID is kept. Duplicates in the input are preserved.
        """
        self._create(table, rows.schema, keys)
        target_df = self.read(table)
        staging_table = f"{table}_load_{uuid.uuid4().hex[:12]}"
        materialized_df, metrics = materialize_and_measure(
            rows.withColumn("load_row", F.monotonically_increasing_id()),
            rows=F.count("*"),
        )
        tagged_df = materialized_df.withColumn(
            "load_tag", F.expr("xxhash64(reflect('java.util.UUID', 'randomUUID'))")
        )
        self._create(staging_table, tagged_df.schema, keys)
        try:
            self._writer(tagged_df).save(dbtable=staging_table, mode="append")
            with self._connection() as connection:
                target_cols = ", ".join(
                    _quote_identifier(connection, _resolve_column_name(name, target_df))
                    for name in rows.columns
                )
                *source_cols, row_id, tag = (
                    _quote_identifier(connection, name) for name in tagged_df.columns
                )
                from_clause = f"{staging_table} loaded"
                if (
                    int(
                        _fetch_first_row(
                            connection, f"SELECT COUNT(*) FROM {staging_table}"
                        )[0]
                    )
                    != metrics["rows"]
                ):
                    dedup_sql = f"SELECT {row_id} AS first_row, MIN({tag}) AS first_tag FROM {staging_table} GROUP BY {row_id}"
                    from_clause += f" JOIN ({dedup_sql}) firsts ON {row_id} = first_row AND {tag} = first_tag"
                statement = connection.prepareStatement(pre_insert_sql)
                for index, value in enumerate(parameters, start=1):
                    statement.setString(index, value)
                statement.execute()
                insert_sql = f"INSERT INTO {table} ({target_cols}) SELECT {', '.join(source_cols)} FROM {from_clause}"
                connection.createStatement().execute(insert_sql)
        finally:
            self.execute(f"DROP TABLE {staging_table}")
            release_materialized(materialized_df)

    def _create(self, table: str, schema: StructType, keys: Sequence[str]) -> None:
        writer = self._writer(create_empty_df(self.spark, schema))
        if keys:
            writer = writer.option(
                "createTableColumnTypes",
                ", ".join(f"{name} {_KEY_TYPE}" for name in keys),
            )
        writer.save(dbtable=_validate_table_name(table), mode="ignore")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("jdbc").options(**self.options)

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        """Yield a JDBC connection whose transaction commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            if name != "url":
                properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        connection.setAutoCommit(False)
        try:
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _validate_table_name(table: str) -> str:
    if not _TABLE_NAME.fullmatch(table):
        raise SettingError(f"not a plain table name: {table!r}")
    return table


def _resolve_column_name(column: str, table_df: DataFrame) -> str:
    """Return the column name as stored in the database, matching case-insensitively."""
    return next(
        (name for name in table_df.columns if name.lower() == column.lower()), column
    )


def _build_time_range_predicates(
    column: str, first: datetime, last: datetime, num_partitions: int
) -> list[str]:
    """Build predicates that partition all rows into ``num_partitions`` equal time ranges."""
    bounds = [
        f"'{first + (last - first) * index / num_partitions}'"
        for index in range(1, num_partitions)
    ]
    if not bounds:
        return ["1 = 1"]
    inner_predicates = (
        f"{column} >= {start} AND {column} < {end}" for start, end in pairwise(bounds)
    )
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {bounds[-1]}",
    ]


def _fetch_first_row(connection: Any, query: str) -> list[str | None]:
    result = connection.createStatement().executeQuery(query)
    result.next()
    return [
        result.getString(index + 1)
        for index in range(result.getMetaData().getColumnCount())
    ]


def _quote_identifier(connection: Any, name: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}{name.replace(quote, quote * 2)}{quote}"
