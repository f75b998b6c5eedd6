"""Publish standard tables to the Spark catalog, so that any tool can read them by name or by location."""

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tickertone.sources.files import Folder

NAMESPACE_SETTING = "spark.tickertone.catalog.namespace"
LOCATION_SETTING = "spark.tickertone.catalog.location"


@dataclass(frozen=True)
class Catalog:
    """A catalog namespace and the root location of its tables' data files."""

    spark: SparkSession
    namespace: str
    location: str

    @classmethod
    def from_settings(cls, spark: SparkSession, default_location: str) -> "Catalog":
        """Create a catalog from the namespace and location in the session configuration."""
        location = spark.conf.get(LOCATION_SETTING, default_location)
        return cls(
            spark,
            spark.conf.get(NAMESPACE_SETTING, "tickertone"),
            Folder(spark, location).uri(),
        )

    def replace_rows(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a table's rows, preserving its definition, and return it. A missing table is created as Parquet.

        An overwrite would delete the old files before the new ones exist. Instead, the rows are written to a new
        directory through a staging table, then the table's location is switched. The old files remain for active readers.
        """
        sql, version = self.spark.sql, uuid.uuid4().hex
        target, staging = (
            _quote_identifier(f"{self.namespace}.{name}")
            for name in (table, f"{table}_{version}")
        )
        location = f"{self.location}/{table}/{version}"
        sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.namespace)} LOCATION {_quote_literal(self.location)}"
        )
        if not self.spark.catalog.tableExists(target):
            df.write.saveAsTable(target, format="parquet", path=location)
            return self.spark.table(target)

        sql(f"CREATE TABLE {staging} LIKE {target} LOCATION {_quote_literal(location)}")
        try:
            df.to(self.spark.table(staging).schema).write.insertInto(staging)
        finally:
            sql(f"DROP TABLE {staging}")
        sql(f"ALTER TABLE {target} SET LOCATION {_quote_literal(location)}")
        if any(column.isPartition for column in self.spark.catalog.listColumns(target)):
            self._move_partitions(target, location)
        self.spark.catalog.refreshTable(target)
        return self.spark.table(target)

    def _move_partitions(self, table: str, location: str) -> None:
        """Repoint the partitions to ``location`` one at a time, since each stores its own location."""
        for (path,) in self.spark.sql(f"SHOW PARTITIONS {table}").collect():
            pairs = (map(unquote, part.split("=")) for part in path.split("/"))
            spec = ", ".join(
                f"{_quote_identifier(column)} = {_quote_literal(value)}"
                for column, value in pairs
            )
            self.spark.sql(
                f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION {_quote_literal(f'{location}/{path}')}"
            )
        self.spark.catalog.recoverPartitions(table)


def _quote_identifier(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _quote_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
