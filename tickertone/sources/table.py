"""Parquet tables with atomic commits.

Spark's ``overwrite`` deletes the target before writing, and its ``append`` duplicates rows when a job is retried. Here
each write goes to a new directory and becomes visible only when a small, versioned manifest references it. As a result,
failed writes have no effect, readers get snapshot isolation, and a batch with an ID is committed exactly once. Each row
stores its batch ID, so a batch can be read or replaced even if it shares files with other batches.

Data files are never deleted. :meth:`Table.unused_folders` lists cleanup candidates for a retention policy.
"""

import json
import threading
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.session import NO_SUCCESS_MARKER_OPTIONS, create_empty_df
from tickertone.sources.files import Folder

_MANIFEST_DIR = "_manifests"
_WRITE_COLUMN = "_write"
_BATCH_COLUMN = "_batch"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMMIT_LOCK = threading.Lock()


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partition column and the SQL expression, of date or numeric type, that computes it.

    Rows within each file are sorted by the ``order`` columns.
    """

    column: str
    expression: str
    order: tuple[str, ...] = ()


@dataclass
class _Manifest:
    version: int = 0
    schema: dict = field(default_factory=lambda: StructType().jsonValue())
    folders: list[str] = field(default_factory=list)
    # Maps each batch ID to the space-separated write directories that may contain its rows.
    batches: dict[str, str] = field(default_factory=dict)

    def holds(self, batches: Collection[str]) -> bool:
        return bool(batches) and self.batches.keys() >= set(batches)

    def folders_of(self, batches: Collection[str]) -> list[str]:
        write_dirs = {
            write_dir
            for batch_id in batches
            for write_dir in self.batches.get(batch_id, "").split()
        }
        return [
            folder for folder in self.folders if folder.partition("/")[0] in write_dirs
        ]

    def plus(self, staged: "_Manifest") -> "_Manifest":
        schema = (
            _merge_schemas(self.schema, staged.schema)
            if self.folders
            else staged.schema
        )
        return _Manifest(
            self.version,
            schema,
            self.folders + staged.folders,
            self.batches | staged.batches,
        )


class Table:
    """A versioned Parquet table. Concurrent appends are safe; read-modify-write jobs need exclusive access."""

    def __init__(
        self, spark: SparkSession, path: str, layout: PartitionSpec | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout
        self._folder = Folder(spark, self.path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest().version > 0

    def batches(self) -> set[str]:
        """Return the IDs of the committed batches."""
        return set(self._manifest().batches)

    def scan(self) -> DataFrame:
        """Read all rows, including the partition column so that filters on it can prune partitions."""
        manifest = self._manifest()
        return self._load(manifest, manifest.folders).drop(_BATCH_COLUMN)

    def read(
        self,
        partitions: Collection | None = None,
        batch: str | Collection[str] | None = None,
    ) -> DataFrame:
        """Read rows without internal columns, optionally filtered by ``partitions`` or by one or more batch IDs."""
        manifest = self._manifest()
        batch_ids = [batch] if isinstance(batch, str) else batch
        folders = (
            manifest.folders if batch_ids is None else manifest.folders_of(batch_ids)
        )
        df = self._load(manifest, self._within(folders, partitions))
        if batch_ids is not None:
            df = df.filter(F.col(_BATCH_COLUMN).isin(*batch_ids))
        return (
            df.drop(_BATCH_COLUMN, self.layout.column)
            if self.layout
            else df.drop(_BATCH_COLUMN)
        )

    def append(self, df: DataFrame, batches: Collection[str] = ()) -> None:
        """Append rows, matching columns by name. This is a no-op if the given ``batches`` are already committed."""
        if not self._manifest().holds(batches):
            staged = self._write(df, batches)
            self._commit(
                lambda current: (
                    current if current.holds(batches) else current.plus(staged)
                )
            )

    def redo(
        self, df: DataFrame, batches: Collection[str], batch_id_col: Column
    ) -> None:
        """Replace the rows previously written by ``batches`` with ``df``, preserving all other batches."""
        manifest = self._manifest()
        output_df = df.withColumn(_BATCH_COLUMN, batch_id_col)
        folders = manifest.folders_of(batches)
        if folders:
            folders = self._within(
                folders, self.partitions_of(self.read(batch=batches))
            )
            retained_df = self._load(manifest, folders).filter(
                ~F.col(_BATCH_COLUMN).isin(*batches).eqNullSafe(True)
            )
            output_df = output_df.unionByName(retained_df, allowMissingColumns=True)
        self._rewrite(folders, output_df, batches)

    def compact(self) -> None:
        """Compact the small files left by repeated appends, preserving each row's batch ID."""
        manifest = self._manifest()
        self._rewrite(manifest.folders, self._load(manifest, manifest.folders), ())

    def replace(
        self,
        df: DataFrame,
        partitions: Collection | None = None,
        batches: Collection[str] = (),
    ) -> None:
        """Overwrite the whole table, or only the given ``partitions``, with ``df``."""
        staged = self._write(df, batches)

        def apply_replace(current: _Manifest) -> _Manifest:
            removed_folders = set(self._within(current.folders, partitions))
            current.folders = [
                folder for folder in current.folders if folder not in removed_folders
            ]
            return current.plus(staged)

        self._commit(apply_replace)

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        self._commit(
            lambda current: _Manifest(schema=self._schema(current).jsonValue())
        )

    def partitions_of(self, df: DataFrame) -> list | None:
        """Return the distinct partition values of ``df``, or None if the table is unpartitioned."""
        if self.layout is None:
            return None
        return [
            value
            for (value,) in df.selectExpr(self.layout.expression).distinct().collect()
        ]

    def unused_folders(self) -> list[str]:
        """List directories the current version does not reference: superseded, failed or in-progress writes."""
        active_dirs = _get_write_dirs(self._manifest().folders)
        return sorted(
            f"{self.path}/data/{name}"
            for name in self._folder.names("data")
            if name not in active_dirs
        )

    def _rewrite(
        self, folders: list[str], df: DataFrame, batches: Collection[str]
    ) -> None:
        """Replace only the given ``folders`` with ``df``, so that concurrent appends are preserved."""
        staged = self._write(df, batches)
        removed_folders = set(folders)
        affected_dirs = _get_write_dirs(folders)

        def apply_rewrite(current: _Manifest) -> _Manifest:
            if not removed_folders <= set(current.folders):
                raise RuntimeError(f"another job has rewritten {self.path} meanwhile")
            current.folders = [
                folder for folder in current.folders if folder not in removed_folders
            ]
            active_dirs = _get_write_dirs(current.folders)
            new_dirs = _get_write_dirs(staged.folders)
            for batch_id, write_dirs in current.batches.items():
                if affected_dirs.intersection(write_dirs.split()):
                    current.batches[batch_id] = " ".join(
                        sorted(active_dirs.intersection(write_dirs.split()) | new_dirs)
                    )
            return current.plus(staged)

        self._commit(apply_rewrite)

    def _write(self, df: DataFrame, batches: Collection[str]) -> _Manifest:
        """Stage ``df`` in a new directory that is invisible to readers until committed."""
        write_dir = f"{_WRITE_COLUMN}={uuid.uuid4().hex}"
        output_path = f"{self.path}/data/{write_dir}"
        if _BATCH_COLUMN not in df.columns:
            df = df.withColumn(_BATCH_COLUMN, F.lit(min(batches, default="")))
        if self.layout:
            column = self.layout.column
            df = df.withColumn(column, F.expr(self.layout.expression))
            # Rebalance to write few files per partition while still splitting partitions too large for one task.
            sorted_df = df.hint("rebalance", column).sortWithinPartitions(
                column, *self.layout.order
            )
            sorted_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
                column
            ).parquet(output_path)
            folders = [
                f"{write_dir}/{name}"
                for name in self._folder.names(f"data/{write_dir}")
                if name.startswith(f"{column}=")
            ]
        else:
            df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(output_path)
            folders = [write_dir]
        return _Manifest(
            schema=df.schema.jsonValue(),
            folders=folders,
            batches=dict.fromkeys(batches, write_dir),
        )

    def _commit(self, update_fn: Callable[[_Manifest], _Manifest]) -> None:
        """Commit the next version using optimistic concurrency: on conflict, retry from the latest manifest."""
        with _COMMIT_LOCK:
            while True:
                current = self._manifest()
                version = current.version + 1
                manifest_json = json.dumps(
                    asdict(update_fn(current)) | {"version": version}
                )
                if self._folder.create_text(_manifest_path(version), manifest_json):
                    return
                if self._manifest().version < version:
                    raise OSError(f"cannot write a manifest under {self.path}")

    def _manifest(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so an exponential search avoids a directory listing."""
        version, stride = 0, 1
        while stride:
            if self._folder.has(_manifest_path(version + stride)):
                version, stride = version + stride, 2 * stride
            else:
                stride //= 2
        return (
            _Manifest(**json.loads(self._folder.read_text(_manifest_path(version))))
            if version
            else _Manifest()
        )

    def _schema(self, manifest: _Manifest) -> StructType:
        if manifest.version == 0:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return StructType.fromJson(manifest.schema)

    def _load(self, manifest: _Manifest, folders: list[str]) -> DataFrame:
        schema = self._schema(manifest)
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(
            StructType(schema.fields[:]).add(_WRITE_COLUMN, "string")
        )
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        return (
            reader.option("basePath", f"{self.path}/data")
            .parquet(*paths)
            .drop(_WRITE_COLUMN)
        )

    def _within(self, folders: list[str], partitions: Collection | None) -> list[str]:
        if partitions is None:
            return folders
        partition_dirs = {
            f"{self.layout.column}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        return [
            folder for folder in folders if folder.partition("/")[2] in partition_dirs
        ]


def _manifest_path(version: int) -> str:
    return f"{_MANIFEST_DIR}/{version:010d}.json"


def _get_write_dirs(folders: Collection[str]) -> set[str]:
    return {folder.partition("/")[0] for folder in folders}


def _merge_schemas(existing_schema: dict, new_schema: dict) -> dict:
    """Return the existing columns followed by any new ones. Raise ``ValueError`` if a column changes type."""
    columns = {
        column.name: column
        for column in StructType.fromJson(existing_schema).toNullable()
    }
    for column in StructType.fromJson(new_schema).toNullable():
        existing_type = columns.setdefault(column.name, column).dataType
        if existing_type != column.dataType:
            raise ValueError(
                f"{column.name} is stored as {existing_type.simpleString()}, not {column.dataType.simpleString()}"
            )
    return StructType(list(columns.values())).jsonValue()
