"""Session configuration, the shared scratch directory, and helpers for running Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUNTIME_DEFAULTS = {
    # The JVM's case mappings are consistent with its regex character classes, and unlike ICU's they do
    # not take several seconds to load on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # JSON allows duplicate keys in an object.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A few jobs already exceed the default codegen cache size of 100 classes, which forces recompilation on every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Write options for directories whose readers do not need a _SUCCESS marker.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_MAX_PARALLEL_ACTIONS = 4

# Paths written by materialize() in this process. Only these are ever deleted.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tickertone").config(
        map={**_STARTUP_DEFAULTS, **(settings or {})}
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's runtime defaults without overriding values already set on the session."""
    for key, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path that every executor can reach, under the folder named by ``spark.checkpoint.dir``."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = _get_local_scratch_dir()
    return f"{shared_dir.rstrip('/')}/tickertone/{prefix}-{uuid.uuid4().hex}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory as Parquet and read it back.

    The result has a truncated lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        spark = df.sparkSession
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            _materialized_paths.pop(df)
        )
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def materialize_and_measure(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call :func:`materialize` and return the result along with the aggregate ``metrics`` computed on it."""
    result_df = materialize(df)
    return (
        result_df,
        result_df.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .first()
        .asDict(),
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a materialized DataFrame if it has fewer files than cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if len(df.inputFiles()) < num_cores else df


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that small ones do not leave the cluster idle.

    The first runs on the calling thread, which avoids a new JVM connection. If an action fails, the others still
    finish before its exception is raised.
    """
    with ThreadPoolExecutor(_MAX_PARALLEL_ACTIONS - 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in actions[1:]
        ]
        return [action() for action in actions[:1]] + [
            future.result() for future in futures
        ]


@cache
def _get_local_scratch_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tickertone-')}"
