"""Table write operations used by jobs: append, overwrite, merge and upsert."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame

from tickertone.settings import SettingError
from tickertone.sources.table import Table

WRITE_MODES = ("fail", "replace", "append")


class TableExistsError(RuntimeError):
    """Raised when a write is rejected because the target table already exists."""


def write_staging(df: DataFrame, target: Table, if_exists: str = "fail") -> None:
    """Write rows to a staging table. ``if_exists`` sets the write mode when the table already exists."""
    if if_exists not in WRITE_MODES:
        raise SettingError(
            f"if_exists must be one of {', '.join(WRITE_MODES)}, not {if_exists!r}"
        )
    if if_exists == "fail" and target.exists():
        raise TableExistsError(f"{target.path} already exists")
    if if_exists == "append":
        target.append(df)
    else:
        target.replace(df)


def append_scored(scored_df: DataFrame, history: Table, run_id: str) -> None:
    """Append a run's scored posts to the history, including previously stored posts. Idempotent per ``run_id``."""
    history.append(scored_df, [run_id])


def append_prices(
    bars_df: DataFrame, target: Table, load_id: str | None = None
) -> None:
    """Append price bars for any number of tickers in one write. Idempotent when ``load_id`` is given."""
    target.append(bars_df, [load_id] if load_id else [])


def refresh_table(df: DataFrame, target: Table) -> DataFrame:
    """Overwrite a table and read it back. Readers see the previous version until the write commits."""
    target.replace(df)
    return target.read()


def truncate_table(target: Table) -> DataFrame:
    """Truncate a table and return an empty DataFrame with its schema."""
    target.truncate()
    return target.read()


def compact_table(target: Table) -> None:
    """Compact the small files left by repeated appends, preserving committed batch IDs and each row's batch."""
    target.compact()


def merge_into(
    target: Table,
    source_df: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    displaced: Callable[[DataFrame], DataFrame] | None = None,
    batches: Collection[str] = (),
) -> None:
    """Overwrite only the partitions affected by ``source_df`` with ``merge(existing, source_df)``.

    If ``source_df`` can supersede existing rows in other partitions, ``displaced(existing)`` must return those rows.
    ``source_df`` is evaluated more than once, so materialize it if it is expensive to compute.
    """
    if not target.exists():
        target.replace(merge(source_df.limit(0), source_df), batches=batches)
        return
    affected_df = (
        source_df.unionByName(displaced(target.read()), allowMissingColumns=True)
        if displaced
        else source_df
    )
    partitions = target.partitions_of(affected_df)
    target.replace(merge(target.read(partitions), source_df), partitions, batches)


def upsert(target: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Insert ``df``, replacing existing rows with the same ``keys``. The keys must determine the partition."""
    merge_into(
        target,
        df,
        lambda existing, new: existing.join(new, list(keys), "left_anti").unionByName(
            new
        ),
    )


def replace_where(
    target: Table, condition: Column, df: DataFrame, batches: Collection[str] = ()
) -> None:
    """Replace the existing rows that match ``condition`` with ``df``."""
    merge_into(
        target,
        df,
        merge=lambda existing, new: existing.filter(
            ~condition.eqNullSafe(True)
        ).unionByName(new, allowMissingColumns=True),
        displaced=lambda existing: existing.filter(condition),
        batches=batches,
    )
