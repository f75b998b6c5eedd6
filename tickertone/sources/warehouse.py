"""Locations and partitioning of the warehouse tables."""

from pyspark.sql import SparkSession

from tickertone.session import new_scratch_path
from tickertone.sources.table import PartitionSpec, Table

BY_POST_DATE = PartitionSpec("post_date", "CAST(created_utc AS DATE)")
BY_POST_MONTH = PartitionSpec("post_month", "trunc(CAST(created_utc AS DATE), 'month')")


def partition_by_month(time_col: str, order: tuple[str, ...] = ()) -> PartitionSpec:
    """Return a spec that partitions by the calendar month of a date or timestamp column."""
    return PartitionSpec("month", f"trunc(CAST({time_col} AS DATE), 'month')", order)


class Warehouse:
    """The tables under one root directory, which defaults to a new directory in the shared scratch space.

    The history is partitioned by month by default: a daily run contains a few posts from each of many dates, so
    partitioning by date would produce many small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        history_layout: PartitionSpec = BY_POST_MONTH,
    ):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self._history_layout = history_layout
        self._tables: dict[tuple[str, PartitionSpec | None], Table] = {}

    def path(self, name: str) -> str:
        """Return the path of a non-table artifact, such as a model or a streaming checkpoint."""
        return f"{self.root}/{name}"

    def table(self, name: str, layout: PartitionSpec | None = None) -> Table:
        """Return the table with the given name."""
        if (name, layout) not in self._tables:
            self._tables[name, layout] = Table(self.spark, self.path(name), layout)
        return self._tables[name, layout]

    @property
    def history(self) -> Table:
        """Scored posts, one row per post, ticker and run."""
        return self.table("history", self._history_layout)

    @property
    def sentiment(self) -> Table:
        """Sentiment and engagement per ticker and day, as of the latest rebuild, merge or streaming update."""
        return self.table(
            "sentiment", partition_by_month("post_date", order=("ticker", "post_date"))
        )

    @property
    def prices(self) -> Table:
        """Daily price bars."""
        return self.table("prices")

    def staging(self, run_id: str) -> Table:
        """Return the staging table for a run's posts. Each run has its own table to isolate concurrent runs."""
        return self.table(f"staging/{run_id}")

    def quarantine(self, kind: str) -> Table:
        """Return the quarantine table for one kind of rejected input."""
        return self.table(f"quarantine/{kind}")

    def report(self, name: str) -> Table:
        """Return the report table for a job's latest run."""
        return self.table(f"reports/{name}")
