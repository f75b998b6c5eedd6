"""Column expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote a column name for SQL. A SQL string takes one JVM call, whereas a Column takes several per node."""
    return f"`{name.replace('`', '``')}`"
