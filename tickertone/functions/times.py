"""Column expressions for UTC timestamps stored without a time zone (``timestamp_ntz``).

Spark's ``date_format``, ``date_trunc`` and ``timestamp_seconds`` convert through the session time zone, which
shifts timestamps around daylight saving transitions. These expressions avoid that conversion.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions import ColumnOrName, as_column

_EPOCH = datetime(1970, 1, 1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def epoch_seconds(dt: datetime) -> float:
    """Convert a datetime to seconds since the Unix epoch."""
    return (as_utc(dt) - _EPOCH).total_seconds()


def timestamp_literal(dt: datetime) -> Column:
    """Create a UTC timestamp literal from a datetime."""
    return parse_timestamp(F.lit(as_utc(dt).isoformat()))


def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return timestamp_literal(_EPOCH) + F.expr("INTERVAL '1' SECOND") * as_column(
        seconds
    )


def epoch_microseconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to integer microseconds since the Unix epoch."""
    return (
        (as_column(timestamp) - timestamp_literal(_EPOCH)).cast("decimal(18, 6)")
        * 1_000_000
    ).cast("long")


def microseconds_to_timestamp(microseconds: ColumnOrName) -> Column:
    """Convert integer microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * as_column(
        microseconds
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string with optional fractional seconds."""
    return as_column(text).cast("timestamp_ntz")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO-8601, with six fractional digits unless the fraction is zero."""
    text = F.replace(as_column(timestamp).cast("string"), F.lit(" "), F.lit("T"))
    return F.when(
        text.contains("."), F.rpad(text, F.instr(text, ".") + 6, "0")
    ).otherwise(text)


def post_date(timestamp: ColumnOrName = "created_utc") -> Column:
    """Extract the date from a timestamp."""
    return as_column(timestamp).cast("date")


def format_date(date: ColumnOrName) -> Column:
    """Format a date as yyyy-MM-dd."""
    return as_column(date).cast("string")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return F.trunc(post_date(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(post_date(timestamp), "month")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours elapsed from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast(
        "double"
    ) / 3600


def time_bucket(timestamp: ColumnOrName, minutes: int) -> Column:
    """Return the index of the tumbling window of length ``minutes`` that contains a timestamp."""
    seconds = (as_column(timestamp) - timestamp_literal(datetime.min)).cast("long")
    return F.floor(seconds / (60 * minutes))
