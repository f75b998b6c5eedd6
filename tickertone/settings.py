"""Default run settings. Every job accepts overrides as arguments."""

from datetime import datetime

# The default run time, merge time and search ticker are fixed so that examples are reproducible.
# The CLI passes the current time instead, and requires a ticker.
DEFAULT_RUN_TIME = datetime(2024, 4, 1)
DEFAULT_MERGE_TIME = datetime(2024, 1, 1)
DEFAULT_TICKER = "ZORV"

DEFAULT_POST_LIMIT = 100
DEFAULT_SORT_METHOD = "new"
DEFAULT_TIME_RANGE = "all"

# Maximum number of posts that a single on-demand search can request.
MAX_POST_LIMIT = 1000


class SettingError(ValueError):
    """Raised when a job is given an invalid setting."""
