"""Column expressions for sentiment scores.

Scores have at most four decimal places. They are summed as fixed-point integers, so means do not depend on row
order or partitioning, and reruns are bit-for-bit identical.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions import ColumnOrName, as_column

SENTIMENT_LABELS = ("negative", "neutral", "positive")

# Minimum absolute compound score for a positive or negative label.
SENTIMENT_THRESHOLD = 0.05

_SCORE_SCALE = 10_000


def to_fixed_point(score: ColumnOrName) -> Column:
    """Convert a score to a fixed-point integer scaled by 10,000."""
    return F.rint(as_column(score) * _SCORE_SCALE).cast("long")


def mean_from_fixed_point(scaled_sum: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute the mean score from a fixed-point sum, or null if ``count`` is zero."""
    return F.try_divide(scaled_sum, as_column(count) * _SCORE_SCALE)


def mean_score(score: ColumnOrName) -> Column:
    """Return an aggregate expression for the mean of the non-null scores."""
    return mean_from_fixed_point(F.sum(to_fixed_point(score)), F.count(score))


def tone(compound: ColumnOrName) -> Column:
    """Classify a compound score as positive, negative or neutral."""
    score = as_column(compound)
    return (
        F.when(score >= SENTIMENT_THRESHOLD, "positive")
        .when(score <= -SENTIMENT_THRESHOLD, "negative")
        .when(score.isNotNull(), "neutral")
    )
