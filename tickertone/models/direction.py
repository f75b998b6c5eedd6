"""Predict whether a stock mentioned in posts closes higher on its next trading day."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.operators.market import ticker_date_window
from tickertone.operators.prices import BAR_KEY

FEATURES = ("tone", "recent_tone", "return", "recent_return")

_RECENT_BARS = 5

# Scale for squashing returns with tanh, so that outliers such as unadjusted stock splits do not dominate the fit.
_LARGE_RETURN = 0.05


def build_direction_examples(panel: DataFrame) -> DataFrame:
    """Build ``features``, ``went_up`` and ``outcome_date`` for each bar that has posts and a following bar.

    To avoid look-ahead bias, features use no future bars and exclude votes and comments, which accumulate later.
    """
    lookback = ticker_date_window().rowsBetween(-_RECENT_BARS, -1)
    sentiment_sum = F.col("compound") * F.col("posts")
    scaled_return = F.tanh(F.col("daily_return") / _LARGE_RETURN)
    features = {
        "tone": _shrink_toward_neutral(sentiment_sum, F.col("posts")),
        "recent_tone": _shrink_toward_neutral(
            F.sum(sentiment_sum).over(lookback), F.sum("posts").over(lookback)
        ),
        "return": scaled_return,
        "recent_return": F.avg(scaled_return).over(lookback),
    }
    examples = panel.select(
        *BAR_KEY,
        "posts",
        F.array([F.coalesce(features[name], F.lit(0.0)) for name in FEATURES]).alias(
            "features"
        ),
        (F.col("next_return") > 0).alias("went_up"),
        F.lead("trade_date").over(ticker_date_window()).alias("outcome_date"),
    )
    return examples.filter((F.col("posts") > 0) & F.col("went_up").isNotNull()).drop(
        "posts"
    )


def train_direction_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression, adding one all-zero example per class to handle empty or single-class input."""
    placeholders = examples.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(FEATURES)).alias("features"),
        F.col("id").cast("boolean").alias("went_up"),
    )
    augmented = examples.select(placeholders.columns).unionByName(placeholders)
    labelled = augmented.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("went_up").cast("double").alias("label"),
    )
    return LogisticRegression(regParam=0.01, maxIter=30).fit(labelled)


def predict_direction(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Return each example's predicted ``probability`` of closing higher, along with the actual outcome."""
    terms = [
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    ]
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return examples.select(*BAR_KEY, probability.alias("probability"), "went_up")


def evaluate_direction_predictions(predictions: DataFrame) -> DataFrame:
    """Return a single row with the prediction count, accuracy and ROC AUC."""
    labelled = predictions.withColumn("label", F.col("went_up").cast("double"))
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    is_correct = ((F.col("probability") > 0.5) == F.col("went_up")).cast("double")
    return predictions.agg(
        F.count("*").alias("examples"),
        F.avg(is_correct).alias("accuracy"),
        F.lit(roc_auc).alias("roc_area"),
    )


def _shrink_toward_neutral(sentiment_sum: Column, post_count: Column) -> Column:
    """Return the mean sentiment shrunk toward zero, with stronger shrinkage for fewer posts."""
    return sentiment_sum / (post_count + 1)
