"""A lexicon-free title sentiment classifier trained on reader-provided labels.

Uses multinomial naive Bayes. The model is a table with one row per term, so training is a single counting pass, the
vocabulary need not fit on one machine, and a term's representation does not depend on the training set size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.scores import SENTIMENT_LABELS
from tickertone.functions.text import extract_matches
from tickertone.operators.dictionary import LookupTable
from tickertone.session import materialize_and_measure

# Matches words (including contractions) and runs of symbols such as emoticons.
_TOKEN_PATTERN = r"\p{L}+(?:['’]\p{L}+)?|[^\s\p{L}\p{N}]+"
_NEGATION_PATTERN = r"^(?:not|no|never|neither|hardly|without|cannot|.+n['’]t)\z"
_NEGATION_WINDOW = 3

# Sentinel term added to every title. Its row in the model holds the class priors.
_PRIOR_TERM = ""


def train_sentiment_model(examples: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Train on ``title`` and ``label``, returning each term (``word``) with its class log-likelihoods (``value``)."""
    terms = _with_terms(examples.select("title", "label")).select(
        "label", F.explode("_terms").alias("word")
    )
    is_prior = F.col("word") == _PRIOR_TERM
    counts, totals = materialize_and_measure(
        terms.groupBy("word").agg(
            *(
                F.count_if(F.col("label") == label).alias(label)
                for label in SENTIMENT_LABELS
            )
        ),
        **{
            label: F.sum(F.when(~is_prior, F.col(label) + smoothing))
            for label in SENTIMENT_LABELS
        },
    )

    def log_likelihood(label: str) -> Column:
        return F.ln(
            (F.col(label) + smoothing)
            / F.when(is_prior, 1.0).otherwise(totals[label] or 1.0)
        ).alias(label)

    return counts.select(
        "word", F.struct(*map(log_likelihood, SENTIMENT_LABELS)).alias("value")
    )


def classify_titles(posts: DataFrame, model: DataFrame) -> DataFrame:
    """Add each title's ``predicted`` sentiment and its ``confidence``. Out-of-vocabulary terms are ignored."""

    def score_label(label: str) -> Column:
        return F.aggregate(
            F.array_compact(F.col("_found")[label]), F.lit(0.0), lambda acc, x: acc + x
        )

    with_likelihoods = LookupTable(model).look_up(_with_terms(posts), _found="_terms")
    scored = with_likelihoods.withColumn(
        "_evidence", F.array(*map(score_label, SENTIMENT_LABELS))
    )
    max_score = F.array_max("_evidence")
    sum_exp = F.aggregate(
        "_evidence", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    label_index = F.array_position("_evidence", max_score).cast("int")
    return scored.select(
        *posts.columns,
        F.element_at(F.lit(list(SENTIMENT_LABELS)), label_index).alias("predicted"),
        (1 / sum_exp).alias("confidence"),
    )


def evaluate_sentiment_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the count, accuracy and majority-class baseline for rows that have a ``label``."""
    by_label = (
        predictions.filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.col("label") == F.col("predicted")).alias("right"),
        )
    )
    return by_label.agg(
        F.coalesce(F.sum("posts"), F.lit(0)).alias("labelled_posts"),
        (F.sum("right") / F.sum("posts")).alias("accuracy"),
        (F.max("posts") / F.sum("posts")).alias("baseline"),
    )


def _with_terms(posts: DataFrame) -> DataFrame:
    """Add the title's distinct tokens as ``_terms``, prefixing those that precede a "but" or follow a negation."""
    tokenized = posts.withColumn(
        "_words",
        extract_matches(F.lower(F.coalesce("title", F.lit(""))), _TOKEN_PATTERN),
    )
    with_context = tokenized.withColumns(
        {
            "_negations": F.transform(
                "_words", lambda word: word.rlike(_NEGATION_PATTERN)
            ),
            "_but": F.array_position("_words", "but"),
        }
    )
    is_negated = " OR ".join(
        f"get(_negations, place - {offset})"
        for offset in range(1, _NEGATION_WINDOW + 1)
    )
    terms = f"""transform(_words, (word, place) ->
        concat(IF(_but > 0 AND place < _but, 'yet ', ''), IF({is_negated}, 'not ', ''), word))"""
    return with_context.withColumn(
        "_terms", F.array_union(F.expr(terms), F.lit([_PRIOR_TERM]))
    )
