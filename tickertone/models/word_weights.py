"""Learn per-word sentiment weights from post titles.

Both methods iterate the same step: sum the word values in each title, then aggregate those sums by word. Each
iteration scans the titles once and never builds a word-by-word matrix.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import extract_alpha_tokens
from tickertone.operators.dictionary import LookupTable
from tickertone.operators.groups import max_row_per_group
from tickertone.session import (
    materialize,
    materialize_and_measure,
    release_materialized,
)


def propagate_valences(
    posts: DataFrame,
    lexicon: LookupTable,
    stop_words: LookupTable,
    steps: int = 10,
    min_titles: int = 5,
) -> DataFrame:
    """Estimate a ``valence`` for words missing from the lexicon, using label propagation.

    Each iteration sets every title to the mean value of its words, and every unknown word to the mean value of its
    titles. Lexicon valences stay fixed, so only their sum is stored for each title.
    """
    if steps < 1:
        raise ValueError(f"steps must be at least 1, not {steps}")
    tokens = stop_words.drop_listed(
        posts.select(F.array_distinct(extract_alpha_tokens("title")).alias("words")),
        "words",
    )
    titles = materialize(
        lexicon.look_up(tokens, entries="words").selectExpr(
            "size(words) AS length",
            "aggregate(entries, 0D, (total, entry) -> total + coalesce(entry.valence, 0D)) AS listed",
            "filter(words, (word, place) -> entries[place].valence IS NULL) AS words",
        )
    )
    agg_exprs = [
        F.count("*").alias("titles"),
        F.expr("avg((listed + title_sum) / length) AS value"),
    ]
    valences = (
        titles.selectExpr("*", "0D AS title_sum", "explode(words) AS word")
        .groupBy("word")
        .agg(*agg_exprs)
    )
    previous = []
    for _ in range(steps - 1):
        current = materialize(valences)
        release_materialized(*previous)
        previous = [current]
        valences = _with_title_sums(titles, current).groupBy("word").agg(*agg_exprs)
    return valences.filter(F.col("titles") >= min_titles).withColumnRenamed(
        "value", "valence"
    )


def fit_word_weights(
    scored: DataFrame,
    min_posts: int = 20,
    penalty: float = 0.001,
    tolerance: float = 0.002,
) -> DataFrame:
    """Fit a ridge regression of the stored ``compound`` on title words, returning ``word``, ``posts`` and ``weight``.

    Uses the preconditioned conjugate gradient method. The optimality gap is at most the squared residual norm divided
    by the penalty, so iteration stops once the loss is guaranteed to be within a relative ``tolerance`` of its minimum.
    """
    posts = max_row_per_group(
        scored, ["post_id"], ["saved_dt_utc", "compound", "title"]
    )
    titles, corpus_stats = materialize_and_measure(
        posts.select(
            F.array_distinct(extract_alpha_tokens("title")).alias("words"), "compound"
        ),
        posts=F.count("*"),
        mean_square=F.avg(F.pow("compound", 2)),
    )
    sample_weight = 1 / max(corpus_stats["posts"], 1)
    state, initial_stats = materialize_and_measure(
        titles.withColumn("word", F.explode("words"))
        .groupBy("word")
        .agg(
            F.count("*").alias("posts"),
            (F.sum("compound") * sample_weight).alias("target"),
        )
        .filter(F.col("posts") >= min_posts)
        .withColumn("scale", F.col("posts") * sample_weight + penalty)
        .selectExpr(
            "*", "0D AS weight", "target AS residual", "target / scale AS value"
        ),
        residual=F.sum(F.pow("residual", 2)),
    )
    loss = corpus_stats["mean_square"] or 0.0
    gap_bound = (initial_stats["residual"] or 0.0) / penalty
    current = state
    while gap_bound > max(tolerance * (loss - gap_bound), 0.0):
        previous = current
        current = materialize(
            _with_hessian_product(state, titles, sample_weight, penalty)
        )
        release_materialized(previous)
        state, loss_reduction, squared_residual = _take_descent_step(current)
        loss = loss - loss_reduction
        gap_bound = squared_residual / penalty
    release_materialized(titles)
    return state.select("word", "posts", "weight")


def _with_hessian_product(
    state: DataFrame, titles: DataFrame, sample_weight: float, penalty: float
) -> DataFrame:
    """Add ``response``, the product of the Hessian and the search direction ``value``."""
    sums = (
        _with_title_sums(titles, state)
        .groupBy("word")
        .agg(F.sum("title_sum").alias("response"))
    )
    return state.join(sums, "word").withColumn(
        "response", F.col("response") * sample_weight + F.col("value") * penalty
    )


def _take_descent_step(state: DataFrame) -> tuple[DataFrame, float, float]:
    """Take one conjugate gradient step along the search direction ``value``.

    Returns the new state, the loss reduction and the new squared residual norm.
    """
    # The new residual is residual - step_size * response. Expanding its square lets the terms be aggregated before
    # the step size is known, which avoids a second pass.
    terms = ("residual * residual", "-2 * residual * response", "response * response")
    sums = state.agg(
        F.expr("sum(value * response) AS curvature"),
        F.array([F.expr(f"sum({term})") for term in terms]).alias("plain"),
        F.array([F.expr(f"sum({term} / scale)") for term in terms]).alias("scaled"),
    ).first()
    prev_scaled_sq_norm = sums["scaled"][0]
    step_size = prev_scaled_sq_norm / sums["curvature"]
    sq_norm, scaled_sq_norm = (
        sum(term * step_size**power for power, term in enumerate(sums[name]))
        for name in ("plain", "scaled")
    )
    residual = F.col("residual") - step_size * F.col("response")
    next_state = state.withColumns(
        {
            "weight": F.col("weight") + step_size * F.col("value"),
            "residual": residual,
            "value": residual / F.col("scale")
            + scaled_sq_norm / prev_scaled_sq_norm * F.col("value"),
        }
    )
    return next_state.drop("response"), step_size * prev_scaled_sq_norm, sq_norm


def _with_title_sums(titles: DataFrame, word_values: DataFrame) -> DataFrame:
    """Return one row per title and ``word``, with the sum of the title's word values in ``title_sum``."""
    title_sum = F.expr(
        "aggregate(values, 0D, (total, value) -> total + coalesce(value, 0D))"
    )
    title_sums = (
        LookupTable(word_values)
        .look_up(titles, values="words")
        .withColumn("title_sum", title_sum)
    )
    return title_sums.withColumn("word", F.explode("words"))
