"""Vocabulary and term frequency statistics. All functions expect one row per post."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import extract_alpha_tokens, post_text
from tickertone.functions.times import epoch_to_timestamp, week_start
from tickertone.operators.dictionary import LookupTable
from tickertone.operators.groups import top_n_per_group
from tickertone.operators.normalize import normalize_text, extract_alpha_words
from tickertone.operators.words import base_forms
from tickertone.session import materialize_and_measure

# With this many counters, the frequent-items sketch's count error is below 0.03% of the total word count.
_SKETCH_CAPACITY = 10_000


def with_terms(posts: DataFrame, normal_forms: LookupTable) -> DataFrame:
    """Add ``terms``: the normalised words of the title and body, in order."""
    normalized = normalize_text(
        posts.withColumn("terms", post_text()), normal_forms, ["terms"]
    )
    return normalized.withColumn("terms", F.array_remove(F.split("terms", " "), ""))


def drop_ticker_terms(posts: DataFrame, tickers: LookupTable) -> DataFrame:
    """Remove ticker symbols from ``terms``."""
    with_uppercase = posts.withColumn(
        "_capitals", F.transform("terms", lambda term: F.upper(term))
    )
    return tickers.drop_listed(with_uppercase, "terms", spelled="_capitals").drop(
        "_capitals"
    )


def build_vocabulary(
    posts: DataFrame, stop_words: DataFrame, lemmas: DataFrame
) -> DataFrame:
    """Return each word's occurrence and post counts, and whether normalisation drops, lemmatises or keeps it."""
    # After sorting a post's words, a first occurrence is one that differs from the previous element. Counting these
    # avoids the shuffle of every (word, post) pair that a distinct count would require.
    words = posts.select(
        F.sort_array(F.split(extract_alpha_words(post_text()), " ")).alias("words")
    )
    occurrences = words.select(
        "words", F.posexplode_outer("words").alias("place", "word")
    ).filter("word <> ''")
    is_first_in_post = ~F.get("words", F.col("place") - 1).eqNullSafe(F.col("word"))
    counts = occurrences.groupBy("word").agg(
        F.count("*").alias("occurrences"), F.count_if(is_first_in_post).alias("posts")
    )
    stop_word_flags = stop_words.select("word", F.lit(True).alias("stop")).distinct()
    return (
        counts.join(stop_word_flags, "word", "left")
        .join(base_forms(lemmas), "word", "left")
        .selectExpr(
            "word",
            "occurrences",
            "posts",
            "CASE WHEN stop THEN 'stop' WHEN lemma IS NOT NULL THEN 'lemma' ELSE 'kept' END AS fate",
            "CASE WHEN stop IS NULL THEN coalesce(lemma, word) END AS emitted",
        )
    )


def get_top_tfidf_terms(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each ticker's top terms by TF-IDF weight. ``posts`` must have ``tickers`` and ``terms`` columns."""
    corpus, metrics = materialize_and_measure(
        posts.select("tickers", F.array_distinct("terms").alias("terms")),
        posts=F.count("*"),
    )
    post_terms = corpus.select("tickers", F.explode("terms").alias("term"))
    doc_freqs = post_terms.groupBy("term").agg(F.count("*").alias("all_posts"))
    ticker_term_counts = (
        post_terms.withColumn("ticker", F.explode("tickers"))
        .groupBy("ticker", "term")
        .agg(F.count("*").alias("posts"))
    )
    weight = F.round(F.col("posts") * F.ln(metrics["posts"] / F.col("all_posts")), 7)
    weighted = ticker_term_counts.join(doc_freqs, "term").withColumn("weight", weight)
    ranked = top_n_per_group(weighted, ["ticker"], [F.desc("weight"), "term"], limit)
    return ranked.select("ticker", "rank", "term", "posts", "weight")


def estimate_frequent_words(
    posts: DataFrame, stop_words: LookupTable, min_support: float = 0.0045
) -> DataFrame:
    """Return the words whose estimated share of a week's ``total`` word count is at least ``min_support``.

    Each task shuffles one fixed-size sketch per week, regardless of vocabulary size.
    """
    tokenized = posts.select(
        week_start(epoch_to_timestamp("created_utc")).alias("week_start"),
        extract_alpha_tokens(post_text()).alias("words"),
    )
    words = stop_words.drop_listed(tokenized, "words").select(
        "week_start", F.explode_outer("words").alias("word")
    )
    # At most 1 / min_support words can qualify; the margin allows for overestimated counts.
    max_candidates = int(1.2 / min_support)
    weekly = (
        words.filter(F.col("word").isNotNull())
        .groupBy("week_start")
        .agg(
            F.expr(f"approx_top_k(word, {max_candidates}, {_SKETCH_CAPACITY})").alias(
                "top"
            ),
            F.count("*").alias("total"),
        )
    )
    estimates = weekly.select(
        "week_start", F.inline("top").alias("word", "occurrences"), "total"
    )
    return estimates.filter(F.col("occurrences") >= min_support * F.col("total"))
