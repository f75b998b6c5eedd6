"""Sentence-level and word-level sentiment analysis, and evaluation against human labels."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.scores import SENTIMENT_LABELS, mean_score, tone
from tickertone.functions.text import lowercase_elements, tokenize_for_search
from tickertone.operators.dictionary import LookupTable
from tickertone.operators.groups import max_row_per_group, top_n_per_group
from tickertone.operators.rollup import current_posts
from tickertone.operators.sentiment import score_sentiment, scoring_tokens
from tickertone.operators.words import get_valences

SENTENCE_BOUNDARY_PATTERN = r"[\n\r]|(?<=[.!?]) "


def score_ticker_sentences(posts: DataFrame, lexicon: LookupTable) -> DataFrame:
    """Score the sentences that mention each of a post's ``tickers`` and aggregate by ticker and post."""
    sentences = F.concat(
        F.array("title"),
        F.split(F.coalesce("selftext", F.lit("")), SENTENCE_BOUNDARY_PATTERN),
    )
    tagged = F.transform(
        sentences,
        lambda text: F.struct(
            text.alias("sentence"),
            F.array_intersect(tokenize_for_search(text), "tickers").alias("subjects"),
        ),
    )
    ticker_sentences = posts.select(
        "id",
        F.inline(F.filter(tagged, lambda item: F.array_size(item["subjects"]) > 0)),
    )
    return (
        score_sentiment(ticker_sentences, lexicon, "sentence")
        .select(
            F.explode("subjects").alias("ticker"),
            F.col("id").alias("post_id"),
            "compound",
        )
        .groupBy("ticker", "post_id")
        .agg(
            F.count("*").cast("int").alias("sentences"),
            mean_score("compound").alias("compound"),
            F.min("compound").alias("lowest"),
            F.max("compound").alias("highest"),
        )
    )


def get_top_sentiment_words(
    scored: DataFrame, lexicon: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top positive and negative lexicon words in each ticker's titles, ranked by absolute total weight."""
    words = current_posts(scored, ["title"]).select(
        "ticker", F.explode(lowercase_elements(scoring_tokens("title"))).alias("word")
    )
    counts = words.groupBy("ticker", "word").agg(F.count("*").alias("occurrences"))
    totals = counts.join(
        get_valences(lexicon).filter(F.col("weight") != 0), "word"
    ).withColumns(
        {
            "side": F.when(F.col("weight") > 0, "positive").otherwise("negative"),
            "total": F.round(F.col("occurrences") * F.col("weight"), 6),
        }
    )
    ranked = top_n_per_group(
        totals, ["ticker", "side"], [F.abs("total").desc(), "word"], limit
    )
    return ranked.select("ticker", "side", "rank", "word", "occurrences", "total")


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest valid sentiment ``label`` for each ``post_id``."""
    valid_labels = labels.filter(F.col("label").isin(*SENTIMENT_LABELS))
    return max_row_per_group(
        valid_labels, ["post_id"], ["labelled_at", "label_id"]
    ).select("post_id", "label")


def build_confusion_matrix(
    posts: DataFrame, labels: DataFrame, lexicon: LookupTable
) -> DataFrame:
    """Build the confusion matrix of predicted sentiment against human labels, including all nine cells."""
    titles = posts.filter(F.col("title").isNotNull()).select(
        F.col("id").alias("post_id"), "title"
    )
    scored = score_sentiment(titles.join(get_latest_labels(labels), "post_id"), lexicon)
    cells = [
        f"""named_struct('label', '{label}', 'predicted', '{predicted}', 'labelled', count_if(label = '{label}'),
                         'posts', count_if(label = '{label}' AND predicted = '{predicted}'))"""
        for label, predicted in product(SENTIMENT_LABELS, SENTIMENT_LABELS)
    ]
    return (
        scored.withColumn("predicted", tone("compound"))
        .agg(F.array(*map(F.expr, cells)).alias("cells"))
        .select(F.inline("cells"))
        .select(
            "label",
            "predicted",
            "posts",
            F.try_divide("posts", "labelled").alias("share"),
        )
    )
