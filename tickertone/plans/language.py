"""Text normalization, vocabulary and sentiment analysis of posts."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import normalize, opinions, vocabulary
from tickertone.operators.posts import get_latest_fetches
from tickertone.operators.search import get_watchlist_posts
from tickertone.operators.sentiment import SCORES, score_sentiment
from tickertone.operators.watchlist import build_ticker_set
from tickertone.operators.words import (
    build_lexicon_dictionary,
    build_normal_form_dictionary,
    build_stop_word_set,
)
from tickertone.plans.shared import read_scored
from tickertone.sources.inputs import read_input, read_inputs


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each post's title and body, removing stop words, punctuation, numbers and URLs."""
    raw_posts, stop_words, lemmas = read_inputs(
        spark, data_dir, "raw_posts", "stop_words", "lemmas"
    )
    texts = get_latest_fetches(raw_posts).selectExpr(
        "id AS post_id", "title AS title_cleaned", "selftext AS text_cleaned"
    )
    return normalize.normalize_text(
        texts, build_normal_form_dictionary(stop_words, lemmas)
    )


def score_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the negative, neutral, positive and compound sentiment scores of each post's title."""
    raw_posts, lexicon = read_inputs(spark, data_dir, "raw_posts", "lexicon")
    return score_sentiment(
        get_latest_fetches(raw_posts), build_lexicon_dictionary(lexicon)
    ).selectExpr("id AS post_id", *SCORES)


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each word in the posts with its normalization result, to expose gaps in the stop word and lemma tables."""
    raw_posts, stop_words, lemmas = read_inputs(
        spark, data_dir, "raw_posts", "stop_words", "lemmas"
    )
    return vocabulary.build_vocabulary(
        get_latest_fetches(raw_posts), stop_words, lemmas
    )


def ticker_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten TF-IDF terms for each watchlist ticker."""
    raw_posts, watchlist = read_inputs(spark, data_dir, "raw_posts", "watchlist")
    stop_words, lemmas = read_inputs(spark, data_dir, "stop_words", "lemmas")
    tickers = build_ticker_set(watchlist)
    posts = vocabulary.with_terms(
        get_watchlist_posts(raw_posts, tickers),
        build_normal_form_dictionary(stop_words, lemmas),
    )
    return vocabulary.get_top_tfidf_terms(vocabulary.drop_ticker_terms(posts, tickers))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's most frequent words with approximate counts, excluding stop words."""
    raw_posts, stop_words = read_inputs(spark, data_dir, "raw_posts", "stop_words")
    return vocabulary.estimate_frequent_words(
        get_latest_fetches(raw_posts), build_stop_word_set(stop_words)
    )


def ticker_sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sentiment per post and ticker, using only the sentences that mention the ticker."""
    raw_posts, watchlist, lexicon = read_inputs(
        spark, data_dir, "raw_posts", "watchlist", "lexicon"
    )
    posts = get_watchlist_posts(raw_posts, build_ticker_set(watchlist))
    return opinions.score_ticker_sentences(posts, build_lexicon_dictionary(lexicon))


def sentiment_word_drivers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the five positive and five negative words that contribute most to each ticker's sentiment."""
    return opinions.get_top_sentiment_words(
        read_scored(spark, data_dir, warehouse_dir),
        read_input(spark, data_dir, "lexicon"),
    )


def scorer_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of predicted sentiment against human labels."""
    raw_posts, labels, lexicon = read_inputs(
        spark, data_dir, "raw_posts", "post_labels", "lexicon"
    )
    return opinions.build_confusion_matrix(
        get_latest_fetches(raw_posts), labels, build_lexicon_dictionary(lexicon)
    )
