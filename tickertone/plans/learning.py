"""Machine learning models trained on posts and prices."""

import logging
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.times import epoch_seconds
from tickertone.models import (
    direction,
    lemma_choice,
    segments,
    title_tone,
    topics,
    word_vectors,
    word_weights,
)
from tickertone.operators.opinions import get_latest_labels
from tickertone.operators.posts import get_latest_fetches
from tickertone.operators.search import get_watchlist_posts
from tickertone.operators.sentiment import score_sentiment
from tickertone.operators.signals import build_price_panel
from tickertone.operators.vocabulary import with_terms, drop_ticker_terms
from tickertone.operators.watchlist import build_ticker_set
from tickertone.operators.words import (
    build_lexicon_dictionary,
    build_normal_form_dictionary,
    build_stop_word_set,
)
from tickertone.plans.shared import read_scored, read_scored_and_bars, read_word_tables
from tickertone.session import materialize
from tickertone.sources.inputs import read_inputs
from tickertone.sources.sinks import refresh_table
from tickertone.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def title_classifier(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Train a sentiment classifier on labelled posts created before ``since``, and classify all later posts."""
    raw_posts, labels = read_inputs(spark, data_dir, "raw_posts", "post_labels")
    titles = get_latest_fetches(raw_posts).select(
        F.col("id").alias("post_id"),
        "title",
        (F.col("created_utc") >= epoch_seconds(since)).alias("later"),
    )
    posts = materialize(
        titles.join(get_latest_labels(labels), "post_id", "left").filter(
            "later OR label IS NOT NULL"
        )
    )
    model = title_tone.train_sentiment_model(posts.filter("NOT later"))
    predictions = title_tone.classify_titles(posts.filter("later"), model)
    accuracy = title_tone.evaluate_sentiment_accuracy(predictions)
    _save_model(
        "title_tone", model.write.parquet, accuracy, Warehouse(spark, warehouse_dir)
    )
    return predictions.select("post_id", "predicted", "confidence")


def predict_next_day_direction(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = datetime(2023, 12, 1),
) -> DataFrame:
    """Train on outcomes known before ``since``, and predict the probability of a rise for each later bar with posts."""
    panel = build_price_panel(*read_scored_and_bars(spark, data_dir, warehouse_dir))
    examples = materialize(direction.build_direction_examples(panel))
    model = direction.train_direction_model(
        examples.filter(F.col("outcome_date") < since.date())
    )
    predictions = direction.predict_direction(
        examples.filter(F.col("trade_date") >= since.date()), model
    )
    metrics = direction.evaluate_direction_predictions(predictions)
    _save_model(
        "next_day_direction", model.save, metrics, Warehouse(spark, warehouse_dir)
    )
    return predictions


def ticker_segments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster the tickers into five segments by discussion profile, and write the segment means."""
    assignments = segments.assign_segments(
        segments.build_ticker_profiles(read_scored(spark, data_dir, warehouse_dir))
    )
    Warehouse(spark, warehouse_dir).table("segment_means").replace(
        segments.segment_means(assignments)
    )
    return assignments


def expand_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate valences for words missing from the lexicon, such as slang."""
    raw_posts, lexicon, stop_words = read_inputs(
        spark, data_dir, "raw_posts", "lexicon", "stop_words"
    )
    return word_weights.propagate_valences(
        get_latest_fetches(raw_posts),
        build_lexicon_dictionary(lexicon),
        build_stop_word_set(stop_words),
    )


def learn_word_valences(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit word weights to the stored sentiment scores."""
    return word_weights.fit_word_weights(read_scored(spark, data_dir, warehouse_dir))


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from the posts, and return each topic's share and sentiment per watchlist ticker."""
    raw_posts, watchlist = read_inputs(spark, data_dir, "raw_posts", "watchlist")
    word_tables = read_word_tables(spark, data_dir)
    tickers = build_ticker_set(watchlist)
    word_tables.load_during(tickers.load)
    posts = drop_ticker_terms(
        with_terms(get_watchlist_posts(raw_posts, tickers), word_tables.normal_forms),
        tickers,
    )
    return topics.extract_ticker_topics(score_sentiment(posts, word_tables.lexicon))


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each word's five nearest neighbours by embedding similarity, to surface slang and nicknames."""
    raw_posts, stop_words, lemmas = read_inputs(
        spark, data_dir, "raw_posts", "stop_words", "lemmas"
    )
    posts = with_terms(
        get_latest_fetches(raw_posts), build_normal_form_dictionary(stop_words, lemmas)
    )
    return word_vectors.find_nearest_words(word_vectors.train_word_vectors(posts))


def lemmatize_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each post's title and body, resolving noun/verb ambiguity from neighbouring words."""
    raw_posts, lemmas = read_inputs(spark, data_dir, "raw_posts", "lemmas")
    texts = get_latest_fetches(raw_posts).selectExpr(
        "id AS post_id", "stack(2, 'title', title, 'text', selftext) AS (part, text)"
    )
    return lemma_choice.lemmatize_by_context(texts, lemmas)


def lemmatize_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each reply, using neighbouring words to disambiguate forms listed as both noun and verb."""
    replies, word_forms = read_inputs(spark, data_dir, "post_replies", "word_forms")
    return lemma_choice.lemmatize_by_context(replies, word_forms, "body")


def _save_model(
    name: str, save_fn: Callable[[str], None], metrics: DataFrame, warehouse: Warehouse
) -> None:
    """Save a model to a unique path, keeping earlier versions, and report its evaluation metrics and path."""
    path = warehouse.path(f"models/{name}/{uuid.uuid4().hex}")
    save_fn(path)
    report = refresh_table(
        metrics.withColumn("model_path", F.lit(path)), warehouse.report(name)
    )
    log.info("%s on the later examples: %s", name, report.first().asDict())
