"""Test the ML jobs using held-out accuracy, synthetic data with known structure, or exact solutions.

The short texts are synthetic test data.
"""

import random
import re

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tests.builders import column, make_df, scored
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tickertone.models import (
    direction,
    lemma_choice,
    segments,
    title_tone,
    topics,
    word_vectors,
    word_weights,
)
from tickertone.operators import dictionary
from tickertone.operators.posts import get_latest_fetches
from tickertone.operators.vocabulary import with_terms
from tickertone.plans import learning, learning_sql, markets, searches_sql
from tickertone.plans.shared import read_word_tables
from tickertone.sources.inputs import read_input


def test_title_classifier_beats_baseline_and_can_be_reloaded(
    spark, sample_dir, warehouse
):
    classified = learning.title_classifier(spark, sample_dir, warehouse.root)
    assert classified.where(
        "confidence NOT BETWEEN 1 / 3 AND 1 OR predicted IS NULL"
    ).isEmpty()
    (report,) = warehouse.report("title_tone").read().collect()
    assert report.accuracy > report.baseline + 0.3
    titles = make_df(
        spark,
        "raw_posts",
        [{"title": "this is terrible"}, {"title": "this is excellent"}],
    )
    saved_model = spark.read.parquet(report.model_path)
    assert column(title_tone.classify_titles(titles, saved_model), "predicted") == [
        "negative",
        "positive",
    ]


def test_title_classifier_handles_missing_classes_and_null_titles(spark):
    model = title_tone.train_sentiment_model(
        spark.sql(
            "VALUES ('superb', 'positive'), (NULL, 'positive') AS rows(title, label)"
        )
    )
    titles = spark.sql("VALUES ('superb'), (NULL) AS rows(title)")
    assert (
        column(title_tone.classify_titles(titles, model), "predicted")
        == ["positive"] * 2
    )


def test_title_classifier_weights_are_stable_with_one_extra_example(spark):
    def fit_term_polarities(num_examples: int) -> dict[str, float]:
        examples = spark.range(num_examples).selectExpr(
            "IF(id % 2 = 0, 'superb', 'awful') AS title",
            "IF(id % 2 = 0, 'positive', 'negative') AS label",
        )
        model = title_tone.train_sentiment_model(examples)
        return dict(
            model.selectExpr("word", "value.positive - value.negative").collect()
        )

    before = fit_term_polarities(1000)
    after = fit_term_polarities(1001)
    assert before["superb"] > 0 > before["awful"] and after == pytest.approx(
        before, abs=0.01
    )


def test_next_day_direction_beats_chance_on_held_out_days(spark, sample_dir, warehouse):
    predictions = learning.predict_next_day_direction(
        spark, sample_dir, warehouse.root
    ).collect()
    up_probs, down_probs = (
        np.array([row.probability for row in predictions if row.went_up == up])
        for up in (True, False)
    )
    auc = (up_probs[:, None] > down_probs).mean()
    (report,) = warehouse.report("next_day_direction").read().collect()
    assert auc > 0.6 and report.roc_area == pytest.approx(auc, abs=0.01)
    assert LogisticRegressionModel.load(report.model_path).numFeatures == len(
        direction.FEATURES
    )


def test_direction_features_have_no_lookahead_bias(spark, awkward_dir):
    panel = markets.sentiment_price_panel(spark, awkward_dir)
    is_future = F.col("trade_date") > "2023-11-20"
    perturbed = panel.withColumns(
        {
            name: F.when(is_future, 0.5).otherwise(F.col(name))
            for name in ("compound", "daily_return")
        }
        | {"next_return": -F.col("next_return"), "upvotes": F.lit(0)}
    )
    before, after = (
        direction.build_direction_examples(df)
        .where(~is_future)
        .select("ticker", "trade_date", "features")
        .collect()
        for df in (panel, perturbed)
    )
    assert before and sorted(before) == sorted(after)


def test_segments_converge_with_low_inertia(spark, sample_dir, warehouse):
    rows = learning.ticker_segments(spark, sample_dir, warehouse.root).collect()
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row.segment for row in rows])
    centroids = np.array(
        warehouse.table("segment_means")
        .read()
        .orderBy("segment")
        .select(*segments.FEATURES)
        .collect()
    )
    distances = (((points[:, None] - centroids) / points.std(axis=0)) ** 2).sum(axis=2)
    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).all()
    assert distances.min(axis=1).sum() <= 0.6 * points.size


@pytest.mark.parametrize(
    ("tones", "expected"),
    [([0.1] * 3, 1), ([0.1, 0.1, 0.9], 2), ([0.0] * 20 + [1e-4, 2e-4, 0.5, 1.0], 5)],
)
def test_segment_count_matches_distinct_profile_count(spark, tones, expected):
    profiles = spark.createDataFrame(
        [(1.0, tone, 0.3) for tone in tones], segments.FEATURES
    )
    assert len(set(column(segments.assign_segments(profiles), "segment"))) == expected


def test_word_weights_minimize_ridge_loss(spark):
    rng = random.Random(1)
    vocabulary = ["up", "down", "moon", "crash", "hold", "Été"]
    titles = [
        " ".join(
            ["stock", *rng.choices(vocabulary, k=rng.randrange(4)), "rare" * (i < 5)]
        )
        for i in range(300)
    ]
    scores = np.array(
        [
            round(
                0.4 * ("up" in title) - 0.5 * ("crash" in title) + rng.uniform(0, 0.2),
                4,
            )
            for title in titles
        ]
    )
    rows = [
        scored(str(i), title=title, compound=scores[i])
        for i, title in enumerate(titles)
    ]
    superseded = [scored("0", saved="2023-12-01", title="up", compound=-1.0)] * 30
    fitted = word_weights.fit_word_weights(
        make_df(spark, "scored_posts", rows + superseded)
    ).collect()

    design = np.array(
        [
            [row.word in re.findall(r"\w+", title.lower()) for row in fitted]
            for title in titles
        ],
        dtype=float,
    )
    optimal_weights = np.linalg.solve(
        design.T @ design / len(titles) + 0.001 * np.eye(len(fitted)),
        design.T @ scores / len(titles),
    )
    optimal_loss, fitted_loss = (
        ((scores - design @ weights) ** 2).mean() + 0.001 * weights @ weights
        for weights in (optimal_weights, np.array([row.weight for row in fitted]))
    )
    assert {row.word for row in fitted} == {"stock", *map(str.lower, vocabulary)}
    assert [row.posts for row in fitted] == design.sum(axis=0).tolist()
    assert fitted_loss <= 1.002 * optimal_loss


def test_word_weights_minimize_ridge_loss_on_sample_data(spark, sample_dir):
    fitted = learning.learn_word_valences(spark, sample_dir).collect()
    posts = fetch_sql_rows(
        sample_dir,
        r"""SELECT regexp_extract_all(lower(title), '\pL+'), compound FROM scored_posts
            QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY (saved_dt_utc, compound, title) DESC) = 1""",
    )
    design = np.array(
        [[row.word in words for row in fitted] for words, _ in posts], dtype=float
    )
    scores = np.array([compound for _, compound in posts])
    optimal_weights = np.linalg.solve(
        design.T @ design + 0.001 * len(posts) * np.eye(len(fitted)), design.T @ scores
    )
    optimal_loss, fitted_loss = (
        ((scores - design @ weights) ** 2).mean() + 0.001 * weights @ weights
        for weights in (optimal_weights, np.array([row.weight for row in fitted]))
    )
    assert len(fitted) > 20 and fitted_loss <= 1.005 * optimal_loss


def test_lexicon_expansion_matches_sql_without_broadcasts(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(dictionary, "MAX_BROADCAST_WORDS", 0)
    assert_matches_sql(
        learning.expand_lexicon(spark, awkward_dir),
        awkward_dir,
        learning_sql.EXPAND_LEXICON,
    )


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(2)
    true_topics = {
        "SHIP": ("port cargo vessel route dock crew hull tide".split(), 0.5),
        "CHIP": ("wafer fab node die chip mask etch gate".split(), -0.5),
    }
    rows = [
        ([ticker], rng.sample(terms, 3), score)
        for ticker, (terms, score) in true_topics.items()
        for _ in range(150)
    ]
    posts = spark.createDataFrame(
        [*rows, *[(["MUTE"], [], None)] * 200],
        "tickers array<string>, terms array<string>, compound double",
    )
    ticker_topics = topics.extract_ticker_topics(posts, topics=2).collect()
    for ticker, (terms, score) in true_topics.items():
        top_topic = max(
            (row for row in ticker_topics if row.ticker == ticker),
            key=lambda row: row.share,
        )
        assert set(top_topic.keywords.split()) == set(terms)
        assert top_topic.share > 0.8 and top_topic.compound == pytest.approx(score)
    assert [
        (row.share, row.compound) for row in ticker_topics if row.ticker == "MUTE"
    ] == [(0.5, None)] * 2


def test_topic_model_recovers_rare_term_topic_in_large_vocabulary(spark):
    rng = random.Random(5)
    common_terms = [f"common{i}" for i in range(10_500)]
    rare_terms = [f"rare{i}" for i in range(1000)]
    rows = []
    for ticker, terms in [("RARE", rare_terms)] * 6 + [("REST", common_terms)] * 7:
        rng.shuffle(terms)
        rows += [
            ([ticker], terms[start : start + 500], 0.0)
            for start in range(0, len(terms), 500)
        ]
    posts = spark.createDataFrame(
        rows, "tickers array<string>, terms array<string>, compound double"
    )
    top_topic = (
        topics.extract_ticker_topics(posts, topics=4)
        .where("ticker = 'RARE'")
        .orderBy(F.desc("share"))
        .first()
    )
    assert top_topic.share > 0.8 and set(top_topic.keywords.split()) <= set(rare_terms)


def test_topics_cover_every_mentioned_ticker_on_sample_data(spark, sample_dir):
    ticker_topics = learning.post_topics(spark, sample_dir).toPandas()
    mentions = dict(
        fetch_sql_rows(
            sample_dir,
            f"SELECT ticker, count(*) FROM ({searches_sql.TICKER_MENTIONS}) GROUP BY 1",
        )
    )
    totals = ticker_topics.groupby("ticker")[["share", "posts"]].sum()
    assert totals["share"].to_dict() == pytest.approx(dict.fromkeys(mentions, 1.0))
    assert totals["posts"].sum() == pytest.approx(sum(mentions.values()), rel=0.02)
    assert (
        ticker_topics["keywords"].nunique() == 8
        and ticker_topics["compound"].dropna().between(-1, 1).all()
    )


def test_words_with_similar_contexts_are_nearest_neighbours(spark):
    rng = random.Random(3)
    contexts = [
        (["acme", "anvilco"], ["buy", "hold"], ["share", "call"]),
        (["rain", "snow"], ["heavy", "cold"], ["fall", "melt"]),
    ]
    texts = [
        ([rng.choice(before), rng.choice(subjects), rng.choice(after)],)
        for subjects, before, after in contexts
        for _ in range(100)
    ]
    vectors = word_vectors.train_word_vectors(
        spark.createDataFrame(
            [*texts, ([],), (None,), (["once", "only"],)], "terms array<string>"
        )
    )
    nearest = dict(
        word_vectors.find_nearest_words(vectors, limit=1)
        .select("word", "neighbour")
        .collect()
    )
    assert (nearest["acme"], nearest["snow"], nearest["buy"]) == (
        "anvilco",
        "rain",
        "hold",
    )
    assert "once" in nearest


def test_nearest_words_across_buckets_match_brute_force(spark):
    matrix = np.random.default_rng(4).normal(size=(40, 6))
    vectors = spark.createDataFrame(
        [(str(word), row.tolist()) for word, row in enumerate(matrix)],
        "word string, vector array<float>",
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = [
        (str(word), rank, str(order[rank]))
        for word, order in enumerate(np.argsort(-unit_vectors @ unit_vectors.T))
        for rank in (1, 2, 3)
    ]
    nearest = word_vectors.find_nearest_words(vectors, limit=3, bucket_words=10)
    assert_same_rows(nearest.drop("similarity").collect(), expected)


@pytest.mark.parametrize("centre", [0, 30], ids=["scattered", "crowded"])
def test_nearest_words_are_exact_with_many_buckets(spark, centre):
    matrix = (
        np.random.default_rng(5)
        .normal(centre, size=(400, 64))
        .astype("float32")
        .astype("float64")
    )
    vectors = spark.createDataFrame(
        [(f"{word:03}", row.tolist()) for word, row in enumerate(matrix)],
        "word string, vector array<float>",
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = [
        (f"{word:03}", rank, f"{order[rank]:03}")
        for word, order in enumerate(
            np.argsort(-(unit_vectors @ unit_vectors.T).round(9), kind="stable")
        )
        for rank in range(1, 6)
    ]
    assert_same_rows(
        word_vectors.find_nearest_words(vectors, bucket_words=40)
        .drop("similarity")
        .collect(),
        expected,
    )


@pytest.mark.parametrize("size", [0, 1, 3, 40])
def test_similarity_ties_break_alphabetically_for_any_vocabulary_size(spark, size):
    names = [f"{word:02}" for word in range(size)]
    vectors = spark.createDataFrame(
        [(name, [1.0, 2.0]) for name in names], "word string, vector array<float>"
    )
    expected = [
        (name, rank, other, 1.0)
        for name in names
        for rank, other in enumerate(sorted(set(names) - {name})[:5], 1)
    ]
    assert_same_rows(
        word_vectors.find_nearest_words(vectors, bucket_words=8).collect(), expected
    )


def test_similar_words_have_high_recall_on_sample_data(spark, sample_dir):
    posts = get_latest_fetches(read_input(spark, sample_dir, "raw_posts"))
    vectors = word_vectors.train_word_vectors(
        with_terms(posts, read_word_tables(spark, sample_dir).normal_forms)
    ).collect()
    matrix = np.array([row.vector for row in vectors])
    unit_vectors = matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30
    )
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    fifth_best = np.sort(cosines, axis=1)[:, -5]
    index = {row.word: i for i, row in enumerate(vectors)}
    pairs = [
        (index[row.word], index[row.neighbour])
        for row in learning.similar_words(spark, sample_dir).collect()
    ]
    recall = sum(
        cosines[word, neighbour] >= fifth_best[word] - 1e-6 for word, neighbour in pairs
    ) / (5 * len(vectors))
    assert recall >= 0.95


def test_lemmatization_disambiguates_by_part_of_speech(spark):
    pairs = "leaves:leaf leaves:leave leaving:leave saw:see saw:saw seeing:see chips:chip moved:move".split()
    lemmas = make_df(
        spark,
        "lemmas",
        [dict(zip(("word", "lemma"), pair.split(":"))) for pair in pairs],
    )
    expected = {
        "The leaves fall, and she leaves.": "the leaf fall and she leave",
        "I saw a saw": "i see a saw",
        "green chips": "green chip",
        "Acme moved early": "acme move early",
        "green leaves": "green leaf",
        "Acme leaves early": "acme leave early",
        "": "",
        None: None,
    }
    texts = make_df(
        spark, "raw_posts", [{"title": text} for text in expected]
    ).selectExpr("title", "title AS text")
    assert (
        dict(
            lemma_choice.lemmatize_by_context(texts, lemmas)
            .select("title", "lemmas")
            .collect()
        )
        == expected
    )


def test_lemmatization_picks_valid_candidates_on_sample_data(spark, sample_dir):
    candidates = dict(
        fetch_sql_rows(
            sample_dir,
            "SELECT word, list(lemma) FROM lemmas WHERE lemma <> '-PRON-' GROUP BY 1",
        )
    )
    latest_titles_sql = (
        "SELECT id, arg_max_null(title, fetched_at) AS title FROM raw_posts GROUP BY 1"
    )
    titles = dict(
        fetch_sql_rows(
            sample_dir,
            f"FROM ({latest_titles_sql}) WHERE regexp_full_match(title, '[A-Za-z ]+')",
        )
    )
    lemmatized = (
        learning.lemmatize_in_context(spark, sample_dir)
        .where("part = 'title'")
        .collect()
    )
    pairs = [
        pair
        for row in lemmatized
        if row.post_id in titles
        for pair in zip(
            titles[row.post_id].lower().split(), row.lemmas.split(), strict=True
        )
    ]
    assert all(lemma in candidates.get(word, [word]) for word, lemma in pairs)
    assert sum(word != lemma for word, lemma in pairs) > 100


def test_reply_lemmatization_disambiguates_by_previous_word_on_sample_data(
    spark, sample_dir
):
    ambiguous_sql = """SELECT word, [min(lemma) FILTER (pos = 'noun'), min(lemma) FILTER (pos = 'verb')] AS lemmas
              FROM word_forms GROUP BY word HAVING lemmas[1] <> lemmas[2]"""
    cues_sql = """SELECT word, bool_and(pos = 'pronoun') FROM word_forms GROUP BY word
              HAVING bool_and(pos = 'pronoun') OR bool_and(pos = 'determiner')"""
    replies_sql = "SELECT reply_id, lower(body) FROM post_replies WHERE regexp_full_match(body, '[A-Za-z .]+')"
    candidates, is_verb_cue, bodies = (
        dict(fetch_sql_rows(sample_dir, sql))
        for sql in (ambiguous_sql, cues_sql, replies_sql)
    )
    is_correct = []
    for row in learning.lemmatize_replies(spark, sample_dir).collect():
        words = bodies.get(row.reply_id, "").split()
        for prev_word, word, lemma in zip(
            [None, *words], words, (row.lemmas or "").split()
        ):
            if prev_word in is_verb_cue and word in candidates:
                is_correct.append(lemma == candidates[word][is_verb_cue[prev_word]])
    assert len(is_correct) > 100 and sum(is_correct) >= 0.95 * len(is_correct)
