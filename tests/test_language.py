import pytest
from pyspark.sql import functions as F

from tests.builders import LEMMAS, STOP_WORDS, column, make_df, make_titles_df
from tests.comparing import assert_matches_sql
from tickertone.operators import dictionary
from tickertone.operators.normalize import (
    filter_tokens,
    lemmatize_tokens,
    normalize_text,
    tokenize_text,
)
from tickertone.operators.words import (
    load_default_stop_words,
    build_lemma_dictionary,
    build_normal_form_dictionary,
    build_stop_word_set,
)
from tickertone.plans import monitoring, monitoring_sql, searches, searches_sql

SCORED_TITLES = {
    "ACME earnings are good": (0, 0.5, 0.5, 0.4588),
    "ACME earnings are very good!": (0, 0.527, 0.473, 0.5551),
    "ACME is not good": (0.453, 0.547, 0, -0.357),
    "I LOVE my $ACME!!!!!": (0, 0.253, 0.747, 0.7846),
    "ACME was good but guidance is terrible": (0.44, 0.4, 0.16, -0.6705),
    "Is acme a bad buy??": (0.563, 0.437, 0, -0.594),
    "ACME isn't really bad": (0, 0.494, 0.506, 0.4708),
    "ACME reports Q2 results on Monday": (0, 1, 0, 0),
    "ALL GOOD": (0, 0.25, 0.75, 0.4588),
    "great terrible!!": (0.5, 0, 0.5, 0),
    "": (0, 0, 0, 0),
    "a ! ?": (0, 0, 0, 0),
    None: (None, None, None, None),
}

NORMALIZED_TEXTS = {
    "Bought 100 shares of ACME :)": "buy share acme",
    "It isn't Theirs, Q2!": "theirs",
    "on MONDAY see https://example.com/gains, gains": "Monday see gain",
    "the of 123": "",
    "": "",
    None: None,
}


def normalize_texts(spark, texts, normal_forms):
    df = make_titles_df(spark, texts).withColumn("cleaned", F.col("title"))
    return dict(normalize_text(df, normal_forms, ["cleaned"]).collect())


def test_normalize_text_matches_expected_output(spark, words):
    assert (
        normalize_texts(spark, NORMALIZED_TEXTS, words.normal_forms) == NORMALIZED_TEXTS
    )


def test_tokenize_filter_lemmatize_matches_normalize_text(spark):
    tokens = tokenize_text(
        make_titles_df(spark, NORMALIZED_TEXTS).withColumn("words", F.col("title")),
        "words",
    )
    filtered_tokens = filter_tokens(
        tokens, "words", build_stop_word_set(make_df(spark, "stop_words", STOP_WORDS))
    )
    lemmas = lemmatize_tokens(
        filtered_tokens,
        "words",
        build_lemma_dictionary(make_df(spark, "lemmas", LEMMAS)),
    )
    assert (
        dict(lemmas.select("title", F.array_join("words", " ")).collect())
        == NORMALIZED_TEXTS
    )


def test_normalization_supports_default_stop_words(spark):
    normal_forms = build_normal_form_dictionary(
        load_default_stop_words(spark), make_df(spark, "lemmas", LEMMAS)
    )
    assert normalize_texts(spark, ["These are our shares"], normal_forms) == {
        "These are our shares": "share"
    }


@pytest.mark.parametrize(
    "lowered",
    [(), ("MAX_CONSTANT_BYTES",), ("MAX_CONSTANT_WORDS", "MAX_BROADCAST_WORDS")],
)
def test_word_set_matches_exactly_with_every_lookup_strategy(
    spark, monkeypatch, lowered
):
    for threshold_name in lowered:
        monkeypatch.setattr(dictionary, threshold_name, 0)
    vocabulary = ["it's", "back\\slash", "${spark.master}", "a b\n", "🚀", "", "QRS.B"]
    texts = spark.createDataFrame(
        [(1, [*vocabulary, "its", None]), (2, []), (3, None)],
        "id int, words array<string>",
    )
    matches = dictionary.WordSet(make_titles_df(spark, vocabulary * 2)).look_up(
        texts, found="words"
    )
    assert dict(matches.select("id", "found").collect()) == {
        1: [*vocabulary, None, None],
        2: [],
        3: None,
    }


@pytest.mark.parametrize("bound", ["MAX_BROADCAST_WORDS", "MAX_BROADCAST_BYTES"])
def test_table_exceeding_either_threshold_is_not_broadcast(spark, monkeypatch, bound):
    monkeypatch.setattr(dictionary, bound, 2)
    assert not build_lemma_dictionary(make_df(spark, "lemmas", LEMMAS)).load()


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (monitoring.monitor_watchlist, monitoring_sql.MONITOR_WATCHLIST),
        (searches.company_name_mentions, searches_sql.COMPANY_NAME_MENTIONS),
    ],
    ids=["monitor", "company names"],
)
def test_dictionary_join_fallback_matches_sql(
    spark, awkward_dir, monkeypatch, plan, sql
):
    monkeypatch.setattr(dictionary, "MAX_CONSTANT_WORDS", 0)
    monkeypatch.setattr(dictionary, "MAX_BROADCAST_WORDS", 0)
    assert_matches_sql(plan(spark, awkward_dir), awkward_dir, sql)
