"""Lookup tables for text normalisation and sentiment scoring. Entries are matched exactly as stored."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators.dictionary import LookupTable, WordSet
from tickertone.session import run_in_parallel

Result = TypeVar("Result")

# Placeholder lemma for pronouns, which are not lemmatised.
PRONOUN_LEMMA = "-PRON-"

LEXICON_KINDS = ("valence", "booster", "negator")


def get_valences(lexicon: DataFrame) -> DataFrame:
    """Return ``word`` and ``weight`` for the valence entries, keeping the maximum weight for duplicate words."""
    return (
        lexicon.filter(F.col("kind") == "valence")
        .groupBy("word")
        .agg(F.max("weight").alias("weight"))
    )


def base_forms(lemmas: DataFrame) -> DataFrame:
    """Return each ``word`` with its lexicographically smallest ``lemma``, excluding pronouns."""
    return (
        lemmas.groupBy("word")
        .agg(F.expr("min(lemma) AS lemma"))
        .filter(f"lemma != '{PRONOUN_LEMMA}'")
    )


def load_default_stop_words(
    spark: SparkSession, language: str = "english"
) -> DataFrame:
    """Load Spark's default stop words as a DataFrame, for callers without a custom list."""
    return spark.createDataFrame(
        [(word,) for word in StopWordsRemover.loadDefaultStopWords(language)],
        "word string",
    )


def build_lexicon_dictionary(lexicon: DataFrame) -> LookupTable:
    """Map each word to its valence, booster and negator weights, with null for any kind that has no entry."""
    weights = ", ".join(
        f"max(weight) FILTER (WHERE kind = '{kind}') AS {kind}"
        for kind in LEXICON_KINDS
    )
    return LookupTable(
        lexicon.groupBy("word").agg(F.expr(f"struct({weights}) AS value"))
    )


def build_stop_word_set(stop_words: DataFrame) -> WordSet:
    """Build the set of stop words for token lookups."""
    return WordSet(stop_words.select("word"))


def build_lemma_dictionary(lemmas: DataFrame) -> LookupTable:
    """Map each inflected form to its lemma."""
    return LookupTable(base_forms(lemmas).withColumnRenamed("lemma", "value"))


def build_normal_form_dictionary(
    stop_words: DataFrame, lemmas: DataFrame
) -> LookupTable:
    """Map stop words to the empty string and all other inflected forms to their lemmas."""
    # The empty string sorts before every lemma, so a stop word is dropped even if it also has a lemma.
    entries = lemmas.selectExpr("word", "lemma").unionByName(
        stop_words.selectExpr("word", "'' AS lemma")
    )
    return build_lemma_dictionary(entries.filter("word != ''"))


@dataclass(frozen=True)
class Words:
    """Lookup tables for a run. Each is loaded lazily and then reused."""

    lexicon: LookupTable
    normal_forms: LookupTable

    @classmethod
    def from_tables(
        cls, lexicon: DataFrame, stop_words: DataFrame, lemmas: DataFrame
    ) -> "Words":
        """Build the lookup tables from the lexicon, stop word and lemma DataFrames."""
        return cls(
            build_lexicon_dictionary(lexicon),
            build_normal_form_dictionary(stop_words, lemmas),
        )

    def load_during(self, func: Callable[[], Result]) -> Result:
        """Call ``func`` while loading the lookup tables concurrently, and return its result."""
        return run_in_parallel(
            self.lexicon.spark, func, self.lexicon.load, self.normal_forms.load
        )[0]
