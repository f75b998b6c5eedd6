"""Disambiguate the lemma of a word form such as "leaves" by whether it is used as a verb.

No tagged corpus is needed. Verb lemmas are inferred from the lemma table, since only verbs have -ing or -ed forms.
Unambiguous forms in the posts serve as training examples for a naive Bayes classifier, which labels each ambiguous
form as a verb or noun from its two neighbouring tokens.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import extract_matches
from tickertone.operators.dictionary import LookupTable
from tickertone.operators.normalize import URL_PATTERN
from tickertone.operators.words import PRONOUN_LEMMA
from tickertone.session import materialize, materialize_and_measure

# Words that typically precede a verb or a noun. They act as priors, so that results are sensible on a small corpus.
VERB_CUES = "i you he she it we they who never to will would can could should must has have had".split()
NOUN_CUES = "a an the my your his its our their some many few these those of".split()
_CUE_LOG_ODDS = 3.0

# Matches words and clause-ending punctuation.
_TOKEN_PATTERN = r"\p{L}+(?:['’]\p{L}+)?|[.,;:!?\n]"


def readings(lemmas: DataFrame) -> DataFrame:
    """Return each ``word`` with its candidate ``verb`` and ``noun`` lemmas, null where there is none."""
    entries = lemmas.filter(F.col("lemma") != PRONOUN_LEMMA)
    is_inflected = F.col("word") != F.col("lemma")
    conjugated = entries.filter(is_inflected & F.col("word").rlike(r"(?:ing|ed)\z"))
    verbs = conjugated.select("lemma", F.lit(True).alias("conjugates"))
    is_verb = is_inflected & F.col("conjugates").isNotNull()
    return (
        entries.join(verbs.distinct(), "lemma", "left")
        .groupBy("word")
        .agg(
            F.min(F.when(is_verb, F.col("lemma"))).alias("verb"),
            F.min(F.when(~is_verb, F.col("lemma"))).alias("noun"),
        )
    )


def get_pos_tagged_readings(word_forms: DataFrame) -> DataFrame:
    """Return candidate lemmas like :func:`readings`, using the dictionary's part-of-speech column ``pos``."""
    lemmas = (
        F.min(F.when(F.col("pos") == pos, F.col("lemma"))).alias(pos)
        for pos in ("verb", "noun")
    )
    return word_forms.groupBy("word").agg(*lemmas, F.min("lemma").alias("other"))


def lemmatize_by_context(
    texts: DataFrame, lemmas: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Replace a text column with its ``lemmas`` and counts of ``ambiguous`` forms and of those resolved as ``verbs``.

    If the ``lemmas`` table has a ``pos`` column, it is used to identify verbs.
    """
    candidates = (
        get_pos_tagged_readings(lemmas)
        if "pos" in lemmas.columns
        else readings(lemmas).withColumn("other", F.col("noun"))
    )
    lemma_lookup = LookupTable(
        candidates.select("word", F.struct("verb", "noun", "other").alias("value"))
    )
    tokens = extract_matches(
        F.lower(F.regexp_replace(text_col, URL_PATTERN, " ")), _TOKEN_PATTERN
    )
    tokenized = materialize(texts.withColumn("tokens", tokens).drop(text_col))
    with_context = lemma_lookup.look_up(tokenized, readings="tokens").selectExpr(
        "*",
        "transform(tokens, (_, place) -> concat('after ', coalesce(get(tokens, place - 1), '.'))) AS left",
        "transform(tokens, (_, place) -> concat('before ', coalesce(get(tokens, place + 1), '.'))) AS right",
    )
    log_odds_lookup = LookupTable(_compute_verb_log_odds(with_context))
    scored = log_odds_lookup.look_up(with_context, left="left", right="right")
    is_ambiguous = "reading.verb IS NOT NULL AND reading.noun IS NOT NULL"
    is_verb = "coalesce(left[place], 0D) + coalesce(right[place], 0D) > 0"
    lemma = f"coalesce(IF({is_verb}, reading.verb, NULL), reading.noun, reading.verb, reading.other, tokens[place])"
    words = rf"filter(transform(readings, (reading, place) -> {lemma}), word -> word RLIKE r'\p{{L}}')"
    return scored.selectExpr(
        "* EXCEPT (tokens, readings, left, right)",
        f"array_join({words}, ' ') AS lemmas",
        f"array_size(filter(readings, reading -> {is_ambiguous})) AS ambiguous",
        f"array_size(filter(readings, (reading, place) -> {is_ambiguous} AND {is_verb})) AS verbs",
    )


def _compute_verb_log_odds(with_context: DataFrame) -> DataFrame:
    """Compute the verb-versus-noun log-odds of each context."""
    # Exclude verb forms ending in -s from training, since they may be plural nouns, as in "the reports".
    examples = with_context.selectExpr(
        "inline(arrays_zip(tokens, readings, left, right))"
    ).selectExpr(
        "explode(array(left, right)) AS word",
        "readings.noun IS NULL AND readings.verb IS NOT NULL AND NOT endswith(tokens, 's') AS is_verb",
        "readings.verb IS NULL AND readings.noun IS NOT NULL AS is_noun",
    )
    counts, totals = materialize_and_measure(
        examples.filter("is_verb OR is_noun")
        .groupBy("word")
        .agg(
            F.count_if("is_verb").alias("verbs"), F.count_if("is_noun").alias("nouns")
        ),
        verbs=F.sum("verbs"),
        nouns=F.sum("nouns"),
    )
    verb_total = (totals["verbs"] or 0) + 1
    noun_total = (totals["nouns"] or 0) + 1
    smoothing = 1 / (verb_total + noun_total)
    odds = (F.col("verbs") / verb_total + smoothing) / (
        F.col("nouns") / noun_total + smoothing
    )
    log_odds = counts.select("word", F.ln(odds).alias("value"))
    cues = [
        (f"after {cue}", _CUE_LOG_ODDS if cue in VERB_CUES else -_CUE_LOG_ODDS)
        for cue in VERB_CUES + NOUN_CUES
    ]
    priors = with_context.sparkSession.sql(
        f"VALUES {', '.join(map(str, cues))} AS cues(word, value)"
    )
    return (
        log_odds.unionByName(priors).groupBy("word").agg(F.sum("value").alias("value"))
    )
