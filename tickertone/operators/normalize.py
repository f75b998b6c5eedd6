"""Text normalisation: lemmatise text and remove stop words, punctuation, numbers and URLs.

Each step replaces one column in place and preserves nulls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions import ColumnOrName
from tickertone.functions.text import lowercase_elements, extract_matches
from tickertone.operators.dictionary import LookupTable

URL_PATTERN = r"https?://\S+"

# English contraction suffixes, with a straight or a curly apostrophe.
CONTRACTION_SUFFIX_PATTERN = r"(?i)(?:n['’]t|['’](?:s|m|d|re|ve|ll))(?![\p{L}\p{N}_])"


def tokenize_text(df: DataFrame, column: str) -> DataFrame:
    """Split a text column into alphanumeric tokens after removing URLs and contraction suffixes."""
    return df.withColumn(
        column, extract_matches(_strip_urls_and_contractions(column), r"[\p{L}\p{N}]+")
    )


def filter_tokens(df: DataFrame, column: str, stop_words: LookupTable) -> DataFrame:
    """Keep only alphabetic tokens, lowercase them and remove stop words."""
    words = F.filter(column, lambda token: token.rlike(r"^\p{L}+\z"))
    return stop_words.drop_listed(
        df.withColumn(column, lowercase_elements(words)), column
    )


def lemmatize_tokens(df: DataFrame, column: str, lemmas: LookupTable) -> DataFrame:
    """Replace each token with its lemma, taken verbatim from the lookup table, or else lowercase it."""
    return lemmas.replace_listed(
        df.withColumn(column, lowercase_elements(column)), column
    )


def normalize_text(
    df: DataFrame,
    normal_forms: LookupTable,
    columns: Sequence[str] = ("title_cleaned", "text_cleaned"),
) -> DataFrame:
    """Tokenise, filter and lemmatise text columns in one step, then join the remaining tokens in order with spaces."""
    return normal_forms.translate(
        df, {column: extract_alpha_words(column) for column in columns}
    )


def extract_alpha_words(text: ColumnOrName) -> Column:
    """Return the lowercased alphabetic tokens of a text, separated by one or more spaces."""
    alpha_or_empty = extract_matches(
        _strip_urls_and_contractions(text), r"(\p{L}++)(?!\p{N})|[\p{L}\p{N}]+", 1
    )
    return F.lower(F.array_join(alpha_or_empty, " "))


def _strip_urls_and_contractions(text: ColumnOrName) -> Column:
    return F.regexp_replace(
        F.regexp_replace(text, URL_PATTERN, " "), CONTRACTION_SUFFIX_PATTERN, " "
    )
