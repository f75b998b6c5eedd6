"""Column expressions for tickers and post text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions import ColumnOrName

# Alphanumeric token with an optional share class suffix, so QVR.B is a single token and does not match QVR.
SEARCH_TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:\.\p{L}(?![\p{L}\p{N}_]))?"


def normalize_ticker(ticker: ColumnOrName) -> Column:
    """Trim and uppercase a ticker for comparison."""
    return F.upper(F.trim(ticker))


def extract_matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract all matches of a regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def post_text() -> Column:
    """Concatenate the title and body of a raw post, skipping nulls."""
    return F.concat_ws(" ", "title", "selftext")


def tokenize_for_search(text: ColumnOrName) -> Column:
    """Split text into uppercase tokens for ticker matching."""
    return extract_matches(F.upper(text), SEARCH_TOKEN_PATTERN)


def lowercase_elements(words: ColumnOrName) -> Column:
    """Lowercase every element of an array."""
    return F.transform(words, lambda word: F.lower(word))


def extract_alpha_tokens(text: ColumnOrName) -> Column:
    """Extract alphabetic tokens in order and lowercase them."""
    return lowercase_elements(extract_matches(text, r"\p{L}+"))


def count_occurrences(values: ColumnOrName, value: Column) -> Column:
    """Count the occurrences of ``value`` in an array."""
    return F.array_size(values) - F.array_size(F.array_remove(values, value))


def strip_ticker(title: ColumnOrName, ticker: ColumnOrName) -> Column:
    """Remove all case-sensitive matches of the ticker, including inside words. Dots are matched literally."""
    return F.replace(title, ticker, F.lit(""))


def collapse_newlines(text: ColumnOrName) -> Column:
    """Replace each sequence of newlines with a single space."""
    return F.regexp_replace(text, "\n+", " ")
