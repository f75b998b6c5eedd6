"""Detect credentials in text with regexes and randomness tests, in a single pass with no shuffle or Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.frames import text_or_empty
from tickertone.llm.randomness import (
    max_randomness_p_value,
    let,
    filter_random_candidates,
)

# Maps each kind to (regex, capture group of the secret, minimum secret length). The group must end the match.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)


def find_secrets(
    docs: DataFrame,
    min_random_length: int = 20,
    false_dismissal_rate: float = 0.01,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``, an array with the ``start``, ``end`` and ``kind`` of every secret in the full ``text``.

    Offsets are zero-based code point indices with an exclusive end. Spans are sorted by start, then by kind in
    ``SECRET_KINDS`` order, and spans of different kinds may overlap. Every ``SECRET_PATTERNS`` match is reported. Any
    other token of at least ``min_random_length`` base64 characters is reported as ``random`` unless the tests in
    :mod:`~tickertone.llm.randomness` dismiss the full token, its parts and its separator-free variants. The
    multiple-testing correction is applied per document.

    An assignment's span covers its value or, with ``whole_matches``, everything from its name to the end of its value.
    In both cases the minimum length applies to the value.

    Null and empty texts have no spans. Rows are scanned independently, so duplicates and null ids are preserved, and
    empty input gives empty output. All columns are kept, but an existing ``secrets`` is replaced.
    """
    if min_random_length < 2 or not 0 < false_dismissal_rate < 1:
        raise ValueError(
            "min_random_length must be at least 2, and false_dismissal_rate between 0 and 1"
        )
    text = text_or_empty()
    pattern_spans = [
        _find_match_spans(text, kind, *rule, whole_matches)
        for kind, rule in SECRET_PATTERNS.items()
    ]
    candidates = _find_match_spans(
        text,
        RANDOM_KIND,
        f"[A-Za-z0-9+/_-]{{{min_random_length},}}",
        0,
        min_random_length,
    )
    scored = F.transform(
        candidates,
        lambda span: span.withField(
            "p", max_randomness_p_value(span["value"], min_random_length)
        ),
    )
    spans = F.array_sort(
        F.concat(*pattern_spans, filter_random_candidates(scored, false_dismissal_rate))
    )

    def deduplicate_spans(sorted_spans: Column) -> Column:
        def should_report(span: Column, i: Column) -> Column:
            is_covered = F.coalesce(
                F.get(sorted_spans, i - 1)["end"] >= span["end"], F.lit(False)
            )
            return (span["kind"] != RANDOM_KIND) | ~is_covered

        return F.transform(
            F.filter(sorted_spans, should_report),
            lambda span: span.dropFields("order", "value", "p"),
        )

    return docs.withColumn("secrets", let(spans, deduplicate_spans))


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    group: int,
    min_length: int,
    whole_matches: bool = False,
) -> Column:
    """Return spans of the leftmost non-overlapping matches, with offsets from prefix sums of match and gap lengths."""

    def build_span(match: Column, end: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        return F.struct(
            (end - F.length(match if whole_matches else value)).alias("start"),
            F.lit(SECRET_KINDS.index(kind)).alias("order"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            value.alias("value"),
            F.lit(None).cast("double").alias("p"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(
            F.split(F.when(F.size(matches) > 0, text).otherwise(""), pattern),
            1,
            F.size(matches),
        )
        end_offsets = let(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            _prefix_sums,
        )
        return F.zip_with(matches, end_offsets, build_span)

    spans = let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
    return F.filter(spans, lambda span: F.length(span["value"]) >= min_length)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with doubling strides to avoid quadratic time on texts with many matches."""
    exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers) + 1)).cast("int"))
    strides = F.transform(
        exponents, lambda exponent: F.call_function("shiftleft", F.lit(1), exponent)
    )

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(strides, numbers, add_shifted)
