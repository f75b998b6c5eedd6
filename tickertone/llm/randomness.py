"""Statistical randomness tests for tokens, implemented as column expressions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_ALPHANUMERIC = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Detection pattern and alphabet for each encoding; the first match is used. Single-case tokens without digits are
# more often words than keys, so they are tested against the mixed-case alphabet.
ENCODINGS = {
    "hex": (r"[0-9a-f]+", string.digits + "abcdef"),
    "upper hex": (r"[0-9A-F]+", string.digits + "ABCDEF"),
    "base32": (r"[A-Z]*[2-7][A-Z2-7]*", "234567" + string.ascii_uppercase),
    "base36": (r"[a-z]*[0-9][0-9a-z]*", string.digits + string.ascii_lowercase),
    "upper base36": (r"[A-Z]*[0-9][0-9A-Z]*", string.digits + string.ascii_uppercase),
    "base62": (r"[0-9A-Za-z]+", _ALPHANUMERIC),
    "base64": (r"[0-9A-Za-z+/]+", _ALPHANUMERIC + "+/"),
}

_RUNS_TEST_CLASSES = (
    string.digits,
    string.ascii_uppercase,
    string.ascii_lowercase,
    "+/",
)
_POOLED_BINS = (
    string.digits + "+/",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
)

_SEPARATORS = "+/_-"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly or in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def randomness_p_value(token: Column) -> Column:
    """Return the p-value for the null hypothesis that the token is uniformly random in its inferred encoding.

    The token must have at least two characters, all from the standard or URL-safe base64 alphabet. Fisher's method
    combines four tests: chi-squared on individual symbols, chi-squared on pooled symbols (which has power on short
    tokens), a runs test on character classes, and a serial correlation test.
    """

    def combine_tests(symbols: Column, encoding: Column) -> Column:
        tests = (
            _symbol_uniformity_test,
            _pooled_uniformity_test,
            _runs,
            _serial_correlation_test,
        )
        neg_log_p_sum = F.least(
            sum(test(symbols, encoding) for test in tests), F.lit(700.0)
        )
        return let(
            neg_log_p_sum, lambda s: F.exp(-s) * (1 + s * (1 + s / 2 * (1 + s / 3)))
        )

    return let(
        F.translate(token, "-_", "+/"),
        lambda symbols: let(
            _infer_encoding(symbols), lambda encoding: combine_tests(symbols, encoding)
        ),
    )


def max_randomness_p_value(token: Column, min_length: int) -> Column:
    """Return the maximum :func:`randomness_p_value` over a token's variants, so it is non-random only if all are.

    A separator may be a base64 symbol, delimit a key's prefix, or split a key into groups as in a UUID. The variants
    are therefore the token itself, its parts, and each maximal sequence of parts in one alphabet with separators
    removed. Each is tested in its own encoding. Variants shorter than ``min_length`` are skipped because they can
    look random by chance.
    """
    parts = [
        F.split(token, f"[{separators}]") for separators in (_SEPARATORS, "+/", "_-")
    ]
    segments = [
        F.regexp_extract_all(
            token,
            F.lit(rf"(?<!\p{{Alnum}})[{alphabet}{_SEPARATORS}]+(?!\p{{Alnum}})"),
            0,
        )
        for _, alphabet in ENCODINGS.values()
        if alphabet.isalnum()
    ]
    stripped = F.transform(
        F.concat(*segments), lambda segment: F.translate(segment, _SEPARATORS, "")
    )
    variants = F.filter(
        F.concat(F.array(token), *parts, stripped),
        lambda variant: F.length(variant) >= min_length,
    )
    return F.array_max(F.transform(F.array_distinct(variants), randomness_p_value))


def filter_random_candidates(candidates: Column, false_dismissal_rate: float) -> Column:
    """Keep the candidates (structs with ``start``, ``end`` and ``p``) for which randomness is not rejected.

    Uses the weighted Benjamini-Hochberg procedure (Genovese et al., 2006): the expected fraction of dismissed tokens
    that are truly random stays below ``false_dismissal_rate``. Weights decrease with length because long non-random
    tokens fail by a wide margin anyway, while short ones need more statistical power.
    """

    def inverse_length(span: Column) -> Column:
        return 1 / (span["end"] - span["start"])

    def apply_benjamini_hochberg(spans: Column, total_weight: Column) -> Column:
        def weighted_p_value(span: Column) -> Column:
            return span["p"] * total_weight / inverse_length(span)

        sorted_p_values = F.array_sort(F.transform(spans, weighted_p_value))
        cutoff = F.array_max(
            F.filter(sorted_p_values, lambda p, i: p <= (i + 1) * false_dismissal_rate)
        )
        return let(
            F.coalesce(cutoff, F.lit(-1.0)),
            lambda threshold: F.filter(
                spans, lambda span: weighted_p_value(span) > threshold
            ),
        )

    def sum_weights(spans: Column) -> Column:
        return F.aggregate(
            spans, F.lit(0.0), lambda acc, span: acc + inverse_length(span)
        )

    return let(
        candidates,
        lambda spans: let(
            sum_weights(spans), lambda weight: apply_benjamini_hochberg(spans, weight)
        ),
    )


def _infer_encoding(token: Column) -> Column:
    """Infer the token's alphabet, its pooled bins, and the probabilities that two or three symbols share a class."""
    branches = []
    for pattern, alphabet in ENCODINGS.values():
        class_probs = [
            len(set(alphabet) & set(char_class)) / len(alphabet)
            for char_class in _RUNS_TEST_CLASSES
        ]
        bins = [
            "".join(symbol for symbol in bin_chars if symbol in alphabet)
            for bin_chars in _POOLED_BINS
        ]
        encoding = F.struct(
            F.lit(alphabet).alias("alphabet"),
            F.lit([bin_chars for bin_chars in bins if bin_chars]).alias("cells"),
            F.lit(sum(prob**2 for prob in class_probs)).alias("two_alike"),
            F.lit(sum(prob**3 for prob in class_probs)).alias("three_alike"),
        )
        branches.append(F.when(token.rlike(f"^{pattern}$"), encoding))
    return F.coalesce(*branches)


def _symbol_uniformity_test(token: Column, encoding: Column) -> Column:
    """Run a chi-squared test on symbol counts, matching three moments to correct for the skew of sparse counts."""
    n = F.length(token).cast("double")
    k = F.length(encoding["alphabet"])
    statistic = _chi_squared_statistic(token, F.split(encoding["alphabet"], ""), k)
    variance = 2 * (k - 1) * (n - 1) / n
    effective_dof = 4 * (k - 1) * (n - 1) * n / (k + 2 * n - 6) ** 2
    return let(
        effective_dof,
        lambda dof: _chi_squared_neg_log_p(
            dof + (statistic - k + 1) * F.sqrt(2 * dof / variance), dof
        ),
    )


def _pooled_uniformity_test(token: Column, encoding: Column) -> Column:
    statistic = _chi_squared_statistic(
        token, encoding["cells"], F.length(encoding["alphabet"])
    )
    return _chi_squared_neg_log_p(statistic, F.size(encoding["cells"]) - 1)


def _runs(token: Column, encoding: Column) -> Column:
    n = F.length(token)
    p_pair = encoding["two_alike"]
    p_triple = encoding["three_alike"]
    n_runs = F.regexp_count(
        token, F.lit("|".join(f"[{char_class}]+" for char_class in _RUNS_TEST_CLASSES))
    )
    variance = (n - 1) * (p_pair - p_pair**2) + 2 * (n - 2) * (p_triple - p_pair**2)
    return _two_sided_neg_log_p((n - n_runs - (n - 1) * p_pair) / F.sqrt(variance))


def _serial_correlation_test(token: Column, encoding: Column) -> Column:
    n = F.length(token)
    k = F.length(encoding["alphabet"])
    centred = F.transform(
        F.split(token, ""),
        lambda symbol: F.position(symbol, encoding["alphabet"]) - (k + 1) / 2,
    )
    products = let(
        centred,
        lambda arr: F.zip_with(
            F.slice(arr, 1, n - 1), F.slice(arr, 2, n - 1), lambda a, b: a * b
        ),
    )
    covariance = F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    return _two_sided_neg_log_p(covariance * 12 / (k * k - 1) / F.sqrt(n - 1))


def _chi_squared_statistic(
    token: Column, bins: Column, alphabet_size: Column
) -> Column:
    def compute_term(bin_chars: Column) -> Column:
        observed = F.length(token) - F.length(
            F.call_function("translate", token, bin_chars, F.lit(""))
        )
        expected = F.length(bin_chars) / alphabet_size * F.length(token)
        return (observed - expected) ** 2 / expected

    return F.aggregate(
        bins, F.lit(0.0), lambda acc, bin_chars: acc + compute_term(bin_chars)
    )


def _chi_squared_neg_log_p(statistic: Column, dof: Column) -> Column:
    """Return -log(p) for the chi-squared upper tail, using the Wilson-Hilferty (1931) cube-root approximation."""
    return _normal_neg_log_p(
        (F.cbrt(statistic / dof) - 1 + 2 / (9 * dof)) / F.sqrt(2 / (9 * dof))
    )


def _two_sided_neg_log_p(z: Column) -> Column:
    return _normal_neg_log_p(F.abs(z)) - F.log(F.lit(2.0))


def _normal_neg_log_p(z: Column) -> Column:
    """Return -log(p) for the normal upper tail, using the logistic approximation of Bowling et al. (2009)."""
    return let(z, lambda x: F.log1p(F.exp(1.5976 * x + 0.07056 * x**3)))
