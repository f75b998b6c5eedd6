"""Heuristic quality filters based on word count, repetition and compression ratio."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tickertone.llm.frames import WHITESPACE, utf8_bytes

# Minimum and maximum compression ratio (compressed / raw size) for prose, keyed by size in bytes. Short texts
# barely compress. Bounds are interpolated between sizes on a logarithmic scale.
PROSE_COMPRESSION_BANDS = {
    1: (0.0, 16.0),
    16: (0.0, 2.0),
    64: (0.35, 1.3),
    256: (0.25, 0.95),
    1024: (0.18, 0.76),
    4096: (0.15, 0.70),
    65536: (0.10, 0.66),
    1048576: (0.05, 0.64),
}

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = WHITESPACE.encode() + bytes(range(0x80, 0xC0))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RATIO_COLUMNS = (
    "ratio",
    "min_ratio",
    "max_ratio",
    "repetitive_share",
    "incompressible_share",
)
_METRICS_TYPE = pa.struct(
    [
        *((name, pa.int64()) for name in _COUNT_COLUMNS),
        *((name, pa.float64()) for name in _RATIO_COLUMNS),
    ]
)


@dataclass(frozen=True)
class QualityThresholds:
    """Quality rule thresholds. ``max_chunk_share`` caps the fraction of bytes in chunks beyond each ratio bound."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Mapping[int, tuple[float, float]] = field(
        default_factory=PROSE_COMPRESSION_BANDS.copy
    )
    chunk_bytes: int = 2048
    max_chunk_share: float = 0.3
    level: int = 3


def apply_quality_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add quality metrics for the full ``text``, the ``base_failed`` and ``kept`` flags, and a rejection ``reason``.

    ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and markup symbols. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in repeated trigrams.
    ``base_failed`` flags texts with too few words or too many repeated words. Other texts are kept if their zstandard
    ``ratio`` is within the band for their length and enough of their fixed-size chunks pass the same check. The chunk
    check catches repetitive or random sections that the overall ratio would hide.

    Null and empty texts have zero counts and a zero ratio, and are rejected as too short. Rows are evaluated
    independently, so duplicates and null ids are preserved, and empty input gives empty output. Existing columns with
    the same name as an output column are replaced.
    """

    @F.arrow_udf(from_arrow_type(_METRICS_TYPE))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(thresholds.level)
        rows = [
            (
                *_compute_text_counts(text),
                *_compute_compression_metrics(text, compressor, thresholds),
            )
            for text in texts.to_pylist()
        ]
        return pa.array(rows, _METRICS_TYPE)

    metrics = F.col("found")
    failures = {
        "too_short": metrics["n_words"] < thresholds.min_words,
        "repeated_words": 100 * metrics["n_repeat_words"]
        > thresholds.max_repeat_percent * metrics["n_words"],
        "repetitive": metrics["ratio"] < metrics["min_ratio"],
        "incompressible": metrics["ratio"] > metrics["max_ratio"],
        "repetitive_chunks": metrics["repetitive_share"] > thresholds.max_chunk_share,
        "incompressible_chunks": metrics["incompressible_share"]
        > thresholds.max_chunk_share,
    }
    reason = F.coalesce(*(F.when(failed, name) for name, failed in failures.items()))
    flags = {
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": reason.isNull(),
    }

    # Mark the UDF nondeterministic to block predicate pushdown on the flags, which would evaluate it twice per row.
    with_metrics = docs.drop(*_COUNT_COLUMNS, *_RATIO_COLUMNS, *flags, "reason").select(
        F.struct("*").alias("row"),
        compute_metrics.asNondeterministic()(utf8_bytes()).alias("found"),
    )
    return with_metrics.select(
        "row.*",
        "found.*",
        *(flag.alias(name) for name, flag in flags.items()),
        reason.alias("reason"),
    )


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_trigram_words(words),
    )


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    trigram_ids = np.fromiter(
        map({}.setdefault, zip(words, words[1:], words[2:]), count()), np.int64
    )
    is_repeated = np.bincount(trigram_ids)[trigram_ids] > 1
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))


def _compute_compression_metrics(
    text: bytes, compressor: zstandard.ZstdCompressor, thresholds: QualityThresholds
) -> tuple[float, ...]:
    if not text:
        return (0.0,) * len(_RATIO_COLUMNS)
    view = memoryview(text)
    segments = [
        view,
        *(
            view[start : start + thresholds.chunk_bytes]
            for start in range(0, len(text), thresholds.chunk_bytes)
        ),
    ]
    sizes = np.array([len(segment) for segment in segments])
    ratios = (
        np.array([len(compressor.compress(segment)) for segment in segments]) / sizes
    )
    band_sizes, bands = zip(*sorted(thresholds.bands.items()))
    min_ratios, max_ratios = (
        np.interp(np.log(sizes), np.log(band_sizes), bounds) for bounds in zip(*bands)
    )
    outlier_shares = (
        sizes[1:] @ mask[1:] / len(text)
        for mask in (ratios < min_ratios, ratios > max_ratios)
    )
    return ratios[0], min_ratios[0], max_ratios[0], *outlier_shares
