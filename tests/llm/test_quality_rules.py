"""The low-quality texts in these tests are synthetic."""

import base64
import random
import re
from collections import Counter

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_columns_match_sql,
    documents,
    make_edge_case_rows,
    generate_prose,
)
from tickertone.llm import queries, queries_sql
from tickertone.llm.quality_rules import apply_quality_rules


def expected_counts(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "é ", "🚀", "<#>", "\n", "\r\n", "\x0c", " "]
    rows = make_edge_case_rows(
        "a a a",
        "a a a a",
        *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(200)),
    )
    result_df = apply_quality_rules(documents(spark, rows))
    counts_df = result_df.select(
        "doc_id",
        "found",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert_same_rows(
        counts_df.collect(),
        [(doc_id, "extra", *expected_counts(text or "")) for doc_id, text in rows],
    )


def test_rules_report_rejection_reasons_and_keep_prose_of_varying_length(spark):
    rng = random.Random(2)
    repetitive_text = " ".join(
        f"an-almost-constant-item-that-goes-on-{i}" for i in range(300)
    )
    noise = " ".join(base64.b85encode(rng.randbytes(30)).decode() for _ in range(300))
    expected = {
        **{
            generate_prose(n_words, n_words): None
            for n_words in (50, 300, 5000, 200_000)
        },
        None: "too_short",
        generate_prose(3, 49): "too_short",
        generate_prose(4, 40) * 3: "repeated_words",
        repetitive_text: "repetitive",
        noise: "incompressible",
        f"{generate_prose(5, 2500)} {repetitive_text}": "repetitive_chunks",
        f"{generate_prose(6, 2500)} {noise}": "incompressible_chunks",
    }
    result_df = apply_quality_rules(documents(spark, enumerate(expected))).orderBy(
        "doc_id"
    )
    assert result_df.select("reason", "kept").collect() == [
        (reason, reason is None) for reason in expected.values()
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_sample_matches_sql_and_compression_rules_have_no_false_positives(
    spark, sample_dir
):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_columns_match_sql(verdicts_df, sample_dir, queries_sql.WORD_COUNTS_SQL)
    labelled_df = verdicts_df.join(
        queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert labelled_df.filter("quality = 1 AND NOT base_failed AND NOT kept").isEmpty()


def test_compression_rules_reject_low_quality_documents_missed_by_word_counts(
    spark, sample_dir
):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    missed_df = (
        queries.quality_verdicts(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("quality = 0 AND NOT base_failed")
    )
    reason_counts = Counter(row.reason for row in missed_df.collect())
    assert reason_counts["repetitive"] > reason_counts.total() / 3
