"""All credentials in these tests are fake; most come from a seeded random generator."""

import hashlib
import random
import re
import string
import uuid

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows
from tickertone.llm import queries
from tickertone.llm.randomness import ENCODINGS, filter_random_candidates
from tickertone.llm.secret_scan import find_secrets

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]

NON_RANDOM_TOKENS = """
    internationalizations AbstractSingletonProxyFactoryBean some-long-file-name-with-dashes MAX_CONNECTIONS_PER_HOST
    usr/local/share/documentation 012345678901234567890123456789 abcdefghijklmnopqrstuvwxyz0123456789
    aaaaaaaaaaaaaaaaaaaaaaaa a1b2c3d4e5f6a1b2c3d4e5f6 ------------------------ Donaudampfschifffahrtsgesellschaft"""


def expected_pattern_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple]:
    spans = [
        (match.start(0 if whole_matches else group), rule_index, match.end(group), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def test_pattern_spans_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        *"token API_KEY PassWd secret : = = ' \" 🚀é AKIA ABCDEF012345 0123456789abcdef short".split(),
        " ",
        "\n",
    ]
    rows = make_edge_case_rows(
        *("".join(rng.choices(parts, k=60)) for _ in range(200)),
        "token=abcdefgh 🚀 " * 20_000,
    )
    result_df = find_secrets(documents(spark, rows))
    actual = [
        (row.doc_id, [tuple(span) for span in row.secrets if span.kind != "random"])
        for row in result_df.collect()
    ]
    assert_same_rows(
        actual, [(doc_id, expected_pattern_spans(text)) for doc_id, text in rows]
    )
    assert result_df.columns == documents(spark, []).columns


def test_detects_random_keys_in_every_encoding_and_ignores_non_random_tokens(spark):
    rng = random.Random(2)
    alphabets = [
        *(alphabet for _, alphabet in ENCODINGS.values()),
        string.ascii_letters + string.digits + "-_",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (20, 28, 44, 300) * 10
    ]
    texts = [f"é {token} and so on" for token in (*keys, *NON_RANDOM_TOKENS.split())]
    spans_by_doc = dict(
        find_secrets(documents(spark, enumerate(texts)))
        .select("doc_id", "secrets")
        .collect()
    )
    n_detected = sum(
        [span[:2] for span in spans_by_doc[doc_id]] == [(2, 2 + len(key))]
        for doc_id, key in enumerate(keys)
    )
    assert n_detected >= 0.96 * len(keys)
    assert [
        texts[doc_id] for doc_id in range(len(keys), len(texts)) if spans_by_doc[doc_id]
    ] == []


def test_keys_with_separators_are_scored_against_their_encoding(spark):
    rng = random.Random(3)

    def make_key(encoding: str, length: int) -> str:
        return "".join(rng.choices(ENCODINGS[encoding][1], k=length))

    key_formats = {
        "uuid": lambda: str(uuid.UUID(make_key("hex", 32), version=4)),
        "prefixed uuid": lambda: f"session_{uuid.UUID(make_key('hex', 32), version=4)}".upper(),
        "prefixed hex": lambda: f"sk-{make_key('hex', 24)}",
        "prefixed base36": lambda: f"billing-service-production-{make_key('base36', 28)}",
        "prefixed base64": lambda: f"billing-service-production-signing-key-{make_key('base62', 12)}+{make_key('base62', 12)}",
        "grouped base32": lambda: "-".join(make_key("base32", 4) for _ in range(8)),
        "hex in a path": lambda: f"hooks/{make_key('hex', 24)}/added/events",
    }
    keys = [(fmt, factory()) for fmt, factory in key_formats.items() for _ in range(50)]
    docs_df = documents(spark, enumerate(f"é {token} and so on" for _, token in keys))
    spans_by_doc = dict(find_secrets(docs_df).select("doc_id", "secrets").collect())
    detected = [
        fmt
        for doc_id, (fmt, token) in enumerate(keys)
        if (2, 2 + len(token), "random") in spans_by_doc[doc_id]
    ]
    assert {
        fmt: detected.count(fmt) for fmt in key_formats if detected.count(fmt) < 48
    } == {}


def test_ignores_non_random_tokens_with_separators(spark):
    texts = [
        "00000000-0000-0000-0000-000000000000",
        "sk-" + "0123" * 6,
        "-" * 24 + "a7",
        "docs/v2/getting-started",
    ]
    assert (
        find_secrets(documents(spark, enumerate(texts)))
        .filter(F.size("secrets") > 0)
        .isEmpty()
    )


def test_fdr_control_uses_step_up_procedure_and_favours_short_tokens(spark):
    def get_retained_p_values(*candidates: tuple[int, float]) -> list[float]:
        spans = F.array(
            *(
                F.expr(f"named_struct('start', 0, 'end', {length}, 'p', {p}D)")
                for length, p in candidates
            )
        )
        return (
            spark.range(1).select(filter_random_candidates(spans, 0.1)["p"]).first()[0]
        )

    assert get_retained_p_values((20, 0.07), (20, 0.09)) == []
    assert get_retained_p_values((20, 0.07), (20, 0.5)) == [0.07, 0.5]
    assert get_retained_p_values((20, 0.07), (80, 0.5)) == [0.5]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).isEmpty()


def test_assignment_spans_start_at_key_name_and_min_length_applies_to_value(
    spark, tmp_path
):
    key = "".join(random.Random(4).choices(ENCODINGS["base62"][1], k=24))
    cases = [
        (None, ""),
        ("password = 1234567", ""),
        ("token=abcdefgh", "assign:0:14"),
        (
            "é🚀 'API_KEY' : 'abcdefgh' secret=short passwd:12345678",
            "assign:4:24,assign:39:54",
        ),
        ("secret=AKIA" + "A" * 12, "assign:0:23,access:7:23"),
        (f'token = "{"ab" * 16}"', "assign:0:41,hex:9:41"),
        (f"token={key} {key}", "assign:0:30,random:31:55"),
    ]
    documents(spark, enumerate(text for text, _ in cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = []
    for doc_id, (_, formatted_spans) in enumerate(cases):
        pattern_spans = formatted_spans.partition(",random")[0]
        counts = (pattern_spans.count(kind) for kind, *_ in RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(pattern_spans.encode()).hexdigest(),
                formatted_spans,
            )
        )
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)).collect(), expected)


def test_sample_scan_matches_brute_force_without_shuffles_or_python_udfs(
    spark, sample_dir, capsys
):
    texts = dict(
        queries.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.secret_spans(spark, sample_dir)
    result_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)
    expected = []
    for doc_id, spans in (
        (doc_id, expected_pattern_spans(text, whole_matches=True))
        for doc_id, text in texts.items()
    ):
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = (formatted_spans.count(kind) for kind, *_ in RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
            )
        )
    assert_same_rows(result_df.collect(), expected)
