import re
from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_columns_match_sql,
    documents,
    make_edge_case_rows,
    generate_prose,
)
from tickertone.llm import queries, queries_sql
from tickertone.llm.exact_dedup import drop_exact_copies, find_exact_copies
from tickertone.operators import joins

LONG_TEXT = generate_prose(1, 500)
ROWS = [
    *make_edge_case_rows(
        "a b",
        "ab",
        "a\r\nb",
        "a\t\tb",
        "a b",
        "ba",
        "A b",
        f"{LONG_TEXT} x",
        f"{LONG_TEXT} y",
        f"{LONG_TEXT}y",
    ),
    *((doc_id, "hot copy") for doc_id in range(100, 400)),
    (None, "a\t\tb"),
    (1, "same id, other text"),
]


def expected_duplicate_groups(rows) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[re.sub(r"[ \t-\r]", "", row[1] or "")].append(row)
    return list(groups.values())


@pytest.mark.parametrize("filter_words", [joins.KEY_FILTER_WORDS, 1])
def test_duplicate_groups_match_brute_force_even_with_saturated_filter(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "KEY_FILTER_WORDS", filter_words)
    expected = [
        (doc_id, group[0][0], len(group), rank == 0)
        for group in expected_duplicate_groups(ROWS)
        for rank, (doc_id, _) in enumerate(group)
    ]
    assert_same_rows(find_exact_copies(documents(spark, ROWS)).collect(), expected)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_exact_copies(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(*group[0], "extra") for group in expected_duplicate_groups(ROWS)]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "row").collect(), expected
    )


@pytest.mark.parametrize("operator", [find_exact_copies, drop_exact_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).isEmpty()


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_columns_match_sql(
        queries.exact_copies(spark, sample_dir),
        sample_dir,
        queries_sql.EXACT_DUPLICATES_SQL,
    )
