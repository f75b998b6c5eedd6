import random
from collections import Counter
from itertools import cycle, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import assert_columns_match_sql, documents, make_edge_case_rows
from tickertone.llm import queries, queries_sql
from tickertone.llm.mixing import fit_budget, mix_sources, resample_documents


def total(sizes, counts) -> int:
    return sum(size * count for size, count in zip(sizes, counts))


def expected_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source, weight in uncapped_weights.items()
            if scale * weight > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_small_budget_fit_matches_brute_force(histogram, budget_fraction):
    sizes, counts = map(list, zip(*sorted(histogram.items())))
    budget = round(budget_fraction * total(sizes, counts))
    selected_counts = fit_budget(sizes, counts, budget)
    min_error = min(
        abs(total(sizes, candidate) - budget)
        for candidate in product(*(range(count + 1) for count in counts))
    )
    assert abs(total(sizes, selected_counts) - budget) == min_error and all(
        0 <= selected <= count for selected, count in zip(selected_counts, counts)
    )


def test_large_budget_fit_is_exact_and_preserves_size_distribution():
    sizes = list(range(50, 20_000, 7))
    counts = [10**13 // size**2 for size in sizes]
    budget = total(sizes, counts) // 3
    selected_counts = fit_budget(sizes, counts, budget)
    assert total(sizes, selected_counts) == budget
    assert [
        selected / count for selected, count in zip(selected_counts, counts)
    ] == pytest.approx([1 / 3] * len(sizes), abs=0.001)


def test_mixing_meets_source_targets_deterministically(spark):
    rng = random.Random(1)
    source_counts = {"B": 20, "a": 400, "": 60, "￿": 50, "🚀": 300, None: 90}
    doc_sources = [
        source for source, count in source_counts.items() for _ in range(count)
    ]
    rows = [
        (doc_id, "w " * rng.randrange(40), source)
        for doc_id, source in enumerate(doc_sources)
    ] + [(-1, None, "blank")]
    mix_rows = mix_sources(documents(spark, rows), **queries.MIX_SETTINGS).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in mix_rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = expected_targets(source_sizes)
    assert {row.source: row.target for row in mix_rows} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=0.5)
    assert len(mix_rows) == len(rows) and {row.copies for row in mix_rows} == {0, 1, 2}

    docs = documents(spark, rows[::-1])
    resampled_df = resample_documents(docs, **queries.MIX_SETTINGS)
    assert resampled_df.columns == docs.columns
    assert Counter(row.doc_id for row in resampled_df.collect()) == +Counter(
        {row.doc_id: row.copies for row in mix_rows}
    )


def test_explicit_weights_and_custom_size_handle_edge_case_rows(spark):
    rows = [
        (*row, source)
        for row in make_edge_case_rows()
        for source in ("wanted", "unlisted", None)
    ]
    mix_rows = mix_sources(
        documents(spark, rows), {"wanted": 3, None: 1}, size=F.length("text")
    ).collect()
    assert Counter((row.source, row.copies) for row in mix_rows) == {
        ("wanted", 1): 9,
        ("unlisted", 0): 9,
        (None, 1): 9,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_empty_or_blank_input_has_zero_sampled_size(spark, rows):
    mix_df = mix_sources(documents(spark, rows), **queries.MIX_SETTINGS)
    assert mix_df.select("size", "source_size", "target", "taken").collect() == [
        (0, 0, 0.0, 0)
    ] * len(rows)


def test_sample_data_matches_reference_sql_and_meets_targets(spark, sample_dir):
    mix_df = queries.source_mix(spark, sample_dir)
    assert_columns_match_sql(mix_df, sample_dir, queries_sql.SOURCE_SIZES_SQL)
    source_totals = mix_df.groupBy("source", "source_size").sum("taken").collect()
    targets = expected_targets({source: size for source, size, _ in source_totals})
    assert {
        source: sampled_size for source, _, sampled_size in source_totals
    } == pytest.approx(targets, rel=0.001)
