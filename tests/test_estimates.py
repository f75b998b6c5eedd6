"""Check that sketch estimates match the exact results within their documented error bounds."""

from collections import defaultdict

from tests.comparing import fetch_sql_rows
from tickertone.plans import language, reports
from tickertone.plans.language_sql import EXACT_WEEKLY_WORD_COUNTS
from tickertone.plans.reports_sql import EXACT_AUTHOR_REACH
from tickertone.sources.inputs import read_input


def test_author_reach(spark, sample_dir, awkward_dir):
    for data_dir in (sample_dir, awkward_dir):
        exact = {
            (stock, week): n_authors
            for stock, week, n_authors in fetch_sql_rows(data_dir, EXACT_AUTHOR_REACH)
        }
        estimated = {
            (stock, week): n_authors
            for stock, week, n_authors in reports.approx_author_reach(
                spark, data_dir
            ).collect()
        }
        assert estimated.keys() == exact.keys()
        assert all(
            abs(estimated[key] - n_authors) <= 0.03 * n_authors
            for key, n_authors in exact.items()
        )


def test_score_quantiles(spark, sample_dir):
    rows_by_stock = defaultdict(list)
    for row in (
        read_input(spark, sample_dir, "scored_posts")
        .select("stock", "compound", "upvote")
        .collect()
    ):
        rows_by_stock[row.stock].append(row)
    estimates_df = reports.approx_score_quantiles(spark, sample_dir)
    assert dict(estimates_df.select("stock", "row_count").collect()) == {
        stock: len(rows) for stock, rows in rows_by_stock.items()
    }
    for estimate in estimates_df.collect():
        for col_name in estimates_df.columns[2:]:
            metric, percentile = col_name.split("_p")
            values = [row[metric] for row in rows_by_stock[estimate.stock]]
            rank = int(percentile) / 100 * len(values)
            tolerance = 0.001 * len(values) + 1
            assert estimate[col_name] in values
            assert (
                sum(value < estimate[col_name] for value in values) <= rank + tolerance
            )
            assert (
                sum(value <= estimate[col_name] for value in values) >= rank - tolerance
            )


def test_frequent_words(spark, sample_dir):
    exact = {
        (week, word): (count, total)
        for week, word, count, total in fetch_sql_rows(
            sample_dir, EXACT_WEEKLY_WORD_COUNTS
        )
    }
    estimated = {
        (week, word): (count, total)
        for week, word, count, total in language.approx_frequent_words(
            spark, sample_dir
        ).collect()
    }
    assert estimated.keys() >= {
        key for key, (count, total) in exact.items() if count >= 0.005 * total
    }
    for key, (estimate, total) in estimated.items():
        exact_count, exact_total = exact[key]
        assert (
            total == exact_total
            and exact_count >= 0.004 * total
            and abs(estimate - exact_count) <= 0.001 * total
        )
