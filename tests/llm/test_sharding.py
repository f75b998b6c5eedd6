from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_edge_case_rows
from tickertone.llm import queries
from tickertone.llm.frames import add_global_row_number
from tickertone.llm.sharding import assign_shards, permute, write_shards


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 10_001])
def test_permutation_is_bijective_and_inverse_round_trips(spark, count):
    permuted_df = spark.range(count).withColumn("image", permute(F.col("id"), count, 7))
    rows = permuted_df.withColumn(
        "back", permute(F.col("image"), count, 7, inverse=True)
    ).collect()
    assert (
        sorted(row.image for row in rows)
        == [row.back for row in rows]
        == list(range(count))
    )


def test_permutation_is_uncorrelated_across_adjacent_ids_and_seeds(spark):
    rows = np.array(
        spark.range(5000)
        .select("id", *(permute(F.col("id"), 5000, seed) for seed in (0, 1)))
        .collect()
    )
    correlations = np.corrcoef([*rows.T, np.roll(rows[:, 1], 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.05


def test_global_row_numbers_follow_sort_order_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df, count = add_global_row_number(
        spark.range(1000).withColumn("hot", F.col("id") >= 900), "hot", F.desc("id")
    )
    assert count == 1000 and len(numbered_df.inputFiles()) > 4
    expected_ids = [*range(899, -1, -1), *range(999, 899, -1)]
    assert dict(numbered_df.select("row_number", "id").collect()) == dict(
        enumerate(expected_ids)
    )


def test_edge_case_rows_get_contiguous_deterministic_slots_and_are_written_in_order(
    spark, tmp_path
):
    rows = make_edge_case_rows(*map(str, range(40)))
    sharded_df, reversed_df = (
        assign_shards(df, 4)
        for df in (documents(spark, rows), documents(spark, rows[::-1]))
    )
    assignments = sorted(sharded_df.select("slot", "shard", "doc_id", "row").collect())
    assert [row[:2] for row in assignments] == [
        divmod(position, 4) for position in range(len(rows))
    ]
    assert Counter(row[2:] for row in assignments) == Counter(
        (doc_id, "extra") for doc_id, _ in rows
    )
    assert (
        sorted(reversed_df.select("slot", "shard", "doc_id", "row").collect())
        == assignments
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(12))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 4).isEmpty()


def test_sample_is_sharded_evenly(spark, sample_dir):
    texts = dict(
        queries.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.shard_slots(spark, sample_dir).collect()
    assert sorted(40 * row.slot + row.shard for row in rows) == list(range(len(texts)))
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode()) + 16 for doc_id, text in texts.items()
    }
