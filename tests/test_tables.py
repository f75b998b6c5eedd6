from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.builders import column, fail_on_evaluation
from tickertone.session import run_in_parallel
from tickertone.sources.inputs import read_watchlist
from tickertone.sources.sinks import (
    TableExistsError,
    compact_table,
    replace_where,
    truncate_table,
    upsert,
    write_staging,
)
from tickertone.sources.table import PartitionSpec

TENS_LAYOUT = PartitionSpec("tens", "id DIV 10")


def numbers(spark, *ids, note="old"):
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(ids)).cast("array<long>")).alias("id"),
        F.lit(note).alias("note"),
    )


def ids(df):
    return sorted(column(df, "id"))


@pytest.mark.parametrize(("mode", "expected"), [("replace", [2]), ("append", [1, 2])])
def test_staging_write_modes(spark, warehouse, mode, expected):
    table = warehouse.staging("run")
    write_staging(numbers(spark, 1), table, "fail")
    write_staging(numbers(spark, 2).select("note", "id"), table, mode)
    assert ids(table.read()) == expected


@pytest.mark.parametrize(
    ("mode", "error"), [("fail", TableExistsError), ("overwrite", ValueError)]
)
def test_rejected_write_leaves_table_unchanged(spark, warehouse, mode, error):
    table = warehouse.staging("run")
    table.replace(numbers(spark, 1))
    with pytest.raises(error):
        write_staging(numbers(spark, 2), table, mode)
    assert ids(table.read()) == [1]


def test_truncate_preserves_schema(spark, warehouse):
    table = warehouse.table("numbers", TENS_LAYOUT)
    table.replace(numbers(spark, 1))
    truncated_df = truncate_table(table)
    assert truncated_df.isEmpty() and truncated_df.dtypes == [
        ("id", "bigint"),
        ("note", "string"),
    ]


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.sentiment.read()


def test_failed_write_preserves_existing_rows(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(numbers(spark, 1))
    for write_method in (table.replace, table.append):
        with pytest.raises(Exception, match="made to fail"):
            write_method(fail_on_evaluation(numbers(spark, 2)))
    assert ids(table.read()) == [1]


def test_reads_have_snapshot_isolation(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(numbers(spark, 1))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") + 1))
    assert (ids(snapshot_df), ids(table.read())) == ([1], [2])
    assert [
        folder in snapshot_df.inputFiles()[0] for folder in table.unused_folders()
    ] == [True]


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    table = warehouse.table("numbers", TENS_LAYOUT)
    for batch_id, row_id in [("first", 1), ("second", 11), ("first", 1)]:
        table.append(numbers(spark, row_id), [batch_id])
    assert (ids(table.read()), ids(table.read(batch="second"))) == ([1, 11], [11])


def test_compaction_preserves_rows_and_batch_ids(spark, warehouse):
    table = warehouse.table("numbers", TENS_LAYOUT)
    for row_id in (1, 2):
        table.append(numbers(spark, row_id), [str(row_id)])
    compact_table(table)
    table.append(numbers(spark, 1), ["1"])
    assert (ids(table.read()), len(table.read().inputFiles())) == ([1, 2], 1)
    assert ids(table.read(batch="2")) == [2]


@pytest.mark.parametrize("layout", [TENS_LAYOUT, None])
def test_redo_preserves_other_batches_before_and_after_compaction(
    spark, warehouse, layout
):
    table = warehouse.table("numbers", layout)
    batch_id_col = F.expr("IF(id % 2 = 0, 'even', 'odd')")
    table.append(numbers(spark, 7))
    table.redo(numbers(spark, 1, 2, 11, 22), ["even", "odd"], batch_id_col)
    table.redo(numbers(spark, 3), ["odd"], batch_id_col)
    assert ids(table.read(batch="even")) == [2, 22]
    compact_table(table)
    table.redo(numbers(spark, 4), ["even"], batch_id_col)
    assert (ids(table.read()), ids(table.read(batch="odd"))) == ([3, 4, 7], [3])


def test_concurrent_appends_commit_each_batch_exactly_once(spark, warehouse):
    append_tasks = [
        partial(
            warehouse.table("numbers").append, numbers(spark, row_id), [str(row_id)]
        )
        for row_id in (1, 2, 3, 3)
    ]
    run_in_parallel(spark, *append_tasks)
    assert ids(warehouse.table("numbers").read()) == [1, 2, 3]


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(numbers(spark, 1).select("id"))
    table.append(numbers(spark, 2))
    with pytest.raises(ValueError, match="stored as bigint"):
        table.append(numbers(spark, 3).withColumn("id", F.lit("3")))
    assert dict(table.read().collect()) == {1: None, 2: "old"}


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("numbers", TENS_LAYOUT)
    table.replace(numbers(spark, 1, 2, 11))
    unaffected_files = table.read(partitions=[1]).inputFiles()
    upsert(table, numbers(spark, 2, 21, note="new"), ["id"])
    assert dict(table.read().collect()) == {1: "old", 2: "new", 11: "old", 21: "new"}
    assert table.read(partitions=[1]).inputFiles() == unaffected_files


def test_replace_where_handles_unmatched_and_null_partitions(spark, warehouse):
    table = warehouse.table("numbers", TENS_LAYOUT)
    table.replace(numbers(spark, 1, 11, None))
    replace_where(table, F.col("id") > 10, numbers(spark, 2, None, note="new"))
    assert set(table.read().collect()) == {
        (1, "old"),
        (None, "old"),
        (2, "new"),
        (None, "new"),
    }


def test_read_watchlist_accepts_csv_with_extra_columns(spark, tmp_path):
    (tmp_path / "watchlist.csv").write_text(
        "sector,name,ticker\ntools,Acme Tools,ACME\n"
    )
    assert read_watchlist(
        spark, str(tmp_path / "watchlist.csv"), "csv", header="true"
    ).collect() == [("ACME", "Acme Tools")]
