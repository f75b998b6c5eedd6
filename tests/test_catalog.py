import uuid

import pytest

from tests.builders import fail_on_evaluation
from tickertone.sources.catalog import LOCATION_SETTING, NAMESPACE_SETTING, Catalog


@pytest.fixture
def catalog(spark, settings, tmp_path) -> Catalog:
    settings(
        {
            NAMESPACE_SETTING: f"space_{uuid.uuid4().hex}",
            LOCATION_SETTING: str(tmp_path / "published"),
        }
    )
    return Catalog.from_settings(spark, default_location=str(tmp_path / "unused"))


def notes(spark, *rows):
    return spark.sql(f"VALUES {', '.join(map(str, rows))} AS notes(day, note)")


def describe_table(spark, table_name: str) -> dict[str, str]:
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {table_name}").collect()
    }


def test_replace_rows_overwrites_whole_table_as_parquet_at_catalog_location(
    spark, catalog
):
    for row in ((1, "old"), (2, "new")):
        assert catalog.replace_rows("notes", notes(spark, row)).collect() == [row]
    with pytest.raises(Exception, match="made to fail"):
        catalog.replace_rows(
            "notes", fail_on_evaluation(notes(spark, (3, "lost")).repartition(1))
        )
    location = describe_table(spark, f"{catalog.namespace}.notes")["Location"]
    assert location.startswith(catalog.location) and spark.read.parquet(
        location
    ).collect() == [(2, "new")]
    assert [table.name for table in spark.catalog.listTables(catalog.namespace)] == [
        "notes"
    ]


def test_replace_rows_preserves_table_format_partitioning_and_comment(
    spark, catalog, tmp_path
):
    table_name = f"{catalog.namespace}.notes"
    spark.sql(f"CREATE NAMESPACE {catalog.namespace}")
    spark.sql(
        f"""CREATE TABLE {table_name} (remark STRING, note STRING, day BIGINT) USING orc PARTITIONED BY (day)
            COMMENT 'by hand' LOCATION '{tmp_path / "own"}'"""
    )
    catalog.replace_rows("notes", notes(spark, (1, "old"), (2, "old")))
    published_df = catalog.replace_rows("notes", notes(spark, (2, "new"), (3, "new")))
    assert sorted(published_df.collect()) == [(None, "new", 2), (None, "new", 3)]
    assert (
        describe_table(spark, table_name).items()
        >= {"Provider": "orc", "Comment": "by hand"}.items()
    )
