"""These tests use the embedded Derby database that ships with Spark. It runs in-process and opens no port."""

import uuid
from datetime import date

import pytest

from tests.builders import column, entry, fail_on_evaluation, make_df, scored
from tickertone.jobs.sentiment import publish_sentiment
from tickertone.sources import database as database_module
from tickertone.sources.database import Database
from tickertone.sources.inputs import read_watchlist

EXISTING_TABLE_DDL = """
    CREATE TABLE sentiment (
        source VARCHAR(9) DEFAULT 'forum', post_date DATE, ticker VARCHAR(8) CHECK (ticker <> 'BANNED'), posts BIGINT,
        upvotes BIGINT, downvotes BIGINT, comments BIGINT, negative DOUBLE, positive DOUBLE, compound DOUBLE)"""


@pytest.fixture
def database(spark, settings):
    settings(
        {
            "spark.tickertone.jdbc.url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        }
    )
    return Database.from_settings(spark)


def history(spark, *tickers):
    return make_df(
        spark,
        "scored_posts",
        [scored("a", ticker, upvote=2**31 - 1) for ticker in tickers],
    )


def test_publish_replaces_rows_and_preserves_table_definition(spark, database):
    database.execute(EXISTING_TABLE_DDL)
    publish_sentiment(history(spark, "OLD"), database)
    published_df = publish_sentiment(history(spark, "주식", "주식"), database)
    assert published_df.collect() == [
        ("주식", date(2023, 12, 1), 1, 2**32 - 2, 0, 0, 0.0, 0.5, 0.5)
    ]
    assert column(database.read("sentiment"), "SOURCE") == ["forum"]


def test_publish_deduplicates_inserts_and_keeps_case_and_whitespace_variants(
    spark, database, monkeypatch
):
    original_writer = Database._writer
    monkeypatch.setattr(
        Database, "_writer", lambda self, df: original_writer(self, df.union(df))
    )
    assert sorted(
        column(publish_sentiment(history(spark, "A", "A ", "a"), database), "ticker")
    ) == ["A", "A ", "a"]


def test_failed_load_preserves_existing_rows_and_drops_staging_table(spark, database):
    database.execute(EXISTING_TABLE_DDL)
    publish_sentiment(history(spark, "OLD"), database)
    with pytest.raises(Exception, match="made to fail"):
        publish_sentiment(fail_on_evaluation(history(spark, "NEW")), database)
    with pytest.raises(Exception, match="check constraint"):
        publish_sentiment(history(spark, "NEW", "BANNED"), database)
    assert column(database.read("sentiment"), "TICKER") == ["OLD"]
    assert column(
        database.read("SYS.SYSTABLES").filter("TABLETYPE = 'T'"), "TABLENAME"
    ) == ["SENTIMENT"]


def test_connection_uses_settings_and_repr_hides_password(spark, settings):
    # These are fake test credentials.
    options = {
        "url": "jdbc:derby:memory:configured;create=true",
        "user": "reader",
        "password": "not-a-real-secret",
    }
    settings(
        {f"spark.tickertone.jdbc.{name}": value for name, value in options.items()}
    )
    database = Database.from_settings(spark)
    database.replace_rows(
        "watchlist",
        make_df(spark, "watchlist", [{"ticker": "ACME", "name": "Acme Tools"}]),
    )
    assert read_watchlist(
        spark, None, "jdbc", dbtable="watchlist", **options
    ).collect() == [("ACME", "Acme Tools")]
    assert database.options["password"] == options["password"]
    assert options["password"] not in repr(database)


def test_jdbc_url_is_required_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(database_module, "is_single_process", lambda _: False)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_settings(spark)


def test_rejects_unsafe_table_names(database):
    with pytest.raises(ValueError):
        database.read("sentiment; DROP TABLE sentiment")
