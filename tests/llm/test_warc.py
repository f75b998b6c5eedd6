"""All pages and URLs in these tests are synthetic, and the malformed archives are intentional."""

import base64
import gzip
import hashlib
import zlib
from datetime import datetime

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_columns_match_sql, table
from tickertone.llm import queries, queries_sql
from tickertone.llm.warc_reader import assemble_captures, read_records
from tickertone.llm.warc_writer import write_warc

PAGES_SCHEMA = "page_id long, url string, html string"
WHEN = datetime(2024, 4, 1)


def record(
    record_type: str, record_id: str, block: bytes = b"", *concurrent_ids: str
) -> bytes:
    headers = [f"warc-type: {record_type}", f"WARC-Record-ID: <{record_id}>"]
    headers += [
        f"WARC-Concurrent-To:\r\n <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    embedded_record = "x\r\n\r\n" + record("response", "forged").decode()
    bodies = [
        None,
        "",
        "\r",
        "\r\n",
        "a\r\n\r",
        "\r\n\r\n\r\n",
        "é🚀\x00",
        embedded_record,
        "long " * 300_000,
        *["hot"] * 40,
    ]
    rows = [(i, f"https://example.com/{i}", html) for i, html in enumerate(bodies)]
    rows += [
        (100, None, "é🚀\x00"),
        (101, "a b\r\nWARC-Type: x", "own"),
        (None, None, "hot"),
    ]
    rows += [(102, "u", "twice")] * 2
    table(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = max(
            other_id
            for other_id, _, body in rows
            if (body or "") == (html or "") and other_id is not None
        )
        revisit_fields = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *revisit_fields,
            )
        )
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)).collect(), expected)


def test_each_record_is_a_separate_gzip_member_regardless_of_size(spark, tmp_path):
    pages_df = spark.range(3).selectExpr(
        "id AS page_id",
        "'http://a.example/b?c' AS url",
        "repeat('x', IF(id = 0, 17e6, 2)) AS html",
    )
    write_warc(pages_df, str(tmp_path / "archives"), WHEN, min_revisit_bytes=3)
    members = []
    for remaining in (
        file.read_bytes() for file in (tmp_path / "archives").glob("*.warc.gz")
    ):
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
            assert decompressor.eof
    records = list(filter(None, members))
    assert all(
        rec.startswith(b"WARC/1.1\r\n") and rec.endswith(b"\r\n\r\n") for rec in records
    )
    assert sorted(rec.split()[2] for rec in records) == [
        *[b"metadata"] * 3,
        *[b"request"] * 3,
        *[b"response"] * 3,
    ]
    assert (
        sum(b"GET /b?c HTTP/1.1\r\nHost: a.example\r\n" in rec for rec in records) == 3
    )


def test_concurrent_records_are_joined_across_files_in_either_direction(
    spark, tmp_path
):
    files = {
        "a": [
            record("request", "q1", b"", "r1"),
            record("response", "r2", b"two", "q2"),
            record("warcinfo", "i"),
        ],
        "b": [
            record("response", "r1", b"one"),
            record("request", "q2"),
            record("metadata", "m2", b"", "q2"),
        ],
        "c": [
            record("response", "r3"),
            record("request", "q", b"", "gone"),
            record("metadata", "m", b"", "r1", "r3"),
        ],
    }
    for name, records in files.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    captures_df = assemble_captures(
        read_records(spark, str(tmp_path)).withColumn("link", F.lit("extra"))
    )
    result_df = captures_df.select(
        "response.record_id",
        "response.payload",
        "requests.record_id",
        "metadata.record_id",
    )
    assert sorted(result_df.collect()) == [
        ("<r1>", b"one", ["<q1>"], ["<m>"]),
        ("<r2>", b"two", ["<q2>"], ["<m2>"]),
        ("<r3>", b"", [], ["<m>"]),
    ]


def test_corrupt_records_are_reported_without_dropping_valid_records(spark, tmp_path):
    content = (
        b"junk\r\n\r\n"
        + record("response", "whole", b"\xff\xfe")
        + record("response", "cut", b"0123456789")[:-7]
    )
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(content))
    rows = (
        read_records(spark, str(tmp_path)).select("record_type", "record_id").collect()
    )
    assert rows == [("damaged", None), ("response", "<whole>"), ("damaged", None)]


def test_uncompressed_archives_match_gzipped_archives_and_are_not_split(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "64"})
    blocks = [
        b"",
        b"\xff\xfe",
        b"a\r\n",
        b"\r\n\r\n" + record("response", "forged"),
        b"ends\r\n",
    ]
    content = b"junk\r\n\r\n" + b"".join(
        record("response", str(i), block) for i, block in enumerate(blocks)
    )
    (tmp_path / "a.warc").write_bytes(content)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(content))
    (tmp_path / "empty.warc").touch()
    expected = [(None, b"junk"), *((f"<{i}>", block) for i, block in enumerate(blocks))]
    assert_same_rows(
        read_records(spark, str(tmp_path)).select("record_id", "payload").collect(),
        expected * 2,
    )


def test_empty_input_returns_no_captures(spark, tmp_path):
    write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path / "archives"), WHEN)
    assert assemble_captures(read_records(spark, str(tmp_path / "archives"))).isEmpty()


def test_sample_matches_sql(spark, sample_dir):
    assert_columns_match_sql(
        queries.archived_pages(spark, sample_dir),
        sample_dir,
        queries_sql.PAGE_REVISITS_SQL,
    )
