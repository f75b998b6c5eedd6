"""Write web pages as WARC 1.1 archives (ISO 28500), with one gzip member per record."""

import zlib
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.frames import utf8_bytes
from tickertone.operators.joins import measure_and_join
from tickertone.sources.files import Folder

PAGE_ID_FIELD = "page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 31


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> None:
    """Write a request, a response or revisit, and a metadata record for each page (``page_id``, ``url``, ``html``).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is
    stored as the response and the others as revisits of it. The metadata record holds the ``page_id``. ``path`` must
    not exist yet, and gets one ``.warc.gz`` file per task. Record ids are derived from the content, so task retries
    produce the same output. A naive ``captured_at`` is treated as UTC.

    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and whitespace in URLs is
    percent-encoded. Null ids sort lowest, ties go to the greatest URL, and duplicate rows are written again as the
    same capture. Empty input produces an empty archive, and extra columns are ignored.
    """
    url = F.coalesce("url", F.lit("about:blank"))
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    date = F.lit(
        f"{captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at:%Y-%m-%dT%H:%M:%SZ}"
    )
    captures = pages.select(
        "page_id",
        url.alias("url"),
        utf8_bytes("html").alias("payload"),
        date.alias("date"),
    )
    captures = captures.withColumns(
        {"sha1": F.sha1("payload"), "bytes": F.length("payload")}
    )

    by_payload = captures.filter(F.col("bytes") >= min_revisit_bytes).groupBy(
        "sha1", "bytes"
    )
    originals = by_payload.agg(
        F.max(F.struct("page_id", "url")).alias("page"), F.count("*").alias("pages")
    )
    originals = originals.filter("pages > 1").selectExpr(
        "sha1", "bytes", "page.page_id AS original_id", "page.url AS original_url"
    )
    captures = measure_and_join(
        captures, originals, ["sha1", "bytes"], spread_by="page_id", how="left"
    ).withColumns(
        {
            "revisit": F.expr(
                "original_url IS NOT NULL AND NOT (page_id <=> original_id AND url = original_url)"
            ),
            "capture_id": _build_record_id("capture"),
        }
    )

    @F.arrow_udf("binary")
    def compress(records: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_truncated_gzip_member(record, compression_level)
                for record in records.to_pylist()
            ],
            pa.binary(),
        )

    records = captures.select(
        F.explode(
            F.array(_build_request_record(), _build_response_record(), _metadata())
        ).alias("record")
    )
    records.select(compress("record").cast("string")).write.text(
        path, compression="none", lineSep="\0"
    )
    folder = Folder(pages.sparkSession, path)
    for name in folder.names("."):
        if name.endswith(".txt"):
            folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def sha1_hex_to_base32(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 digest to the uppercase base32 used in WARC files, 40 bits at a time."""
    chunks = [
        F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return F.translate(
        F.concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _build_truncated_gzip_member(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark's text writer adds back as the line separator.

    The last byte is the most significant byte of the uncompressed size. If it is nonzero, an empty gzip member is
    appended to supply the zero.
    """
    member = zlib.compress(record, level, _GZIP_WBITS)
    return (member + zlib.compress(b"", level, _GZIP_WBITS) if member[-1] else member)[
        :-1
    ]


def _build_request_record() -> Column:
    url_pattern = r"^[^:/?#]+://(?:[^/?#]*@)?([^/?#]*)/?([^#]*)"
    host, target = (F.regexp_extract("url", url_pattern, group) for group in (1, 2))
    block = F.concat(
        F.lit("GET /"),
        target,
        F.lit(" HTTP/1.1\r\n"),
        _fields({"Host": host}),
        F.lit("\r\n"),
    )
    fields = {
        "WARC-Concurrent-To": F.col("capture_id"),
        "Content-Type": F.lit("application/http;msgtype=request"),
    }
    return _build_record(
        F.lit("request"), _build_record_id("request"), fields, block.cast("binary")
    )


def _build_response_record() -> Column:
    is_revisit = F.col("revisit")
    http_headers = _fields(
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("bytes"),
        }
    )
    raw_header = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"), http_headers, F.lit("\r\n")
    ).cast("binary")
    fields = {
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), sha1_hex_to_base32(F.col("sha1"))
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _build_record_id("capture", "original_id", "original_url")
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original_url")),
        "WARC-Refers-To-Date": F.when(is_revisit, F.col("date")),
        "Content-Type": F.lit("application/http;msgtype=response"),
    }
    block = F.concat(
        raw_header, F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    )
    return _build_record(
        F.when(is_revisit, "revisit").otherwise("response"),
        F.col("capture_id"),
        fields,
        block,
    )


def _metadata() -> Column:
    fields = {
        "WARC-Concurrent-To": F.col("capture_id"),
        "Content-Type": F.lit("application/warc-fields"),
    }
    block = _fields({PAGE_ID_FIELD: F.col("page_id")}).cast("binary")
    return _build_record(F.lit("metadata"), _build_record_id("metadata"), fields, block)


def _build_record(
    record_type: Column, record_id: Column, fields: dict[str, Column], block: Column
) -> Column:
    header = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        **fields,
        "Content-Length": F.length(block),
    }
    raw_header = F.concat(F.lit("WARC/1.1\r\n"), _fields(header), F.lit("\r\n"))
    return F.concat(raw_header.cast("binary"), block, F.lit(b"\r\n\r\n"))


def _fields(values: dict[str, Column]) -> Column:
    """Format fields as ``name: value`` lines, skipping null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        for name, value in values.items()
    )
    return F.concat_ws("", *lines)


def _build_record_id(
    role: str, page_id_col: str = "page_id", url_col: str = "url"
) -> Column:
    """Build a deterministic, name-based UUID for a record."""
    name = F.concat_ws(
        " ", F.lit(role), "date", "sha1", url_col, F.col(page_id_col).cast("string")
    )
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
