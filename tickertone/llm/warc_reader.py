"""Read WARC archives and assemble their records into one nested row per capture."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickertone.operators.joins import salted_join
from tickertone.session import materialize, release_materialized

DAMAGED = "damaged"

_RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "stated_digest": pa.string(),
        "fields": pa.string(),
        "payload": pa.binary(),
    }
)
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 8 * 2**20


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.gz`` and uncompressed ``.warc`` archives in any Spark-readable ``path``, one row per record.

    The columns are ``record_type``, ``record_id``, ``concurrent_to``, ``refers_to``, ``target_uri``, ``date``,
    ``stated_digest``, ``fields`` (the HTTP headers or a warc-fields block) and the raw ``payload``. Blocks are
    delimited by their Content-Length, regardless of content. Unparseable bytes and truncated records are returned as
    the payload of a row of type ``damaged``.

    Compressed files are streamed, so a task holds only one batch of records in memory. Uncompressed files are loaded
    whole, since Spark would otherwise split them mid-record. Spark limits these to 2 GB, so compress large archives.
    """

    def parse(
        batches: Iterator[pa.RecordBatch], whole_files: bool = False
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file"].to_pylist(), batch["chunk"].to_pylist())
        )
        if whole_files:
            rows = (
                (file, part)
                for file, data in rows
                for part in data.removesuffix(_BLANK_LINE).split(_BLANK_LINE)
            )
        records, buffered_bytes = [], 0
        for _, file_rows in groupby(rows, itemgetter(0)):
            for record in _parse_records(map(itemgetter(1), file_rows)):
                records.append(record)
                buffered_bytes += len(record["payload"]) + 1000
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    chunks = spark.read.text(path, lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.gz")
    chunks = chunks.selectExpr(
        "xxhash64(_metadata.file_path) AS file", "binary(value) AS chunk"
    )
    gzip_records = chunks.mapInArrow(parse, from_arrow_schema(_RECORD_SCHEMA))
    uncompressed = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc")
    if not uncompressed.inputFiles():
        return gzip_records
    files = uncompressed.selectExpr("xxhash64(path) AS file", "content AS chunk")
    return gzip_records.union(
        files.mapInArrow(
            lambda batches: parse(batches, whole_files=True), gzip_records.schema
        )
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with ``response``, ``requests``, ``metadata`` and ``original``.

    Records belong to the same capture, even across files, if either references the other in ``concurrent_to`` or both
    reference the same third record. ``original`` holds the ``response`` and ``metadata`` of the capture that a revisit
    refers to, or null if it is not in the input. Each nested record retains every column of ``records``, regardless
    of name, so drop the payload first unless it is needed.

    A response with no request or metadata records gets empty arrays, and a duplicated response yields two rows.
    Request and metadata records are deduplicated, and dropped if they match no response. Null ids never match.
    """
    record_type = F.col("record.record_type")
    record_id = F.col("record.record_id")
    nested = materialize(records.select(F.struct("*").alias("record")))
    responses = nested.where(record_type.isin("response", "revisit")).select(
        "record", record_id.alias("capture_id")
    )
    linked_ids = F.array_union(
        F.array(record_id), F.coalesce("record.concurrent_to", F.array())
    )
    join_key = F.explode(F.array_compact(linked_ids)).alias("link")

    related = nested.where(record_type.isin("request", "metadata")).select(
        "record", join_key
    )
    related_by_capture = (
        related.join(responses.select("capture_id", join_key), "link")
        .groupBy("capture_id")
        .agg(
            F.collect_set(F.when(record_type == "request", F.col("record"))).alias(
                "requests"
            ),
            F.collect_set(F.when(record_type == "metadata", F.col("record"))).alias(
                "metadata"
            ),
        )
    )
    array_cols = (
        F.array_sort(F.coalesce(name, F.array())).alias(name)
        for name in ("requests", "metadata")
    )
    captures = materialize(
        responses.join(related_by_capture, "capture_id", "left").select(
            F.col("record").alias("response"), *array_cols
        )
    )
    release_materialized(nested)
    return _resolve_revisits(captures)


def get_metadata_field(capture_metadata: Column, name: str) -> Column:
    """Return the first value of a named field in a capture's metadata records, or null."""
    lines = F.array_join(capture_metadata["fields"], "\n")
    return F.nullif(
        F.regexp_extract(lines, rf"(?im)^\Q{name}\E:[ \t]*(.*)$", 1), F.lit("")
    )


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    is_revisit = F.expr(
        "response.record_type = 'revisit' AND response.refers_to IS NOT NULL"
    )
    revisits = captures.where(is_revisit).selectExpr(
        "*", "response.refers_to AS wanted", "response.record_id AS own_id"
    )
    candidates = captures.selectExpr(
        "response.record_id AS wanted", "struct(response, metadata) AS original"
    )
    originals = candidates.join(
        revisits.select("wanted").distinct(), "wanted", "left_semi"
    ).dropDuplicates(["wanted"])
    resolved = salted_join(
        revisits, originals, ["wanted"], spread_by="own_id", how="left"
    ).drop("wanted", "own_id")
    return captures.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _parse_records(chunks: Iterator[bytes]) -> Iterator[dict]:
    """Parse one file's records from its blank-line-delimited chunks."""
    for raw_header in filter(None, (chunk.lstrip(b"\r\n") for chunk in chunks)):
        lines = (
            raw_header.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
            .split("\r\n")
        )
        pairs = [
            (name.lower(), value.strip(" \t"))
            for name, _, value in (line.partition(":") for line in lines[1:])
        ]
        header = dict(pairs)
        if (
            not raw_header.startswith(b"WARC/")
            or not header.get("content-length", "").isdecimal()
        ):
            yield {"record_type": DAMAGED, "payload": raw_header}
            continue

        length = int(header["content-length"])
        block = bytearray()
        while len(block) <= length and (chunk := next(chunks, None)) is not None:
            block += chunk
            block += _BLANK_LINE
        # A blank line must follow the block. The split may have consumed the block's trailing CRLF as part of it.
        if block[length:] != _BLANK_LINE and block[max(length - 2, 0) :] != _BLANK_LINE:
            yield {"record_type": DAMAGED, "payload": raw_header + _BLANK_LINE + block}
            continue

        content_type = header.get("content-type", "").lower()
        fields = b""
        payload = bytes(block[:length])
        if content_type.startswith("application/http"):
            fields, _, payload = payload.partition(_BLANK_LINE)
        elif content_type.startswith("application/warc-fields"):
            fields, payload = payload, b""
        yield {
            "record_type": header.get("warc-type"),
            "record_id": header.get("warc-record-id"),
            "concurrent_to": [
                value for name, value in pairs if name == "warc-concurrent-to"
            ],
            "refers_to": header.get("warc-refers-to"),
            "target_uri": header.get("warc-target-uri"),
            "date": header.get("warc-date"),
            "stated_digest": header.get("warc-payload-digest"),
            "fields": fields.decode(errors="replace"),
            "payload": payload,
        }
