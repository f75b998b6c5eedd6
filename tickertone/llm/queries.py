"""Queries that run the corpus operators with production settings on full tables from an input directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.exact_dedup import content_sha256, find_exact_copies
from tickertone.llm.frames import utf8_bytes
from tickertone.llm.mixing import mix_sources
from tickertone.llm.packing import pack_pieces
from tickertone.llm.quality_model import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from tickertone.llm.quality_rules import (
    PROSE_COMPRESSION_BANDS,
    QualityThresholds,
    apply_quality_rules,
)
from tickertone.llm.secret_scan import SECRET_PATTERNS, find_secrets
from tickertone.llm.sharding import assign_shards
from tickertone.llm.simhash import find_near_duplicates
from tickertone.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from tickertone.llm.warc_reader import (
    assemble_captures,
    get_metadata_field,
    read_records,
)
from tickertone.llm.warc_writer import PAGE_ID_FIELD, sha1_hex_to_base32, write_warc
from tickertone.session import materialize, new_scratch_path
from tickertone.sources.inputs import input_path, read_table

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
MAX_SEQUENCE_LENGTH = 4096
MIN_QUALITY_SCORE = 0.7
NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
NEAR_DEDUP_SETTINGS = {"shingle_words": 4, "max_distance": 4}
MIX_SETTINGS = {"weights": (5, 2, 1), "budget_share": 1.5, "max_repeats": 2}

# The default bands accept prose in any script and vocabulary, so most spam passes too. These lower bounds are tuned
# to this corpus: 10% below the median ratio for documents of 2,048 bytes or more, and 20% below it up to 512 bytes,
# where a single repeated line changes the ratio substantially.
QUALITY_BANDS = PROSE_COMPRESSION_BANDS | {
    256: (0.515, 0.95),
    512: (0.486, 0.855),
    1024: (0.465, 0.76),
    2048: (0.443, 0.73),
    4096: (0.419, 0.70),
    8192: (0.401, 0.69),
    16384: (0.384, 0.68),
    32768: (0.374, 0.67),
    65536: (0.361, 0.66),
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its position in a training sequence and a checksum of its token ids."""
    return pack_with_checksums(read_corpus_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets: counts and a digest of full pattern matches, and all spans as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return find_secrets(
        read_corpus_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_exact_copies(docs, carry={"text_sha256": content_sha256()})


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        docs,
        train_quality_with_holdout(docs, read_corpus_table(spark, data_dir, "labels")),
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot after a deterministic shuffle balanced by row count."""
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(utf8_bytes()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(utf8_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(materialize(doc_metadata), NUM_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and compression metrics, and whether it passes the quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs, QualityThresholds(bands=QUALITY_BANDS)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "ratio",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through new WARC archives and return each page's payload size, digest and revisit target."""
    path = new_scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), path, datetime.now(UTC))
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "sha1": F.sha1("payload"),
    }
    records = (
        read_records(spark, path)
        .withColumns(payload_columns)
        .drop("payload", "target_uri", "date", "stated_digest")
    )
    return assemble_captures(records).select(
        get_metadata_field(F.col("metadata"), PAGE_ID_FIELD)
        .cast("long")
        .alias("page_id"),
        F.coalesce("original.response.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        sha1_hex_to_base32(F.coalesce("original.response.sha1", "response.sha1")).alias(
            "payload_digest"
        ),
        "response.record_type",
        get_metadata_field(F.col("original.metadata"), PAGE_ID_FIELD)
        .cast("long")
        .alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"), **MIX_SETTINGS)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component of near-duplicates."""
    components = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), **NEAR_DEDUP_SETTINGS
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``conversations`` table.

    Also sets a small Arrow batch size unless the session already configures one. Several copies of each batch are
    held outside the executor's heap, and larger batches are no faster.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    return read_table(spark, input_path(data_dir, name))


def train_quality_with_holdout(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on ``labels.quality``, holding out a quarter of the documents for evaluation."""
    return train_quality_model(
        docs,
        labels.filter(~_is_holdout()).select("doc_id", F.col("quality").alias("label")),
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize, chunk and pack documents. Each chunk's token ids are replaced by their CRC-32 before packing."""
    chunks = tokenize_and_chunk(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        MAX_SEQUENCE_LENGTH,
        EOS_TOKEN_ID,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), MAX_SEQUENCE_LENGTH
    )


def _is_holdout() -> Column:
    return F.crc32(utf8_bytes(F.col("doc_id").cast("string"))) % 4 == 2
