"""Exact deduplication with multi-stage candidate filtering, using only DataFrame functions.

Texts are duplicates if they are identical after removing all ASCII whitespace. The first scan computes each text's
length and prefix hash. Texts with a unique length, and then those with a unique length and prefix hash, are ruled
out. Only the remaining candidates are re-read, fully hashed and grouped.

Candidate ids are passed to the second scan as a bounded-size Bloom filter, which avoids shuffling text for a join. A
false positive only costs an unnecessary hash.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.frames import WHITESPACE, text_or_empty
from tickertone.operators.groups import top_n_per_group
from tickertone.operators.joins import (
    build_bloom_filter,
    flag_bloom_matches,
    salted_join,
)
from tickertone.session import materialize, release_materialized

PREFIX_LENGTH = 256


def content_sha256() -> Column:
    """Return the SHA-256 hex digest of ``text`` with whitespace removed."""
    return F.sha2(_text_without_whitespace(), 256)


def find_exact_copies(
    docs: DataFrame,
    carry: Mapping[str, Column] | None = None,
    prefix_length: int = PREFIX_LENGTH,
) -> DataFrame:
    """Flag duplicates, returning ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns per row.

    Each duplicate group keeps the longest text in code points, breaking ties by lowest ``doc_id`` (nulls last). Null,
    empty and blank texts are treated as equal. Identical rows all count toward ``group_size``, and only one is kept.
    Empty input yields empty output, and unreferenced columns are ignored.
    """
    carry = carry or {}
    metadata_cols = [
        F.struct("doc_id", *(value.alias(name) for name, value in carry.items())).alias(
            "row"
        ),
        F.struct(-F.length(text_or_empty()), F.isnull("doc_id"), "doc_id").alias(
            "preference"
        ),
    ]
    signatures_df = materialize(
        docs.select(*metadata_cols, *_signature_columns(prefix_length))
    )
    bloom_df = _build_candidate_filter(signatures_df)

    unique_df = _flag_candidates(signatures_df, bloom_df).filter(~F.col("marked"))
    candidates_df = (
        _flag_candidates(docs.select(F.struct("*").alias("doc"), _id_hash()), bloom_df)
        .filter("marked")
        .select("doc.*")
    )
    hashed_df = materialize(
        candidates_df.select(
            *metadata_cols,
            F.unhex(content_sha256()).alias("digest"),
            F.monotonically_increasing_id().alias("tag")
        )
    )
    canonical_row = F.min(F.struct("preference", "tag")).alias("best")
    groups_df = hashed_df.groupBy("digest").agg(
        canonical_row, F.count("*").alias("group_size")
    )
    resolved_df = salted_join(
        hashed_df, groups_df, ["digest"], spread_by="tag"
    ).selectExpr(
        "row",
        "best.preference.doc_id AS keep_id",
        "group_size",
        "tag = best.tag AS kept",
    )
    result_df = resolved_df.union(
        unique_df.selectExpr("row", "row.doc_id", "1L", "true")
    )
    return result_df.select(
        "row.doc_id",
        "keep_id",
        "group_size",
        "kept",
        *(F.col("row")[name].alias(name) for name in carry)
    )


def drop_exact_copies(docs: DataFrame, prefix_length: int = PREFIX_LENGTH) -> DataFrame:
    """Return the rows that :func:`find_exact_copies` keeps, with all their columns. Unique texts are not shuffled."""
    signatures_df = materialize(docs.select(*_signature_columns(prefix_length)))
    bloom_df = _build_candidate_filter(signatures_df)
    release_materialized(signatures_df)
    flagged_df = _flag_candidates(
        docs.select(F.struct("*").alias("row"), "doc_id", "text", _id_hash()), bloom_df
    )
    hashed_df = flagged_df.filter("marked").select(
        "row",
        "doc_id",
        content_sha256().alias("digest"),
        F.length(text_or_empty()).alias("chars"),
    )
    deduped_df = top_n_per_group(
        hashed_df, ["digest"], [F.desc("chars"), F.asc_nulls_last("doc_id")], 1
    )
    return (
        flagged_df.filter(~F.col("marked"))
        .select("row")
        .union(deduped_df.select("row"))
        .select("row.*")
    )


def _text_without_whitespace() -> Column:
    content = text_or_empty()
    for char in WHITESPACE:
        content = F.replace(content, F.lit(char))
    return content


def _id_hash() -> Column:
    return F.xxhash64("doc_id").alias("id_hash")


def _signature_columns(prefix_length: int) -> list[Column]:
    prefix_hash = F.xxhash64(F.substring(_text_without_whitespace(), 1, prefix_length))
    return [
        _id_hash(),
        F.octet_length(_text_without_whitespace()).alias("length"),
        prefix_hash.alias("prefix"),
    ]


def _build_candidate_filter(signatures_df: DataFrame) -> DataFrame:
    candidates_df = signatures_df.select("id_hash", "length", "prefix")
    for keys in (["length"], ["length", "prefix"]):
        # Anti-join singleton groups by id instead of joining rows to their groups, which avoids skew on large groups.
        groups_df = candidates_df.groupBy(*keys).agg(
            F.count("*").alias("members"), F.min("id_hash").alias("id_hash")
        )
        candidates_df = candidates_df.join(
            groups_df.filter("members = 1"), ["id_hash", *keys], "left_anti"
        )
    return materialize(build_bloom_filter(candidates_df, F.col("id_hash")))


def _flag_candidates(df: DataFrame, bloom_df: DataFrame) -> DataFrame:
    return flag_bloom_matches(df, F.col("id_hash"), bloom_df, "marked")
