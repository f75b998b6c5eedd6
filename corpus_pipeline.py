"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and sequence packing.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns, including
any extra columns regardless of their names. Null text is treated as empty, long texts are not truncated, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import queries
from tickertone.llm.exact_dedup import drop_exact_copies
from tickertone.llm.mixing import resample_documents
from tickertone.llm.quality_model import score_quality
from tickertone.llm.simhash import drop_near_duplicates
from tickertone.session import materialize, release_materialized


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality rows using a classifier trained on ``labels``. With no labels, all rows are kept.

    Scores depend only on the text, so duplicate rows are kept or dropped together and null ids have no effect.
    """
    model = queries.train_quality_with_holdout(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )
    scored_df = score_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored_df.filter(F.col("score") >= queries.MIN_QUALITY_SCORE).select("row.*")


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by lowest id (nulls last)."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all rows with the lowest id (nulls last) in each near-duplicate cluster."""
    return drop_near_duplicates(docs, **queries.NEAR_DEDUP_SETTINGS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size, emitting each row zero, one or two times with its original id.

    Null is treated as a separate source, and identical rows are emitted the same number of times.
    """
    return resample_documents(docs, **queries.MIX_SETTINGS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document to a sequence, including documents with null or duplicate ids."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet for the next stage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs
