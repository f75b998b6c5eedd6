"""End-to-end tests for the corpus pipeline. The low-quality texts are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose, table

LABELS_SCHEMA = "doc_id long, quality int"


def test_stages_produce_expected_rows_and_preserve_schema(spark, tmp_path):
    long_text = generate_prose(500, 3000)
    texts = [
        (
            generate_prose(doc_id, 90)
            if doc_id % 4
            else generate_prose(doc_id, 90).replace(" ", "### ")
        )
        for doc_id in range(80)
    ]
    rows = make_edge_case_rows(
        *texts, texts[1].replace(" ", "  "), long_text, f"{long_text} more"
    )
    docs = documents(
        spark,
        [(doc_id, text, [None, "a", "b"][(doc_id or 0) % 3]) for doc_id, text in rows],
    )
    labels_df = table(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)], LABELS_SCHEMA
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    id_counts_by_stage, input_dtypes = {}, docs.dtypes
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / stage_name))
        docs = spark.read.parquet(str(tmp_path / stage_name))
        id_counts_by_stage[stage_name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    after_quality, after_exact_dedup, after_near_dedup, after_mixing, _ = (
        id_counts_by_stage.values()
    )
    assert [doc_id for doc_id in range(83) if doc_id not in after_quality] == list(
        range(0, 80, 4)
    )
    assert (
        after_quality[-5],
        after_exact_dedup[-5],
        after_exact_dedup[1],
        after_exact_dedup[80],
        after_exact_dedup[82],
        after_exact_dedup[None],
    ) == (2, 1, 0, 1, 1, 1)
    assert after_exact_dedup - after_near_dedup == {82: 1}
    assert (
        after_mixing.keys() <= after_near_dedup.keys()
        and max(after_mixing.values()) == 2
    )
    assert (
        Counter(row.doc_id for row in docs.filter("piece = 0").collect())
        == after_mixing
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
