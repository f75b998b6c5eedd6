import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose, table
from tickertone.llm import golay, queries
from tickertone.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    with_component_ids,
)


def expected_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(1, len(words) - 3))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def expected_components(
    fingerprints: list[tuple], max_distance: int
) -> list[int | None]:
    components = {fp: {fp} for _, fp in fingerprints}
    for left, right in combinations(list(components), 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    return [
        min(
            (doc_id for doc_id, other in rows_with_id if other in components[fp]),
            default=None,
        )
        for _, fp in fingerprints
    ]


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def test_golay_code_is_perfect():
    codewords = golay.find_nearby_codewords(np.arange(2**11))
    assert np.bincount((codewords >= 0).sum(axis=1)).tolist() == [
        0,
        277,
        0,
        0,
        0,
        0,
        1771,
    ]


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_hamming_distance_share_an_lsh_key(distance):
    rng, n_pairs = random.Random(distance), 20_000
    originals = [rng.getrandbits(64) for _ in range(n_pairs)]
    perturbed = [
        fp ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        for fp in originals
    ]
    lsh_keys = (
        golay.compute_lsh_keys(np.array(side, np.uint64), distance)
        for side in (originals, perturbed)
    )
    shared_keys = np.intersect1d(
        *(indices << golay.KEY_BITS | keys for keys, indices in lsh_keys),
        assume_unique=True,
    )
    assert len(set((shared_keys >> golay.KEY_BITS).tolist())) == n_pairs


def test_components_match_brute_force_with_skewed_buckets_and_long_chains(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(60):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), 5 if step == 40 else 4))
        )
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(400)
    ]
    fingerprints = list(zip(rng.sample(range(1000), 461), map(signed, chain + cluster)))
    fingerprints_df = table(
        spark, fingerprints, "doc_id long, fingerprint long"
    ).select("doc_id", "fingerprint")
    result_df = with_component_ids(fingerprints_df, 4, tile_side=16).select(
        "doc_id", "component_id"
    )
    assert dict(result_df.collect()) == {
        doc_id: component
        for (doc_id, _), component in zip(
            fingerprints, expected_components(fingerprints, 4)
        )
    }


def test_edge_case_components_match_brute_force_and_deduplicate_to_one_document_each(
    spark,
):
    text = generate_prose(1, 3000)
    rows = make_edge_case_rows(
        text,
        f"{text} more",
        text.upper().replace(" ", "\n"),
        "a b c",
        "A  b\tC",
        "É",
        "é",
        "a b c d e",
    )
    fingerprints = [
        (doc_id, signed(expected_fingerprint(text))) for doc_id, text in rows
    ]
    expected = [
        (*row, component)
        for row, component in zip(fingerprints, expected_components(fingerprints, 4))
    ]
    assert [row[2] for row in expected[:7]] == [0, 0, 0, 3, 3, 5, 6]
    docs_df = documents(spark, rows)
    assert_same_rows(find_near_duplicates(docs_df).collect(), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        [row[:1] for row in expected if row[0] == row[2]],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_components_match_brute_force(spark, sample_dir):
    rows = (
        queries.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = [(doc_id, expected_fingerprint(text)) for doc_id, text in rows]
    expected = [
        (doc_id, f"{fp:016x}", component)
        for (doc_id, fp), component in zip(
            fingerprints, expected_components(fingerprints, 4)
        )
    ]
    assert_same_rows(queries.near_copies(spark, sample_dir).collect(), expected)
