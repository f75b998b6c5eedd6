import math
import random
import struct
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, table
from tickertone.llm import queries, tokens
from tickertone.llm.linear_grouping import plan_placements
from tickertone.llm.packing import assemble_sequences, pack_pieces
from tickertone.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path

PIECES_SCHEMA = "doc_id long, piece int, length long"


def validate_and_count_sequences(placements, capacity: int) -> int:
    """Count sequences in (sequence_id, offset, length) placements, asserting consecutive ids and no gap or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(
    lengths: list[int], capacity: int, num_groups: int, *large_thresholds: float
) -> int:
    plan = plan_placements(Counter(lengths), capacity, num_groups, large_thresholds)
    placements = []
    for rank, length in enumerate(sorted(lengths, reverse=True)):
        plan_entry = plan[bisect_right(plan, (rank + 1,)) - 1]
        sequence_index, slot_index = divmod(
            rank - plan_entry.first_rank, plan_entry.per_sequence
        )
        placements.append(
            (
                plan_entry.first_sequence + sequence_index,
                plan_entry.offset + slot_index * length,
                length,
            )
        )
    return validate_and_count_sequences(placements, capacity)


def expected_pieces(rows, tokenizer_path: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 40), max_size=150),
    st.integers(1, 20),
    st.sampled_from([0.01, 0.25, 0.6, 0.99]),
)
def test_every_plan_is_valid(lengths, num_groups, large_threshold):
    assert count_planned_sequences(
        lengths, 40, num_groups, large_threshold
    ) >= math.ceil(sum(lengths) / 40)


def test_configuration_packing_is_optimal_where_best_fit_is_not():
    # Best-fit packing needs 110 sequences for these lengths.
    assert (
        count_planned_sequences(
            [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120, 100, 5, 1 / 3, 1 / 5
        )
        == 90
    )


def test_typical_lengths_pack_close_to_lower_bound():
    rng = random.Random(1)
    lengths = [
        min(4096, math.ceil(rng.lognormvariate(6.3, 1.1))) for _ in range(50_000)
    ]
    assert (
        count_planned_sequences(lengths, 4096, 512, 1 / 3)
        <= 1.001 * sum(lengths) / 4096
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            plan_placements(
                {length: 10**12 // length for length in range(1, 513)}, 512, 64, [0.25]
            )
        )
        < 20 * 512
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoder_matches_tokenizer_even_on_cache_overflow(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 4000)
    monkeypatch.setattr(tokens, "_LEAST_CHUNK_BYTES", 100)
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text("utf-8")
    rng = random.Random(2)
    encoder = tokens._CachedEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *"aJsStÉßµªÿİΣ7'.,!#)<| \n ̌\x1f\x85주🚀",
        *" " * 6,
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for _ in range(1000):
        texts = [
            *("".join(rng.choices(fragments, k=12)) for _ in range(5)),
            "",
            " \x0b",
        ]
        for text, encoded in zip(
            texts, encoder.encode(pa.array(texts, pa.binary())), strict=True
        ):
            token_ids = tokenizer.encode(text, add_special_tokens=False).ids
            assert encoded == struct.pack(f"<{len(token_ids)}I", *token_ids), text
        assert sum(map(len, encoder._cache)) < 200


def test_invalid_utf8_is_tokenized_as_replacement_characters():
    # Synthetic input with intentionally invalid UTF-8.
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER_FILENAME)
    raw_text = b"ab\xff\xfe, cd\xc3. ef"
    token_ids = (
        Tokenizer.from_file(tokenizer_path)
        .encode(raw_text.decode(errors="replace"), add_special_tokens=False)
        .ids
    )
    encoder = tokens._CachedEncoder(Path(tokenizer_path).read_text("utf-8"))
    assert encoder.encode(pa.array([b"other", raw_text], pa.large_binary())[1:]) == [
        struct.pack(f"<{len(token_ids)}I", *token_ids)
    ]


def test_chunking_packing_and_assembly_are_lossless_for_edge_cases(spark):
    rows = make_edge_case_rows("a " * 63, "a " * 64, "a " * 127)
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER_FILENAME)
    packed_df = pack_pieces(
        tokenize_and_chunk(documents(spark, rows), tokenizer_path, 64, 1), 64
    )
    pieces = packed_df.collect()
    assert_same_rows(
        [piece[:5] for piece in pieces], expected_pieces(rows, tokenizer_path, 64)
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert len(sequences) == validate_and_count_sequences(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 64
    )
    assert all(
        sequences[piece.sequence_id].startswith(piece.ids, 4 * piece.offset)
        for piece in pieces
    )


def test_packs_equal_lengths_and_preserves_extra_columns(spark):
    packed_df = pack_pieces(
        table(spark, [(i % 7, None, 3) for i in range(100)], PIECES_SCHEMA), 10
    )
    assert (
        validate_and_count_sequences(
            packed_df.select("sequence_id", "offset", "length").collect(), 10
        )
        == 34
    )
    assert packed_df.select("row", "row_number", "place").distinct().collect() == [
        ("extra",) * 3
    ]


def test_empty_input_returns_no_rows(spark):
    assert queries.pack_with_checksums(documents(spark, [])).isEmpty()


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(
                spark, [(1, 0, length) for length in (None, 0, 5, 11)], PIECES_SCHEMA
            ),
            10,
        )


def test_sample_data_packing_is_lossless_and_near_optimal(spark, sample_dir):
    rows = (
        queries.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = expected_pieces(
        rows, resolve_tokenizer_path(queries.TOKENIZER_FILENAME), 4096
    )
    packed_rows = queries.packed_documents(spark, sample_dir).collect()
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    num_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 4096
    )
    assert num_sequences <= math.ceil(sum(row.length for row in packed_rows) / 4096) + 1
