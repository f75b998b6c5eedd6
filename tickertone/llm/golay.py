"""Locality-sensitive hashing of 64-bit fingerprints with the perfect binary Golay code (4,096 23-bit codewords).

A 23-bit segment is within Hamming distance 3 of exactly one codeword. If that distance is exactly 3, it is also at
distance 4 from five more. Two segments that differ in one or two bits always share one of these nearby codewords.

Each fingerprint is split into three segments. If two fingerprints differ in at most six bits, either one segment is
identical or two segments differ in at most two bits each. They therefore share an LSH key: a whole segment, or a pair
of codeword indices.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 6
KEY_BITS = 27

_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # (bit offset, width) of each segment.


def compute_lsh_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return LSH keys and each key's fingerprint index. Fingerprints within ``max_distance`` bits share a key."""
    bits = fingerprints.view(np.uint64)
    segments = [
        (bits >> np.uint64(offset)).astype(np.int64) & (2**width - 1)
        for offset, width in _SEGMENTS
    ]
    nearby_codewords = [find_nearby_codewords(segment) for segment in segments]
    if max_distance <= 4:
        # If no segment is identical, two differ in exactly one bit. One value in each such pair has even parity, and
        # its nearest codeword is also near the other, so it needs only that index: 33 keys per fingerprint instead of 88.
        for segment, indices in zip(segments, nearby_codewords):
            indices[np.bitwise_count(segment) % 2 == 0, 1:] = -1

    tables = [(segment, np.arange(len(bits))) for segment in segments]
    for left, right in combinations(nearby_codewords, 2):
        row_idx, left_idx, right_idx = np.nonzero(
            (left >= 0)[:, :, None] & (right >= 0)[:, None, :]
        )
        tables.append(
            (
                left[row_idx, left_idx] << _INDEX_BITS | right[row_idx, right_idx],
                row_idx,
            )
        )
    keys = [
        table_id << 2 * _INDEX_BITS | table_keys
        for table_id, (table_keys, _) in enumerate(tables)
    ]
    return np.concatenate(keys), np.concatenate([row_idx for _, row_idx in tables])


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of codewords within four bits of each 23-bit word, nearest first and padded to six with -1."""
    error_patterns = _SYNDROME_TABLE[_compute_syndromes(words)]
    return np.where(
        error_patterns >= 0, (words[:, None] ^ error_patterns) >> _CHECK_BITS, -1
    )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome, its remainder modulo the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    bit_masks = [1 << bit for bit in range(_WORD_BITS)]
    error_patterns = [
        sum(masks) for weight in range(5) for masks in combinations(bit_masks, weight)
    ]
    rows = [[] for _ in range(2**_CHECK_BITS)]
    for pattern, syndrome in zip(
        error_patterns, _compute_syndromes(np.array(error_patterns)).tolist()
    ):
        rows[syndrome].append(pattern)
    return np.array([row + [-1] * (6 - len(row)) for row in rows], np.int32)


_SYNDROME_TABLE = _build_syndrome_table()
