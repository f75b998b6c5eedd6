"""Tokenize documents and split them into chunks of token ids."""

import os
import re
import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickertone.llm.frames import utf8_bytes

TOKEN_BYTES = 4

_CACHE_BYTES = 40 * 2**20
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
# Each batch adds a chunk to the cache. Charging a minimum size per chunk bounds the number of chunks.
_LEAST_CHUNK_BYTES = 2**15

_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_SIGNS = "!#$%&)*,.:;?"
_PLAIN_WORD = re.compile(f"[{_LETTERS}]+")
_PROBE = (
    f"One, two  3\tit's\n\nÉté ... <b>\r\n42 so{_SIGNS} {_LETTERS} {' '.join(_LETTERS)}"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and split into chunks of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (packed little-endian uint32). Only a document's last chunk can be shorter than ``max_length``. A null or
    empty text yields one chunk containing only ``eos_id``. Rows are chunked independently, even if ``doc_id`` is null
    or duplicated. The tokenizer file is only needed on the driver.
    """
    if max_length < 1:
        raise ValueError(f"max_length must be positive, not {max_length}")
    # Python workers keep their copy of a broadcast between tasks, so the encoder and its word cache are reused.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _CachedEncoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in (
            source.slice(offset, 1000)
            for source in batches
            for offset in range(0, len(source), 1000)
        ):
            # Arrow's pool retains memory freed by earlier batches and other operators in this worker until released.
            pa.default_memory_pool().release_unused()
            chunks = []
            for row_index, ids in enumerate(encoder.encode(batch["text"])):
                ids += _pack_token_ids([eos_id])
                for chunk_index, start in enumerate(
                    range(0, len(ids) // TOKEN_BYTES, max_length)
                ):
                    chunk = ids[
                        start * TOKEN_BYTES : (start + max_length) * TOKEN_BYTES
                    ]
                    chunks.append(
                        (
                            row_index,
                            chunk_index,
                            start,
                            len(chunk) // TOKEN_BYTES,
                            chunk,
                        )
                    )
            row_indices, *columns = zip(*chunks)
            arrays = map(
                pa.array, columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary())
            )
            names = ["doc_id", "piece", "start", "length", "ids"]
            yield pa.record_batch(
                [batch["doc_id"].take(pa.array(row_indices)), *arrays], names
            )

    texts = docs.select("doc_id", utf8_bytes().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary",
    )


class _CachedEncoder:
    """A tokenizer with a size-bounded cache of token ids per word.

    Two fast paths are enabled, each only if it matches the full tokenizer's output on a probe string: encoding texts
    word by word, and passing words of plain Latin letters directly to the tokenizer's model, using a translation table
    in place of the normalizer and pre-tokenizer. The cache uses Arrow arrays, which take a quarter of a dict's memory.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize_piece = self._tokenizer.model.tokenize
        self._spelling = [self._spelled(chr(code)) for code in range(256)]
        for by_word, direct in ((True, True), (True, False), (False, False)):
            self._by_word = by_word
            self._direct = direct
            self._cache = []
            self._room = _CACHE_BYTES
            if self.encode(pa.array([_PROBE.encode()])) == [self._whole(_PROBE)]:
                break

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each UTF-8 encoded text."""
        if not self._by_word:
            return [
                self._whole(text.decode(errors="replace")) for text in texts.to_pylist()
            ]
        encode_words = self._with_signs_apart if self._direct else self._look_up
        return _encode_by_word(
            texts.cast(pa.binary()).view(pa.string()), encode_words
        ).to_pylist()

    def _with_signs_apart(self, words: pa.Array) -> pa.Array:
        """Encode words separately from their trailing punctuation, so each word is cached only once."""
        separated = pc.replace_substring_regex(
            words, f"^([{_LETTERS}]+)([{_SIGNS}]+)$", r"\1 \2"
        )
        return _encode_by_word(separated, self._look_up)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. Hashing the words and scanning the cache avoids a cache index."""
        cache = pa.Table.from_batches(self._cache, _CACHE_SCHEMA)
        word_indices = pc.index_in(cache["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_mask = np.ones(len(words), bool)
        miss_mask[hit_indices] = False
        new_words = words.filter(miss_mask)
        new_ids = pa.array(
            list(map(self._of_word, new_words.view(pa.binary()).to_pylist())),
            pa.binary(),
        )
        if len(new_words):
            self._remember(pa.record_batch([new_words, new_ids], _CACHE_SCHEMA))
        ids = pa.concat_arrays(
            [*cache["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        return ids.take(
            np.concatenate([hit_indices, np.flatnonzero(miss_mask)]).argsort()
        )

    def _of_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._direct and _PLAIN_WORD.fullmatch(text):
            return _pack_token_ids(
                [
                    token.id
                    for token in self._tokenize_piece(text.translate(self._spelling))
                ]
            )
        return self._whole(text)

    def _remember(self, chunk: pa.RecordBatch) -> None:
        """Cache a chunk. When the cache is full, evict the newest chunks, since common words are seen early."""
        self._cache.append(chunk)
        self._room -= max(chunk.nbytes, _LEAST_CHUNK_BYTES)
        if self._room < 0:
            while self._room < _CACHE_BYTES // 4:
                self._room += max(self._cache.pop().nbytes, _LEAST_CHUNK_BYTES)

    def _whole(self, text: str) -> bytes:
        return _pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _spelled(self, char: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = char if normalizer is None else normalizer.normalize_str(char)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )
        )


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode all distinct words in one ``encode_words`` call, then concatenate the token ids for each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    ids = encode_words(words.dictionary).cast(pa.large_binary()).take(words.indices)
    return pc.binary_join(
        pa.ListArray.from_arrays(word_lists.offsets, ids), pa.scalar(b"", ids.type)
    )


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
