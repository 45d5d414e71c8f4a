"""Batch tokenization with a `tokenizers` file, caching the token ids of each distinct word."""

from __future__ import annotations

import os
import string
import zlib
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from checklake.llm.batches import TextBuffer, sizes_to_offsets, build_byte_mask

# Each lookup scans the whole word cache, so larger text slices amortize the cost.
SLICE_BYTES = 4 << 20
REMEMBERED_WORDS = 2_000_000
WORDS_PER_CALL = 4096

# Final UTF-8 bytes that identify a character as non-whitespace or as a letter, respectively.
VISIBLE_END_BYTE_MASK = build_byte_mask(
    bytes([*range(0x21, 0x7F), *range(0x80, 0xC0)])
) & ~build_byte_mask(
    bytes(chr(point).encode()[-1] for point in range(0x3001) if chr(point).isspace())
)
LATIN_LETTER_END_BYTE_MASK = build_byte_mask(
    bytes(
        chr(point).encode()[-1] for point in range(0xC0, 0x100) if chr(point).isalpha()
    )
)

# Sample text used to detect whether splitting into words changes a tokenizer's output.
PROBE_TEXT = (
    "It's 12.50,  isn't it?\n\n They'll say\t\"no\"...\r\nÉté, ΟΔΟΣ. e\u0301 \u0301x a\xa0 b "
    "\u2003 c 東京 is big! x_y-z (of the) 'd a'b in the #tag $5 end. "
)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name).read_bytes()


class Encoder:
    """Caching encoder that matches the tokenizer's full-text output, without adding special tokens.

    Texts are split at the tokenizer's own pre-tokenization boundaries, and the ids of each chunk
    are cached. Falls back to encoding whole texts if splitting changes the tokenizer's output.
    """

    def __init__(self, vocabulary: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()
        self.joins = _build_no_split_table(self.tokenizer)
        self.by_word = self._cuts_are_safe()

    def encode(self, texts: TextBuffer, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with `end_id` appended to each text, and per-text offsets."""
        ids, bounds = (
            self._by_word(texts)
            if self.by_word
            else _unpack_token_ids(self._ask(texts.to_arrow()))
        )
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _cuts_are_safe(self) -> bool:
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if (
            pre_tokenizer is None
            or len(pre_tokenizer.pre_tokenize_str("of the, and")) < 4
        ):
            return False
        probe = TextBuffer.of(pa.array([PROBE_TEXT]))
        return np.array_equal(
            self._by_word(probe)[0], _unpack_token_ids(self._ask(probe.to_arrow()))[0]
        )

    def _by_word(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        normalized_chunks, chunk_offsets = TextBuffer(
            _normalize_latin_bytes(texts.data), texts.bounds
        ).cut(self.joins)
        words, word_indices = TextBuffer(
            texts.data, normalized_chunks.bounds
        ).distinct()
        ids, bounds = _unpack_token_ids(
            self._recall(words.to_arrow()).take(word_indices)
        )
        return ids, bounds[chunk_offsets]

    def _recall(self, words: pa.Array) -> pa.Array:
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        word_indices = pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        self.ids = pa.concat_arrays([self.ids, self._ask(new_words)])
        self.words = pa.concat_arrays([self.words, new_words])
        return self.ids.take(cache_indices)

    def _ask(self, texts: pa.Array) -> pa.Array:
        """Tokenize texts without the cache and return each text's ids packed into bytes."""
        ids, sizes = [], []
        for start in range(0, len(texts), WORDS_PER_CALL):
            batch = [
                t.decode(errors="replace")
                for t in texts[start:][:WORDS_PER_CALL].to_pylist()
            ]
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                sizes.append(len(encoding))
        return TextBuffer(
            np.array(ids, "<i4").view(np.uint8), 4 * sizes_to_offsets(sizes)
        ).to_arrow()

    def _forget(self) -> None:
        self.words = self.ids = pa.array([], pa.large_binary())


@lru_cache(maxsize=1)
def encoder_for(vocabulary: bytes) -> Encoder:
    """Return this worker's shared encoder, so its word cache is reused across tasks."""
    return Encoder(vocabulary)


def ids_crc32(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Compute the CRC-32 of each segment of little-endian 32-bit ids."""
    segments = zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
    return pa.array([zlib.crc32(ids[start:end]) for start, end in segments], pa.int64())


def _unpack_token_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = TextBuffer.of(packed)
    return data.view("<i4"), bounds // 4


def _normalize_latin_bytes(data: np.ndarray) -> np.ndarray:
    """Return a copy with the last byte of each accented Latin-1 letter replaced by an ASCII letter."""
    normalized = data.copy()
    last_byte_indices = np.flatnonzero(data[:-1] == 0xC3) + 1
    normalized[
        last_byte_indices[LATIN_LETTER_END_BYTE_MASK[data[last_byte_indices]]]
    ] = ord("a")
    return normalized


def _build_no_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table marking the pairs of adjacent normalized bytes that must not be split.

    Splits are allowed before whitespace that follows a visible character, and between a letter and
    punctuation, but never inside one of the tokenizer's added tokens.
    """
    can_split = np.outer(VISIBLE_END_BYTE_MASK, build_byte_mask(b" \n"))
    can_split |= np.outer(
        build_byte_mask(string.ascii_letters.encode()),
        build_byte_mask(string.punctuation.encode()),
    )
    for token in tokenizer.get_added_tokens_decoder().values():
        token_bytes = _normalize_latin_bytes(
            np.frombuffer(token.content.encode(), np.uint8)
        )
        can_split[token_bytes[:-1], token_bytes[1:]] = False
    return ~can_split
