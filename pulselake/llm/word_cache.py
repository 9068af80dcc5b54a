"""Batch tokenization backed by a fixed-size cache of token ids per word."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

from pulselake.llm.hashing import mix64

# A slot is four uint64s: three hold the word's bytes and length, the fourth the offset and count of its token ids.
_KEY_BYTES = 24
_SLOT_DTYPE = np.dtype((np.void, _KEY_BYTES + 8))
_KEY_MASKS = (
    np.uint8(255) * np.tri(_KEY_BYTES + 1, _KEY_BYTES + 8, -1, np.uint8)
).view(np.uint64)


class WordCache:
    """Splits texts into words and calls `encode_word` only on cache misses.

    The cache is direct-mapped: each word hashes to one slot, and a colliding word evicts it. Slots store
    the full word, so there are no false hits. Lookups are vectorized in NumPy across all words in a call.

    Args:
        joinable: For each byte pair, false if no token can span the pair and the tokens on either side are
            independent. Texts are split at these pairs.
        num_slots: Number of cache slots, at about 48 bytes each. Words of 24 bytes or more are not cached.
    """

    def __init__(
        self,
        encode_word: Callable[[bytes], list[int]],
        joinable: np.ndarray,
        num_slots: int = 2**21,
    ):
        self._encode_word = encode_word
        self._cuts = ~joinable.ravel()
        self._slots = np.zeros(num_slots, _SLOT_DTYPE)
        self._ids = np.empty(4 * num_slots, np.int32)
        self._used = 0

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        buffer = b"".join(texts)
        text_ends = np.cumsum([*map(len, texts)])
        boundaries = self._word_bounds(buffer, text_ends)
        cache_offsets, token_counts = self._places(
            buffer, boundaries[:-1], np.diff(boundaries)
        )
        output_offsets = np.append(0, np.cumsum(token_counts))
        token_ids = self._ids.take(
            np.repeat(cache_offsets - output_offsets[:-1], token_counts)
            + np.arange(output_offsets[-1])
        )
        if self._used > 3.9 * len(self._slots):
            self._slots, self._used = np.zeros_like(self._slots), 0
        return np.split(
            token_ids, output_offsets[np.searchsorted(boundaries, text_ends[:-1])]
        )

    def _word_bounds(self, buffer: bytes, text_ends: np.ndarray) -> np.ndarray:
        byte_values = np.frombuffer(buffer, np.uint8)
        is_boundary = np.ones(len(buffer) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        )
        is_boundary[text_ends] = True
        return np.flatnonzero(is_boundary)

    def _places(
        self, buffer: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the offset and count of each word's cached token ids, encoding any cache misses first."""
        padded = np.ndarray(
            len(buffer) + 1,
            _SLOT_DTYPE,
            buffer + bytes(_SLOT_DTYPE.itemsize),
            strides=1,
        )
        keys = padded[starts].view(np.uint64).reshape(-1, 4) & _KEY_MASKS.take(
            lengths, axis=0, mode="clip"
        )
        keys.view(np.uint8)[:, _KEY_BYTES - 1] = np.minimum(lengths, _KEY_BYTES)
        slot_indices = (
            mix64(mix64(keys[:, 0]) + keys[:, 1] ^ keys[:, 2]) % len(self._slots)
        ).view(np.int64)
        entries = self._slots.take(slot_indices).view(np.uint64).reshape(-1, 4)
        key_diff = entries ^ keys
        misses = np.flatnonzero(
            key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2] | (lengths >= _KEY_BYTES)
        )

        words = [
            buffer[start : start + size]
            for start, size in zip(starts[misses].tolist(), lengths[misses].tolist())
        ]
        token_spans = entries.view(np.int32)[:, -2:]
        entries[misses] = keys[misses]
        token_spans[misses] = self._remember(words)
        self._slots[slot_indices[misses]] = entries[misses].view(_SLOT_DTYPE).ravel()
        return token_spans.T

    def _remember(self, words: list[bytes]) -> np.ndarray:
        ids_by_word = {word: self._encode_word(word) for word in set(words)}
        token_id_lists = [*map(ids_by_word.get, words)]
        token_counts = np.fromiter(map(len, token_id_lists), np.int64)
        start_offset = self._used
        self._used += token_counts.sum()
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start_offset : self._used] = np.fromiter(
            chain.from_iterable(token_id_lists), np.int32
        )
        return np.column_stack(
            [start_offset + np.cumsum(token_counts) - token_counts, token_counts]
        )
