"""Split texts into shards of phrases and partition the phrases into ranges by prefix.

A phrase's path is its language followed by its words, so a language-only path holds that language's total word count.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulselake.llm.count_automaton import (
    END_LABEL,
    CountAutomaton,
    Phrases,
    to_binary_array,
    from_binary_array,
    sort_keys,
)
from pulselake.llm.hashing import mix64

# Breaks are phrase boundaries. Blanks delimit the words within a phrase.
_BREAKS, _BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
_IN_WORD, _BLANK, _BREAK = range(3)
_BYTE_CLASSES = bytes(
    _BREAK if byte in _BREAKS else _BLANK if byte in _BLANKS else _IN_WORD
    for byte in range(256)
)


@dataclass(frozen=True)
class PrefixPartitioner:
    """Partitions phrases into `count` ranges by hashing their shortest prefix that is not `hot`.

    A prefix normally shares a range with all its extensions. To avoid skew, extensions of a hot prefix, such
    as a language or 'of the', are distributed by the next word. A phrase that is itself hot is hashed in full.
    """

    count: int
    hot: CountAutomaton | None = None

    def of(self, phrases: Phrases) -> np.ndarray:
        """Return the range id of each phrase."""
        return self._hashed(phrases, self._hot_lengths(phrases))

    def deal(self, windows: Phrases) -> tuple[Phrases, np.ndarray]:
        """Split a shard's windows into single-range phrases, preserving counts. Return the phrases and range ids."""
        hot_lengths = self._hot_lengths(windows)
        paths = []
        counts = []
        for length in range(1, hot_lengths.max() + 1):
            prefixes = windows.labels[:length].compress(hot_lengths >= length, axis=1)
            _, first_indices, occurrences = np.unique(
                sort_keys(prefixes), return_index=True, return_counts=True
            )
            paths.append(prefixes[:, first_indices])
            counts.append(occurrences)
        non_hot_windows = replace(windows, counted_from=hot_lengths)[
            np.flatnonzero(windows.lengths() > hot_lengths)
        ]
        phrases = non_hot_windows + Phrases.of_paths(windows.symbols, paths, counts)
        return phrases, self._hashed(phrases, phrases.counted_from)

    def _hot_lengths(self, phrases: Phrases) -> np.ndarray:
        return (
            self.hot.matched_lengths(phrases)
            if self.hot
            else np.zeros(len(phrases), np.int16)
        )

    def _hashed(self, phrases: Phrases, max_depths: np.ndarray) -> np.ndarray:
        symbol_hashes = np.fromiter(
            map(zlib.crc32, phrases.symbols.to_numpy(zero_copy_only=False)), np.uint64
        )
        hashes = np.ones(len(phrases), np.uint64)
        for depth, labels in enumerate(phrases.labels):
            active_indices = np.flatnonzero(
                (max_depths >= depth) & (labels != END_LABEL)
            )
            hashes[active_indices] = mix64(
                hashes[active_indices] + symbol_hashes[labels[active_indices]]
            )
        return (hashes % self.count).astype(np.int64)


def iter_shards(
    batches: Iterable[pa.RecordBatch], max_words: int, shard_bytes: int
) -> Iterator[Phrases]:
    """Yield sliding windows of up to `max_words` words from `lang` and `text` rows, about `shard_bytes` at a time.

    A window counts once for each of its prefixes. A long text spans several shards without losing any window.
    """
    for rows in _rebatch_by_size(batches, shard_bytes):
        words, word_offsets, segment_ids, text_indices = _words(rows["text"])
        languages = rows["lang"].cast(pa.large_binary()).combine_chunks()
        encoded = pa.concat_arrays([languages, words]).dictionary_encode()
        language_labels, word_labels = np.split(encoded.indices.to_numpy(), [len(rows)])
        word_labels, segment_ids = np.pad(
            [word_labels, segment_ids],
            [(0, 0), (0, max_words)],
            constant_values=END_LABEL,
        )
        shard_starts = np.flatnonzero(np.diff(word_offsets // shard_bytes, prepend=-1))
        for start, stop in zip(shard_starts, [*shard_starts[1:], len(words)]):
            labels = [language_labels[text_indices[start:stop]]]
            for shifted in (
                slice(start + shift, stop + shift) for shift in range(max_words)
            ):
                labels.append(
                    np.where(
                        segment_ids[shifted] == segment_ids[start:stop],
                        word_labels[shifted],
                        END_LABEL,
                    )
                )
            labels = np.vstack(labels)
            yield Phrases(
                encoded.dictionary,
                labels,
                np.ones(stop - start, np.int64),
                np.zeros(stop - start, np.int16),
            )


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables with at most `max_bytes` of text. An oversized row gets its own table."""
    buffered, remaining_bytes = [], max_bytes
    for batch in batches:
        start = 0
        for row_index, size in enumerate(
            pc.binary_length(batch["text"]).to_numpy().tolist()
        ):
            if size >= remaining_bytes and remaining_bytes < max_bytes:
                yield pa.Table.from_batches([*buffered, batch[start:row_index]])
                buffered = []
                remaining_bytes = max_bytes
                start = row_index
            remaining_bytes -= size + 1
        buffered.append(batch[start:])
    if remaining_bytes < max_bytes:
        yield pa.Table.from_batches(buffered)


def _words(
    texts: pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts into ASCII-lowercased words, with each word's byte offset, segment id and text index."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts), *pa.array(["", "\n"], texts.type)
    )
    content, text_offsets = from_binary_array(
        terminated.cast(pa.large_binary()).combine_chunks()
    )
    byte_classes = np.frombuffer(content.tobytes().translate(_BYTE_CLASSES), np.uint8)
    boundaries = np.flatnonzero(np.diff(byte_classes == _IN_WORD, prepend=False))
    words = to_binary_array(content, np.append(boundaries, len(content)))
    word_offsets = boundaries[::2]

    def count_preceding(positions: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.bincount(
                np.searchsorted(word_offsets, positions),
                minlength=len(word_offsets) + 1,
            )[:-1],
            dtype=np.int32,
        )

    return (
        words.take(np.arange(0, len(boundaries), 2)),
        word_offsets,
        count_preceding(np.flatnonzero(byte_classes == _BREAK)),
        count_preceding(text_offsets[1:]),
    )
