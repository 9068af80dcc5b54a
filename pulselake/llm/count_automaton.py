"""Construction, union and composition of weighted acyclic automata for phrase counting.

Each automaton is a deterministic transducer from words to counts: traversing a phrase emits the count
of each of its prefixes, one per arc. A weight of 0 marks an intermediate prefix with no count of its own.

Automata are built from sorted phrases following Daciuk, Mihov, Watson and Watson (2000). Each phrase adds
arcs only after its common prefix with the previous phrase, and each completed state is replaced by an
equivalent state from a register. Every step is vectorised in NumPy across all phrases at the same depth.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_LABEL = -1
# The state with no outgoing arcs. The start state is always the last state.
_SINK_STATE = 0


@dataclass(frozen=True)
class Phrases:
    """A columnar batch of phrases, each of which can also contribute counts to its prefixes.

    Attributes:
        symbols: The distinct words, as bytes.
        labels: A (depth, phrase) matrix of indices into `symbols`, padded with `END_LABEL`.
        counts: The amount each phrase adds to the weights along its path.
        counted_from: The first depth at which each phrase's count is added.
    """

    symbols: pa.LargeBinaryArray
    labels: np.ndarray
    counts: np.ndarray
    counted_from: np.ndarray

    @classmethod
    def of_paths(
        cls,
        symbols: pa.Array,
        paths: Sequence[np.ndarray],
        counts: Sequence[np.ndarray],
    ) -> "Phrases":
        """Build a batch from one label matrix per phrase length. Counts apply to full phrases, not their prefixes."""
        lengths = np.repeat(
            [len(matrix) for matrix in paths], [matrix.shape[1] for matrix in paths]
        ).astype(np.int16)
        labels = np.full((lengths.max(initial=1), len(lengths)), END_LABEL, np.int32)
        start = 0
        for matrix in filter(np.size, paths):
            labels[: len(matrix), start : start + matrix.shape[1]] = matrix
            start += matrix.shape[1]
        return cls(
            symbols,
            labels,
            np.concatenate([np.empty(0, np.int64), *counts]),
            lengths - 1,
        )

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> "Phrases":
        """Build a batch from non-empty word lists, each with a count of 1."""
        words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
        lengths = pc.list_value_length(word_lists).to_numpy()
        labels = np.full((len(word_lists), lengths.max(initial=1)), END_LABEL, np.int32)
        labels[np.arange(labels.shape[1]) < lengths[:, None]] = words.indices.to_numpy()
        return cls(
            words.dictionary, labels.T, np.ones(len(word_lists), np.int64), lengths - 1
        )

    def __len__(self) -> int:
        return len(self.counts)

    def __getitem__(self, indices: np.ndarray | slice) -> "Phrases":
        labels = (
            self.labels[:, indices]
            if isinstance(indices, slice)
            else self.labels.take(indices, axis=1)
        )
        return Phrases(
            self.symbols, labels, self.counts[indices], self.counted_from[indices]
        )

    def __add__(self, other: "Phrases") -> "Phrases":
        """Concatenate two batches. `other` must use the same symbols and must not exceed this batch's depth."""
        padded = np.pad(
            other.labels,
            [(0, len(self.labels) - len(other.labels)), (0, 0)],
            constant_values=END_LABEL,
        )
        labels = np.hstack([self.labels, padded])
        counts = np.append(self.counts, other.counts)
        return Phrases(
            self.symbols,
            labels,
            counts,
            np.append(self.counted_from, other.counted_from),
        )

    def lengths(self) -> np.ndarray:
        """Return the number of words in each phrase."""
        return (self.labels != END_LABEL).sum(axis=0, dtype=np.int16)

    def as_lists(self) -> pa.ListArray:
        """Return each phrase as a list of words."""
        words = self.symbols.take(self.labels.T[self.labels.T != END_LABEL]).cast(
            pa.string()
        )
        return pa.ListArray.from_arrays(
            _offsets(self.lengths()).astype(np.int32), words
        )

    def automata(
        self, partition_ids: np.ndarray
    ) -> Iterator[tuple[int, "CountAutomaton"]]:
        """Sort the phrases and yield a (partition id, automaton) pair for each partition."""
        order = np.argsort(sort_keys([partition_ids, *self.labels]))
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(partition_ids[order], prepend=-1)), len(order)]
        ):
            yield int(partition_ids[order[start]]), CountAutomaton.from_sorted(
                self[order[start:stop]]
            )

    def automaton(self) -> "CountAutomaton":
        """Sort the phrases and build a single automaton from them."""
        return CountAutomaton.from_sorted(self[np.argsort(sort_keys(self.labels))])


@dataclass(frozen=True)
class CountAutomaton:
    """A weighted automaton in CSR layout. State s has the arcs `first_arcs[s]:first_arcs[s + 1]`, sorted by label."""

    symbols: pa.LargeBinaryArray
    first_arcs: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    targets: np.ndarray

    @classmethod
    def from_sorted(cls, phrases: Phrases) -> "CountAutomaton":
        """Build from phrases sorted by label, summing duplicates and merging equivalent states at each depth."""
        # At each depth, whether a phrase has diverged from the previous phrase.
        diverged = np.zeros((len(phrases.labels) + 1, len(phrases)), bool)
        diverged[:, :1] = True
        for depth, labels in enumerate(phrases.labels):
            diverged[depth + 1, 1:] = diverged[depth, 1:] | (labels[1:] != labels[:-1])

        arcs = [np.empty((0, 3), np.int64)]
        degrees = [[0]]
        targets = np.full(len(phrases), _SINK_STATE)
        for depth, labels in reversed([*enumerate(phrases.labels)]):
            phrase_indices = np.flatnonzero(diverged[depth + 1] & (labels != END_LABEL))
            if not len(phrase_indices):
                continue
            depth_counts = phrases.counts * (
                (phrases.counted_from <= depth) & (labels != END_LABEL)
            )
            new_arcs = np.column_stack(
                [
                    labels[phrase_indices],
                    np.add.reduceat(depth_counts, phrase_indices),
                    targets[phrase_indices],
                ]
            )
            # Identify each state by the index of the first phrase that passes through it.
            sources = np.flatnonzero(diverged[depth])[
                np.cumsum(diverged[depth])[phrase_indices] - 1
            ]
            first_arcs = np.flatnonzero(np.diff(sources, prepend=-1))
            states, distinct_arcs, distinct_degrees = _deduplicate_states(
                new_arcs, first_arcs
            )
            targets = np.full(len(phrases), _SINK_STATE)
            targets[sources[first_arcs]] = states + sum(map(len, degrees))
            arcs.append(distinct_arcs)
            degrees.append(distinct_degrees)
        return cls(
            phrases.symbols, _offsets(np.concatenate(degrees)), *np.concatenate(arcs).T
        )._with_own_symbols()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountAutomaton":
        """Deserialise an automaton written by `to_bytes`."""
        batch = pa.ipc.open_stream(
            data, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        symbol_bytes, sizes, degrees, labels, weights, deltas = (
            column.values.to_numpy() for column in batch.columns
        )
        targets = np.cumsum(deltas, dtype=deltas.dtype)
        return cls(
            to_binary_array(symbol_bytes, _offsets(sizes)),
            _offsets(degrees),
            labels,
            weights,
            targets,
        )

    def to_bytes(self) -> bytes:
        """Serialise to a compressed Arrow IPC stream. Targets are mostly consecutive, so they are delta-encoded."""
        symbol_bytes, offsets = from_binary_array(self.symbols)
        targets = _downcast(self.targets)
        numbers = map(
            _downcast,
            (np.diff(offsets), np.diff(self.first_arcs), self.labels, self.weights),
        )
        columns = [
            symbol_bytes,
            *numbers,
            np.diff(targets, prepend=targets.dtype.type(0)),
        ]
        names = ["letters", "sizes", "degrees", "labels", "weights", "steps"]
        batch = pa.record_batch(
            [pa.LargeListArray.from_arrays(_offsets([len(c)]), c) for c in columns],
            names,
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write(batch)
        return sink.getvalue().to_pybytes()

    @property
    def start(self) -> int:
        """The id of the start state."""
        return len(self.first_arcs) - 2

    def matched_lengths(self, phrases: Phrases) -> np.ndarray:
        """Return the length, in words, of each phrase's longest matching prefix."""
        label_map = self._labels_of(phrases.symbols)
        lengths = np.zeros(len(phrases), np.int16)
        active = np.arange(len(phrases))
        states = np.full(len(phrases), self.start)
        for labels in phrases.labels:
            matched, arcs = self._follow(states, label_map[labels[active]])
            active = active[matched]
            states = self.targets[arcs]
            lengths[active] += 1
        return lengths

    def compose(self, other: "CountAutomaton") -> Phrases:
        """Return the phrases both automata accept, with weights multiplied. Only reachable state pairs are visited."""
        label_map = other._labels_of(self.symbols)
        paths = []
        weights = []
        path = np.empty((0, 1), np.int32)
        left_states = np.array([self.start])
        right_states = np.array([other.start])
        while len(left_states):
            pair_indices, left_arcs = self._leaving(left_states)
            matched, right_arcs = other._follow(
                right_states[pair_indices], label_map[self.labels[left_arcs]]
            )
            left_arcs = left_arcs[matched]
            path = np.vstack([path[:, pair_indices[matched]], self.labels[left_arcs]])
            left_states = self.targets[left_arcs]
            right_states = other.targets[right_arcs]
            products = self.weights[left_arcs].astype(np.int64) * other.weights[
                right_arcs
            ].astype(np.int64)
            paths.append(path[:, products > 0])
            weights.append(products[products > 0])
        return Phrases.of_paths(self.symbols, paths, weights)

    def _leaving(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs of `states` as (source indices into `states`, arc indices)."""
        first_arcs = self.first_arcs[states]
        degrees = self.first_arcs[1:][states] - first_arcs
        source_indices = np.repeat(np.arange(len(states)), degrees)
        return source_indices, (first_arcs - _offsets(degrees)[:-1])[
            source_indices
        ] + np.arange(len(source_indices))

    def _follow(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the (state, label) pairs that have an arc, and the matching arcs."""
        valid_indices = np.flatnonzero(labels != END_LABEL)
        lookup_keys = (
            states[valid_indices].astype(np.int64) * len(self.symbols)
            + labels[valid_indices]
        )
        arcs = np.searchsorted(self._arc_keys, lookup_keys)
        exists = self._arc_keys.take(arcs, mode="clip") == lookup_keys
        return valid_indices[exists], arcs[exists]

    @cached_property
    def _arc_keys(self) -> np.ndarray:
        return (
            np.repeat(np.arange(self.start + 1), np.diff(self.first_arcs))
            * len(self.symbols)
            + self.labels
        )

    def _labels_of(self, symbols: pa.Array) -> np.ndarray:
        """Map another symbol table's labels to this automaton's. Unknown words and `END_LABEL` map to `END_LABEL`."""
        return np.append(
            pc.index_in(symbols, self.symbols).fill_null(END_LABEL).to_numpy(),
            np.int32(END_LABEL),
        )

    def _with_own_symbols(self) -> "CountAutomaton":
        is_used = np.zeros(len(self.symbols), bool)
        label_map = np.empty(len(self.symbols), np.int32)
        is_used[self.labels] = True
        used_labels = np.flatnonzero(is_used)
        label_map[used_labels] = np.arange(len(used_labels))
        return replace(
            self, symbols=self.symbols.take(used_labels), labels=label_map[self.labels]
        )


def union(automata: Sequence[CountAutomaton], min_count: int = 1) -> Phrases:
    """Sum phrase weights across the automata and return the phrases whose total is at least `min_count`.

    The automata are traversed in lockstep, as in the subset construction. A phrase is never more frequent
    than its prefix, so the traversal is pruned at prefixes below the threshold.
    """
    stacked, states = _stack_automata(automata)
    num_symbols = len(stacked.symbols)
    paths = []
    weights = []
    path = np.empty((0, 1), np.int32)
    prefixes = np.zeros(len(states), np.int64)
    while len(states):
        source_indices, arcs = stacked._leaving(states)
        keys, prefixes = np.unique(
            prefixes[source_indices] * num_symbols + stacked.labels[arcs],
            return_inverse=True,
        )
        sums = np.zeros(len(keys), np.int64)
        np.add.at(sums, prefixes, stacked.weights[arcs].astype(np.int64))
        prefix_mask = (sums >= min_count) | (sums == 0)
        arc_mask = prefix_mask[prefixes]
        keys = keys[prefix_mask]
        sums = sums[prefix_mask]
        states = stacked.targets[arcs[arc_mask]]
        prefixes = (np.cumsum(prefix_mask) - 1)[prefixes[arc_mask]]
        path = np.vstack(
            [path.take(keys // num_symbols, axis=1), keys % num_symbols], dtype=np.int32
        )
        paths.append(path.compress(sums > 0, axis=1))
        weights.append(sums[sums > 0])
    return Phrases.of_paths(stacked.symbols, paths, weights)


def sort_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each row's labels as an order-preserving integer key. Keys are equal if and only if the rows are."""
    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 2
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + (column + 1)
    return keys


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap the bytes of `data` as a zero-copy Arrow binary array, split at `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(array: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow binary array. Inverse of `to_binary_array`."""
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _deduplicate_states(
    arcs: np.ndarray, first_arcs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate the states whose arcs start at `first_arcs`.

    Returns an id for each input state, followed by the arcs and out-degrees of the distinct states.
    """
    arc_size = arcs[0].nbytes
    register = to_binary_array(
        arcs, np.append(first_arcs, len(arcs)) * arc_size
    ).dictionary_encode()
    data, offsets = from_binary_array(register.dictionary)
    return (
        register.indices.to_numpy(),
        data.view(np.int64).reshape(-1, 3),
        np.diff(offsets) // arc_size,
    )


def _stack_automata(
    automata: Sequence[CountAutomaton],
) -> tuple[CountAutomaton, np.ndarray]:
    """Concatenate automata over a shared symbol table, returning the result and each input's start state."""
    shared_symbols = pa.concat_arrays(
        [automaton.symbols for automaton in automata]
    ).dictionary_encode()
    label_maps = np.split(
        shared_symbols.indices.to_numpy(),
        np.cumsum([len(automaton.symbols) for automaton in automata]),
    )
    state_offsets = _offsets([automaton.start + 1 for automaton in automata])
    stacked = CountAutomaton(
        shared_symbols.dictionary,
        _offsets(
            np.concatenate([np.diff(automaton.first_arcs) for automaton in automata])
        ),
        np.concatenate(
            [
                label_map[automaton.labels]
                for automaton, label_map in zip(automata, label_maps)
            ]
        ),
        np.concatenate([automaton.weights for automaton in automata]),
        np.concatenate(
            [
                automaton.targets + offset
                for automaton, offset in zip(automata, state_offsets)
            ]
        ),
    )
    return stacked, state_offsets[1:] - 1


def _offsets(sizes: Sequence[int]) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))
