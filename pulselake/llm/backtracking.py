"""Left-to-right byte-pair encoding (BPE) using backtracking instead of merging.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of
its own text (Berglund and van der Merwe, NCMA 2023). The encoder therefore picks the longest token
compatible with the previous one and backtracks when there is none. Each prefix has a unique
encoding, so a dead-end position never needs to be revisited.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick


class BacktrackingEncoder:
    """BPE tokenizer that matches SentencePiece's merge order: highest score first, leftmost on ties.

    An out-of-vocabulary character becomes its own token.
    """

    def __init__(self, scores: Mapping[str, float], pair_cache_size: int = 340_000):
        self._scores = scores
        reachable = {
            token for token in scores if len(token) > 1 and self.merge(token) == [token]
        }
        self._automaton = ahocorasick.Automaton()
        self._next_shorter = {}
        for token in reachable:
            self._automaton.add_word(token, token)
            prefixes = (token[:length] for length in range(len(token) - 1, 1, -1))
            self._next_shorter[token] = next(
                (prefix for prefix in prefixes if prefix in reachable), token[0]
            )
        self._automaton.make_automaton()
        self._compatible = lru_cache(pair_cache_size)(
            lambda left, right: self.merge(left + right) == [left, right]
        )

    def merge(self, text: str) -> list[str]:
        """Tokenize with the quadratic-time reference BPE algorithm. Used to check token pair compatibility."""
        tokens = list(text)
        scores = [
            self._scores.get(left + right, -inf) for left, right in pairwise(tokens)
        ]
        while scores and (best_score := max(scores)) > -inf:
            merge_idx = scores.index(best_score)
            tokens[merge_idx] += tokens.pop(merge_idx + 1)
            del scores[merge_idx]
            for i in range(max(merge_idx - 1, 0), min(merge_idx + 1, len(scores))):
                scores[i] = self._scores.get(tokens[i] + tokens[i + 1], -inf)
        return tokens

    def split(self, text: str) -> list[str]:
        """Return the same tokens as `merge`, in time linear in the text length."""
        longest = self._longest_matches(text)
        is_compatible = self._compatible
        next_shorter = self._next_shorter.get
        failed_bitset = bytearray(len(text) // 8 + 1)
        tokens, position, token = [], 0, longest[0]
        while token:
            end = position + len(token)
            if (not tokens or is_compatible(tokens[-1], token)) and not failed_bitset[
                end >> 3
            ] >> (end & 7) & 1:
                tokens.append(token)
                position, token = end, longest[end]
                continue
            while not (token := next_shorter(token)):
                failed_bitset[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= len(token)
        return tokens

    def _longest_matches(self, text: str) -> list[str | None]:
        """Find the longest token starting at each position. Matches are ordered by end, so longer ones overwrite."""
        longest = [*text, None]
        if self._next_shorter:
            for end_idx, token in self._automaton.iter(text):
                longest[end_idx + 1 - len(token)] = token
        return longest
