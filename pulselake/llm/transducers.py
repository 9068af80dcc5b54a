"""Transducers that rewrite text and map output offsets back to source offsets."""

import re
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import attrgetter
from typing import NamedTuple

_NON_ASCII = re.compile(r"[^\x00-\x7f]")


class Edit(NamedTuple):
    """Maps the output span [`start`, `end`) to the source span [`source_start`, `source_end`) that it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class RewriteResult:
    """A transducer's output. Outside the edited spans, output characters map one-to-one to source characters.

    Attributes:
        changes: Returns (source start, source end, output length) for each edit, in order. Evaluated
            lazily, since few texts need a span mapped back to the source.
    """

    text: str
    changes: Callable[[], Sequence[tuple[int, int, int]]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the shortest source span that produced the given non-empty output span."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        edit = self._edits[
            bisect_right(self._edits, position, key=attrgetter("start")) - 1
        ]
        if position < edit.end:
            return edit.source_start, edit.source_end
        source_position = edit.source_end + position - edit.end
        return source_position, source_position + 1

    @cached_property
    def _edits(self) -> list[Edit]:
        edits = [Edit(0, 0, 0, 0)]
        for source_start, source_end, length in self.changes():
            start = edits[-1].end + source_start - edits[-1].source_end
            edits.append(Edit(start, start + length, source_start, source_end))
        return edits


class CharacterTransducer:
    """A single-state transducer that replaces each character with `map_char(character)`.

    Replacements may be empty or of any length, but an ASCII character must map to exactly one character.
    """

    def __init__(self, map_char: Callable[[str], str]):
        self._arcs = _LazyTranslationTable(map_char)

    def __call__(self, source: str) -> RewriteResult:
        def compute_changes() -> list[tuple[int, int, int]]:
            lengths = (
                (match, len(self._arcs[ord(match[0])]))
                for match in _NON_ASCII.finditer(source)
            )
            return [(*match.span(), length) for match, length in lengths if length != 1]

        return RewriteResult(source.translate(self._arcs), compute_changes)


class Rule(NamedTuple):
    """Replaces matches of `pattern` with `output`, a string or callable. Lookarounds define the rule's context."""

    pattern: str
    output: str | Callable[[str], str]


class RuleTransducer:
    """Context-dependent rewrite rules (Kaplan and Kay, 1994), applied together in one pass from left to right.

    The first matching rule takes precedence, and unmatched text is unchanged. Patterns must have no capturing groups.

    Args:
        within: Optional regex. If given, rules apply only inside its matches and cannot look ahead past them.
    """

    def __init__(self, rules: Sequence[Rule], within: str | None = None):
        self._outputs = [rule.output for rule in rules]
        self._pattern = re.compile("|".join(f"(?:{rule.pattern})()" for rule in rules))
        self._within = within and re.compile(within)

    def __call__(self, source: str) -> RewriteResult:
        scopes = (
            [scope.span() for scope in self._within.finditer(source)]
            if self._within
            else [(0, len(source))]
        )
        parts, changes, position = [], [], 0
        for match in (
            match
            for scope in scopes
            for match in self._pattern.finditer(source, *scope)
        ):
            output = self._outputs[match.lastindex - 1]
            parts += [
                source[position : match.start()],
                output if isinstance(output, str) else output(match[0]),
            ]
            changes.append((*match.span(), len(parts[-1])))
            position = match.end()
        return RewriteResult("".join([*parts, source[position:]]), lambda: changes)


class TransducerCascade:
    """Applies transducers to a source string in sequence and stores the final output in `text`."""

    def __init__(
        self, source: str, transducers: Sequence[Callable[[str], RewriteResult]]
    ):
        self.text, self._steps = source, []
        for transducer in transducers:
            self._steps.append(transducer(self.text))
            self.text = self._steps[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the shortest source span that produced the given non-empty span of `text`."""
        for step in reversed(self._steps):
            start, end = step.source_span(start, end)
        return start, end


class _LazyTranslationTable(dict):
    """A `str.translate` table that computes and caches each code point's replacement on first lookup."""

    def __init__(self, map_char: Callable[[str], str]):
        super().__init__()
        self._output = map_char

    def __missing__(self, codepoint: int) -> str:
        return self.setdefault(codepoint, self._output(chr(codepoint)))
