"""Extract page text from PDF reports, preserving the gaps between columns.

A PDF positions words by coordinates. Standard text extraction joins them with single spaces,
which loses the cell boundaries needed to detect result lines. This module uses a PDF library only
for the words and their bounding boxes, and reconstructs the gaps from those.
"""

import io
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pulselake.sources.documents import Decoder, python_decoder

# Thresholds are relative to the text height. A normal space is 0.25 to 0.6 wide, depending on the font.
_COLUMN_GAP = 0.9
_SAME_LINE_TOLERANCE = 0.4


class Word(NamedTuple):
    """A word and its bounding box, in points from the page's top left corner."""

    text: str
    left: float
    right: float
    top: float
    height: float


# Returns the words on each page of a PDF, in any order within the page.
ReadWords = Callable[[bytes], Iterable[Iterable[Word]]]


def layout_text(words: Iterable[Word]) -> str:
    """Render a page's lines from top to bottom, with one space between words and two between columns."""
    lines: list[list[Word]] = []
    for word in sorted(words, key=lambda word: word.top):
        if (
            not lines
            or word.top - lines[-1][0].top > _SAME_LINE_TOLERANCE * word.height
        ):
            lines.append([])
        lines[-1].append(word)
    return "\n".join(
        _line_text(sorted(line, key=lambda word: word.left)) for line in lines
    )


def _line_text(words: list[Word]) -> str:
    separators = [
        "  " if b.left - a.right > _COLUMN_GAP * b.height else " "
        for a, b in zip(words, words[1:])
    ]
    return "".join(
        word.text + separator for word, separator in zip(words, [*separators, ""])
    )


def pdfplumber_words(content: bytes) -> list[list[Word]]:
    """Extract each page's words with `pdfplumber`, an optional dependency that must be on the executors."""
    import pdfplumber

    with pdfplumber.open(io.BytesIO(content)) as document:
        boxes = [page.extract_words() for page in document.pages]
    return [
        [
            Word(b["text"], b["x0"], b["x1"], b["top"], b["bottom"] - b["top"])
            for b in page
        ]
        for page in boxes
    ]


def pdf_decoder(read_words: ReadWords = pdfplumber_words) -> Decoder:
    """Create a `Decoder` for PDFs. If `read_words` fails on a PDF, it stays queued with the error."""
    return python_decoder(
        lambda content: [layout_text(page) for page in read_words(content)]
    )
