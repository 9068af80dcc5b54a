"""Split long texts into chunks to limit memory use, since intermediate NumPy arrays take dozens of bytes per character."""

import re
from collections.abc import Iterator
from typing import AnyStr

LENGTH = 2**16

_WHITE_SPACE = {str: re.compile(r"\s"), bytes: re.compile(rb"\s")}


def iter_overlapping_slices(size: int, overlap: int = 0) -> Iterator[slice]:
    """Yield slices such that every window of `overlap` + 1 consecutive items is contained in exactly one."""
    return (
        slice(start, start + LENGTH + overlap)
        for start in range(0, size - overlap, LENGTH)
    )


def chunk_at_whitespace(text: AnyStr) -> Iterator[tuple[int, AnyStr]]:
    """Yield (offset, chunk) pairs, splitting only at whitespace. Empty text yields one empty chunk."""
    start = 0
    while boundary := _WHITE_SPACE[type(text)].search(text, start + LENGTH):
        yield start, text[start : boundary.start()]
        start = boundary.start()
    yield start, text[start:]
