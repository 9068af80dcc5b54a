"""Classification of Unicode code points as word characters or separators."""

import unicodedata

import numpy as np

# Letters and combining marks in the first two Unicode planes. Higher planes are mostly ideographs, so they map to True.
_WORD_CHAR_TABLE = np.array(
    [unicodedata.category(chr(point))[0] in "LM" for point in range(0x20000)] + [True]
)


def is_word_char(code_points: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the code points that are letters or combining marks."""
    return _WORD_CHAR_TABLE.take(code_points, mode="clip")
