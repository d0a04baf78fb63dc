r"""Pre-tokenization: split texts into the words that byte-level tokenizers encode independently.

This is a vectorised equivalent of matching the following pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys

import numpy as np
from tokenizers import Regex, normalizers

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _WHITE: r"\s"}
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_SURROGATES = range(0xD800, 0xE000)


def build_character_classes() -> np.ndarray:
    """Classify every code point according to the tokenizers library's Unicode version."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for code_points in np.array_split(
        np.delete(np.arange(len(classes), dtype="<u4"), _SURROGATES), 16
    ):
        characters = code_points.tobytes().decode("utf-32-le")
        for char_class, pattern in _CLASS_PATTERNS.items():
            matched = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
                characters
            )
            classes[_code_points(matched)] = char_class
    return classes


def mark_word_starts(
    data: np.ndarray, boundaries: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a mask marking each word start in UTF-8 ``data``, plus the end of the data.

    Words never cross an offset in ``boundaries``.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    char_classes = classes[_code_points(data.tobytes().decode())]
    char_starts_word = is_boundary[char_offsets]
    # Split off the last whitespace character before other text. A plain space prefixes that text.
    is_last_whitespace = (
        (char_classes[:-1] == _WHITE)
        & (char_classes[1:] != _WHITE)
        & ~char_starts_word[1:]
    )
    is_prefix_space = is_last_whitespace & (data[char_offsets[:-1]] == ord(" "))
    char_starts_word[1:] |= (char_classes[1:] != char_classes[:-1]) & ~is_prefix_space
    char_starts_word[:-1] |= is_last_whitespace
    is_word_start = is_boundary.copy()
    is_word_start[char_offsets[char_starts_word]] = True

    apostrophes = np.flatnonzero(is_word_start[:-1] & (data == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for i in range(1, len(contraction)):
            matches = matches[~is_boundary[matches + i]]
            matches = matches[data[matches + i] == contraction[i]]
        is_word_start[matches + 1] = False
        is_word_start[matches + len(contraction)] = True
    return is_word_start


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
