"""Vectorised word tokenisation for batches of texts. Only ASCII letters are lower-cased."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gridtally.llm.core.ragged import lengths_to_offsets, pack_bytes, unpack_bytes

# Predefined sets of word separator bytes.
WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch. Text ``i`` has ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray
    # Byte offsets of each word in the concatenated texts.
    starts: np.ndarray
    stops: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts into maximal runs of non-separator bytes. A null text yields no words."""
    data, text_offsets = unpack_bytes(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalised = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = normalised != ord(" ")
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    values = pack_bytes(normalised[in_word], lengths_to_offsets(stops - starts))
    return Words(values, np.searchsorted(starts, text_offsets), starts, stops)
