"""Byte-level BPE encoding and decoding of documents using a compiled automaton.

No shuffle is needed. Each task splits its texts into words, encodes each distinct word once with
the broadcast automaton, and maps the ids back to every occurrence.
"""

import json
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridtally.llm.core.ragged import (
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    unpack_bytes,
    unpack_lists,
)
from gridtally.llm.core.tasks import (
    MEGABYTE,
    with_arrow_columns,
    broadcast_model,
    sanitise_text,
)
from gridtally.llm.tokens.automaton import MergeAutomaton, compile_merges
from gridtally.llm.tokens.pretokens import build_character_classes, mark_word_starts

_PACKED_ID_DTYPE = np.dtype("<u4")
# Vocabulary files store these bytes unchanged and map the rest to code points starting at 256.
_PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))
# Unsupported tokenizer settings that would change the token ids.
_FILE_OPTIONS = ("normalizer",)
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class BytePairTokenizer:
    automaton: MergeAutomaton
    classes: np.ndarray
    added_tokens: dict[bytes, int]
    # Token bytes (the automaton's transition labels), indexed by token id.
    labels: pa.Array

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return their token ids and per-text offsets."""
        data, offsets = unpack_bytes(texts)
        added_spans = self._find_added_tokens(data, offsets)
        is_word_start = mark_word_starts(
            data, np.append(offsets, added_spans), self.classes
        )
        for start, stop in added_spans.tolist():
            is_word_start[start + 1 : stop] = False
        word_offsets = np.flatnonzero(is_word_start)
        words = pack_bytes(data, word_offsets).dictionary_encode()

        bpe_ids = pack_lists(*self.automaton.encode(*unpack_bytes(words.dictionary)))
        added_ids = pa.array(
            [[token_id] for token_id in self.added_tokens.values()], bpe_ids.type
        )
        added_indices = pc.index_in(
            words.dictionary, pa.array(list(self.added_tokens), pa.large_binary())
        )
        lookup_indices = np.where(
            added_indices.is_valid(),
            len(bpe_ids) + added_indices.fill_null(0).to_numpy(),
            np.arange(len(bpe_ids)),
        )
        ids_per_word = pa.concat_arrays([bpe_ids, added_ids]).take(
            lookup_indices[words.indices.to_numpy()]
        )
        ids, id_offsets = unpack_lists(ids_per_word)
        return ids.to_numpy(), id_offsets[np.searchsorted(word_offsets, offsets)]

    def _find_added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the (start, stop) span of each added token, using leftmost-longest matching."""
        raw = data.tobytes()
        present_tokens = sorted(
            (token for token in self.added_tokens if token in raw),
            key=len,
            reverse=True,
        )
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        text_bounds = pairwise(offsets.tolist()) if present_tokens else ()
        spans = [
            match.span()
            for bounds in text_bounds
            for match in pattern.finditer(raw, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def load_tokenizer(path: str) -> BytePairTokenizer:
    """Load and compile a byte-level BPE ``tokenizers`` file, rejecting other tokenizer types."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(config)
    non_printable_bytes = [
        value for value in range(256) if value not in _PRINTABLE_BYTES
    ]
    byte_decoder = dict(enumerate(non_printable_bytes, start=256))

    def to_bytes(token: str) -> bytes:
        return token.translate(byte_decoder).encode("latin-1")

    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    vocabulary = config["model"]["vocab"].items()
    ids = {
        to_bytes(token): token_id
        for token, token_id in vocabulary
        if ord(max(token)) < 256 + len(non_printable_bytes)
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    automaton = compile_merges(
        ids, [(to_bytes(left), to_bytes(right)) for left, right in pairs]
    )
    id_to_token = {
        token_id: token for token, token_id in (*ids.items(), *added_tokens.items())
    }
    labels = pa.array(
        [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)]
    )
    return BytePairTokenizer(automaton, build_character_classes(), added_tokens, labels)


def encode_texts(
    docs: DataFrame, tokenizer: BytePairTokenizer, packed: bool = False
) -> DataFrame:
    """Encode ``text`` as the tokenizers library does, adding or replacing ``ids`` and ``n_tokens``.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian 32-bit integers (the
    training shard format). No special tokens are inserted and there is no truncation or padding; a
    special token that appears in the text gets its own id. Null or empty text produces no ids. Rows
    are encoded independently, and empty input returns an empty DataFrame.
    """
    tokenizer_broadcast = broadcast_model(docs.sparkSession, tokenizer)

    def encode_batch(texts: pa.Array) -> list:
        ids, offsets = tokenizer_broadcast.value.encode(texts)
        id_lists = (
            pack_bytes(ids.astype(_PACKED_ID_DTYPE), offsets)
            if packed
            else pack_lists(ids, offsets)
        )
        return [id_lists, np.diff(offsets)]

    schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return with_arrow_columns(
        docs, encode_batch, schema, sanitise_text("text"), piece_bytes=2 * MEGABYTE
    )


def decode_ids(df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode ``ids`` (array or packed binary) to text, adding or replacing ``decoded``.

    Special tokens are included in the output. Null and unknown ids are skipped, and null or empty
    ``ids`` decode to an empty string. Invalid UTF-8, such as a character truncated at a token
    boundary, is replaced with U+FFFD.
    """
    labels_broadcast = broadcast_model(df.sparkSession, tokenizer.labels)

    def decode_batch(id_lists: pa.Array) -> list:
        ids, offsets = _unpack_ids(id_lists)
        empty_id = len(labels_broadcast.value) - 1
        data, byte_offsets = unpack_bytes(
            labels_broadcast.value.take(
                np.where((ids < 0) | (ids > empty_id), empty_id, ids)
            )
        )
        return [
            [
                text.decode(errors="replace")
                for text in pack_bytes(data, byte_offsets[offsets]).to_pylist()
            ]
        ]

    return with_arrow_columns(df, decode_batch, "decoded string", "ids")


def _unpack_ids(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(id_lists.type):
        ids, offsets = unpack_lists(id_lists)
        return ids.fill_null(-1).to_numpy(), offsets
    data, offsets = unpack_bytes(id_lists)
    counts, trailing_bytes = np.divmod(np.diff(offsets), _PACKED_ID_DTYPE.itemsize)
    if trailing_bytes.any():
        raise ValueError("Packed ids must be four bytes each.")
    return data.view(_PACKED_ID_DTYPE), lengths_to_offsets(counts)


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        raise ValueError("Only byte-level BPE tokenizers are supported.")
    unsupported = [name for name in _FILE_OPTIONS if config.get(name)]
    unsupported += [name for name in _MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _TOKEN_OPTIONS
        if any(token[name] for token in config["added_tokens"])
    ]
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True):
        unsupported.append("pre_tokenizer")
    if unsupported:
        raise ValueError(
            f"These tokenizer settings are not supported: {', '.join(unsupported)}"
        )
