import random
import struct
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridtally.llm.core.ragged import pack_lists, unpack_bytes
from gridtally.llm.tokens.automaton import compile_merges
from gridtally.llm.tokens.bpe import decode_ids, encode_texts, load_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    collect_sorted,
    get_executed_plan,
    prose,
    vocabulary_path,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t'stdml!1é\u00a0\u0085\x1c",
    "  ",
    "'re",
    "'ve",
    "'ll",
    "'S",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(vocabulary_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))


def apply_merges_in_order(word, merges):
    tokens = [bytes([value]) for value in word]
    for pair in merges:
        pos = 0
        while pos < len(tokens):
            if tuple(tokens[pos : pos + 2]) == pair:
                tokens[pos : pos + 2] = [b"".join(pair)]
            pos += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        pair = rng.choice(tokens), rng.choice(tokens)
        if b"".join(pair) not in tokens and len(b"".join(pair)) < 6:
            merges.append(pair)
            tokens.append(b"".join(pair))
    ids = {
        token: i
        for i, token in enumerate([bytes([n]) for n in range(256)] + tokens[2:])
    }
    automaton = compile_merges(ids, merges)
    words = [
        bytes(word) for length in range(1, 9) for word in product(b"ab", repeat=length)
    ]
    words.append(bytes(rng.choices(b"ab", k=600)))
    expected = [
        [ids[token] for token in apply_merges_in_order(word, merges)] for word in words
    ]
    assert (
        pack_lists(*automaton.encode(*unpack_bytes(pa.array(words)))).to_pylist()
        == expected
    )
    reachable = [
        token for token in tokens if apply_merges_in_order(token, merges) == [token]
    ]
    for left, right in product(reachable, repeat=2):
        assert automaton.has_arc(ids[left], ids[right]) == (
            apply_merges_in_order(left + right, merges) == [left, right]
        )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encoding_matches_tokenizers_library(tokenizer, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert pack_lists(*tokenizer.encode(pa.array(texts))).to_pylist() == expected


def test_encoding_at_character_class_boundaries(tokenizer, library):
    boundaries = np.flatnonzero(np.diff(tokenizer.classes)).tolist()
    texts = [
        f"a{chr(code)}{chr(code + 1)}'s 1{chr(code + 1)}{chr(code)}'s"
        for code in boundaries
    ]
    ids, offsets = tokenizer.encode(pa.array(texts))
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        enc.ids for enc in expected
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_round_trips_edge_case_long_and_duplicate_rows(
    spark, tokenizer, library, packed
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b",
        prose(random.Random(1), 50_000),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [(None, text) for text in texts]), "ids", "decoded"
    )
    result = decode_ids(encode_texts(docs, tokenizer, packed), tokenizer)
    assert "Exchange" not in get_executed_plan(result)
    for row, text in zip(result.collect(), texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.ids == (struct.pack(f"<{len(ids)}I", *ids) if packed else ids)
        assert (row.n_tokens, row.decoded) == (len(ids), text or "")


def test_decoding_matches_tokenizers_library(spark, tokenizer, library):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(300), 50_256, 50_257, 99_999], k=12) for _ in range(200)
    ]
    df = make_df(
        spark,
        enumerate([*id_lists, None, [None, -1, 64]]),
        "doc_id long, ids array<int>",
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert collect_sorted(decode_ids(df, tokenizer), "decoded") == [*expected, "", "a"]


def test_empty_table(spark, tokenizer):
    assert (
        decode_ids(
            encode_texts(make_documents(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="supported"):
        load_tokenizer(vocabulary_path("word_bpe_49k.json"))
