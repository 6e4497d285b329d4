"""Test byte-pair encoding against the tokenizers library."""

import hashlib
import json
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from silverreel.llm.arrays import lengths_to_offsets
from silverreel.llm.bpe import Decoder, Encoder, decode, encode, read_vocabulary
from silverreel.llm.pair_index import MergeRules, apply_merges
from silverreel.llm.reports import token_round_trip
from tests.llm.corpora import edge_case_rows, make_df, sample_rows, as_multiset

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'\x00\x1c\x85\xa0   　́İΣßé漢😀1aA",
    "'s",
    "the",
    "<|endoftext|>",
    "<|",
    "  ",
]


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder_and_decoder(name):
    vocabulary = read_vocabulary(tokenizer_path(name))
    return Encoder(vocabulary), Decoder(vocabulary)


def as_lists(values, offsets):
    return [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def reference_bpe_merge(word, ranks, merged_ids):
    word = list(word)
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        word[pos : pos + 2] = [merged_ids[rank]]
    return word


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=5),
    st.dictionaries(st.tuples(st.integers(0, 4), st.integers(0, 4)), st.integers(0, 4)),
)
def test_apply_merges_matches_reference_for_any_rank_order(words, merges):
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    merged_ids = list(merges.values())
    rules = MergeRules([(*pair, merged_id) for pair, merged_id in merges.items()])
    result = apply_merges(
        np.array(sum(words, []), int),
        lengths_to_offsets([len(word) for word in words]),
        rules,
    )
    assert as_lists(*result) == [
        reference_bpe_merge(word, ranks, merged_ids) for word in words
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=14
        ).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_library_on_arbitrary_text(name, texts):
    (encoder, decoder), tokenizer = encoder_and_decoder(name), library_tokenizer(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, offsets = encoder.encode(pa.array(texts))
    assert as_lists(ids, offsets) == expected
    assert decoder.decode(ids, offsets).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encode_matches_library_on_all_bmp_characters_with_cache_overflow(
    monkeypatch, name
):
    monkeypatch.setattr("silverreel.llm.bpe._CACHE_BYTES", 10_000)
    characters = [
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(characters), 16_000):
        texts = [
            f"{char} {char}e{char}. É{char}"
            for char in characters[start : start + 16_000]
        ]
        expected = library_tokenizer(name).encode_batch(texts, add_special_tokens=False)
        assert as_lists(*encoder_and_decoder(name)[0].encode(pa.array(texts))) == [
            encoding.ids for encoding in expected
        ]


def test_byte_level_round_trip_is_lossless_on_edge_cases(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    result = decode(encode(make_df(spark, edge_case_rows()), path), path).select(
        "doc_id", "text"
    )
    assert as_multiset(result.collect()) == as_multiset(
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    tokenizer = library_tokenizer("byte_bpe_50k.json")
    ids = [15496, 4_000_000_000, 127, 995]
    encoded = make_df(
        spark, [(1, pack_ids(ids)), (2, None)], "doc_id long, token_ids binary"
    )
    result = decode(encoded, tokenizer_path("byte_bpe_50k.json")).select(
        "doc_id", "text"
    )
    assert as_multiset(result.collect()) == [(1, tokenizer.decode(ids)), (2, "")]


def test_empty_table(spark):
    assert decode(encode(make_df(spark, []))).collect() == []


def test_unsupported_vocabulary_fails_fast(spark, tmp_path):
    spec = json.loads(Path(tokenizer_path(VOCABULARIES[0])).read_text(encoding="utf-8"))
    spec["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte_fallback"):
        encode(make_df(spark, []), str(tmp_path / "other.json"))


def test_report_matches_library_on_sample_data(spark, data_dir):
    tokenizer = library_tokenizer(VOCABULARIES[0])
    expected = []
    for doc_id, text in sample_rows(data_dir, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(pack_ids(ids)).hexdigest(),
                hashlib.sha256(decoded).hexdigest(),
            )
        )
    assert as_multiset(
        token_round_trip(spark, f"{data_dir}/sf0.01").collect()
    ) == as_multiset(expected)
