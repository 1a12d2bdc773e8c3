"""Test byte-pair encoding for parity with the ``tokenizers`` library and lossless round trips."""

import os
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewlake.llm import bpe
from reviewlake.llm.blocks import Texts
from reviewlake.llm.merges import MergeTable
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    block,
    documents,
    many_examples,
    generate_text,
    with_conflicting_columns,
)

WORD_LEVEL, BYTE_LEVEL = FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
TOKEN_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "|>",
    "'s",
    "'LL",
    "</w>",
    "\U000f0000",
]
TOKEN_FRAGMENTS += [" ", "  ", "\n", "\r\n", "\t", "\xa0", "\u3000", "\x1c", "\x85"]
TOKEN_FRAGMENTS += ["\u0301", "e", "ΑΣ", "İ", "The", "12"]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def codecs(name: str) -> tuple:
    return tuple(
        factory(get_tokenizer_path(name))
        for factory in (bpe.Encoder, bpe.Decoder, Tokenizer.from_file)
    )


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    encoder, decoder, reference = codecs(name)
    expected_ids = [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    (packed_ids,) = encoder.encode(block(texts))
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in packed_ids.to_pylist()
    ] == expected_ids
    (decoded,) = decoder.decode(Texts.from_arrow(packed_ids))
    expected_texts = [
        reference.decode(ids, skip_special_tokens=False).encode()
        for ids in expected_ids
    ]
    assert decoded.to_pylist() == expected_texts


@pytest.mark.parametrize("name", FILES)
@many_examples
@given(
    st.lists(
        st.lists(st.sampled_from(TOKEN_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_ids_and_decoded_texts_match_reference_tokenizer(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", FILES)
def test_handles_very_long_words_without_boundaries(name):
    long_word = generate_text(1, 3000).replace(" ", "")
    assert_matches_reference_tokenizer(
        name, ["a" * 20_001, long_word, "=" * 33, " " * 99]
    )


def test_full_cache_does_not_affect_output(monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 0)
    for _ in range(2):
        assert_matches_reference_tokenizer(
            WORD_LEVEL, [generate_text(2, 50) + "<|endoftext|>"]
        )


def test_merges_lowest_rank_first_then_leftmost():
    merge_table = MergeTable([(1, 2, 3), (0, 1, 4), (0, 0, 5)])
    offsets, ids = merge_table.apply(
        np.array([0, 3, 6, 7, 8]), np.array([0, 1, 2, 0, 0, 0, 1, 2])
    )
    assert (offsets.tolist(), ids.tolist()) == ([0, 2, 4, 5, 6], [0, 3, 5, 0, 1, 2])


def test_decoder_skips_unknown_ids():
    ids = np.array([0, 4_000_000_000, 1], "<u4").tobytes()
    assert codecs(WORD_LEVEL)[1].decode(block([ids]))[0].to_pylist() == [b'! "']


def test_rejects_unsupported_tokenizer_type(tmp_path):
    (tmp_path / "other.json").write_text(
        '{"pre_tokenizer": null, "model": {"type": "Unigram"}}'
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.Encoder(str(tmp_path / "other.json"))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_byte_level_round_trip_preserves_all_rows(spark, rows):
    docs_df = with_conflicting_columns(
        documents(spark, rows), "token_ids", "n_tokens", "decoded"
    )
    path = get_tokenizer_path(BYTE_LEVEL)
    reference = codecs(BYTE_LEVEL)[2]
    decoded = bpe.decode_tokens(bpe.encode_texts(docs_df, path), path)
    actual_rows = collect_sorted_rows(decoded, "text", "decoded", "n_tokens")
    assert len(actual_rows) == len(rows)
    for text, decoded, n_tokens in actual_rows:
        assert (decoded, n_tokens) == (text or "", len(reference.encode(text or "")))
