"""Word-level encoding matches the reference tokenizer and caches repeated words. All test texts are synthetic."""

import string
from functools import cache
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from lintel.llm import token_files
from lintel.llm.jobs import WORD_TOKENIZER
from lintel.llm.pieces import resolve_tokenizer_path
from tests.llm.samples import hypothesis_settings, packed

TEXT_FRAGMENTS = [
    *string.punctuation,
    *"  \n\t\r\x00\x01\x0b\x1c\x85\xa0aHJIsé1ßÉΣςя中😀\u0301\u0307\u030c\u0331\u0338\u1f71\u212a",
    *[
        "'ll",
        "'S",
        " J",
        " The",
        "house",
        "</w>",
        "<|endoftext|>",
        "<|Endoftext|>",
        "<|",
        "|>",
        "x" * 11,
        "x" * 23,
    ],
]


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))


def make_word_encoder(
    max_bytes: int, tokenizer_json: str | None = None, end_id: int = 1
):
    tokenizer_json = tokenizer_json or Path(
        resolve_tokenizer_path(WORD_TOKENIZER)
    ).read_text(encoding="utf-8")
    with patch.object(token_files, "MAX_CACHE_BYTES", max_bytes):
        return token_files._Encoder(tokenizer_json, end_id, by_word=True)


def assert_same_ids(encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    actual = [
        np.frombuffer(ids, encoder.id_type).tolist()
        for ids in encoder.encode(packed(texts)).to_pylist()
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, encoder.end_id]
        for text in texts
    ]


def get_cache_misses(encoder, text: str) -> list[bytes]:
    with patch.object(encoder, "_encode_words", wraps=encoder._encode_words) as spy:
        assert_same_ids(encoder, library(), [text])
    return [word for call in spy.call_args_list for word in call.args[0]]


@pytest.fixture(
    scope="module",
    params=[(0, 1), (2_000, 70_000), (2**20, 1)],
    ids=["no room", "crowded", "roomy"],
)
def reused_encoder(request):
    max_bytes, end_id = request.param
    return make_word_encoder(max_bytes, end_id=end_id)


@hypothesis_settings
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_ids_match_tokenizer_regardless_of_cache_state(reused_encoder, texts):
    assert_same_ids(reused_encoder, library(), texts)


def test_ids_match_tokenizer_for_all_fragment_pairs(reused_encoder):
    assert_same_ids(
        reused_encoder,
        library(),
        [first + second for first in TEXT_FRAGMENTS for second in TEXT_FRAGMENTS],
    )


def test_ids_match_tokenizer_across_unicode_scripts(reused_encoder):
    assert_same_ids(
        reused_encoder,
        library(),
        [f"{c} {c}{c} J{c} a{c}a. a.{c}" for c in map(chr, range(0x2200))],
    )


def test_word_is_encoded_once_regardless_of_capitalization_and_punctuation():
    encoder = make_word_encoder(2**20)
    assert sorted(get_cache_misses(encoder, "House house, house. House, house")) == [
        b",",
        b".",
        b"house",
    ]
    assert get_cache_misses(encoder, "House.") == []


def test_one_megabyte_cache_retains_most_of_8000_words():
    encoder = make_word_encoder(2**20)
    text = " ".join(f"w{i}" for i in range(8_000))
    assert len(get_cache_misses(encoder, text)) == 8_000
    assert len(get_cache_misses(encoder, text)) < 2_500


def test_long_words_with_common_prefix_are_cached_separately():
    encoder = make_word_encoder(2**24)
    words = ["x" * length + suffix for length in range(20, 28) for suffix in "ab"]
    assert len(get_cache_misses(encoder, " ".join(words))) == len(words)
    assert get_cache_misses(encoder, " ".join(reversed(words))) == []


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: tokenizer.add_special_tokens(["House,"]),
    ],
    ids=["keeps case", "keeps punctuation", "adds a word"],
)
def test_words_are_not_normalized_for_other_tokenizer_configs(change):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    change(tokenizer)
    assert_same_ids(
        make_word_encoder(2**20, tokenizer.to_str()),
        tokenizer,
        ["House, house. A house", "", "été"],
    )
