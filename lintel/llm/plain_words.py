"""Output-preserving fast paths for CLIP-style tokenizers, which lowercase text and split letters from punctuation.

These tokenizers split "House," into "house" and ",". A plain word such as "house" needs no normalization or splitting.
"""

from __future__ import annotations

import json
import re
import string

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from lintel.llm.packed import PackedBytes, runs

# Lowercase Latin, Greek and Cyrillic letters, which every normalizer leaves unchanged.
PLAIN_WORD_PATTERN = re.compile("[a-zß-öø-ÿά-ώа-џ]+")

_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_OTHER, _SPACE, _PUNCTUATION, _SMALL, _CAPITAL = range(5)
_CHAR_CLASS_MEMBERS = {
    _SPACE: " \t\n\r",
    # Special tokens such as <|end_of_text|> must stay intact and attached to the preceding text.
    _PUNCTUATION: set(string.punctuation) - set("<|_"),
    _SMALL: string.ascii_lowercase,
    _CAPITAL: string.ascii_uppercase,
}
_CHAR_CLASS_TABLE = bytes(
    next(
        (
            kind
            for kind in _CHAR_CLASS_MEMBERS
            if chr(value) in _CHAR_CLASS_MEMBERS[kind]
        ),
        _OTHER,
    )
    for value in range(256)
)
_FIRST_COMBINING_BYTE = "\N{COMBINING GRAVE ACCENT}".encode()[0]


def is_clip_style(tokenizer_json: str) -> bool:
    """Check that a tokenizer preprocesses text as the fast paths assume, and has no added token they could alter."""
    config = json.loads(tokenizer_json)
    return (
        config.get("normalizer") == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def build_plain_word_tokenizer(tokenizer: Tokenizer) -> Tokenizer:
    """Build a tokenizer from a CLIP-style tokenizer's model, omitting the steps that are no-ops for plain words."""
    plain_tokenizer = Tokenizer(tokenizer.model)
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    plain_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), byte_level]
    )
    return plain_tokenizer


def find_words(
    texts: PackedBytes, clip_style: bool
) -> tuple[PackedBytes, np.ndarray, np.ndarray]:
    """Return the texts with the start and end offsets of their whitespace-delimited words.

    With `clip_style`, also split where punctuation follows a letter, and lowercase each word's leading ASCII letter.
    """
    char_classes = np.frombuffer(
        texts.data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8
    )
    if not clip_style:
        return texts, *runs(char_classes != _SPACE, texts.bounds)
    split_points = (
        np.flatnonzero(
            (char_classes[:-1] >= _SMALL) & (char_classes[1:] == _PUNCTUATION)
        )
        + 1
    )
    starts, ends = runs(
        char_classes != _SPACE, np.concatenate([texts.bounds, split_points])
    )
    # Skip lowercasing if a combining accent could follow: some accents compose with only one case of a letter.
    uppercase_starts = starts[char_classes.take(starts) == _CAPITAL]
    data = texts.data.copy()
    data[
        uppercase_starts[
            data.take(uppercase_starts + 1, mode="clip") < _FIRST_COMBINING_BYTE
        ]
    ] += ord("a") - ord("A")
    return PackedBytes(data, texts.bounds), starts, ends
