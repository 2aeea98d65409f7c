"""Pre-tokenization: splitting text into "pieces", the short strings that a tokenizer encodes independently."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from lintel.llm.packed import SPACE, PackedCharacters, PackedBytes, PackedWords, to_list

# The pre-tokenization regex used with byte-level BPE rank files, and the English contractions it matches.
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_BYTES_PER_CACHE_ENTRY = 130


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a .tiktoken file into a token-to-rank mapping. Ranks are also the token ids."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some bytes have no rank"
        )
    return ranks


def find_piece_boundaries(characters: PackedCharacters) -> np.ndarray:
    """Return the code point offset of each PIECE_PATTERN match, followed by the end offset of the last match.

    Whether a match starts at a character depends only on a few neighbouring characters, so the check
    can be vectorized, which is many times faster than a regex engine.
    """
    code_points = characters.points
    char_classes = characters.kinds
    continues_text = np.ones(len(code_points) + 1, bool)
    continues_text[characters.bounds] = False
    is_boundary = ~continues_text
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next piece.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & continues_text[1:-1]
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[continues_text[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + len(contraction)] = True
    return np.flatnonzero(is_boundary)


def split_pieces(
    texts: PackedBytes, characters: PackedCharacters, boundaries: np.ndarray
) -> PackedWords:
    """Split the texts into byte-string pieces at the given code point boundaries."""
    return PackedWords(
        PackedBytes(texts.data, characters.offsets[boundaries]).to_arrow(),
        np.searchsorted(boundaries, characters.bounds),
    )


class PieceCache:
    """A size-bounded cache of piece encodings. It is only an optimization: eviction never changes results."""

    def __init__(self, max_bytes: int = 64 * 2**20) -> None:
        self.max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._n_bytes = 0

    def encode(
        self, pieces: pa.Array, encode_fn: Callable[[list[bytes]], list[bytes]]
    ) -> PackedBytes:
        """Return the encoding of every piece. `encode_fn` receives only the deduplicated cache misses."""
        if self._n_bytes > self.max_bytes:
            self._known, self._n_bytes = {}, 0
        dict_array = pieces.dictionary_encode()
        distinct_pieces = to_list(dict_array.dictionary)
        encodings = list(map(self._known.get, distinct_pieces))
        if miss_indices := [
            index for index, encoding in enumerate(encodings) if encoding is None
        ]:
            uncached_pieces = [distinct_pieces[index] for index in miss_indices]
            for index, piece, encoding in zip(
                miss_indices, uncached_pieces, encode_fn(uncached_pieces), strict=True
            ):
                encodings[index] = self._known[piece] = encoding
                self._n_bytes += _BYTES_PER_CACHE_ENTRY + len(piece) + len(encoding)
        return PackedBytes.of(
            pa.array(encodings, pa.large_binary()).take(dict_array.indices)
        )
