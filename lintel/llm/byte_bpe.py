"""Byte-level BPE implemented as SQL queries, run by an embedded DuckDB inside each Spark task.

Encoding joins the (token, position) rows of all uncached pieces with the merge table and repeatedly
merges the leftmost lowest-rank pair in each piece until no merge applies. Decoding joins token ids
with the vocabulary and concatenates their bytes in order. Neither requires a shuffle.
"""

from __future__ import annotations

import heapq
from functools import cached_property
from itertools import accumulate, groupby

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.llm.documents import map_bytes, map_texts, share
from lintel.llm.packed import (
    PackedCharacters,
    PackedBytes,
    sizes_to_bounds,
    concat_ranges,
    to_list,
)
from lintel.llm.pieces import (
    TOKEN_ID_DTYPE,
    PieceCache,
    split_pieces,
    find_piece_boundaries,
    read_ranks,
)

# The query rewrites the whole piece once per merge, so its cost is quadratic in the piece length.
# Longer pieces are rare and fall back to a heap, which applies the same merges in the same order.
MAX_QUERY_PIECE_BYTES = 256
# Size limits per query and per worker cache.
STEP_ROWS_PER_QUERY = 2**21
IDS_PER_QUERY = 2**17
MAX_CACHE_BYTES = 32 * 2**20

_ENCODE_SQL = """
WITH RECURSIVE tokens AS (
    SELECT piece, position, token, following, rank, false AS finished
    FROM piece_bytes LEFT JOIN merges USING (token, following)
    UNION ALL (
        WITH best AS (
            SELECT piece, min(rank) AS merged, (min(rank::BIGINT * 65536 + position) % 65536)::INTEGER AS site
            FROM tokens WHERE rank IS NOT NULL GROUP BY piece
        ), contracted AS (
            SELECT piece,
                   if(position > site, position - 1, position) AS position,
                   if(position = site + 1, merged, token) AS token,
                   if(position = site - 1, merged, following) AS following,
                   site IS NULL AS finished
            FROM tokens LEFT JOIN best USING (piece)
            WHERE NOT tokens.finished AND position IS DISTINCT FROM site
        )
        SELECT piece, position, token, following, rank, finished
        FROM contracted LEFT JOIN merges USING (token, following)
    )
)
SELECT piece, token FROM tokens WHERE finished ORDER BY piece, position
"""
_DECODE_SQL = """
SELECT text, count(*) AS n_known, unhex(string_agg(digits, '' ORDER BY position)) AS content
FROM text_ids JOIN vocabulary USING (token)
GROUP BY text ORDER BY text
"""
_ENCODED_SCHEMA = "n_tokens bigint, token_ids binary"


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize each document, returning doc_id, n_tokens and token_ids (packed little-endian uint32).

    `ranks_path` points to a .tiktoken file. There are no special tokens, and null or empty texts produce no ids.
    """
    codec = _BpeCodec.shared(docs, ranks_path)
    return map_texts(
        docs,
        lambda texts: _to_token_id_columns(codec.value.encode(texts)),
        _ENCODED_SCHEMA,
        doc_id=F.col("doc_id"),
    )


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode the token_ids of each row, returning doc_id and the `decoded` bytes.

    The output may not be valid UTF-8, since a token sequence can end mid-character. Null token_ids
    decode to empty bytes, and an out-of-vocabulary id fails the job.
    """
    codec = _BpeCodec.shared(encoded, ranks_path)
    ids = F.coalesce("token_ids", F.lit(b""))
    return map_bytes(
        encoded,
        ids,
        lambda batch: [codec.value.decode(batch)],
        "decoded binary",
        doc_id=F.col("doc_id"),
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode each document in one pass, returning the columns of `encode_texts` and `decode_tokens`."""
    codec = _BpeCodec.shared(docs, ranks_path)

    def encode_and_decode(texts: PackedBytes) -> list:
        ids = codec.value.encode(texts)
        return [*_to_token_id_columns(ids), codec.value.decode(ids)]

    return map_texts(
        docs,
        encode_and_decode,
        f"{_ENCODED_SCHEMA}, decoded binary",
        doc_id=F.col("doc_id"),
    )


def _to_token_id_columns(ids: PackedBytes) -> list:
    return [np.diff(ids.bounds) // TOKEN_ID_DTYPE.itemsize, ids.to_arrow()]


class _BpeCodec:
    """BPE encoder and decoder for one vocabulary. Each Python worker builds its own database and cache."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self._cache = PieceCache(MAX_CACHE_BYTES)

    @classmethod
    def shared(cls, df: DataFrame, ranks_path: str) -> Broadcast[_BpeCodec]:
        return share(df.sparkSession, cls(read_ranks(ranks_path)))

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        ranks = self.ranks
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        tables = {
            "merges": pa.table(
                list(np.array(merges, np.int32).reshape(-1, 3).T),
                ["token", "following", "rank"],
            ),
            # Tokens may not be valid UTF-8, so they are hex-encoded for string aggregation.
            "vocabulary": pa.table(
                {
                    "token": pa.array(ranks.values(), pa.int32()),
                    "digits": [t.hex() for t in ranks],
                }
            ),
        }
        connection = duckdb.connect(config={"threads": 1})
        for name, table in tables.items():
            connection.from_arrow(table).create(name)
        return connection

    def encode(self, texts: PackedBytes) -> PackedBytes:
        characters = PackedCharacters.of(texts)
        pieces = split_pieces(texts, characters, find_piece_boundaries(characters))
        encoded = self._cache.encode(pieces.values, self._encode_pieces)
        return PackedBytes(encoded.data, encoded.bounds[pieces.bounds])

    def decode(self, ids: PackedBytes) -> pa.Array:
        if (ids.bounds % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("token_ids must be whole 32-bit integers")
        tokens = ids.data.view("<i4")
        text_indices = np.repeat(
            np.arange(len(ids), dtype=np.int32),
            np.diff(ids.bounds) // TOKEN_ID_DTYPE.itemsize,
        )
        table = pa.table(
            {
                "text": text_indices,
                "position": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
        )
        sizes = np.zeros(len(ids), np.int64)
        chunks = [np.empty(0, np.uint8)]
        for offset in range(0, len(table), IDS_PER_QUERY):
            batch = table.slice(offset, IDS_PER_QUERY)
            batch_text_indices, n_known, contents = self._query(
                _DECODE_SQL, "text_ids", batch
            )
            if n_known.to_numpy().sum() != len(batch):
                raise ValueError("Some token ids are not in the vocabulary")
            decoded = PackedBytes.of(contents)
            sizes[batch_text_indices.to_numpy()] += np.diff(decoded.bounds)
            chunks.append(decoded.data)
        return PackedBytes(np.concatenate(chunks), sizes_to_bounds(sizes)).to_arrow()

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        encodings, short_pieces = {}, []
        for piece in pieces:
            if piece in self.ranks:
                encodings[piece] = self.ranks[piece].to_bytes(
                    TOKEN_ID_DTYPE.itemsize, "little"
                )
            elif len(piece) > MAX_QUERY_PIECE_BYTES:
                encodings[piece] = np.array(
                    merge_long_piece(piece, self.ranks), TOKEN_ID_DTYPE
                ).tobytes()
            else:
                short_pieces.append(piece)
        row_totals = accumulate(len(piece) ** 2 // 2 for piece in short_pieces)
        for _, group in groupby(
            zip(short_pieces, row_totals, strict=True),
            lambda pair: pair[1] // STEP_ROWS_PER_QUERY,
        ):
            batch = [piece for piece, _ in group]
            encodings.update(
                zip(batch, self._merge(PackedBytes.of(pa.array(batch))), strict=True)
            )
        return [encodings[piece] for piece in pieces]

    def _merge(self, pieces: PackedBytes) -> list[bytes]:
        sizes = np.diff(pieces.bounds)
        tokens = np.array(
            [self.ranks[bytes([value])] for value in range(256)], np.int32
        )[pieces.data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[pieces.bounds[1:] - 1] = -1
        columns = {
            "piece": np.repeat(np.arange(len(pieces), dtype=np.int32), sizes),
            "position": concat_ranges(np.zeros_like(sizes), sizes).astype(np.int32),
            "token": tokens,
            "following": next_tokens,
        }
        piece_indices, merged = self._query(
            _ENCODE_SQL, "piece_bytes", pa.table(columns)
        )
        bounds = np.searchsorted(piece_indices.to_numpy(), np.arange(len(pieces) + 1))
        return to_list(
            PackedBytes(
                merged.to_numpy().astype(TOKEN_ID_DTYPE).view(np.uint8),
                bounds * TOKEN_ID_DTYPE.itemsize,
            ).to_arrow()
        )

    def _query(self, statement: str, view_name: str, table: pa.Table) -> list[pa.Array]:
        self._database.register(view_name, table)
        return [
            column.combine_chunks()
            for column in pa.table(self._database.sql(statement)).columns
        ]


def merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a piece in O(n log n) by merging the leftmost lowest-rank pair until no merge applies."""
    # Doubly linked list of tokens keyed by start offset: each token's end and its predecessor's start.
    ends = dict(zip(range(len(piece)), range(1, len(piece) + 1), strict=True))
    prev_starts = list(range(-1, len(piece)))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        if (middle := ends.get(start)) in ends and (
            rank := ranks.get(piece[start : ends[middle]])
        ) is not None:
            heapq.heappush(heap, (rank, start, middle, ends[middle]))

    for start in range(len(piece)):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends.get(start) == middle and ends.get(middle) == end:
            ends[start], prev_starts[end] = ends.pop(middle), start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[piece[start:end]] for start, end in ends.items()]
