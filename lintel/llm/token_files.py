"""On-disk format for a tokenized corpus: frequency-ranked token IDs in a variable-byte encoding.

Token IDs are mapped to their corpus-wide frequency rank, so the 256 most frequent take one byte each.
Ranks are encoded with Stream VByte (Lemire, Kurz and Rupp, 2018): one control byte holds the lengths of
four values, and control bytes are stored separately from data bytes, so decoding only needs table lookups.

A committed directory contains `shards/*.tok`, a Parquet table `blocks` that indexes each block's location
and order, and `ids_by_rank.json`. Each block has the following little-endian layout:

    document count (uint32) | one _DOCUMENT_DTYPE record per document | control bytes | data bytes
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched, chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lintel.llm.blobs import BlobDirectory
from lintel.llm.documents import split_batches, map_texts, share
from lintel.llm.packed import PackedBytes, sizes_to_bounds, to_list
from lintel.llm.pieces import TOKEN_ID_DTYPE
from lintel.llm.plain_words import (
    PLAIN_WORD_PATTERN,
    find_words,
    build_plain_word_tokenizer,
    is_clip_style,
)
from lintel.llm.word_cache import WordCache
from lintel.operators.ordered import with_window_aggregates, running_sum
from lintel.operators.sizing import spread
from lintel.sources import files
from lintel.sources.commits import CommitLog
from lintel.sources.workspace import resolve_output_dir, materialize

MAX_CACHE_BYTES = 224 * 2**20

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<u4")])
_BLOCK_SCHEMA = "shard bigint, file string, offset bigint, length bigint, crc32 bigint, n_tokens bigint"
_MARKER = " \x01 "

# Lookup tables indexed by control byte: the lengths, start offsets and byte masks of its four values.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_MASKS = (256**_LENGTHS - 1).astype(TOKEN_ID_DTYPE)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, by_word: bool = False
) -> None:
    """Tokenize each text, append `end_id`, and commit the token IDs to `path` in ascending `doc_id` order.

    A null or empty text produces only `end_id`. Rows with a duplicate `doc_id` are all written, ordered
    by a hash of their tokens, and rows with a null `doc_id` sort last. Empty input produces an empty corpus.

    `by_word` encodes each distinct word once. This is several times faster, but only correct for
    tokenizers that split on whitespace and discard it.
    """
    spark = docs.sparkSession
    encoder = _Encoder(
        Path(tokenizer_path).read_text(encoding="utf-8"), end_id, by_word
    )
    id_dtype = encoder.id_type
    shared_encoder = share(spark, encoder)
    encoded = map_texts(
        docs,
        lambda texts: [shared_encoder.value.encode(texts)],
        "ids binary",
        doc_id=F.col("doc_id").cast("long"),
    )
    # Ranking needs corpus-wide token counts, so stage the IDs in Parquet to avoid tokenizing twice.
    staging_dir = resolve_output_dir(spark, None)
    encoded.write.parquet(staging_dir, compression="zstd")
    encoded = spark.read.schema(encoded.schema).parquet(staging_dir)

    ids_by_rank = _ids_by_frequency(encoded, id_dtype)
    sort_cols = [F.asc_nulls_last("doc_id"), F.xxhash64("ids")]
    sorted_docs = encoded.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    with CommitLog(spark, path).commit() as commit:
        blocks = _write_shards(
            sorted_docs,
            BlobDirectory.at(spark, f"{commit.folder}/shards"),
            ids_by_rank,
            id_dtype,
        )
        blocks = with_window_aggregates(
            materialize(blocks), [], ["shard", "offset"], end=running_sum("n_tokens")
        )
        blocks.write.parquet(f"{commit.folder}/blocks")
        files.write_json(
            spark,
            f"{commit.folder}/ids_by_rank.json",
            ids_by_rank.tolist(),
            indent=None,
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return `doc_id`, `start` (token offset in the corpus), `n_tokens` and `token_ids` for each stored document.

    `token_ids` holds the original tokenizer IDs as little-endian uint32 values. A corrupt block fails the job.
    """
    commit_dir = CommitLog(spark, path).latest().folder
    shards = BlobDirectory.at(spark, f"{commit_dir}/shards")
    ids_by_rank = np.array(
        files.read_json(spark, f"{commit_dir}/ids_by_rank.json"), TOKEN_ID_DTYPE
    )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            content = shards.read_range(block["file"], block["offset"], block["length"])
            if zlib.crc32(content) != block["crc32"]:
                raise ValueError(
                    f"The block at byte {block['offset']} of {block['file']} is damaged"
                )
            doc_headers = np.frombuffer(
                content, _DOCUMENT_DTYPE, int.from_bytes(content[:4], "little"), 4
            )
            ids = ids_by_rank.take(
                decode_integers(content[4 + doc_headers.nbytes :], block["n_tokens"])
            )
            bounds = sizes_to_bounds(doc_headers["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_headers["doc_id"].copy(), mask=doc_headers["unnamed"].copy()
                    ),
                    "start": block["end"] - block["n_tokens"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": PackedBytes(ids.view(np.uint8), bounds * ids.itemsize)
                    .to_arrow()
                    .cast(pa.binary()),
                }
            )

    blocks = spark.read.schema(f"{_BLOCK_SCHEMA}, end bigint").parquet(
        f"{commit_dir}/blocks"
    )
    return spread(blocks, "end").mapInArrow(
        read_blocks, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )


def encode_integers(values: np.ndarray) -> bytes:
    """Encode values as Stream VByte: control bytes, then data bytes. The last group of four is zero-padded."""
    groups = np.pad(values.astype(TOKEN_ID_DTYPE), (0, -len(values) % 4)).reshape(-1, 4)
    length_codes = (
        (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control_bytes = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    byte_mask = _MASKS.take(control_bytes, axis=0).view(np.uint8) != 0
    return control_bytes.tobytes() + groups.view(np.uint8)[byte_mask].tobytes()


def decode_integers(content: bytes, count: int) -> np.ndarray:
    """Decode `count` values written by `encode_integers`."""
    control_bytes = np.frombuffer(content, np.uint8, (count + 3) // 4)
    # The strided view reads a full integer at any byte offset; masking then clears the bytes of adjacent values.
    strided_view = np.ndarray(
        len(content), TOKEN_ID_DTYPE, content + bytes(3), strides=(1,)
    )
    group_starts = (
        len(control_bytes)
        + sizes_to_bounds(_LENGTHS.sum(axis=1).take(control_bytes))[:-1]
    )
    starts = group_starts[:, None] + _STARTS.take(control_bytes, axis=0)
    return (strided_view[starts] & _MASKS.take(control_bytes, axis=0)).ravel()[:count]


class _Encoder:
    """Encodes texts as token IDs of the smallest dtype that fits. Each Python worker builds its own tokenizer and cache."""

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool) -> None:
        if not 0 <= end_id < 2**24:
            raise ValueError("end_id must lie between 0 and 2**24")
        self.definition = tokenizer_json
        self.end_id = end_id
        self.by_word = by_word
        self.id_type = np.min_scalar_type(
            max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        )
        self.clip_style = is_clip_style(tokenizer_json)
        self._cache = WordCache(self.id_type, MAX_CACHE_BYTES)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _plain_tokenizer(self) -> Tokenizer:
        return build_plain_word_tokenizer(self._tokenizer)

    def encode(self, texts: PackedBytes) -> pa.Array:
        if self.by_word:
            texts, starts, ends = find_words(texts, self.clip_style)
            ids, word_bounds = self._cache.encode(
                texts, starts, ends, self._encode_words
            )
            bounds = word_bounds[np.searchsorted(starts, texts.bounds)]
        else:
            ids_per_text = [
                self._ids(self._tokenizer, text) for text in texts.strings()
            ]
            ids = np.concatenate(ids_per_text)
            bounds = sizes_to_bounds(list(map(len, ids_per_text)))
        eos_ids = np.insert(ids, bounds[1:], self.end_id)
        return PackedBytes(
            eos_ids.view(np.uint8), (bounds + np.arange(len(bounds))) * eos_ids.itemsize
        ).to_arrow()

    def _encode_words(self, new: list[bytes]) -> list[bytes]:
        """Encode uncached words. Plain words skip normalization and pre-tokenization, which cost as much as the model."""
        words = list(map(bytes.decode, new))
        if not self.clip_style:
            return self._encode_in_groups(self._tokenizer, words)
        is_plain = np.fromiter(map(PLAIN_WORD_PATTERN.fullmatch, words), bool)
        plain_encodings = iter(
            self._encode_in_groups(self._plain_tokenizer, compress(words, is_plain))
        )
        other_encodings = iter(
            self._encode_in_groups(self._tokenizer, compress(words, ~is_plain))
        )
        return [
            next(plain_encodings if flag else other_encodings)
            for flag in is_plain.tolist()
        ]

    def _encode_in_groups(
        self, tokenizer: Tokenizer, words: Iterable[str]
    ) -> list[bytes]:
        """Encode words in marker-delimited batches, since per-call overhead is as costly as encoding a word."""
        marker_ids = self._ids(tokenizer, _MARKER)
        encodings = []
        for batch in batched(words, 256):
            ids = self._ids(tokenizer, _MARKER.join([*batch, ""]))
            word_ends = (
                np.flatnonzero(ids == marker_ids) if len(marker_ids) == 1 else []
            )
            if len(word_ends) == len(batch):
                bounds = (
                    np.append(0, word_ends - np.arange(len(word_ends))) * ids.itemsize
                )
                encodings += to_list(
                    PackedBytes(
                        np.delete(ids, word_ends).view(np.uint8), bounds
                    ).to_arrow()
                )
            else:
                encodings += [self._ids(tokenizer, word).tobytes() for word in batch]
        return encodings

    def _ids(self, tokenizer: Tokenizer, text: str) -> np.ndarray:
        [encoding] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, self.id_type)


def _ids_by_frequency(encoded: DataFrame, id_dtype: np.dtype) -> np.ndarray:
    """Return the distinct token IDs sorted by descending frequency, breaking ties by ID.

    The result is bounded by the vocabulary size, so it is safe to collect to the driver.
    """

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "ids"):
            counts = np.bincount(PackedBytes.of(chunk["ids"]).data.view(id_dtype))
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

    totals = (
        encoded.select("ids")
        .mapInArrow(count_ids, "id bigint, n bigint")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    return (
        totals.toArrow()
        .sort_by([("n", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
    )


def _write_shards(
    sorted_docs: DataFrame,
    folder: BlobDirectory,
    ids_by_rank: np.ndarray,
    id_dtype: np.dtype,
) -> DataFrame:
    """Write one shard file per non-empty partition and return one metadata row per block."""
    ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, TOKEN_ID_DTYPE)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches, "ids")
        if (first_chunk := next(chunks, None)) is None:
            return
        file_name, file = folder.create(".tok")
        blocks = []
        with file:
            for chunk in chain([first_chunk], chunks):
                ids = PackedBytes.of(chunk["ids"])
                doc_headers = np.empty(len(ids), _DOCUMENT_DTYPE)
                doc_headers["doc_id"] = chunk["doc_id"].fill_null(0)
                doc_headers["unnamed"] = chunk["doc_id"].is_null()
                doc_headers["n_tokens"] = np.diff(ids.bounds) // id_dtype.itemsize
                ranks = ranks_by_id.take(ids.data.view(id_dtype))
                content = (
                    len(ids).to_bytes(4, "little")
                    + doc_headers.tobytes()
                    + encode_integers(ranks)
                )
                location = {
                    "shard": TaskContext.get().partitionId(),
                    "file": file_name,
                    "offset": file.tell(),
                }
                blocks.append(
                    location
                    | {
                        "length": len(content),
                        "crc32": zlib.crc32(content),
                        "n_tokens": len(ranks),
                    }
                )
                file.write(content)
        yield pa.RecordBatch.from_pylist(blocks)

    return sorted_docs.mapInArrow(write_partition, _BLOCK_SCHEMA)
