"""Word-to-token-id cache with vectorized lookups over a whole chunk of text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from lintel.llm.packed import PackedBytes, sizes_to_bounds, concat_ranges, to_list
from lintel.llm.pieces import PieceCache

# Short words are used directly as cache keys, padded with a byte that never occurs in UTF-8.
_KEY_BYTES = 24
_KEY_PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    "<u8"
)
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
_SLOT_DTYPE = np.dtype("<u4")
_ENTRY_DTYPE = np.dtype([("key", "<u8", 3), ("start", "<u4"), ("n_ids", "<u4")])


class WordCache:
    """Memory-bounded cache of token ids per word. It is only an optimization and never affects results.

    Short words use a direct-mapped hash table, where each slot points to its most recently inserted entry.
    Full keys are compared, so a word evicted by a collision is simply re-encoded. Long words use a PieceCache.
    """

    def __init__(self, id_type: np.dtype, max_bytes: int) -> None:
        self.id_type = id_type
        # Budget 1/8 of the memory for slots and 1/4 for long words. The rest is allocated on demand.
        self._n_slots = max_bytes // 8 // _SLOT_DTYPE.itemsize + 1
        self._max_filled = max_bytes * 5 // 8
        self._long_words = PieceCache(max_bytes // 4)
        self._reset(0)

    def encode(
        self,
        texts: PackedBytes,
        starts: np.ndarray,
        ends: np.ndarray,
        encode_fn: Callable[[list[bytes]], list[bytes]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words at the given UTF-8 spans, and each word's offsets into them.

        `encode_fn` is called only with deduplicated cache misses.
        """
        if not self._slots or len(self._entries) + len(self._ids) > self._max_filled:
            self._reset(self._n_slots)
        lengths = ends - starts
        keys = _build_cache_keys(texts, starts, lengths)
        slots = (((keys @ _HASH_MULTIPLIERS) >> 32) * self._n_slots >> 32).view(
            np.int64
        )
        entries = np.frombuffer(self._entries, _ENTRY_DTYPE).take(
            np.frombuffer(self._slots, _SLOT_DTYPE).take(slots)
        )
        mismatch = entries["key"] != keys

        misses = np.flatnonzero(
            (mismatch[:, 0] | mismatch[:, 1] | mismatch[:, 2]) & (lengths < _KEY_BYTES)
        )
        missed_words = texts.slices(starts[misses], ends[misses]).dictionary_encode()
        encodings = PackedBytes.of(
            pa.array(encode_fn(to_list(missed_words.dictionary)), pa.large_binary())
        )
        new_entries = np.empty(len(encodings), _ENTRY_DTYPE)
        codes = missed_words.indices.to_numpy()
        new_entries["key"][codes] = keys[misses]
        new_entries["start"], new_entries["n_ids"] = self._append(encodings)
        entries.put(misses, new_entries.take(codes))
        np.frombuffer(self._slots, _SLOT_DTYPE)[slots[misses]] = (
            len(self._entries) // _ENTRY_DTYPE.itemsize + codes
        )
        self._entries += new_entries.tobytes()

        long_indices = np.flatnonzero(lengths >= _KEY_BYTES)
        n_cached_bytes = len(self._ids)
        encodings = self._long_words.encode(
            texts.slices(starts[long_indices], ends[long_indices]), encode_fn
        )
        entries["start"][long_indices], entries["n_ids"][long_indices] = self._append(
            encodings
        )
        ids = np.frombuffer(self._ids, self.id_type).take(
            concat_ranges(entries["start"], entries["n_ids"])
        )
        del self._ids[n_cached_bytes:]
        return ids, sizes_to_bounds(entries["n_ids"])

    def _reset(self, n_slots: int) -> None:
        """Clear the table by pointing every slot to a sentinel entry that matches no short word."""
        self._slots = bytearray(n_slots * _SLOT_DTYPE.itemsize)
        self._entries, self._ids = bytearray(_ENTRY_DTYPE.itemsize), bytearray()

    def _append(self, encodings: PackedBytes) -> tuple[np.ndarray, np.ndarray]:
        """Append encodings to the id buffer and return the start offset and id count of each."""
        bounds = (len(self._ids) + encodings.bounds) // self.id_type.itemsize
        self._ids += encodings.data.tobytes()
        return bounds[:-1], np.diff(bounds)


def _build_cache_keys(
    texts: PackedBytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    windows = np.ndarray(
        len(texts.data),
        f"V{_KEY_BYTES}",
        texts.data.tobytes() + bytes(_KEY_BYTES),
        strides=(1,),
    )
    keys = windows[starts].view("<u8").reshape(-1, _KEY_PADDING.shape[1])
    keys |= _KEY_PADDING.take(lengths, axis=0, mode="clip")
    return keys
