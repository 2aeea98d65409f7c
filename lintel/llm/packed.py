"""Texts packed into one contiguous buffer for vectorized processing with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex

LETTER, NUMBER, SPACE, OTHER = range(4)
_CHAR_CLASS_PATTERN = regex.compile(r"(\p{L})|(\p{N})|(\s)|(.)", regex.DOTALL)


@dataclass(frozen=True)
class PackedBytes:
    """Byte strings stored in one buffer, where string i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> PackedBytes:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        """Return an Arrow binary array that shares the data buffer."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def strings(self) -> list[str]:
        """Decode the values as UTF-8 strings."""
        return to_list(self.to_arrow().cast(pa.large_string()))

    def lower_ascii(self) -> PackedBytes:
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return PackedBytes(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes of each span. Spans must be sorted and non-overlapping."""
        spans_and_gaps = PackedBytes(
            self.data, np.append(np.column_stack([starts, ends]), len(self.data))
        )
        return spans_and_gaps.to_arrow().take(np.arange(0, 2 * len(starts), 2))

    def words(self, separators: bytes) -> PackedWords:
        """Split each string into maximal runs of non-separator bytes."""
        word_byte_table = bytes(value not in separators for value in range(256))
        starts, ends = runs(
            np.frombuffer(self.data.tobytes().translate(word_byte_table), bool),
            self.bounds,
        )
        return PackedWords(
            self.slices(starts, ends), np.searchsorted(starts, self.bounds)
        )


@dataclass(frozen=True)
class PackedWords:
    """The words of a batch of texts, where text i has the words `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray


@dataclass(frozen=True)
class PackedCharacters:
    """The code points of packed texts, with their character classes and byte offsets. Bounds are in code points."""

    points: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: PackedBytes) -> PackedCharacters:
        """Decode the texts, and classify each distinct character once."""
        code_points = np.frombuffer(str(texts.data, "utf-8").encode("utf-32-le"), "<i4")
        counts = np.bincount(code_points, minlength=1)
        char_class_table = np.zeros(len(counts), np.uint8)
        for code_point in np.flatnonzero(counts).tolist():
            char_class_table[code_point] = (
                _CHAR_CLASS_PATTERN.match(chr(code_point)).lastindex - 1
            )
        offsets = np.flatnonzero(np.append(texts.data & 0xC0 != 0x80, True))
        return cls(
            code_points,
            char_class_table.take(code_points),
            offsets,
            np.searchsorted(offsets, texts.bounds),
        )


def runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values, splitting runs at `bounds`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to boundary offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def to_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()
