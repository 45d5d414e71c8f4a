"""Vectorized text processing over a contiguous UTF-8 byte buffer inside a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.session import under_settings
from checklake.workers import ship_library

# Maximum bytes processed at a time, regardless of Arrow batch size. A longer text is not split.
SLICE_BYTES = 2 << 20
# Spark's default Arrow batches of up to 64 MB are held in several copies across the JVM and Python.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def with_small_batches(df: DataFrame) -> DataFrame:
    """Bind `df` to a session with `SMALL_BATCH_CONF`, reusing the caller's only if already set."""
    with under_settings(df, SMALL_BATCH_CONF) as batched_df:
        return batched_df


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each of `byte_values`."""
    mask = np.zeros(256, bool)
    mask[list(byte_values)] = True
    return mask


WHITESPACE_MASK = build_byte_mask(b" \t\n\v\f\r")
UTF8_START_MASK = ~build_byte_mask(bytes(range(0x80, 0xC0)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def iter_bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of segments totaling at most `limit` elements, or a single oversized segment."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_list_array(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array. Null lists are empty."""
    sizes = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(), sizes_to_offsets(sizes)


class TextBuffer(NamedTuple):
    """Byte strings stored contiguously in `data`. String i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> TextBuffer:
        """Build a buffer from an Arrow string or binary array, treating nulls as empty strings."""
        array = array.cast(pa.large_binary())
        if array.null_count:
            array = array.fill_null(b"")
        _, offset_buf, data = array.buffers()
        offsets = np.frombuffer(offset_buf, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def count(self) -> int:
        return len(self.bounds) - 1

    def rows(self, row_slice: slice) -> TextBuffer:
        offsets = self.bounds[row_slice.start : row_slice.stop + 1]
        return TextBuffer(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), self.count, buffers)

    def lower_ascii(self) -> TextBuffer:
        return TextBuffer(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def count_bytes(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that match a mask from `build_byte_mask`."""
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_mask.take(self.data)), self.bounds)
        )

    def distinct(self) -> tuple[TextBuffer, np.ndarray]:
        """Dictionary-encode the strings, returning the unique values and each string's index."""
        encoded = self.to_arrow().dictionary_encode()
        return TextBuffer.of(encoded.dictionary), encoded.indices.to_numpy()

    def cut(self, no_split_mask: np.ndarray) -> tuple[TextBuffer, np.ndarray]:
        """Split between each pair of adjacent bytes a and b unless `no_split_mask[a, b]` is true.

        Returns the chunks and each text's offsets into them.
        """
        is_start = np.ones(len(self.data) + 1, bool)
        pairs = (self.data[:-1].astype(np.uint16) << 8) | self.data[1:]
        is_start[1:-1] = ~no_split_mask.ravel().take(pairs)
        is_start[self.bounds] = True
        starts = np.flatnonzero(is_start)
        return TextBuffer(self.data, starts), np.searchsorted(starts, self.bounds)

    def spans(self, separators: np.ndarray = WHITESPACE_MASK) -> TextSpans:
        """Split each text into non-empty spans delimited by separator bytes."""
        in_span = ~separators.take(self.data)
        continues_span = np.zeros(len(in_span) + 1, bool)
        continues_span[1:-1] = in_span[:-1] & in_span[1:]
        continues_span[self.bounds] = False
        starts = np.flatnonzero(in_span & ~continues_span[:-1])
        ends = np.flatnonzero(in_span & ~continues_span[1:]) + 1
        content = TextBuffer(self.data[in_span], sizes_to_offsets(ends - starts))
        return TextSpans(content, starts, ends, np.searchsorted(starts, self.bounds))


class TextSpans(NamedTuple):
    """Word or line spans. The spans of text i have indices `bounds[i]` up to `bounds[i + 1]`."""

    content: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func(texts, *arrays)` as an Arrow UDF on size-bounded slices. Null text is empty."""
    ship_library(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            text_array, *extra_arrays = batch.flatten()
            texts = TextBuffer.of(text_array)
            for row_slice in iter_bounded_slices(texts.bounds, slice_bytes):
                yield func(
                    texts.rows(row_slice), *(array[row_slice] for array in extra_arrays)
                )

    inputs = (text.cast("string").cast("binary"), *extra_cols)
    input_struct = F.struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))
    return F.arrow_udf(process_batches, return_type)(input_struct)
