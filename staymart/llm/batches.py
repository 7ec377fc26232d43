"""Executor-side helpers that split Arrow text batches into bounded chunks of flat NumPy arrays.

A task processes one chunk at a time, so its memory usage scales with the chunk size or the longest
single text rather than with the partition size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from staymart.functions.names import ColumnOrName
from staymart.llm.frames import null_to_empty

CHUNK_BYTES = 2**18
CHUNK_ROWS = 2**12

# The odd integer nearest to 2**64 / golden ratio, and the two SplitMix64 multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX64_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Byte lookup table that lowercases ASCII letters and maps word separators to 0.
_WORD_BYTES = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
        for byte in range(256)
    ],
    np.uint8,
)


class TextBatch:
    """A contiguous batch of non-null UTF-8 texts. Text `i` is `bytes[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, strings: pa.Array):
        # A cast slice still references its parent's buffer, which kernels such as `ascii_lower`
        # misread. Copy it so that the data starts at offset 0.
        self.strings = strings = pa.concat_arrays([strings]).cast(pa.large_string())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        self.bytes = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.strings)

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of code points and each text's offset into it."""
        points = np.frombuffer(
            self.bytes.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        return points, lengths_to_offsets(pc.utf8_length(self.strings).to_numpy())

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of 64-bit word hashes and each text's offset into it.

        A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
        """
        normalized = _WORD_BYTES.take(self.bytes)
        in_word = normalized != 0
        is_word_start = in_word.copy()
        is_word_start[1:] &= ~in_word[:-1]
        text_starts = self.offsets[self.offsets < len(normalized)]
        is_word_start[text_starts] = in_word[text_starts]
        word_starts = np.flatnonzero(is_word_start)
        # Hash each word as a polynomial in its bytes. Trailing separators are 0 and have no effect.
        bounds = np.append(word_starts, len(normalized))
        span_lengths = np.diff(bounds)
        coefficients = mix64(
            np.arange(1, span_lengths.max(initial=0) + 1, dtype=np.uint64)
        )
        terms = coefficients.take(concat_ranges(span_lengths)) * normalized[bounds[0] :]
        hashes = mix64(segment_sums(terms, bounds - bounds[0]))
        return hashes, np.searchsorted(word_starts, self.offsets)


def iter_chunks(
    strings: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Yield (row slice, batch) chunks of at most `max_bytes`. A longer text gets its own chunk."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    start = 0
    while start < len(strings):
        stop = np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
        rows = slice(start, int(np.clip(stop, start + 1, start + CHUNK_ROWS)))
        yield rows, TextBatch(strings[rows])
        start = rows.stop


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def map_texts(
    make_transform: Callable[[], Callable[..., pa.Array]],
    dtype: str,
    text: ColumnOrName,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply an Arrow UDF to `text` in chunks, sending only the given columns to Python.

    `make_transform` runs once per task. It returns a function that takes a `TextBatch` and the
    matching rows of any `extra_cols`, and returns one value per text.
    """
    transform = None

    # Use a scalar UDF: these can share a Python worker, while each iterator UDF needs its own.
    def transform_chunks(strings: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        nonlocal transform
        transform = transform or make_transform()
        chunks = iter_chunks(strings, chunk_bytes)
        return pa.concat_arrays(
            [
                transform(texts, *(column[rows] for column in extra_arrays))
                for rows, texts in chunks
            ]
        )

    return arrow_udf(transform_chunks, dtype)(sanitize_text(text), *extra_cols)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def concat_ranges(lengths: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[..., non_empty] = np.add.reduceat(
        values, offsets[non_empty], axis=-1, dtype=dtype
    )
    return sums


def count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    keys = np.sort(keys)
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    group_starts = np.flatnonzero(is_first)
    return keys[group_starts], np.diff(group_starts, append=len(keys))


def map_code_points(
    points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map `func` over the characters, calling it once per distinct code point."""
    counts = np.bincount(points)
    lookup = np.zeros(len(counts), dtype)
    distinct = np.flatnonzero(counts)
    lookup[distinct] = [func(chr(point)) for point in distinct.tolist()]
    return lookup.take(points)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX64_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX64_MULTIPLIERS[1]
    return values ^ (values >> 31)
