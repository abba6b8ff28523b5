"""Vectorised tokenisation and hashing of Arrow text batches, for code that runs on executors."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfloom.llm.frames import sanitize_text

# Bytes of text processed at a time, to bound memory use. A longer text gets its own slice.
SLICE_BYTES = 1 << 20

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_OVERHEAD_BYTES = 64
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def apply_text_udf(
    func: Callable[[pa.Array], Mapping[str, pa.Array | np.ndarray]],
    schema_ddl: str,
    text: str | Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of non-null texts in an Arrow UDF, returning a `schema_ddl` struct."""
    return_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice]) for row_slice in iter_text_slices(texts, slice_bytes)
        ]
        chunks = [
            pa.record_batch(result).cast(schema).to_struct_array() for result in results
        ]
        return pa.chunked_array(chunks, pa.struct(schema)).combine_chunks()

    return process_batch(sanitize_text(text))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches that Spark sends to Python to a few slices each.

    Each batch is copied several times off-heap, which leaves a small executor little memory
    headroom while a large aggregation fills the JVM heap.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_CONF)
    spark.conf.set(_BATCH_BYTES_CONF, 4 * SLICE_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONF, previous_limit)


def iter_text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of the non-null texts, each covering about `n_bytes`."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(run_starts((np.cumsum(sizes) - sizes) // n_bytes))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def split_batches(
    batches: Iterator[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `n_bytes` in its non-null `text` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], n_bytes)
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_start = np.zeros(len(columns[0]), dtype=bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return index arrays (i, j) with an entry for every j in `range(counts[i])`."""
    parent_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_idx,
        np.arange(len(parent_idx)) - (np.cumsum(counts) - counts)[parent_idx],
    )


def to_list_array(
    row_idx: np.ndarray, values: pa.Array | np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into one list per row. The input must be sorted by `row_idx`."""
    offsets = np.searchsorted(row_idx, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up `queries` in sorted `keys`, returning a match mask and the matching key indices."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return found, indices[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def window_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` tokens, which must be well-mixed 64-bit values."""
    n_windows = max(len(tokens) - width + 1, 0)
    hashes = tokens[:n_windows].copy()
    for offset in range(1, width):
        hashes ^= hashes >> np.uint64(29)
        hashes *= GOLDEN_RATIO_64
        hashes += tokens[offset : offset + n_windows]
    return hashes


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, stored contiguously with ASCII letters lowercased.

    `raw` holds the bytes of each text followed by a space, with text i starting at `offsets[i]`.
    `data` is a lowercased copy with separators replaced by spaces. Word j is
    `data[starts[j]:ends[j]]`, and text i contains words `bounds[i]:bounds[i + 1]`.
    """

    raw: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Tokenise non-null texts on the given ASCII separators, which must include the space."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        raw = b" ".join([*encoded, b" " * 8])
        offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        table = bytes.maketrans(separators, b" " * len(separators)).lower()
        data = np.frombuffer(raw.translate(table), np.uint8)
        edges = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        bounds = np.searchsorted(starts, offsets)
        return cls(
            np.frombuffer(raw, np.uint8, offsets[-1]),
            data,
            offsets,
            starts,
            ends,
            bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        parent_idx, chunk_idx = expand_counts((lengths[long_words] - 1) // 8)
        word_idx = long_words[parent_idx]
        byte_offsets = 8 * (chunk_idx + 1)
        chunks = uint64_view[self.starts[word_idx] + byte_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        np.add.at(hashes, word_idx, mix64(mix64(chunks) + byte_offsets.view(np.uint64)))
        return hashes

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return all words, or only those at `indices`, as an Arrow string array."""
        lengths = self.ends - self.starts
        if indices is None:
            content = self.data[self.data != _SPACE]
        else:
            lengths = lengths[indices]
            word_idx, byte_offsets = expand_counts(lengths)
            content = self.data[self.starts[indices][word_idx] + byte_offsets]
        offsets = pa.py_buffer(
            np.cumulative_sum(lengths, dtype=np.int32, include_initial=True)
        )
        return pa.StringArray.from_buffers(len(lengths), offsets, pa.py_buffer(content))
