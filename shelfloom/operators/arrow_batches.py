"""Helpers for processing Arrow batches inside Spark tasks."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to the rows of a float64 matrix. Null elements become NaN."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-zero vectors to a matrix with L2-normalised rows."""
    matrix = to_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_list_array(values: pa.Array | np.ndarray, list_size: int) -> pa.ListArray:
    """Convert flat values or a matrix to an Arrow array of lists with `list_size` elements each."""
    flat = pa.array(values.ravel()) if isinstance(values, np.ndarray) else values
    return pa.ListArray.from_arrays(
        np.arange(0, len(flat) + 1, list_size, dtype=np.int32), flat
    )


def serialize_matrix(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialise each row as one binary value, which Spark transfers much faster than a list."""
    rows = np.ascontiguousarray(matrix)
    row_type = pa.binary(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(row_type, len(rows), [None, pa.py_buffer(rows)]).cast(
        pa.binary()
    )


def deserialize_matrix(rows: pa.Array, dtype: type) -> np.ndarray:
    """Reconstruct a matrix from the output of `serialize_matrix`."""
    return np.frombuffer(b"".join(rows.to_numpy(False)), dtype).reshape(len(rows), -1)


def rechunk(
    batches: Iterator[pa.RecordBatch], max_rows: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches limited to `max_rows` rows and approximately `max_bytes` bytes."""
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in filter(len, batches):
        row_bytes = batch.nbytes / batch.num_rows
        while batch.num_rows:
            capacity = min(
                max_rows - n_rows, math.ceil((max_bytes - n_bytes) / row_bytes)
            )
            batch_slice = batch.slice(0, capacity)
            buffer.append(batch_slice)
            batch = batch.slice(batch_slice.num_rows)
            n_rows = n_rows + batch_slice.num_rows
            n_bytes = n_bytes + batch_slice.nbytes
            if n_rows >= max_rows or n_bytes >= max_bytes:
                chunk = pa.concat_batches(buffer)
                buffer = []
                n_rows = 0
                n_bytes = 0
                yield chunk
    if buffer:
        yield pa.concat_batches(buffer)
