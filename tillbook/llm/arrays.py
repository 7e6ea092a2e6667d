"""Helpers for resizing Arrow batches and compressing arrays before a shuffle."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

_ROW_OVERHEAD_BYTES = 16


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows in order, emitting a table whenever ``column`` reaches ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            end_offsets = np.cumsum(byte_lengths(batch[column]) + _ROW_OVERHEAD_BYTES)
            n_rows = min(
                int(np.searchsorted(end_offsets, remaining_bytes)) + 1, batch.num_rows
            )
            buffered.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - end_offsets[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)


def slice_by_size(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices covering ``lengths``, each summing to about ``target_size``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // target_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(lengths)])


def byte_lengths(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each string in bytes."""
    return pc.binary_length(strings).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_bytes(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate all strings into a single byte array."""
    strings = strings.cast(pa.binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    _, offsets, data = strings.buffers()
    if not data:
        return np.empty(0, np.uint8)
    start, end = np.frombuffer(offsets, np.int32)[
        [strings.offset, strings.offset + len(strings)]
    ]
    return np.frombuffer(data, np.uint8)[start:end]


def split_at_offsets(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``data`` into strings at the given byte ``offsets`` without copying it."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_id_column(ids: np.ndarray, offsets: np.ndarray, as_bytes: bool) -> pa.Array:
    """Split ``ids`` at ``offsets`` into arrays, or little-endian int32 bytes if ``as_bytes``."""
    ids = ids.astype("<i4", copy=False)
    if as_bytes:
        return split_at_offsets(ids, offsets * ids.itemsize)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress unsigned 32-bit integers, grouping their bytes by significance first."""
    byte_planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(np.concatenate(list(byte_planes)), 1)


def unpack_numbers(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack_numbers``."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<u4").ravel()


def pack_strings(strings: pa.BinaryArray) -> dict[str, bytes]:
    """Compress strings into the two fields ``lengths`` and ``data``."""
    return {
        "lengths": pack_numbers(byte_lengths(strings)),
        "data": zstandard.compress(concat_bytes(strings)),
    }


def unpack_strings(lengths: bytes, data: bytes) -> pa.BinaryArray:
    """Decompress the output of ``pack_strings``."""
    return split_at_offsets(
        zstandard.decompress(data), lengths_to_offsets(unpack_numbers(lengths))
    )
