"""NumPy helpers for vectorised processing of text batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1024**2
SLICE_ROWS = 2048


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_bytes(
    texts: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets (see ``lengths_to_offsets``)."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return zero-copy slices of ``data`` between consecutive byte offsets."""
    offsets = np.ascontiguousarray(offsets if len(offsets) else [0], np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def group_by_segment(
    values: pa.Array | np.ndarray, segment_ids: np.ndarray, num_segments: int
) -> pa.ListArray:
    """Group values into one list per segment. Values must be sorted by segment ID."""
    offsets = np.searchsorted(segment_ids, np.arange(num_segments + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def iter_slices_by_size(
    sizes: np.ndarray, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` to bound memory. A larger row gets its own slice."""
    offsets = lengths_to_offsets(sizes + SLICE_BYTES // SLICE_ROWS)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
