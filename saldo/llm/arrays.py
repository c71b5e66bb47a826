"""NumPy views of the Arrow text columns that tasks receive. The texts must not be null."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Return evenly sized slices of whole texts, so memory scales with `max_bytes` or the longest text."""
    offsets = to_utf8_buffer(texts)[1]
    total = offsets[-1] + 1
    return find_runs(offsets[:-1] * -(-total // max_bytes) // total)


def find_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
        )
    ]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def positions_in_groups(group_sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, given the sizes of contiguous groups."""
    return np.arange(group_sizes.sum()) - np.repeat(
        np.cumsum(group_sizes) - group_sizes, group_sizes
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Lowercase ASCII letters, split on ASCII whitespace and apply `dictionary_encode_parts`."""
    return dictionary_encode_parts(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def dictionary_encode_parts(
    parts: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode the non-empty parts, returning their row indices, their codes and the dictionary."""
    flat_parts = parts.flatten()
    is_non_empty = pc.greater(pc.binary_length(flat_parts), 0)
    encoded = flat_parts.filter(is_non_empty).dictionary_encode()
    row_indices = parts.value_parent_indices().filter(is_non_empty)
    return row_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary


def downcast_ints(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to int32 if they fit with headroom, to halve their memory use."""
    return values.astype(np.int32) if values.max(initial=0) < 1 << 30 else values


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each integer, using the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ mixed >> 31).view(np.int64)
