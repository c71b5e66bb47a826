"""Serialise columns of small integers for a shuffle, as one compressed row per sender-receiver pair.

One Spark row per token would take ten times the space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard

from saldo.llm import arrays


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress an integer matrix, entropy-coding each byte plane of each row separately."""
    matrix = np.ascontiguousarray(np.atleast_2d(matrix), "<i8")
    byte_width = max(1, (int(matrix.view("<u8").max(initial=0)).bit_length() + 7) // 8)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(matrix.size * byte_width)
    chunks = [bytes([len(matrix), byte_width])]
    for row in matrix:
        for plane in row.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            chunks += [
                compressor.compress(plane.copy()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def decompress_matrix(message: bytes) -> np.ndarray:
    num_rows, byte_width = message[:2]
    planes = np.frombuffer(zstandard.decompress(message[2:]), np.uint8).reshape(
        num_rows, byte_width, -1
    )
    matrix_bytes = np.zeros((num_rows, planes.shape[2], 8), np.uint8)
    for plane in range(byte_width):
        matrix_bytes[:, :, plane] = planes[:, plane]
    return matrix_bytes.view("<i8")[:, :, 0]


def compress_sorted_matrix(matrix: np.ndarray) -> bytes:
    """Delta-encode the first row, which must be in ascending order, then apply `compress_matrix`."""
    return compress_matrix(np.vstack([np.diff(matrix[0], prepend=0), matrix[1:]]))


def decompress_sorted_matrix(message: bytes) -> np.ndarray:
    matrix = decompress_matrix(message)
    matrix[0] = np.cumsum(matrix[0])
    return matrix


def group_by_receiver(receivers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each receiver in ascending order with the indices of its entries, in their original order."""
    order = np.argsort(
        receivers.astype(np.min_scalar_type(receivers.max(initial=0))), kind="stable"
    )
    sorted_receivers = receivers[order]
    return (
        (int(sorted_receivers[run.start]), order[run])
        for run in arrays.find_runs(sorted_receivers)
    )
