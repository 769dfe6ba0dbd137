"""Serialize integer arrays to compact binary, so one shuffle row can hold thousands of values."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(*columns: np.ndarray) -> bytes:
    """Serialize and compress integer arrays, which may differ in length.

    Values are split into byte planes: all first bytes, then all second bytes, and so on. This
    lets small integers compress to nearly their entropy.
    """
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    blocks = []
    for column in columns:
        values = np.ascontiguousarray(column, "<u8")
        byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
        header = np.array([len(values), byte_width], "<i8")
        for part in (header, *values.view(np.uint8).reshape(-1, 8).T[:byte_width]):
            blocks.append(stream.compress(np.ascontiguousarray(part)))
            blocks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*blocks, stream.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of :func:`pack` into int64 arrays with the original bit patterns."""
    stream = zstandard.ZstdDecompressor().stream_reader(packed)
    columns = []
    while header := stream.read(16):
        length, byte_width = np.frombuffer(header, "<i8").tolist()
        values = np.zeros((length, 8), np.uint8)
        for plane in range(byte_width):
            values[:, plane] = np.frombuffer(stream.read(length), np.uint8)
        columns.append(values.view("<i8").ravel())
    return columns
