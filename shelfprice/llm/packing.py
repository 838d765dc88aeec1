"""Compact serialization of arrays and record batches, to fit thousands of records in one Spark row.

Integer columns are split into byte planes, and all-zero high-order planes are dropped. Counts and
word ids are usually small, so they need far fewer than eight bytes each. The first column is
delta-encoded if it is non-decreasing, as with sorted hashes.
"""

import struct
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from shelfprice.llm.arrays import lengths_to_offsets

# Record count, column count, and whether the first column is delta-encoded.
_HEADER = struct.Struct("<IH?")
# Byte planes contain few repeated sequences, so minimize match finding and rely on entropy coding.
_ENTROPY_CODING = {"min_match": 7, "hash_log": 8}


def split_byte_planes(column: np.ndarray) -> list[np.ndarray]:
    """Split a column into byte planes, from least significant to the highest non-zero plane."""
    byte_view = np.ascontiguousarray(column, np.uint64).view(np.uint8)
    return [
        byte_view[i::8].copy()
        for i in range((int(column.max(initial=0)).bit_length() + 7) // 8)
    ]


def pack(columns: Sequence[np.ndarray], offsets: np.ndarray) -> list[bytes]:
    """Serialize unsigned integer ``columns`` into one compressed blob per range in ``offsets``."""
    first_column, *other_columns = columns
    if is_delta_encoded := bool((first_column[1:] >= first_column[:-1]).all()):
        first_column = np.diff(first_column, prepend=first_column[:1])
        first_column[offsets[:-1]] = columns[0][offsets[:-1]]
    planes = [split_byte_planes(column) for column in (first_column, *other_columns)]
    widths, planes = bytes(map(len, planes)), [
        plane for column_planes in planes for plane in column_planes
    ]
    params = zstandard.ZstdCompressionParameters.from_level(1, **_ENTROPY_CODING)
    compressor = zstandard.ZstdCompressor(compression_params=params)
    blobs = []
    for start, end in pairwise(offsets.tolist()):
        stream = compressor.compressobj(len(planes) * (end - start))
        parts = [_HEADER.pack(end - start, len(widths), is_delta_encoded), widths]
        for plane in planes:
            parts.append(stream.compress(plane[start:end]))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        blobs.append(b"".join([*parts, stream.flush()]))
    return blobs


def unpack(blobs: Sequence[bytes], width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize and concatenate ``blobs``, returning the columns and each blob's record offsets.

    The result has at least ``width`` columns. Columns missing from a blob are zero-filled.
    """
    headers = [_HEADER.unpack_from(blob) for blob in blobs]
    offsets = lengths_to_offsets(
        np.array([n_rows for n_rows, _, _ in headers], np.int64)
    )
    width = max([width, *(n_columns for _, n_columns, _ in headers)])
    columns = np.zeros((width, offsets[-1]), np.uint64)
    decompressor = zstandard.ZstdDecompressor()
    byte_view = columns.view(np.uint8)
    for blob, (n_rows, n_columns, is_delta_encoded), start in zip(
        blobs, headers, offsets.tolist()
    ):
        payload_start = _HEADER.size + n_columns
        planes = iter(
            np.frombuffer(
                decompressor.decompress(blob[payload_start:]), np.uint8
            ).reshape(-1, n_rows)
        )
        for column_idx, n_planes in enumerate(blob[_HEADER.size : payload_start]):
            for plane_idx in range(n_planes):
                byte_view[
                    column_idx, 8 * start + plane_idx : 8 * (start + n_rows) : 8
                ] = next(planes)
        if is_delta_encoded:
            np.cumsum(
                columns[0, start : start + n_rows],
                out=columns[0, start : start + n_rows],
            )
    return columns, offsets


def pack_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_batch(blob: bytes) -> pa.RecordBatch:
    """Deserialize a record batch written by ``pack_batch``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(blob, options=options).read_next_batch()
