"""Packing of small integer records into Spark rows, for shuffles with about one record per word.

A task emits all its records for a shard as a single row, with each column encoded as varints. This
takes a few bytes per record instead of dozens. Every step is vectorized, so even with very many
shards and few records per shard, the cost only approaches that of ordinary rows.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from starledger.llm.tasks import binary_array, sizes_to_bounds, run_bounds


def shard_bits_for(size: int, size_per_shard: int) -> int:
    """Return the number of leading hash bits needed for shards of at most `size_per_shard`."""
    return (max(size - 1, 0) // size_per_shard).bit_length()


def shard_for_hashes(hashes: np.ndarray, shard_bits: int) -> np.ndarray:
    """Return the shard id of each 64-bit hash, given by its leading `shard_bits` bits."""
    return (hashes >> np.uint64(64 - shard_bits)).astype(
        np.min_scalar_type(2**shard_bits)
    )


def packed_schema(num_columns: int) -> str:
    """Return the DDL schema of the output of `pack` for `num_columns` columns."""
    return ", ".join(
        ["shard int, records int", *(f"column{n} binary" for n in range(num_columns))]
    )


def pack(shards: np.ndarray, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Pack non-negative records, presorted by shard and first column, into one row per shard."""
    bounds = run_bounds(shards)
    starts = bounds[:-1]
    deltas = np.diff(columns[0], prepend=columns[0][:1])
    deltas[starts] = columns[0][starts]
    encoded = {
        f"column{n}": _encode(values, bounds)
        for n, values in enumerate([deltas, *columns[1:]])
    }
    return pa.record_batch(
        {
            "shard": shards[starts].astype(np.int32),
            "records": np.diff(bounds).astype(np.int32),
        }
        | encoded
    )


def unpack(rows: pa.Table) -> list[np.ndarray]:
    """Decode one or more packed rows into column arrays, concatenated in row order."""
    names = [name for name in rows.column_names if name.startswith("column")]
    deltas, *other_cols = (
        downcast_ints(_decode(concat_bytes(rows[name]))) for name in names
    )
    sizes = rows["records"].to_numpy()
    starts = sizes_to_bounds(sizes)[:-1]
    totals = np.cumsum(deltas, dtype=np.uint64)
    return [
        downcast_ints(totals - np.repeat(totals[starts] - deltas[starts], sizes)),
        *other_cols,
    ]


def downcast_ints(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits them all."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def concat_bytes(values: pa.ChunkedArray) -> np.ndarray:
    """Concatenate binary values into a single byte array."""
    return np.frombuffer(b"".join(values.to_numpy()), np.uint8)


def _encode(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode as big-endian base-128 varints. The top bit is set on all but a value's last byte."""
    max_bytes = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    if max_bytes == 1:
        return binary_array(values.astype(np.uint8), bounds)
    lengths = np.ones(len(values), np.uint8)
    for pos in range(1, max_bytes):
        lengths += values >= 1 << 7 * pos
    offsets = sizes_to_bounds(lengths)
    last_idx = offsets[1:] - 1
    encoded = np.empty(offsets[-1], np.uint8)
    encoded[last_idx] = values.astype(np.uint8) & 127
    for pos in range(1, max_bytes):
        pending = np.flatnonzero(lengths > pos)
        encoded[last_idx[pending] - pos] = (values[pending] >> 7 * pos).astype(
            np.uint8
        ) | 128
    return binary_array(encoded, offsets[bounds])


def _decode(encoded: np.ndarray) -> np.ndarray:
    if encoded.max() < 128:
        return encoded
    last_idx = np.flatnonzero(encoded < 128)
    values = encoded[last_idx].astype(np.uint64)
    # For the first value, index -1 wraps to the final byte, whose continuation bit is never set.
    pending = np.flatnonzero(encoded[last_idx - 1] >= 128)
    pos = 1
    while len(pending):
        values[pending] |= (encoded[last_idx[pending] - pos] & 127).astype(
            np.uint64
        ) << 7 * pos
        pos += 1
        pending = pending[encoded[last_idx[pending] - pos] >= 128]
    return values
