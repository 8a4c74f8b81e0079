"""Seeded MurmurHash3 x86_32 of the UTF-8 bytes of a string column.

Spark's built-in ``hash`` is Murmur3 with a fixed seed of 42 and a
non-standard treatment of trailing bytes, so it cannot give the standard
fingerprint. This module hashes with an Arrow UDF: each Arrow batch is
dictionary-encoded (repeated keys are hashed once), and the unique keys are
mixed block by block with NumPy over the whole batch at once, straight from
the Arrow UTF-8 buffer. The result is the unsigned hash as a long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# MurmurHash3 x86_32 constants, as published with the algorithm by Austin Appleby.
_C1 = np.uint32(0xCC9E2D51)
_C2 = np.uint32(0x1B873593)
_M = np.uint32(5)
_N = np.uint32(0xE6546B64)
_F1 = np.uint32(0x85EBCA6B)
_F2 = np.uint32(0xC2B2AE35)


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _mix_block(k: np.ndarray) -> np.ndarray:
    k = k * _C1
    k = _rotl(k, 15)
    return k * _C2


def murmur3_offsets(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                    seed: int) -> np.ndarray:
    """Hash byte strings given as (start, length) slices of one byte buffer.

    Returns uint32 hashes. Strings are mixed in lock-step: at step i every
    string with more than i whole 4-byte blocks takes its block i. Strings are
    ordered longest first so the active ones are always a prefix.
    """
    n = len(lengths)
    out = np.empty(n, dtype=np.uint32)
    if n == 0:
        return out
    buf = np.zeros(len(data) + 8, dtype=np.uint8)
    buf[: len(data)] = data
    nblocks = lengths >> 2
    order = np.argsort(-nblocks, kind="stable")
    st = starts[order].astype(np.int64)
    nb = nblocks[order]
    ln = lengths[order]
    h = np.full(n, np.uint32(seed & 0xFFFFFFFF), dtype=np.uint32)
    max_blocks = int(nb[0])
    if max_blocks:
        # Little-endian words at each of the four byte alignments.
        usable = (len(buf) - 3) // 4 * 4
        words = np.stack([
            np.frombuffer(buf[a: a + usable].tobytes(), dtype="<u4")
            for a in range(4)
        ])
        active = np.searchsorted(-nb, -np.arange(max_blocks), side="left")
        for i in range(max_blocks):
            a = int(active[i])
            pos = st[:a] + 4 * i
            k = words[pos & 3, pos >> 2]
            hh = h[:a] ^ _mix_block(k)
            hh = _rotl(hh, 13)
            h[:a] = hh * _M + _N
    rem = ln & 3
    tail = st + 4 * nb
    b0 = buf[tail].astype(np.uint32)
    b1 = buf[tail + 1].astype(np.uint32)
    b2 = buf[tail + 2].astype(np.uint32)
    zero = np.uint32(0)
    k1 = (np.where(rem >= 3, b2 << np.uint32(16), zero)
          ^ np.where(rem >= 2, b1 << np.uint32(8), zero)
          ^ np.where(rem >= 1, b0, zero))
    h = h ^ np.where(rem > 0, _mix_block(k1.astype(np.uint32)), zero)
    h = h ^ ln.astype(np.uint32)
    h = h ^ (h >> np.uint32(16))
    h = h * _F1
    h = h ^ (h >> np.uint32(13))
    h = h * _F2
    h = h ^ (h >> np.uint32(16))
    out[order] = h
    return out


def murmur3_arrow(keys: pa.Array, seed: int) -> pa.Array:
    """Unsigned 32-bit hashes (as int64) of an Arrow string array; null stays null."""
    if isinstance(keys, pa.ChunkedArray):
        keys = keys.combine_chunks()
    if len(keys) == 0:
        return pa.array([], type=pa.int64())
    enc = pc.dictionary_encode(keys)
    uniq = enc.dictionary
    if not (pa.types.is_string(uniq.type) or pa.types.is_large_string(uniq.type)):
        uniq = uniq.cast(pa.large_string())
    off_type = np.int64 if pa.types.is_large_string(uniq.type) else np.int32
    offsets = np.frombuffer(uniq.buffers()[1], dtype=off_type)[
        uniq.offset: uniq.offset + len(uniq) + 1].astype(np.int64)
    data_buf = uniq.buffers()[2]
    data = (np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None
            else np.zeros(0, dtype=np.uint8))
    lengths = offsets[1:] - offsets[:-1]
    hashes = murmur3_offsets(data, offsets[:-1], lengths, seed).astype(np.int64)
    return pc.take(pa.array(hashes, type=pa.int64()), enc.indices)


def murmur3_bytes(value: bytes, seed: int) -> int:
    """Hash one byte string (a convenience for small inputs and checks)."""
    data = np.frombuffer(value, dtype=np.uint8)
    return int(murmur3_offsets(data, np.array([0]), np.array([len(value)]), seed)[0])


def _ship() -> None:
    from pyspark.sql import SparkSession

    from strata.session import ship_to_executors

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_to_executors(spark)


def _udf_for_seed(seed: int):
    seed = int(seed) & 0xFFFFFFFF

    @F.arrow_udf("long")
    def murmur3_32(keys: pa.Array) -> pa.Array:
        return murmur3_arrow(keys, seed)

    return murmur3_32


def murmur3(key: Column | str, seed: int = 0) -> Column:
    """MurmurHash3 x86_32 of the key's UTF-8 bytes, unsigned, as a long column.

    The seed is cut to 32 bits, so negative seeds work as their two's complement.
    """
    col = F.col(key) if isinstance(key, str) else key
    _ship()
    return _udf_for_seed(seed)(col)


def hash_hex(hash_col: Column | str) -> Column:
    """``0x`` followed by eight lower-case hex digits."""
    col = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    return F.format_string("0x%08x", col)
