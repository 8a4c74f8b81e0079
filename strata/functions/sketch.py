"""Column expressions for a HyperLogLog-style distinct-count sketch.

A key's 32-bit hash picks register ``j`` from its low bits and gets rank
``r``: the position of its first 1-bit counted from the most significant of
all 32 bits (``1 + leading zeros``), 0 for a zero hash. A register keeps the
largest rank it sees, so registers of parts merge with an element-wise max.
The estimate is the harmonic-mean estimator with the small- and large-range
corrections of Flajolet, Fusy, Gandouet and Meunier (2007).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_registers(m: int) -> int:
    """m must be a positive power of two."""
    if not isinstance(m, int) or m < 1 or m & (m - 1):
        raise ValueError(f"register count must be a positive power of two, got {m!r}")
    return m


def register_index(hash_col: Column | str, m: int) -> Column:
    """j: the low log2(m) bits of the hash."""
    return _col(hash_col).bitwiseAND(F.lit(check_registers(m) - 1)).cast("int")


def register_rank(hash_col: Column | str) -> Column:
    """r: 0 for a zero hash, else 1 + the leading zero bits among 32."""
    h = _col(hash_col)
    return F.when(h == 0, F.lit(0)).otherwise(F.lit(33) - F.length(F.bin(h))).cast("int")


def alpha(m: int) -> float:
    """Bias constant for m registers (m >= 128 form)."""
    return 0.7213 / (1.0 + 1.079 / m)


def estimate_from_sums(inverse_sum: Column, zero_registers: Column, m: int) -> Column:
    """Distinct-count estimate from sum_j 2^-M_j and the number V of zero registers."""
    raw = F.lit(alpha(m) * m * m) / inverse_sum
    small = F.when((raw <= 2.5 * m) & (zero_registers > 0),
                   F.lit(float(m)) * F.log(F.lit(float(m)) / zero_registers)).otherwise(raw)
    two32 = float(2 ** 32)
    return F.when(small > two32 / 30.0,
                  F.lit(-two32) * F.log(F.lit(1.0) - small / F.lit(two32))).otherwise(small)


def estimate_from_registers_agg(register: Column | str, m: int) -> Column:
    """Aggregate over register rows (at most one row per j) to the estimate.

    Registers without a row count as zero, so only registers that saw a key
    need to exist; the sum of powers of two is exact in double.
    """
    reg = _col(register)
    present = F.count(F.lit(1))
    inverse_sum = F.coalesce(F.sum(F.pow(F.lit(2.0), -reg)), F.lit(0.0)) + (F.lit(m) - present)
    zeros = F.count_if(reg == 0) + (F.lit(m) - present)
    return estimate_from_sums(inverse_sum, zeros, m)


def python_estimate(registers: list[int]) -> float:
    """The same estimator for a full list of m register values (for checks)."""
    m = len(registers)
    z = sum(2.0 ** -r for r in registers)
    e = alpha(m) * m * m / z
    v = sum(1 for r in registers if r == 0)
    if e <= 2.5 * m and v > 0:
        e = m * math.log(m / v)
    if e > 2 ** 32 / 30:
        e = -(2 ** 32) * math.log(1 - e / 2 ** 32)
    return e
