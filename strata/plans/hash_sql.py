"""SQL fragments for DuckDB that restate the hashing jobs, used to check them.

DuckDB has no MurmurHash3, so ``murmur_sql`` spells MurmurHash3 x86_32 out
with list functions: the key's UTF-8 bytes come from ``hex(encode(key))``,
4-byte little-endian blocks are folded with ``list_reduce``, and 32-bit
products are taken in 128-bit integers modulo 2^32. Repeated
subexpressions are bound once with ``list_transform([value], lambda ...)``.
"""

from __future__ import annotations

from strata.functions.sketch import alpha
from strata.functions.text import WHITESPACE_CHARS

_M32 = "4294967296"


def _bind(value: str, var: str, body: str) -> str:
    return f"list_transform([{value}], lambda {var}: {body})[1]"


def _mul(a: str, c: int) -> str:
    return f"CAST(({a})::HUGEINT * {c} % {_M32} AS BIGINT)"


def _rotl(x: str, r: int) -> str:
    return f"((({x}) << {r}) | (({x}) >> {32 - r})) & 4294967295"


def _mix_block(k: str) -> str:
    return _mul(_bind(_mul(k, 0xCC9E2D51), "m1", _rotl("m1", 15)), 0x1B873593)


def murmur_sql(key_expr: str, seed: int) -> str:
    """SQL for the unsigned MurmurHash3 x86_32 of a VARCHAR's UTF-8 bytes."""
    seed &= 0xFFFFFFFF

    def byte(i: str) -> str:
        return f"('0x' || substr(hx, 2 * ({i}) + 1, 2))::BIGINT"

    def word(j: str) -> str:
        return (f"({byte(f'4 * {j}')} | ({byte(f'4 * {j} + 1')} << 8) | "
                f"({byte(f'4 * {j} + 2')} << 16) | ({byte(f'4 * {j} + 3')} << 24))")

    step = _bind(f"xor(hh, {_mix_block('kk')})", "s1", _rotl("s1", 13))
    step = f"({_mul(step, 5)} + 3864292196) % {_M32}"
    blocks = f"list_transform(range(n // 4), lambda j: {word('j')})"
    folded = f"list_reduce({blocks}, lambda hh, kk: {step}, {seed}::BIGINT)"
    tail = (f"(CASE WHEN n % 4 >= 3 THEN {byte('4 * (n // 4) + 2')} << 16 ELSE 0 END) | "
            f"(CASE WHEN n % 4 >= 2 THEN {byte('4 * (n // 4) + 1')} << 8 ELSE 0 END) | "
            f"(CASE WHEN n % 4 >= 1 THEN {byte('4 * (n // 4)')} ELSE 0 END)")
    with_tail = f"CASE WHEN n % 4 = 0 THEN h0 ELSE xor(h0, {_mix_block(f'({tail})')}) END"
    f1 = _bind("xor(h1, n)", "f0", "xor(f0, f0 >> 16)")
    f2 = _bind(_mul("f1", 0x85EBCA6B), "f2", "xor(f2, f2 >> 13)")
    f3 = _bind(_mul("f3", 0xC2B2AE35), "f4", "xor(f4, f4 >> 16)")
    final = _bind(_bind(f1, "f1", f2), "f3", f3)
    inner = _bind(_bind(folded, "h0", with_tail), "h1", final)
    return (f"list_transform([struct_pack(hx := hex(encode({key_expr})), "
            f"n := octet_length(encode({key_expr})))], "
            f"lambda st: {_bind('st.hx', 'hx', _bind('st.n', 'n', inner))})[1]")


def rank_sql(hash_expr: str) -> str:
    """SQL for the register rank: 0 for a zero hash, else 1 + leading zeros among 32 bits."""
    return f"CAST(CASE WHEN {hash_expr} = 0 THEN 0 ELSE 33 - length(bin({hash_expr})) END AS INTEGER)"


def strip_sql(key_expr: str) -> str:
    """SQL that trims the 29 whitespace code points from both ends."""
    chars = " || ".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS)
    return f"trim({key_expr}, {chars})"


def estimate_sql(register_expr: str, m: int) -> str:
    """Aggregate SQL: the distinct-count estimate from register rows (at most one per j)."""
    z = f"(sum(pow(2.0, -{register_expr})) + ({m} - count(*)))"
    v = f"(count(*) FILTER (WHERE {register_expr} = 0) + ({m} - count(*)))"
    raw = f"({alpha(m) * m * m!r} / {z})"
    small = f"(CASE WHEN {raw} <= {2.5 * m} AND {v} > 0 THEN {m} * ln({m} / {v}) ELSE {raw} END)"
    two32 = float(2 ** 32)
    return (f"(CASE WHEN {small} > {two32 / 30.0!r} THEN -{two32!r} * ln(1 - {small} / {two32!r}) "
            f"ELSE {small} END)")
