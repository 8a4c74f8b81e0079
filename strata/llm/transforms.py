"""Burrows-Wheeler transforms of string collections, merged by refining how they interleave.

Each shard is sorted on its own. Its transform tells where the rest of every suffix stands, so the shards are
merged by reading their transforms only: entries are put in order of a few leading bytes, and every round
doubles that number. Entries that no other one equals any more are settled and take no part in later rounds.
Those still together at the end share a common prefix of the asked length: a repeated interval.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MOST_SHARDS = 250
PACKED = 8


@dataclass
class Shard:
    """The suffixes of some strings in order: where each starts, and the byte before it (0 at a string's start)."""

    place: np.ndarray
    before: np.ndarray
    strings: int


def by_leading_bytes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries in order of their packed leading bytes, the rank of each, and the positions that are not settled.

    Equal entries have the rank of the first of them. One that ends within these bytes equals no other.
    """
    order = np.argsort(codes, kind="stable")
    held = codes[order]
    new = np.r_[True, held[1:] != held[:-1]] | (held & np.uint64(255) == 0)
    rank = np.empty(len(codes), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(codes)), 0))
    return order, rank, np.flatnonzero(~(new & np.r_[new[1:], True]))


def refined(order: np.ndarray, rank: np.ndarray, open_at: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Put the entries at the positions ``open_at`` in order of what follows, and return those still not settled.

    ``rest`` names for each of them the entry that starts where its known prefix ends. Changes ``order`` and ``rank``.
    """
    keys = rank[order[open_at]] * len(rank) + rank[rest]
    by_key = np.argsort(keys)
    entry, keys = order[open_at][by_key], keys[by_key]
    new = np.r_[True, keys[1:] != keys[:-1]]
    first = np.flatnonzero(new)
    order[open_at] = entry
    rank[entry] = np.repeat(open_at[first], np.diff(np.r_[first, len(keys)]))
    return open_at[~(new & np.r_[new[1:], True])]


def sorted_shard(strings: list[bytes], first: int) -> Shard:
    """Sort all suffixes; ``first`` is where the shard's first string starts in the collection.

    Each string ends with a mark of its own, lower than any byte. Bytes are raised by one to make room, which
    UTF-8 allows as it never uses 255.
    """
    joined = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8)
    symbols = joined + np.uint8(1)
    codes, known = symbols.astype(np.uint64), 1
    while known < PACKED:
        following = np.r_[codes[known:], np.zeros(min(known, len(codes)), np.uint64)][:len(codes)]
        codes = (codes << np.uint64(8 * known)) | np.where(codes & np.uint64(255) == 0, np.uint64(0), following)
        known *= 2
    order, rank, open_at = by_leading_bytes(codes)
    while len(open_at):
        open_at = refined(order, rank, open_at, order[open_at] + known)
        known *= 2
    return Shard(order + first, symbols[order - 1], int(np.count_nonzero(symbols == 0)))


def merged_intervals(shards: list[Shard], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all suffixes in merged order, and the interval of each: equal where ``length`` bytes agree."""
    rests, begin = [], 0
    for shard in shards:
        rest = np.argsort(shard.before, kind="stable")
        rest[:shard.strings] = np.arange(shard.strings)
        rests.append(rest + begin)
        begin += len(rest)
    jumps = [np.concatenate(rests)]
    codes, known = np.concatenate([np.sort(s.before) for s in shards]).astype(np.uint64), 1
    while known < PACKED and 2 * known <= length:
        codes = (codes << np.uint64(8 * known)) | codes[jumps[-1]]
        jumps.append(jumps[-1][jumps[-1]])
        known *= 2
    order, rank, open_at = by_leading_bytes(codes)
    while known < length and len(open_at):
        step, rest = min(known, length - known), order[open_at]
        while step >> len(jumps):
            jumps.append(jumps[-1][jumps[-1]])
        for power, jump in enumerate(jumps):
            if step >> power & 1:
                rest = jump[rest]
        # The known prefix is as long as the one that follows, or they overlap at the end.
        open_at = refined(order, rank, open_at, rest)
        known += step
    return np.concatenate([s.place for s in shards])[order], rank[order]
