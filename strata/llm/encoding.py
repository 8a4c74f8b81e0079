"""Tokenizer encoding that remembers the ids of pieces it has met before.

Words repeat, so most of a text is encoded by a dictionary lookup. A text is cut
only where the tokenizer's own rules always cut it too, so the ids equal those of
encoding it whole; a tokenizer whose rules are not known here gets whole texts.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from array import array

import numpy as np
from tokenizers import Tokenizer

REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64

# Runs of white space stay with the word after them.
SPACED_PIECES = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
OTHER_SPACE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0 ᠎ -     　]")

# Latin letters whose lower case is one letter too.
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
LATIN_PIECE = re.compile(rf"[\x00-\x7f{LATIN}]*")

# How the two known tokenizer kinds cut ASCII and Latin text before merging.
ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
SPACED_UNITS = re.compile(rf"{ENDINGS}| ?[{LATIN}]+| ?[0-9]+| ?[^\s{LATIN}0-9]+|\s+(?!\S)|\s+", re.ASCII)
WORD_UNITS = re.compile(rf"{ENDINGS}|[{LATIN}]+|[0-9]|[^\s{LATIN}0-9]+", re.ASCII)

# Byte-level vocabularies write the bytes that are no visible Latin-1 characters as the characters from 256 on.
UNSEEN_BYTES = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(UNSEEN_BYTES)}
SPACE_LETTER = chr(BYTE_LETTERS[32])


def cutting_rule(config: dict) -> str:
    """``words``: white space is dropped; ``spaced``: it joins the word after it; else ``whole``."""
    before = config.get("pre_tokenizer") or {}
    if config.get("model", {}).get("type") != "BPE":
        return "whole"
    if before.get("type") == "ByteLevel" and before.get("use_regex") \
            and not before.get("add_prefix_space") and not config.get("normalizer"):
        return "spaced"
    steps = before.get("pretokenizers") or [{}]
    pattern = (steps[0].get("pattern") or {}).get("Regex") if steps[0].get("type") == "Split" else None
    normal = [n.get("type") for n in (config.get("normalizer") or {}).get("normalizers", [])]
    if pattern == ENDINGS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+" and steps[0].get("invert") \
            and steps[0].get("behavior") == "Removed" and normal == ["NFC", "Replace", "Lowercase"]:
        return "words"
    return "whole"


class Remembered:
    """A dictionary that keeps what was used of late: ``2 * size`` entries at most."""

    def __init__(self, size: int = REMEMBERED // 4):
        self.size, self.new, self.old = size, {}, {}

    def get(self, key):
        """The value of ``key``, or None."""
        found = self.new.get(key)
        if found is None:
            found = self.old.get(key)
            if found is not None:
                self.put(key, found)
        return found

    def put(self, key, value):
        """Remember ``value`` and return it."""
        if len(self.new) >= self.size:
            self.old, self.new = self.new, {}
        self.new[key] = value
        return value


class CachedEncoder:
    """Encodes texts to little-endian ids of ``dtype`` without adding special tokens."""

    def __init__(self, path: str, dtype: str = "<u4"):
        with open(path, encoding="utf-8") as file:
            config = file.read()
        self.tokenizer = Tokenizer.from_str(config)
        self.model = self.tokenizer.model
        parsed = json.loads(config)
        self.rule = cutting_rule(parsed)
        self.added = [t["content"] for t in parsed.get("added_tokens", [])]
        self.units = WORD_UNITS if self.rule == "words" else SPACED_UNITS
        self.dtype = np.dtype(dtype)
        self.known = Remembered(REMEMBERED)

    def _packed(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def _whole(self, text: str) -> bytes:
        return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _unit(self, unit: str) -> bytes:
        if unit.isascii() and unit.isprintable():
            letters = unit.replace(" ", SPACE_LETTER)
        else:
            letters = unit.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS)
        ids = self._packed([t.id for t in self.model.tokenize(letters)])
        return self.known.put(unit, ids)

    def _piece(self, piece: str) -> bytes:
        if len(piece) > LONGEST_REMEMBERED:
            return self._whole(piece)
        if piece.isascii() or LATIN_PIECE.fullmatch(piece):
            recent, known, unit = self.known.new.get, self.known.get, self._unit
            text = piece.lower() if self.rule == "words" else piece
            units = self.units.findall(text)
            if units == [piece]:
                return unit(piece)
            ids = b"".join([recent(u) or known(u) or unit(u) for u in units])
        else:
            ids = self._whole(piece)
        return self.known.put(piece, ids)

    def encode(self, text: str | None) -> bytes:
        """The text's ids, one after the other; none for a null or empty text."""
        if not text:
            return b""
        if self.rule == "whole" or OTHER_SPACE.search(text) or any(t in text for t in self.added):
            return self._whole(text)
        if self.rule == "spaced":
            pieces = SPACED_PIECES.findall(text)
        elif unicodedata.is_normalized("NFC", text):
            pieces = text.split()
        else:
            return self._whole(text)
        recent, known, piece = self.known.new.get, self.known.get, self._piece
        return b"".join([recent(p) or known(p) or piece(p) for p in pieces])


@functools.lru_cache(maxsize=4)
def encoder(path: str, dtype: str = "<u4") -> CachedEncoder:
    """One encoder per worker process and tokenizer file."""
    return CachedEncoder(path, dtype)
