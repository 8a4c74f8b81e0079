"""Text column expressions: whitespace, tokens, path parts.

Tokens follow the rule of a bare ``str.split()``: a token is a maximal run of
code points that are not whitespace, kept exactly as written (case, accents,
punctuation, byte-order marks and zero-width spaces included). Whitespace is
the 29 code points Python's ``str.isspace`` accepts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 whitespace code points: U+0009-000D, U+001C-001F, U+0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Written with \x{...} escapes, which both Java regular expressions and RE2
# (used by the DuckDB checks) read the same way.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"

# The same set as Python characters, for helpers that run inside tasks.
WHITESPACE_CHARS = "".join(
    [chr(c) for c in range(0x09, 0x0E)]
    + [chr(c) for c in range(0x1C, 0x21)]
    + ["\x85", "\xa0", "\u1680"]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove whitespace at both ends, like ``str.strip()``.

    Spark's one-argument ``trim`` only removes spaces; given a set of
    characters it removes any of them from both ends, in generated code and
    without a regular expression.
    """
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def token_array(c: Column | str) -> Column:
    """The tokens of a string as an array, empty for a blank or empty string.

    One regular-expression split at whitespace runs; the empty strings a
    leading or trailing run leaves are removed. A null string gives null.
    """
    return F.array_remove(F.split(_col(c), WHITESPACE_RUN), "")


def explode_tokens(c: Column | str) -> Column:
    """One row per token (a generator; use in ``select``).

    ``explode_outer`` keeps the optimizer from adding a ``size(...) > 0``
    filter that would split every string a second time; the single null row
    it yields for a string without tokens is dropped by the caller.
    """
    return F.explode_outer(token_array(c))


def is_txt_path(path: Column | str) -> Column:
    """True when the last path segment ends in ``.txt`` (case-sensitive)."""
    return _col(path).endswith(".txt")


def folder_of(path: Column | str) -> Column:
    """The path up to its last ``/`` (empty for a top-level file)."""
    p = _col(path)
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)
