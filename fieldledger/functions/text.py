"""Text cleaning expressions that stay inside Spark's generated code."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edge white space as landed files carry it: blank, tab, line feed, vertical
# tab, form feed, carriage return and NUL.
EDGE_CHARS = " \t\n\x0b\x0c\r\x00"


def trim_edges(col: Column) -> Column:
    """Remove white space and NUL characters at both ends of a text value.

    ``btrim`` with a character set, which is several times cheaper per value
    than a regular expression.
    """
    return F.btrim(col, F.lit(EDGE_CHARS))


def blank_to_null(col: Column, extra_nulls: tuple[str, ...] = ()) -> Column:
    """Trim a text value; empty text (and any of ``extra_nulls``) becomes null."""
    t = trim_edges(col)
    cond = t == ""
    for token in extra_nulls:
        cond = cond | (t == token)
    return F.when(cond, F.lit(None).cast("string")).otherwise(t)


def remove_nul(col: Column) -> Column:
    return F.regexp_replace(col, r"\x00", "")


def snake_case(col: Column) -> Column:
    """Header text to snake_case: camel humps split, non-alphanumerics to '_'."""
    s = F.regexp_replace(col, r"([a-z0-9])([A-Z])", "$1_$2")
    s = F.lower(s)
    s = F.regexp_replace(s, r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def snake_case_name(name: str) -> str:
    """Python twin of :func:`snake_case` for column names known on the driver."""
    import re

    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"[^a-z0-9]+", "_", s.lower())
    return s.strip("_")


def unique_names(names: list[str]) -> list[str]:
    """Make names unique by suffixing repeats with _2, _3, ... in order."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        n = n or "x"
        if n in seen:
            seen[n] += 1
            out.append(f"{n}_{seen[n]}")
        else:
            seen[n] = 1
            out.append(n)
    return out


# Letters and punctuation with a fixed ASCII spelling that canonical
# decomposition does not give: sharp s, ligatures, slashed o, d and l with
# stroke, thorn, curly quotes, en and em dash, ellipsis.
ASCII_SPELLINGS = {
    "ß": "ss",
    "æ": "ae",
    "Æ": "AE",
    "œ": "oe",
    "Œ": "OE",
    "ø": "o",
    "Ø": "O",
    "đ": "d",
    "ł": "l",
    "Ł": "L",
    "þ": "th",
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
    "–": "-",
    "—": "-",
    "…": "...",
}


def _decomposition_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one letter plus marks.

    Built by rule from the Unicode database rather than listed by hand: every
    code point in the Basic Multilingual Plane whose NFD form, with combining
    marks removed, is a single character that is ASCII or has a fixed spelling.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if ch in ASCII_SPELLINGS or 0xD800 <= cp <= 0xDFFF:
            continue
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base = "".join(c for c in nfd if not unicodedata.combining(c))
        if len(base) == 1 and (ord(base) < 0x80 or base in ASCII_SPELLINGS):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_DECOMP_SRC, _DECOMP_DST = _decomposition_table()


def to_ascii(col: Column) -> Column:
    """Plain-ASCII spelling of a text value.

    Invalid UTF-8 is repaired first (bad bytes become U+FFFD), accented letters
    fold to their base letter, the fixed spellings above apply, and any other
    non-ASCII character is dropped. ASCII text passes unchanged, so the
    function is idempotent. Values that are already ASCII (any invalid or
    multi-byte sequence decodes to a non-ASCII character) skip the chain,
    which is most values and most of the cost.
    """
    s = F.make_valid_utf8(col)
    s = F.translate(s, _DECOMP_SRC, _DECOMP_DST)
    for k, v in ASCII_SPELLINGS.items():
        s = F.replace(s, F.lit(k), F.lit(v))
    return F.when(col.rlike(r"[^\x00-\x7F]"), F.regexp_replace(s, r"[^\x00-\x7F]", "")).otherwise(col)
