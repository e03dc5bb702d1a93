"""Text and value expressions: conditional flags, names, title normalization, casts, tokens and load cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.common import col_of

# A value that is empty or made only of white space (Unicode-aware, like the loaders that stage the log).
BLANK_PATTERN = r"(?U)^\s*$"


def flag(cond: Column, then=1, otherwise=0) -> Column:
    """Conditional value: ``then`` where ``cond`` holds, else ``otherwise`` (NULL conditions take ``otherwise``)."""
    return F.when(cond, F.lit(then) if not isinstance(then, Column) else then).otherwise(
        F.lit(otherwise) if not isinstance(otherwise, Column) else otherwise)


def full_name(first, last) -> Column:
    """First and last name joined by one space; NULL when either is NULL."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def normalize_title(title) -> Column:
    """Lower-cased title (full Unicode lower-casing, no trimming)."""
    return F.lower(col_of(title))


def to_number(c, dtype: str = "bigint") -> Column:
    """Text to a number; NULL instead of an error for empty or non-numeric text."""
    return col_of(c).try_cast(dtype)


def text_number_via_double(c, dtype: str = "bigint") -> Column:
    """Numbers written in exponent form (``1.54111E+12``) become integers by going through double."""
    return col_of(c).try_cast("double").try_cast(dtype)


def tokenize(c, sep: str = " ") -> Column:
    """Split on every single separator; two separators in a row give an empty token."""
    return F.split(col_of(c), _regex_literal(sep), -1)


def blank_to_null(c) -> Column:
    """Empty or white-space-only text becomes NULL."""
    c = col_of(c)
    return F.when(c.rlike(BLANK_PATTERN), F.lit(None).cast("string")).otherwise(c)


def _continuation(binary: Column, pos: int) -> Column:
    """True when byte ``pos`` (1-based) of a UTF-8 byte string continues a multi-byte character."""
    byte = F.conv(F.hex(F.substring(binary, pos, 1)), 16, 10).cast("int")
    return F.coalesce(byte.bitwiseAND(0xC0) == F.lit(0x80), F.lit(False))


def truncate_utf8(c, max_bytes: int) -> Column:
    """Cut text to at most ``max_bytes`` bytes of UTF-8 without splitting a character.

    A UTF-8 character takes at most four bytes, so the cut lies in the last four byte positions: the first of
    ``max_bytes``, ``max_bytes - 1``, ... whose next byte starts a character.
    """
    c = col_of(c)
    b = F.encode(c, "UTF-8")
    cut = F.when(~_continuation(b, max_bytes + 1), F.decode(F.substring(b, 1, max_bytes), "UTF-8"))
    for k in range(1, 4):
        cut = cut.when(~_continuation(b, max_bytes + 1 - k), F.decode(F.substring(b, 1, max_bytes - k), "UTF-8"))
    return F.when(F.octet_length(c) <= max_bytes, c).otherwise(cut)


def clean_on_load(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Blank text becomes NULL and longer text is cut to the column's byte width, as a typed load does."""
    return df.withColumns({name: truncate_utf8(blank_to_null(name), width) for name, width in widths.items()})


def _regex_literal(s: str) -> str:
    special = set(r".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in s)
