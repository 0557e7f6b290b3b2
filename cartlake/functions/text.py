"""Text expressions: comparison keys, trimming and widths.

Ids, effect types and store keys compare ignoring case and trailing spaces but
not leading ones, so every grouping or join on them uses ``match_key``. A group
shows its greatest spelling, which is Spark's byte order over UTF-8 and thus
code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: str | Column) -> Column:
    """Comparison key of an id or label: lower-cased, trailing spaces removed."""
    return F.lower(F.rtrim(_col(c)))


def trimmed(c: str | Column) -> Column:
    """Leading and trailing spaces removed (spaces only, not tabs or CR)."""
    return F.trim(_col(c))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    t = trimmed(c)
    return F.when(t != F.lit(""), t)


def normalized_label(c: str | Column) -> Column:
    """Trimmed and lower-cased; NULL stays NULL and blank stays empty."""
    return F.lower(trimmed(c))


def utf16_length(c: str | Column) -> Column:
    """Length in UTF-16 code units, the unit declared text widths are counted in."""
    return (F.octet_length(F.encode(_col(c), "UTF-16LE")) / F.lit(2)).cast("int")


def over_width(c: str | Column, width: int) -> Column:
    """True when the text is longer than ``width`` UTF-16 code units (NULL for NULL).

    UTF-16 units never exceed UTF-8 bytes, so text whose byte length is within
    the width is accepted without encoding it; only longer text is measured.
    """
    c = _col(c)
    return (F.octet_length(c) > F.lit(width)) & (utf16_length(c) > F.lit(width))


def greatest_spelling(c: str | Column) -> Column:
    """Aggregate: the greatest spelling of a group (code-point order)."""
    return F.max(_col(c))
