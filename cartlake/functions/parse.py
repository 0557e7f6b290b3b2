"""Lenient text-to-value conversion of landed fields.

Landed values are raw export text. Conversion never fails a load: text that is
not a clean number or time becomes NULL. Each rule is a regular-expression
guard in front of a ``try_cast``, because Spark's own casts accept forms the
warehouse rejects (``1e3``, a trailing CR, ``2025-01``) and reject one it
accepts (blank counts as 0). All of it stays inside JVM code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts: optional spaces, sign, digits, optionally a point and more digits, spaces; nothing else.
AMOUNT_PATTERN = r"^ *[+-]?[0-9]+([.][0-9]+)? *\z"
# Whole numbers: optional spaces, sign, digits, spaces.
COUNT_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# yyyy-MM-dd, optionally space-or-T HH:mm:ss[.fraction], optionally Z or +-HH:mm (ignored).
TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:[.]([0-9]+))?)?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

BLANK_TIMESTAMP = "1900-01-01 00:00:00"
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
# The parser reads nine digits of a fraction; further ones are cut.
LONG_FRACTION = r"([.][0-9]{9})[0-9]+\z"
CANONICAL_FORMAT = "yyyy-MM-dd[ HH:mm:ss[.SSSSSSSSS]]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Money text to ``decimal(precision, scale)``, half away from zero; else NULL."""
    c = _col(c)
    return F.when(
        c.rlike(AMOUNT_PATTERN), F.trim(c).try_cast(f"decimal({precision},{scale})")
    )


def is_amount(c: str | Column) -> Column:
    """True when the text is a usable amount (it parses without overflow)."""
    return parse_amount(c).isNotNull()


def parse_count(c: str | Column) -> Column:
    """Item-count text to ``int``: signed digits with spaces; blank is 0; else NULL."""
    c = _col(c)
    return (
        F.when(F.trim(c) == F.lit(""), F.lit(0))
        .when(c.rlike(COUNT_PATTERN), F.trim(c).try_cast("int"))
    )


def parse_whole_number(c: str | Column) -> Column:
    """Signed digits with optional spaces to ``bigint``; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(COUNT_PATTERN), F.trim(c).try_cast("bigint"))


def parse_timestamp(c: str | Column, round_to_ms: bool = True) -> Column:
    """Export time text to ``timestamp_ntz``.

    ``' UTC'`` is removed and spaces trimmed; the date with optional time and
    fraction is read, a zone suffix ignored (the wall clock is kept). With
    ``round_to_ms`` the fraction is rounded half up to the millisecond, which can
    carry into the next second, day or quarter; otherwise it is kept to the
    microsecond. Blank text gives 1900-01-01 00:00:00; other text gives NULL.

    One guard, one rewrite to ``yyyy-MM-dd HH:mm:ss.f`` and one strict parse
    (impossible dates such as 02-30 give NULL); the session zone must be UTC.
    """
    text = F.trim(F.replace(_col(c), F.lit(" UTC"), F.lit("")))
    canonical = F.regexp_replace(text, ZONE_SUFFIX, "")
    canonical = F.regexp_replace(canonical, "T", " ")
    canonical = F.regexp_replace(canonical, LONG_FRACTION, "$1")
    parsed = F.try_to_timestamp(canonical, F.lit(CANONICAL_FORMAT))
    if round_to_ms:
        parsed = F.date_trunc("millisecond", parsed + F.expr("INTERVAL 500 MICROSECONDS"))
    return (
        F.when(text == F.lit(""), F.lit(BLANK_TIMESTAMP).cast("timestamp_ntz"))
        .when(text.rlike(TIMESTAMP_PATTERN), parsed.cast("timestamp_ntz"))
    )


def parse_optional_timestamp(c: str | Column) -> Column:
    """As ``parse_timestamp``, but blank text is no time: NULL instead of 1900-01-01."""
    blank = F.trim(F.replace(_col(c), F.lit(" UTC"), F.lit(""))) == F.lit("")
    return F.when(~blank, parse_timestamp(c))
