"""Lenient parsers for the text fields of listing snapshots and bookings.

All parsers are built from Spark's own expressions (regular expressions, trim,
``try_cast``) so they run inside whole-stage code
generation and never raise under ANSI mode: text that does not parse becomes
NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends: space, tab, line feed, vertical tab,
# form feed and carriage return (the characters of Java's \s).
_SPACE_CHARS = " \t\n\u000b\f\r"
# Patterns allow white space at both ends, which casts ignore: trimming a set of
# characters copies every one of them, which takes longer than the rest of a parser.
_ENDS = r"[ \t\n\x0B\f\r]*+"
# Patterns end in \z: in Java, $ would also match before a final line break.
# Integer text: optional sign, digits, optionally '.' and more digits.
_LENIENT_INT = rf"^{_ENDS}[+-]?[0-9]+(?:\.[0-9]*)?{_ENDS}\z"
# Integer text without a fraction.
_STRICT_INT = rf"^{_ENDS}[+-]?[0-9]+{_ENDS}\z"
# Decimal text: optional sign and at least one digit, with an optional point.
_DECIMAL = rf"^{_ENDS}[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+){_ENDS}\z"
# Scrape dates: a date, optionally followed by a time of day.
_SCRAPE_TIME = rf"^{_ENDS}[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?: [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?{_ENDS}\z"
# Booking send times: exactly a date and a time of day.
_SEND_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

PRICE_TYPE = "decimal(12,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Remove white space at both ends (tabs and line breaks included)."""
    return F.trim(_col(c), F.lit(_SPACE_CHARS))


def blank_to_null(c) -> Column:
    """Empty text stands for an empty CSV field, which is NULL."""
    c = _col(c)
    return F.when(c != "", c)


def is_present(c) -> Column:
    """Non-null and non-empty; white space alone counts as present."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def parse_int(c, data_type: str = "int") -> Column:
    """Lenient integer: '02134' -> 2134, ' 94110.0 ' -> 94110, '94110-1234' -> NULL.

    The integer part of a signed decimal text is kept; values outside the target
    type's range become NULL.
    """
    text = _col(c)
    whole = F.substring_index(text, ".", 1)
    return F.when(text.rlike(_LENIENT_INT), whole.try_cast(data_type))


def parse_strict_int(c, data_type: str = "int") -> Column:
    """Signed integer text with no fraction, after trimming; else NULL."""
    text = _col(c)
    return F.when(text.rlike(_STRICT_INT), text.try_cast(data_type))


def parse_number(c) -> Column:
    """A decimal number as a double (review scores, reviews per month)."""
    text = _col(c)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def price_text(c) -> Column:
    """Price text with every '$' and ',' removed."""
    return F.translate(_col(c), "$,", "")


def parse_price(c) -> Column:
    """Exact price in cents, rounded half-up; NULL when the text is no number.

    There is no locale handling: '1.250,00' reads as 1.25 and '€95' fails.
    """
    text = price_text(c)
    return F.when(text.rlike(_DECIMAL), text.try_cast(PRICE_TYPE))


def price_ok(c) -> Column:
    """True when a non-null price text parses, False when it fails, NULL for NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), parse_price(c).isNotNull())


def parse_scrape_time(c) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` in UTC, after trimming; else NULL."""
    text = _col(c)
    # The pattern fixes the shape; the cast rejects impossible dates and times.
    return F.when(text.rlike(_SCRAPE_TIME), text.try_cast("timestamp"))


def parse_send_time(c) -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss`` (no trimming), read as UTC; else NULL."""
    c = _col(c)
    return F.when(c.rlike(_SEND_TIME), c.try_cast("timestamp"))


def month_label(c) -> Column:
    """1..12 become Jan..Dec; anything else is NULL."""
    c = _col(c)
    return F.when(c.between(1, 12), F.date_format(F.make_date(F.lit(2000), c, F.lit(1)), "MMM"))


def first_word(c) -> Column:
    """Text before the first space; the whole text when it has none."""
    return F.substring_index(_col(c).cast("string"), " ", 1)


def date_label(c) -> Column:
    """The UTC calendar date of a timestamp as ``yyyy-MM-dd``."""
    return F.date_format(_col(c), "yyyy-MM-dd")
