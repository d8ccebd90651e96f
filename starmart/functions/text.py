"""Text parsing expressions: sentinel years, clock times, plain numbers, label tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart import constants as C

# Decimal digits, optionally followed by a dot and more digits.
YEAR_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
# Digits with at most one dot and at least one digit, no sign or exponent.
PLAIN_NUMBER_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Two digits, a colon, two digits, and nothing else.
CLOCK_PATTERN = r"^[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITESPACE = " \t\n\r\f\u000b"


def strip(text) -> Column:
    """Trim every kind of white space (``trim`` alone keeps tabs and newlines)."""
    return F.trim(_col(text), F.lit(WHITESPACE))


def year_parses(text) -> Column:
    """True when the trimmed text is digits optionally followed by '.' and digits."""
    return F.coalesce(strip(text).rlike(YEAR_PATTERN), F.lit(False))


def parse_year(text) -> Column:
    """Integer part of a parseable year text, else NULL; ``'2014.0'`` gives 2014."""
    t = strip(text)
    return F.when(t.rlike(YEAR_PATTERN), F.substring_index(t, ".", 1).try_cast("bigint"))


def in_year_window(text, first: int = C.FIRST_YEAR, last: int = C.LAST_YEAR) -> Column:
    """True for a parseable year inside the inclusive window; NULL and junk are False."""
    return F.coalesce(parse_year(text).between(first, last), F.lit(False))


def is_plain_number(text) -> Column:
    """Trimmed text is digits with at most one dot."""
    return F.coalesce(strip(text).rlike(PLAIN_NUMBER_PATTERN), F.lit(False))


def plain_number(text) -> Column:
    """The value of a plain number text as double, else NULL."""
    t = strip(text)
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast("double"))


def normalize_time(text) -> Column:
    """Clock text to ``HH:MM`` by shape: drop colons, left-pad with zeros to at least four
    characters, then characters 1-2, a colon and characters 3-4. NULL stays NULL.

    ``'9:05'`` gives ``'09:05'``, ``'5'`` gives ``'00:05'``, ``'14:30:00'`` gives ``'14:30'``;
    ``'9:05:00'`` gives ``'90:50'``, which only :func:`valid_time` rejects.
    """
    digits = F.regexp_replace(_col(text), ":", "")
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(4)), "0")
    return F.concat(F.substring(padded, 1, 2), F.lit(":"), F.substring(padded, 3, 2))


def clock_shape_ok(text) -> Column:
    """Two digits, colon, two digits (NULL for NULL input)."""
    return _col(text).rlike(CLOCK_PATTERN)


def valid_time(text) -> Column:
    """Shape is right and hours are 0-23, minutes 0-59."""
    t = _col(text)
    hours = F.substring(t, 1, 2).try_cast("int")
    minutes = F.substring(t, 4, 2).try_cast("int")
    return F.coalesce(clock_shape_ok(t) & hours.between(0, 23) & minutes.between(0, 59), F.lit(False))


def repair_clock(text, default: str = "00:00") -> Column:
    """Replace a non-NULL value of the wrong shape by ``default``; NULL stays NULL."""
    t = _col(text)
    return F.when(t.isNull(), t).when(~clock_shape_ok(t), F.lit(default)).otherwise(t)


def first_token(label, tokens: list[str] = C.STATES, default: str | None = "Unknown") -> Column:
    """First token, in list order, that occurs in the label (case-sensitive)."""
    lab = _col(label)
    hits = [F.when(lab.contains(t), F.lit(t)) for t in tokens]
    if default is not None:
        hits.append(F.lit(default))
    return F.coalesce(*hits)


def area_label(category, state) -> Column:
    """``<category> Australia (<state>)``."""
    return F.format_string("%s Australia (%s)", _col(category), _col(state))


def normalize_header(name: str) -> str:
    """Source header to column name: trim, newlines to spaces, collapse spaces, snake case."""
    import re

    text = name.strip().replace("\r\n", " ").replace("\n", " ").replace("\r", " ")
    text = re.sub(r"\s+", " ", text).strip().lower()
    text = re.sub(r"[^0-9a-z]+", "_", text).strip("_")
    return text
