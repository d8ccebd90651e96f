"""Calendar expressions over integer year and month columns.

All of them return NULL for a month outside 1-12 instead of raising, because ANSI mode
makes ``make_date(2001, 13, 1)`` an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart import constants as C


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_month(month) -> Column:
    m = _col(month)
    return m.between(1, 12)


def month_start(year, month) -> Column:
    """First day of the month, or NULL when year or month is missing or out of range."""
    y, m = _col(year), _col(month)
    return F.when(valid_month(m) & y.between(1, 9999), F.make_date(y, m, F.lit(1)))


def year_start(year) -> Column:
    """1 January of the year."""
    y = _col(year)
    return F.when(y.between(1, 9999), F.make_date(y, F.lit(1), F.lit(1)))


def year_month(year, month) -> Column:
    """``YYYY-MM`` label."""
    return F.date_format(month_start(year, month), "yyyy-MM")


def month_key(year, month) -> Column:
    """Integer ``yyyymm``."""
    return (_col(year) * 100 + _col(month)).cast("int")


def date_key(year, month) -> Column:
    """Integer ``yyyymm01``, NULL together with :func:`month_start`."""
    y, m = _col(year), _col(month)
    return F.when(month_start(y, m).isNotNull(), (y * 10000 + m * 100 + 1).cast("int"))


def season(month, seasons: dict[str, list[int]] = C.SEASON_MONTHS) -> Column:
    """Southern-hemisphere season name; NULL outside 1-12."""
    m = _col(month)
    out = None
    for name, months in seasons.items():
        out = F.when(m.isin(months), F.lit(name)) if out is None else out.when(m.isin(months), F.lit(name))
    return out


def quarter(month) -> Column:
    """Calendar quarter 1-4; NULL outside 1-12."""
    m = _col(month)
    return F.when(valid_month(m), ((m - 1).cast("int") / 3).cast("int") + 1)


def month_flag(month, months: list[int]) -> Column:
    """1 when the month is in the list, else 0."""
    return _col(month).isin(months).cast("int")


def is_holiday_season(month) -> Column:
    return month_flag(month, C.HOLIDAY_SEASON_MONTHS)


def is_school_holiday(month) -> Column:
    return month_flag(month, C.SCHOOL_HOLIDAY_MONTHS)


def tourism_season(month) -> Column:
    m = _col(month)
    return (
        F.when(m.isin(C.TOURISM_PEAK_MONTHS), F.lit("Peak"))
        .when(m.isin(C.TOURISM_SECONDARY_PEAK_MONTHS), F.lit("Secondary Peak"))
        .otherwise(F.lit("Off Peak"))
    )


def season_id(year, month) -> Column:
    """Text ``year_quarter`` such as ``2014_3``; NULL when the month is unusable."""
    y = _col(year)
    q = quarter(month)
    return F.when(q.isNotNull() & y.isNotNull(), F.concat_ws("_", y.cast("string"), q.cast("string")))
