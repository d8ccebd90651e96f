"""Measure, key and label expressions shared by the analytical queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart import constants as C


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_half_up(num, den, per: int = 100) -> Column:
    """``per * num / den`` rounded half-up to two decimals, as double.

    A whole-number denominator is handled exactly in integers as
    ``(2 * per * 100 * num + den) div (2 * den)`` hundredths; a fractional one goes through
    decimals. NULL when either side is NULL or the denominator is 0.
    """
    n, d = _col(num), _col(den)
    d_long = d.try_cast("bigint")
    integral = d_long.isNotNull() & (d_long.cast("double") == d.cast("double")) & (n >= 0) & (d_long > 0)
    numerator = n.cast("decimal(38,0)") * (2 * per * 100) + d_long.cast("decimal(38,0)")
    exact = F.call_function("div", numerator, d_long.cast("decimal(38,0)") * 2)
    via_decimal = F.round(n.cast("decimal(38,10)") * per / d.cast("decimal(38,10)"), 2)
    hundredths = F.when(integral, exact.cast("double") / 100).otherwise(via_decimal.cast("double"))
    return F.when(d.isNotNull() & (d != 0) & n.isNotNull(), hundredths)


def per_100(num, den) -> Column:
    return rate_half_up(num, den, 100)


def per_100k(num, den) -> Column:
    return rate_half_up(num, den, 100000)


def decode_year(crash_id) -> Column:
    """First four decimal digits of the id as int."""
    return F.substring(_col(crash_id).cast("string"), 1, 4).try_cast("int")


def decode_state(crash_id, mapping: dict[int, str] = C.STATE_BY_ID_DIGIT) -> Column:
    """Fifth digit of the id mapped to a state code; any other digit gives NULL."""
    digit = F.substring(_col(crash_id).cast("string"), 5, 1).try_cast("int")
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(lookup, digit)


def provenance(value) -> Column:
    """``Reference Data`` when a looked-up value exists, else ``Derived``."""
    return F.when(_col(value).isNotNull(), F.lit("Reference Data")).otherwise(F.lit("Derived"))


def holiday_status(christmas, easter, yes: str = "Yes") -> Column:
    """``Holiday`` if either flag is exactly ``yes``, else ``Non-Holiday`` (NULLs included)."""
    hit = F.coalesce(_col(christmas) == yes, F.lit(False)) | F.coalesce(_col(easter) == yes, F.lit(False))
    return F.when(hit, F.lit("Holiday")).otherwise(F.lit("Non-Holiday"))


def is_truthy(flag, truthy: list[str] = C.TRUTHY_FLAGS) -> Column:
    """Flag text is one of the truthy values (compared as text, so no cast can fail)."""
    return F.coalesce(_col(flag).cast("string").isin(truthy), F.lit(False))


def priority_label(priority=C.VEHICLE_PRIORITY, default: str = "Other", truthy=C.TRUTHY_FLAGS) -> Column:
    """The label of the first truthy flag in priority order, else ``default``."""
    out = None
    for column, label in priority:
        cond = is_truthy(column, truthy)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def to_items(pairs: list[tuple[str, Column]]) -> Column:
    """Array of ``name=value`` items in the given order; an item with a NULL value is left out."""
    return F.array_compact(F.array(*[F.concat(F.lit(f"{name}="), value.cast("string")) for name, value in pairs]))
