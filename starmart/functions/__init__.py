"""Column -> Column expressions."""

from starmart.functions.calendar import (
    date_key, is_holiday_season, is_school_holiday, month_key, month_start, quarter, season,
    season_id, tourism_season, valid_month, year_month, year_start,
)
from starmart.functions.measures import (
    decode_state, decode_year, holiday_status, is_truthy, per_100, per_100k, priority_label,
    provenance, rate_half_up, to_items,
)
from starmart.functions.text import (
    area_label, clock_shape_ok, first_token, in_year_window, is_plain_number, normalize_header,
    normalize_time, parse_year, plain_number, repair_clock, strip, valid_time, year_parses,
)

__all__ = [
    "area_label", "clock_shape_ok", "date_key", "decode_state", "decode_year", "first_token",
    "holiday_status", "in_year_window", "is_holiday_season", "is_plain_number", "is_school_holiday",
    "is_truthy", "month_key", "month_start", "normalize_header", "normalize_time", "parse_year",
    "per_100", "per_100k", "plain_number", "priority_label", "provenance", "quarter", "rate_half_up",
    "repair_clock", "season", "season_id", "strip", "to_items", "tourism_season", "valid_month",
    "valid_time", "year_month", "year_parses", "year_start",
]
