"""Column expressions shared by the operators: time parsing, UTC calendar
fields, exact half-up rounding and the mart labels."""

from encore.functions.calendar import (
    day_of_week,
    epoch_micros,
    floor_div,
    hms_text,
    iso_text,
    utc_date,
    utc_hour,
)
from encore.functions.measures import (
    activity_level,
    device_usage_pattern,
    engagement_score,
    half_up_decimal,
    half_up_double,
    popularity_tier,
    rate_pct,
    time_period,
)
from encore.functions.timeparse import parse_instant

__all__ = [
    "activity_level",
    "day_of_week",
    "device_usage_pattern",
    "engagement_score",
    "epoch_micros",
    "floor_div",
    "half_up_decimal",
    "half_up_double",
    "hms_text",
    "iso_text",
    "parse_instant",
    "popularity_tier",
    "rate_pct",
    "time_period",
    "utc_date",
    "utc_hour",
]
