"""Rates, scores and labels of the report and the marts.

Rates that must be "rounded half up on the exact fraction" are computed in
integers: ``n / d`` to ``s`` decimals is ``(2 * n * 10**s + d) div (2 * d)``
hundredths (for ``s = 2``).  Floating-point ``round`` can differ on values
such as 23 / 160 = 14.375, which it gives as 14.37.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.calendar import floor_div
from encore.schema import MART_DECIMAL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_decimal(num: Column, den: Column, scale: int = 2, type_: str | None = None) -> Column:
    """``num / den`` rounded half up to ``scale`` decimals, computed exactly.

    Both inputs are whole numbers with ``num >= 0`` and ``den > 0``.  The
    result is a decimal of the mart type unless ``type_`` says otherwise.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    units = floor_div(n * F.lit(2 * 10**scale) + d, d * F.lit(2))
    step = F.lit(Decimal(1).scaleb(-scale))
    return (units.cast("decimal(38,0)") * step).cast(type_ or MART_DECIMAL.simpleString())


def half_up_double(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded half up to ``scale`` decimals, as a double."""
    return half_up_decimal(num, den, scale, "decimal(38,10)").cast("double")


def rate_pct(count: Column | str, plays: Column | str) -> Column:
    """100 x count / plays to two decimals, half up; 0 without plays; never capped."""
    c, p = _col(count), _col(plays)
    return F.when(p > 0, half_up_decimal(c * F.lit(100), p)).otherwise(
        F.lit(Decimal("0.00")).cast(MART_DECIMAL)
    )


def engagement_score(
    plays: Column | str, completes: Column | str, listeners: Column | str, skips: Column | str
) -> Column:
    """plays + 2 x completes + 1.5 x listeners - 0.5 x skips, exact; may be negative."""
    doubled = (
        _col(plays) * 2 + _col(completes) * 4 + _col(listeners) * 3 - _col(skips)
    ).cast("decimal(38,0)")
    return (doubled * F.lit(Decimal("0.5"))).cast(MART_DECIMAL)


def popularity_tier(plays: Column | str) -> Column:
    """Song-day tier from its plays."""
    p = _col(plays)
    return (
        F.when(p >= 100, "Viral")
        .when(p >= 50, "Popular")
        .when(p >= 20, "Trending")
        .when(p >= 5, "Emerging")
        .otherwise("New")
    )


def activity_level(events: Column | str) -> Column:
    """User-day activity level from its event count."""
    e = _col(events)
    return F.when(e >= 50, "High").when(e >= 20, "Medium").when(e >= 5, "Low").otherwise("Minimal")


def time_period(hour: Column | str) -> Column:
    """Time-of-day period of an hour 0-23; ranges are inclusive."""
    h = _col(hour)
    return (
        F.when(h.between(6, 9), "Morning Rush")
        .when(h.between(12, 14), "Lunch Break")
        .when(h.between(17, 20), "Evening Peak")
        .when(h.between(21, 23), "Night Hours")
        .otherwise("Off Peak")
    )


def device_usage_pattern(device: Column | str, events: Column | str) -> Column:
    """Heavy-use label for cells of more than 10 events; desktop is always Standard."""
    d, e = _col(device), _col(events)
    busy = e > 10
    return (
        F.when(busy & (d == "mobile"), "Mobile Heavy")
        .when(busy & (d == "web"), "Web Heavy")
        .when(busy & (d == "tv"), "TV Heavy")
        .otherwise("Standard")
    )
