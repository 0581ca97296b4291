"""Per-booking column builders: lead time, flags, lead-time buckets, leakage, rating buckets.

Every builder takes and returns a ``Column`` so the whole derivation stays inside one
projection and whole-stage codegen; nothing here evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from innsight.functions.numeric import safe_ratio

# Cancellation rules. A NULL status is never cancelled under any rule.
CANCEL_EXACT = "exact"  # right-trimmed status equals 'Cancelled'
CANCEL_CONTAINS_CANCELLED = "contains_cancelled"  # contains 'cancelled', case ignored
CANCEL_CONTAINS_CANCEL = "contains_cancel"  # contains 'cancel', case ignored
CANCEL_RULES = (CANCEL_EXACT, CANCEL_CONTAINS_CANCELLED, CANCEL_CONTAINS_CANCEL)

# Lead-time bucket schemes, as used by the reports: upper bounds (inclusive, in days) with
# their labels, the label for the rest (and for a NULL lead), and the label for a negative
# lead (None means negatives fall into the first band).
LEAD_SCHEMES = {
    "three_band": {
        "bands": [(2, "0-2 days"), (7, "3-7 days")],
        "rest": "8+ days",
        "negative": None,
    },
    "four_band": {
        "bands": [(2, "0-2"), (7, "3-7"), (14, "8-14")],
        "rest": "15+",
        "negative": None,
    },
    "five_band": {
        "bands": [(2, "0-2 days"), (7, "3-7 days"), (14, "8-14 days"), (30, "15-30 days")],
        "rest": "31+ days",
        "negative": None,
    },
    "validated": {
        "bands": [(3, "0-3 days"), (7, "4-7 days"), (14, "8-14 days"), (30, "15-30 days")],
        "rest": "30+ days",
        "negative": "Invalid",
    },
}

# Rating buckets: right-closed intervals (lo, hi] with their labels, in report order.
RATING_BUCKETS = [(0, 2, "Low"), (2, 4, "Medium"), (4, 5, "High")]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(_col(end), _col(start))


def lead_time(booking_date: Column | str = "booking_date",
              check_in_date: Column | str = "check_in_date") -> Column:
    """Days from booking to check-in. Negative when the booking is dated after arrival."""
    return days_between(check_in_date, booking_date)


def last_minute_flag(lead: Column | str, max_days: int = 1) -> Column:
    """1 when the lead time is at most ``max_days`` (negatives included), else 0 (NULL too)."""
    return F.when(_col(lead) <= max_days, F.lit(1)).otherwise(F.lit(0))


def cancel_flag(status: Column | str = "booking_status", rule: str = CANCEL_CONTAINS_CANCEL) -> Column:
    """Boolean cancellation test under one of ``CANCEL_RULES``; NULL status gives false."""
    s = _col(status)
    if rule == CANCEL_EXACT:
        test = F.rtrim(s) == F.lit("Cancelled")
    elif rule == CANCEL_CONTAINS_CANCELLED:
        test = F.lower(s).contains("cancelled")
    elif rule == CANCEL_CONTAINS_CANCEL:
        test = F.lower(s).contains("cancel")
    else:
        raise ValueError(f"unknown cancellation rule {rule!r}; expected one of {CANCEL_RULES}")
    return F.coalesce(test, F.lit(False))


def status_is(status: Column | str, value: str) -> Column:
    """Status equals ``value`` after trimming surrounding blanks; NULL gives false."""
    return F.coalesce(F.trim(_col(status)) == F.lit(value), F.lit(False))


def lead_bucket(lead: Column | str, scheme: str) -> Column:
    """Lead-time label under a scheme from ``LEAD_SCHEMES``; bounds are inclusive."""
    try:
        spec = LEAD_SCHEMES[scheme]
    except KeyError:
        raise ValueError(f"unknown lead-time scheme {scheme!r}; expected one of {sorted(LEAD_SCHEMES)}")
    x = _col(lead)
    out = None
    if spec["negative"] is not None:
        out = F.when(x < 0, F.lit(spec["negative"]))
    for upper, label in spec["bands"]:
        out = F.when(x <= upper, F.lit(label)) if out is None else out.when(x <= upper, F.lit(label))
    return out.otherwise(F.lit(spec["rest"]))


def revenue_leakage(generated: Column | str = "revenue_generated",
                    realized: Column | str = "revenue_realized") -> Column:
    """Revenue booked but not kept: generated minus realized."""
    return _col(generated) - _col(realized)


def leakage_percent(generated: Column | str = "revenue_generated",
                    realized: Column | str = "revenue_realized") -> Column:
    """100 * leakage / generated; NULL when either is NULL or generated is 0."""
    g = _col(generated)
    return F.when(g != 0, F.lit(100.0) * (g - _col(realized)).cast("double") / g)


def bin_right_closed(value: Column | str, bins: list[tuple[float, float, str]]) -> Column:
    """Label of the ``(lo, hi]`` bin that holds ``value``; NULL outside every bin."""
    x = _col(value)
    out = None
    for lo, hi, label in bins:
        cond = (x > lo) & (x <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def rating_bucket(rating: Column | str = "ratings_given") -> Column:
    """Low (0,2], Medium (2,4], High (4,5]; 0, values above 5, NULL and text give NULL."""
    return bin_right_closed(_col(rating).try_cast("decimal(10,2)"), RATING_BUCKETS)


def derived_day_type(date: Column | str) -> Column:
    """'Weekend' for a Saturday or Sunday, else 'Weekday' (a NULL date too)."""
    return F.when(F.dayofweek(_col(date)).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def month_start(date: Column | str) -> Column:
    """First day of the date's calendar month, as a date."""
    return F.trunc(_col(date), "month")


def week_start(date: Column | str) -> Column:
    """Monday on or before the date."""
    return F.trunc(_col(date), "week")


def month_label(date: Column | str) -> Column:
    """English month label such as 'Mar 2025'."""
    return F.date_format(_col(date), "MMM yyyy")


def weekday_index(date: Column | str) -> Column:
    """Monday is 0 and Sunday is 6."""
    return F.weekday(_col(date))


def stay_nights(check_in: Column | str = "check_in_date",
                checkout: Column | str = "checkout_date") -> Column:
    """Nights of a stay: days from check-in to checkout (may be NULL or non-positive)."""
    return days_between(checkout, check_in)


def occupancy(sold: Column | str = "successful_bookings", capacity: Column | str = "capacity") -> Column:
    """Sold / capacity as a fraction; NULL unless capacity is positive."""
    return safe_ratio(sold, capacity)
