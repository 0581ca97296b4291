"""Numeric column builders: guarded ratios, exact percentages, rounding and capped uplift."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL unless den is positive (so never a division error)."""
    d = _col(den)
    return F.when(d > 0, _col(num).cast("double") / d)


def nonzero_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when den is 0 or NULL (negative denominators allowed)."""
    d = _col(den)
    return F.when(d != 0, _col(num).cast("double") / d)


def percent(num: Column | str, den: Column | str) -> Column:
    """Unrounded 100 * num / den; NULL unless den is positive."""
    d = _col(den)
    return F.when(d > 0, F.lit(100.0) * _col(num).cast("double") / d)


def percent_hundredths(num: Column | str, den: Column | str) -> Column:
    """100 * num / den in hundredths, rounded half away from zero, in exact 64-bit arithmetic.

    For non-negative counts: (20000 * num + den) div (2 * den). Summing these integers and
    dividing by 100 at the very end keeps a sum of rounded percentages exact.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    top = F.lit(20000) * n + d
    bottom = F.lit(2) * d
    return F.when(d > 0, ((top - F.pmod(top, bottom)) / bottom).cast("long"))


def hundredths_to_double(h: Column | str) -> Column:
    """Hundredths as a double with two decimals (1438 -> 14.38)."""
    return _col(h).cast("double") / F.lit(100.0)


def percent_rounded(num: Column | str, den: Column | str) -> Column:
    """100 * num / den rounded exactly to 2 places, halves away from zero."""
    return hundredths_to_double(percent_hundredths(num, den))


def round_half_up(value: Column | str, digits: int = 2) -> Column:
    """Round half away from zero; exact for decimals, via the shortest repr for doubles."""
    return F.round(_col(value), digits)


def scale_decimal(value: Column | str, factor: float | str | Decimal, scale: int = 6) -> Column:
    """value * factor in exact decimal arithmetic (the factor is given as text or Decimal)."""
    f = Decimal(str(factor))
    return _col(value).cast("decimal(20,0)") * F.lit(f).cast(f"decimal(20,{scale})")


def floor_capped(value: Column | str, factor: float | str | Decimal, cap: Column | str) -> Column:
    """floor(value * factor) in exact decimal, replaced by ``cap`` when above a non-NULL cap.

    A NULL value stays NULL (unlike ``least``, which would return the cap).
    """
    scaled = F.floor(scale_decimal(value, factor)).cast("long")
    c = _col(cap)
    return F.when(c.isNotNull() & (scaled > c), c.cast("long")).otherwise(scaled)


def exact_floor_div(top: Column | str, bottom: Column | str) -> Column:
    """floor(top / bottom) for a non-negative top and positive bottom, in exact decimal arithmetic."""
    t = _col(top).cast("decimal(38,0)")
    b = _col(bottom).cast("decimal(38,0)")
    return ((t - F.pmod(t, b)) / b).cast("decimal(38,0)")


def half_away_quotient(num: Column | str, den: Column | str, scale: int) -> Column:
    """num / den in units of 10^-scale, rounded half away from zero, exact; NULL unless den > 0."""
    a = _col(num).cast("decimal(38,0)")
    b = _col(den).cast("decimal(38,0)")
    unit = 10 ** scale
    mag = exact_floor_div(F.abs(a) * F.lit(2 * unit) + b, b * F.lit(2))
    return F.when(b > 0, F.when(a < 0, -mag).otherwise(mag))


def half_even_quotient(num: Column | str, den: Column | str, scale: int = 0) -> Column:
    """num / den in units of 10^-scale, rounded half to even, exact; NULL unless den > 0."""
    a = _col(num).cast("decimal(28,0)")
    b = _col(den).cast("decimal(28,0)")
    top = F.abs(a) * F.lit(10 ** scale)
    down = exact_floor_div(top, b)
    twice = (top - down * b) * F.lit(2)
    up = (twice > b) | ((twice == b) & (F.pmod(down, F.lit(2)) == 1))
    mag = F.when(up, down + 1).otherwise(down)
    return F.when(b > 0, F.when(a < 0, -mag).otherwise(mag)).cast("decimal(38,0)")


def format_percent(num: Column | str, den: Column | str) -> Column:
    """100 * num / den as text with two decimals, e.g. 25.04%, rounded half to even from the exact value (num not negative)."""
    h = half_even_quotient(_col(num).cast("decimal(26,0)") * 100, den, 2)
    return F.concat(exact_floor_div(h, F.lit(100)).cast("string"), F.lit("."), F.lpad(F.pmod(h, F.lit(100)).cast("string"), 2, "0"), F.lit("%"))


def format_amount(num: Column | str, den: Column | str, currency: str = "₹") -> Column:
    """num / den as a whole amount of money, e.g. ₹1,234,567, rounded half to even from the exact value."""
    return F.concat(F.lit(currency), F.format_number(half_even_quotient(num, den), 0))
