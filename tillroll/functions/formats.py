"""Labels for reports: percentages written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_tenths(part: str, whole: str) -> Column:
    """round(1000 x part / whole), half away from zero, as an exact integer.

    ``part`` and ``whole`` name non-negative decimal columns with at most two
    places.  The arithmetic works on whole cents with integral division, so no
    rounded intermediate ratio can move a value across the half.  Null when
    ``whole`` is zero or null.
    """
    p = f"CAST(`{part}` * 100 AS DECIMAL(38,0))"
    w = f"CAST(`{whole}` * 100 AS DECIMAL(38,0))"
    return F.expr(f"CASE WHEN {w} > 0 THEN ({p} * 2000 + {w}) div ({w} * 2) END")


def ratio_hundredths(part: Column, whole: Column) -> Column:
    """part / whole as a double with two decimals, rounded once, half away from zero.

    Both are exact decimals with at most ten places.  Null when ``whole`` is zero or null."""
    p, w = (F.abs(x * F.lit(10**10)).cast("decimal(38,0)") for x in (part, whole))
    hundredths = F.call_function("div", p * 200 + w, w * 2)
    signed = F.when(F.signum(part) * F.signum(whole) < 0, -hundredths).otherwise(hundredths)
    return F.when(whole != 0, signed / F.lit(100.0))


def money_text(amount: Column, symbol: str = "$") -> Column:
    """An amount with thousands separators and two decimals, e.g. '-$1,234.50'; null for null."""
    return F.concat(F.when(amount < 0, "-").otherwise(""), F.lit(symbol), F.format_number(F.abs(amount), 2))


def whole_money_text(amount: Column, symbol: str = "$") -> Column:
    """A decimal amount in whole units, halves to even, the sign after the symbol: '$1,234', '$-1,234', '$0'."""
    return F.concat(F.lit(symbol), F.format_number(F.bround(amount, 0), 0))


def cents_to_amount(cents: Column) -> Column:
    """Whole cents as an exact amount with two decimals."""
    return (cents.cast("decimal(20,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(20,2)")


def percent_text(part: str, whole: str) -> Column:
    """100 x part / whole with exactly one decimal and a percent sign, e.g. '12.5%'."""
    tenths = percent_tenths(part, whole)
    text = F.format_string("%d.%d%%", F.floor(tenths / 10).cast("long"), (tenths % 10).cast("long"))
    return F.when(tenths.isNotNull(), text)
