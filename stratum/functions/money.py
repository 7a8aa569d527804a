"""Money arithmetic with exact decimals and half-away-from-zero rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def txn_amount(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price",
               discount: str | Column = "discount_pct") -> Column:
    """quantity * unit_price * (1 - discount), null discount as 0, rounded half away from zero to cents.

    Operand types are pinned so the exact product is decimal(36,8) and never loses scale before the
    final rounding (Spark's ``round`` on decimals is HALF_UP, i.e. away from zero).
    """
    q = _col(quantity).cast("decimal(10,0)")
    d = F.coalesce(_col(discount).cast("decimal(5,4)"), F.lit(0).cast("decimal(5,4)"))
    exact = q * _col(unit_price).cast("decimal(18,4)") * (F.lit(1).cast("decimal(1,0)") - d)
    return F.round(exact, 2).cast("decimal(18,2)")


def exact_ratio(numerator: str | Column, denominator: str | Column, scale: int, precision: int = 24) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` places, computed exactly.

    Decimal division in Spark truncates the quotient's scale when precision runs out; this works on
    the scaled integer instead: q = n * 10^s div d, then adds one unit when 2 * |remainder| >= |d|.
    The numerator must have at most 2 fractional digits of scale (money).
    """
    n = _col(numerator).cast("decimal(38,2)")
    den = _col(denominator).cast("decimal(20,0)")
    scaled = (n * F.lit(100)).cast("decimal(38,0)") * F.lit(10 ** (scale - 2)).cast("decimal(20,0)")
    scaled = scaled.cast("decimal(38,0)")
    q = (scaled - F.pmod(scaled, den)) / den  # floor division (pmod is non-negative for den > 0)
    q = q.cast("decimal(38,0)")
    rem = (scaled - q * den).cast("decimal(38,0)")
    bump = F.when(rem * 2 >= den, F.lit(1)).otherwise(F.lit(0))
    # Floor division rounds toward -inf; half-away-from-zero for negatives needs the mirror rule.
    neg_fix = F.when((scaled < 0) & (rem * 2 == den), F.lit(-1)).otherwise(F.lit(0))
    units = (q + bump + neg_fix).cast("decimal(38,0)")
    return F.when(den.isNull() | (den == 0), F.lit(None)).otherwise(
        (units / F.lit(10 ** scale).cast("decimal(20,0)")).cast(f"decimal({precision},{scale})")
    )
