"""Money arithmetic on decimals, with half-up rounding to cents.

Money stays decimal from the parse on; nothing is summed as a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens import schema as S


def round_cents(amount: Column) -> Column:
    """Round a decimal to cents, half away from zero (Spark's decimal HALF_UP)."""
    return F.round(amount, 2)


def revenue(price: Column, quantity: Column) -> Column:
    """price x quantity, exact, as decimal(20,2)."""
    return (price * quantity).cast(S.REVENUE)


def average_cents(total: Column, count: Column, dtype=S.MONEY) -> Column:
    """total / count rounded half-up to cents, exactly.

    Works on integer cents c: (2|c| + n) div 2n, with the sign of c. The integer
    division is done as (x - pmod(x, d)) / d, whose quotient is exact, so no
    intermediate decimal scale can round twice however large the count. Null
    when count is 0 or null.
    """
    cents = (total * 100).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    twice = (F.abs(cents) * 2 + n).cast("decimal(38,0)")
    divisor = (n * 2).cast("decimal(38,0)")
    whole = ((twice - F.pmod(twice, divisor)) / divisor).cast("decimal(38,0)")
    signed = F.when(cents < 0, -whole).otherwise(whole)
    return F.when(n > 0, (signed * F.lit(Decimal("0.01"))).cast(dtype))
