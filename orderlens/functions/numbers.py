"""Money and ratio expressions with exact, single rounding.

Spark's decimal ``avg`` keeps a limited number of digits and doubles lose cents, so means,
percentages and shares are computed here from exact sums and counts: the quotient is taken
as whole numbers and rounded once, either half away from zero (SQL ``round``) or half to
even (the banker's rounding that pandas uses).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pow10(k: int) -> Column:
    return F.lit(Decimal(10) ** k)


def total_value(price: Column | str = "price", freight: Column | str = "freight_value") -> Column:
    """Item price plus freight; NULL when either is NULL."""
    return _col(price) + _col(freight)


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    digits: int,
    numerator_scale: int = 0,
    denominator_scale: int = 0,
    half_even: bool = False,
) -> Column:
    """``numerator / denominator`` rounded once to ``digits`` decimals, exactly, as a decimal.

    ``numerator_scale`` and ``denominator_scale`` give the number of decimals each input carries
    (0 for counts, 2 for money, 6 for seconds). Both are turned into whole numbers, divided, and
    the remainder decides the last digit, so no intermediate rounding can move a result across a
    half. NULL when either input is NULL or the denominator is 0.
    """
    num = (_col(numerator) * _pow10(numerator_scale)).cast(_WHOLE)
    den = (_col(denominator) * _pow10(denominator_scale)).cast(_WHOLE)
    shift = digits + denominator_scale - numerator_scale
    if shift >= 0:
        num = (num * _pow10(shift)).cast(_WHOLE)
    else:
        den = (den * _pow10(-shift)).cast(_WHOLE)
    sign = F.signum(num) * F.signum(den)
    n, d = F.abs(num), F.abs(den)
    # Exact remainder and whole quotient (n - r divides evenly); the remainder decides the last digit.
    r = (n % d).cast(_WHOLE)
    q = ((n - r) / d).cast(_WHOLE)
    twice = (r * 2).cast(_WHOLE)
    if half_even:
        up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2)) == 1))
    else:
        up = twice >= d
    magnitude = (q + up.cast("int")).cast(_WHOLE)
    scaled = (magnitude * sign.cast("int") * F.lit(Decimal(1).scaleb(-digits))).cast(f"decimal(38,{digits})")
    return F.when(d != 0, scaled)


def rounded_money(
    numerator: Column | str, denominator: Column | str, numerator_scale: int = 2, half_even: bool = False
) -> Column:
    """A money mean or quotient rounded to cents, as ``decimal(28,2)``."""
    return rounded_ratio(numerator, denominator, 2, numerator_scale, 0, half_even).cast("decimal(28,2)")


def rounded_double(
    numerator: Column | str,
    denominator: Column | str,
    digits: int,
    numerator_scale: int = 0,
    denominator_scale: int = 0,
    half_even: bool = False,
) -> Column:
    """:func:`rounded_ratio` returned as the nearest double."""
    return rounded_ratio(numerator, denominator, digits, numerator_scale, denominator_scale, half_even).cast(
        "double"
    )


def percentage(part: Column | str, whole: Column | str, digits: int = 1, half_even: bool = False) -> Column:
    """``100 * part / whole`` for counts, rounded once, as a double; NULL when ``whole`` is 0."""
    return rounded_double(_col(part) * F.lit(100), whole, digits, half_even=half_even)


def money_sum(value: Column | str) -> Column:
    """Sum of a money column as ``decimal(28,2)``; NULL when every value is NULL."""
    return F.sum(_col(value)).cast("decimal(28,2)")
