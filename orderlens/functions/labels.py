"""Text labels for headline numbers, as report tiles show them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.numbers import rounded_ratio


def money_in_units(value: Column | str, unit: int, digits: int, prefix: str = "", suffix: str = "") -> Column:
    """``prefix`` + an amount in cents precision divided by ``unit`` + ``suffix``: ``R$12K``, ``R$1.2M``.

    The quotient is rounded once, halves to even, and its thousands are not grouped.
    """
    shown = rounded_ratio(value, F.lit(unit), digits, numerator_scale=2, half_even=True)
    return F.concat(F.lit(prefix), shown.cast(f"decimal(38,{digits})").cast("string"), F.lit(suffix))


def format_metric(value: Column | str, digits: int, prefix: str = "", suffix: str = "") -> Column:
    """``prefix`` + the number with grouped thousands and ``digits`` decimals + ``suffix``.

    ``format_number`` rounds halves to even. A NULL value gives a NULL label.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit(prefix), F.format_number(v, digits), F.lit(suffix))
