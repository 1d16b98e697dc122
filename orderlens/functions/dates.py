"""Calendar and duration expressions on ``timestamp_ntz`` columns.

All of them work on the stored wall-clock values and never consult the session time zone,
so an answer does not change when the session zone does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of ``ts``, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def month_label(month: Column | str) -> Column:
    """``YYYY-MM`` label of a date or timestamp."""
    return F.date_format(_col(month).cast("date"), "yyyy-MM")


def weekday_name(ts: Column | str) -> Column:
    """Full English day name (``Monday`` ... ``Sunday``)."""
    return F.date_format(_col(ts).cast("date"), "EEEE")


def weekday_index(ts: Column | str) -> Column:
    """Day of the week, Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(ts).cast("date"))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Exact seconds from ``start`` to ``end`` as ``decimal(20,6)``; negative when ``end`` is earlier.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval without any time-zone
    adjustment; casting it to seconds keeps the microseconds exactly.
    """
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)")


def fractional_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed days with the fraction, as a double (36 hours gives 1.5)."""
    return elapsed_seconds(start, end).cast("double") / F.lit(float(SECONDS_PER_DAY))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed days rounded down, as an int: 36 hours gives 1 and minus 6 hours gives -1."""
    return F.floor(elapsed_seconds(start, end) / F.lit(SECONDS_PER_DAY)).cast("int")


def days_since(ts: Column | str, as_of=None) -> Column:
    """Fractional days from ``ts`` to ``as_of``; by default to the current time in UTC.

    Pass ``as_of`` for results that do not change from one run to the next.
    """
    end = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()) if as_of is None else ntz_literal(as_of)
    return fractional_days(ts, end)


def month_offset(first_month: Column | str, month: Column | str) -> Column:
    """Whole calendar months from ``first_month`` to ``month`` (both first-of-month dates)."""
    a, b = _col(first_month), _col(month)
    return ((F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))).cast("int")


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a ``datetime``, ``date`` or ISO string, with no zone shift."""
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def month_bounds(start_month: str | None, end_month: str | None) -> tuple[Column | None, Column | None]:
    """NTZ bounds ``[first second of start_month, first second after end_month)`` for ``YYYY-MM`` labels.

    A range on the raw timestamp, unlike one on a formatted label, reaches the Parquet scan as
    a pushed filter.
    """
    lower = upper = None
    if start_month is not None:
        lower = ntz_literal(f"{_parse_month(start_month)}-01 00:00:00")
    if end_month is not None:
        year, month = (int(p) for p in _parse_month(end_month).split("-"))
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
        upper = ntz_literal(f"{year:04d}-{month:02d}-01 00:00:00")
    return lower, upper


def _parse_month(label: str) -> str:
    parts = str(label).strip().split("-")
    if len(parts) != 2 or not all(p.isdigit() for p in parts) or not 1 <= int(parts[1]) <= 12:
        raise ValueError(f"month must be 'YYYY-MM', got {label!r}")
    return f"{int(parts[0]):04d}-{int(parts[1]):02d}"
