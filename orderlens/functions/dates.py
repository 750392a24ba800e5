"""Calendar helpers: order-date parsing and the period keys the analyses group on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order-date layouts tried for a whole column, in this order: year first, then
# month first, then day first. Month and day may have one or two digits.
DATE_FORMATS: tuple[str, ...] = ("yyyy-M-d", "M/d/yyyy", "d/M/yyyy")

# The text shape each layout must have before it is read as a calendar date.
_SHAPES = {
    "yyyy-M-d": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "d/M/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
}


def parse_date(text: Column, fmt: str) -> Column:
    """The text read as a real calendar date in ``fmt``, else null (never an error)."""
    return F.when(text.rlike(_SHAPES[fmt]), F.try_to_date(text, fmt))


def fails(text: Column, fmt: str) -> Column:
    """True for a non-null text that ``fmt`` cannot read."""
    return text.isNotNull() & parse_date(text, fmt).isNull()


def year_month(date: Column) -> Column:
    """Six-character ``yyyyMM`` key; null for a null date."""
    return F.date_format(date, "yyyyMM")


def weekday_sunday0(date: Column) -> Column:
    """Day of the week with Sunday = 0 to Saturday = 6."""
    return F.dayofweek(date) - F.lit(1)


def day_start_micros(date: Column) -> Column:
    """Microseconds since the epoch at 00:00 UTC of the date, independent of session zone."""
    return F.unix_date(date).cast("long") * F.lit(86_400_000_000)


def year_range(date: Column, first_year: int, last_year: int) -> Column:
    """``first_year <= year(date) <= last_year`` written as a date range, which prunes."""
    return (date >= F.lit(f"{first_year:04d}-01-01").cast("date")) & (
        date < F.lit(f"{last_year + 1:04d}-01-01").cast("date")
    )
