"""Derived column expressions for sales records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.schema import DATE_ID_DIGITS, DATE_ID_PREFIX

MIN_YEAR = 1900
MAX_YEAR = 2100


def model_category() -> Column:
    """Return the part of the model id before the first hyphen, or the whole id if it has none."""
    return F.substring_index("model_id", "-", 1)


def revenue_per_unit() -> Column:
    """Return revenue divided by units sold, or null for rows with zero units, such as fees."""
    return F.try_divide("revenue", "units_sold")


def has_price() -> Column:
    """Match sales with positive revenue and units, excluding fees, returns and rows with a null measure."""
    return (F.col("revenue") > 0) & (F.col("units_sold") > 0)


def sale_date() -> Column:
    """Build a date from the manually entered day, month and year. Null if it is invalid or the year is out of range."""
    year = F.col("sale_year")
    month = F.col("sale_month")
    day = F.col("sale_day")
    first_of_month = F.make_date(
        F.when(year.between(MIN_YEAR, MAX_YEAR), year),
        F.when(month.between(1, 12), month),
        F.lit(1),
    )
    is_valid_day = day.between(1, 28) | day.between(
        29, F.dayofmonth(F.last_day(first_of_month))
    )
    return F.date_add(first_of_month, F.when(is_valid_day, day) - 1)


def parse_booking_day() -> Column:
    """Extract the day number from a date id such as ``DT01234``. Null if the id is malformed."""
    is_well_formed = F.col("date_id").rlike(
        rf"\A{DATE_ID_PREFIX}[0-9]{{{DATE_ID_DIGITS}}}\z"
    )
    return F.when(
        is_well_formed,
        F.substring("date_id", len(DATE_ID_PREFIX) + 1, DATE_ID_DIGITS).cast("int"),
    )


def format_date_id(day: Column) -> Column:
    """Format a booking day number as a date id. Inverse of ``parse_booking_day``."""
    return F.concat(
        F.lit(DATE_ID_PREFIX), F.lpad(day.cast("string"), DATE_ID_DIGITS, "0")
    )


def month_index(date: Column | str) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given ``month_index``."""
    return F.make_date(F.floor(index / 12).cast("int"), index % 12 + 1, F.lit(1))


def sum_measures() -> list[Column]:
    """Return sum aggregates for revenue and units sold, aliased to their original column names."""
    return [F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units_sold")]
