"""Column expressions shared by the reports.

Every function returns a :class:`pyspark.sql.Column` built from Spark's own
expressions, so it stays inside whole-stage code generation and can be used in
``select``, ``where`` and ``groupBy`` alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Quantity text that counts as a number: digits, optionally a point and digits.
QUANTITY_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"

# Age bands of the customer age report, as (lowest age, highest age, label).
# 30 falls in the first band that contains it, so 31 is the start of "30-60".
AGE_BANDS = (
    (10, 19, "10-19"),
    (20, 30, "20-30"),
    (31, 60, "30-60"),
)
OLDEST_BAND = ">60"

# Delay-notice image per age band.
DELAY_IMAGES = {
    "10-19": "Puppy",
    "20-30": "a warehouse person with loading box",
    "30-60": "a moving truck",
    ">60": "Puppy",
}

RESOLVED = "Resolved"
NOT_RESOLVED = "Not Resolved"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_date(as_of: dt.date | str | None = None) -> Column:
    """The report date: a given date, or today's date in the session time zone."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def rounded_amount(c: ColumnOrName = "amount_paid") -> Column:
    """A money amount rounded half up to a whole number, as a bigint."""
    return F.round(col(c), 0).cast("bigint")


def parsed_quantity(c: ColumnOrName = "quantity") -> Column:
    """Quantity text read as a number, or null when it is not one.

    Surrounding spaces are removed; then the text must be digits, optionally
    followed by a point and more digits. ``"2.5"`` and ``" 4"`` read as numbers;
    ``"2kg"``, ``"NA"``, ``"1,000"`` and empty text give null.
    """
    text = F.trim(col(c))
    return F.when(text.rlike(QUANTITY_PATTERN), text.try_cast("double"))


def quantity_is_malformed(c: ColumnOrName = "quantity") -> Column:
    """True for quantity text that is present but not a number."""
    text = F.trim(col(c))
    return col(c).isNotNull() & ~text.rlike(QUANTITY_PATTERN)


def sunday_week(c: ColumnOrName) -> Column:
    """Sunday-based week of the year, 0 to 53.

    The number of Sundays from 1 January up to and including the date, so days
    before the year's first Sunday are week 0. This is not ISO ``weekofyear``.
    """
    d = col(c)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def utc_date(c: ColumnOrName) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(c)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def age_years(birthdate: ColumnOrName, as_of: dt.date | str | None = None) -> Column:
    """Age as the year of ``as_of`` minus the birth year; month and day ignored."""
    return (F.year(as_of_date(as_of)) - F.year(col(birthdate))).cast("int")


def age_segment(age: ColumnOrName) -> Column:
    """Age band label; null for ages under 10 and for a null age."""
    a = col(age)
    label = None
    for low, high, name in AGE_BANDS:
        cond = a.between(low, high)
        label = F.when(cond, name) if label is None else label.when(cond, name)
    return label.when(a > AGE_BANDS[-1][1], OLDEST_BAND)


def delay_image(segment: ColumnOrName) -> Column:
    """Image label of a delay notice for an age band; null for a null band."""
    s = col(segment)
    out = None
    for band, image in DELAY_IMAGES.items():
        out = F.when(s == band, image) if out is None else out.when(s == band, image)
    return out


def full_address(
    address: ColumnOrName = "address",
    city: ColumnOrName = "city",
    state: ColumnOrName = "state",
    pincode: ColumnOrName = "pincode",
) -> Column:
    """Street, city, state and postcode on one line, skipping null parts.

    Parts are separated by a comma and a space and are not trimmed. When every
    part is null the result is the empty string, never null.
    """
    return F.concat_ws(", ", col(address), col(city), col(state), col(pincode).cast("string"))


def complaint_status(c: ColumnOrName = "resolved") -> Column:
    """Complaint status with case differences of the two known spellings removed."""
    s = col(c)
    low = F.lower(s)
    return (
        F.when(low == RESOLVED.lower(), F.lit(RESOLVED))
        .when(low == NOT_RESOLVED.lower(), F.lit(NOT_RESOLVED))
        .otherwise(s)
    )


def is_resolved(c: ColumnOrName = "resolved") -> Column:
    """True when the status reads Resolved in any letter case; false otherwise, null included."""
    return F.coalesce(F.lower(col(c)) == RESOLVED.lower(), F.lit(False))


def is_open(c: ColumnOrName = "resolved") -> Column:
    """True when the status reads Not Resolved in any letter case."""
    return F.coalesce(F.lower(col(c)) == NOT_RESOLVED.lower(), F.lit(False))


def half_up_ratio(numerator: str, denominator: str, places: int = 4) -> Column:
    """``numerator / denominator`` of non-negative integer columns, rounded half up, as a double.

    Computed with exact integral division, so the rounding is exact rather than
    a rounding of an already rounded quotient. Null when the denominator is 0.
    """
    scale = 10**places
    n, d = f"CAST(`{numerator}` AS BIGINT)", f"CAST(`{denominator}` AS BIGINT)"
    units = F.expr(f"({n} * {2 * scale} + {d}) div (2 * {d})")
    return F.when(F.col(denominator) != 0, units.cast("double") / F.lit(float(scale)))


def long_date(c: ColumnOrName) -> Column:
    """A date as English month name, two-digit day and year: ``March 05 2024``."""
    return F.date_format(col(c), "MMMM dd yyyy")
