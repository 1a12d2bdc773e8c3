"""Numeric parsing and ratio helpers. Unparseable text returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def item_number(text: Column) -> Column:
    """Cast a string item ID to bigint if it consists of 1 to 18 ASCII digits."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def whole_number(text: Column) -> Column:
    """Parse an integer, allowing a sign and surrounding spaces but not decimals like ``4.7``."""
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def delivery_days(estimate: Column) -> Column:
    """Parse the upper bound (last number, up to 9 digits) of an estimate like ``2-4 ngày``."""
    return F.regexp_extract(estimate, r"(?<![0-9])([0-9]{1,9}+)[^0-9]*+\z", 1).try_cast(
        "int"
    )


def price_amount(price: Column) -> Column:
    """Parse the first amount (up to 12 digits) in a price like ``₫189.000 - ₫250.000``."""
    digits = F.translate(
        F.regexp_extract(price, r"[0-9]++(?:[.,][0-9]++)*+", 0), ".,", ""
    )
    return F.regexp_extract(digits, r"\A[0-9]{1,12}\z", 0).try_cast("bigint")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without floating-point precision loss."""
    return F.call_function("div", dividend, F.lit(divisor))


def ratio(part: Column, total: Column) -> Column:
    """Return ``part / total`` as a double, or null if ``total`` is 0."""
    return F.try_divide(part.cast("double"), total)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``."""
    return ratio(part * 100, total)


def rounded_ratio(part: Column, total: Column, decimals: int) -> Column:
    """Divide an integer by a count, rounding half away from zero.

    Rounding uses integer arithmetic because, as a double, 201/200 is just under 1.005.
    """
    scale = 10**decimals
    magnitude = integer_divide(
        F.abs(part) * scale + integer_divide(total, 2), F.nullifzero(total)
    )
    return F.when(part < 0, -magnitude).otherwise(magnitude) / scale


def sortable_ratio(part: Column, total: Column) -> Column:
    """Return a ratio to 25 decimal places, which sorts exactly for counts up to 3 trillion."""
    return part.cast("decimal(24,11)") / total.cast("decimal(13,0)")
