"""Column expressions for bill-of-material amount text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, ASCII only: optional blanks, optional sign, digits
# with an optional point and digits (or a point and digits), an optional
# exponent, optional blanks. It rejects 'NaN', 'inf', '5d', '2,5' and
# full-width digits, all of which Spark's own cast would accept or misread.
NUMBER_PATTERN = r"^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*\z"

# Exact types used to average amounts without binary rounding: amounts with a
# fraction, and larger ones that have none left.
EXACT_AMOUNT = "decimal(38,12)"
WHOLE_AMOUNT = "decimal(38,0)"


def is_numeric(text: Column) -> Column:
    """True when the text is a plain decimal number; NULL for NULL."""
    return text.rlike(NUMBER_PATTERN)


def amount_value(text: Column) -> Column:
    """The number the text denotes as a double, NULL when it is not numeric."""
    return F.when(is_numeric(text), text.try_cast("double"))


def exact_parts(text: Column) -> tuple[Column, Column]:
    """(whole part, fraction) of the number the text denotes, exact; NULL when not numeric.

    A number of more than 38 digits fails the job instead of dropping out.
    """
    fine = text.try_cast(EXACT_AMOUNT)
    fraction = fine % F.lit(1)
    too_large = F.raise_error(F.concat(F.lit("amount has too many digits: "), text)).cast(WHOLE_AMOUNT)
    whole = F.coalesce((fine - fraction).cast(WHOLE_AMOUNT), text.try_cast(WHOLE_AMOUNT), too_large)
    return F.when(is_numeric(text), whole), F.when(is_numeric(text), F.coalesce(fraction, F.lit(0))).cast(EXACT_AMOUNT)


def is_dirty(text: Column) -> Column:
    """True when the text has an ASCII digit and an ASCII letter anywhere."""
    return text.rlike("[0-9]") & text.rlike("[A-Za-z]")
