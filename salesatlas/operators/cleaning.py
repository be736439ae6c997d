"""Cleaning of bill-of-material amounts and customer city names."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesatlas.functions.amounts import amount_value, exact_parts, is_dirty, is_numeric

# Mis-encoded city names in the customer master and their repairs. The source
# wrote the umlaut u as 'Ÿ' and the umlaut o as 'š'.
CITY_REPAIRS = {
    "KŸhlbrunn": "Kühlbrunn",
    "MŸrzfeld": "Mürzfeld",
    "MŸhlhofen": "Mühlhofen",
    "Gšttrup": "Göttrup",
    "Neuhausen-SŸd": "Neuhausen-Süd",
}


def update_where(df: DataFrame, column: str, value: Column, condition: Column) -> DataFrame:
    """``UPDATE ... SET column = value WHERE condition`` as a new DataFrame.

    Rows whose condition is false or NULL keep their value; the row count
    never changes.
    """
    return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def repair_city_names(customers: DataFrame, repairs: dict[str, str] | None = None) -> DataFrame:
    """Whole-value, case-sensitive replacement of city names from a map.

    Values that differ in case or blanks, and NULL, stay as they are; the row
    count never changes. The map is a literal, so this is a narrow projection.
    """
    mapping = CITY_REPAIRS if repairs is None else repairs
    if not mapping:
        return customers
    city = F.col("city")
    repaired = None
    for bad, good in mapping.items():
        repaired = (F.when(city == F.lit(bad), F.lit(good)) if repaired is None
                    else repaired.when(city == F.lit(bad), F.lit(good)))
    return customers.withColumn("city", repaired.otherwise(city))


def dirty_amount_rows(bom: DataFrame) -> DataFrame:
    """Rows whose amount text mixes ASCII digits and ASCII letters."""
    return bom.where(is_dirty(F.col("amount_required")))


def parse_amounts(bom: DataFrame) -> DataFrame:
    """Each row with ``amount_value``: the number, or NULL when not numeric."""
    return bom.withColumn("amount_value", amount_value(F.col("amount_required")))


def mean_amount(bom: DataFrame) -> DataFrame:
    """One row: mean of the numeric amounts, with numeric and dirty row counts."""
    amount = F.col("amount_required")
    value = amount_value(amount)
    return bom.agg(
        F.avg(value).alias("mean_amount"),
        F.count(value).alias("numeric_rows"),
        F.count(F.when(is_dirty(amount), F.lit(1))).alias("dirty_rows"),
    )


def exact_mean_text(bom: DataFrame) -> str | None:
    """The exact decimal mean of the numeric amounts, as two-decimal text.

    A single global aggregate; the sums and the count are brought to the
    driver, divided and rounded half up there, and the result is used as a
    literal, so no join is needed to apply it.
    """
    whole, fraction = exact_parts(F.col("amount_required"))
    row = bom.agg(F.sum(whole).alias("whole"), F.sum(fraction).alias("fraction"), F.count(whole).alias("n")).first()
    if not row["n"]:
        return None
    if row["whole"] is None:
        raise ArithmeticError("the sum of the amounts has more than 38 digits")
    with localcontext(prec=80):
        mean = (row["whole"] + row["fraction"]) / row["n"]
        return format(mean.quantize(Decimal("0.01"), ROUND_HALF_UP), "f")


def clean_material_amounts(bom: DataFrame, replacement: str | None = None) -> DataFrame:
    """Replace dirty amounts with the table-wide mean of numeric amounts.

    The mean is taken over the rows before any change, so '1e1' counts
    toward it and is then replaced itself. Dirty amounts become NULL when no
    amount is numeric. Clean numbers, NULL, empty text and other non-numbers
    ('2,5', 'abc', 'n/a') pass unchanged.
    """
    text = exact_mean_text(bom) if replacement is None else replacement
    return update_where(bom, "amount_required", F.lit(text).cast("string"), is_dirty(F.col("amount_required")))


def unparseable_amounts(cleaned_bom: DataFrame) -> DataFrame:
    """Cleaned rows whose amount is still not a number and cannot be valued."""
    amount = F.col("amount_required")
    return cleaned_bom.where(amount.isNotNull() & ~is_numeric(amount))
