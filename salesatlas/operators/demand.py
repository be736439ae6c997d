"""Sales and material demand facts and their yearly series.

Sales facts are order lines of customers in chosen countries with product
descriptions; material facts explode them over the one-level bill of
materials. Yearly series feed the forecasting models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesatlas.functions.amounts import amount_value
from salesatlas.functions.dates import in_years, year_start

STANDARD_COUNTRIES = ("DE", "FR")


def sales_facts(customers: DataFrame, current_orders: DataFrame, current_items: DataFrame,
                products: DataFrame, countries=STANDARD_COUNTRIES) -> DataFrame:
    """Order lines of customers in ``countries`` (exact codes; None for all, NULL too) with descriptions.

    Inner joins throughout, so lines of unknown orders or products drop out;
    nothing is de-duplicated beyond the change-log merge. The country filter
    meets the order headers first, so the much larger line table is never
    shuffled on ``customer_id`` (where one customer may own a large share of
    all orders); lines then join the chosen headers on ``order_number``, the
    partitioning both already have from the merge, and the product dimension
    last.
    """
    chosen = customers if countries is None else customers.where(F.col("country").isin(list(countries)))
    chosen = chosen.select("customer_id", "country")
    orders = current_orders.select("order_number", "customer_id", "order_date").join(chosen, "customer_id")
    lines = current_items.select("order_number", "product_id", "sales_quantity").join(orders, "order_number")
    return (
        lines.join(products.select("product_id", "prod_descr"), "product_id")
        .select("customer_id", "country", "order_number", "order_date", "product_id", "sales_quantity",
                "prod_descr")
    )


def valued_bom(cleaned_bom: DataFrame) -> DataFrame:
    """What one order line of a product needs of each material: lot size x amount."""
    need = (F.col("lot_size") * amount_value(F.col("amount_required"))).alias("total_materials_required")
    return cleaned_bom.select("product_id", "mat_id", need)


def material_facts(sales: DataFrame, cleaned_bom: DataFrame) -> DataFrame:
    """Each sales fact once per bill row of its product, valued at lot size x amount.

    The quantity sold is deliberately not used: a line of one unit and a
    line of 500 need the same material. Non-numeric amounts give NULL.
    """
    return sales.select("order_date", "product_id", "prod_descr").join(valued_bom(cleaned_bom), "product_id").select(
        "order_date", "product_id", "prod_descr", "mat_id", "total_materials_required"
    )


def line_outcomes(customers: DataFrame, current_orders: DataFrame, current_items: DataFrame, products: DataFrame,
                  countries, start_year: int, end_year: int) -> DataFrame:
    """Lines, units and revenue by what becomes of an order line on its way into the yearly sales.

    A line gets the first outcome that applies, and each line has one.
    """
    orders = current_orders.select("order_number", "customer_id", "order_date", F.lit(True).alias("_order"))
    known = customers.select("customer_id", "country", F.lit(True).alias("_customer"))
    sold = products.select("product_id", F.lit(True).alias("_product"))
    lines = (
        current_items.select("order_number", "product_id", "sales_quantity", "revenue_usd")
        .join(orders.join(known, "customer_id", "left"), "order_number", "left").join(sold, "product_id", "left")
    )
    chosen = F.coalesce(F.col("country").isin(list(countries)), F.lit(False))
    outcome = (
        F.when(F.col("_order").isNull(), "unknown order")
        .when(F.col("_customer").isNull(), "unknown customer")
        .when(F.col("_product").isNull(), "unknown product")
        .when(~chosen, "other country")
        .when(F.col("order_date").isNull(), "no date")
        .when(~in_years(F.col("order_date"), start_year, end_year), "other year")
        .otherwise("used")
    )
    return lines.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_quantity").alias("sales_quantity"),
        F.sum("revenue_usd").cast("decimal(28,2)").alias("revenue_usd"),
    )


def yearly_sales(sales: DataFrame, start_year: int, end_year: int, by: tuple[str, ...] = ("prod_descr",)) -> DataFrame:
    """Quantity sold per year and product description (or the columns ``by``) within the window."""
    return (
        sales.where(in_years(F.col("order_date"), start_year, end_year))
        .groupBy(year_start(F.col("order_date")).alias("year"), *by)
        .agg(F.sum("sales_quantity").alias("total_sales"))
        .select("year", "total_sales", *by)
    )


def yearly_materials(materials: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Material demand per year and material within the window."""
    return (
        materials.where(in_years(F.col("order_date"), start_year, end_year))
        .groupBy(year_start(F.col("order_date")).alias("year"), "mat_id")
        .agg(F.sum("total_materials_required").alias("total_materials_required"))
        .select("year", "total_materials_required", "mat_id")
    )


def yearly_material_needs(sales: DataFrame, cleaned_bom: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """The same as ``yearly_materials`` over the material facts, without making them.

    Order lines are counted per year and product first, so the bill of
    materials meets one row for each of those instead of every line.
    """
    lines = (
        sales.where(in_years(F.col("order_date"), start_year, end_year))
        .groupBy(year_start(F.col("order_date")).alias("year"), "product_id").agg(F.count(F.lit(1)).alias("_lines"))
    )
    return (
        lines.join(valued_bom(cleaned_bom), "product_id")
        .groupBy("year", "mat_id")
        .agg(F.sum(F.col("_lines") * F.col("total_materials_required")).alias("total_materials_required"))
        .select("year", "total_materials_required", "mat_id")
    )


def sold_material_products(sales: DataFrame, cleaned_bom: DataFrame) -> DataFrame:
    """The same as ``material_products`` over the material facts, from the distinct products sold."""
    sold = sales.select("product_id", "prod_descr").distinct()
    return sold.join(cleaned_bom.select("product_id", "mat_id"), "product_id").select("mat_id", "prod_descr").distinct()


def usage_rates(sales: DataFrame, cleaned_bom: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """``(prod_descr, mat_id, rate)``: material needed for each unit sold of a description within the years.

    Order lines are counted per product first, as one line needs the same
    material whatever its quantity. Pairs without a known need, and
    descriptions that sold nothing in sum, have no rate. A NULL description is one of its own.
    """
    sold = sales.where(in_years(F.col("order_date"), start_year, end_year)).groupBy("product_id", "prod_descr").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("sales_quantity").alias("units"))
    units = sold.groupBy(F.col("prod_descr").alias("_descr")).agg(F.sum("units").alias("units")).where("units > 0")
    needs = sold.join(valued_bom(cleaned_bom), "product_id").groupBy("prod_descr", "mat_id").agg(
        F.sum(F.col("_lines") * F.col("total_materials_required")).alias("needed"))
    return (
        needs.where("needed is not null").join(units, F.col("prod_descr").eqNullSafe(F.col("_descr")))
        .select("prod_descr", "mat_id", (F.col("needed") / F.col("units")).alias("rate"))
    )


def implied_needs(rates: DataFrame, forecasts: DataFrame, values: list[str]) -> DataFrame:
    """Material needs ``(mat_id, year, *values)`` that follow from sales forecasts ``(prod_descr, year, *values)``.

    This multiplies the sparse matrix of rates with the forecasts. A NULL forecast adds nothing.
    """
    sold = forecasts.withColumnRenamed("prod_descr", "_descr")
    joined = rates.join(sold, F.col("prod_descr").eqNullSafe(F.col("_descr")))
    return joined.groupBy("mat_id", "year").agg(*(F.sum(F.col("rate") * F.col(v)).alias(v) for v in values))


def material_products(materials: DataFrame) -> DataFrame:
    """Distinct (material, product description) pairs over all dates."""
    return materials.select("mat_id", "prod_descr").distinct()


def series_profile(yearly: DataFrame, id_col: str) -> DataFrame:
    """Length and inner gaps of each yearly series."""
    return (
        yearly.groupBy(id_col)
        .agg(F.min(F.year("year")).alias("first_year"), F.max(F.year("year")).alias("last_year"),
             F.count(F.lit(1)).cast("int").alias("years_present"))
        .withColumn("years_missing", (F.col("last_year") - F.col("first_year") + 1 - F.col("years_present")).cast("int"))
        .select(id_col, "first_year", "last_year", "years_present", "years_missing")
    )


def fill_inner_years(yearly: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Add a zero row for every missing year between a series' first and last.

    One pass: each series (one row per year, so at most a few dozen rows)
    is gathered into a year-to-value map, and its full year range is laid
    out from that map. Nothing is added before the first or after the last
    year, and an existing NULL value stays NULL.
    """
    value_type = yearly.schema[value_col].dataType
    per_series = yearly.groupBy(id_col).agg(
        F.map_from_entries(F.collect_list(F.struct("year", value_col))).alias("_values"),
        F.min("year").alias("_first"), F.max("year").alias("_last"),
    )
    laid_out = per_series.select(
        id_col, "_values", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 YEAR"))).alias("year")
    )
    value = F.when(F.map_contains_key("_values", F.col("year")), F.element_at("_values", F.col("year"))).otherwise(
        F.lit(0).cast(value_type))
    return laid_out.select("year", value.cast(value_type).alias(value_col), id_col)
