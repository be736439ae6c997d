"""Declared schemas of the eight raw extracts.

Every column is nullable: the extracts are raw and the cleaning jobs decide
what a NULL means.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER_ATTR = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("sales_org", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("currency", T.StringType()),
])

CUSTOMER_TEXT = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("cust_descr", T.StringType()),
])

SALES_ORDERS = T.StructType([
    T.StructField("order_number", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("changed_at", T.TimestampType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_number", T.LongType()),
    T.StructField("item_number", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("sales_quantity", T.LongType()),
    T.StructField("revenue_usd", T.DecimalType(18, 2)),
    T.StructField("changed_at", T.TimestampType()),
])

PRODUCT_TEXT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("prod_descr", T.StringType()),
])

PRODUCT_MAT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("mat_id", T.StringType()),
    T.StructField("lot_size", T.LongType()),
    T.StructField("amount_required", T.StringType()),
])

GAZETTEER = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("match_rank", T.IntegerType()),
])

GEOCODE_REPLIES = T.StructType([
    T.StructField("place", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

COORDINATES = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

EXTRACTS: dict[str, T.StructType] = {
    "customer_attr": CUSTOMER_ATTR,
    "customer_text": CUSTOMER_TEXT,
    "sales_orders": SALES_ORDERS,
    "order_items": ORDER_ITEMS,
    "product_text": PRODUCT_TEXT,
    "product_mat": PRODUCT_MAT,
    "gazetteer": GAZETTEER,
    "geocode_replies": GEOCODE_REPLIES,
}
