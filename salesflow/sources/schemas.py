"""Column lists and schemas of the raw tables, as the loaders deliver them."""

from __future__ import annotations

from pyspark.sql import types as T

# The 47 text columns of a raw order line, in load order.
RAW_ORDER_COLUMNS = [
    "order", "email", "timestamp", "item", "s_item_name", "quantity", "price",
    "f_original_price", "s_market", "s_original_currency", "s_coupon", "s_sales_channel",
    "s_store_id", "s_order_id", "s_channel", "s_brand_id", "s_brand_name", "s_store_name",
    "s_area", "s_department", "f_order_amount", "f_order_discount", "s_payment_method",
    "s_payment_brand", "s_order_status", "s_order_status_ecomm", "s_channel_ecomm",
    "s_device_type_ecomm", "s_delivery_channel_ecomm", "t_delivery_date_ecomm",
    "s_pickup_store_id_ecomm", "t_pickup_date_ecomm", "i_order_total_items", "s_order_coupon",
    "s_item_category", "s_item_size", "s_item_color", "f_item_discount", "s_item_fit",
    "s_item_style", "t_modified_date", "REF_DWH_uniqueId", "Sheetrow", "IUD", "RegisterDate",
    "UpdateDate", "_rescued_data",
]

RAW_CUSTOMER_COLUMNS = [
    "internal_customer_id", "email", "first_name", "last_name", "phone", "registration_date",
    "gender", "registration_channel", "city", "state", "zip", "preferred_store",
    "preferred_channel", "brand_name", "member_Type", "member_Points", "RowNum",
]

RAW_PRODUCT_COLUMNS = [
    "item", "title", "category", "price", "msrp", "brand", "c_size", "c_color", "c_fit",
    "c_style", "c_sales_channel",
]

RAW_COLUMNS = {
    "orders": RAW_ORDER_COLUMNS,
    "customers": RAW_CUSTOMER_COLUMNS,
    "products": RAW_PRODUCT_COLUMNS,
}

BATCH_COLUMN = "_batch_id"
#: First and last load run of the folder that a row is stored in, and the micro-batch that stored it.
FIRST_RUN, LAST_RUN, EPOCH_COLUMN = "_first_run", "_last_run", "_epoch"
BOOKKEEPING = (BATCH_COLUMN, FIRST_RUN, LAST_RUN, EPOCH_COLUMN)


def string_schema(columns: list[str], batch: bool = False) -> T.StructType:
    """Text columns; with ``batch`` also the load run of a row and those of its folder."""
    fields = [T.StructField(c, T.StringType(), True) for c in columns]
    if batch:
        fields += [T.StructField(c, T.LongType(), True) for c in (BATCH_COLUMN, FIRST_RUN, LAST_RUN)]
    return T.StructType(fields)


# Orders as stored by the store app (one row per order_id).
APP_ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType(), True),
    T.StructField("order_ts", T.TimestampType(), True),
    T.StructField("email", T.StringType(), True),
    T.StructField("store_name", T.StringType(), True),
    T.StructField("sales_channel", T.StringType(), True),
    T.StructField("item", T.StringType(), True),
    T.StructField("item_name", T.StringType(), True),
    T.StructField("item_category", T.StringType(), True),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("unit_price", T.DecimalType(12, 2), True),
    T.StructField("order_amount", T.DecimalType(14, 2), True),
    T.StructField("payment_method", T.StringType(), True),
    T.StructField("order_status", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
])

APP_ORDER_COLUMNS = [f.name for f in APP_ORDER_SCHEMA.fields]

# Submissions from the app: ids and arrival time, then the supplied fields as text.
APP_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in APP_ORDER_COLUMNS if c != "order_ts"]
)
