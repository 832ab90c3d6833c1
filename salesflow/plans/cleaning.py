"""Raw ("bronze") tables to clean ("silver") tables.

Each function takes a batch or a streaming DataFrame of raw rows and returns
the typed, repaired rows, so the same code serves a one-off batch run and the
incremental refresh.  A ``_batch_id`` column, when present, is passed
through so that clean rows can be traced to their load run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.casting import (
    normalize_email,
    normalize_gender,
    parse_sale_time,
    parse_timestamp,
    safe_decimal,
    safe_int,
)
from salesflow.functions.text import (
    classify_text_issue,
    clean_text,
    fix_mojibake,
    flag_text_issue,
)
from salesflow.operators.quality import Rule, expect_or_drop, first_reason, split_valid
from salesflow.sources.schemas import BATCH_COLUMN


def _passthrough(df: DataFrame) -> list[Column]:
    return [F.col(BATCH_COLUMN)] if BATCH_COLUMN in df.columns else []


# Quality rules of the clean tables, evaluated on their projected columns.
CUSTOMER_RULES = [
    Rule("valid_customer_id", "customer_id IS NOT NULL", "drop"),
    Rule("valid_email", "email IS NULL OR email LIKE '%@%'", "report"),
]

PRODUCT_RULES = [
    Rule("valid_item", "item IS NOT NULL", "drop"),
    Rule("valid_price", "price IS NOT NULL", "report"),
]

ORDER_RULES = [
    Rule("positive_quantity", "quantity > 0", "drop"),
    Rule("valid_amount", "order_amount >= 0", "drop"),
    Rule("valid_order_id", "order_id IS NOT NULL", "drop"),
]


def project_customers(raw: DataFrame) -> DataFrame:
    """Typed and repaired customer columns, before any rule is applied."""
    return raw.select(
        F.col("internal_customer_id").alias("customer_id"),
        normalize_email("email").alias("email"),
        fix_mojibake("first_name").alias("first_name"),
        fix_mojibake("last_name").alias("last_name"),
        F.col("phone"),
        parse_timestamp("registration_date").alias("registration_date"),
        normalize_gender("gender").alias("gender"),
        F.col("registration_channel"),
        fix_mojibake("city").alias("city"),
        fix_mojibake("state").alias("state"),
        F.col("zip"),
        F.col("preferred_store"),
        F.col("preferred_channel"),
        F.col("brand_name"),
        F.col("member_Type").alias("member_type"),
        safe_int("member_Points").alias("member_points"),
        *_passthrough(raw),
    )


def customers_silver(raw: DataFrame) -> DataFrame:
    """Clean customers: 16 typed columns, rows without an id dropped."""
    return expect_or_drop(project_customers(raw), CUSTOMER_RULES)


def product_price_readable(raw: DataFrame) -> Column:
    return safe_decimal(raw["price"], 12, 2).isNotNull()


def product_is_valid(raw: DataFrame) -> Column:
    """A product needs a non-empty title and a readable price (a title of spaces is fine)."""
    return raw["title"].isNotNull() & (raw["title"] != "") & product_price_readable(raw)


def project_products(valid_raw: DataFrame) -> DataFrame:
    return valid_raw.select(
        F.col("item"),
        fix_mojibake("title").alias("title"),
        fix_mojibake("category").alias("category"),
        safe_decimal("price", 12, 2).alias("price"),
        safe_decimal("msrp", 12, 2).alias("msrp"),
        F.col("brand"),
        fix_mojibake("c_size").alias("size"),
        fix_mojibake("c_color").alias("color"),
        fix_mojibake("c_fit").alias("fit"),
        fix_mojibake("c_style").alias("style"),
        F.col("c_sales_channel").alias("sales_channel"),
        *_passthrough(valid_raw),
    )


def valid_products(raw: DataFrame) -> DataFrame:
    """Projected rows of products that pass the validity filter, before the item rule."""
    valid, _ = split_valid(raw, product_is_valid(raw))
    return project_products(valid)


def products_silver(raw: DataFrame) -> DataFrame:
    """Clean products: valid rows only, 11 typed and repaired columns."""
    return expect_or_drop(valid_products(raw), PRODUCT_RULES)


QUARANTINE_REASONS = ("titulo_vacio", "precio_invalido")


def products_quarantine(raw: DataFrame, now: Column | None = None) -> DataFrame:
    """Rejected products with their raw price and the first reason.

    Every raw row with an item lands in exactly one of the clean and the
    quarantine table; rows without an item but otherwise valid land in
    neither (the clean table's item rule drops them).
    """
    _, rejected = split_valid(raw, product_is_valid(raw))
    title_missing = F.col("title").isNull() | (F.col("title") == "")
    return rejected.select(
        F.col("item"),
        fix_mojibake("title").alias("title"),
        fix_mojibake("category").alias("category"),
        F.col("price").alias("price_raw"),
        F.col("brand"),
        (now if now is not None else F.current_timestamp()).alias("quarantined_at"),
        first_reason(
            [(title_missing, "titulo_vacio"), (~product_price_readable(rejected), "precio_invalido")]
        ).alias("quarantine_reason"),
        *_passthrough(raw),
    )


def project_orders(raw: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Typed, repaired and defect-labelled order columns, before any rule; ``keep`` names raw columns to carry along."""
    return raw.select(
        F.col("order").alias("order_id"),
        normalize_email("email").alias("email"),
        parse_sale_time("timestamp").alias("order_ts"),
        F.col("item"),
        clean_text("s_item_name").alias("item_name"),
        safe_int("quantity").alias("quantity"),
        safe_decimal("price", 12, 2).alias("unit_price"),
        safe_decimal("f_order_amount", 14, 2).alias("order_amount"),
        safe_decimal("f_order_discount", 14, 2).alias("order_discount"),
        F.col("s_market").alias("market"),
        F.col("s_sales_channel").alias("sales_channel"),
        F.col("s_store_id").alias("store_id"),
        fix_mojibake("s_store_name").alias("store_name"),
        F.col("s_brand_name").alias("brand_name"),
        F.col("s_payment_method").alias("payment_method"),
        F.col("s_payment_brand").alias("payment_brand"),
        F.col("s_order_status").alias("order_status"),
        fix_mojibake("s_item_category").alias("item_category"),
        fix_mojibake("s_item_size").alias("item_size"),
        fix_mojibake("s_item_color").alias("item_color"),
        fix_mojibake("s_item_fit").alias("item_fit"),
        fix_mojibake("s_item_style").alias("item_style"),
        classify_text_issue("s_item_name").alias("text_issue_type"),
        flag_text_issue("s_item_name", "s_item_category").alias("had_text_issue"),
        *keep,
        *_passthrough(raw),
    )


def orders_silver(raw: DataFrame) -> DataFrame:
    """Clean order lines: 24 columns; lines breaking a drop rule are removed."""
    return expect_or_drop(project_orders(raw), ORDER_RULES)


def without_batch(df: DataFrame) -> DataFrame:
    return df.drop(BATCH_COLUMN) if BATCH_COLUMN in df.columns else df
