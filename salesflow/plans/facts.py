"""Clean ("silver") tables to the fact table and the return-prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.casting import normalize_email
from salesflow.functions.text import classify_text_issue, clean_text, fix_mojibake, flag_text_issue
from salesflow.operators.relational import enrich
from salesflow.sources.schemas import BATCH_COLUMN

FACT_ORDER_COLUMNS = [
    ("order_id", "order_id"), ("order_ts", "order_timestamp"), ("order_status", "order_status"),
    ("sales_channel", "sales_channel"), ("market", "market"), ("brand_name", "brand_name"),
    ("store_name", "store_name"), ("payment_method", "payment_method"),
    ("payment_brand", "payment_brand"), ("item", "item_id"), ("item_name", "item_name"),
    ("quantity", "quantity"), ("unit_price", "unit_price"), ("order_amount", "order_amount"),
    ("order_discount", "order_discount"), ("item_category", "item_category"),
    ("item_size", "item_size"), ("item_color", "item_color"), ("item_fit", "item_fit"),
    ("item_style", "item_style"), ("text_issue_type", "text_issue_type"),
    ("had_text_issue", "had_text_issue"),
]
FACT_CUSTOMER_COLUMNS = [
    ("customer_id", "customer_id"), ("first_name", "customer_first_name"),
    ("last_name", "customer_last_name"), ("city", "customer_city"),
    ("state", "customer_state"), ("member_type", "member_type"),
    ("member_points", "member_points"),
]
FACT_PRODUCT_COLUMNS = [
    ("title", "product_title"), ("category", "product_category"), ("brand", "product_brand"),
    ("msrp", "product_msrp"), ("size", "product_size"), ("color", "product_color"),
]
FACT_COLUMNS = [name for _, name in FACT_ORDER_COLUMNS + FACT_CUSTOMER_COLUMNS + FACT_PRODUCT_COLUMNS]


def fact_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Order lines joined to customers (by email) and products (by item).

    ``orders`` may be a stream; the dimensions are static tables.  A missing
    dimension row gives NULLs, NULL keys never match, and duplicate dimension
    rows multiply the order line, exactly as a plain left join does.  Only
    the dimension columns the fact table needs are carried into the joins.
    """
    order_cols = [c for c, _ in FACT_ORDER_COLUMNS] + ["email"]
    if BATCH_COLUMN in orders.columns:
        order_cols.append(BATCH_COLUMN)
    o = orders.select(*order_cols)
    c = customers.select(F.col("email").alias("__c_email"), *[F.col(a).alias(f"__c_{a}") for a, _ in FACT_CUSTOMER_COLUMNS])
    p = products.select(F.col("item").alias("__p_item"), *[F.col(a).alias(f"__p_{a}") for a, _ in FACT_PRODUCT_COLUMNS])
    j = enrich(o, c, "email", "__c_email")
    j = enrich(j, p, "item", "__p_item")
    out = [F.col(a).alias(b) for a, b in FACT_ORDER_COLUMNS]
    out += [F.col(f"__c_{a}").alias(b) for a, b in FACT_CUSTOMER_COLUMNS]
    out += [F.col(f"__p_{a}").alias(b) for a, b in FACT_PRODUCT_COLUMNS]
    if BATCH_COLUMN in orders.columns:
        out.append(F.col(BATCH_COLUMN))
    return j.select(*out)


def clean_app_orders(app_orders: DataFrame) -> DataFrame:
    """Orders captured in the app in the form of clean order lines, with the same repairs and rules.

    What the app does not record is NULL.
    """
    made = {
        "email": normalize_email("email"), "store_name": fix_mojibake("store_name"), "item_category": fix_mojibake("item_category"),
        "item_name": clean_text("item_name"), "text_issue_type": classify_text_issue("item_name"), "had_text_issue": flag_text_issue("item_name", "item_category"),
        "order_discount": F.lit(None).cast("decimal(14,2)"),
    }
    columns = [c for c, _ in FACT_ORDER_COLUMNS] + ["email"]
    kept = app_orders.filter("order_id IS NOT NULL AND quantity > 0 AND order_amount >= 0")
    return kept.select(*[made.get(c, F.col(c) if c in app_orders.columns else F.lit(None).cast("string")).alias(c) for c in columns])


RETURN_STATUS = "Devolución"
RETURN_MODEL_ID = "modelo_devolucion_v1"


def return_predictions(orders: DataFrame, noise=None) -> DataFrame:
    """Inference log of the return model: label, noisy score and predicted class.

    The stand-in model reads the label: score = clamp(0.08 + 0.55 label +
    (b / 1000 - 0.5) * 0.4, 0, 1) with b = Murmur3(order_id) mod 1000.  The
    score is kept in whole ten-thousandths, which makes the arithmetic exact;
    the predicted class is score > 0.5.  ``noise`` may replace the hash
    bucket b with another column in 0..999.
    """
    label = F.when(F.col("order_status") == RETURN_STATUS, 1).otherwise(0)
    b = noise if noise is not None else F.pmod(F.hash("order_id"), F.lit(1000))
    score_e4 = F.least(F.lit(10000), F.greatest(F.lit(0), F.lit(-1200) + F.lit(5500) * label + F.lit(4) * b))
    cols = [
        F.col("order_id"),
        F.col("order_ts"),
        F.lit(RETURN_MODEL_ID).alias("model_id"),
        label.cast("int").alias("label"),
        (score_e4.cast("decimal(9,0)") / F.lit(10000)).cast("decimal(5,4)").alias("prediction_score"),
        F.when(score_e4 > 5000, 1).otherwise(0).cast("int").alias("prediction_label"),
    ]
    if BATCH_COLUMN in orders.columns:
        cols.append(F.col(BATCH_COLUMN))
    return orders.select(*cols)
