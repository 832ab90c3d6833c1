"""Synthetic raw data: dirty order lines and clones of customers and products.

Everything runs as distributed Spark jobs over ``spark.range``; each drawn
attribute is a keyed hash (see ``salesflow.functions.draws``), so a run is
repeatable for a given seed and stamp whatever the partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.casting import SALE_TIME_PATTERN
from salesflow.functions.draws import pick_from, skewed_int, uniform
from salesflow.functions.text import CP1252_BYTES, CP1252_CHARS, REPLACEMENT_CHAR
from salesflow.operators.relational import sample_dimension
from salesflow.sources.schemas import RAW_CUSTOMER_COLUMNS, RAW_ORDER_COLUMNS, RAW_PRODUCT_COLUMNS


@dataclass(frozen=True)
class OrderPools:
    """Value pools of the generator (invented chain, as in the sample data)."""

    prices: tuple = (79.0, 115.0, 139.0, 175.0, 199.0, 245.0, 279.0, 315.0, 365.0, 419.0, 489.0, 575.0, 699.0)
    discounts: tuple = (0.0, 0.0, 0.0, 0.05, 0.10, 0.15, 0.25)
    stores: tuple = (
        "VELORIA PLAZA NORTE", "VELORIA CITY OUTLET", "VELORIA NUEVA CASTILLA", "VELORIA SAN GERONIMO",
        "VELORIA TERRAZA SUR", "VELORIA PUERTO CELESTE", "VELORIA CENTRO HISTORICO", "VELORIA RIO CAÑADA",
        "VELORIA MIRADOR", "VELORIA SANTA LUCIA", "VELORIA LOS ALAMOS", "VELORIA GALERIAS DEL VALLE",
        "VELORIA PASEO ACUÑA", "VELORIA&CO ANDEN 4", "VELORIA PLAZA NORTE",
    )
    web_store: str = "ECOMMERCE VELORIA"
    store_brand: str = "VELORIA"
    web_brand: str = "VELORIA ONLINE"
    card_brands: tuple = ("CuotaYa", "Monedero Veloria", "Tarjeta Oro", "Tarjeta Azul", "Vales Plus", "PagoFácil")
    devices: tuple = ("iOS", "Android", "Desktop")
    deliveries: tuple = ("STANDARD", "EXPRESS", "PICKUP")
    online_share: float = 0.10
    card_share: float = 0.75
    cash_share_of_rest: float = 0.90
    return_share: float = 0.03
    max_minutes_back: int = 15
    error_classes: int = 6


def stamp_of(now: datetime) -> str:
    return now.strftime("%Y%m%d%H%M%S")


def synthetic_id(stamp: str, row_id: Column, width: int | None = None) -> Column:
    """``SYN-<stamp>-<id>``; with ``width`` the id is zero-padded, never truncated."""
    text = row_id.cast("string")
    if width:
        text = F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)
    return F.concat(F.lit(f"SYN-{stamp}-"), text)


def corrupt_text(col: Column, error_class: Column) -> Column:
    """Damage a title: 0 mojibake, 1 HTML entities, 2 U+FFFD prefix, 3 padding and upper case, else clean."""
    mojibake = F.translate(F.decode(F.encode(col, "UTF-8"), "ISO-8859-1"), CP1252_BYTES, CP1252_CHARS)
    entities = F.concat(
        F.replace(F.replace(F.replace(col, F.lit("&"), F.lit("&amp;")), F.lit("á"), F.lit("&aacute;")), F.lit("é"), F.lit("&eacute;")),
        F.lit(" &amp; Co."),
    )
    replacement = F.concat(F.lit(f"Arom{REPLACEMENT_CHAR}tico "), col)
    padded = F.concat(F.lit("   "), F.upper(col), F.lit("   "))
    return (
        F.when(error_class == 0, mojibake)
        .when(error_class == 1, entities)
        .when(error_class == 2, replacement)
        .when(error_class == 3, padded)
        .otherwise(col)
    )


def generate_orders(
    customers: DataFrame,
    products: DataFrame,
    n: int,
    seed: int,
    now: datetime,
    pools: OrderPools = OrderPools(),
    num_partitions: int | None = None,
) -> DataFrame:
    """``n`` raw order lines of 47 text columns referring to existing customers and products."""
    spark: SparkSession = customers.sparkSession
    stamp = stamp_of(now)
    now_lit = F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    parts = num_partitions or max(spark.sparkContext.defaultParallelism * 2, n // 500_000)

    def u(name: str) -> Column:
        return uniform(seed, name, "id")

    cust = customers.select("email", "internal_customer_id")
    prod = products.select("item", "title", "category", "c_size", "c_color", "c_fit", "c_style")
    with_c = sample_dimension(spark.range(0, n, 1, parts), u("customer"), cust, ["internal_customer_id"], keep_index="__cidx")
    picked = sample_dimension(with_c, u("product"), prod, ["item"])
    # Everything else follows from the id, so the joins move little more than ids.
    rows = picked.select(
        "*",
        F.when(u("channel") < pools.online_share, "online").otherwise("offline").alias("channel"),
        skewed_int(u("quantity"), 3, 6).alias("qty"),
        pick_from(u("price"), list(pools.prices)).cast("decimal(12,2)").alias("unit_price"),
        pick_from(u("discount"), list(pools.discounts)).cast("decimal(4,2)").alias("disc"),
        pick_from(u("store"), list(pools.stores)).alias("store"),
        F.when(u("pay1") < pools.card_share, "TARJETA")
        .when(u("pay2") < pools.cash_share_of_rest, "EFECTIVO")
        .otherwise("OTRA").alias("pay_method"),
        pick_from(u("card"), list(pools.card_brands)).alias("pay_brand"),
        F.when(u("status") < 1 - pools.return_share, "Venta").otherwise("Devolución").alias("status"),
        pick_from(u("device"), list(pools.devices)).alias("device"),
        pick_from(u("delivery"), list(pools.deliveries)).alias("delivery"),
        F.date_format(
            now_lit - F.make_dt_interval(mins=F.floor(u("minutes") * pools.max_minutes_back).cast("int")),
            SALE_TIME_PATTERN,
        ).alias("ts"),
        F.floor(u("error") * pools.error_classes).cast("int").alias("errklass"),
    )
    online = F.col("channel") == "online"
    order_id = synthetic_id(stamp, F.col("id"), 9)
    amount = F.round(F.col("unit_price") * F.col("qty"), 2)
    discount = F.round(F.col("unit_price") * F.col("qty") * F.col("disc"), 2)
    run_time = F.lit(now.strftime("%Y-%m-%d %H:%M:%S"))
    none = F.lit(None).cast("string")
    cols = {
        "order": order_id,
        "email": F.col("email"),
        "timestamp": F.col("ts"),
        "item": F.col("item"),
        "s_item_name": corrupt_text(F.col("title"), F.col("errklass")),
        "quantity": F.col("qty").cast("string"),
        "price": F.col("unit_price").cast("decimal(12,1)").cast("string"),
        "f_original_price": F.col("unit_price").cast("decimal(12,1)").cast("string"),
        "s_market": F.lit("MX"),
        "s_original_currency": F.lit("MXN"),
        "s_coupon": none,
        "s_sales_channel": F.col("channel"),
        "s_store_id": (F.lit(1000) + F.col("__cidx")).cast("string"),
        "s_order_id": order_id,
        "s_channel": F.col("channel"),
        "s_brand_id": F.lit("1"),
        "s_brand_name": F.when(online, pools.web_brand).otherwise(pools.store_brand),
        "s_store_name": F.when(online, pools.web_store).otherwise(F.col("store")),
        "s_area": none,
        "s_department": none,
        "f_order_amount": amount.cast("string"),
        "f_order_discount": discount.cast("string"),
        "s_payment_method": F.col("pay_method"),
        "s_payment_brand": F.when(F.col("pay_method") == "TARJETA", F.col("pay_brand")),
        "s_order_status": F.col("status"),
        "s_order_status_ecomm": F.when(online, "Completado"),
        "s_channel_ecomm": F.when(online, "WEB"),
        "s_device_type_ecomm": F.when(online, F.col("device")),
        "s_delivery_channel_ecomm": F.when(online, F.col("delivery")),
        "t_delivery_date_ecomm": none,
        "s_pickup_store_id_ecomm": none,
        "t_pickup_date_ecomm": none,
        "i_order_total_items": F.col("qty").cast("string"),
        "s_order_coupon": none,
        "s_item_category": F.col("category"),
        "s_item_size": F.col("c_size"),
        "s_item_color": F.col("c_color"),
        "f_item_discount": discount.cast("string"),
        "s_item_fit": F.col("c_fit"),
        "s_item_style": F.col("c_style"),
        "t_modified_date": run_time,
        "REF_DWH_uniqueId": order_id,
        "Sheetrow": F.col("id").cast("string"),
        "IUD": F.lit("I"),
        "RegisterDate": run_time,
        "UpdateDate": run_time,
        "_rescued_data": none,
    }
    return rows.select(*[cols[c].cast("string").alias(c) for c in RAW_ORDER_COLUMNS])


def runs_by_line(first: DataFrame, second: DataFrame) -> DataFrame:
    """``order``, ``email`` and ``item`` of every distinct line, and in how many of two runs it is."""

    def lines(run: DataFrame, number: int) -> DataFrame:
        # In JSON a NULL differs from every text, and no two lines look the same.
        whole = F.to_json(F.struct(*[F.col(f"`{c}`") for c in RAW_ORDER_COLUMNS]))
        return run.select("order", "email", "item", F.unhex(F.sha2(whole, 256)).alias("line"), F.lit(number).alias("run"))

    in_run = lambda number: F.max(F.when(F.col("run") == number, 1).otherwise(0))
    both = lines(first, 1).unionByName(lines(second, 2)).groupBy("order", "email", "item", "line")
    return both.agg((in_run(1) + in_run(2)).alias("runs")).drop("line")


def clone_customers(customers: DataFrame, n: int, seed: int, now: datetime) -> DataFrame:
    """``n`` new raw customers copied from random existing ones under new ids and emails."""
    spark = customers.sparkSession
    stamp = stamp_of(now)
    ids = spark.range(n).withColumn("__u", uniform(seed, "clone_customer", "id"))
    picked = sample_dimension(ids, F.col("__u"), customers, ["internal_customer_id"])
    replaced = {
        "internal_customer_id": synthetic_id(stamp, F.col("id")),
        "email": F.concat(F.lit(f"syn{stamp}_"), F.col("id").cast("string"), F.lit("@example.com")),
        "RowNum": (F.lit(1_000_000) + F.col("id")).cast("string"),
    }
    return picked.select(*[replaced.get(c, F.col(c)).alias(c) for c in RAW_CUSTOMER_COLUMNS])


def clone_products(products: DataFrame, n: int, seed: int, now: datetime) -> DataFrame:
    """``n`` new raw products copied from random existing ones under new item keys, dirt kept."""
    spark = products.sparkSession
    stamp = stamp_of(now)
    ids = spark.range(n).withColumn("__u", uniform(seed, "clone_product", "id"))
    picked = sample_dimension(ids, F.col("__u"), products, ["item"])
    return picked.select(*[(synthetic_id(stamp, F.col("id")) if c == "item" else F.col(c)).alias(c) for c in RAW_PRODUCT_COLUMNS])
