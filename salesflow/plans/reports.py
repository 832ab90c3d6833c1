"""Data-quality and sales reports over raw, clean and fact tables.

All of them are aggregations that combine partially on the map side before
any shuffle, so a key that holds a large share of the rows (the walk-in
customer, a popular product, a re-sent order id) is pre-aggregated in every
task instead of landing whole in one.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.casting import (
    parse_run_time,
    parse_sale_time,
    parse_timestamp,
    safe_decimal,
    safe_int,
)
from salesflow.functions.text import classify_text_issue, clean_text
from salesflow.functions.time import utc_day
from salesflow.operators.quality import expect_or_drop
from salesflow.operators.relational import enrich
from salesflow.plans import cleaning
from salesflow.plans.dashboards import _KEPT_ORDER_LINES_SQL, _FACT_MULTIPLICITY_SQL
from salesflow.plans.facts import RETURN_STATUS
from salesflow.sources.schemas import RAW_ORDER_COLUMNS



def sales_overstatement(raw_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per store, reported gross sales split into current lines, re-sent lines and lines multiplied by the fact join.

    Of the clean lines of an order id the current one was updated last; then
    corrections come before others, then the larger amount, then the later store
    name.  ``max_by`` combines in every task before the shuffle.
    """
    clean = cleaning.project_orders(raw_orders.withColumn("__rank", F.struct("UpdateDate", F.coalesce(F.col("IUD") == "U", F.lit(False)).alias("fixed"))), ["__rank"])
    clean = expect_or_drop(clean, cleaning.ORDER_RULES).select("order_id", "email", "item", "order_amount", "store_name", "__rank")
    place = F.struct("__rank", "order_amount", "store_name")
    current = clean.groupBy("order_id").agg(F.max(place).alias("last")).groupBy("last.store_name").agg(
        F.count("*").alias("current_lines"), F.sum("last.order_amount").alias("current_sales"))
    # How often the fact join repeats a line: the matches in either table, one at least.
    matches = lambda dim, key: dim.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"__{key}")).agg(F.count("*").alias(f"__n_{key}"))
    joined = enrich(enrich(clean, matches(customers, "email"), "email", "__email"), matches(products, "item"), "item", "__item")
    times = F.coalesce("__n_email", F.lit(1)) * F.coalesce("__n_item", F.lit(1))
    money = lambda total: F.coalesce(total, F.lit(0)).cast("decimal(24,2)")
    sold = joined.groupBy("store_name").agg(F.sum("order_amount").alias("clean"), F.sum(F.col("order_amount") * times.cast("decimal(20,0)")).alias("reported"))
    found = sold.alias("s").join(current.alias("c"), F.col("s.store_name").eqNullSafe(F.col("c.store_name")), "left")
    return found.select(
        "s.store_name", money(F.col("reported")).alias("reported_sales"), F.coalesce("current_lines", F.lit(0)).cast("long").alias("current_lines"),
        money(F.col("current_sales")).alias("current_sales"), money(F.col("clean") - F.coalesce("current_sales", F.lit(0))).alias("resend_excess"),
        money(F.col("reported") - F.col("clean")).alias("join_excess"))


def _is_return():
    return F.col("order_status") == RETURN_STATUS


def item_name_repairs(raw_orders: DataFrame) -> DataFrame:
    """Every distinct raw item name with its repair, defect class and line count.

    Names are counted first, so each distinct name is repaired only once.
    """
    return (
        raw_orders.groupBy(F.col("s_item_name").alias("raw_name"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "raw_name",
            clean_text("raw_name").alias("item_name"),
            classify_text_issue("raw_name").alias("text_issue_type"),
            "lines",
        )
    )


# Typed raw columns: table, column, and the reading the cleaning jobs apply.
TYPED_RAW_COLUMNS = {
    "bronze_order_lines": [
        ("timestamp", parse_sale_time),
        ("quantity", safe_int),
        ("price", lambda c: safe_decimal(c, 12, 2)),
        ("f_order_amount", lambda c: safe_decimal(c, 14, 2)),
        ("f_order_discount", lambda c: safe_decimal(c, 14, 2)),
    ],
    "bronze_customers": [
        ("registration_date", parse_timestamp),
        ("member_Points", safe_int),
    ],
    "bronze_products": [
        ("price", lambda c: safe_decimal(c, 12, 2)),
        ("msrp", lambda c: safe_decimal(c, 12, 2)),
    ],
}


def typing_failures(table_name: str, raw: DataFrame, readings) -> DataFrame:
    """Per typed column: rows, NULLs, unreadable values, distinct unreadable texts, an example.

    Unreadable values are a small share of rows; only they are unpivoted and
    grouped, so the distinct count needs no per-column distinct aggregate.
    """
    totals = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"nulls__{c}") for c, _ in readings],
    )
    totals_long = totals.select(
        "rows",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"nulls__{c}").alias("nulls")) for c, _ in readings
        ])),
    )
    failed = raw.select(
        F.inline(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(F.col(f"`{c}`").isNotNull() & read(F.col(f"`{c}`")).isNull(), F.col(f"`{c}`")).alias("value"),
            )
            for c, read in readings
        ]))
    ).filter(F.col("value").isNotNull())
    per_value = failed.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("failures"),
        F.count(F.lit(1)).alias("distinct_failures"),
        F.min("value").alias("example"),
    )
    return totals_long.join(per_column, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("rows").cast("long"),
        F.col("nulls").cast("long"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
        F.coalesce(F.col("distinct_failures"), F.lit(0)).cast("long").alias("distinct_failures"),
        "example",
    )


def raw_typing_failures(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, readings in TYPED_RAW_COLUMNS.items():
        part = typing_failures(name, tables[name], readings)
        out = part if out is None else out.unionByName(part)
    return out


def quarantine_by_reason(quarantine: DataFrame, raw_products: DataFrame) -> DataFrame:
    total = raw_products.agg(F.count(F.lit(1)).alias("__raw_rows"))
    per_reason = quarantine.groupBy("quarantine_reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("item").alias("items")
    )
    # ``total`` is a single row.
    return (
        per_reason.crossJoin(F.broadcast(total))
        .select(
            "quarantine_reason",
            "rows",
            "items",
            (F.col("rows") / F.col("__raw_rows")).cast("double").alias("share"),
        )
        .orderBy(F.col("rows").desc(), "quarantine_reason")
    )


def daily_sales_by_store(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("order_timestamp").isNotNull())
        .groupBy(utc_day("order_timestamp").alias("day"), "store_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("order_amount").alias("ventas"),
            F.sum("order_discount").alias("descuentos"),
            F.sum("quantity").cast("long").alias("unidades"),
            F.count_if(_is_return()).alias("returns"),
        )
        .orderBy(F.col("day").asc_nulls_first(), F.col("store_name").asc_nulls_first())
    )


def run_intake_report(raw_orders: DataFrame) -> DataFrame:
    """Per load run: lines received, kept by the three order rules, and why others fell."""
    qty = safe_int("quantity")
    amount = safe_decimal("f_order_amount", 14, 2)
    good_qty = F.coalesce(qty > 0, F.lit(False))
    good_amount = F.coalesce(amount >= 0, F.lit(False))
    has_order = F.col("order").isNotNull()
    return (
        raw_orders.groupBy(F.col("RegisterDate").alias("register_date"))
        .agg(
            F.count(F.lit(1)).alias("raw_lines"),
            F.count_if(has_order & good_qty & good_amount).alias("kept_lines"),
            F.count_if(~has_order).alias("null_order"),
            F.count_if(~good_qty).alias("bad_quantity"),
            F.count_if(~good_amount).alias("bad_amount"),
        )
        .select(
            "register_date", "raw_lines", "kept_lines",
            (F.col("raw_lines") - F.col("kept_lines")).alias("dropped_lines"),
            "null_order", "bad_quantity", "bad_amount",
        )
        .orderBy(F.col("register_date").asc_nulls_first())
    )


def late_order_lines(raw_orders: DataFrame, late_minutes: int = 60) -> DataFrame:
    sale = parse_sale_time("timestamp")
    run = parse_run_time("RegisterDate")
    delay = F.floor((F.unix_seconds(run) - F.unix_seconds(sale)) / F.lit(60)).cast("long")
    return (
        raw_orders.select(F.col("RegisterDate").alias("register_date"), sale.alias("sale"), run.alias("run"), delay.alias("delay"))
        .groupBy("register_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("sale").isNotNull() & F.col("run").isNotNull()).alias("parsed"),
            F.count_if(F.col("delay") > late_minutes).alias("late"),
            F.max("delay").alias("max_delay_minutes"),
            F.count_if(F.col("sale") > F.col("run")).alias("early"),
        )
        .orderBy(F.col("register_date").asc_nulls_first())
    )


def repeated_raw_lines(raw_orders: DataFrame) -> DataFrame:
    """Order ids on more than one raw row: exact re-deliveries versus corrected re-sends.

    Repeated ids are found from the id column alone, and only their rows are
    read whole.  Identical rows are collapsed with a count (NULLs compare equal
    in grouping), then each order id is summarized from its distinct versions.
    """
    cols = [F.col(f"`{c}`") for c in RAW_ORDER_COLUMNS]
    repeated = raw_orders.groupBy("order").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").select("order")
    versions = raw_orders.join(repeated, "order", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return (
        versions.groupBy("order")
        .agg(
            F.sum("__n").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.sum(F.when(F.col("IUD") == "U", F.col("__n")).otherwise(0)).alias("updates"),
            F.min("RegisterDate").alias("first_register"),
            F.max("RegisterDate").alias("last_register"),
        )
        .select(
            "order", F.col("rows").cast("long"), F.col("versions").cast("long"),
            F.col("updates").cast("long"), "first_register", "last_register",
        )
        .orderBy("order")
    )


def current_versions(lines: DataFrame) -> DataFrame:
    """One current row per order id: latest UpdateDate text, a 'U' row before an 'I' row.

    ``max_by`` combines partially in every task, so an order id re-sent many
    times never gathers all its rows in one place.  Applying it to its own
    output, or to the union of an earlier result with new rows, gives the
    same table, which makes incremental merges idempotent.
    """
    cols = [c for c in RAW_ORDER_COLUMNS]
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    rank = F.struct(F.col("UpdateDate"), (F.col("IUD") == "U").alias("is_update"))
    return (
        lines.filter(F.col("order").isNotNull())
        .groupBy(F.col("order").alias("__key"))
        .agg(F.max_by(row, rank).alias("__row"))
        .select(*[F.col("__row").getField(c).alias(c) for c in cols])
    )


def merge_versions(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert newly loaded raw lines into the current-version table."""
    cols = [F.col(f"`{c}`") for c in RAW_ORDER_COLUMNS]
    both = incoming.select(*cols) if current is None else current.select(*cols).unionByName(incoming.select(*cols))
    return current_versions(both)


def duplicate_customer_emails(customers: DataFrame, raw_customers: DataFrame) -> DataFrame:
    held = (
        customers.filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customers"))
        .filter(F.col("rows") >= 2)
    )
    spellings = (
        raw_customers.filter(F.col("email").isNotNull())
        .groupBy(F.lower("email").alias("email"))
        .agg(F.count_distinct("email").alias("raw_spellings"))
    )
    return (
        held.join(spellings, "email", "left")
        .select("email", "rows", "customers", F.coalesce("raw_spellings", F.lit(0)).cast("long").alias("raw_spellings"))
        .orderBy(F.col("rows").desc(), "email")
    )


def orphan_fact_lines(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per sales channel: lines without a customer or product match, with several, and fact rows.

    Matches are counted per key on the dimension side first; the order lines
    then join one row per key, so nothing multiplies before the counts.
    """
    c = customers.filter(F.col("email").isNotNull()).groupBy(F.col("email").alias("__ck")).agg(F.count(F.lit(1)).alias("__cn"))
    p = products.filter(F.col("item").isNotNull()).groupBy(F.col("item").alias("__pk")).agg(F.count(F.lit(1)).alias("__pn"))
    o = orders.select("sales_channel", "email", "item")
    j = enrich(enrich(o, c, "email", "__ck"), p, "item", "__pk")
    cn = F.coalesce(F.col("__cn"), F.lit(0))
    pn = F.coalesce(F.col("__pn"), F.lit(0))
    return j.groupBy("sales_channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(cn == 0).alias("no_customer"),
        F.count_if(pn == 0).alias("no_product"),
        F.count_if(cn >= 2).alias("multi_customer"),
        F.count_if(pn >= 2).alias("multi_product"),
        F.sum(F.greatest(cn, F.lit(1)) * F.greatest(pn, F.lit(1))).cast("long").alias("fact_rows"),
    )


def customer_sales_summary(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("order_amount").alias("ventas"),
            F.sum("quantity").cast("long").alias("unidades"),
            F.count_if(_is_return()).alias("returns"),
            F.min("order_timestamp").alias("first_sale"),
            F.max("order_timestamp").alias("last_sale"),
        )
    )


def item_sales_ranking(fact: DataFrame, k: int = 100) -> DataFrame:
    top = (
        fact.filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.sum("order_amount").alias("ventas"),
            F.sum("quantity").cast("long").alias("unidades"),
            F.count(F.lit(1)).alias("lines"),
            F.min("product_title").alias("product_title"),
        )
        .orderBy(F.col("ventas").desc_nulls_last(), F.col("item_id").asc())
        .limit(k)
    )
    # Ranking k rows in one partition is bounded by k.
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("ventas").desc_nulls_last(), F.col("item_id").asc())).cast("int"),
    )
    return ranked.select("rank", "item_id", "product_title", "ventas", "unidades", "lines").orderBy("rank")


def return_rate_by_segment(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("sales_channel", "payment_method")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(_is_return()).alias("returns"),
            F.sum(F.when(_is_return(), F.col("order_amount"))).alias("returned_amount"),
        )
        .select(
            "sales_channel", "payment_method", "lines", "returns",
            (F.col("returns") / F.col("lines")).cast("double").alias("return_rate"),
            "returned_amount",
        )
        .orderBy(
            F.col("return_rate").desc(),
            F.col("sales_channel").asc_nulls_first(),
            F.col("payment_method").asc_nulls_first(),
        )
    )


RUN_STAMPED_KEY = "^SYN-([0-9]{14})-[0-9]+$"


def dimension_growth_by_run(raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Customers and products added by each generator run, read from their stamped keys."""
    def per_stamp(df, key, name):
        return (
            df.select(F.regexp_extract(F.col(key), RUN_STAMPED_KEY, 1).alias("stamp"))
            .filter(F.col("stamp") != "")
            .groupBy("stamp")
            .agg(F.count(F.lit(1)).alias(name))
        )

    return (
        per_stamp(raw_customers, "internal_customer_id", "customers")
        .join(per_stamp(raw_products, "item", "products"), "stamp", "full_outer")
        .select(
            "stamp",
            F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
            F.coalesce("products", F.lit(0)).cast("long").alias("products"),
        )
        .orderBy("stamp")
    )


def approx_distinct_customers_by_day(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and estimated distinct buyers per UTC day (HyperLogLog++, ``rsd`` relative error)."""
    return (
        orders.filter(F.col("order_ts").isNotNull() & F.col("email").isNotNull())
        .groupBy(utc_day("order_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("email", rsd).alias("customers"))
        .orderBy("day")
    )


def heavy_items(orders: DataFrame, share: float = 0.001) -> DataFrame:
    """Items on at least ``share`` of all clean lines, with their line counts.

    Counts per item combine partially in each task (memory bounded by the
    items a task sees), so the answer is exact; the total comes from the same
    per-item counts, NULL items included.  The share is compared as a
    fraction in integer arithmetic, so an item exactly at the bound is kept.
    """
    frac = Fraction(share).limit_denominator(1_000_000)
    counts = orders.groupBy("item").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines").alias("__n"))
    # ``total`` is a single row.
    return (
        counts.filter(F.col("item").isNotNull())
        .crossJoin(F.broadcast(total))
        .filter(F.col("lines") * F.lit(frac.denominator) >= F.lit(frac.numerator) * F.col("__n"))
        .select("item", F.col("lines").cast("long"))
        .orderBy(F.col("lines").desc(), "item")
    )


# Reference SQL (DuckDB dialect, tables as views) for customers and products added per run.
DIMENSION_GROWTH_BY_RUN_SQL = """
WITH c AS (
  SELECT regexp_extract(internal_customer_id, '^SYN-([0-9]{14})-[0-9]+$', 1) AS stamp, count(*) AS customers
  FROM bronze_customers GROUP BY 1
), p AS (
  SELECT regexp_extract(item, '^SYN-([0-9]{14})-[0-9]+$', 1) AS stamp, count(*) AS products
  FROM bronze_products GROUP BY 1
)
SELECT coalesce(c.stamp, p.stamp) AS stamp,
       CAST(coalesce(c.customers, 0) AS BIGINT) AS customers,
       CAST(coalesce(p.products, 0) AS BIGINT) AS products
FROM (SELECT * FROM c WHERE stamp <> '') c
FULL OUTER JOIN (SELECT * FROM p WHERE stamp <> '') p ON c.stamp = p.stamp
ORDER BY stamp
"""

# Reference SQL (DuckDB dialect) for order ids on several raw rows.
REPEATED_RAW_LINES_SQL = """
WITH v AS (
  SELECT *, count(*) AS n FROM bronze_order_lines WHERE "order" IS NOT NULL GROUP BY ALL
)
SELECT "order",
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS versions,
       CAST(sum(CASE WHEN IUD = 'U' THEN n ELSE 0 END) AS BIGINT) AS updates,
       min(RegisterDate) AS first_register,
       max(RegisterDate) AS last_register
FROM v
GROUP BY "order"
HAVING sum(n) > 1
ORDER BY "order"
"""

# Reference SQL (DuckDB dialect) for the per-run intake report.  Integer and
# decimal readings are guarded by the same patterns as the Spark readings.
RUN_INTAKE_REPORT_SQL = r"""
WITH t AS (
  SELECT RegisterDate AS register_date,
         "order" IS NOT NULL AS has_order,
         CASE WHEN regexp_matches(quantity, '^\s*[+-]?[0-9]+\s*$')
              THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS INTEGER) END AS q,
         CASE WHEN regexp_matches(f_order_amount, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
              THEN TRY_CAST(regexp_replace(f_order_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END AS a
  FROM bronze_order_lines
)
SELECT register_date,
       count(*) AS raw_lines,
       count_if(has_order AND coalesce(q > 0, false) AND coalesce(a >= 0, false)) AS kept_lines,
       count(*) - count_if(has_order AND coalesce(q > 0, false) AND coalesce(a >= 0, false)) AS dropped_lines,
       count_if(NOT has_order) AS null_order,
       count_if(NOT coalesce(q > 0, false)) AS bad_quantity,
       count_if(NOT coalesce(a >= 0, false)) AS bad_amount
FROM t
GROUP BY register_date
ORDER BY register_date
"""


# Reference SQL (DuckDB dialect) for return shares by channel and payment method.
RETURN_RATE_BY_SEGMENT_SQL = f"""
WITH kept AS ({_KEPT_ORDER_LINES_SQL})
SELECT s_sales_channel AS sales_channel,
       s_payment_method AS payment_method,
       count(*) AS lines,
       count_if(coalesce(s_order_status = 'Devolución', false)) AS returns,
       count_if(coalesce(s_order_status = 'Devolución', false)) / count(*) AS return_rate,
       sum(CASE WHEN s_order_status = 'Devolución' THEN order_amount END) AS returned_amount
FROM kept
GROUP BY 1, 2
ORDER BY return_rate DESC, sales_channel ASC NULLS FIRST, payment_method ASC NULLS FIRST
"""

# Reference SQL (DuckDB dialect) for items on at least 0.1 percent of clean lines.
HEAVY_ITEMS_SQL = f"""
WITH kept AS ({_KEPT_ORDER_LINES_SQL}),
c AS (SELECT item, count(*) AS lines FROM kept GROUP BY item),
t AS (SELECT sum(lines) AS n FROM c)
SELECT item, CAST(lines AS BIGINT) AS lines
FROM c, t
WHERE item IS NOT NULL AND lines * 1000 >= n
ORDER BY lines DESC, item ASC
"""


# A readable product price (plain decimal that fits decimal(12,2)), DuckDB dialect.
_PRICE_READABLE_SQL = r"""(regexp_matches(price, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
    AND TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DECIMAL(12,2)) IS NOT NULL)"""

# Reference SQL (DuckDB dialect) for clean lines without, or with several, dimension matches.
ORPHAN_FACT_LINES_SQL = f"""
WITH f AS ({_FACT_MULTIPLICITY_SQL.replace("greatest(coalesce(c.n, 0), 1) * greatest(coalesce(p.n, 0), 1) AS mult",
                                          "coalesce(c.n, 0) AS cn, coalesce(p.n, 0) AS pn")})
SELECT s_sales_channel AS sales_channel,
       count(*) AS lines,
       count_if(cn = 0) AS no_customer,
       count_if(pn = 0) AS no_product,
       count_if(cn >= 2) AS multi_customer,
       count_if(pn >= 2) AS multi_product,
       CAST(sum(greatest(cn, 1) * greatest(pn, 1)) AS BIGINT) AS fact_rows
FROM f GROUP BY 1
"""

# Reference SQL (DuckDB dialect) for clean customer emails held by several rows.
DUPLICATE_CUSTOMER_EMAILS_SQL = """
WITH c AS (SELECT internal_customer_id, lower(email) AS email FROM bronze_customers WHERE internal_customer_id IS NOT NULL),
held AS (
  SELECT email, count(*) AS rows, count(DISTINCT internal_customer_id) AS customers
  FROM c WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2
),
spell AS (SELECT lower(email) AS email, count(DISTINCT email) AS raw_spellings FROM bronze_customers WHERE email IS NOT NULL GROUP BY 1)
SELECT h.email, h.rows, h.customers, CAST(coalesce(s.raw_spellings, 0) AS BIGINT) AS raw_spellings
FROM held h LEFT JOIN spell s ON h.email = s.email
ORDER BY h.rows DESC, h.email ASC
"""

_QUARANTINED_SQL = f"""
SELECT item, CASE WHEN title IS NULL OR title = '' THEN 'titulo_vacio' ELSE 'precio_invalido' END AS quarantine_reason
FROM bronze_products
WHERE title IS NULL OR title = '' OR NOT coalesce({_PRICE_READABLE_SQL}, false)
"""

# Reference SQL (DuckDB dialect) for quarantined products per reason.
QUARANTINE_BY_REASON_SQL = f"""
WITH q AS ({_QUARANTINED_SQL}), total AS (SELECT count(*) AS n FROM bronze_products)
SELECT quarantine_reason, count(*) AS rows, count(DISTINCT item) AS items, count(*) / max(total.n) AS share
FROM q, total GROUP BY quarantine_reason ORDER BY rows DESC, quarantine_reason
"""

# Reference SQL (DuckDB dialect) for the number of quarantined product rows.
QUARANTINE_COUNT_SQL = f"""
SELECT count(*) AS cuarentena FROM ({_QUARANTINED_SQL})
"""

# Reference SQL (DuckDB dialect) for passes and failures of every quality rule.
EXPECTATION_REPORT_SQL = f"""
WITH o AS (
  SELECT "order" IS NOT NULL AS has_order,
         CASE WHEN regexp_matches(quantity, '^\\s*[+-]?[0-9]+\\s*$')
              THEN TRY_CAST(regexp_replace(quantity, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS q,
         CASE WHEN regexp_matches(f_order_amount, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*$')
              THEN TRY_CAST(regexp_replace(f_order_amount, '^\\s+|\\s+$', '', 'g') AS DECIMAL(14,2)) END AS a
  FROM bronze_order_lines
),
p AS (SELECT item FROM bronze_products WHERE title IS NOT NULL AND title <> '' AND coalesce({_PRICE_READABLE_SQL}, false))
SELECT 'customers_silver' AS table_name, 'valid_customer_id' AS rule_name, 'drop' AS action,
       count_if(internal_customer_id IS NOT NULL) AS passed, count_if(internal_customer_id IS NULL) AS failed FROM bronze_customers
UNION ALL
SELECT 'customers_silver', 'valid_email', 'report',
       count_if(email IS NULL OR contains(email, '@')), count_if(NOT (email IS NULL OR contains(email, '@'))) FROM bronze_customers
UNION ALL
SELECT 'products_silver', 'valid_item', 'drop', count_if(item IS NOT NULL), count_if(item IS NULL) FROM p
UNION ALL
SELECT 'products_silver', 'valid_price', 'report', count(*), 0 FROM p
UNION ALL
SELECT 'orders_silver', 'positive_quantity', 'drop', count_if(coalesce(q > 0, false)), count_if(NOT coalesce(q > 0, false)) FROM o
UNION ALL
SELECT 'orders_silver', 'valid_amount', 'drop', count_if(coalesce(a >= 0, false)), count_if(NOT coalesce(a >= 0, false)) FROM o
UNION ALL
SELECT 'orders_silver', 'valid_order_id', 'drop', count_if(has_order), count_if(NOT has_order) FROM o
"""

# Reference SQL (DuckDB dialect) for late and early raw lines per load run.
LATE_ORDER_LINES_SQL = r"""
WITH t AS (
  SELECT RegisterDate AS register_date,
         CASE WHEN regexp_matches("timestamp", '^[A-Z][a-z]{2} [1-9][0-9]? [0-9]{4}  [1-9][0-9]?:[0-9]{2}[AP]M$')
              THEN try_strptime("timestamp", '%b %-d %Y  %-I:%M%p') END AS sale,
         CASE WHEN regexp_matches(RegisterDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(RegisterDate, '%Y-%m-%d %H:%M:%S') END AS run
  FROM bronze_order_lines
),
d AS (SELECT *, CAST(floor((epoch(run) - epoch(sale)) / 60) AS BIGINT) AS delay FROM t)
SELECT register_date,
       count(*) AS lines,
       count_if(sale IS NOT NULL AND run IS NOT NULL) AS parsed,
       count_if(coalesce(delay > 60, false)) AS late,
       max(delay) AS max_delay_minutes,
       count_if(coalesce(sale > run, false)) AS early
FROM d GROUP BY 1 ORDER BY 1
"""

# Reference SQL (DuckDB dialect) for sales per customer of the fact table:
# each clean line joins every clean customer with its email and counts once
# per matching clean product (at least once).
CUSTOMER_SALES_SUMMARY_SQL = f"""
WITH f AS ({_FACT_MULTIPLICITY_SQL.replace("greatest(coalesce(c.n, 0), 1) * greatest(coalesce(p.n, 0), 1) AS mult",
                                          "greatest(coalesce(p.n, 0), 1) AS pmult")}),
cust AS (SELECT internal_customer_id AS customer_id, lower(email) AS email_key FROM bronze_customers
         WHERE internal_customer_id IS NOT NULL AND email IS NOT NULL)
SELECT c.customer_id,
       CAST(sum(f.pmult) AS BIGINT) AS lines,
       CAST(sum(f.order_amount * f.pmult) AS DECIMAL(24,2)) AS ventas,
       CAST(sum(f.qty * f.pmult) AS BIGINT) AS unidades,
       CAST(sum(CASE WHEN f.s_order_status = 'Devolución' THEN f.pmult ELSE 0 END) AS BIGINT) AS returns,
       min(f.sale_ts) AS first_sale,
       max(f.sale_ts) AS last_sale
FROM f JOIN cust c ON f.email_key = c.email_key
GROUP BY c.customer_id
"""
