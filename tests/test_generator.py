"""Generated data is repeatable and refers to existing rows; clones copy an existing row."""

from datetime import datetime

from pyspark.sql import functions as F

from salesflow.jobs import common
from salesflow.plans import cleaning, generator
from salesflow.sources.schemas import RAW_CUSTOMER_COLUMNS, RAW_ORDER_COLUMNS, RAW_PRODUCT_COLUMNS, string_schema

NOW = datetime(2026, 4, 1, 12, 30, 0)


def test_orders_are_repeatable_and_refer_to_dimensions(spark, small_dir):
    c, p = common.raw_customers(spark, small_dir), common.raw_products(spark, small_dir)
    a = generator.generate_orders(c, p, 3000, 7, NOW, num_partitions=3)
    b = generator.generate_orders(c, p, 3000, 7, NOW, num_partitions=11)
    assert a.count() == 3000
    assert a.exceptAll(b).count() == 0
    assert a.join(c, a.email.eqNullSafe(c.email), "left_anti").count() == 0
    assert a.join(p, a.item.eqNullSafe(p.item), "left_anti").count() == 0
    assert a.select("order").distinct().count() == 3000
    clean = cleaning.orders_silver(a)
    assert clean.filter(F.col("order_ts").isNull()).count() == 0
    kinds = {r[0] for r in clean.select("text_issue_type").distinct().collect()}
    assert {"caracter_reemplazo", "entidad_html", "espacios", "limpio"} <= kinds


def test_clones_copy_existing_rows(spark, odd_dir):
    c = common.raw_customers(spark, odd_dir)
    clones = generator.clone_customers(c, 500, 3, NOW)
    assert clones.count() == 500 and clones.select("internal_customer_id").distinct().count() == 500
    rest = [x for x in RAW_CUSTOMER_COLUMNS if x not in ("internal_customer_id", "email", "RowNum")]
    cs = c.select(*rest).distinct()
    assert clones.select(*rest).join(cs, [cs[x].eqNullSafe(clones[x]) for x in rest], "left_anti").count() == 0
    p = common.raw_products(spark, odd_dir)
    pc = generator.clone_products(p, 200, 3, NOW)
    others = [x for x in RAW_PRODUCT_COLUMNS if x != "item"]
    missing = pc.select(*others).join(p.select(*others).distinct(), [p[x].eqNullSafe(pc[x]) for x in others], "left_anti")
    assert missing.count() == 0
    assert generator.clone_products(p.filter(F.lit(False)), 10, 3, NOW).count() == 0


def exchanges(df, capsys):
    """What every shuffle of a plan moves."""
    df.explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    return [node for node in nodes if ") Exchange" in node and "Input" in node]


def test_joins_of_the_generator_move_little_more_than_ids(spark, capsys):
    c = spark.createDataFrame([("a@example.com", "1"), ("b@example.com", "2")], "email string, internal_customer_id string")
    p = spark.createDataFrame([("i",) * 7], "item string, title string, category string, c_size string, c_color string, c_fit string, c_style string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        moved = exchanges(generator.generate_orders(c, p, 100, 7, NOW), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert moved and not any("unit_price" in node for node in moved)


def test_two_runs_are_compared_by_whole_lines(spark, capsys):
    def run(*areas):
        rows = [tuple(area if c == "s_area" else "x" for c in RAW_ORDER_COLUMNS) for area in areas]
        return spark.createDataFrame(rows, string_schema(RAW_ORDER_COLUMNS))

    found = generator.runs_by_line(run("n", None, None), run("n", ""))
    assert sorted(r["runs"] for r in found.collect()) == [1, 1, 2]
    moved = exchanges(found, capsys)
    assert moved and not any("s_item_name" in node for node in moved)
