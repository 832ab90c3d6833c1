"""Derived tables traced to their load runs, scheduled cycles, and app orders among the facts."""

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from salesflow.jobs import app, common, generation, reports
from salesflow.plans import cleaning, facts, generator
from salesflow.sources.app_orders import load_app_facts
from salesflow.streaming.refresh import read_table


def counted(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_overstatement_adds_up(spark, odd_dir):
    found = {r["store_name"]: r for r in reports.sales_overstatement_by_store(spark, odd_dir).collect()}
    fact = dict(common.fact_orders(spark, odd_dir).groupBy("store_name").agg(F.sum("order_amount")).collect())
    lines = cleaning.project_orders(common.raw_orders(spark, odd_dir), ["UpdateDate", "IUD"]).filter("quantity > 0 AND order_amount >= 0 AND order_id IS NOT NULL").collect()
    clean, last = Counter(), {}
    for r in lines:
        clean[r["store_name"]] += r["order_amount"]
        rank = (r["UpdateDate"] is not None, r["UpdateDate"] or "", r["IUD"] == "U", r["order_amount"], r["store_name"] is not None, (r["store_name"] or "").encode())
        if r["order_id"] not in last or rank > last[r["order_id"]][0]:
            last[r["order_id"]] = rank, r["store_name"], r["order_amount"]
    assert found.keys() == clean.keys() and sum(r["current_lines"] for r in found.values()) == len(last)
    for store, row in found.items():
        current = [amount for _, name, amount in last.values() if name == store]
        assert tuple(row)[1:] == (fact[store], len(current), sum(current), clean[store] - sum(current), fact[store] - clean[store])


def test_generator_ignores_the_order_of_its_input(spark, odd_dir):
    customers, products = common.raw_customers(spark, odd_dir), common.raw_products(spark, odd_dir)
    args = 3000, 5, datetime(2026, 4, 1)
    one = counted(generator.generate_orders(customers, products, *args), "*")
    mixed = generator.generate_orders(customers.orderBy(F.desc("email")).repartition(5), products.orderBy(F.desc("title")).repartition(4), *args)
    assert one == counted(mixed, "*")
    found = generation.generator_repeatability(spark, odd_dir)
    assert found.count() == common.raw_orders(spark, odd_dir).count() and {r[0] for r in found.select("runs").distinct().collect()} == {2}


def test_app_orders_join_the_facts_once(spark, odd_dir, scratch):
    orders = common.load(spark, odd_dir, "app_orders")
    customers, products = common.customers_silver(spark, odd_dir), common.products_silver(spark, odd_dir)
    common.fact_orders(spark, odd_dir).limit(50).withColumn("_batch_id", F.lit(3).cast("long")).write.parquet(f"{scratch}/fact/_epoch=0")
    some = orders.filter("order_id < 'APP-0000000100'")
    assert [load_app_facts(df, customers, products, f"{scratch}/fact") for df in (some, some, orders, orders)] == [True, False, True, False]
    email, item = counted(customers, "email"), counted(products, "item")
    expected = Counter()
    for r in orders.collect():
        if r["order_id"] and (r["quantity"] or 0) > 0 and r["order_amount"] is not None and r["order_amount"] >= 0:
            times = (email[r["email"].lower(),] if r["email"] else 0) or 1, (item[r["item"],] if r["item"] else 0) or 1
            expected[r["order_id"]] += times[0] * times[1]
    table = read_table(spark, f"{scratch}/fact")
    assert table.count() == 50 + expected.total()
    assert counted(table.filter("order_id LIKE 'APP%'"), "order_id") == Counter({(k,): n for k, n in expected.items()})
    assert app.fact_app_orders(spark, odd_dir).count() == expected.total()
