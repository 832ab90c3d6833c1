"""Customer registrations that belong to one person.

Two customer ids are linked if they hold the same email or the same phone.  A
person is all ids that such links connect, through any number of others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.graph import components


def shared_value_links(customers: DataFrame) -> DataFrame:
    """A link from each customer id to the smallest one with the same email, and with the same phone.

    Every holder of a value gets one link, so a value that very many
    registrations share makes as many links as it has holders, not pairs.
    Values compare without surrounding spaces; missing and empty ones link nothing.
    """
    values = customers.select("customer_id", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.trim(kind).alias("value")) for kind in ("email", "phone")
    ]))).filter("value <> '' AND customer_id IS NOT NULL")
    holders = values.groupBy("kind", "value").agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("last")).filter("b <> last")
    return values.join(holders, ["kind", "value"]).select(F.col("customer_id").alias("a"), "b")


def customer_identities(customers: DataFrame) -> DataFrame:
    """Every customer id with its person: the smallest id, and the person's numbers of ids and emails."""
    members = components(shared_value_links(customers)).select(F.col("node").alias("customer_id"), F.col("component").alias("person_id"))
    ids = customers.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(F.collect_set(F.nullif(F.trim("email"), F.lit(""))).alias("emails"))
    placed = ids.join(members, "customer_id", "left").withColumn("person_id", F.coalesce("person_id", "customer_id"))
    # An email belongs to one person alone, so that distinct ones can be counted by the email itself.
    emails = placed.select("person_id", F.explode("emails").alias("email")).distinct().groupBy("person_id").agg(F.count("*").alias("emails"))
    people = placed.groupBy("person_id").agg(F.count("*").alias("registrations")).join(emails, "person_id", "left")
    return placed.drop("emails").join(people, "person_id").select(
        "customer_id", "person_id", "registrations", F.coalesce("emails", F.lit(0)).cast("long").alias("emails"))
