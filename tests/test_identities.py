"""People among customer registrations, against a plain union of sets; all names and numbers are made up for the test."""

import os
import random
from collections import defaultdict

import pytest

from salesflow.jobs import common
from salesflow.plans.identities import customer_identities, shared_value_links


def people(rows):
    """The same by merging one pair after the other."""
    parent = {i: i for i, _, _ in rows if i is not None}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(list)
    for i, email, phone in rows:
        for kind, value in (("email", email), ("phone", phone)):
            if i is not None and (value or "").strip(" "):
                holders[kind, value.strip(" ")].append(i)
    for ids in holders.values():
        for i in ids[1:]:
            a, b = sorted((top(ids[0]), top(i)))
            parent[b] = a
    members, emails = defaultdict(set), defaultdict(set)
    for i in parent:
        members[top(i)].add(i)
    for (kind, value), ids in holders.items():
        if kind == "email":
            emails[top(ids[0])].add(value)
    return {(i, top(i), len(members[top(i)]), len(emails[top(i)])) for i in parent}


def test_chains_and_common_values(spark):
    rng = random.Random(1)
    rows = [(f"C{i:03}", f"mail{i // 2}@x.example", f"555{(i + 1) // 2}") for i in range(120)]  # one long chain
    rows += [(f"H{i:03}", None, " 800 ") for i in range(300)]  # one phone that very many share
    rows += [(f"R{rng.randrange(80):02}", f"m{rng.randrange(60)}@y.example", None if i % 3 else f"7{rng.randrange(90)}") for i in range(90)]
    rows += [("A", "", ""), ("B", "", "  "), ("C", "same", None), ("D", None, "same"), (None, "same", "800"), ("A", None, None)]
    rng.shuffle(rows)
    customers = spark.createDataFrame(rows, "customer_id string, email string, phone string").repartition(5)
    assert {tuple(r) for r in customer_identities(customers).collect()} == people(rows)
    assert shared_value_links(customers).count() <= 2 * len(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_given_customers(spark, data_root, folder):
    customers = common.customers_silver(spark, os.path.join(data_root, folder)).select("customer_id", "email", "phone")
    found = customer_identities(customers).collect()
    assert len(found) == len({r["customer_id"] for r in found})
    assert {tuple(r) for r in found} == people([tuple(r) for r in customers.collect()])
