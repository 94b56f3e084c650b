"""Customer links, merge candidates and product pairs on small made-up rows."""

import itertools
import random
from collections import Counter

import pytest

from lakeloom.operators import analytics, identity
from lakeloom.operators.links import ResolutionDidNotConverge, smallest_reachable
from lakeloom.plans import lakehouse
from tests.comparison import spark_rows

RECORDS = "source string, source_id long, email_norm string, phone_norm string, name_norm string"


def test_long_chain_settles_in_few_rounds(spark):
    names = [f"n{i:04}" for i in range(1000)]
    random.Random(1).shuffle(names)
    chain = spark.createDataFrame(list(zip(names, names[1:])), "a string, b string")
    assert {r.label for r in smallest_reachable(chain, max_rounds=12).collect()} == {"n0000"}
    with pytest.raises(ResolutionDidNotConverge):
        smallest_reachable(chain, max_rounds=2)


def test_batches_give_the_links_of_all_records_at_once(spark, scratch):
    pick = random.Random(2)
    rows = [(pick.choice(["crm", "shop_a"]), i, pick.choice([None, f"e{pick.randrange(60)}"]), pick.choice([None, f"p{pick.randrange(60)}"]), None) for i in range(120)]
    whole = {tuple(r) for r in identity.resolve_customers(spark.createDataFrame(rows, RECORDS)).collect()}
    before = {}
    for part in (rows[:50], rows[50:90], rows[90:], rows[90:]):
        table = lakehouse.add_customers_job(spark, spark.createDataFrame(part, RECORDS), scratch).collect()
        assert all(before.get((r.source, r.source_id)) == r.previous_unified_id for r in table)
        now = {(r.source, r.source_id): r.customer_unified_id for r in table}
        # Customers may merge, never split.
        merged = {}
        assert all(merged.setdefault(old, now[record]) == now[record] for record, old in before.items())
        before = now
    assert {(*k, v) for k, v in before.items()} == whole and len({v for *_, v in whole}) < 80


def test_merge_candidates(spark):
    crm = spark.createDataFrame([(1, "Ana", "Paz", " 1234 "), (2, "Ana", "Paz", "01234"), (3, None, "Paz", "01234"), (4, "Ana", "Paz", "123456")],
                                "crm_id long, first_name string, last_name string, postal_code string")
    shop = spark.createDataFrame([(7, "01234"), (8, "1234"), (9, None)], "cust_no long, zip string")
    keys = [("crm", i) for i in (1, 2, 3, 4)] + [("shop_a", i) for i in (7, 8, 9)] + [("shop_b", 1)]
    contacts = spark.createDataFrame([(*k, "ana paz") for k in keys], "source string, source_id long, name_norm string")
    owner = {("crm", 2): "crm:1", ("shop_a", 8): "shop_a:7"}
    links = spark.createDataFrame([(*k, owner.get(k, f"{k[0]}:{k[1]}")) for k in keys], "source string, source_id long, customer_unified_id string")
    # Two records of each customer match, in all four combinations.
    assert [tuple(r) for r in identity.merge_candidates(links, contacts, crm, shop).collect()] == [("crm:1", "shop_a:7", 4)]


def test_product_pairs_equal_counting_baskets(spark):
    pick = random.Random(3)
    orders = [(f"c{pick.randrange(40)}", f"p{pick.randrange(25)}") for _ in range(400)] + [(None, "p1"), ("c1", None)]
    # One customer who bought everything, twice.
    orders += [("guest", f"p{i}") for i in range(60)] * 2
    baskets = {}
    for customer, product in orders:
        if customer and product:
            baskets.setdefault(customer, set()).add(product)
    one = Counter(p for b in baskets.values() for p in b)
    two = Counter(pair for b in baskets.values() for pair in itertools.combinations(sorted(b), 2))
    want = Counter((a, b, n, one[a], one[b], round(n * len(baskets) / (one[a] * one[b]), 6)) for (a, b), n in two.items() if n >= 3)
    table = spark.createDataFrame(orders, "customer_unified_id string, product_unified_id string")
    for split_above in (500, 7):
        assert spark_rows(analytics.product_associations(table, 3, split_above)) == want
    assert analytics.product_associations(table.where("false")).count() == 0
