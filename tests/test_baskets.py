"""Products bought together, with orders split into small blocks."""

import random
from collections import Counter
from itertools import combinations

from lakeshore.plans.baskets import companions, order_products, product_pairs


def test_each_pair_of_an_order_counts_once_in_any_blocks(spark):
    draw = random.Random(3)
    orders = {k: draw.sample(range(40), draw.choice([1, 2, 5, 30])) for k in range(25)}
    baskets = spark.createDataFrame([(k, p) for k, ps in orders.items() for p in ps], "order_id long, product_id long")
    want = Counter(pair for ps in orders.values() for pair in combinations(sorted(ps), 2))
    for block in (4, 1000):
        assert {(r.low, r.high): r.orders_together for r in product_pairs(baskets, block).collect()} == want


def test_redelivered_and_repeated_items_do_not_count_again(spark):
    item = "array<struct<order_item_product_id:long>>"
    docs = spark.createDataFrame([(1, [(7,), (7,), (8,)]), (1, [(8,), (9,)]), (2, [(7,), (9,), (None,)]), (3, None), (4, [(5,)])], f"order_id long, line_items {item}")
    found = companions(order_products(docs), places=1).collect()
    assert sorted(tuple(r) for r in found) == [(7, 1, 9, 2), (8, 1, 7, 1), (9, 1, 7, 2)]
