"""Products ordered together, against plain Python."""

from collections import Counter, defaultdict
from itertools import permutations

import pyarrow.parquet as pq
import pytest

import brute
from conftest import data_dir
from orderlake.operators.baskets import bought_together
from orderlake.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_products_bought_together(spark, scale):
    baskets = defaultdict(set)
    for r in pq.read_table(data_dir(scale) + "/feed_rows.parquet").to_pylist():
        if all(r[c] is not None for c in brute.MANDATORY):
            baskets[r["order_id"]].add(r["product_id"])
    single = Counter(p for products in baskets.values() for p in products)
    partners = defaultdict(Counter)
    for products in baskets.values():
        for a, b in permutations(products, 2):
            partners[a][b] += 1
    expected = {(a, at): (b, n, n / single[a]) for a, found in partners.items()
                for at, (b, n) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:10], 1)}
    rows = jobs.products_bought_together(spark, data_dir(scale)).collect()
    assert len(rows) == len(expected) > 0
    assert {(r.product_id, r.position): (r.partner_id, r.orders, r.share) for r in rows} == expected


def test_ties_and_single_products(spark):
    orders = spark.createDataFrame([("1", "b"), ("1", "a"), ("1", "c"), ("1", "a"), ("2", "d")], "order_id string, product_id string")
    rows = sorted(tuple(r)[:4] for r in bought_together(orders, 1).collect())
    assert rows == [("a", 1, "b", 1), ("b", 1, "a", 1), ("c", 1, "a", 1)]
