"""Price history, outliers, sales reports, model changes and similar clients, against plain Python."""

import itertools
import json
import random
import re
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

from orderlake.contract import ORDER_FEED
from orderlake.operators import models, prices

DDL = ORDER_FEED.staging_ddl + ", source_file STRING"
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")


def feed(spark, rng, count=1500):
    """Made-up order lines with odd prices, folders and channels."""
    rows = []
    for i in range(count):
        price = rng.choice(["2.5", "2.50", " 2.5", "3", "3.1", "abc", "0", "-2", "25.0", "25.1", "1e3", "0.25", ".2", "2,5"])
        folder = rng.choice(["landing/2026/02/30/", "landing/x/", "archive/2026/01/01/"]) if i % 9 == 0 else \
            f"landing/2026/0{rng.randrange(1, 4)}/{rng.randrange(1, 9):02}/"
        rows.append((f"C{rng.randrange(9)}", "n", f"O{rng.randrange(300)}", f"P{rng.randrange(12)}", "d", price, "1", "1",
                     rng.choice(["web", " Web", None, "  ", "store"]), "new", None, f"{folder}f{i % 7}.csv"))
    return spark.createDataFrame(rows, DDL), [dict(zip([*ORDER_FEED.staging_columns, "source_file"], r)) for r in rows]


def value(text):
    return float(text) if NUMBER.match(text.strip(" ")) else None


def day_of(path):
    found = re.match(r"landing/(\d{4})/(\d{2})/(\d{2})/", path)
    try:
        return found and date(*map(int, found.groups()))
    except ValueError:
        return None


def test_price_history(spark):
    df, rows = feed(spark, random.Random(1))
    carried = defaultdict(Counter)
    for r in rows:
        if (value(r["product_price"]) or 0) > 0 and day_of(r["source_file"]):
            carried[r["product_id"], day_of(r["source_file"])][value(r["product_price"])] += 1
    periods = defaultdict(list)
    for (product, day), counts in sorted(carried.items()):
        price = min(counts, key=lambda p: (-counts[p], p))
        if not periods[product] or periods[product][-1][1] != price:
            periods[product].append((day, price))
    expected = {(p, day, nxt and nxt[0] - timedelta(1), price) for p, own in periods.items()
                for (day, price), nxt in zip(own, [*own[1:], None])}
    found = prices.price_history(df).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_price_outliers(spark):
    df, rows = feed(spark, random.Random(2))
    values = defaultdict(list)
    for r in rows:
        if (value(r["product_price"]) or 0) > 0:
            values[r["product_id"]].append(value(r["product_price"]))
    usual = {p: statistics.median_low(v) for p, v in values.items()}
    expected = Counter()
    for r in rows:
        v, typical = value(r["product_price"]), usual[r["product_id"]]
        if (v or 0) > 0 and (v * 1000 > round(typical * 10000) or v * 10000 < round(typical * 1000)):
            expected[r["product_id"], r["product_price"], typical] += 1
    found = {(r.product_id, r.product_price, r.typical_price): r.rows for r in prices.price_outliers(df).collect()}
    assert found == expected and ("P1", "1e3", usual["P1"]) in found and not any(k[1] == "25.0" and k[2] == 2.5 for k in found)


def test_sales_report(spark):
    df, rows = feed(spark, random.Random(3))
    groups = defaultdict(list)
    for r in rows:
        found = re.match(r"landing/(\d{4})/(\d{2})/", r["source_file"])
        month = found and "-".join(found.groups())
        channel = (r["point_of_sale_channel"] or "").strip(" ").lower() or None
        for key in (("month_channel", month, channel), ("month", month, None), ("channel", None, channel), ("all", None, None)):
            groups[key].append(r)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in prices.sales_report(df).collect()}
    assert found.keys() == groups.keys()
    for key, own in groups.items():
        orders, people, sales = found[key]
        assert (orders, people) == (len({r["order_id"] for r in own}), len({r["client_id"] for r in own}))
        assert abs(sales - sum(value(r["product_price"]) or 0 for r in own)) < 1e-6


def test_model_changes_turn_one_version_into_the_other(spark):
    df, _ = feed(spark, random.Random(4), 300)
    before, after = (models.build_models(df.where(f"source_file {side}")) for side in ("< 'landing/2026/03'", ">= 'landing/2026/02'"))
    records = lambda built: Counter((r.model, r.record) for r in models.model_records(built).collect())
    changes = models.model_changes(before, after).collect()
    of = lambda kind: Counter((r.model, r.record) for r in changes if r.change == kind)
    assert of("added") and of("removed") and not set(of("added")) & set(of("removed"))
    assert records(before) - of("removed") + of("added") == records(after)
    assert json.loads(changes[0].record).keys() <= set(ORDER_FEED.staging_columns) | {"total_orders", "total_sales", "total"}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
