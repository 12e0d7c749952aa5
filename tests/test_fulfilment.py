"""Stock given to pending orders, the reporting model, and weights of survey responses."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from compare import assert_same_bag, duckdb_rows, spark_rows
from shopsight.plans import fulfilment, star_schema, survey_weights
from shopsight.plans.refresh import run_orders_upsert_merge
from shopsight.plans.supply_chain import curate_inventory
from shopsight.plans.survey import survey_clean
from shopsight.sources.tables import TableSource
from shopsight.streaming.cart_streams import landed_events


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_allocation_of_the_tables(spark, folder):
    _, expected = duckdb_rows(fulfilment.OPEN_ORDER_ALLOCATION_SQL, folder)
    assert_same_bag(fulfilment.run_open_order_allocation(spark, folder), expected)


def test_allocation_is_oldest_first(spark):
    columns = "order_id string, warehouse string, product string, order_date date, order_qty int, status string"
    orders = spark.sql("""SELECT * FROM VALUES
        ('d', 'w', 'p', NULL, 5, 'PENDING'), ('b', 'w', 'p', DATE'2025-01-02', 4, 'PENDING'),
        ('a', 'w', 'p', DATE'2025-01-02', 3, 'PENDING'), ('c', 'w', 'p', DATE'2025-01-01', 2, 'PENDING'),
        ('c', 'w', 'p', DATE'2025-01-01', 2, 'PENDING'), ('e', 'w', 'p', DATE'2024-01-01', 9, 'SHIPPED'),
        ('f', 'w', 'p', DATE'2024-01-01', -7, 'PENDING'), ('g', 'w', NULL, DATE'2024-01-01', 1, 'PENDING'),
        ('h', 'w', 'short', DATE'2024-01-01', 1, 'PENDING'), ('i', 'x', 'p', DATE'2024-01-01', 1, 'PENDING')
        AS t(order_id, warehouse, product, order_date, order_qty, status)""").to(
            spark.createDataFrame([], columns).schema)
    stock = spark.createDataFrame([("w", "p", 5), ("w", "p", 2), ("w", "short", -3), ("w", None, 9)],
                                  "warehouse string, product string, stock_level int")
    got = {r.order_id: (r.allocated, r.missing) for r in fulfilment.open_order_allocation(orders, stock).collect()}
    assert got == {"c": (2, 0), "a": (3, 0), "b": (2, 2), "d": (0, 5), "f": (0, 0), "g": (0, 1), "h": (0, 1), "i": (0, 1)}


def folded(name):
    return " ".join(unicodedata.normalize("NFKC", name or "").split()).casefold() or None


def test_star_schema(spark, folder, scratch):
    orders = run_orders_upsert_merge(spark, folder)
    stock = curate_inventory(TableSource(spark, folder).inventory_raw())
    root = os.path.join(scratch, "model")
    members = star_schema.publish_star_schema(orders, stock, root).collect()
    expected = []
    for dimension in ("warehouse", "product"):
        rows = [Counter(r[0] for r in table.select(dimension).collect()) for table in (orders, stock)]
        spellings = defaultdict(list)
        for name in rows[0] | rows[1]:
            if folded(name):
                spellings[folded(name)].append(name)
        for names in spellings.values():
            name = min(names, key=lambda n: (-rows[0][n] - rows[1][n], n))
            expected.append((dimension, name, len(names), *(sum(r[n] for n in names) for r in rows)))
    assert Counter(expected) == Counter((m.dimension, m.name, m.spellings, m.order_rows, m.stock_rows) for m in members)
    assert len({(m.dimension, m.member_key) for m in members}) == len(members)
    called = {(m.dimension, m.member_key): folded(m.name) for m in members}
    for facts, table, own in (("order_facts", orders, "order_id"), ("stock_facts", stock, "inventory_id")):
        written = spark.read.parquet(os.path.join(root, facts)).select(own, "warehouse_key", "product_key").collect()
        assert (Counter((i, called.get(("warehouse", w)), called.get(("product", p))) for i, w, p in written)
                == Counter((i, folded(w), folded(p)) for i, w, p in table.select(own, "warehouse", "product").collect()))


def test_weights_match_the_shoppers(spark, folder):
    source = TableSource(spark, folder)
    questions = survey_weights.QUESTIONS
    people = {r[0]: tuple(r[1:]) for r in survey_clean(source.survey()).select("response_id", *questions).collect()
              if None not in r[1:]}
    labels = [{a[q].lower(): a[q] for a in people.values()} for q in range(3)]
    seen = [[known.get(" ".join((x or "").split()).lower()) for known, x in zip(labels, row)]
            for row in spark_rows(landed_events(source.cart_messages()).select(*questions))]
    seen = [row for row in seen if None not in row]
    weights = dict.fromkeys(people, 1.0)
    for _ in range(50):
        for q in range(3):
            shares, present = Counter(row[q] for row in seen), Counter()
            for i, answers in people.items():
                present[answers[q]] += weights[i]
            for i, answers in people.items():
                if weights[i]:
                    weights[i] *= shares[answers[q]] / len(seen) * len(people) / present[answers[q]]
    got = dict(spark_rows(survey_weights.survey_population_weights(source.survey(), source.cart_messages())))
    assert got == pytest.approx(weights)


def test_no_weights_without_shoppers(spark, folder):
    source = TableSource(spark, folder)
    rows = survey_weights.survey_population_weights(source.survey(), source.cart_messages().limit(0)).collect()
    assert rows and all(r.weight is None for r in rows)
    assert survey_weights.survey_population_weights(source.survey().limit(0), source.cart_messages()).collect() == []
