"""Order and inventory reports with no exact SQL form: approximate and windowed ones."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest

import brute
from compare import assert_same_bag, duckdb_rows, spark_rows
from shopsight.plans import inventory_reports, orders_reports, supply_chain
from shopsight.sources.tables import TableSource


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _curated_orders(folder):
    _, rows = duckdb_rows(supply_chain.CURATED_ORDERS_SQL, folder)
    return rows


def _rank_ok(values, got, q):
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_delivery_days_quantiles(spark, folder):
    groups = defaultdict(list)
    for r in brute.read_rows(folder, "orders_raw"):
        if r["order_id"] is None or r["warehouse"] is None or r["region"] is None:
            continue
        v = brute.to_int(r["delivery_time_days"])
        if v is not None:
            groups[r["warehouse"].strip(" ")].append(v)
    got = {r["warehouse"]: r for r in orders_reports.run_delivery_days_quantiles_approx(spark, folder).collect()}
    assert set(got) == set(groups)
    for w, vals in groups.items():
        assert got[w]["days_count"] == len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, got[w][name], q), (w, name)


def test_transport_cost_quantiles(spark, folder):
    cost = inventory_reports.to_double("transport_cost", allow_special=True)
    current = inventory_reports.inventory_current(
        TableSource(spark, folder).inventory_raw(), {"cost_known": cost.isNotNull() & ~inventory_reports.F.isnan(cost)})
    groups = defaultdict(list)
    for r in current.collect():
        if r["cost_known"]:
            groups[r["supplier"]].append(r["transport_cost"])
    got = {r["supplier"]: r for r in inventory_reports.run_transport_cost_quantiles_approx(spark, folder).collect()}
    assert set(got) == set(groups)
    for s, vals in groups.items():
        assert got[s]["cost_count"] == len(vals)
        assert _rank_ok(vals, got[s]["p50_cost"], 0.5) and _rank_ok(vals, got[s]["p95_cost"], 0.95)


def test_distinct_products_approx(spark, folder):
    exact = defaultdict(set)
    orders = Counter()
    for r in _curated_orders(folder):
        key = (r[1], r[5].replace(day=1) if r[5] else None)
        orders[key] += 1
        if r[3] is not None:
            exact[key].add(r[3])
    got = {(r["warehouse"], r["month"]): r
           for r in orders_reports.run_distinct_products_per_warehouse_approx(spark, folder).collect()}
    assert set(got) == set(orders)
    for key, n in orders.items():
        assert got[key]["orders"] == n
        true = len(exact[key])
        assert abs(got[key]["products"] - true) <= max(1, 0.05 * true)


def test_top_products_by_region(spark, folder):
    agg = Counter()
    for r in _curated_orders(folder):
        if r[3] is not None:
            agg[(r[2], r[3])] += r[4]
    by_region = defaultdict(list)
    for (region, product), q in agg.items():
        by_region[region].append((product, q))
    want = []
    for region, items in by_region.items():
        items.sort(key=lambda x: (-x[1], x[0].encode("utf-8")))
        want += [(region, i + 1, p, q) for i, (p, q) in enumerate(items[:3])]
    assert_same_bag(orders_reports.run_top_products_by_region(spark, folder), want)


def test_rollup_levels_sum_to_total(spark, folder):
    rows = orders_reports.run_order_quantity_rollup(spark, folder).collect()
    totals = Counter()
    for r in rows:
        totals[r["level"]] += r["quantity"]
    assert len({totals[level] for level in range(4)}) == 1


def _history(folder):
    _, rows = duckdb_rows(f"SELECT DISTINCT * FROM ({supply_chain.CURATED_INVENTORY_WITH_TIME_SQL}) "
                          "WHERE snapshot_time IS NOT NULL", folder)
    by_item = defaultdict(list)
    for r in rows:
        by_item[r[0]].append(r)

    def key(r):
        # snapshot_time, stock, then the other columns; NULLs first
        order = (r[9], r[3], r[1], r[2], r[4], r[5], r[6], r[7], r[8])
        return tuple((v is not None, v if v is not None else 0) for v in order)

    for rs in by_item.values():
        rs.sort(key=key)
    return by_item


def test_reorder_transitions(spark, folder):
    want = []
    for item, rs in _history(folder).items():
        for prev, cur in zip(rs, rs[1:]):
            if prev[8] != cur[8]:
                want.append((item, cur[9], cur[3], cur[4], "needs_reorder" if cur[8] == "Yes" else "recovered"))
    assert_same_bag(inventory_reports.run_inventory_reorder_transitions(spark, folder), want)


def test_stock_vs_demand(spark, folder):
    orders = _curated_orders(folder)
    as_of = max(r[5] for r in orders if r[5] is not None)
    demand = Counter()
    for r in orders:
        if r[3] is not None and r[5] is not None and as_of - dt.timedelta(days=29) <= r[5] <= as_of:
            demand[(r[1], r[3])] += r[4]
    _, current = duckdb_rows(inventory_reports.INVENTORY_CURRENT_SQL, folder)
    stock = Counter()
    for r in current:
        stock[(r[1], r[2])] += r[3]
    keys = set(stock) | set(demand)
    want = [(w, p, stock.get((w, p), 0), demand.get((w, p), 0),
             stock.get((w, p), 0) / (demand[(w, p)] / 30) if demand.get((w, p)) else None) for w, p in keys]
    assert_same_bag(inventory_reports.run_stock_vs_demand(spark, folder), want)


def test_curation_adds_no_shuffle_and_prunes(spark, folder):
    plan = supply_chain.curate_orders(TableSource(spark, folder).orders_raw())
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in text
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(warehouse), IsNotNull(region)]" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
    narrow = plan.select("warehouse", "delivery_status")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:string,warehouse:string,region:string,delivery_time_days:string>" in narrow


def test_latest_snapshot_join_is_not_on_the_item_alone(spark, folder):
    current = inventory_reports.inventory_current(TableSource(spark, folder).inventory_raw())
    text = current._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in text and "snapshot_time" in text
    assert spark_rows(current)
