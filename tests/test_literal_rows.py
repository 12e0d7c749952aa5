"""Hand-worked results on a few rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopsight.functions.events import parse_payload
from shopsight.plans import inventory_reports, orders_reports, refresh, supply_chain
from shopsight.sources.files import write_parquet
from shopsight.sources.tables import INVENTORY_RAW_SCHEMA, ORDERS_RAW_SCHEMA


def order(order_id, product="Lamp", qty="2", ordered="2025-05-01 08:00:00.000000", days="3.0", status="Shipped"):
    return (order_id, "WH-AAA-01", "Gulf Coast", product, qty, ordered, "2025-05-04 08:00:00.000000", days, status)


def test_payloads_are_one_json_object(spark):
    cases = {
        "{'satisfaction': '3'}": None, '{"satisfaction": "3"} more': None, '{"satisfaction": "3"}{"satisfaction": "3"}': None,
        '{"satisfaction": "3"}}': None, '{"a": 1},{"b": 2}': None, '["3"]': None, "null": None, "": None,
        '{"satisfaction": "3"': None, '{"satisfaction": 4.50}': "4.50", '{"satisfaction": 1.5e3}': "1.5e3",
        '{"satisfaction": "3"}]': None, '{"satisfaction": "3"}] more': None, '{"satisfaction": "3"}],[{"satisfaction": "3"}': None,
        '{"satisfaction": "3"},': None, ',{"satisfaction": "3"}': None, '{"satisfaction": "3"},{"sent_at": "3"}]': None,
        '{"x": {"satisfaction": 9}, "satisfaction": "4"}': "4", '{"satisfaction": "4", "x": {"satisfaction": 9}}': "4",
        '{"x": [{"satisfaction": 9.50}, 1], "satisfaction": 4.50, "y": {"z": {"satisfaction": 8}}}': "4.50",
        '{"x": "{[", "satisfaction": 4.0, "y": "a, satisfaction: 7"}': "4.0", '{"satisfaction": 4.0, "satisfaction": "5"}': "5",
        r'{"x": "\\\"satisfaction\": 7.0, ", "satisfaction": "4"}': "4", '{"satisfaction": {"a": 1}}': '{"a":1}',
        '{"satisfaction": NaN}': "NaN", r'{"satisfaction": "\"NaN\""}': '"NaN"', '{"satisfaction": " 3 "}': " 3 "}
    rows = spark.createDataFrame([(text,) for text in cases], "text string")
    got = rows.select("text", parse_payload(F.col("text")).alias("p")).collect()
    assert {r.text: r.p.satisfaction for r in got} == cases
    assert {r.text for r in got if r.p.parsed} == {text for text, value in cases.items() if value}


def test_merges_in_a_row_lose_nothing(spark, scratch):
    extract = lambda *rows: spark.createDataFrame(rows, ORDERS_RAW_SCHEMA)
    write_parquet(supply_chain.curate_orders(extract(order("1"), order("2"))), f"{scratch}/orders")
    refresh.publish_merged_orders(spark, scratch, extract(order("3")), "1")
    refresh.publish_merged_orders(spark, scratch, extract(order("4"), order("2", qty="7")), "2")
    last = refresh.publish_merged_orders(spark, scratch, extract(order("3", qty="9")), "3")
    assert {(r.order_id, r.order_qty) for r in spark.read.parquet(last).collect()} == {("1", 2), ("2", 7), ("3", 9), ("4", 2)}


def test_day_counts_at_the_end_of_their_range(spark):
    raw = spark.createDataFrame([order("1", days="-2147483648"), order("2")], ORDERS_RAW_SCHEMA)
    got = orders_reports.date_anomaly_report(supply_chain.curate_orders(raw)).collect()
    assert [(r.order_id, r.days_mismatch) for r in got] == [("1", True)]


def test_shortfall_beyond_an_int_is_null(spark):
    rows = [("a", "w", "p", "s", -2147483648, 10, "Yes"), ("b", "w", "p", "s", 4, 10, "Yes"), ("c", "w", "p", "s", 11, 10, "No")]
    current = spark.createDataFrame(rows, "inventory_id string, warehouse string, product string, supplier string,"
                                          " stock_level int, reorder_level int, reorder_flag string")
    got = inventory_reports.inventory_reorder_alerts(current.withColumn("snapshot_time", F.current_timestamp())).collect()
    assert {r.inventory_id: r.shortfall for r in got} == {"a": None, "b": 6}


def test_demand_counts_back_from_the_latest_order_of_all(spark):
    """An order without a product still moves the 30-day window."""
    orders = spark.createDataFrame([order("1", ordered="2025-03-01 00:00:00.000000"),
                                    order("2", product=None, ordered="2025-05-01 00:00:00.000000")], ORDERS_RAW_SCHEMA)
    stock = [("INV-1", "WH-AAA-01", "Lamp", "5.0", "1", "S", "2025-05-01 00:00:00.000000", "1.0")]
    got = inventory_reports.stock_vs_demand(orders, spark.createDataFrame(stock, INVENTORY_RAW_SCHEMA)).collect()
    assert [(r.stock, r.demand, r.days_of_cover) for r in got] == [(5, 0, None)]


def test_padding_beyond_ascii_counts(spark):
    raw = spark.createDataFrame([order("\u00a01"), order("2\u3000"), order("3")], ORDERS_RAW_SCHEMA)
    got = {r.column_name: r.padded for r in supply_chain.orders_quality_report(raw).collect()}
    assert got["order_id"] == 2
