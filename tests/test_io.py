"""File sources and sinks: exact copies, overwrites and sibling curated folders."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_bag, spark_rows
from shopsight.plans import refresh, supply_chain
from shopsight.sources import files
from shopsight.sources.broker import events_as_messages, publish_events
from shopsight.sources.serving import ParquetServingTable
from shopsight.sources.tables import ORDERS_RAW_SCHEMA, TableSource


def _odd_orders(spark):
    # made-up extract rows: padded, empty, spaces-only and missing values
    rows = [("ORD-1", " WH-A ", "gulf coast", "Router", "4.0", "2025-01-02 03:04:05.000001", None, "5.0", "Pending"),
            ("ORD-2", "", None, "  ", "", "2025-1-2", "02/01/2025", "", " delayed "),
            ("   ", "WH-B\t", "Plains", None, "1e2", "2025-02-30", "2025-03-01", "NaN", None),
            ("ORD-2", "", None, "  ", "", "2025-1-2", "02/01/2025", "", " delayed ")]
    return spark.createDataFrame(rows, ORDERS_RAW_SCHEMA)


def test_promotion_keeps_exact_rows_in_parquet_and_csv(spark, scratch):
    raw = _odd_orders(spark)
    for fmt in ("parquet", "csv"):
        path = os.path.join(scratch, fmt)
        files.promote(raw, path, fmt)
        files.promote(raw, path, fmt)
        back = (spark.read.parquet(path) if fmt == "parquet"
                else files.read_promoted_csv(spark, path, ORDERS_RAW_SCHEMA))
        assert_same_bag(back, spark_rows(raw))


def test_zone_promotion_job_overwrites(spark, sf0001):
    first = refresh.run_zone_promotion(spark, sf0001)
    raw = TableSource(spark, sf0001).orders_raw()
    assert_same_bag(first, spark_rows(raw))
    assert first.schema == raw.schema


def test_curated_tables_are_siblings(spark, sf0001, scratch):
    src = TableSource(spark, sf0001)
    root = os.path.join(scratch, "curated")
    inv = supply_chain.publish_curated(supply_chain.curate_inventory(src.inventory_raw()), root, "inventory")
    supply_chain.publish_curated(supply_chain.curate_orders(src.orders_raw()), root, "orders",
                                 ParquetServingTable(os.path.join(scratch, "serving", "orders")))
    supply_chain.publish_curated(supply_chain.curate_orders(src.orders_raw()), root, "orders")
    assert spark.read.parquet(inv).count() == supply_chain.curate_inventory(src.inventory_raw()).count()
    assert ParquetServingTable(os.path.join(scratch, "serving", "orders")).read(spark).count() > 0


def test_read_csv_all_text(spark, scratch):
    path = os.path.join(scratch, "extract.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("order_id,warehouse,region,product,order_qty,order_date,delivery_date,delivery_time_days,status\n")
        f.write('ORD-1, WH-A ,,Router,4,2025-01-02 03:04:05.000001,,5.0,Pending\n')
        f.write("ORD-2,WH-B\n")
    df = files.read_csv(spark, path, ORDERS_RAW_SCHEMA)
    rows = spark_rows(df)
    assert rows[0][1] == " WH-A "
    assert rows[0][2] is None and rows[1][2] is None
    assert all(f.dataType.simpleString() == "string" for f in df.schema.fields)


def test_publish_events_one_message_per_row(spark, scratch):
    df = spark.createDataFrame([('{"a":1}',), ('{"a":2}',)], "value string")
    path = os.path.join(scratch, "out")
    publish_events(df, "text", path=path, mode="overwrite")
    assert sorted(r[0] for r in spark.read.text(path).collect()) == ['{"a":1}', '{"a":2}']
    msgs = events_as_messages(df).collect()
    assert len({m["seq"] for m in msgs}) == 2 and msgs[0]["body"] in (b'{"a":1}', b'{"a":2}')


def test_daily_refresh_writes_every_table(spark, sf0001):
    rows = {r["table"]: r["rows"] for r in refresh.run_daily_batch_refresh(spark, sf0001).collect()}
    src = TableSource(spark, sf0001)
    assert rows["curated/orders"] == supply_chain.curate_orders(src.orders_raw()).count()
    assert rows["processed/orders_raw"] == src.orders_raw().count()
    assert rows["serving/recommendation_effectiveness"] <= 3
    assert rows["serving/customer_segments"] > 0


def test_padded_header_is_reachable_and_renamed(spark, scratch):
    path = os.path.join(scratch, "survey.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Recommendation_Helpfulness,Rating_Accuracy \nYes,4\n")
    df = files.read_csv(spark, path, infer=True)
    assert df.select("`Rating_Accuracy `").first()[0] == 4
    assert files.strip_header_names(df).columns == ["Recommendation_Helpfulness", "Rating_Accuracy"]


def test_console_sink_prints_counts(spark, data_root, scratch):
    from shopsight.sources.broker import read_message_files
    from shopsight.streaming.cart_streams import reason_count_result
    from shopsight.streaming.runner import start_console_query

    stream = read_message_files(spark, os.path.join(data_root, "sf0.001", "cart_messages.parquet"))
    q = start_console_query(reason_count_result(stream), os.path.join(scratch, "ck"))
    try:
        q.processAllAvailable()
        assert q.lastProgress["numInputRows"] > 0
    finally:
        q.stop()


def test_csv_extracts_keep_every_text(spark, scratch):
    texts = [" a ", "\t", '"', '""', "\\", '\\"', "a,b", "a\nb", "\r\n", "\r", "\\N", "#x", "order_id", "\u00e9\u2028", "'", "0"]
    rows = [(x, *["", None] * 4) for x in texts] + [(None,) * 9]
    path = os.path.join(scratch, "extract.csv")
    files.write_extract_csv(spark.createDataFrame(rows, ORDERS_RAW_SCHEMA).repartition(3), path)
    got = files.read_extract_csv(spark, path, ORDERS_RAW_SCHEMA).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(x, *[None] * 8) for x in [*texts, None]], key=str)


def test_a_reader_sees_one_whole_version_while_a_table_is_replaced(spark, scratch):
    table = ParquetServingTable(os.path.join(scratch, "table"))
    table.replace(spark.range(10))
    reader = table.read(spark)
    # the new version is made from the old one, and a failed one is never seen
    table.replace(reader.selectExpr("id + 100 as id"))
    assert {r.id for r in reader.collect()} == set(range(10))
    with pytest.raises(Exception):
        table.replace(spark.range(5).selectExpr("if(id = 4, raise_error('made up'), id) as id"))
    assert {r.id for r in ParquetServingTable(table.path).read(spark).collect()} == set(range(100, 110))
    for n in (1, 2, 3):
        table.replace(spark.range(n))
        assert table.read(spark).count() == n
    assert len(os.listdir(table.path)) == 2
