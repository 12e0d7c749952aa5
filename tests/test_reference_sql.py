"""Each job against its DuckDB reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from compare import RAW_TABLES, assert_same_bag, duckdb_rows
from shopsight.plans import (cart, inventory_reports, orders_reports, order_history, recommendations, refresh,
                             segmentation, supply_chain, survey)
from shopsight.streaming import cart_streams, supply_streams

PAIRS = {
    "stock_at_order_time": (order_history.run_stock_at_order_time, order_history.STOCK_AT_ORDER_TIME_SQL),
    "order_change_history": (order_history.run_order_change_history, order_history.ORDER_CHANGE_HISTORY_SQL),
    "orders_upsert_merge": (refresh.run_orders_upsert_merge, refresh.MERGED_ORDERS_SQL),
    "curate_csv_extracts": (refresh.run_curate_csv_extracts, refresh.CSV_EXTRACT_ORDERS_SQL),
    "curate_orders": (supply_chain.run_curate_orders, supply_chain.CURATED_ORDERS_SQL),
    "curate_inventory": (supply_chain.run_curate_inventory, supply_chain.CURATED_INVENTORY_SQL),
    "orders_quarantine": (supply_chain.run_orders_quarantine, supply_chain.ORDERS_QUARANTINE_SQL),
    "inventory_quarantine": (supply_chain.run_inventory_quarantine,
                             supply_chain.INVENTORY_QUARANTINE_SQL),
    "orders_distinct": (orders_reports.run_orders_distinct, orders_reports.ORDERS_DISTINCT_SQL),
    "order_versions": (orders_reports.run_order_versions, orders_reports.ORDER_VERSIONS_SQL),
    "delayed_share_by_warehouse": (orders_reports.run_delayed_share_by_warehouse,
                                   orders_reports.DELAYED_SHARE_BY_WAREHOUSE_SQL),
    "delivery_performance_by_region_month": (
        orders_reports.run_delivery_performance_by_region_month,
        orders_reports.DELIVERY_PERFORMANCE_BY_REGION_MONTH_SQL),
    "order_quantity_rollup": (orders_reports.run_order_quantity_rollup,
                              orders_reports.ORDER_QUANTITY_ROLLUP_SQL),
    "region_status_pivot": (orders_reports.run_region_status_pivot,
                            orders_reports.REGION_STATUS_PIVOT_SQL),
    "daily_quantity_running_total": (orders_reports.run_daily_quantity_running_total,
                                     orders_reports.DAILY_QUANTITY_RUNNING_TOTAL_SQL),
    "top_products_by_region": (orders_reports.run_top_products_by_region,
                               orders_reports.TOP_PRODUCTS_BY_REGION_SQL),
    "demand_7day_moving": (orders_reports.run_demand_7day_moving,
                           orders_reports.DEMAND_7DAY_MOVING_SQL),
    "date_anomaly_report": (orders_reports.run_date_anomaly_report,
                            orders_reports.DATE_ANOMALY_REPORT_SQL),
    "inventory_current": (inventory_reports.run_inventory_current,
                          inventory_reports.INVENTORY_CURRENT_SQL),
    "inventory_reorder_alerts": (inventory_reports.run_inventory_reorder_alerts,
                                 inventory_reports.INVENTORY_REORDER_ALERTS_SQL),
    "supplier_scorecard": (inventory_reports.run_supplier_scorecard,
                           inventory_reports.SUPPLIER_SCORECARD_SQL),
    "warehouse_stock_summary": (inventory_reports.run_warehouse_stock_summary,
                                inventory_reports.WAREHOUSE_STOCK_SUMMARY_SQL),
    "stock_change_history": (inventory_reports.run_stock_change_history,
                             inventory_reports.STOCK_CHANGE_HISTORY_SQL),
    "ordered_products_without_inventory": (inventory_reports.run_ordered_products_without_inventory,
                                           inventory_reports.ORDERED_PRODUCTS_WITHOUT_INVENTORY_SQL),
    "zone_promotion": (refresh.run_zone_promotion, refresh.ZONE_PROMOTION_SQL),
    "recommendation_effectiveness": (recommendations.run_recommendation_effectiveness,
                                     recommendations.RECOMMENDATION_EFFECTIVENESS_SQL),
    "count_by_frequency": (recommendations.run_count_by_frequency,
                           recommendations.COUNT_BY_FREQUENCY_SQL),
    "recommendation_crosstab": (recommendations.run_recommendation_crosstab,
                                recommendations.RECOMMENDATION_CROSSTAB_SQL),
    "helpfulness_satisfaction_correlation": (
        recommendations.run_helpfulness_satisfaction_correlation,
        recommendations.HELPFULNESS_SATISFACTION_CORRELATION_SQL),
    "answer_distribution": (survey.run_answer_distribution, survey.ANSWER_DISTRIBUTION_SQL),
    "category_index_labels": (segmentation.run_category_index_labels,
                              segmentation.CATEGORY_INDEX_LABELS_SQL),
    "partition_hourly_volume": (cart.run_partition_hourly_volume, cart.PARTITION_HOURLY_VOLUME_SQL),
    "top_partition_keys": (cart.run_top_partition_keys, cart.TOP_PARTITION_KEYS_SQL),
    "orders_quality_report": (supply_chain.run_orders_quality_report, supply_chain.ORDERS_QUALITY_REPORT_SQL),
    "inventory_quality_report": (supply_chain.run_inventory_quality_report,
                                 supply_chain.INVENTORY_QUALITY_REPORT_SQL),
    "assign_segments_fixed_centres": (segmentation.run_assign_segments_fixed_centres,
                                      segmentation.ASSIGN_SEGMENTS_FIXED_CENTRES_SQL),
    "segment_profiles": (segmentation.run_segment_profiles, segmentation.SEGMENT_PROFILES_SQL),
    "survey_clean": (survey.run_survey_clean, survey.SURVEY_CLEAN_SQL),
    "recommendation_effectiveness_by_month": (recommendations.run_recommendation_effectiveness_by_month,
                                              recommendations.RECOMMENDATION_EFFECTIVENESS_BY_MONTH_SQL),
    "survey_validation_report": (survey.run_survey_validation_report, survey.SURVEY_VALIDATION_REPORT_SQL),
    "abandonment_by_purchase_frequency": (survey.run_abandonment_by_purchase_frequency,
                                          survey.ABANDONMENT_BY_PURCHASE_FREQUENCY_SQL),
    "inventory_reorder_transitions": (inventory_reports.run_inventory_reorder_transitions,
                                      inventory_reports.INVENTORY_REORDER_TRANSITIONS_SQL),
    "stock_vs_demand": (inventory_reports.run_stock_vs_demand, inventory_reports.STOCK_VS_DEMAND_SQL),
    "orders_stream_curate": (supply_streams.run_orders_stream_curate,
                             supply_streams.ORDERS_STREAM_CURATE_SQL),
    "inventory_stream_upsert": (supply_streams.run_inventory_stream_upsert,
                                supply_streams.INVENTORY_STREAM_UPSERT_SQL),
    "survey_replay_stream_counts": (cart_streams.run_survey_replay_stream_counts,
                                    cart_streams.SURVEY_REPLAY_STREAM_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, tables):
    import os

    job, sql = PAIRS[name]
    folder = os.path.join(data_root, tables)
    result = job(spark, folder)
    columns, expected = duckdb_rows(sql, folder)
    assert list(result.columns) == list(columns)
    assert_same_bag(result, expected)


DUCKDB_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
                "DATE": "date", "TIMESTAMP WITH TIME ZONE": "timestamp", "BOOLEAN": "boolean",
                "VARCHAR[]": "array<string>"}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_reference_sql_types_match(spark, sf0001, name):
    import os

    import duckdb

    job, sql = PAIRS[name]
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf0001, t + '.parquet')}')")
    rel = con.sql(sql)
    spark_types = [f.dataType.simpleString() for f in job(spark, sf0001).schema.fields]
    assert [DUCKDB_TYPES.get(str(t), str(t)) for t in rel.types] == spark_types
