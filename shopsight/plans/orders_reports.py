"""Reports over curated orders.

Every report starts from :func:`curate_orders` over the raw extract, so each
one counts exactly the rows the curated table holds.  Aggregations are
partial-then-final (map-side combine), so the warehouse that holds a large
share of the rows costs one partial row per task; windows only ever run over
per-day or per-group aggregates, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.functions.parsing import to_int, trim_spaces
from shopsight.functions.timeparts import month_start
from shopsight.operators.quantiles import approx_quantiles
from shopsight.plans.supply_chain import (CURATED_ORDERS_SQL, ORDER_KEYS, _keys_present,
                                          curate_orders)
from shopsight.sources.tables import TableSource

ORDER_STATUSES = ("PENDING", "SHIPPED", "DELIVERED", "DELAYED", "CANCELLED")


def _curated(spark: SparkSession, source_dir: str) -> DataFrame:
    return curate_orders(TableSource(spark, source_dir).orders_raw())


def orders_distinct(curated: DataFrame) -> DataFrame:
    """Curated orders with exact repeats removed (NULLs compare equal)."""
    return curated.distinct()


def order_versions(curated: DataFrame) -> DataFrame:
    """Order ids sent more than once with differing content.

    Rows are first collapsed to distinct versions with their multiplicity, so
    an id with many exact repeats costs one row per version downstream.
    """
    versions = curated.groupBy(*curated.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("order_id")
                    .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"),
                         F.array_sort(F.collect_set("status")).alias("statuses"))
                    .where(F.col("versions") > 1)
                    .select("order_id", "rows", "versions", "statuses"))


def date_anomaly_report(curated: DataFrame) -> DataFrame:
    """Curated orders whose dates, day counts and status contradict each other.

    A flag whose inputs include NULL is false.
    """
    false = F.lit(False)
    before = F.coalesce(F.col("delivery_date") < F.col("order_date"), false)
    mismatch = F.coalesce(
        F.abs(F.datediff("delivery_date", "order_date").cast("long") - F.col("delivery_time_days")) > 1, false)
    conflict = (F.coalesce((F.col("status") == "DELAYED") & (F.col("delivery_status") == "On-Time"), false)
                | (F.coalesce(F.col("status") == "DELIVERED", false) & F.col("delivery_date").isNull()))
    return (curated.select("order_id", "warehouse", "order_date", "delivery_date",
                           "delivery_time_days", "status", before.alias("before_order"),
                           mismatch.alias("days_mismatch"), conflict.alias("status_conflict"))
                   .where(F.col("before_order") | F.col("days_mismatch") | F.col("status_conflict")))


def _performance(curated: DataFrame, keys) -> DataFrame:
    delayed = F.count_if(F.col("delivery_status") == "Delayed")
    return curated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), delayed.alias("delayed"),
        (delayed / F.count(F.lit(1))).alias("delayed_share"),
        F.avg("delivery_time_days").alias("avg_days"),
        F.sum(F.col("order_qty").cast("long")).alias("total_qty"))


def delayed_share_by_warehouse(curated: DataFrame) -> DataFrame:
    """Per warehouse: orders, delayed orders and share, mean days, total quantity."""
    return _performance(curated, ["warehouse"]).select(
        "warehouse", "orders", "delayed", "delayed_share", "avg_days", "total_qty")


def delivery_performance_by_region_month(curated: DataFrame) -> DataFrame:
    """Per region and month of order: orders, delayed orders and share, mean days."""
    with_month = curated.withColumn("month", month_start("order_date"))
    return _performance(with_month, ["region", "month"]).select(
        "region", "month", "orders", "delayed", "delayed_share", "avg_days")


def delivery_days_quantiles_approx(raw: DataFrame) -> DataFrame:
    """Approximate p50/p90/p99 of readable delivery days per warehouse.

    Unknown day counts are left out rather than counted as 0.
    """
    kept = raw.where(_keys_present(ORDER_KEYS)).select(
        trim_spaces("warehouse").alias("warehouse"), to_int("delivery_time_days").alias("days"))
    return approx_quantiles(kept, ["warehouse"], "days", [0.5, 0.9, 0.99], ["p50", "p90", "p99"],
                            "days_count", cast="int")


def order_quantity_rollup(curated: DataFrame) -> DataFrame:
    """Quantity and order count by region, warehouse and product with subtotals.

    ``level`` 0 is the full key, 1 drops product, 2 keeps region only, 3 is
    the grand total.  One ``ROLLUP`` aggregation computes every level from a
    single scan.
    """
    agg = curated.rollup("region", "warehouse", "product").agg(
        F.sum(F.col("order_qty").cast("long")).alias("quantity"),
        F.count(F.lit(1)).alias("orders"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
              .when(F.col("_gid") == 3, 2).otherwise(3)).cast("int")
    return agg.select(level.alias("level"), "region", "warehouse", "product", "quantity", "orders")


def region_status_pivot(curated: DataFrame) -> DataFrame:
    """Order counts per region, one column per order status plus ``other_status``."""
    aggs = [F.count_if(F.col("status") == s).alias(s.lower()) for s in ORDER_STATUSES]
    other = F.count_if(F.col("status").isNull() | ~F.col("status").isin(*ORDER_STATUSES))
    return curated.groupBy("region").agg(*aggs, other.alias("other_status"))


def top_products_by_region(curated: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most-ordered products (by total quantity) in each region.

    Ties go to the smaller product name.  The ranking window runs over the
    (region, product) aggregate, so a region holds one row per product.
    """
    agg = (curated.where(F.col("product").isNotNull())
                  .groupBy("region", "product")
                  .agg(F.sum(F.col("order_qty").cast("long")).alias("quantity")))
    w = Window.partitionBy("region").orderBy(F.col("quantity").desc(), F.col("product").asc())
    return (agg.withColumn("rank", F.row_number().over(w).cast("int"))
               .where(F.col("rank") <= n)
               .select("region", "rank", "product", "quantity"))


def daily_quantity(curated: DataFrame, keys) -> DataFrame:
    return (curated.where(F.col("order_date").isNotNull())
                   .groupBy(*keys, "order_date")
                   .agg(F.sum(F.col("order_qty").cast("long")).alias("quantity")))


def daily_quantity_running_total(curated: DataFrame) -> DataFrame:
    """Daily ordered quantity per warehouse with its running total."""
    daily = daily_quantity(curated, ["warehouse"])
    w = (Window.partitionBy("warehouse").orderBy("order_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_quantity", F.sum("quantity").over(w)).select(
        "warehouse", "order_date", "quantity", "running_quantity")


def demand_7day_moving(curated: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day ordered quantity per warehouse and product."""
    daily = daily_quantity(curated.where(F.col("product").isNotNull()), ["warehouse", "product"])
    day = F.unix_date("order_date")
    w = Window.partitionBy("warehouse", "product").orderBy(day).rangeBetween(-6, 0)
    return daily.withColumn("quantity_7d", F.sum("quantity").over(w)).select(
        "warehouse", "product", "order_date", "quantity", "quantity_7d")


def distinct_products_per_warehouse_approx(curated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products and exact orders per warehouse and month.

    ``approx_count_distinct`` is a HyperLogLog++ sketch, merged across tasks,
    so the memory per group is fixed however many products a group has.
    """
    return (curated.withColumn("month", month_start("order_date"))
                   .groupBy("warehouse", "month")
                   .agg(F.approx_count_distinct("product", rsd).alias("products"),
                        F.count(F.lit(1)).alias("orders")))


# ---------------------------------------------------------------- jobs

def run_orders_distinct(spark, source_dir):
    return orders_distinct(_curated(spark, source_dir))


def run_order_versions(spark, source_dir):
    return order_versions(_curated(spark, source_dir))


def run_date_anomaly_report(spark, source_dir):
    return date_anomaly_report(_curated(spark, source_dir))


def run_delayed_share_by_warehouse(spark, source_dir):
    return delayed_share_by_warehouse(_curated(spark, source_dir))


def run_delivery_performance_by_region_month(spark, source_dir):
    return delivery_performance_by_region_month(_curated(spark, source_dir))


def run_delivery_days_quantiles_approx(spark, source_dir):
    return delivery_days_quantiles_approx(TableSource(spark, source_dir).orders_raw())


def run_order_quantity_rollup(spark, source_dir):
    return order_quantity_rollup(_curated(spark, source_dir))


def run_region_status_pivot(spark, source_dir):
    return region_status_pivot(_curated(spark, source_dir))


def run_top_products_by_region(spark, source_dir):
    return top_products_by_region(_curated(spark, source_dir))


def run_daily_quantity_running_total(spark, source_dir):
    return daily_quantity_running_total(_curated(spark, source_dir))


def run_demand_7day_moving(spark, source_dir):
    return demand_7day_moving(_curated(spark, source_dir))


def run_distinct_products_per_warehouse_approx(spark, source_dir):
    return distinct_products_per_warehouse_approx(_curated(spark, source_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CURATED = f"WITH curated AS ({CURATED_ORDERS_SQL})\n"

ORDERS_DISTINCT_SQL = _CURATED + "SELECT DISTINCT * FROM curated"

DELAYED_SHARE_BY_WAREHOUSE_SQL = _CURATED + """SELECT warehouse, count(*) AS orders,
  count(*) FILTER (WHERE delivery_status = 'Delayed') AS delayed,
  (count(*) FILTER (WHERE delivery_status = 'Delayed')) / count(*) AS delayed_share,
  avg(delivery_time_days) AS avg_days, CAST(sum(order_qty) AS BIGINT) AS total_qty
FROM curated GROUP BY warehouse"""

DELIVERY_PERFORMANCE_BY_REGION_MONTH_SQL = _CURATED + """SELECT region,
  CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
  count(*) FILTER (WHERE delivery_status = 'Delayed') AS delayed,
  (count(*) FILTER (WHERE delivery_status = 'Delayed')) / count(*) AS delayed_share,
  avg(delivery_time_days) AS avg_days
FROM curated GROUP BY ALL"""

ORDER_QUANTITY_ROLLUP_SQL = _CURATED + """SELECT
  CAST(CASE GROUPING(region, warehouse, product) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
  region, warehouse, product, CAST(sum(order_qty) AS BIGINT) AS quantity, count(*) AS orders
FROM curated GROUP BY ROLLUP (region, warehouse, product)"""

REGION_STATUS_PIVOT_SQL = _CURATED + """SELECT region,
  count(*) FILTER (WHERE status = 'PENDING') AS pending,
  count(*) FILTER (WHERE status = 'SHIPPED') AS shipped,
  count(*) FILTER (WHERE status = 'DELIVERED') AS delivered,
  count(*) FILTER (WHERE status = 'DELAYED') AS delayed,
  count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('PENDING', 'SHIPPED', 'DELIVERED', 'DELAYED', 'CANCELLED')) AS other_status
FROM curated GROUP BY region"""

DAILY_QUANTITY_RUNNING_TOTAL_SQL = _CURATED + """SELECT warehouse, order_date, quantity,
  CAST(sum(quantity) OVER (PARTITION BY warehouse ORDER BY order_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_quantity
FROM (SELECT warehouse, order_date, CAST(sum(order_qty) AS BIGINT) AS quantity
      FROM curated WHERE order_date IS NOT NULL GROUP BY ALL)"""

DEMAND_7DAY_MOVING_SQL = _CURATED + """SELECT warehouse, product, order_date, quantity,
  CAST(sum(quantity) OVER (PARTITION BY warehouse, product ORDER BY order_date
                           RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS quantity_7d
FROM (SELECT warehouse, product, order_date, CAST(sum(order_qty) AS BIGINT) AS quantity
      FROM curated WHERE order_date IS NOT NULL AND product IS NOT NULL GROUP BY ALL)"""

DATE_ANOMALY_REPORT_SQL = _CURATED + """SELECT * FROM (
  SELECT order_id, warehouse, order_date, delivery_date, delivery_time_days, status,
    coalesce(delivery_date < order_date, false) AS before_order,
    coalesce(abs(datediff('day', order_date, delivery_date) - delivery_time_days) > 1, false) AS days_mismatch,
    coalesce(status = 'DELAYED' AND delivery_status = 'On-Time', false)
      OR (coalesce(status = 'DELIVERED', false) AND delivery_date IS NULL) AS status_conflict
  FROM curated) WHERE before_order OR days_mismatch OR status_conflict"""

TOP_PRODUCTS_BY_REGION_SQL = _CURATED + """SELECT region, rank, product, quantity FROM (
  SELECT region, product, quantity,
         CAST(row_number() OVER (PARTITION BY region ORDER BY quantity DESC, product) AS INTEGER) AS rank
  FROM (SELECT region, product, CAST(sum(order_qty) AS BIGINT) AS quantity
        FROM curated WHERE product IS NOT NULL GROUP BY region, product))
WHERE rank <= 3"""

ORDER_VERSIONS_SQL = _CURATED + """SELECT order_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions,
  coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), []) AS statuses
FROM (SELECT order_id, warehouse, region, product, order_qty, order_date, delivery_date,
             delivery_time_days, status, delivery_status, count(*) AS n FROM curated GROUP BY ALL)
GROUP BY order_id HAVING count(*) > 1"""
