"""The project's raw tables and their declared schemas.

Raw extracts are read with every column as text so that nothing is lost or
guessed at read time; the curation jobs do all typing.  Parquet inputs are
read with the same column names, so Catalyst can prune columns and push
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopsight.sources.files import read_promoted_csv

ORDERS_COLUMNS = ("order_id", "warehouse", "region", "product", "order_qty", "order_date",
                  "delivery_date", "delivery_time_days", "status")
INVENTORY_COLUMNS = ("inventory_id", "warehouse", "product", "stock_level", "reorder_level",
                     "supplier", "last_updated", "transport_cost")
SURVEY_COLUMNS = ("response_id", "submitted_at", "age", "gender", "purchase_frequency",
                  "browsing_frequency", "cart_completion_frequency", "purchase_categories",
                  "personalized_recommendation_frequency", "product_search_method",
                  "customer_reviews_importance", "add_to_cart_browsing", "cart_abandonment_factors",
                  "recommendation_helpfulness", "rating_accuracy", "shopping_satisfaction",
                  "improvement_areas")


def text_schema(columns: tuple[str, ...]) -> T.StructType:
    """A schema of nullable string columns."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


ORDERS_RAW_SCHEMA = text_schema(ORDERS_COLUMNS)
INVENTORY_RAW_SCHEMA = text_schema(INVENTORY_COLUMNS)
SURVEY_SCHEMA = T.StructType([T.StructField("response_id", T.LongType())]
                             + [T.StructField(c, T.StringType()) for c in SURVEY_COLUMNS[1:]])
CART_MESSAGES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("enqueued_time", T.TimestampType()),
    T.StructField("body", T.BinaryType()),
])

ORDERS_ARRIVALS_SCHEMA = T.StructType([T.StructField("received_at", T.TimestampType()), *ORDERS_RAW_SCHEMA.fields])

SCHEMAS = {
    "orders_arrivals": ORDERS_ARRIVALS_SCHEMA,
    "orders_raw": ORDERS_RAW_SCHEMA,
    "inventory_raw": INVENTORY_RAW_SCHEMA,
    "survey_responses": SURVEY_SCHEMA,
    "cart_messages": CART_MESSAGES_SCHEMA,
}


class TableSource:
    """A folder holding one table per name: ``<root>/<name>.parquet``, or ``.csv`` with ``fmt="csv"``.

    CSV extracts have a header row and the columns of the declared schema in
    their order; each may be a file or a folder of files.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.{self.fmt}")

    def read(self, name: str) -> DataFrame:
        if self.fmt == "csv":
            return read_promoted_csv(self.spark, self.path(name), SCHEMAS[name])
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self.path(name))

    def orders_raw(self) -> DataFrame:
        return self.read("orders_raw")

    def orders_arrivals(self) -> DataFrame:
        return self.read("orders_arrivals")

    def inventory_raw(self) -> DataFrame:
        return self.read("inventory_raw")

    def survey(self) -> DataFrame:
        return self.read("survey_responses")

    def cart_messages(self) -> DataFrame:
        return self.read("cart_messages")
