"""Serving tables: the tables dashboards read, replaced whole on each refresh."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from shopsight.sources.files import newest_complete


class ServingTable:
    """A table that a job replaces whole."""

    def replace(self, df: DataFrame) -> None:
        raise NotImplementedError

    def read(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError


class ParquetServingTable(ServingTable):
    """A serving table kept as Parquet, one folder for each version under ``path``.

    Readers take the version that was completed last, so while the table is being
    replaced they see the old one.  Of the versions that this object wrote itself,
    the last two stay, the older one for those still reading it.
    """

    def __init__(self, path: str):
        self.path = path
        self._own: list[str] = []

    def replace(self, df: DataFrame) -> None:
        spark = df.sparkSession
        self._own.append(f"{self.path}/version-{time.time_ns():020d}-{uuid.uuid4().hex}")
        df.write.parquet(self._own[-1])
        while len(self._own) > 2:
            old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._own.pop(0))
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(newest_complete(spark, f"{self.path}/version-*") or self.path)


class JdbcServingTable(ServingTable):
    """A serving table in a relational database, reached through JDBC.

    ``replace`` truncates and refills the table when it exists (keeping the
    database's column types and grants), else creates it.  Vectors cannot be
    stored; reduce them to scalars first.  The JDBC driver jar must be on the
    cluster's class path.
    """

    def __init__(self, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10_000, num_partitions: int | None = None):
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.num_partitions = num_partitions

    def replace(self, df: DataFrame) -> None:
        if self.num_partitions:
            df = df.coalesce(self.num_partitions)
        (df.write.mode("overwrite")
           .option("truncate", "true")
           .option("batchsize", str(self.batch_size))
           .jdbc(self.url, self.table, properties=self.properties))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)
