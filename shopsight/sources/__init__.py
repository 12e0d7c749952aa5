"""Reading raw tables and publishing results."""

from shopsight.sources.broker import (events_as_messages, publish_events, read_events,
                                      read_message_files)
from shopsight.sources.files import promote, read_csv, read_promoted_csv, write_parquet
from shopsight.sources.serving import JdbcServingTable, ParquetServingTable, ServingTable
from shopsight.sources.tables import SCHEMAS, TableSource
from shopsight.sources.workspace import run_folder, shared_root

__all__ = ["events_as_messages", "publish_events", "read_events", "read_message_files", "promote",
           "read_csv", "read_promoted_csv", "write_parquet", "JdbcServingTable",
           "ParquetServingTable", "ServingTable", "SCHEMAS", "TableSource", "run_folder",
           "shared_root"]
