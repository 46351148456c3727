"""Batch and streaming reads of the landed tables.

A landing folder holds one Parquet table per dataset, ``<base>/<name>.parquet``.
Batch reads go through ``spark.read.parquet`` so column pruning and filters
reach the scan. A stream over a table reads the same files through the
file source, whether the table is one file or a folder of part files.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# Datasets of the lakehouse landing area.
APP_EVENTS = "app_events"
ORDER_CHANGES = "order_changes"
SENSOR_READINGS = "sensor_readings"
SENSOR_DEVICES = "sensor_devices"
SENSOR_MESSAGES = "sensor_messages"
WEATHER_FORECASTS = "weather_forecasts"
STOCK_SNAPSHOTS = "stock_snapshots"
PRODUCT_EXPORTS = "product_exports"
EVENT_MESSAGES = "event_messages"
LANDED_FILES = "landed_files"
ORDER_LINES = "order_lines"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, **options: str) -> DataFrame:
    """The table read as a stream, e.g. to stand for a broker or a telemetry feed."""
    return stream_parquet(spark, table_path(base_dir, name), **options)


def stream_parquet(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """A Parquet file, or a folder of them, read as a stream."""
    schema = spark.read.parquet(path).schema
    if path.endswith(".parquet"):
        # A stream takes a single file by a pattern only; this one matches a file and a folder alike.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{name}}}")
    return spark.readStream.schema(schema).options(**options).parquet(path)
