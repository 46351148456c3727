"""Field and warehouse datasets: sensors, weather, inventory and the product catalog.

Sensor readings pass four plausibility rules (anomalies go to
quarantine); weather forecasts and stock snapshots are typed as they are;
weekly full catalog exports are turned into an SCD type 2 product history
whose open versions are the current catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators import quality, scd
from terrace.session import job_session, new_workspace
from terrace.sources.tables import (
    PRODUCT_EXPORTS,
    SENSOR_READINGS,
    STOCK_SNAPSHOTS,
    WEATHER_FORECASTS,
    read_table,
)

# Plausibility rules of the curated sensor table, in reporting order.
SENSOR_RULES = {
    "valid_reading_time": "event_ts IS NOT NULL",
    "valid_temperature": "temperature_c BETWEEN -40 AND 60",
    "valid_humidity": "humidity_pct BETWEEN 0 AND 100",
    "valid_soil_ph": "soil_ph BETWEEN 3 AND 10",
}
SENSOR_CLUSTERING = ["customer_id", "event_ts"]
WEATHER_CLUSTERING = ["field_id", "forecast_ts"]
PRODUCT_ATTRIBUTES = [
    "product_name",
    "category",
    "supplier_id",
    "supplier_name",
    "unit_price_eur",
    "description",
]
EXPORT_SCHEMA = (
    "product_id string, export_date date, product_name string, category string, supplier_id string, "
    "supplier_name string, unit_price_eur decimal(10,2), description string"
)


def type_sensor_readings(raw: DataFrame) -> DataFrame:
    return raw.select(
        "reading_id",
        "device_id",
        "field_id",
        "customer_id",
        F.col("event_ts").try_cast("timestamp").alias("event_ts"),
        F.col("received_at").try_cast("timestamp").alias("received_at"),
        "temperature_c",
        "humidity_pct",
        "soil_ph",
        "battery_pct",
    )


def curated_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with a time and plausible temperature, humidity and soil pH."""
    raw = read_table(job_session(spark), base_dir, SENSOR_READINGS)
    return quality.keep_valid(type_sensor_readings(raw), SENSOR_RULES)


def quarantined_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings failing any sensor rule, with the names of the failed rules."""
    raw = read_table(job_session(spark), base_dir, SENSOR_READINGS)
    return quality.quarantine(type_sensor_readings(raw), SENSOR_RULES)


def type_forecasts(raw: DataFrame) -> DataFrame:
    return raw.select(
        "field_id",
        F.col("forecast_ts").try_cast("timestamp").alias("forecast_ts"),
        F.col("fetched_at").try_cast("timestamp").alias("fetched_at"),
        "provider",
        "temp_c",
        "humidity_pct",
        "precip_mm",
        "wind_kph",
        "conditions",
    )


def curated_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every forecast fetch, typed; repeated fetches and rows are kept."""
    return type_forecasts(read_table(job_session(spark), base_dir, WEATHER_FORECASTS))


def type_snapshots(raw: DataFrame) -> DataFrame:
    return raw.select(
        "warehouse_id",
        "product_id",
        F.col("snapshot_ts").try_cast("timestamp").alias("snapshot_ts"),
        "quantity",
        "unit",
    )


def curated_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock snapshot rows, typed; negative and NULL quantities are kept."""
    return type_snapshots(read_table(job_session(spark), base_dir, STOCK_SNAPSHOTS))


def product_history_of(exports: DataFrame) -> DataFrame:
    return scd.snapshots_to_history(exports, ["product_id"], "export_date", PRODUCT_ATTRIBUTES)


def product_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """SCD type 2 product history from the weekly full exports."""
    return product_history_of(read_table(job_session(spark), base_dir, PRODUCT_EXPORTS))


def applied_exports(spark: SparkSession, folder: str) -> list[dt.date]:
    """Dates of the exports applied to the history table in ``folder``, earliest first."""
    try:
        applied = spark.read.parquet(folder).select(F.col("applied_until").cast("date")).distinct()
    except AnalysisException:  # nothing applied yet
        return []
    return sorted(row[0] for row in applied.collect())


def history_until(spark: SparkSession, folder: str, before: dt.date | None = None) -> DataFrame | None:
    """The latest product history in ``folder``, or the latest before a date; None if there is none."""
    days = [day for day in applied_exports(spark, folder) if before is None or day < before]
    return spark.read.parquet(f"{folder}/applied_until={days[-1]}") if days else None


def apply_exports(spark: SparkSession, exports: DataFrame, folder: str) -> DataFrame:
    """Apply catalog exports to the history table in ``folder``, one at a time in date order.

    The table after each export lies in a folder named for its date. The
    first of these exports goes on from the latest table before its date, so
    applying an export again replaces what it wrote and changes nothing. An
    export that comes late must be given together with those after it, which
    are then applied again on top of it. Returns the latest table.
    """
    days = [row[0] for row in exports.select("export_date").distinct().orderBy("export_date").collect()]  # one per export
    history = history_until(spark, folder, before=days[0]) if days else None
    if history is None:
        history = product_history_of(exports.limit(0))
    for day in days:
        path = f"{folder}/applied_until={day}"
        listed = exports.where(F.col("export_date") == day)
        scd.apply_snapshot(history, listed, ["product_id"], PRODUCT_ATTRIBUTES, day).write.mode("overwrite").parquet(path)
        history = spark.read.schema(history.schema).parquet(path)
    latest = history_until(spark, folder)
    return history if latest is None else latest


def product_history_by_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product history kept as a table and brought forward export by export."""
    exports = read_table(job_session(spark), base_dir, PRODUCT_EXPORTS)
    return apply_exports(spark, exports, f"{new_workspace(spark, 'products')}/products_curated")


def current_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products listed in the latest export, with that listing's attributes."""
    return scd.current_versions(product_history(spark, base_dir))


def sensor_rule_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(dataset, rule_name, failed_rows, passed_rows) for the four sensor plausibility rules."""
    raw = read_table(job_session(spark), base_dir, SENSOR_READINGS)
    return quality.rule_counts(type_sensor_readings(raw), "sensors", SENSOR_RULES)
