"""The field conditions job: telemetry and forecasts kept up to date as one mart.

Each run takes what is new, in stages that only start once the one before
has succeeded:

1. Broker messages are appended to ``sensor_raw``.
2. New raw rows go to ``sensor_curated`` or ``sensor_quarantine``, and the
   failures of each rule are counted.
3. ``sensor_firsts`` remembers the first arrival of every reading, so a
   message sent again adds nothing, even if the copy overtook the original.
4. New forecasts are appended to ``weather_curated``.
5. ``field_conditions`` is recomputed for the fields and days that either
   side has touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.parsing import parse_local_timestamp
from terrace.operators import quality
from terrace.plans import catalog, marts
from terrace.session import job_session, new_workspace
from terrace.sources.tables import SENSOR_MESSAGES, WEATHER_FORECASTS, stream_table, table_path
from terrace.streaming import keyed
from terrace.streaming.derived import MATERIALIZED_VIEW, STREAMING_TABLE, await_all, exists, stream_of, write_part
from terrace.streaming.ingest import Flow, MessageSource, ingest
from terrace.streaming.sinks import BATCH, Lakehouse, Partitioning, Sink, batch_stream, register_view

TOPIC = "field-sensors-json"
READING = (
    "reading_id bigint, device_id string, field_id string, customer_id string, event_ts string, "
    "temperature_c double, humidity_pct double, soil_ph double, battery_pct int"
)
RAW, CURATED, QUARANTINE = "sensor_raw", "sensor_curated", "sensor_quarantine"
FIRSTS, METRICS, WEATHER, TOUCHED, MART = "sensor_firsts", "sensor_rule_metrics", "weather_curated", "fields_touched", "field_conditions"


def _update_sensors(spark: SparkSession, house: Lakehouse) -> None:
    """Curate or quarantine new readings and remember which message brought each reading first."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = catalog.type_sensor_readings(
            batch.withColumns({"event_ts": parse_local_timestamp(F.col("event_ts")), "received_at": F.col("_timestamp")})
        )
        arrived = F.struct("_timestamp", "_partition", "_offset").alias("arrived")
        keyed_rows = batch.select("*", arrived).withColumn("event_ts", parse_local_timestamp(F.col("event_ts")))
        write_part(quality.keep_valid(typed, catalog.SENSOR_RULES), house.table_path(CURATED), batch_id, catalog.SENSOR_CLUSTERING)
        write_part(quality.quarantine(typed, catalog.SENSOR_RULES), house.table_path(QUARANTINE), batch_id)
        write_part(quality.rule_counts(typed, "sensors", catalog.SENSOR_RULES), house.table_path(METRICS), batch_id)
        _remember_firsts(spark, house, quality.keep_valid(keyed_rows, catalog.SENSOR_RULES), batch_id)

    await_all([batch_stream(stream_of(spark, house, RAW), house, CURATED, handle)])
    register_view(spark, house, CURATED, STREAMING_TABLE)
    register_view(spark, house, QUARANTINE, STREAMING_TABLE)


def _remember_firsts(spark: SparkSession, house: Lakehouse, curated: DataFrame, batch_id: int) -> None:
    """Update the first arrivals and name the fields and days whose readings may have changed."""
    # A reading without an id is known by its message.
    known_by = F.coalesce(F.col("reading_id").cast("string"), F.format_string("message %s-%s", "_partition", "_offset"))
    new = curated.select(
        known_by.alias("reading"), "arrived", "field_id", F.to_date("event_ts").alias("day"), "event_ts", "temperature_c", "humidity_pct", "soil_ph"
    )
    path, readings = house.table_path(FIRSTS), new.select("reading").distinct()
    rows = new
    if batch_id and exists(spark, path):
        rows = new.unionByName(keyed.matching(keyed.current(spark, path, "reading", before=batch_id), "reading", readings))
    first = F.min_by(F.struct(*[name for name in new.columns if name != "reading"]), "arrived").alias("first")
    keyed.replace(spark, path, "reading", readings, rows.groupBy("reading").agg(first).select("reading", "first.*"), batch_id)
    write_part(rows.select("field_id", "day").distinct(), f"{house.table_path(TOUCHED)}/source=sensors", batch_id)


def _update_weather(spark: SparkSession, house: Lakehouse, forecasts: DataFrame) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_part(catalog.type_forecasts(batch), house.table_path(WEATHER), batch_id, catalog.WEATHER_CLUSTERING)
        touched = catalog.type_forecasts(batch).select("field_id", F.to_date("forecast_ts").alias("day")).distinct()
        write_part(touched, f"{house.table_path(TOUCHED)}/source=weather", batch_id)

    await_all([batch_stream(forecasts, house, WEATHER, handle)])
    register_view(spark, house, WEATHER, STREAMING_TABLE)


def _refresh_mart(spark: SparkSession, house: Lakehouse) -> None:
    """Recompute the mart for the fields and days touched since the last refresh."""
    group = F.struct("field_id", "day")
    touched = spark.readStream.schema(f"field_id string, day date, source string, {BATCH} bigint").parquet(house.table_path(TOUCHED))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        groups = batch.select(group.alias("field_day")).distinct()
        readings = keyed.current(spark, house.table_path(FIRSTS), "reading").withColumn("field_day", group)
        forecasts = spark.read.parquet(house.table_path(WEATHER)).withColumn("field_day", F.struct("field_id", F.to_date("forecast_ts").alias("day")))
        mart = marts.field_conditions_of(keyed.matching(readings, "field_day", groups), keyed.matching(forecasts, "field_day", groups))
        keyed.replace(spark, house.table_path(MART), "field_day", groups, mart.withColumn("field_day", group), batch_id)

    await_all([batch_stream(touched, house, MART, refresh)])
    register_view(spark, house, MART, MATERIALIZED_VIEW, keyed.current_sql(house.table_path(MART), "field_day"))


def run(spark: SparkSession, house: Lakehouse, messages: MessageSource, forecasts: DataFrame) -> DataFrame:
    """One run of the job; returns the mart. A failed stage raises, and the next run goes on from it.

    ``forecasts`` is a stream of forecast fetches. A run without new input
    changes nothing.
    """
    ingest(spark, house, [Flow(messages, Sink(RAW, partition=Partitioning("year_month")))])
    _update_sensors(spark, house)
    _update_weather(spark, house, forecasts)
    _refresh_mart(spark, house)
    return mart(spark, house)


def mart(spark: SparkSession, house: Lakehouse) -> DataFrame:
    return keyed.current(spark, house.table_path(MART), "field_day").drop("field_day")


def field_conditions_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field conditions from all landed sensor messages and weather forecasts."""
    root = new_workspace(job_session(spark), "field-conditions")
    messages = MessageSource("json", READING, topic=TOPIC, table=table_path(base_dir, SENSOR_MESSAGES))
    return run(spark, Lakehouse(f"{root}/tables", f"{root}/meta", schema="fields"), messages, stream_table(spark, base_dir, WEATHER_FORECASTS))
