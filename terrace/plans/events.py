"""App events: the raw events table, curated events and their quarantine.

The raw events table holds the rows of landed files whose name matches
``app_events_??.json``; files with other names (three digits) are never
ingested. Curation casts ``event_ts`` and keeps rows with a customer and
a valid time (rule ``valid_events_record``); the quarantine is the exact
complement and keeps the original time text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.parsing import name_matches, parse_local_timestamp
from terrace.operators import quality
from terrace.session import job_session
from terrace.sources.tables import APP_EVENTS, read_table

EVENT_FILE_GLOB = "app_events_??.json"
EVENT_FIELDS = [
    "event_id",
    "event_ts",
    "session_id",
    "customer_id",
    "event_type",
    "product_id",
    "channel",
]
# Rule of the curated events table.
EVENT_RULES = {"valid_events_record": "customer_id IS NOT NULL AND event_ts IS NOT NULL"}
CURATED_EVENTS_CLUSTERING = ["event_ts", "customer_id"]


def raw_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed app-event rows from files matching the ingest glob."""
    events = read_table(job_session(spark), base_dir, APP_EVENTS)
    return events.filter(name_matches(F.col("source_file"), EVENT_FILE_GLOB))


def type_events(raw: DataFrame, keep: tuple = ()) -> DataFrame:
    """The seven event columns, ``event_ts`` parsed; other text unchanged.

    ``keep`` names columns placed before them (lineage, message keys).
    """
    return raw.select(
        *keep,
        *[
            parse_local_timestamp(F.col(c)).alias(c) if c == "event_ts" else F.col(c)
            for c in EVENT_FIELDS
        ],
    )


def curate_events(raw: DataFrame, keep: tuple = ()) -> DataFrame:
    return quality.keep_valid(type_events(raw, keep), EVENT_RULES)


def quarantine_events(raw: DataFrame) -> DataFrame:
    typed = type_events(raw, keep=(F.col("event_ts").alias("raw_event_ts"),))
    bad = quality.quarantine(typed, EVENT_RULES, with_failed_rules=False)
    return bad.select(*EVENT_FIELDS, "raw_event_ts")


def curated_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated events: typed, with a customer and a valid event time."""
    return curate_events(raw_events(spark, base_dir))


def quarantined_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw events failing the curated-events rule, with the original time text."""
    return quarantine_events(raw_events(spark, base_dir))


def duplicate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events delivered more than once: copies, distinct files, first and last arrival.

    The distinct count of files is planned by Spark as two partial
    aggregations (by event and file, then by event), so one heavily
    redelivered event does not concentrate rows in one task.
    """
    raw = raw_events(spark, base_dir)
    return (
        raw.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("copies") >= 2)
    )


def daily_active_customers(events: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Per event date and channel: exact event count, approximate distinct customers.

    The sketches merge map-side, so a hot customer or channel adds no skew.
    They list small groups outright, which makes those exact up to rounding;
    the relative standard error of large ones is under 1%.
    """
    customers = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log2_registers))
    return events.groupBy(F.to_date("event_ts").alias("event_date"), "channel").agg(
        F.count(F.lit(1)).alias("events"),
        customers.cast("double").alias("approx_customers"),
    )


def daily_active_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_active_customers(curated_events(spark, base_dir))


def clustered_curated_events(spark: SparkSession, base_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Curated events written in ranges of (event_ts, customer_id), read back from the written table.

    Each file then covers a narrow range of event times, so a filter on an
    event-time range reads few files (Parquet min/max statistics).
    """
    from terrace.session import new_workspace
    from terrace.streaming.incremental import write_clustered

    target = f"{new_workspace(spark, 'clustered-events')}/events_curated"
    return write_clustered(curated_events(spark, base_dir), target, CURATED_EVENTS_CLUSTERING, rows_per_file)
