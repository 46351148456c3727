"""The daily sales job: order changes from a broker kept up to date as one mart.

Each run takes the messages that are new, in stages that only start once the
one before has succeeded:

1. Messages are appended to ``orders_raw``, by month of ingestion.
2. New rows that fail a rule go to ``orders_quarantine``, and the failures of
   each rule are counted. ``orders_latest`` keeps the latest change of every
   order, deletes included, so a late change cannot bring an order back;
   ``orders_curated`` has one row per live order.
3. ``daily_sales_summary`` is recomputed for the days and channels that an
   order has joined, left or changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators import quality, scd
from terrace.plans import marts, orders
from terrace.streaming import keyed
from terrace.streaming.derived import MATERIALIZED_VIEW, STREAMING_TABLE, await_all, exists, stream_of, together, write_part
from terrace.streaming.ingest import Flow, MessageSource, ingest
from terrace.streaming.sinks import BATCH, Lakehouse, Partitioning, Sink, batch_stream, register_view

CHANGE = (
    "order_id string, customer_id string, order_status string, sales_channel string, order_total_eur string, "
    "item_count int, op_type string, op_ts string, sequence_num bigint, is_deleted boolean, "
    "discount_code string"
)
RAW, LATEST, CURATED, QUARANTINE = "orders_raw", "orders_latest", "orders_curated", "orders_quarantine"
METRICS, TOUCHED, MART = "orders_rule_metrics", "sales_days_touched", "daily_sales_summary"
GROUP = "day_channel"


def _group() -> Column:
    return F.struct(F.to_date("op_ts").alias("sales_date"), "sales_channel")


def _update_orders(spark: SparkSession, house: Lakehouse) -> None:
    """Judge new changes, bring their orders up to date and name the groups these were and are in."""
    latest_path, key = house.table_path(LATEST), orders.ORDER_KEY

    def handle(batch: DataFrame, batch_id: int) -> None:
        clean = orders.clean_changes(batch).withColumn(scd.DELETED, F.expr(orders.DELETE))
        changed = clean.select(key).distinct()
        before = scd.latest_changes(clean.limit(0), [key], orders.SEQUENCE, scd.DELETED, orders.HISTORY_PAYLOAD)
        if batch_id and exists(spark, latest_path):
            before = keyed.matching(keyed.current(spark, latest_path, key, before=batch_id), key, changed)
        changes = clean.select(*before.columns).unionByName(before)
        latest = scd.latest_changes(changes, [key], orders.SEQUENCE, scd.DELETED, orders.HISTORY_PAYLOAD)
        live = latest.where(~F.col(scd.DELETED)).drop(scd.DELETED, orders.SEQUENCE)
        groups = before.where(~F.col(scd.DELETED)).select(_group().alias(GROUP)).union(live.select(_group())).distinct()
        metrics = quality.rule_counts(orders.type_changes(batch), "orders", orders.ORDER_RULES)
        together(
            spark,
            lambda: write_part(orders.quarantine_changes(batch), house.table_path(QUARANTINE), batch_id),
            lambda: write_part(metrics, house.table_path(METRICS), batch_id),
            lambda: keyed.replace(spark, latest_path, key, changed, latest, batch_id),
            lambda: keyed.replace(spark, house.table_path(CURATED), key, changed, live, batch_id),
            lambda: write_part(groups, house.table_path(TOUCHED), batch_id),
        )

    await_all([batch_stream(stream_of(spark, house, RAW), house, CURATED, handle)])
    register_view(spark, house, QUARANTINE, STREAMING_TABLE)
    register_view(spark, house, CURATED, STREAMING_TABLE, keyed.current_sql(house.table_path(CURATED), key))


def _refresh_mart(spark: SparkSession, house: Lakehouse) -> None:
    """Recompute the days and channels touched since the last refresh; those left without orders vanish."""
    schema = f"{GROUP} struct<sales_date: date, sales_channel: string>, {BATCH} bigint"
    touched = spark.readStream.schema(schema).parquet(house.table_path(TOUCHED))
    path = house.table_path(MART)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        groups = batch.select(GROUP).distinct()
        current = keyed.current(spark, house.table_path(CURATED), orders.ORDER_KEY).withColumn(GROUP, _group())
        sales = marts.daily_sales_of(keyed.matching(current, GROUP, groups))
        keyed.replace(spark, path, GROUP, groups, sales.withColumn(GROUP, F.struct("sales_date", "sales_channel")), batch_id)

    await_all([batch_stream(touched, house, MART, refresh)])
    register_view(spark, house, MART, MATERIALIZED_VIEW, keyed.current_sql(path, GROUP))


def run(spark: SparkSession, house: Lakehouse, messages: MessageSource) -> DataFrame:
    """One run of the job; returns the mart.

    A failed stage raises, and the next run goes on from it. A run without
    new messages changes nothing.
    """
    ingest(spark, house, [Flow(messages, Sink(RAW, partition=Partitioning("year_month")))])
    _update_orders(spark, house)
    _refresh_mart(spark, house)
    return mart(spark, house)


def mart(spark: SparkSession, house: Lakehouse) -> DataFrame:
    return keyed.current(spark, house.table_path(MART), GROUP).drop(GROUP)
