"""Scheduled jobs run several times over input that keeps arriving."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from terrace.plans import catalog
from terrace.sources.tables import stream_parquet
from terrace.streaming import fields, stock
from terrace.streaming.ingest import MessageSource, read_raw
from terrace.streaming.sinks import Lakehouse
from tests.compare import bag

MESSAGE = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, headers array<struct<key: string, value: binary>>"


def house_at(tmp_path, name: str = "job") -> Lakehouse:
    return Lakehouse(f"{tmp_path}/{name}/tables", f"{tmp_path}/{name}/meta", schema=f"jobs_{tmp_path.name}_{name}".replace("-", "_"), landing=f"{tmp_path}/land")


def reading(offset: int, minute: int, topic: str = fields.TOPIC, **values) -> tuple:
    """A made-up message with a plausible reading."""
    body = {"reading_id": offset, "device_id": "D", "field_id": "F1", "customer_id": "C", "event_ts": "2026-01-05T10:00:00",
            "temperature_c": 20.0, "humidity_pct": 50.0, "soil_ph": 6.0, "battery_pct": 9} | values
    payload = {k: v for k, v in body.items() if v != "missing"}
    return None, json.dumps(payload).encode(), topic, 0, offset, dt.datetime(2026, 1, 6, 0, minute), 0, None


def send(spark, path: str, messages: list[tuple]) -> None:
    spark.createDataFrame(messages, MESSAGE).coalesce(1).write.mode("append").parquet(path)


def forecast(spark, path: str, field: str, day: int, temperature: float, fetched: int) -> None:
    row = (field, dt.datetime(2026, 1, day, 6), dt.datetime(2026, 1, 1, fetched), "p", temperature, 1.0, 2.0, 3.0, "dry")
    schema = "field_id string, forecast_ts timestamp, fetched_at timestamp, provider string, temp_c double, humidity_pct double, precip_mm double, wind_kph double, conditions string"
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path)


def test_field_conditions_over_several_runs(spark, tmp_path):
    house, queue, weather = house_at(tmp_path), f"{tmp_path}/messages", f"{tmp_path}/weather"
    source = MessageSource("json", fields.READING, topic=fields.TOPIC, table=queue)

    def run(session=spark) -> dict:
        rows = fields.run(session, house, source, stream_parquet(session, weather)).collect()
        assert len({(r.field_id, r.day) for r in rows}) == len(rows)
        return {(r.field_id, r.day.day): (r.sensor_readings, r.avg_temperature_c, r.forecast_temp_c) for r in rows}

    send(spark, queue, [
        reading(1, 10), reading(2, 11, temperature_c=30.0), reading(3, 12, temperature_c=999.9), reading(4, 12, topic="other"),
        reading(5, 13, reading_id="missing", field_id=None), reading(6, 13, reading_id="missing", field_id=None),
        (None, b'{"reading_id": 7, "fie', fields.TOPIC, 0, 7, dt.datetime(2026, 1, 6), 0, None),
    ])
    forecast(spark, weather, "F1", 5, 18.0, fetched=1)
    first = run()
    assert first == {("F1", 5): (2, 25.0, 18.0), (None, 5): (2, 20.0, None)}
    assert run() == first  # nothing new

    # A copy that the broker had stamped earlier replaces the reading, and moves it to another field.
    send(spark, queue, [reading(8, 1, reading_id=2, temperature_c=40.0, field_id="F2"), reading(9, 20, reading_id=1, temperature_c=0.0)])
    forecast(spark, weather, "F1", 5, 22.0, fetched=2)
    forecast(spark, weather, "F3", 6, 11.0, fetched=1)
    assert run(spark.newSession()) == {("F1", 5): (1, 20.0, 22.0), ("F2", 5): (1, 40.0, None), (None, 5): (2, 20.0, None), ("F3", 6): (0, None, 11.0)}

    assert read_raw(spark, house, fields.RAW).count() == 8
    kept, lost = (spark.read.parquet(house.table_path(name)) for name in (fields.CURATED, fields.QUARANTINE))
    assert (kept.count(), lost.count()) == (6, 2)
    assert {tuple(r.failed_rules) for r in lost.collect()} == {("valid_temperature",), tuple(catalog.SENSOR_RULES)}


def test_current_stock_does_not_depend_on_the_order_of_arrival(spark, tmp_path):
    exports = {
        day: spark.createDataFrame([(p, dt.date(2026, 1, day), n, "c", "s", "S", Decimal(price), None) for p, n, price in rows], catalog.EXPORT_SCHEMA)
        for day, rows in {5: [("P1", "old", 1), ("P2", "two", 2)], 12: [("P1", "new", 3)], 19: [("P1", "new", 3), ("P2", "back", 5)]}.items()
    }
    stocks = {
        "inventory_01.csv": ["warehouse_id,product_id,quantity,snapshot_ts", "W1,P1,5,2026-01-05 00:00:00", "W1,P2,n/a,2026-01-07 00:00:00", ",P1,9,2026-01-09 00:00:00"],
        "inventory_02.csv": ["quantity,unit,product_id,warehouse_id,snapshot_ts", "7,kg,P1,W1,2026-01-06 00:00:00", "8,kg,P1,W1,2026-01-06 00:00:00", "1,l,P3,W2,2026-01-06 00:00:00"],
    }
    results = []
    for name, runs in (("in_turn", [(5, "inventory_01.csv"), (12,), (19, "inventory_02.csv")]), ("backwards", [("inventory_02.csv",), (19,), (5, 12, "inventory_01.csv"), ()])):
        house = house_at(tmp_path, name)
        house.landing = f"{tmp_path}/{name}/land"
        for arrived in runs:
            for item in arrived:
                if isinstance(item, int):
                    exports[item].coalesce(1).write.parquet(f"{house.landing}/products/{item}")
                else:
                    os.makedirs(f"{house.landing}/stock", exist_ok=True)
                    with open(f"{house.landing}/stock/{item}", "w") as out:
                        out.write("\n".join(stocks[item]) + "\n")
            stock.run(spark, house, "stock/inventory_??.csv", "products/*/*.parquet")
        results.append(bag(stock.mart(spark, house).drop("snapshot_ts").collect()))
    assert results[0] == results[1] == bag([
        ("W1", "P1", 8, "kg", "new", "c", Decimal(3), Decimal(24)), ("W1", "P2", None, None, "back", "c", Decimal(5), None), ("W2", "P3", 1, "l", None, None, None, None),
    ])
    history = catalog.history_until(spark, house.table_path(stock.PRODUCTS))
    want = catalog.product_history_of(exports[5].union(exports[12]).union(exports[19]))
    assert bag(history.collect()) == bag(want.collect())


def test_the_product_history_goes_on_from_the_last_run(spark, sf001, tmp_path):
    exports = spark.read.parquet(f"{sf001}/product_exports.parquet")
    last = exports.agg(F.max("export_date")).first()[0]
    catalog.apply_exports(spark, exports.where(F.col("export_date") < last), f"{tmp_path}/history")
    for _ in range(2):
        found = catalog.apply_exports(spark, exports.where(F.col("export_date") == last), f"{tmp_path}/history")
        assert bag(found.collect()) == bag(catalog.product_history_of(exports).collect())


def change(offset: int, order: str | None, sequence: int, day: int, total: str = "10.00", kind: str = "U", channel: str | None = "web") -> tuple:
    """A made-up message with one change of an order."""
    body = {"order_id": order, "customer_id": "C", "order_status": "paid", "sales_channel": channel, "order_total_eur": total, "item_count": 2,
            "op_type": kind, "op_ts": f"2026-01-{day:02d}T10:00:00.000001", "sequence_num": sequence, "is_deleted": kind == "D"}
    return None, json.dumps({k: v for k, v in body.items() if v is not None}).encode(), "orders", 0, offset, dt.datetime(2026, 1, 6), 0, None


def test_field_conditions_of_tables_in_several_files(spark, tmp_path):
    for number in range(2):
        send(spark, f"{tmp_path}/sensor_messages.parquet", [reading(number, 10, temperature_c=20.0 + number)])
        forecast(spark, f"{tmp_path}/weather_forecasts.parquet", "F1", 5, 18.0 + number, fetched=1 + number)
    (row,) = fields.field_conditions_run(spark, str(tmp_path)).collect()
    assert (row.field_id, row.sensor_readings, row.avg_temperature_c, row.forecast_temp_c) == ("F1", 2, 20.5, 19.0)
