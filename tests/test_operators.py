"""Operators on small hand-built rows, including odd ones (NULLs, ties, repeats)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from terrace.functions import avro
from terrace.functions.parsing import glob_to_regex, parse_decimal_text, parse_local_timestamp
from terrace.operators import quality, scd
from terrace.plans import catalog, journeys, orders
from terrace.sources import messages as msg

CHANGE_SCHEMA = (
    "order_id string, customer_id string, order_status string, sales_channel string, "
    "order_total_eur decimal(12,2), item_count int, op_type string, op_ts timestamp, "
    "sequence_num bigint, is_deleted boolean"
)


def change(op: str, seq: int, order: str = "O1", status: str = "paid", customer: str = "C1"):
    # Made-up order changes for the test.
    return (order, customer, status, "web", Decimal("10.00"), 1, op, dt.datetime(2026, 1, 1), seq, op == "D")


def versions(spark, rows):
    history = orders.history_of(spark.createDataFrame(rows, CHANGE_SCHEMA))
    return sorted((r["__START_AT"], r["__END_AT"]) for r in history.collect())


@pytest.mark.parametrize(
    "ops, expected",
    [
        ([("I", 1), ("U", 2)], [(1, 2), (2, None)]),
        ([("I", 1), ("U", 3), ("U", 2)], [(1, 2), (2, 3), (3, None)]),
        ([("D", 2), ("I", 1)], [(1, 2)]),
        ([("I", 1), ("D", 2), ("I", 3)], [(1, 2), (3, None)]),
        ([("D", 1)], []),
        ([("U", 5)], [(5, None)]),
        ([("I", 1), ("I", 1)], [(1, None)]),
        ([("I", 1), ("U", 2), ("D", 2)], [(1, 2)]),
    ],
    ids=["update", "late-update", "delete-first", "insert-after-delete", "lone-delete",
         "update-without-insert", "redelivery", "tie-delete-wins"],
)
def test_scd2_fold_cases(spark, ops, expected):
    assert versions(spark, [change(op, seq) for op, seq in ops]) == expected


def test_scd2_tie_takes_greatest_payload_with_null_lowest(spark):
    rows = [change("U", 2, status="paid"), change("U", 2, status="shipped"), change("U", 2, status=None)]
    history = orders.history_of(spark.createDataFrame(rows, CHANGE_SCHEMA)).collect()
    assert [r["order_status"] for r in history] == ["shipped"]


def test_scd2_arrival_order_and_replays_do_not_matter(spark):
    rows = [change(op, seq, order=f"O{k}") for k in range(5) for op, seq in [("I", 1), ("U", 3), ("D", 4), ("I", 6)]]
    shuffled = rows + rows[:7]
    random.Random(7).shuffle(shuffled)
    assert versions(spark, rows) == versions(spark, shuffled)


def test_versions_never_overlap_and_type1_equals_open_versions(spark, sf01):
    history = orders.order_history(spark, sf01)
    overlapping = history.alias("a").join(
        history.alias("b"),
        (F.col("a.order_id") == F.col("b.order_id"))
        & (F.col("a.__START_AT") < F.col("b.__START_AT"))
        & (F.col("a.__END_AT").isNull() | (F.col("a.__END_AT") > F.col("b.__START_AT"))),
    )
    assert overlapping.count() == 0
    upsert = orders.orders_upsert(spark, sf01)
    current = orders.current_orders(spark, sf01).drop("__START_AT", "__END_AT")
    assert upsert.exceptAll(current).count() == 0 and current.exceptAll(upsert).count() == 0


def test_order_rules_and_failed_rule_order(spark):
    # Made-up raw changes with the faults the rules are meant to catch.
    raw = spark.createDataFrame(
        [
            ("O1", "0.00", "I", 1),
            ("O2", "-0.01", "I", 2),
            ("O3", None, "U", 3),
            ("O4", "99999999999.99", "U", 4),
            ("O5", " 12.50", None, 5),
            ("O6", "1.00", "X", 6),
            ("O7", "1.00", "i", 7),
            (None, "n/a", "D", None),
        ],
        "order_id string, order_total_eur string, op_type string, sequence_num bigint",
    ).select(
        "order_id",
        F.lit("C1").alias("customer_id"),
        F.lit("paid").alias("order_status"),
        F.lit("web").alias("sales_channel"),
        "order_total_eur",
        F.lit(1).alias("item_count"),
        "op_type",
        F.lit(dt.datetime(2026, 1, 1)).alias("op_ts"),
        "sequence_num",
        F.lit(False).alias("is_deleted"),
    )
    clean = {r["order_id"] for r in orders.clean_changes(raw).collect()}
    assert clean == {"O1"}
    bad = {r["order_id"]: r["failed_rules"] for r in orders.quarantine_changes(raw).collect()}
    assert bad["O2"] == ["valid_order_total"]
    assert bad["O3"] == ["valid_order_total"]
    assert bad["O4"] == ["valid_order_total"]
    assert bad["O5"] == ["valid_cdc_operation"]
    assert bad["O6"] == bad["O7"] == ["valid_cdc_operation"]
    assert bad[None] == ["valid_order_id", "valid_order_total", "valid_cdc_operation"]
    totals = {r["order_id"]: r["order_total_eur"] for r in orders.type_changes(raw).collect()}
    assert totals["O5"] == Decimal("12.50") and totals["O4"] is None


def test_rule_counts_cover_every_row(spark):
    df = spark.createDataFrame([(1,), (None,), (5,)], "x int")
    rules = {"positive": "x > 0", "small": "x < 3"}
    counts = {r["rule_name"]: (r["failed_rows"], r["passed_rows"]) for r in quality.rule_counts(df, "d", rules).collect()}
    assert counts == {"positive": (1, 2), "small": (2, 1)}


def test_local_timestamp_parsing(spark):
    texts = [
        ("2026-01-05T00:44:57.150026", dt.datetime(2026, 1, 5, 0, 44, 57, 150026)),
        ("2026-01-05 00:44:57", dt.datetime(2026, 1, 5, 0, 44, 57)),
        ("2026-01-05T00:44:57.1", dt.datetime(2026, 1, 5, 0, 44, 57, 100000)),
        ("not-a-time", None),
        ("", None),
        (" 2026-01-05T00:44:57", None),
        ("2026-02-30T00:00:00", None),
        ("2026-01-05", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_local_timestamp(F.col("t"))).collect()]
    assert got == [want for _, want in texts]


def test_decimal_text_parsing(spark):
    df = spark.createDataFrame([(" 1.50",), ("n/a",), ("99999999999.99",), ("9999999999.99",)], "t string")
    got = [r[0] for r in df.select(parse_decimal_text(F.col("t"), 12, 2)).collect()]
    assert got == [Decimal("1.50"), None, None, Decimal("9999999999.99")]


def test_glob_matching_counts_characters():
    import re

    pattern = re.compile(glob_to_regex("app_events_??.json"))
    assert pattern.match("app_events_07.json")
    assert not pattern.match("app_events_007.json")
    assert not pattern.match("app_events_7.json")


# The AppEvent record APP-000001, 2026-04-03T09:00:15, S00002, C00002, purchase, P0002, ios
# as written by the Apache Avro Java library.
APP_EVENT_BYTES = bytes.fromhex(
    "144150502d30303030303126323032362d30342d30335430393a30303a31350c5330303030320c4330303030321070757263686173650a503030303206696f73"
)
APP_EVENT_ROW = ("APP-000001", "2026-04-03T09:00:15", "S00002", "C00002", "purchase", "P0002", "ios")


def test_avro_encoding_matches_reference_bytes(spark):
    df = spark.createDataFrame([APP_EVENT_ROW], msg.APP_EVENT_DDL)
    encoded = msg.encode_avro_events(df).collect()[0]
    assert bytes(encoded["value"]) == APP_EVENT_BYTES
    assert bytes(encoded["key"]) == b"S00002"


def test_avro_decoding_plain_and_framed(spark):
    fields = avro.parse_record_schema(msg.APP_EVENT_AVRO_SCHEMA)
    assert tuple(avro.decode_record(APP_EVENT_BYTES, fields).values()) == APP_EVENT_ROW
    envelope = spark.createDataFrame(
        [(b"k", b"\x00\x00\x00\x00\x01" + APP_EVENT_BYTES, "t", 0, 5)],
        "key binary, value binary, topic string, partition int, offset long",
    )
    decoded = msg.decode_avro_messages(envelope, msg.APP_EVENT_AVRO_SCHEMA, F.current_timestamp(), framed=True)
    row = decoded.collect()[0]
    assert tuple(row[c] for c in msg.APP_EVENT_FIELDS) == APP_EVENT_ROW
    assert bytes(row["_value"]) == APP_EVENT_BYTES


def test_avro_long_strings_round_trip(spark):
    text = "x" * 300 + "é"
    df = spark.createDataFrame([(text,) * 7], msg.APP_EVENT_DDL)
    value = bytes(msg.encode_avro_events(df).collect()[0]["value"])
    fields = avro.parse_record_schema(msg.APP_EVENT_AVRO_SCHEMA)
    assert list(avro.decode_record(value, fields).values()) == [text] * 7


def test_avro_undecodable_payload_fails(spark):
    # Deliberately truncated payload, made up for the test.
    envelope = spark.createDataFrame([(b"k", APP_EVENT_BYTES[:-3], "t", 0, 1)],
                                     "key binary, value binary, topic string, partition int, offset long")
    with pytest.raises(Exception):
        msg.decode_avro_messages(envelope, msg.APP_EVENT_AVRO_SCHEMA, F.current_timestamp()).collect()


def test_json_message_decoding(spark):
    # Made-up payloads: a number where text is expected, an unknown field, broken JSON.
    payloads = [b'{"event_id":"E1","customer_id":463,"extra":1}', b'{"event_id":"E2","channel":null}', b'{"event_id":']
    envelope = spark.createDataFrame([(None, p, "t", 0, i) for i, p in enumerate(payloads)],
                                     "key binary, value binary, topic string, partition int, offset long")
    rows = msg.decode_json_messages(envelope, msg.APP_EVENT_DDL, F.current_timestamp()).orderBy("_offset").collect()
    assert rows[0]["customer_id"] == "463" and rows[0]["event_id"] == "E1"
    assert rows[1]["channel"] is None
    assert all(rows[2][c] is None for c in msg.APP_EVENT_FIELDS)
    assert rows[2]["_value"] == '{"event_id":'


def test_json_encoding_round_trip(spark):
    df = spark.createDataFrame(
        [("E1", dt.datetime(2026, 1, 1, 0, 0, 0), "S1", None, "purchase", None, "ios"),
         ("E2", dt.datetime(2026, 1, 1, 0, 0, 0, 120000), "S2", "C2", "view_product", "P1", None)],
        "event_id string, event_ts timestamp, session_id string, customer_id string, event_type string, "
        "product_id string, channel string",
    )
    encoded = msg.encode_json_events(df).cache()
    decoded = encoded.select(F.from_json(F.col("value").cast("string"), msg.APP_EVENT_DDL).alias("p")).select("p.*")
    rows = sorted(decoded.collect(), key=lambda r: r["event_id"])
    assert rows[0]["event_ts"] == "2026-01-01T00:00:00" and rows[0]["customer_id"] is None
    assert rows[1]["event_ts"] == "2026-01-01T00:00:00.120000"
    values = {bytes(r["key"]): bytes(r["value"]) for r in encoded.collect()}
    assert b'"customer_id"' not in values[b"S1"] and b'"channel"' not in values[b"S2"]


def test_topic_selection(spark):
    df = spark.createDataFrame([("app-events-avro",), ("app-events-avro-sr",), ("app-events-json",), ("x-app-events-avro",)], "topic string")
    picked = {r[0] for r in msg.select_topics(df, pattern="app-events-avro.*").collect()}
    assert picked == {"app-events-avro", "app-events-avro-sr"}
    assert {r[0] for r in msg.select_topics(df, topic="app-events-json", pattern="zzz").collect()} == {"app-events-json"}
    with pytest.raises(msg.MessageSpecError):
        msg.select_topics(df)


def test_offset_gaps(spark):
    df = spark.createDataFrame([("t", 0, 0), ("t", 0, 1), ("t", 0, 1), ("t", 0, 4), ("t", 1, 7)],
                               "topic string, partition int, offset long")
    rows = {(r["partition"]): tuple(r)[2:] for r in msg.offset_gaps(df).collect()}
    assert rows == {0: (4, 0, 4, 2), 1: (1, 7, 7, 0)}


def test_snapshot_history(spark):
    # Made-up weekly exports: P1 changes by a trailing space, P2 disappears and returns, P3 stays.
    d = [dt.date(2026, 1, 5), dt.date(2026, 1, 12), dt.date(2026, 1, 19), dt.date(2026, 1, 26)]
    rows = [
        ("P1", d[0], "Hoe"), ("P1", d[1], "Hoe"), ("P1", d[1], "Hoe"), ("P1", d[2], "Hoe "), ("P1", d[3], "Hoe "),
        ("P2", d[0], "Rake"), ("P2", d[2], "Rake"),
        ("P3", d[0], None), ("P3", d[3], None), ("P3", d[1], None), ("P3", d[2], None),
    ]
    exports = spark.createDataFrame(rows, "product_id string, export_date date, product_name string").select(
        "*", *[F.lit("x").alias(c) for c in ["category", "supplier_id", "supplier_name", "description"]],
        F.lit(Decimal("1.00")).cast("decimal(10,2)").alias("unit_price_eur"),
    )
    history = catalog.product_history_of(exports)
    got = sorted((r["product_id"], r["product_name"], r["__START_AT"], r["__END_AT"]) for r in history.collect())
    assert got == [
        ("P1", "Hoe", d[0], d[2]),
        ("P1", "Hoe ", d[2], None),
        ("P2", "Rake", d[0], d[1]),
        ("P2", "Rake", d[2], d[3]),
        ("P3", None, d[0], None),
    ]


def test_as_of(spark):
    rows = [change("I", 1), change("U", 3), change("D", 5), change("I", 1, order="O2")]
    history = orders.history_of(spark.createDataFrame(rows, CHANGE_SCHEMA))

    def at(point):
        return sorted((r["order_id"], r["__START_AT"]) for r in scd.as_of(history, F.lit(point)).collect())

    assert at(0) == []
    assert at(3) == [("O1", 3), ("O2", 1)]
    assert at(5) == [("O2", 1)]


def test_snapshots_applied_one_at_a_time_equal_full_history(spark, odd):
    exports = spark.read.parquet(f"{odd}/product_exports.parquet")
    dates = sorted(r[0] for r in exports.select("export_date").distinct().collect())
    attrs = catalog.PRODUCT_ATTRIBUTES
    history = scd.snapshots_to_history(exports.filter(F.col("export_date") == dates[0]), ["product_id"], "export_date", attrs)
    for day in dates[1:]:
        history = scd.apply_snapshot(history, exports.filter(F.col("export_date") == day), ["product_id"], attrs, day)
        history = history.checkpoint()
    full = catalog.product_history_of(exports)
    assert history.exceptAll(full).count() == 0 and full.exceptAll(history).count() == 0


def test_times_and_topics_match_to_the_very_end(spark):
    rows = spark.createDataFrame([("2026-01-05T00:00:00\n",), ("2026-01-05T00:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(parse_local_timestamp(F.col("t"))).collect()] == [True, False]
    topics = spark.createDataFrame([("orders",), ("orders\n",), ("orders1",)], "topic string")
    assert [r.topic for r in msg.select_topics(topics, pattern=r"\p{Alpha}+").collect()] == ["orders"]


def test_segments_are_tight_groups(spark):
    chance = random.Random(3)
    centres = [(1, 10, 2), (2, 900, 4), (30, 40, 300), (200, 9_000, 20), (5, 90_000, 4_000)]
    rows = [(f"C{i}", *(max(0, round(x * chance.uniform(0.9, 1.1))) for x in centres[i % 5])) for i in range(100)] + [(None, 1, 1, 1)]
    mart = spark.createDataFrame(rows, "customer_id string, total_orders long, total_spent_eur long, total_events long")
    found = {r.customer_id: r.segment for r in journeys.segment_customers(mart).collect()}
    assert found == {f"C{i}": [1, 3, 2, 4, 5][i % 5] for i in range(100)}
    assert {r.segment for r in journeys.segment_customers(mart.where("customer_id = 'C1'")).collect()} == {1}


def test_segments_compute_the_mart_once(spark):
    computed = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda orders: computed.add(1) or orders, "long")
    mart = spark.range(40).select(F.format_string("C%s", "id").alias("customer_id"), counted("id").alias("total_orders"), (F.col("id") * 7).alias("total_spent_eur"), (F.col("id") % 5).alias("total_events"))
    assert journeys.segment_customers(mart, starts=2).count() == 40
    assert computed.value == 40
