"""Broker messages: envelope, topic selection, payload decoding and encoding.

A message source is either a Kafka-protocol topic (``format("kafka")``,
where the connector is on the class path) or a table of messages with the
same envelope columns read as a stream. The envelope is kept with every
column renamed ``_<name>``; the payload is decoded and flattened after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions import avro
from terrace.functions.parsing import format_local_timestamp

ENVELOPE = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "headers"]
# Framing of registry-encoded payloads: a marker byte and a 4-byte schema id.
FRAME_HEADER_BYTES = 5

# The app-event payload: seven strings, in this order.
APP_EVENT_FIELDS = [
    "event_id",
    "event_ts",
    "session_id",
    "customer_id",
    "event_type",
    "product_id",
    "channel",
]
APP_EVENT_DDL = ", ".join(f"{name} string" for name in APP_EVENT_FIELDS)
APP_EVENT_AVRO_SCHEMA = (
    '{"type": "record", "name": "AppEvent", "fields": ['
    + ", ".join(f'{{"name": "{name}", "type": "string"}}' for name in APP_EVENT_FIELDS)
    + "]}"
)
CONTENT_TYPES = {"json": "application/json", "avro": "application/avro"}


class MessageSpecError(ValueError):
    """A message source or sink is specified inconsistently."""


def select_topics(messages: DataFrame, topic: str | None = None, pattern: str | None = None) -> DataFrame:
    """Messages of one named topic, or of every topic whose whole name matches ``pattern``, a Java expression.

    The topic wins when both are given; one of them is required.
    """
    if topic:
        return messages.filter(F.col("topic") == F.lit(topic))
    if not pattern:
        raise MessageSpecError("a message source needs a topic or a topic pattern")
    return messages.filter(F.col("topic").rlike(rf"\A(?:{pattern})\z"))


def prefixed_envelope(messages: DataFrame, value_as_text: bool = False) -> list[Column]:
    """Envelope columns renamed with a leading underscore (``_value`` optionally as text)."""
    cols = []
    for name in ENVELOPE:
        if name not in messages.columns:
            continue
        col = F.col(name)
        if name == "value" and value_as_text:
            col = col.cast("string")
        cols.append(col.alias("_" + name))
    return cols


def decode_json_messages(messages: DataFrame, schema_ddl: str, ingested_at: Column) -> DataFrame:
    """Envelope, ``_ingested_at``, then the JSON payload fields flattened.

    Missing fields and JSON nulls give NULL, unknown fields are ignored, a
    non-string JSON value keeps its JSON text, and a payload that is not
    valid JSON keeps its envelope with every payload field NULL.
    """
    payload = F.from_json(F.col("value").cast("string"), schema_ddl, {"mode": "PERMISSIVE"})
    decoded = messages.select(
        *prefixed_envelope(messages, value_as_text=True),
        ingested_at.alias("_ingested_at"),
        payload.alias("_payload"),
    )
    return decoded.select(*[c for c in decoded.columns if c != "_payload"], "_payload.*")


def unframe(value: Column) -> Column:
    """Payload without its registry frame; a payload shorter than the frame fails the run."""
    return F.when(
        F.octet_length(value) >= FRAME_HEADER_BYTES,
        F.substring(value, FRAME_HEADER_BYTES + 1, 2**31 - 1),
    ).otherwise(F.raise_error(F.lit("message payload is shorter than its 5-byte frame")).cast("binary"))


def decode_avro_messages(
    messages: DataFrame, schema_json: str, ingested_at: Column, framed: bool = False
) -> DataFrame:
    """Envelope (``_value`` binary, unframed when ``framed``), ``_ingested_at``, record fields.

    A payload that does not decode fails the run.
    """
    value = unframe(F.col("value")) if framed else F.col("value")
    stage = messages.withColumn("value", value)
    decoded = avro.decode_avro(stage, "value", schema_json, "_payload")
    out = decoded.select(
        *prefixed_envelope(decoded), ingested_at.alias("_ingested_at"), F.col("_payload")
    )
    return out.select(*[c for c in out.columns if c != "_payload"], "_payload.*")


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic and partition: messages, offset range and missing offsets.

    The distinct offset count is planned as two partial aggregations, first
    by (topic, partition, offset) and then by (topic, partition), so one
    busy partition is spread over many tasks.
    """
    stats = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("_distinct"),
    )
    return stats.select(
        "topic",
        "partition",
        "messages",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_distinct")).alias("missing_offsets"),
    )


def _event_text_columns(events: DataFrame) -> dict[str, Column]:
    """The seven fields as text; a typed ``event_ts`` is written in the landed form."""
    columns = {name: F.col(name) for name in APP_EVENT_FIELDS}
    if dict(events.dtypes)["event_ts"] != "string":
        columns["event_ts"] = format_local_timestamp(F.col("event_ts"))
    return columns


def encode_json_events(events: DataFrame) -> DataFrame:
    """(key, value): session id and a UTF-8 JSON object of the seven fields, NULLs left out."""
    text = _event_text_columns(events)
    body = F.to_json(F.struct(*[text[n].alias(n) for n in APP_EVENT_FIELDS]))
    return events.select(
        F.encode(F.col("session_id"), "UTF-8").alias("key"),
        F.encode(body, "UTF-8").alias("value"),
    )


def encode_avro_events(events: DataFrame) -> DataFrame:
    """(key, value): session id and the bare Avro AppEvent record.

    The record has no nullable field, so rows with a NULL field are left out.
    """
    complete = events.dropna(subset=APP_EVENT_FIELDS)
    text = _event_text_columns(complete)
    encoded = avro.with_string_record(complete, APP_EVENT_AVRO_SCHEMA, text, "_record")
    return encoded.select(F.encode(F.col("session_id"), "UTF-8").alias("key"), F.col("_record").alias("value"))


def as_published(encoded: DataFrame, topic: str, fmt: str) -> DataFrame:
    """Keyed messages ready for a topic, with a content-type header."""
    if fmt not in CONTENT_TYPES:
        raise MessageSpecError(f"unknown message format {fmt!r}; expected json or avro")
    header = F.struct(
        F.lit("content-type").alias("key"), F.encode(F.lit(CONTENT_TYPES[fmt]), "UTF-8").alias("value")
    )
    return encoded.select("key", "value", F.lit(topic).alias("topic"), F.array(header).alias("headers"))


def read_message_stream(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    """A stream of messages from a broker reader (``fmt`` is ``kafka`` for Kafka-protocol brokers).

    ``options`` are passed to the reader unchanged and are never logged,
    since they carry connection secrets.
    """
    reader = spark.readStream.format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
