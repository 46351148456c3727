"""Checkpointed append sinks, triggers and partition layouts.

A lakehouse keeps every table as a folder of Parquet files under its
location and every piece of stream state under its meta folder:
``<meta>/checkpoints/<table>`` for offsets and commits, and
``<meta>/schemas/<table>`` for remembered schemas. A
lakehouse without a location leaves its raw tables to the catalog, which
chooses where their files lie and removes them when a table is dropped.
Both kinds resume from their checkpoint in a new session.
Reading a table back goes through the file sink's commit log, so only
files of committed batches are seen and a replayed batch is never counted
twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Names the folder of one micro-batch, in tables that streams write batch by batch.
BATCH = "batch_id"
#: Prefix of the columns that only name folders of a table partitioned by value.
VALUE_FOLDER = "_folder_"
RAW_TABLE = "raw table"
#: Columns of the tables read by ``read_fixed``, by path.
_COLUMNS: dict[str, T.StructType] = {}
TRIGGER_TYPES = ("availableNow", "once", "processingTime", "continuous", "realTime")


class SpecError(ValueError):
    """A source or sink spec is rejected before anything starts."""


@dataclass(frozen=True)
class Trigger:
    """When micro-batches run. The default drains what is available, then stops."""

    type: str = "availableNow"
    value: Any = True

    def validate(self, file_source: bool = True) -> None:
        if self.type not in TRIGGER_TYPES:
            raise SpecError(f"unknown trigger type {self.type!r}")
        if self.type in ("availableNow", "once") and self.value is not True:
            raise SpecError(f"trigger {self.type} needs the value true, got {self.value!r}")
        if self.type in ("processingTime", "continuous") and not isinstance(self.value, str):
            raise SpecError(f"trigger {self.type} needs an interval such as '5 seconds'")
        if self.type == "realTime":
            raise SpecError("the realTime trigger is not available in this Spark version")
        if self.type == "continuous" and file_source:
            raise SpecError("file sources do not support the continuous trigger")

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.type == "availableNow":
            return writer.trigger(availableNow=True)
        if self.type == "once":
            return writer.trigger(once=True)
        if self.type == "processingTime":
            return writer.trigger(processingTime=self.value)
        return writer.trigger(continuous=self.value)

    @property
    def stops_by_itself(self) -> bool:
        return self.type in ("availableNow", "once")


@dataclass(frozen=True)
class Partitioning:
    """Table layout: by a payload column, or by ingestion year or year-month."""

    type: str
    column: str | None = None

    def validate(self) -> None:
        if self.type == "column":
            if not self.column:
                raise SpecError("partition type column needs a column name")
        elif self.type in ("year", "year_month"):
            if self.column:
                raise SpecError(f"partition type {self.type} takes no column")
        else:
            raise SpecError(f"unknown partition type {self.type!r}")

    def apply(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        if self.type == "column":
            # A folder name cannot tell empty text from NULL, so folders go by a marked copy.
            copy = VALUE_FOLDER + self.column
            return df.withColumn(copy, F.concat(F.lit("_"), F.col(self.column).cast("string"))), [copy]
        if self.type == "year":
            return df.withColumn("_ingested_year", F.year("_ingested_at")), ["_ingested_year"]
        return (
            df.withColumn("_ingested_year_month", F.date_format("_ingested_at", "yyyy-MM")),
            ["_ingested_year_month"],
        )


@dataclass(frozen=True)
class Sink:
    name: str
    trigger: Trigger | None = None
    partition: Partitioning | None = None

    def validate(self, file_source: bool = True) -> None:
        if not self.name:
            raise SpecError("a sink needs a table name")
        (self.trigger or Trigger()).validate(file_source)
        if self.partition:
            self.partition.validate()


@dataclass
class Lakehouse:
    """Where tables and their stream state live.

    ``schema`` names the catalog namespace the tables are registered in;
    ``location`` holds table folders, and ``meta`` holds checkpoints and
    saved schemas. Without a location, raw tables are managed by the catalog;
    with one, ``external_tables`` registers them there as external tables
    instead of views. ``clock`` fixes ``_ingested_at`` for reproducible runs;
    by default it is the time of each micro-batch.
    """

    location: str | None
    meta: str
    schema: str = "default"
    landing: str = ""
    clock: Any = None
    external_tables: bool = False
    registered: dict[str, str] = field(default_factory=dict)
    #: Explicit schemas known to be saved, by the path they are saved under.
    fixed_schemas: dict[str, T.StructType] = field(default_factory=dict)
    #: By table that is read as a stream: its saved schema and all its columns under it.
    streamed: dict[str, tuple[T.StructType, T.StructType]] = field(default_factory=dict)

    def table_path(self, name: str) -> str:
        if self.location is None:
            raise SpecError(f"table {name!r} needs a lakehouse with a location")
        return f"{self.location}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.meta}/checkpoints/{name}"

    def schema_path(self, name: str) -> str:
        return f"{self.meta}/schemas/{name}"

    def ingested_at(self) -> Column:
        if self.clock is None:
            return F.current_timestamp()
        return F.lit(self.clock).cast("timestamp")

    def qualified(self, name: str) -> str:
        return f"{self.schema}.{name}"


def append_stream(
    df: DataFrame, house: Lakehouse, sink: Sink, file_source: bool = True
) -> StreamingQuery:
    """Start a checkpointed append of a streaming DataFrame into the sink's table."""
    sink.validate(file_source)
    partition_cols: list[str] = []
    if sink.partition:
        df, partition_cols = sink.partition.apply(df)
    writer = df.writeStream.format("parquet").queryName(sink.name).outputMode("append")
    writer = writer.option("checkpointLocation", house.checkpoint(sink.name))
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer = (sink.trigger or Trigger()).apply(writer)
    if house.location is None:
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {house.schema}")
        return writer.toTable(house.qualified(sink.name))
    return writer.option("path", house.table_path(sink.name)).start()


def batch_stream(
    stream: DataFrame, house: Lakehouse, name: str, handle: Callable[[DataFrame, int], None], trigger: Trigger | None = None
) -> StreamingQuery:
    """Start a checkpointed stream that hands each micro-batch to ``handle(batch, batch_id)``."""

    def adaptive(batch: DataFrame, batch_id: int) -> None:
        # Streams switch this off for their own plans; a batch is an ordinary table.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        handle(batch, batch_id)

    writer = stream.writeStream.queryName(name).option("checkpointLocation", house.checkpoint(name)).foreachBatch(adaptive)
    return (trigger or Trigger()).apply(writer).start()


def write_batch(rows: DataFrame, house: Lakehouse, sink: Sink, batch_id: int) -> None:
    """Write one micro-batch into a folder of its own, replacing what an earlier attempt left there."""
    partition_cols: list[str] = []
    if sink.partition:
        rows, partition_cols = sink.partition.apply(rows)
    rows.write.mode("overwrite").partitionBy(*partition_cols).parquet(f"{house.table_path(sink.name)}/{BATCH}={batch_id}")


def run_to_end(query: StreamingQuery, trigger: Trigger | None = None) -> None:
    """Wait for a stream: to its own end for drain-type triggers, else until idle, then stop.

    A failed stream raises its error here.
    """
    trigger = trigger or Trigger()
    try:
        if trigger.stops_by_itself:
            query.awaitTermination()
        else:
            query.processAllAvailable()
    finally:
        if query.isActive:
            query.stop()
    error = query.exception()
    if error is not None:
        raise error


def read_table(spark: SparkSession, house: Lakehouse, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch read of a table's committed files."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    table = reader.parquet(house.table_path(name))
    return table.drop(*[c for c in table.columns if c.startswith(VALUE_FOLDER)])


def read_fixed(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a table whose columns never change.

    Reading a schema from files is a Spark job of its own, so it is done once
    per table and process. Raises ``AnalysisException`` if there is no table.
    """
    if path not in _COLUMNS:
        _COLUMNS[path] = spark.read.parquet(path).schema
    return spark.read.schema(_COLUMNS[path]).parquet(path)


def register_raw(spark: SparkSession, house: Lakehouse, name: str) -> None:
    """Name a raw table in the catalog namespace; a managed one is there already."""
    if house.location is None:
        return
    if not house.external_tables:
        register_view(spark, house, name, RAW_TABLE)
        return
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {house.schema}")
    try:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {house.qualified(name)} USING parquet LOCATION '{house.table_path(name)}'")
    except AnalysisException:
        return  # nothing has been written yet


def register_view(spark: SparkSession, house: Lakehouse, name: str, kind: str, query: str | None = None) -> None:
    """Name a table in the catalog namespace, so audits can list it.

    ``kind`` records what the table is (streaming table, materialized view,
    raw table); it is kept as the view comment. The view reads the table's
    folder, by ``query`` if given, so it is created once and sees later
    writes.
    """
    if house.registered.get(name) == kind:
        return
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {house.schema}")
    query = query or f"SELECT * FROM parquet.`{house.table_path(name)}`"
    try:
        spark.sql(
            f"CREATE OR REPLACE VIEW {house.qualified(name)} COMMENT '{kind}' AS {query}"
        )
    except AnalysisException:
        # Nothing has been written yet; the view is named after the first write.
        return
    house.registered[name] = kind
