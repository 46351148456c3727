"""Source-to-sink ingest flows: landed files and broker messages into raw tables.

Each spec pairs one source with one sink and becomes one checkpointed
stream. ``ingest`` validates every spec before anything starts, starts
all flows, waits for all of them, and raises after they have all
finished if any failed, so one bad source never stops the others
half-way.

A file flow with an explicit schema reads its files with it. Otherwise the
schema is decided within each micro-batch, on exactly the files that the
batch holds: theirs is inferred, reconciled with the saved one under the
evolution mode and saved again before any row is written. A file that lands
while a run goes on is judged with the batch that reads it, so its new
fields are neither lost nor let through.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from terrace.sources import file_groups, files, schemas
from terrace.sources import messages as msg
from terrace.sources.tables import stream_parquet
from terrace.streaming.sinks import (
    BATCH,
    VALUE_FOLDER,
    Lakehouse,
    Sink,
    SpecError,
    append_stream,
    batch_stream,
    register_raw,
    run_to_end,
    write_batch,
)


@dataclass(frozen=True)
class FileSource:
    """Landed files under ``<landing>/<path>`` (globs allowed), read incrementally."""

    format: str
    path: str
    options: dict = field(default_factory=dict)
    schema: str | None = None
    schema_hints: str | None = None
    schema_evolution_mode: str | None = None
    schema_location: bool = False

    def validate(self) -> None:
        if self.format not in files.FORMATS:
            raise SpecError(f"unknown file format {self.format!r}")
        if not self.path:
            raise SpecError("a file source needs a path")
        if self.schema and (self.schema_hints or self.schema_location):
            raise SpecError("an explicit schema excludes schema hints and a schema location")
        mode = self.mode
        if mode not in schemas.EVOLUTION_MODES:
            raise SpecError(f"unknown schema evolution mode {mode!r}")
        if mode == "rescue" and self.format not in ("json", "csv", "parquet"):
            raise SpecError("rescue mode reads JSON, CSV and Parquet files")
        if mode == "rescue" and not self.schema:
            raise SpecError("rescue mode needs an explicit schema")

    @property
    def mode(self) -> str:
        if self.schema_evolution_mode:
            return self.schema_evolution_mode
        return "none" if self.schema else "addNewColumns"

    @property
    def by_own_schema(self) -> bool:
        """Whether reading the files needs a look at the schemas they carry."""
        if self.format == "binaryFile":
            return False
        return not self.schema or (self.mode == "rescue" and self.format != "json")


@dataclass(frozen=True)
class MessageSource:
    """A topic, or topics by pattern, whose payloads are JSON or bare Avro records.

    ``options`` go to the broker reader unchanged and are never printed:
    they carry connection secrets. ``table`` names a Parquet table of
    messages (Kafka envelope columns) that stands for the broker.
    """

    messages: str
    schema: str
    topic: str | None = None
    topic_pattern: str | None = None
    framed: bool = False
    options: dict = field(default_factory=dict, repr=False)
    table: str | None = None

    def validate(self) -> None:
        if self.messages not in ("json", "avro"):
            raise SpecError(f"unknown message format {self.messages!r}; expected json or avro")
        if not self.topic and not self.topic_pattern:
            raise SpecError("a message source needs a topic or a topic pattern")
        if not self.schema:
            raise SpecError("a message source needs a payload schema")
        if self.framed and self.messages != "avro":
            raise SpecError("framing applies to Avro payloads")


@dataclass(frozen=True)
class Flow:
    source: FileSource | MessageSource
    sink: Sink


class IngestError(RuntimeError):
    """One or more flows failed; the others ran to the end."""


def validate_flows(flows: list[Flow], house: Lakehouse | None = None) -> None:
    names = set()
    for flow in flows:
        flow.source.validate()
        flow.sink.validate(file_source=isinstance(flow.source, FileSource))
        if house and house.location is None and isinstance(flow.source, FileSource) and flow.source.by_own_schema:
            raise SpecError(f"the schema of {flow.sink.name!r} may change, so it needs a lakehouse with a location")
        if flow.sink.name in names:
            raise SpecError(f"two specs write to the sink {flow.sink.name!r}")
        names.add(flow.sink.name)


# ------------------------------------------------------------ file flows


def source_pattern(house: Lakehouse, source: FileSource) -> str:
    """The source's path under the landing folder, or as given when the lakehouse names none."""
    return f"{house.landing.rstrip('/')}/{source.path}" if house.landing else source.path


#: Options of a file source that choose files; all others tell how to read them.
_CHOOSING = ("pathGlobFilter", "recursiveFileLookup", "maxFilesPerTrigger", "maxBytesPerTrigger", "latestFirst", "maxFileAge")


def decide_schema(
    spark: SparkSession, house: Lakehouse, source: FileSource, name: str, groups: list[file_groups.Group]
) -> T.StructType:
    """The table's schema for files with these schemas, saved if it changed; raises if the mode forbids the change."""
    fixed = schemas.parse_ddl(source.schema) if source.schema else None
    if fixed is not None and house.fixed_schemas.get(house.schema_path(name)) == fixed:
        return fixed
    saved = schemas.load_schema(spark, house.schema_path(name))
    if fixed is not None:
        resolved = fixed
    else:
        landed = schemas.merge_landed([own for own, _ in groups])
        if source.schema_hints:
            landed = schemas.apply_hints(landed, schemas.parse_ddl(source.schema_hints))
        resolved = schemas.evolve(saved, landed, source.mode)
    if resolved != saved:
        schemas.save_schema(spark, house.schema_path(name), resolved)
    if fixed is not None:
        house.fixed_schemas[house.schema_path(name)] = fixed
    return resolved


def append_by_own_schema(spark: SparkSession, house: Lakehouse, source: FileSource, sink: Sink, errors: list) -> StreamingQuery:
    """Start a stream of file names whose batches read and append the files they name.

    Each batch has a folder of its own, which a replay overwrites. Schema
    errors are also added to ``errors``, since the stream reports them as text.
    """
    choosing = {k: v for k, v in source.options.items() if k in _CHOOSING}
    reading = {k: v for k, v in source.options.items() if k not in _CHOOSING}
    keep = [house.ingested_at().alias("_ingested_at"), *files.lineage_columns(source.format)]

    def append(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        groups = file_groups.groups_of(session, source.format, [row.path for row in batch.collect()], reading)
        if not groups:
            return
        try:
            schema = decide_schema(session, house, source, sink.name, groups)
        except schemas.SchemaEvolutionError as error:
            errors.append(error)
            raise
        rows = file_groups.read_groups(session, source.format, groups, schema, reading, keep, rescue=source.mode == "rescue")
        write_batch(rows, house, sink, batch_id)

    names = files.stream_files(spark, "binaryFile", source_pattern(house, source), files.BINARY_FILE_SCHEMA, choosing).select("path")
    return batch_stream(names, house, sink.name, append, sink.trigger)


def file_stream(spark: SparkSession, house: Lakehouse, source: FileSource, schema: T.StructType) -> DataFrame:
    """Stream of a file source: ``_ingested_at``, file lineage, then the payload."""
    pattern = source_pattern(house, source)
    options = dict(source.options)
    lineage = files.lineage_columns(source.format)
    ingested = house.ingested_at().alias("_ingested_at")
    if source.format == "json" and source.mode == "rescue":
        corrupt = options.pop("columnNameOfCorruptRecord", None)
        lines = files.stream_files(spark, "text", pattern, T.StructType([T.StructField("value", T.StringType())]),
                                   {k: v for k, v in options.items() if k in ("pathGlobFilter", "recursiveFileLookup")})
        parsed = files.parse_json_lines(
            lines, schema, rescue=True, corrupt_column=bool(corrupt), keep=(ingested, *lineage)
        )
        if corrupt and corrupt != files.CORRUPT:
            parsed = parsed.withColumnRenamed(files.CORRUPT, corrupt)
        return parsed
    if source.format == "csv":
        text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
        options.setdefault("header", "true")
        raw = files.stream_files(spark, "csv", pattern, text_schema, options)
        return files.typed_text(raw, schema, keep=(ingested, *lineage))
    raw = files.stream_files(spark, source.format, pattern, schema, options)
    return raw.select(ingested, *lineage, *[F.col(f"`{f.name}`") for f in schema.fields])


# --------------------------------------------------------- message flows


def message_stream(spark: SparkSession, house: Lakehouse, source: MessageSource) -> DataFrame:
    if source.table:
        broker = stream_parquet(spark, source.table)
    else:
        options = dict(source.options)
        if source.topic:
            options["subscribe"] = source.topic
        else:
            options["subscribePattern"] = source.topic_pattern
        options.setdefault("startingOffsets", "earliest")
        broker = msg.read_message_stream(spark, "kafka", options)
    selected = msg.select_topics(broker, topic=source.topic, pattern=source.topic_pattern)
    if source.messages == "json":
        return msg.decode_json_messages(selected, source.schema, house.ingested_at())
    return msg.decode_avro_messages(selected, source.schema, house.ingested_at(), framed=source.framed)


# ------------------------------------------------------------------ runs


@dataclass
class Started:
    flow: Flow
    query: StreamingQuery | None = None
    error: BaseException | None = None
    schema_errors: list = field(default_factory=list)


def start_flow(spark: SparkSession, house: Lakehouse, flow: Flow) -> Started:
    """Start the flow's stream."""
    started = Started(flow)
    source, sink = flow.source, flow.sink
    try:
        if isinstance(source, MessageSource):
            started.query = append_stream(message_stream(spark, house, source), house, sink, file_source=False)
        elif source.by_own_schema:
            started.query = append_by_own_schema(spark, house, source, sink, started.schema_errors)
        else:
            schema = files.BINARY_FILE_SCHEMA
            if source.schema:
                schema = decide_schema(spark, house, source, sink.name, [])
            started.query = append_stream(file_stream(spark, house, source, schema), house, sink, file_source=True)
    except Exception as exc:
        started.error = exc
    return started


def finish_flow(spark: SparkSession, house: Lakehouse, started: Started) -> None:
    if started.error is not None:
        return
    sink = started.flow.sink
    try:
        run_to_end(started.query, sink.trigger)
        register_raw(spark, house, sink.name)
    except Exception as exc:
        started.error = started.schema_errors[0] if started.schema_errors else exc


def ingest(spark: SparkSession, house: Lakehouse, flows: list[Flow]) -> dict[str, str]:
    """Run every flow concurrently; return each sink's status, raising if any failed."""
    validate_flows(flows, house)
    started = [start_flow(spark, house, flow) for flow in flows]
    for item in started:
        finish_flow(spark, house, item)
    failures = {s.flow.sink.name: s.error for s in started if s.error is not None}
    if failures:
        detail = "; ".join(f"{name}: {type(err).__name__}: {str(err)[:300]}" for name, err in failures.items())
        raise IngestError(f"{len(failures)} of {len(flows)} flows failed: {detail}") from next(iter(failures.values()))
    return {s.flow.sink.name: "ok" for s in started}


def ingest_one(spark: SparkSession, house: Lakehouse, source: FileSource | MessageSource, sink: Sink) -> None:
    ingest(spark, house, [Flow(source, sink)])


def table_schema(spark: SparkSession, house: Lakehouse, name: str) -> T.StructType | None:
    """The saved schema of a file-fed table (None for tables with a fixed schema)."""
    return schemas.load_schema(spark, house.schema_path(name))


def read_raw(spark: SparkSession, house: Lakehouse, name: str) -> DataFrame:
    """Batch read of a raw table under its current schema.

    Files written before a column was added read it as NULL. When a column
    was widened, older files are read with the wider type, which Spark's
    Parquet reader converts losslessly.
    """
    if house.location is None:
        table = spark.table(house.qualified(name))
        return table.drop(*[c for c in table.columns if c.startswith(VALUE_FOLDER)])
    path = house.table_path(name)
    saved = table_schema(spark, house, name)
    try:
        table = spark.read.option("mergeSchema", "true").parquet(path)
    except Exception:
        if saved is None:
            raise
        table = spark.read.parquet(path)
    named = [c for c in table.columns if c.startswith(VALUE_FOLDER) or c == BATCH]
    if saved is None:
        return table.drop(*named)
    wanted = {f.name: f.dataType for f in saved.fields}
    fields = []
    for f in table.schema.fields:
        fields.append(T.StructField(f.name, wanted.get(f.name, f.dataType), True))
    names = {f.name for f in fields}
    partition_cols = [f for f in fields if f.name.startswith(("_ingested_year", VALUE_FOLDER)) or f.name == BATCH]
    body = [f for f in fields if f not in partition_cols]
    body += [T.StructField(f.name, f.dataType, True) for f in saved.fields if f.name not in names]
    return spark.read.schema(T.StructType(body + partition_cols)).parquet(path).drop(*named)
