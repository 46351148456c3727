"""Landed files as streams: formats, lineage, typed text and rescued data.

Files are read with Spark's file source, which remembers in its
checkpoint which files it has seen, so a rerun reads only new files.
Every row carries the lineage of its file (``_metadata``) as ``_file_*``
columns. JSON records in rescue mode are read as text lines and parsed
into a map of field to variant, so that fields outside the schema and
values that fail their type can be kept verbatim in ``_rescued_data``.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrace.functions.parsing import parse_local_timestamp, parse_whole_number

# Spark's Avro file format, addressed by class name so it loads without the short-name alias.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
FORMATS = {
    "csv": "csv",
    "json": "json",
    "avro": AVRO_FORMAT,
    "parquet": "parquet",
    "binaryFile": "binaryFile",
    "text": "text",
}
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
RESCUED = "_rescued_data"
CORRUPT = "_corrupt_record"


@cache
def lineage_columns(fmt: str) -> tuple[Column, ...]:
    """The file's ``_metadata`` fields as ``_file_*`` columns (plus ``_row_index`` for Parquet)."""
    cols = [
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.file_name").alias("_file_name"),
        F.col("_metadata.file_size").alias("_file_size"),
        F.col("_metadata.file_block_start").alias("_file_block_start"),
        F.col("_metadata.file_block_length").alias("_file_block_length"),
        F.col("_metadata.file_modification_time").alias("_file_modification_time"),
    ]
    if fmt == "parquet":
        cols.append(F.col("_metadata.row_index").alias("_row_index"))
    return tuple(cols)


def stream_files(
    spark: SparkSession,
    fmt: str,
    path: str,
    schema: T.StructType,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A stream of the rows of files matching ``path`` (globs allowed)."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown file format {fmt!r}; expected one of {sorted(FORMATS)}")
    reader = spark.readStream.format(FORMATS[fmt]).schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_files(
    spark: SparkSession, fmt: str, paths: list[str], options: dict[str, str] | None = None
) -> DataFrame:
    """A batch read of given files, used to infer the schema of newly landed ones."""
    reader = spark.read.format(FORMATS[fmt])
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(paths)


def _is_number(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith(
        "DECIMAL"
    )


def _convert(value: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, TRUE when a non-null value failed its type) for one variant field."""
    is_null = value.isNull() | F.is_variant_null(value)
    as_text = F.variant_get(value, "$", "string")
    is_text = F.schema_of_variant(value) == F.lit("STRING")
    if isinstance(dtype, T.StringType):
        return as_text, F.lit(False)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        typed = F.when(is_text, parse_local_timestamp(as_text))
        if isinstance(dtype, T.TimestampNTZType):
            typed = typed.cast("timestamp_ntz")
    elif isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        typed = F.when(_is_number(value), F.try_variant_get(value, "$", dtype.simpleString()))
    elif isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        typed = F.when(
            F.schema_of_variant(value).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
            F.try_variant_get(value, "$", dtype.simpleString()),
        )
    elif isinstance(dtype, T.BooleanType):
        typed = F.when(F.schema_of_variant(value) == F.lit("BOOLEAN"), F.variant_get(value, "$", "boolean"))
    else:
        typed = F.try_variant_get(value, "$", dtype.simpleString())
    return typed, ~is_null & typed.isNull()


@cache
def _json_fields(schema: T.StructType, rescue: bool, corrupt_column: bool) -> tuple[Column, ...]:
    """The output columns made from a parsed line.

    They are some hundred expressions, so they are built once per schema and
    not for every stream that starts.
    """
    names = [f.name for f in schema.fields]
    out = []
    failed_entries = []
    for field in schema.fields:
        value, failed = _convert(F.col("_m")[field.name], field.dataType)
        out.append(value.cast(field.dataType).alias(field.name))
        failed_entries.append(F.when(failed, F.struct(F.lit(field.name).alias("k"), F.col("_m")[field.name].alias("v"))))
    if rescue:
        unknown = F.map_filter("_m", lambda k, v: ~k.isin(*names))
        failed = F.map_from_entries(F.filter(F.array(*failed_entries), lambda e: e.isNotNull()))
        rescued_map = F.map_concat(unknown, failed)
        out.append(F.when(F.size(rescued_map) > 0, F.to_json(rescued_map)).alias(RESCUED))
    if corrupt_column:
        out.append(F.when(F.col("_m").isNull(), F.col("_line")).alias(CORRUPT))
    return tuple(out)


def parse_json_lines(
    lines: DataFrame,
    schema: T.StructType,
    rescue: bool = True,
    corrupt_column: bool = False,
    text_col: str = "value",
    keep: tuple = (),
) -> DataFrame:
    """Parse JSON-lines text into ``schema`` columns, rescuing what does not fit.

    Field names match case-sensitively. A JSON null gives NULL and is not
    rescued. With ``rescue``, ``_rescued_data`` maps every field outside
    the schema, and every value that failed its type, to its original JSON
    value (NULL when nothing was rescued). A line that is not a JSON
    object gives NULL fields and NULL ``_rescued_data``; with
    ``corrupt_column`` its text is kept in ``_corrupt_record``. Empty lines
    are skipped.
    """
    text = F.col(text_col)
    parsed = lines.filter(F.trim(text) != F.lit("")).select(
        *keep, text.alias("_line"), F.from_json(text, "map<string,variant>").alias("_m")
    )
    kept = [F.col(c) for c in parsed.columns[: len(keep)]]
    return parsed.select(*kept, *_json_fields(schema, rescue, corrupt_column))


def typed_value(text: Column, dtype: T.DataType) -> Column:
    """Text as a value of the type, or NULL where it does not convert."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return parse_local_timestamp(text).cast(dtype)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return parse_whole_number(text, dtype.simpleString())
    return F.trim(text).try_cast(dtype)


def typed_text(df: DataFrame, schema: T.StructType, keep: tuple = ()) -> DataFrame:
    """Text columns converted to ``schema`` types; values that do not convert become NULL."""
    return df.select(*keep, *[typed_value(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
