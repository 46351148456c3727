"""The files of one batch, read by their own schemas and brought to the table's.

Files that landed together may differ: a column is new, moved or has a wider
type. They are grouped by the schema that they themselves carry (a CSV
file's header line, a Parquet file's footer), each group is read with it,
and columns then meet by name. With rescue, what the table has no place
for is kept as text in ``_rescued_data``: columns that it lacks and values
that do not convert.
"""

from __future__ import annotations

from functools import cache, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrace.sources import files

Group = tuple[T.StructType, list[str]]
_NUMBERS = (T.NumericType,)


def csv_groups(spark: SparkSession, paths: list[str], options: dict) -> list[Group]:
    """CSV files by their header line, all columns as text. Files without any line are left out."""
    lines = spark.read.text(paths).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("begin")
    )
    headers = lines.where("begin = 0").groupBy("file").agg(F.first("value").alias("header"))
    separator = options.get("sep", options.get("delimiter", ","))
    found: dict[tuple[str, ...], list[str]] = {}
    for row in headers.orderBy("file").collect():  # one per file, as in Spark's own listing
        names = tuple(name.strip().strip('"') for name in row.header.lstrip("﻿").rstrip("\r").split(separator))
        found.setdefault(names, []).append(row.file)
    return [(T.StructType([T.StructField(name, T.StringType()) for name in names]), group) for names, group in found.items()]


def parquet_groups(spark: SparkSession, paths: list[str], options: dict) -> list[Group]:
    """Parquet files in groups whose schemas merge; files with conflicting types are told apart by halving."""
    try:
        return [(files.read_files(spark, "parquet", paths, {**options, "mergeSchema": "true"}).schema, paths)]
    except (PySparkException, Py4JJavaError):  # schemas that do not merge reach Python as either
        if len(paths) == 1:
            raise
    half = len(paths) // 2
    return parquet_groups(spark, paths[:half], options) + parquet_groups(spark, paths[half:], options)


def groups_of(spark: SparkSession, fmt: str, paths: list[str], options: dict) -> list[Group]:
    """Files by their own schema; formats that name fields in every record form one group."""
    if fmt == "csv":
        return csv_groups(spark, paths, options)
    if fmt == "parquet":
        return parquet_groups(spark, sorted(paths), options)
    return [(files.read_files(spark, fmt, paths, options).schema, paths)]


def converted(value: Column, own: T.DataType, wanted: T.DataType) -> Column:
    """The value in the wanted type, or NULL where that would change it."""
    if own == wanted:
        return value
    if isinstance(own, T.StringType):
        return files.typed_value(value, wanted)
    typed = value.try_cast(wanted)
    if isinstance(own, _NUMBERS) and isinstance(wanted, _NUMBERS):
        return F.when(typed.try_cast(own) == value, typed)
    return typed


@cache
def _conformed(names: tuple[str, ...], own: T.StructType, schema: T.StructType, rescue: bool) -> tuple[Column, ...]:
    """The columns of ``conform`` besides those to keep; built once per pair of schemas."""
    given = {field.name: (F.col(f"`{name}`"), field.dataType) for name, field in reversed(list(zip(names, own.fields, strict=True)))}
    columns, lost = [], []
    for field in schema.fields:
        if field.name not in given:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value, kind = given[field.name]
        typed = converted(value, kind, field.dataType)
        columns.append(typed.cast(field.dataType).alias(field.name))
        lost.append(F.when(typed.isNull(), value.cast("string")).alias(field.name))
    if rescue:
        lost += [value.cast("string").alias(name) for name, (value, _) in given.items() if name not in schema.names]
        packed = F.to_json(F.struct(*lost)) if lost else F.lit("{}")  # fields that are NULL are left out
        columns.append(F.nullif(packed, F.lit("{}")).alias(files.RESCUED))
    return tuple(columns)


def conform(frame: DataFrame, own: T.StructType, schema: T.StructType, keep: list[Column], rescue: bool) -> DataFrame:
    """``keep``, the columns of ``schema`` by exact name, and with ``rescue`` what they do not hold.

    The frame's columns have the order of ``own`` and any names. Of columns
    that share a name the first counts.
    """
    return frame.select(*keep, *_conformed(tuple(frame.columns), own, schema, rescue))


def read_groups(
    spark: SparkSession, fmt: str, groups: list[Group], schema: T.StructType, options: dict, keep: list[Column], rescue: bool = False
) -> DataFrame:
    """All rows of the groups under one schema."""
    frames = []
    for own, paths in groups:
        reader = spark.read.format(files.FORMATS[fmt]).options(**options)
        if fmt == "csv":  # bound by position, as header names may differ in nothing but case
            places = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(own))])
            reader = reader.schema(places).option("header", "true").option("enforceSchema", "true")
        else:
            own = own if fmt == "parquet" else schema  # other formats name the fields of every record
            reader = reader.schema(own)
        frames.append(conform(reader.load(paths), own, schema, keep, rescue))
    return reduce(DataFrame.unionByName, frames)
