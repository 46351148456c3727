"""Remembered table schemas and the rules for evolving them.

A table's schema is saved as JSON beside its checkpoint, written and read
through Spark so it lives on the same shared storage. Before each run the
schema of newly landed files is compared with the saved one, and the
evolution mode decides what happens:

``addNewColumns``
    fields first seen now are appended; older rows read NULL.
``addNewColumnsWithTypeWidening``
    as above, and a column may widen losslessly (int to bigint, float to
    double, decimal to a larger decimal); any other type change fails.
``rescue``
    the schema stays fixed; unknown fields and values that fail their type
    are kept in the ``_rescued_data`` JSON column.
``failOnNewColumns``
    a new field fails the run before anything is written.
``none``
    the saved schema is used as it is; new fields are ignored.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import types as T

EVOLUTION_MODES = (
    "addNewColumns",
    "addNewColumnsWithTypeWidening",
    "rescue",
    "failOnNewColumns",
    "none",
)


class SchemaEvolutionError(RuntimeError):
    """Newly landed files do not fit the table's schema under its mode."""


def parse_ddl(ddl: str) -> T.StructType:
    return T._parse_datatype_string(ddl) if ddl.strip() else T.StructType([])


def save_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def load_schema(spark: SparkSession, path: str) -> T.StructType | None:
    try:
        rows = spark.read.text(path).collect()
    except AnalysisException:
        return None
    if not rows:
        return None
    return T.StructType.fromJson(json.loads(rows[0][0]))


def apply_hints(schema: T.StructType, hints: T.StructType) -> T.StructType:
    """Hinted columns take the hinted type; hinted columns not present are appended."""
    hinted = {f.name: f for f in hints.fields}
    fields = [
        T.StructField(f.name, hinted[f.name].dataType, True) if f.name in hinted else f
        for f in schema.fields
    ]
    names = {f.name for f in fields}
    fields += [T.StructField(f.name, f.dataType, True) for f in hints.fields if f.name not in names]
    return T.StructType(fields)


def _widens(old: T.DataType, new: T.DataType) -> bool:
    if isinstance(old, T.IntegerType) and isinstance(new, T.LongType):
        return True
    if isinstance(old, (T.ByteType, T.ShortType)) and isinstance(new, (T.IntegerType, T.LongType)):
        return True
    if isinstance(old, T.FloatType) and isinstance(new, T.DoubleType):
        return True
    if isinstance(old, T.DecimalType) and isinstance(new, T.DecimalType):
        return new.scale >= old.scale and (new.precision - new.scale) >= (old.precision - old.scale)
    return False


def evolve(saved: T.StructType | None, landed: T.StructType, mode: str) -> T.StructType:
    """The schema to read the next run with, given the saved one and that of new files."""
    if mode not in EVOLUTION_MODES:
        raise SchemaEvolutionError(f"unknown schema evolution mode {mode!r}")
    if saved is None:
        return landed
    known = {f.name: f for f in saved.fields}
    new_fields = [f for f in landed.fields if f.name not in known]
    if mode in ("none", "rescue"):
        return saved
    if mode == "failOnNewColumns":
        if new_fields:
            names = ", ".join(f.name for f in new_fields)
            raise SchemaEvolutionError(f"new files carry fields the table lacks: {names}")
        return saved
    fields = list(saved.fields)
    if mode == "addNewColumnsWithTypeWidening":
        for i, field in enumerate(fields):
            other = next((f for f in landed.fields if f.name == field.name), None)
            if other is None or other.dataType == field.dataType:
                continue
            if _widens(field.dataType, other.dataType):
                fields[i] = T.StructField(field.name, other.dataType, True)
            elif not _widens(other.dataType, field.dataType):
                raise SchemaEvolutionError(
                    f"column {field.name} changes type from {field.dataType.simpleString()} "
                    f"to {other.dataType.simpleString()}, which is not a lossless widening"
                )
    return T.StructType(fields + [T.StructField(f.name, f.dataType, True) for f in new_fields])


def merge_landed(schemas: list[T.StructType]) -> T.StructType:
    """Union of the schemas of several files, widening types where that is lossless."""
    merged: list[T.StructField] = []
    for schema in schemas:
        for field in schema.fields:
            at = next((i for i, f in enumerate(merged) if f.name == field.name), None)
            if at is None:
                merged.append(T.StructField(field.name, field.dataType, True))
            elif merged[at].dataType != field.dataType and _widens(merged[at].dataType, field.dataType):
                merged[at] = T.StructField(field.name, field.dataType, True)
    return T.StructType(merged)
