"""Avro binary encoding of records, for message payloads.

Spark's own ``from_avro``/``to_avro`` need the spark-avro module on the
class path. Encoding is built here from core expressions instead (a
record of strings is a zigzag varint length before each UTF-8 value), so
it runs JVM-side everywhere. Decoding uses the native function when the
module is loaded, else an Arrow-batched pandas UDF that decodes one
column batch at a time on the executors.
"""

from __future__ import annotations

import json
import struct as _struct
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Avro primitive types this codec handles, with their Spark types.
_PRIMITIVES = {
    "string": T.StringType(),
    "bytes": T.BinaryType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}


class AvroSchemaError(ValueError):
    """The Avro schema uses a type this codec does not handle."""


class AvroDecodeError(ValueError):
    """A payload is not a valid encoding of the record."""


def parse_record_schema(schema_json: str) -> list[tuple[str, str, bool]]:
    """Fields of a flat record schema as (name, primitive type, nullable).

    Records of primitives and of two-branch unions with "null" are
    accepted; any other schema is rejected up front.
    """
    schema = json.loads(schema_json)
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise AvroSchemaError("expected an Avro record schema")
    fields = []
    for field in schema["fields"]:
        ftype = field["type"]
        nullable = False
        if isinstance(ftype, list):
            branches = [b for b in ftype if b != "null"]
            if len(ftype) != 2 or len(branches) != 1:
                raise AvroSchemaError(f"field {field['name']}: only [null, T] unions are supported")
            nullable = True
            null_first = ftype[0] == "null"
            ftype = branches[0]
            if not null_first:
                nullable = "second"
        if ftype not in _PRIMITIVES:
            raise AvroSchemaError(f"field {field['name']}: type {ftype!r} is not supported")
        fields.append((field["name"], ftype, nullable))
    return fields


def record_spark_type(schema_json: str) -> T.StructType:
    return T.StructType(
        [T.StructField(n, _PRIMITIVES[t], bool(nullable)) for n, t, nullable in parse_record_schema(schema_json)]
    )


# ---------------------------------------------------------------- encoding


# Every byte value 0..255 in order; substring of it turns a number into one byte.
_BYTE_VALUES = bytes(range(256))


def _byte(value: Column) -> Column:
    """A value in 0..255 as one byte of binary."""
    return F.substring(F.lit(bytearray(_BYTE_VALUES)), value.cast("int") + 1, F.lit(1))


def _varint_bytes(value: Column, max_bytes: int = 5) -> Column:
    """Unsigned LEB128 varint of a non-negative long, as binary.

    Values below 128 (every string shorter than 64 bytes) take the
    one-byte branch.
    """
    parts = []
    for i in range(max_bytes):
        rest = F.shiftright(value, 7 * i)
        chunk = rest.bitwiseAND(F.lit(127))
        more = F.shiftright(value, 7 * (i + 1)) > 0
        byte = _byte(F.when(more, chunk.bitwiseOR(F.lit(128))).otherwise(chunk))
        parts.append(byte if i == 0 else F.when(rest > 0, byte).otherwise(F.lit(bytearray())))
    return F.when(value < 128, _byte(value)).otherwise(F.concat(*parts))


def with_string_record(df: DataFrame, schema_json: str, columns: dict[str, Column], alias: str) -> DataFrame:
    """Add column ``alias``: the bare Avro encoding (no header, no framing) of a record of strings.

    Each field is written as the zigzag varint of its UTF-8 byte length,
    then the bytes, by one expression over the array of all fields.
    """
    fields = parse_record_schema(schema_json)
    for name, ftype, nullable in fields:
        if ftype != "string" or nullable:
            raise AvroSchemaError(f"field {name}: the encoder writes non-null strings only")
    utf8 = F.array(*[F.encode(columns[name], "UTF-8") for name, _, _ in fields])
    written = F.transform(utf8, lambda text: F.concat(_varint_bytes(F.octet_length(text).cast("long") * 2), text))
    return df.withColumn(alias, F.aggregate(written, F.lit(bytearray()), lambda record, field: F.concat(record, field)))


# ---------------------------------------------------------------- decoding


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    while True:
        if pos >= len(buf):
            raise AvroDecodeError("payload ends inside a varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise AvroDecodeError("varint longer than 10 bytes")
    return (acc >> 1) ^ -(acc & 1), pos


def _read_value(buf: bytes, pos: int, ftype: str):
    if ftype in ("int", "long"):
        return _read_long(buf, pos)
    if ftype in ("string", "bytes"):
        n, pos = _read_long(buf, pos)
        if n < 0 or pos + n > len(buf):
            raise AvroDecodeError("length runs past the payload")
        raw = bytes(buf[pos : pos + n])
        if ftype == "string":
            try:
                return raw.decode("utf-8"), pos + n
            except UnicodeDecodeError as exc:
                raise AvroDecodeError("string is not UTF-8") from exc
        return raw, pos + n
    if ftype == "boolean":
        if pos >= len(buf):
            raise AvroDecodeError("payload ends inside a boolean")
        return buf[pos] != 0, pos + 1
    if ftype == "float":
        if pos + 4 > len(buf):
            raise AvroDecodeError("payload ends inside a float")
        return _struct.unpack("<f", buf[pos : pos + 4])[0], pos + 4
    if pos + 8 > len(buf):
        raise AvroDecodeError("payload ends inside a double")
    return _struct.unpack("<d", buf[pos : pos + 8])[0], pos + 8


def decode_record(buf: bytes, fields: list[tuple[str, str, bool]]) -> dict:
    """Decode one bare Avro record; the whole payload must be consumed."""
    out = {}
    pos = 0
    for name, ftype, nullable in fields:
        if nullable:
            branch, pos = _read_long(buf, pos)
            null_branch = 0 if nullable is True else 1
            if branch == null_branch:
                out[name] = None
                continue
            if branch != 1 - null_branch:
                raise AvroDecodeError(f"field {name}: bad union branch {branch}")
        out[name], pos = _read_value(buf, pos, ftype)
    if pos != len(buf):
        raise AvroDecodeError(f"{len(buf) - pos} trailing bytes after the record")
    return out


def _decoder_udf(schema_json: str):
    # Ship this module's decoder with the UDF, so executors need no install of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    fields = parse_record_schema(schema_json)
    names = [n for n, _, _ in fields]

    @F.pandas_udf(record_spark_type(schema_json))
    def decode(payloads: pd.Series) -> pd.DataFrame:
        rows = []
        for payload in payloads:
            if payload is None:
                rows.append(dict.fromkeys(names))
            else:
                rows.append(decode_record(payload, fields))
        return pd.DataFrame(rows, columns=names)

    return decode


def decode_avro(df: DataFrame, payload: str, schema_json: str, alias: str) -> DataFrame:
    """Add column ``alias``: the record decoded from binary column ``payload``.

    A payload that does not decode fails the run rather than yielding rows.
    """
    try:
        from pyspark.sql.avro.functions import from_avro

        return df.withColumn(alias, from_avro(F.col(payload), schema_json, {"mode": "FAILFAST"}))
    except (AnalysisException, ImportError, TypeError):
        pass
    except Exception as exc:
        if "AVRO_NOT_LOADED" not in str(exc):
            raise
    return df.withColumn(alias, _decoder_udf(schema_json)(F.col(payload)))
