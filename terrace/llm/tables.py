"""Reading the text tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from terrace.session import new_workspace


def in_small_batches(frame: DataFrame) -> DataFrame:
    """Have Python workers get whole texts a few at a time, so that long ones do not add up in their memory."""
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return frame


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return in_small_batches(spark.read.parquet(f"{base_dir}/{table}.parquet"))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a result once under the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on executors that
    may be lost.
    """
    path = new_workspace(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder ``TOKENIZER_DIR`` names.

    The same path must exist on every worker.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
