"""Order change log: clean log, quarantine, history and current state.

The raw orders table is the change log as landed (totals as text). The
clean log casts the total and the operation time and keeps changes that
pass three rules; the quarantine keeps the others with the names of the
rules they failed. The history folds the clean log into SCD type 2 keyed
by ``order_id`` and ordered by ``sequence_num``.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.parsing import parse_decimal_text
from terrace.operators import quality, scd
from terrace.session import job_session
from terrace.sources.tables import ORDER_CHANGES, read_table

# Rules of the clean order change log, in reporting order.
ORDER_RULES = {
    "valid_order_id": "order_id IS NOT NULL",
    "valid_order_total": "order_total_eur IS NOT NULL AND order_total_eur >= 0",
    "valid_cdc_operation": "op_type IN ('I', 'U', 'D') AND op_ts IS NOT NULL AND sequence_num IS NOT NULL",
}
ORDER_KEY = "order_id"
SEQUENCE = "sequence_num"
# Columns of the history besides the key; also the tie-break order.
HISTORY_PAYLOAD = [
    "customer_id",
    "order_status",
    "sales_channel",
    "order_total_eur",
    "item_count",
    "op_ts",
]
CLEAN_SCHEMA = (
    "order_id string, customer_id string, order_status string, sales_channel string, order_total_eur decimal(12,2), "
    "item_count int, op_type string, op_ts timestamp, sequence_num bigint, is_deleted boolean"
)
# Changes applied as deletes.
DELETE = "op_type = 'D'"
# A point in the sequence-number space, used by the point-in-time query.
DEFAULT_AS_OF_SEQUENCE = 17_710_000_000_000_000


@cache
def _typed() -> tuple[Column, ...]:
    return (
        F.col("order_id").cast("string"),
        F.col("customer_id").cast("string"),
        F.col("order_status").cast("string"),
        F.col("sales_channel").cast("string"),
        parse_decimal_text(F.col("order_total_eur").cast("string"), 12, 2).alias("order_total_eur"),
        F.col("item_count").try_cast("int").alias("item_count"),
        F.col("op_type").cast("string"),
        F.col("op_ts").try_cast("timestamp").alias("op_ts"),
        F.col("sequence_num").try_cast("bigint").alias("sequence_num"),
        F.col("is_deleted").try_cast("boolean").alias("is_deleted"),
    )


def type_changes(raw: DataFrame, keep: tuple = ()) -> DataFrame:
    """Typed change columns; casts never fail the run."""
    return raw.select(*_typed(), *keep)


def clean_changes(raw: DataFrame, keep: tuple = ()) -> DataFrame:
    return quality.keep_valid(type_changes(raw, keep), ORDER_RULES)


def quarantine_changes(raw: DataFrame) -> DataFrame:
    typed = type_changes(raw, keep=(F.col("order_total_eur").alias("raw_order_total_eur"),))
    return quality.quarantine(typed, ORDER_RULES, with_failed_rules=True)


def history_of(clean: DataFrame, arrival: str | None = None) -> DataFrame:
    return scd.fold_changes(clean, [ORDER_KEY], SEQUENCE, DELETE, HISTORY_PAYLOAD, arrival=arrival)


def raw_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(job_session(spark), base_dir, ORDER_CHANGES)


def clean_order_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean change log: typed changes passing all three order rules."""
    return clean_changes(raw_changes(spark, base_dir))


def quarantined_order_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes failing any order rule, with failed rule names and the original total."""
    return quarantine_changes(raw_changes(spark, base_dir))


def order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """SCD type 2 history of orders."""
    return history_of(clean_order_changes(spark, base_dir))


def current_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open versions of the order history: one row per live order."""
    return scd.current_versions(order_history(spark, base_dir))


def orders_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders as an SCD type 1 table: the latest change of each live order."""
    clean = clean_order_changes(spark, base_dir)
    return scd.latest_per_key(clean, [ORDER_KEY], SEQUENCE, DELETE, HISTORY_PAYLOAD)


def orders_as_of(spark: SparkSession, base_dir: str, sequence: int = DEFAULT_AS_OF_SEQUENCE) -> DataFrame:
    """Each order's version valid at sequence number ``sequence``."""
    return scd.as_of(order_history(spark, base_dir), F.lit(sequence).cast("bigint"))


def late_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions whose closing change landed strictly before the change that opened them.

    Arrival of a change is the earliest ``landed_at`` of its clean rows; it
    is computed inside the history fold, on the same key partitioning.
    """
    clean = clean_changes(raw_changes(spark, base_dir), keep=("landed_at",))
    history = history_of(clean, arrival="landed_at")
    return history.filter(
        F.col(scd.END).isNotNull() & (F.col("_end_arrival") < F.col("_start_arrival"))
    ).select(
        ORDER_KEY,
        scd.START,
        scd.END,
        F.col("_start_arrival").alias("start_landed_at"),
        F.col("_end_arrival").alias("end_landed_at"),
    )
