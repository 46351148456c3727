"""Data-quality metrics over the event and order rules.

Rule counts are the expectation metrics a job reports per run; the
per-file breakdown points triage at the landed files that carry bad rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators import quality
from terrace.plans import events, orders


def rule_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(dataset, rule_name, failed_rows, passed_rows) for every event and order rule."""
    typed_events = events.type_events(events.raw_events(spark, base_dir))
    typed_orders = orders.type_changes(orders.raw_changes(spark, base_dir))
    return quality.rule_counts(typed_events, "events", events.EVENT_RULES).unionByName(
        quality.rule_counts(typed_orders, "orders", orders.ORDER_RULES)
    )


def failures_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """(dataset, source_file, rule_name, failed_rows) where a file has failing rows."""
    typed_events = events.type_events(events.raw_events(spark, base_dir), keep=("source_file",))
    typed_orders = orders.type_changes(orders.raw_changes(spark, base_dir), keep=(F.col("source_file"),))
    return quality.failures_by_group(
        typed_events, "events", events.EVENT_RULES, "source_file"
    ).unionByName(quality.failures_by_group(typed_orders, "orders", orders.ORDER_RULES, "source_file"))
