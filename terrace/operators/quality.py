"""Named data-quality rules (expectations) with quarantine.

A rule is a name and a SQL predicate over the typed row. A rule passes
only when its predicate is TRUE; FALSE and NULL both fail, so every input
row lands in exactly one of the kept and quarantined outputs.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, str]


@cache
def passes(predicate: str) -> Column:
    """TRUE when the rule holds; FALSE when it is FALSE or NULL."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def all_pass(rules: Rules) -> Column:
    return reduce(lambda a, b: a & b, [passes(p) for p in rules.values()])


def failed_rules(rules: Rules) -> Column:
    """Names of the failed rules, in rule order (empty when all pass)."""
    flagged = F.array(*[F.when(~passes(p), F.lit(name)) for name, p in rules.items()])
    return F.filter(flagged, lambda name: name.isNotNull())


def keep_valid(df: DataFrame, rules: Rules) -> DataFrame:
    """Rows passing every rule (expect-or-drop)."""
    return df.filter(all_pass(rules))


def quarantine(df: DataFrame, rules: Rules, with_failed_rules: bool = True) -> DataFrame:
    """Rows failing at least one rule, optionally with the failed rule names."""
    bad = df.filter(~all_pass(rules))
    if with_failed_rules:
        bad = bad.withColumn("failed_rules", failed_rules(rules))
    return bad


def rule_counts(df: DataFrame, dataset: str, rules: Rules) -> DataFrame:
    """(dataset, rule_name, failed_rows, passed_rows), one row per rule.

    One pass over the input with a global partial aggregation, then the
    per-rule counters are unpivoted.
    """
    aggs = []
    for i, predicate in enumerate(rules.values()):
        ok = passes(predicate)
        aggs.append(F.count_if(~ok).alias(f"f{i}"))
        aggs.append(F.count_if(ok).alias(f"p{i}"))
    totals = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule_name"),
                F.col(f"f{i}").alias("failed_rows"),
                F.col(f"p{i}").alias("passed_rows"),
            )
            for i, name in enumerate(rules)
        ]
    )
    return totals.select(F.lit(dataset).alias("dataset"), F.inline(entries))


def failures_by_group(df: DataFrame, dataset: str, rules: Rules, group: str) -> DataFrame:
    """(dataset, <group>, rule_name, failed_rows) for groups with failures.

    Counts are taken per group with map-side partial aggregation (one
    counter per rule) before any row is unpivoted, so a group holding a
    large share of the rows costs no more than others.
    """
    counts = df.groupBy(group).agg(
        *[F.count_if(~passes(p)).alias(f"f{i}") for i, p in enumerate(rules.values())]
    )
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("rule_name"), F.col(f"f{i}").alias("failed_rows"))
            for i, name in enumerate(rules)
        ]
    )
    return (
        counts.select(F.lit(dataset).alias("dataset"), F.col(group), F.inline(entries))
        .filter(F.col("failed_rows") > 0)
    )
