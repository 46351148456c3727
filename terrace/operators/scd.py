"""Slowly changing dimensions from change logs and from full snapshots.

Change log to history (type 2)
  Keyed changes carry a sequence number that alone decides their order,
  whatever the order of arrival. Per (key, sequence) one change counts: a
  delete wins, then the greatest payload (NULL lowest); exact repeats
  collapse. Every kept insert or update opens a version
  ``[__START_AT, __END_AT)`` that the key's next kept change closes
  (deletes included). Deletes open nothing, so a delete with no earlier
  change yields nothing and a change after a delete starts a new version
  after a gap.

  The tie-break is a grouped aggregate per (key, sequence), merged
  map-side, so any number of redelivered copies collapses before the
  shuffle; the version bounds are then window functions over each key's
  distinct changes.

Snapshots to history (type 2)
  Full exports listed at distinct dates: a version starts where an entity
  is listed and either was missing from the previous export or had other
  attributes; it ends at the next export where it is missing or changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "__START_AT"
END = "__END_AT"
#: Marks the latest change of a key as a delete.
DELETED = "_is_delete"


def _tie_rank(is_delete: Column | str, payload: Sequence[str]) -> Column:
    if isinstance(is_delete, str):
        is_delete = F.expr(is_delete)
    return F.struct(F.coalesce(is_delete, F.lit(False)).alias("_is_delete"), *[F.col(c) for c in payload])


def distinct_changes(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    is_delete: Column | str,
    payload: Sequence[str],
    *more: Column,
) -> DataFrame:
    """The one change that counts per (key, sequence), deletes included.

    Columns: keys, sequence, ``_rank`` (a struct of ``_is_delete`` and the
    payload) and any ``more`` aggregates. Merges map-side.
    """
    chosen = F.max(_tie_rank(is_delete, payload)).alias("_rank")
    return changes.groupBy(*keys, sequence_by).agg(chosen, *more)


def fold_changes(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    is_delete: Column | str,
    payload: Sequence[str],
    arrival: str | None = None,
) -> DataFrame:
    """Type 2 history of a change log: ``keys + payload + [__START_AT, __END_AT]``.

    ``payload`` lists the columns kept in the history (control columns are
    left out by not naming them); their order is also the tie-break order.
    With ``arrival`` (a timestamp column), two more columns give the
    earliest arrival of the opening and of the closing change:
    ``_start_arrival`` and ``_end_arrival``.

    Two steps. First, one change per (key, sequence) is chosen by a
    grouped ``max`` of the tie rank, which aggregates map-side, so
    redelivered copies collapse before any shuffle however many there
    are. Then each key's distinct changes are ordered by sequence and the
    next one bounds each version.
    """
    keys = list(keys)
    arrivals = [F.min(arrival).alias("_arrival")] if arrival else []
    winners = distinct_changes(changes, keys, sequence_by, is_delete, payload, *arrivals)
    in_sequence = Window.partitionBy(*keys).orderBy(F.col(sequence_by).asc())
    bounded = winners.withColumn(END, F.lead(sequence_by).over(in_sequence))
    if arrival:
        bounded = bounded.withColumn("_end_arrival", F.lead("_arrival").over(in_sequence))
    versions = bounded.filter(~F.col("_rank._is_delete"))
    out = keys + [F.col(f"_rank.{c}").alias(c) for c in payload if c not in keys]
    out += [F.col(sequence_by).alias(START), END]
    if arrival:
        out += [F.col("_arrival").alias("_start_arrival"), "_end_arrival"]
    return versions.select(*out)


def latest_changes(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    is_delete: Column | str,
    payload: Sequence[str],
) -> DataFrame:
    """Per key the change with the greatest sequence, deletes marked in ``DELETED``.

    Implemented as a grouped ``max`` of (sequence, tie rank, payload),
    which aggregates partially on the map side before the shuffle.
    """
    keys = list(keys)
    best = changes.groupBy(*keys).agg(
        F.max(
            F.struct(
                F.col(sequence_by).alias("_seq"),
                _tie_rank(is_delete, payload).alias("_rank"),
            )
        ).alias("_best")
    )
    return best.select(
        *keys,
        F.col("_best._seq").alias(sequence_by),
        F.col("_best._rank._is_delete").alias(DELETED),
        *[F.col(f"_best._rank.{c}").alias(c) for c in payload if c not in keys],
    )


def latest_per_key(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    is_delete: Column | str,
    payload: Sequence[str],
) -> DataFrame:
    """Type 1 upsert: per key the change with the greatest sequence, unless a delete."""
    latest = latest_changes(changes, keys, sequence_by, is_delete, payload).filter(~F.col(DELETED))
    return latest.select(*keys, *[c for c in payload if c not in keys])


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions of a type 2 history."""
    return history.filter(F.col(END).isNull())


def as_of(history: DataFrame, point: Column) -> DataFrame:
    """Versions valid at ``point``: ``__START_AT <= point < __END_AT`` (open end included)."""
    return history.filter(
        (F.col(START) <= point) & (F.col(END).isNull() | (point < F.col(END)))
    )


def _null_safe_equal(columns: Sequence[str], prefix: str) -> Column:
    return reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.col(prefix + c)) for c in columns],
    )


def snapshots_to_history(
    snapshots: DataFrame,
    keys: Sequence[str],
    snapshot_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Type 2 history from full snapshots: ``keys + attributes + [__START_AT, __END_AT]``.

    The snapshot dates are numbered once. That list has one row per
    export (it grows with the calendar, not with the data), so the join
    back to the listings is left to adaptive execution, which broadcasts
    it after measuring its size. Copies of a listing collapse map-side;
    the walk over each entity's listings is one shuffle on the key, and
    the grouping into versions reuses it.
    """
    keys = list(keys)
    attributes = list(attributes)
    dates = (
        snapshots.select(snapshot_col)
        .distinct()
        .withColumn("_idx", F.row_number().over(Window.orderBy(snapshot_col)))
        .withColumn("_next_date", F.lead(snapshot_col).over(Window.orderBy(snapshot_col)))
    )
    # Repeated listings at one date are identical copies; they collapse map-side.
    listings = snapshots.select(*keys, snapshot_col, *attributes).dropDuplicates([*keys, snapshot_col])
    distinct = listings.join(dates, snapshot_col)
    walk = Window.partitionBy(*keys).orderBy("_idx")
    prev = distinct.select(
        "*",
        F.lag("_idx").over(walk).alias("_before_idx"),
        *[F.lag(c).over(walk).alias("_before_" + c) for c in attributes],
    )
    starts = prev.withColumn(
        "_starts",
        (
            F.col("_before_idx").isNull()
            | (F.col("_before_idx") != F.col("_idx") - 1)
            | ~_null_safe_equal(attributes, "_before_")
        ).cast("int"),
    ).withColumn(
        "_version",
        F.sum("_starts").over(walk.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    versions = starts.groupBy(*keys, "_version").agg(
        F.min_by(F.struct(*[F.col(c) for c in attributes]), F.col("_idx")).alias("_attrs"),
        F.min(snapshot_col).alias(START),
        F.max_by(F.col("_next_date"), F.col("_idx")).alias(END),
    )
    return versions.select(*keys, *[F.col("_attrs." + c).alias(c) for c in attributes], START, END)


def apply_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    snapshot_date,
) -> DataFrame:
    """History after one more full snapshot taken at ``snapshot_date``.

    The date must be later than every snapshot already applied. Closed
    versions stay as they are. An open version stays open when its entity
    is listed with the same attributes (compared null-safely); it closes
    at the new date when the entity is missing or changed, and a changed
    or newly listed entity opens a version there. The result equals the
    history rebuilt from all snapshots (``snapshots_to_history``).

    Only open versions meet the snapshot, in one full outer join on the
    key; their number is bounded by the entities listed at the last date.
    """
    keys = list(keys)
    attributes = list(attributes)
    date_type = history.schema[START].dataType
    day = F.lit(snapshot_date).cast(date_type)
    no_end = F.lit(None).cast(date_type)
    closed = history.filter(F.col(END).isNotNull())
    open_now = history.filter(F.col(END).isNull()).select(
        *keys,
        *[F.col(c).alias("_old_" + c) for c in attributes],
        F.col(START).alias("_old_start"),
        F.lit(True).alias("_was_open"),
    )
    listed = snapshot.select(*keys, *attributes).dropDuplicates(keys).withColumn("_listed", F.lit(True))
    met = open_now.join(listed, keys, "full_outer")
    was_open = F.coalesce(F.col("_was_open"), F.lit(False))
    is_listed = F.coalesce(F.col("_listed"), F.lit(False))
    stays_open = was_open & is_listed & _null_safe_equal(attributes, "_old_")
    previous = met.filter(was_open).select(
        *keys,
        *[F.col("_old_" + c).alias(c) for c in attributes],
        F.col("_old_start").alias(START),
        F.when(stays_open, no_end).otherwise(day).alias(END),
    )
    opened = met.filter(is_listed & ~stays_open).select(*keys, *attributes, day.alias(START), no_end.alias(END))
    return closed.unionByName(previous).unionByName(opened)
