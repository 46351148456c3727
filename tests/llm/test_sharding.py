"""Shards of the consistent-hash ring against a walk around it, one document at a time."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from terrace.llm import sharding
from terrace.llm.sharding import CELLS


def shards_of(rows, shards: int) -> dict[int, int]:
    return {r.id: r.shard for r in sharding.sharded(rows, F.col("id"), shards).select("id", "shard").collect()}


def test_shards_are_even_and_slots_have_no_gaps(spark, odd):
    rows = sharding.document_shards(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    slots: dict[int, list[int]] = {}
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
    sizes = [len(found) for found in slots.values()]
    assert len(slots) == 40 and max(sizes) - min(sizes) <= 1
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_only_documents_of_full_shards_move_on_and_each_to_the_next_free_place(spark):
    shards = 7
    ring = {r.cell: r for r in sharding.ring(spark, shards).collect()}
    assert set(ring) == set(range(CELLS)) and {r.shard for r in ring.values()} == set(range(shards))
    counts = {cell: 1 + cell % 3 for cell in range(0, CELLS, 97)}
    plan = sharding.pieces(spark.createDataFrame(list(counts.items()), "cell long, n long"), shards).collect()

    loads, total = Counter(), sum(counts.values())
    for cell, n in counts.items():
        loads[ring[cell].shard] += n
    room = {shard: total // shards + (shard < total % shards) for shard in range(shards)}
    assert {shard: sum(p.n for p in plan if p.shard == shard) for shard in range(shards)} == room
    for cell, n in counts.items():
        parts = sorted((p.begin, p.begin + p.n) for p in plan if p.cell == cell)
        assert parts[0][0] == 0 and parts[-1][1] == n and all(a[1] == b[0] for a, b in zip(parts, parts[1:]))
    gone = {cell: sum(p.n for p in plan if p.cell == cell and p.shard != ring[cell].shard) for cell in counts}
    for shard in range(shards):  # a shard sends on just what it cannot hold
        assert sum(gone[cell] for cell in counts if ring[cell].shard == shard) == max(0, loads[shard] - room[shard])

    # Walk: free places of a shard lie at its nodes in equal parts, and whoever was sent on takes the next one.
    free: dict[int, int] = {}
    for shard in range(shards):
        nodes = [cell for cell in range(CELLS) if ring[cell].is_node and ring[cell].shard == shard]
        spare = max(0, room[shard] - loads[shard])
        for i, cell in enumerate(nodes):
            free[cell] = spare * (i + 1) // len(nodes) - spare * i // len(nodes)
    waiting, taken = 0, Counter()
    for lap in range(2):
        for cell in range(CELLS):
            waiting += gone.get(cell, 0) if lap == 0 else 0
            used = min(waiting, free.get(cell, 0))
            free[cell] = free.get(cell, 0) - used
            waiting -= used
            taken[ring[cell].shard] += used
    moved = Counter()
    for p in plan:
        if p.shard != ring[p.cell].shard:
            moved[p.shard] += p.n
    assert waiting == 0 and +taken == moved


def test_few_documents_move_when_shards_or_documents_are_added(spark):
    rows = spark.range(20000)
    before, grown = shards_of(rows, 20), shards_of(rows, 21)
    assert sum(before[i] != grown[i] for i in before) < 0.2 * len(before)
    more = shards_of(spark.range(20400), 20)
    assert sum(before[i] != more[i] for i in before) < 0.1 * len(before)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards_and_clashing_names(spark, count):
    rows = spark.range(count).select("id", F.lit("a").alias("cell"), F.lit("b").alias("Shard"), F.lit(None).cast("string").alias("rank"))
    found = sharding.sharded(rows, F.col("id"), 5).collect()
    assert len(found) == count and all(r.slot == 0 and r.cell == "a" for r in found)
    assert len({r["shard"] for r in found}) == count


def test_one_key_for_all_rows_fills_every_shard_evenly(spark):
    rows = spark.range(100).select(F.lit(None).cast("long").alias("key"), "id")
    sizes = Counter(r.shard for r in sharding.sharded(rows, F.col("key"), 8).collect())
    assert sorted(sizes.values()) == [12] * 4 + [13] * 4
