"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints are compared if they share an anchor. The anchors are the
words of the Hamming code on the upper 63 bits: every value lies within
one bit of exactly one of them (covering radius 1). Two fingerprints at
most ``d`` bits apart have a midpoint within ``ceil(d / 2)`` bits of both,
and the midpoint's anchor is within one more bit. So each fingerprint is
copied to every anchor within the covering radius plus half the distance,
which finds all pairs. For two bits these are 32 anchors, and at most 4034
different fingerprints can meet at one, however many documents share them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from terrace.llm.components import connected_components
from terrace.llm.tables import read, stored

_HASH_SEED = 42


def simhash(text: str | None, shingle: int) -> int:
    """64-bit SimHash over word shingles, as a signed integer; zero for a text without words.

    A-Z are lower-cased, words end at ASCII white space, repeated shingles
    count each time, and a text of fewer words is one shingle. A bit is set
    if it is set in over half of the shingles' hashes.
    """
    words = (text or "").encode().lower().split()  # bytes know ASCII letters and spaces only
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array(list(map(xxh64_intdigest, runs, repeat(_HASH_SEED))), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    counts = sum(part.sum(axis=0, dtype=np.uint8).astype(np.int64) for part in np.split(bits, range(255, len(bits), 255)))
    return int(np.packbits(2 * counts > len(bits), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([simhash(text, shingle) for text in texts.to_pylist()], pa.int64())

    return F.arrow_udf(of_batches, "long")(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _syndrome(value: Column) -> Column:
    """The bit to flip to reach the nearest anchor: the exclusive or of the positions of set bits."""
    parts = [
        F.bit_count(value.bitwiseAND(F.lit(_signed(sum(1 << k for k in range(64) if k >> j & 1))))) % 2 * (1 << j)
        for j in range(6)
    ]
    return sum(parts[1:], parts[0])


def anchored(prints: DataFrame, max_distance: int) -> DataFrame:
    """Copies of each fingerprint, one for every anchor in reach."""
    radius = 1 + (max_distance + 1) // 2
    flips = defaultdict(list)  # by syndrome, what leads from a value to an anchor
    for size in range(radius + 1):
        for places in combinations(range(1, 64), size):
            flips[int(np.bitwise_xor.reduce(places)) if places else 0].append(_signed(sum(1 << k for k in places)))
    table = prints.sparkSession.createDataFrame([(s, m) for s, masks in flips.items() for m in masks], "syndrome int, flip long")
    near = prints.withColumn("syndrome", _syndrome(F.col("fingerprint")).cast("int")).join(F.broadcast(table), "syndrome")
    anchor = F.col("fingerprint").bitwiseXOR(F.col("flip")).bitwiseAND(F.lit(-2))  # the lowest bit is outside the code
    return near.select(anchor.alias("anchor"), "fingerprint")


def _linked(values: list[int], max_distance: int) -> list[tuple[int, int]]:
    """Each value with the least one that leads to it over steps of the distance; nothing for the least."""
    members = np.unique(np.array(values, np.int64))
    near = np.bitwise_count((members[:, None] ^ members[None, :]).view(np.uint64)) <= max_distance
    label = np.arange(len(members))
    while True:
        least = np.where(near, label, len(label)).min(axis=1)
        if (least == label).all():
            return [(int(members[i]), int(members[j])) for i, j in enumerate(label) if i != j]
        label = least


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns doc_id, fingerprint (long) and component_id, the smallest id in
    the group. Null and blank texts share fingerprint zero; repeated rows
    are returned each; a row without an id joins its group but cannot name
    it, so component_id is null where no row of a group has an id.
    """
    printed = docs.select(F.col(id_col).alias("doc_id"), fingerprints(F.col(text_col), shingle).alias("fingerprint"))
    printed = stored(printed, "fingerprints")
    grouped = _components(printed, max_distance)
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return printed.join(grouped.join(first, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def _components(printed: DataFrame, max_distance: int) -> DataFrame:
    """Each fingerprint with the smallest id that has it and its component, the same for all that are linked."""
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))

    def links(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        for groups in batches:
            yield pa.array([[{"a": a, "b": b} for a, b in _linked(x, max_distance)] for x in groups.to_pylist()], kind)

    met = anchored(distinct.select("fingerprint"), max_distance).groupBy("anchor").agg(F.collect_list("fingerprint").alias("met"))
    found = F.arrow_udf(links, "array<struct<a: long, b: long>>")(F.col("met"))
    edges = met.where(F.size("met") > 1).select(F.inline(found)).distinct()
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return distinct.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def one_per_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest doc_id, once.

    All columns are kept. Different texts with the same doc_id, or with
    none, are judged each by itself; a row without a doc_id stays if no row
    of its group has one.
    """
    text_hash = F.xxhash64("text")
    printed = stored(docs.select("doc_id", text_hash.alias("text_hash"), fingerprints(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    groups = _components(printed, max_distance).select("fingerprint", "component")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    # Of each fingerprint first, so that a group of many copies is merged before it is joined.
    least = printed.groupBy("fingerprint").agg(F.min(row).alias("row")).join(groups, "fingerprint").groupBy("component").agg(F.min("row").alias("row"))
    copies = printed.groupBy("doc_id", "text_hash").agg((F.count("*") > 1).alias("repeated"))
    kept = least.select(F.col("row.doc_id").alias("doc_id"), F.col("row.text_hash").alias("text_hash"))
    kept = stored(kept.join(copies, kept["doc_id"].eqNullSafe(copies["doc_id"]) & (kept["text_hash"] == copies["text_hash"])).select(kept["*"], "repeated"), "kept")
    hashed = docs.withColumn("_text_hash", text_hash)

    def chosen(some: DataFrame) -> DataFrame:
        some = some.select(F.col("doc_id").alias("_kept_id"), F.col("text_hash").alias("_kept_hash"))
        return hashed.join(some, hashed["doc_id"].eqNullSafe(some["_kept_id"]) & (hashed["_text_hash"] == some["_kept_hash"]), "left_semi")

    # Only repeated rows pass a second shuffle with their texts. They are stored by themselves, so Spark knows how few they are.
    repeated = stored(kept.where("repeated"), "kept-repeated")
    return chosen(kept.where("not repeated")).unionByName(chosen(repeated).dropDuplicates(["doc_id", "_text_hash"])).drop("_text_hash")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
