"""Deal documents to shards on a consistent-hash ring with bounded loads.

The ring is cut into cells. Every shard owns the cells up to its virtual
nodes, and a document belongs to the cell its id hashes to. A shard takes
no more than its share of all documents: what a full shard cannot hold
goes on clockwise to the next virtual nodes with room, where a shard
offers its room in equal parts. Shard sizes then differ by one at most, and
adding a shard or documents moves few of the others.

Only document counts per cell decide where the pieces of a cell go. This
table has as many rows as the ring has cells, whatever the number of
documents; documents are then numbered within their cell and look up
their piece. Everything is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.llm.tables import read

#: Cells of the ring, the most rows that the table of pieces is made from.
CELLS = 1 << 16
_NODES_PER_SHARD = 256


def _parts(amount: str, numerator: str, share: str, whole: str) -> Column:
    """What the next ``share`` of ``whole`` gets when ``amount`` is dealt out in proportion, in whole numbers."""
    exact = f"cast({amount} as decimal(19, 0))"
    return F.expr(f"cast({exact} * {numerator} div {whole} - {exact} * ({numerator} - {share}) div {whole} as long)")


def ring(spark: SparkSession, shards: int) -> DataFrame:
    """(cell, shard, is_node): the shard that owns each cell, and whether one of its virtual nodes lies there."""
    whole = Window.partitionBy()
    nodes = spark.range(shards * _NODES_PER_SHARD).select(
        F.pmod(F.xxhash64(F.lit("virtual node"), "id"), F.lit(CELLS)).alias("cell"), F.expr(f"cast(id div {_NODES_PER_SHARD} as int)").alias("node")
    )
    cells = spark.range(CELLS).select(F.col("id").alias("cell")).join(nodes.groupBy("cell").agg(F.min("node").alias("node")), "cell", "left")
    following = F.last("node", ignorenulls=True).over(Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.min_by("node", F.when(F.col("node").isNotNull(), F.col("cell"))).over(whole)
    return cells.select("cell", F.coalesce(following, first).alias("shard"), F.col("node").isNotNull().alias("is_node"))


def pieces(counts: DataFrame, shards: int) -> DataFrame:
    """Where the documents of each cell go: (cell, begin, n, shard, slot).

    ``counts`` has (cell, n). Documents ``begin`` to ``begin + n - 1`` of a
    cell take the places from ``slot`` on in the shard.
    """
    whole, clockwise, of_shard = Window.partitionBy(), Window.orderBy("cell"), Window.partitionBy("shard")
    in_turn = of_shard.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owned = ring(counts.sparkSession, shards).join(counts, "cell", "left").select("cell", "shard", "is_node", F.coalesce("n", F.lit(0)).alias("n"))
    loads = owned.select(
        "*",
        F.sum("n").over(whole).alias("total"),
        F.sum("n").over(of_shard).alias("load"),
        F.sum("n").over(in_turn).alias("so_far"),
        F.count_if("is_node").over(of_shard).alias("nodes"),
        F.count_if("is_node").over(in_turn).alias("node"),
    ).withColumn("room", F.expr(f"total div {shards} + if(shard < total % {shards}, 1, 0)"))
    split = loads.select(
        "cell",
        "shard",
        "n",
        F.when(F.expr("load > room"), _parts("room", "so_far", "n", "load")).otherwise(F.col("n")).alias("kept"),
        F.when(F.expr("load < room and is_node"), _parts("(room - load)", "node", "1", "nodes")).otherwise(F.lit(0)).alias("spare"),
    ).withColumn("over", F.expr("n - kept"))

    # The k-th document without a place takes the k-th free place, counted from a cell that nothing passes.
    turn = clockwise.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = split.select("*", F.sum("over").over(turn).alias("over_to"), F.sum("spare").over(turn).alias("spare_to"))
    start = F.min(F.struct(F.expr("over_to - spare_to"), "cell", "over_to", "spare_to")).over(whole)
    turned = sums.select("*", start.alias("start"), F.sum("over").over(whole).alias("moving"))
    behind = F.expr("if(cell <= start.cell, moving, 0)")
    leaving = turned.where("over > 0").select(
        (F.expr("over_to - over - start.over_to") + behind).alias("at"), "moving", "cell", F.col("kept").alias("begin"), F.lit(None).cast("int").alias("shard")
    )
    free = turned.where("spare > 0").select(
        (F.expr("spare_to - spare - start.spare_to") + behind).alias("at"), "moving", F.lit(None).cast("long").alias("cell"), F.lit(None).cast("long").alias("begin"), "shard"
    )
    cuts = leaving.unionByName(free).groupBy("at", "moving").agg(F.max(F.when(F.col("cell").isNotNull(), F.struct("cell", "begin", "at"))).alias("from"), F.max("shard").alias("shard"))
    order = Window.orderBy("at")
    moved = cuts.select(
        "at",
        (F.lead("at").over(order)).alias("next"),
        "moving",
        F.last("from", ignorenulls=True).over(order).alias("from"),
        F.last("shard", ignorenulls=True).over(order).alias("shard"),
    ).select("from.cell", F.expr("from.begin + at - from.at").alias("begin"), F.expr("coalesce(next, moving) - at").alias("n"), "shard")
    home = split.where("kept > 0").select("cell", F.lit(0).cast("long").alias("begin"), F.col("kept").alias("n"), "shard")
    filled = F.sum("n").over(of_shard.orderBy("cell", "begin").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return home.unionByName(moved).select("*", (filled - F.col("n")).alias("slot"))


def sharded(rows: DataFrame, key: Column, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    Row counts of shards differ by one at most; with fewer rows than shards
    some stay empty. Rows with an equal or null key start from one cell and
    still fill no shard beyond its share; repeated rows keep their number.
    Columns named shard or slot are replaced. No rows give no rows.
    """
    payload = [name for name in rows.columns if name.lower() not in ("shard", "slot")]
    placed = rows.select(F.struct(*payload).alias("row"), F.xxhash64(key).alias("hash")).withColumn("cell", F.pmod("hash", F.lit(CELLS)))
    plan = pieces(placed.groupBy("cell").agg(F.count("*").alias("n")), shards).withColumnRenamed("cell", "of")
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("hash", "row")) - 1
    found = placed.select("row", "cell", rank.alias("rank")).join(plan, F.expr("cell = of and rank >= begin and rank < begin + n"))
    return found.select("row.*", "shard", F.expr("slot + rank - begin").alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents to 40 shards of equal row counts by their doc_id."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, base_dir, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = sharded(docs, F.col("doc_id"), 40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
