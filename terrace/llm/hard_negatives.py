"""Mine hard negatives: rows of another label that score just below an anchor's positives.

Anchors are searched against all rows in blocks of bounded size, each in
two passes: the first finds every anchor's positives, the second the
negatives whose score lies in a window below them. Within a block the
anchors form a minimum spanning tree. A row's score with the anchor at one
end of an edge, give or take the edge's length times the row's norm, bounds
its score at the other end. Exact scores are computed only for rows whose
bounds reach into the window that the anchor still looks for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.llm.tables import read, stored
from terrace.llm.vectors import is_finite, matrix, whole

_ANCHORS_PER_BLOCK = 4096
_ROWS_AT_ONCE = 8192
_FOUND = "anchor_id long, vec_id long, score long"
_EXACT = 2.0**53  # whole numbers below it are exact in double precision


@dataclass
class AnchorTree:
    """A block of anchors in an order that visits a spanning tree from its root.

    A node's largest branch comes last, so that few nodes still have
    branches to visit at any time, at most the logarithm of their number.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    visits: list[tuple[int, int, float, bool]]  # node, parent (-1: none), edge length, whether more branches follow

    @classmethod
    def of(cls, ids: list[int], labels: list[int], vectors: np.ndarray) -> AnchorTree:
        count = len(ids)
        exact = vectors.astype(np.float64)
        nearest, parent, order = np.full(count, np.inf), np.full(count, -1), []
        left = np.ones(count, bool)
        node = 0
        for _ in range(count):  # Prim: always attach the anchor nearest to the tree
            left[node] = False
            order.append(node)
            apart = np.sqrt(((exact - exact[node]) ** 2).sum(axis=1))
            closer = left & (apart < nearest)
            nearest[closer], parent[closer] = apart[closer], node
            node = int(np.where(left, nearest, np.inf).argmin())
        size, branches = np.ones(count, int), [[] for _ in range(count)]
        for node in reversed(order[1:]):
            size[parent[node]] += size[node]
            branches[parent[node]].append(node)
        visits, open_nodes = [], [(0, False)] if count else []
        while open_nodes:
            node, more = open_nodes.pop()
            visits.append((node, int(parent[node]), float(nearest[node]) if node else 0.0, more))
            by_size = sorted(branches[node], key=lambda branch: -size[branch])
            open_nodes += [(branch, at > 0) for at, branch in enumerate(by_size)]
        return cls(np.array(ids, np.int64), np.array(labels, np.int64), vectors, visits)


def _best_first(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.lexsort((ids, -scores))


def search(rows: DataFrame, tree: AnchorTree, keep: Callable, window: Callable) -> DataFrame:
    """(anchor_id, vec_id, score) of the rows that ``keep`` retains for each anchor, task by task.

    ``window(anchor, kept scores)`` gives the scores still of use and
    whether the label must equal the anchor's; ``keep(anchor, scores)``
    picks from scores in falling order. A task holds what it has kept for
    each anchor and one group of rows.
    """
    width = tree.vectors.shape[1]
    longest = float(np.sqrt((tree.vectors.astype(np.float64) ** 2).sum(axis=1)).max())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        kept = [(none, none)] * len(tree.ids)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                some = batch.slice(at, _ROWS_AT_ONCE)
                ids, labels, vectors = some["vec_id"].to_numpy(), some["label"].to_numpy(), matrix(some["x"], width)
                norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
                kind = np.float64 if longest * norms.max(initial=0) < _EXACT else np.int64
                vectors, slack = vectors.astype(kind), 1e-9 * longest * norms
                bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
                for node, parent, apart, more in tree.visits:
                    if parent < 0:
                        low, high = np.full(len(ids), -np.inf), np.full(len(ids), np.inf)
                    else:
                        low, high = bounds[parent] if more else bounds.pop(parent)
                        reach = apart * norms + slack
                        low, high = low - reach, high + reach
                    least, most, same = window(node, kept[node][1])
                    wanted = (high >= least) & (low <= most) & ((labels == tree.labels[node]) == same) & (ids != tree.ids[node])
                    if parent < 0:
                        wanted[:] = True
                    near = np.nonzero(wanted)[0]
                    scores = vectors[near] @ tree.vectors[node].astype(kind)
                    low[near] = high[near] = scores
                    bounds[node] = low, high
                    fits = (scores >= least) & (scores <= most) & ((labels[near] == tree.labels[node]) == same) & (ids[near] != tree.ids[node])
                    if fits.any():
                        found = np.concatenate([kept[node][0], ids[near[fits]]]), np.concatenate([kept[node][1], scores[fits].astype(np.int64)])
                        order = _best_first(*found)
                        order = order[keep(node, found[1][order])]
                        kept[node] = found[0][order], found[1][order]
        counts = [len(ids) for ids, _ in kept]
        columns = [np.repeat(tree.ids, counts), *(np.concatenate([none, *(part[i] for part in kept)]) for i in (0, 1))]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["anchor_id", "vec_id", "score"])

    return rows.mapInArrow(scan, _FOUND)


def _first(found: DataFrame, by: list[str], count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def mined(rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For every anchor and each of its best ``positives``, the best ``negatives`` of other labels.

    ``rows`` has vec_id, label and x, a vector of whole numbers; other
    columns are ignored. Scores are inner products, ties go to the smaller
    vec_id. A negative scores ``low`` to ``high`` percent of its positive,
    so positives under 0 have none. Rows with a null vec_id, label or vector take no
    part, components that a vector lacks count as 0, and an anchor is never
    paired with a row of its own vec_id. Of anchors with one vec_id the least row counts.
    """
    given = rows.where("vec_id is not null and label is not null and x is not null")
    table = stored(given.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("x").cast("array<long>").alias("x")), "candidates")
    anchors = stored(table.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row")), "anchors")
    count = anchors.count()
    blocks = -(-count // _ANCHORS_PER_BLOCK)
    results = []
    for block in range(blocks):
        mine = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").collect()
        if mine:
            results.append(stored(_mined_for(table, mine, positives, negatives, low, high), "negatives"))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    found = rows.sparkSession.createDataFrame([], schema)
    for result in results:
        found = found.unionByName(result)
    return found


def _mined_for(table: DataFrame, anchors: list, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    width = max(1, *(len(row.row.x) for row in anchors))
    vectors = matrix(pa.array([row.row.x for row in anchors], pa.list_(pa.int64())), width)
    tree = AnchorTree.of([row.vec_id for row in anchors], [row.row.label for row in anchors], vectors)

    def better(node: int, scores: np.ndarray) -> tuple[float, float, bool]:
        return (scores[-1] if len(scores) == positives else -np.inf), np.inf, True

    near = search(table, tree, lambda node, scores: slice(positives), better)
    best = _first(near, ["anchor_id"], positives).orderBy("anchor_id", "rank").collect()  # some for each anchor of the block
    spans: dict[int, list[int]] = {}
    for row in best:
        spans.setdefault(row.anchor_id, []).append(row.score)
    targets = [[score for score in spans.get(int(anchor), []) if score >= 0] for anchor in tree.ids]

    def picks(node: int, scores: np.ndarray) -> list[np.ndarray]:
        """For each positive, where its first negatives are among falling scores."""
        out = []
        for score in targets[node]:
            begin, end = np.searchsorted(-100 * scores, [-high * score, -low * score + 1])
            out.append(np.arange(begin, min(begin + negatives, end)))
        return out

    def open_window(node: int, scores: np.ndarray) -> tuple[float, float, bool]:
        if not targets[node]:
            return np.inf, -np.inf, False
        least = min(
            max(-(-low * score // 100), scores[found[-1]] if len(found) == negatives else -np.inf)
            for score, found in zip(targets[node], picks(node, scores), strict=True)
        )
        return least, high * targets[node][0] // 100, False

    def useful(node: int, scores: np.ndarray) -> np.ndarray:
        return np.unique(np.concatenate(picks(node, scores)))

    held = search(table, tree, useful, open_window)
    session = table.sparkSession
    pairs = session.createDataFrame([(r.anchor_id, r.vec_id, r.score) for r in best], "anchor_id long, positive_id long, positive_score long")
    fits = F.expr(f"{low} * positive_score <= 100 * score and 100 * score <= {high} * positive_score")
    return _first(held.join(pairs, "anchor_id").where(fits), ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with a seventh of all labels moved on by one."""
    given = read(spark, base_dir, "embeddings").where(is_finite(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mined(given.select("vec_id", label.alias("label"), whole(F.col("embedding"), 256).alias("x")), F.col("vec_id") % 100 == 0)
