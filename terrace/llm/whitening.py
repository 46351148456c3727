"""Whiten embeddings: uncorrelated components of equal spread, largest variance first.

The principal components come from a Golub-Kahan-Lanczos
bidiagonalisation of the centred rows X. Each step takes one pass over the
rows, in which every task multiplies its rows by a short vector (u = Xw) and
the result back (X'u). Both bases are kept orthogonal to all their earlier
vectors. A left vector u has an entry per row, so it is never stored but kept
as the short vector w that it comes from. The singular value decomposition
of the small bidiagonal matrix gives components and deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.tables import read, stored
from terrace.llm.vectors import is_finite, matrix, whole

_ROWS_PER_BLOCK = 1 << 16
_SAME = 1e-12  # relative size under which a vector counts as zero
_WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Rows packed into matrices of the narrowest type that holds them, counted from ``base``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            rows = np.concatenate(held)
            base = int(rows.min())
            kind = np.min_scalar_type(int(rows.max()) - base)
            return pa.RecordBatch.from_pylist([{"base": base, "kind": kind.str, "data": (rows - base).astype(kind).tobytes()}])

        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_PER_BLOCK):
                held.append(matrix(batch["x"].slice(at, _ROWS_PER_BLOCK), width))
                if sum(map(len, held)) >= _ROWS_PER_BLOCK:
                    yield block()
                    held.clear()
        if held:
            yield block()

    return vectors.select("x").mapInArrow(pack, "base long, kind string, data binary")


def _summed(blocks: DataFrame, width: int, each: Callable[[np.ndarray, int], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of the numbers that ``each`` finds for one, added up by Spark."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for row in batch.to_pylist():
                found = each(np.frombuffer(row["data"], row["kind"]).reshape(-1, width), row["base"])
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total), dtype=np.int32), "value": total})

    rows = blocks.mapInArrow(scan, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(len(rows), np.int64 if kind == "long" else np.float64)
    for row in rows:
        out[row.at] = row.value
    return out


@dataclass
class Whitening:
    """Size and sums of the fitted rows, their leading components (as columns) and the variances along these."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, rows: np.ndarray, base: int = 0) -> np.ndarray:
        """Rows less their mean. The whole part of the mean is taken off first, in whole numbers, so nothing is rounded away."""
        middle = self.sums // self.n
        return (rows.astype(np.int64) + (base - middle)) - (self.sums - self.n * middle) / self.n

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """Sum over the dimensions of (n x - sums) squared."""
        middle = self.sums // self.n
        return ((self.n * (rows - middle) - (self.sums - self.n * middle)) ** 2).sum(axis=1)


def bidiagonalised(product: Callable[[np.ndarray], np.ndarray], width: int, steps: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Right basis (width, k) and upper bidiagonal matrix (k, k) of X, where ``product(w)`` is X'Xw.

    When a basis spans all that can be reached from its first vector, it
    goes on with a random one, so equal singular values are found too.
    """
    chance = np.random.default_rng(seed)
    right, left = np.zeros((width, 0)), np.zeros((width, 0))  # left holds w for each u = Xw
    images = np.zeros((width, 0))  # X'u for each u
    band = np.zeros((steps, steps))
    following, scale = None, 0.0
    for step in range(steps):
        v = chance.normal(size=width) if following is None else following
        for _ in range(2):
            v = v - right @ (right.T @ v)
        v /= np.linalg.norm(v)
        right = np.column_stack([right, v])
        w = v - left @ (images.T @ v)  # makes u = Xw orthogonal to all earlier ones
        image = product(w)
        overlap = left.T @ image  # what rounding has left of them in u
        w, image = w - left @ overlap, image - images @ overlap
        length = np.sqrt(max(0.0, w @ image))
        scale = max(scale, length)
        if step:
            band[step - 1, step] = images[:, -1] @ v
        if length <= _SAME * scale or not scale:
            left, images, following = np.column_stack([left, np.zeros(width)]), np.column_stack([images, np.zeros(width)]), None
            continue
        band[step, step] = length
        left, images = np.column_stack([left, w / length]), np.column_stack([images, image / length])
        following = images[:, -1] - length * v
        following = following - right @ (right.T @ following)
        if np.linalg.norm(following) <= _SAME * scale:
            following = None
    return right, band


def fitted(vectors: DataFrame, count: int = 16, steps: int | None = None) -> Whitening | None:
    """Leading components of the distinct vectors in column ``x``; None if there are no vectors.

    ``steps`` is the number of Lanczos steps, each a pass over the rows. By
    default it is the number of dimensions, which leaves nothing to
    converge; far fewer do where the leading variances stand out.
    Components without variance are left out, as nothing can whiten them.
    """
    width = vectors.agg(F.max(F.size("x"))).first()[0]
    if width is None:
        return None
    width = max(1, width)
    padded = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))
    blocks = stored(_blocks(vectors.select(padded.alias("x")).distinct(), width), "vector-blocks")
    *sums, n = _summed(blocks, width, lambda rows, base: np.append(rows.sum(axis=0, dtype=np.int64) + base * len(rows), len(rows)), "long").tolist()
    model = Whitening(n, np.array(sums, np.int64), np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)

    def product(w: np.ndarray) -> np.ndarray:
        def each(rows: np.ndarray, base: int) -> np.ndarray:
            centred = model.centred(rows, base)
            return centred.T @ (centred @ w)

        return _summed(blocks, width, each, "double")

    right, band = bidiagonalised(product, width, min(width, steps or width))
    _, deviations, turned = np.linalg.svd(band)
    variances = deviations**2 / n
    held = [at for at in range(min(count, len(variances))) if variances[at] > _SAME * variances[0]]
    components = right @ turned[held].T
    components *= np.sign(components[np.abs(components).argmax(axis=0), np.arange(len(held))])
    model.components, model.variances = components, variances[held]

    def check(rows: np.ndarray, base: int) -> np.ndarray:
        centred = model.centred(rows, base)
        white = centred @ components / np.sqrt(variances[held])
        return np.append((white.T @ white).ravel(), (centred**2).sum())

    *products, squares = _summed(blocks, width, check, "double")
    model.explained = variances[held] / (squares / n) if held else np.zeros(0)
    model.identity_error = float(np.abs(np.reshape(products, (len(held), len(held))) / n - np.eye(len(held))).max(initial=0))
    return model


def whitened(rows: DataFrame, count: int = 16) -> DataFrame:
    """One row per vector and component, fitted on the distinct vectors.

    ``rows`` has vec_id and x, a vector of whole numbers; other columns are
    ignored. Rows with a null vector take no part, repeated rows give repeated results, and components that a
    vector lacks count as 0. ``deviation`` is null where it does not fit a long. There are no
    rows where all vectors are equal, as no component has any variance.
    """
    given = rows.where("x is not null").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("x").cast("array<long>").alias("x"))
    model = fitted(given, count)
    if model is None or not len(model.variances):
        return rows.sparkSession.createDataFrame([], _WHITENED)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = len(model.variances)
        for batch in batches:
            vectors = matrix(batch["x"], len(model.sums))
            centred = model.centred(vectors)
            fits = ((model.n * centred) ** 2).sum(axis=1) < 2.0**63
            each = np.repeat(np.arange(len(vectors)), held)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch["vec_id"].take(pa.array(each)),
                    "component": np.tile(np.arange(1, held + 1, dtype=np.int32), len(vectors)),
                    "n": np.full(held * len(vectors), model.n),
                    "deviation": pa.array(model.deviations(vectors)[each], mask=~fits[each]),
                    "whitened": (centred @ model.components / np.sqrt(model.variances)).ravel(),
                    "explained": np.tile(model.explained, len(vectors)),
                    "identity_error": np.full(held * len(vectors), model.identity_error),
                }
            )

    return given.mapInArrow(project, _WHITENED)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding without null or non-finite entries."""
    given = read(spark, base_dir, "embeddings").where(is_finite(F.col("embedding")))
    return whitened(given.select("vec_id", F.transform(whole(F.col("embedding"), 64), lambda x: x + 1000000).alias("x")))
