"""Text quality scores from a Gaussian-kernel classifier over document statistics.

Random Fourier features stand in for the kernel, so a ridge regression on
them is fitted from two sums over the labelled rows: each task adds up its
own share and Spark adds the shares. An isotonic fit on other labelled
rows turns the raw scores into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.tables import read, stored

_FEATURES, _WIDTH, _RIDGE, _BINS = 256, 3.0, 1e-3, 1000
_LETTERS = re.compile(r"[^\W\d_]")
_STATISTICS = 14


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a whole text, each roughly between 0 and 10; null is an empty text."""
    text = text or ""
    words = text.split()
    n, size = max(1, len(words)), max(1, len(text))
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    upper = sum(map(str.isupper, words))
    title = sum(map(str.istitle, words))
    letters_only = sum(map(str.isalpha, words))
    same_next = sum(a == b for a, b in zip(words, words[1:], strict=False))
    ends = text.count(".") + text.count("?") + text.count("!")
    marks = sum(map(text.count, "#*$%&|<>=_~^{}[]\\@"))
    return [
        np.log1p(len(words)),
        sum(map(len, words)) / n / 2,
        5 * len(counts) / n,
        5 * max(counts.values(), default=0) / n,
        5 * upper / n,
        5 * title / n,
        5 * letters_only / n,
        5 * same_next / n,
        20 * min(1.0, ends / n),
        5 * min(1.0, marks / n),
        20 * min(1.0, text.count("|") / n),
        20 * min(1.0, text.count("!") / n),
        5 * (1 - len(set(lines)) / max(1, len(lines))),
        np.log1p(size / max(1, len(lines))),
    ]


def described(text: Column) -> Column:
    """The statistics of each text, an array."""

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[float(x) for x in statistics(text)] for text in texts.to_pylist()], pa.list_(pa.float64()))

    return F.arrow_udf(of_batches, "array<double>")(text)


def with_statistics(docs: DataFrame) -> DataFrame:
    """The rows with their texts replaced by statistics, an array column."""
    return docs.withColumn("statistics", described(F.col("text"))).drop("text")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), _STATISTICS)


@dataclass
class KernelScorer:
    """Scaling of the statistics, random directions, ridge weights and calibration steps."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    chances: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Cosines whose products approximate the kernel, and a constant."""
        waves = np.cos(np.clip((rows - self.centre) / self.scale, -5, 5) @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / _FEATURES), np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(self.features(rows) @ self.weights, 0, 1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.edges, self.chances)


def isotonic(positions: np.ndarray, hits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising shares of hits, by pooling neighbours whose shares fall; positions must ascend."""
    pools: list[list[float]] = []
    for at, hit, count in zip(positions.tolist(), hits.tolist(), counts.tolist(), strict=True):
        pools.append([at * count, hit, count])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.array([at / n for at, _, n in pools]), np.array([hit / n for _, hit, n in pools])


def fit(rows: DataFrame, seed: int = 11) -> KernelScorer:
    """Fit on rows with statistics and quality (0 or 1); a fifth of them, drawn by hash, calibrates.

    Without rows of both kinds every score is the share of ones, or 0.5.
    """
    chance = np.random.default_rng(seed)
    spread = rows.select(F.posexplode("statistics").alias("k", "x")).groupBy("k").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd")).orderBy("k").collect()
    centre = np.array([row.mean for row in spread] or [0.0] * _STATISTICS)
    scale = np.maximum([row.sd for row in spread] or [1.0] * _STATISTICS, 0.05)
    directions = chance.normal(0, 1 / _WIDTH, (_STATISTICS, _FEATURES))
    scorer = KernelScorer(centre, scale, directions, chance.uniform(0, 2 * np.pi, _FEATURES), np.zeros(_FEATURES + 1), np.array([0.0]), np.array([0.5]))
    calibrates = F.pmod(F.xxhash64("statistics"), F.lit(5)) == 0

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((_FEATURES + 1, _FEATURES + 2))
        for batch in batches:
            x, y = scorer.features(_matrix(batch["statistics"])), batch["quality"].to_numpy(zero_copy_only=False)
            total += x.T @ np.column_stack([x, y])
        yield pa.RecordBatch.from_pydict({"row": np.arange(len(total), dtype=np.int32), "sums": list(total)})

    shares = rows.where(~calibrates).select("statistics", F.col("quality").cast("double")).mapInArrow(sums, "row int, sums array<double>")
    added = shares.select("row", F.posexplode("sums").alias("column", "x")).groupBy("row", "column").agg(F.sum("x").alias("x"))
    equations = np.zeros((_FEATURES + 1, _FEATURES + 2))
    for row, column, x in added.collect():  # as many as there are pairs of features, whatever the input
        equations[row, column] = x
    gram, target = equations[:, :-1], equations[:, -1]
    scorer.weights = np.linalg.solve(gram + _RIDGE * max(1.0, gram[-1, -1]) * np.eye(len(gram)) / _FEATURES, target)

    def raw(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(scorer.raw(_matrix(batch)))

    scored = rows.where(calibrates).select(F.round(F.arrow_udf(raw, "double")(F.col("statistics")) * _BINS).alias("bin"), "quality")
    bins = scored.groupBy("bin").agg(F.sum("quality").alias("hits"), F.count("*").alias("n")).orderBy("bin").collect()
    if bins:
        at, hits, n = np.array([tuple(row) for row in bins], float).T
        scorer.edges, scorer.chances = isotonic(at / _BINS, hits, n)
    return scorer


def score(statistics_col: Column, scorer: KernelScorer) -> Column:
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(scorer.scores(_matrix(batch)))

    return F.arrow_udf(scores, "double")(statistics_col)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def _known(labels: DataFrame) -> DataFrame:
    return labels.where("quality is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out and score of each row; labels of held-out rows are not read."""
    rows = stored(with_statistics(docs.select("doc_id", "text")), "text-statistics")
    scorer = fit(rows.where(~_held_out()).join(_known(labels), "doc_id"))
    return rows.select("doc_id", _held_out().alias("held_out"), score(F.col("statistics"), scorer).alias("score"))


def of_quality(docs: DataFrame, labels: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents that score at least this much, each row by its own text, with their columns as they are."""
    labelled = docs.select("doc_id", "text").where(~_held_out()).join(_known(labels), "doc_id")
    scorer = fit(stored(with_statistics(labelled), "labelled-statistics"))
    return docs.where(score(described(F.col("text")), scorer) >= least_score)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; labels of a third of them are held out."""
    found = scored(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
