"""Hard negatives and whitening against plain numpy over the same small rows."""

from __future__ import annotations

import numpy as np
import pytest

from terrace.llm import hard_negatives, whitening

SCHEMA = "vec_id long, label int, embedding array<float>, score string, x string"


def some_vectors(count: int, width: int, seed: int = 3) -> list[tuple]:
    """Vectors around a few centres, with copies, near copies and odd rows."""
    chance = np.random.default_rng(seed)
    centres = chance.normal(size=(4, width))
    rows = centres[chance.integers(0, 4, count)] + 0.3 * chance.normal(size=(count, width))
    rows[count // 2 : count // 2 + 20] = rows[0]
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    table = [(i, int(i * 7 % 10), [float(np.float32(c)) for c in row], "s", "x") for i, row in enumerate(rows)]
    odd = [[None] * width, None, [float("nan")] + [0.0] * (width - 1), [float("inf")] + [0.0] * (width - 1)]
    table += [(1000 + i * 100, 1, vector, None, None) for i, vector in enumerate(odd)]
    return table + [(2000, None, table[5][2], None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(some_vectors(400, 12), SCHEMA).repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return path


def finite(rows: list[tuple]) -> list[tuple]:
    return [r for r in rows if r[2] is not None and all(c is not None and np.isfinite(c) for c in r[2])]


def expected_negatives(rows: list[tuple]) -> set[tuple]:
    rows = [r for r in finite(rows) if r[1] is not None]
    ids = np.array([r[0] for r in rows])
    labels = np.array([(r[1] + 1) % 10 if r[0] % 7 == 0 else r[1] for r in rows])
    x = np.floor(256 * np.array([r[2] for r in rows])).astype(int)
    out = set()
    for a in np.nonzero(ids % 100 == 0)[0]:
        scores = x @ x[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out |= {(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits[:10], 1)}
    return out


def test_hard_negatives_equal_a_full_search(spark, folder):
    got = [tuple(r) for r in hard_negatives.embedding_hard_negatives(spark, folder).collect()]
    want = expected_negatives(some_vectors(400, 12))
    assert len(got) == len(want) > 50 and set(got) == want


def test_several_blocks_of_anchors_find_the_same(spark, folder, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_ANCHORS_PER_BLOCK", 2)
    got = {tuple(r) for r in hard_negatives.embedding_hard_negatives(spark, folder).collect()}
    assert got == expected_negatives(some_vectors(400, 12))


def test_bounds_spare_exact_scores_and_the_tree_spans_all_anchors():
    vectors = np.random.default_rng(1).integers(-50, 50, (60, 8))
    tree = hard_negatives.AnchorTree.of(list(range(60)), [0] * 60, vectors)
    seen = set()
    for node, parent, apart, _ in tree.visits:
        assert parent in seen or not seen
        if seen:
            assert apart == pytest.approx(np.linalg.norm(vectors[node] - vectors[parent]))
        seen.add(node)
    assert seen == set(range(60))


def test_vectors_of_unequal_length_ties_and_no_rows(spark):
    schema = "vec_id long, label long, x array<long>"
    rows = [(0, 1, [2, 2]), (1, 1, [2, 2, 5]), (2, 1, [2, 2]), (3, 2, [1, 1]), (4, 2, [1, 1]), (5, 2, []), (None, 1, [2, 2]), (6, None, [9])]
    found = hard_negatives.mined(spark.createDataFrame(rows, schema), "vec_id = 0", positives=2, negatives=1)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 3, 8, 4), (0, 2, 1, 3, 8, 4)]
    assert hard_negatives.mined(spark.createDataFrame([], schema), "vec_id = 0").collect() == []


def test_whitened_embeddings_equal_an_eigendecomposition(spark, folder):
    rows = finite(some_vectors(400, 12))
    x = np.floor(64 * np.array([r[2] for r in rows])).astype(int) + 1000000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ axes[:, ::-1] / np.sqrt(variances[::-1])
    got = {(r.vec_id, r.component): r for r in whitening.whitened_embeddings(spark, folder).collect()}
    assert len(got) == len(rows) * 12 and n < len(rows)
    signs = np.sign([got[0, k + 1].whitened * want[0, k] for k in range(12)])
    for at, row in enumerate(rows):
        found = [got[row[0], k + 1] for k in range(12)]
        assert np.allclose([r.whitened for r in found], signs * want[at], atol=1e-8)
        assert {(r.n, r.deviation) for r in found} == {(n, int(((n * x[at] - sums) ** 2).sum()))}
        assert np.allclose([r.explained for r in found], variances[::-1] / variances.sum(), rtol=1e-9)
        assert found[0].identity_error < 1e-9


def test_whitening_finds_equal_variances_and_leaves_out_flat_directions(spark):
    cross = [(i, [s * 8 if k == i // 2 else 0 for k in range(5)]) for i, s in enumerate([1, -1] * 4)]  # no spread in the fifth
    rows = spark.createDataFrame(cross + cross[:1], "vec_id long, x array<long>")
    found = whitening.whitened(rows).collect()
    assert len(found) == 9 * 4 and max(r.component for r in found) == 4
    assert all(abs(r.explained - 0.25) < 1e-12 and r.identity_error < 1e-12 and r.n == 8 for r in found)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [3, 3]), (2, [3, 3])]])
def test_whitening_without_any_spread_gives_no_rows(spark, rows):
    assert whitening.whitened(spark.createDataFrame(rows, "vec_id long, x array<long>")).collect() == []
