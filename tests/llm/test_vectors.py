"""Hard negatives and whitening against plain versions of themselves, on made-up vectors."""
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import hard_negatives
from cadenza.llm.eigen import leading_vectors
from cadenza.llm.hard_negatives import mine_hard_negatives, strassen
from cadenza.llm.vectors import fixed_vectors
from cadenza.llm.whitening import whiten

RANDOM = np.random.default_rng(5)
SCHEMA = "vec_id long, embedding array<float>, label int, X string, rank string"


@pytest.fixture(scope="module")
def rows():
    """Groups of similar vectors, many equal ones, and rows that take no part."""
    centres = RANDOM.normal(size=(4, 12))
    found = [(i, (centres[i % 4] + RANDOM.normal(size=12) * 0.7).astype("f4").tolist(), int(RANDOM.integers(3))) for i in range(300)]
    found += [(i, found[0][1], i % 3) for i in range(300, 340)]
    odd = [None, [], [1.0] * 11 + [None], [math.nan] * 12, [math.inf] * 12]
    return found + [(400 + i, vector, 1) for i, vector in enumerate(odd)] + [(410, found[1][1], None), (None, found[1][1], 1)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(*row, "x", "r") for row in rows], SCHEMA).repartition(4)


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 40, 33), (70, 64, 129), (100, 3, 100)])
def test_strassen(shape):
    a, b = (RANDOM.integers(-10**6, 10**6, size) for size in (shape[:2], shape[1:]))
    assert (strassen(a, b) == a @ b).all()


@pytest.mark.parametrize("blocks", [(8192, 65536, 1024), (50, 7, 16)])
def test_hard_negatives(table, rows, blocks, monkeypatch):
    for name, size in zip(("ROWS", "ANCHORS", "TILE"), blocks):
        monkeypatch.setattr(hard_negatives, name, size)
    known = [(i, [math.floor(np.float64(x) * 64) for x in v], label) for i, v, label in rows[:340]]
    want = []
    for anchor, vector, label in known:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, v, own in known)
        for score, positive, own in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            inside = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score][:10]
            want += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(inside, 1)]
    got = mine_hard_negatives(fixed_vectors(table, "embedding", 64), F.col("vec_id") % 10 == 0)
    assert want and sorted(want) == sorted(map(tuple, got.collect()))


def test_hard_negatives_of_odd_tables(spark, table):
    vectors = fixed_vectors(table, "embedding", 64)
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(vectors, F.lit(False)).count() == 0
    # Of rows with one id the smallest counts, and a shorter vector goes on with zeros.
    few = spark.createDataFrame([(1, 1, [3, 1]), (1, 1, [3, 1]), (1, 2, [9, 9]), (2, 1, [4]), (3, 2, [2, 1]), (3, 2, [2, 1])], "vec_id long, label long, x array<long>")
    assert [tuple(r) for r in mine_hard_negatives(few, F.col("vec_id") == 1).collect()] == [(1, 2, 1, 3, 12, 7)]


def test_leading_vectors():
    turned = np.linalg.qr(RANDOM.normal(size=(30, 30)))[0]
    for values in (np.r_[9, 9, 9, 5, 5, np.zeros(25)], np.linspace(1, 2, 30), np.r_[1e9, 1e-3 + np.arange(29) * 1e-6], np.ones(30)):
        symmetric = turned * values @ turned.T
        found, vectors = leading_vectors((symmetric + symmetric.T) / 2, 8)
        assert np.allclose(found, np.sort(values)[::-1][:8], rtol=1e-12, atol=1e-12 * max(values))
        assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-12
        assert np.abs(symmetric @ vectors - vectors * found).max() < 1e-12 * max(values)


def test_whitening(table, rows):
    kept = [(i, [math.floor(np.float64(x) * 1024) + 100_000 for x in v]) for i, v, _ in [*rows[:340], *rows[-2:]]]
    x, n = np.array([v for _, v in kept], object), len(kept)
    deviation = ((x * n - x.sum(axis=0)) ** 2).sum(axis=1)
    off = (x.astype(float) - x.astype(float).mean(axis=0))
    values, vectors = np.linalg.eigh(off.T @ off / n)
    want = np.abs(off @ vectors[:, ::-1] / np.sqrt(values[::-1]))
    got = whiten(fixed_vectors(table, "embedding", 1024, 100_000)).collect()
    assert len(got) == 8 * n and {r.n for r in got} == {n} and all(r.identity_error < 1e-9 for r in got)
    place = {i: k for k, (i, _) in enumerate(kept)}
    for r in got:
        assert r.deviation == deviation[place[r.vec_id]]
        assert abs(abs(r.whitened) - want[place[r.vec_id], r.component - 1]) < 1e-8
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12
    products = np.array([[r.whitened for r in sorted(got, key=lambda r: (str(r.vec_id), r.component))]]).reshape(n, 8)
    assert np.abs(products.T @ products / n - np.eye(8)).max() < 1e-9  # one sign for each component


def test_whitening_of_odd_tables(spark, table):
    assert whiten(fixed_vectors(table.limit(0), "embedding", 1024)).count() == 0
    alike = spark.createDataFrame([(i, [5, 7]) for i in range(9)], "vec_id long, x array<long>")
    assert whiten(alike).count() == 0
    line = spark.createDataFrame([(i, [i, 2 * i]) for i in range(9)] + [(50, [1])], "vec_id long, x array<long>")
    assert {r.component for r in whiten(line).collect()} == {1}
