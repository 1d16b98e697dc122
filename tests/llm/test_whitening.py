"""Whitening against numpy's own eigenvectors, on matrices that are hard for an eigenvalue solver and on odd tables."""

import numpy as np
import pytest

from orderlens.llm import whitening


def matrices():
    rng = np.random.default_rng(3)
    yield "random", np.cov(rng.normal(size=(200, 40)) * np.linspace(1, 3, 40), rowvar=False)
    yield "equal eigenvalues", np.diag([5.0, 5, 5, 2, 2, 1])
    turned = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    yield "clusters", turned @ np.diag([9.0] * 10 + [9 - 1e-9] * 5 + [1.0] * 15) @ turned.T
    yield "low rank", np.outer(np.arange(8.0), np.arange(8.0))
    yield "wide range", turned @ np.diag(10.0 ** -np.arange(30)) @ turned.T
    yield "two", np.array([[2.0, 1], [1, 2]])
    yield "one", np.array([[3.0]])
    yield "large", np.cov(rng.normal(size=(900, 300)), rowvar=False) * 1e12


@pytest.mark.parametrize("name, matrix", matrices(), ids=[n for n, _ in matrices()])
def test_components_are_eigenvectors(name, matrix):
    values, vectors = whitening.principal_components(matrix, 32)
    want = np.linalg.eigvalsh(matrix)[::-1]
    want = want[want > len(want) * 1e-15 * want[0]][:32]
    many = min(len(values), len(want))
    assert abs(len(values) - len(want)) <= 1 and np.allclose(values[:many], want[:many], rtol=0, atol=1e-13 * want[0])
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * want[0]


def test_no_variance_no_components():
    assert len(whitening.principal_components(np.zeros((3, 3)), 2)[0]) == 0


def test_vectors_of_a_table(spark, scratch):
    rng = np.random.default_rng(5)
    good = [(i, v.tolist(), "x") for i, v in enumerate(rng.normal(size=(500, 12)) * np.linspace(0.2, 2, 12))]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0] * 11 + [None], "x"), (903, [float("nan")] * 12, "x"), (904, [float("inf")] * 12, "x"), (905, [1.0, 2.0], None)]
    rows = [*good, *good[:7], (None, good[0][1], None), *odd]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(6).write.parquet(f"{scratch}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, scratch).collect()

    used = [r for r in rows if r[0] is None or r[0] < 900]
    x = np.floor(64 * np.array([r[1] for r in used], np.float32).astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x - 1_000_000, rowvar=False, bias=True))
    white = (x - sums / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    deviations = {r[0]: int(((n * a - sums) ** 2).sum()) for r, a in zip(used, x)}
    places = {r[0]: k for k, r in enumerate(used)}
    assert len(got) == n * 12 and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-10
    for r in got:
        assert r.deviation == deviations[r.vec_id]
        assert abs(abs(r.whitened) - abs(white[places[r.vec_id], r.component - 1])) < 1e-6
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12
    signs = {(r.component, np.sign(r.whitened * white[places[r.vec_id], r.component - 1])) for r in got if abs(r.whitened) > 1e-3}
    assert len(signs) == 12  # one sign for all rows of a component


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]], ids=["empty", "null", "one", "equal"])
def test_tables_without_variance(spark, scratch, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, scratch).collect() == []


def test_deviations_beyond_64_bits_are_null():
    fit = whitening.Whitening(4_000_000_000, [4_000_000_000 * 10], np.zeros(0), np.zeros((1, 0)), 0.0)
    assert fit.deviations(np.array([[10], [11]])).to_pylist() == [0, None]
