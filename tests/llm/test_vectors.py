"""Whitening and vector codes against plain numpy on small tables with odd rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from shopstar.llm.codes import Walk, embedding_codes
from shopstar.llm.whitening import eigenvectors, whitened, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, n long, whole string, code string"


def vectors(n: int = 300, size: int = 16) -> list[tuple]:
    """Vectors with equal ones among them, then odd ones that take no part."""
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(n, size)) * np.linspace(0.05, 0.5, size)).astype(np.float32)
    x[n // 2:n // 2 + 40] = x[0]
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] * size, [0.5] * (size - 1)]
    return [(i, v, None if i % 7 == 0 else i % 5, 1, "x", "y") for i, v in enumerate([*x.tolist(), *odd])]


@pytest.fixture()
def folder(spark, tmp_path):
    def write(rows: list[tuple]) -> str:
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("overwrite").parquet(f"{tmp_path}/embeddings.parquet")
        return str(tmp_path)
    return write


@pytest.mark.parametrize("values", [[9, 8, 7, 3, 2, 1], [5, 5, 5, 2, 2, 1e-9], [1, 1 - 1e-9, 1 - 2e-9, 0.5, 0.5 + 1e-14, 0.1], [0] * 4, list(1 + 1e-7 * np.arange(30)), [3]])
def test_eigenvectors_of_close_and_equal_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    a = (turn * values) @ turn.T
    a = (a + a.T) / 2
    value, x = eigenvectors(a)
    assert np.abs(value - sorted(values, reverse=True)).max() < 1e-14
    assert np.abs(a.astype(np.longdouble) @ x - x * value).max() < 1e-16 and np.abs(x.T @ x - np.eye(len(a))).max() < 1e-17


def test_whitened_embeddings_match_numpy(spark, folder):
    rows = vectors()
    x = np.floor(64 * np.array([r[1] for r in rows[:300]], np.float64)).astype(np.int64) + 1_000_000
    off = x - x.mean(axis=0)
    value, axes = np.linalg.eigh(off.T @ off / len(x))
    value, axes = value[::-1], axes[:, ::-1]
    wanted = off @ axes / np.sqrt(value)
    found = whitened_embeddings(spark, folder(rows)).collect()
    assert len(found) == 300 * 16
    got = np.zeros((300, 16))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 300 and r.deviation == ((300 * x[r.vec_id] - x.sum(axis=0)) ** 2).sum()
        assert r.identity_error < 1e-10 and abs(r.explained - value[r.component - 1] / value.sum()) < 1e-12
    assert np.abs(got * np.sign((got * wanted).sum(axis=0)) - wanted).max() < 1e-9


def test_components_without_variance_are_null(spark):
    few = spark.createDataFrame([(1, [5, 0, 1]), (2, [7, 0, 1]), (2, [7, 0, 1])], "vec_id long, whole array<long>")
    found = {(r.vec_id, r.component): r.whitened for r in whitened(few).collect()}
    assert len(found) == 6 and {k for k, v in found.items() if v is not None} == {(1, 1), (2, 1)}
    (one,) = {r.whitened for r in whitened(few.where("vec_id = 1")).collect()}
    assert one is None


def test_codes_match_full_distances(spark, folder):
    rows = vectors()
    x = np.floor(4096 * np.array([r[1] for r in rows[:300]], np.float64)).astype(np.int64).reshape(300, 8, 2)
    books = x[:16].transpose(1, 0, 2).copy()
    for _ in range(7):
        distance = ((x[:, :, None] - books) ** 2).sum(axis=-1)
        code = distance.argmin(axis=-1)
        used = books.copy()
        for p in range(8):
            for k in np.unique(code[:, p]):
                books[p, k] = x[code[:, p] == k, p].sum(axis=0) // (code[:, p] == k).sum()
    error = distance.min(axis=-1).sum(axis=-1)
    by_label = {label: sum(int(error[r[0]]) for r in rows[:300] if r[2] == label) for label in {r[2] for r in rows}}
    digest = hashlib.sha256(",".join(map(str, used.ravel())).encode()).hexdigest()
    found = sorted(tuple(r) for r in embedding_codes(spark, folder(rows)).collect())
    assert found == [(i, "".join(f"{c:02x}" for c in code[i]), error[i], by_label[rows[i][2]], digest) for i in range(300)]


def test_walk_takes_runs_in_any_order():
    rng = np.random.default_rng(2)
    parts, entries = rng.integers(-3, 4, (500, 4)), rng.integers(-3, 4, (6, 4))
    distance = ((parts[:, None] - entries) ** 2).sum(axis=-1)
    for order in (np.lexsort(parts.T[::-1]), np.arange(500)):
        walk = Walk(entries)
        runs = [walk.nearest(parts[order[at:at + 70]]) for at in range(0, 500, 70)]
        assert (np.concatenate([r[0] for r in runs]) == distance[order].argmin(axis=1)).all()
        assert (np.concatenate([r[1] for r in runs]) == distance[order].min(axis=1)).all()


@pytest.mark.parametrize("rows", [[], vectors()[300:304], vectors()[:3]])
def test_few_or_no_vectors(spark, folder, rows):
    usable = sum(bool(r[1]) and all(c is not None and np.isfinite(c) for c in r[1]) for r in rows)
    where = folder(rows)
    assert whitened_embeddings(spark, where).count() == 16 * usable
    assert len(embedding_codes(spark, where).collect()) == usable
