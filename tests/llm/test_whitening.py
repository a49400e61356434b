"""Whitened vectors against a plain eigenvalue decomposition of the whole table."""

import math
import os

import numpy as np
import pytest

from stationkit.llm import whitening


def spectra():
    rng = np.random.default_rng(1)
    yield "random", rng.uniform(0, 5, 40)
    yield "falling", 10.0 ** -np.arange(12)
    yield "repeated", np.array([3.0, 3, 3, 2, 1, 1, 0, 0])
    yield "mean is one of them", np.array([3.0, 2, 1])
    yield "equal", np.full(5, 2.0)
    yield "single", np.array([4.0])
    yield "zero", np.zeros(4)
    yield "close", 1 + 1e-9 * np.arange(6)


@pytest.mark.parametrize("name,values", list(spectra()), ids=lambda v: v if isinstance(v, str) else "")
def test_components_of_known_spectra(name, values):
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((len(values),) * 2))[0]
    a = turn * values @ turn.T
    a = (a + a.T) / 2
    for wanted in (1, 3, len(values)):
        found, vectors = whitening.principal_components(a, wanted)
        k = min(wanted, len(values))
        assert np.allclose(found, np.sort(values)[::-1][:k], atol=1e-13 * max(1, values.max()))
        assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-12)
        assert np.linalg.norm(a @ vectors - vectors * found) <= 1e-12 * max(1, values.max())


def brute(rows, components=8):
    """{(vec_id, component): ...} in plain double precision, with exact whole-number deviations."""
    used = [(i, [math.floor(1024 * float(c)) + 100_000 for c in v]) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([v for _, v in used], float)
    n = len(x)
    sums = [sum(v[d] for _, v in used) for d in range(x.shape[1])]
    y = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(y.T @ y / n)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    white = y @ vectors / np.sqrt(values)
    deviations = [sum((n * c - s) ** 2 for c, s in zip(v, sums)) for _, v in used]
    return [(i, deviations[r], n, white[r], values / np.trace(y.T @ y / n)) for r, (i, _) in enumerate(used)]


def check(spark, table):
    want = brute([(r.vec_id, r.embedding) for r in table.collect()])
    got = {}
    for r in whitening.whitened_vectors(spark, table).collect():
        assert r.identity_error < 1e-4
        got.setdefault((r.vec_id, r.deviation, r.n), {}).setdefault(r.component, []).append((r.whitened, r.explained))
    assert set(got) == {w[:3] for w in want}
    signs = {}
    for i, deviation, n, white, share in want:
        for c, w in enumerate(white, 1):
            value, explained = got[i, deviation, n][c][0]
            if c not in signs and abs(w) > 0.1:
                signs[c] = np.sign(w * value)
            assert abs(value * signs.get(c, np.sign(w * value)) - w) < 1e-6 and abs(explained / share[c - 1] - 1) < 1e-6


def test_whitening_of_odd_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i // 2 if i % 5 else None, [float(np.float32(c)) for c in rng.standard_normal(10) * np.arange(1, 11) - 3], i) for i in range(200)]
    rows += [(900, None, 1), (901, [None] * 10, 1), (902, [math.nan] * 10, 1), (903, [math.inf] + [0.0] * 9, 1), (904, [], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, x int")
    check(spark, table)
    for empty in (table.limit(0), table.filter("vec_id > 899"), table.filter("vec_id = 0").limit(1)):
        assert whitening.whitened_vectors(spark, empty).count() == 0


def test_whitening_of_stored_embeddings(spark, data_root):
    check(spark, spark.read.parquet(os.path.join(data_root, "sf0.001", "embeddings.parquet")))
