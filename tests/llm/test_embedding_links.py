"""Vector links and groups against brute force in double precision."""

import numpy as np
import pytest

from stationkit.llm import embedding_links as el


def brute(rows, threshold=0.9):
    """(links, smallest reachable id) per row, by comparing all pairs."""
    unit = {}
    for n, (i, v) in enumerate(rows):
        x = np.array([np.nan if c is None else c for c in v or []], dtype=np.float32).astype(float)
        if i is not None and len(x) and np.isfinite(x).all() and x.any():
            unit[n] = x / np.linalg.norm(x)
    near = {a: [b for b in unit if b != a and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= threshold] for a in unit}
    out = []
    for n, (i, _) in enumerate(rows):
        seen, todo = {n}, [n]
        while todo:
            todo += (new := [b for b in near.get(todo.pop(), []) if b not in seen])
            seen.update(new)
        out.append((i, len(near.get(n, [])), min((rows[s][0] for s in seen if rows[s][0] is not None), default=None)))
    return sorted(out, key=str)


def made_up_vectors(seed, groups=25, dims=24):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        centre = rng.standard_normal(dims)
        for _ in range(int(rng.integers(1, 30)) if g else 120):
            rows.append(centre + rng.standard_normal(dims) * rng.choice([0.05, 0.3, 0.4]))
    rng.shuffle(rows)
    return [(i * 3 + 1, [float(np.float32(c)) for c in v]) for i, v in enumerate(rows)]


@pytest.mark.parametrize("bucket,block", [(512, 2048), (16, 10)])
def test_links_match_brute_force(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(el, "BUCKET_SIZE", bucket)
    monkeypatch.setattr(el, "BLOCK_SIZE", block)
    rows = made_up_vectors(bucket)
    rows += [(10_000 + i, rows[5][1]) for i in range(40)] + [(10_000, rows[5][1]), (9_999, [2 * c for c in rows[5][1]])]
    rows += [(20_001, None), (20_002, []), (20_003, [0.0] * 24), (20_004, [float("nan")] + [1.0] * 23), (20_005, [None] + [1.0] * 23)]
    rows += [(20_006, [float("inf")] * 24), (20_007, [1.0, 2.0]), (20_008, [1.0, 2.0]), (None, rows[5][1]), (20_009, [1e-30] * 24), (20_010, [1e30] * 24)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = sorted(((r.vec_id, r.n_links, r.component_id) for r in el.near_duplicate_vectors(spark, df).collect()), key=str)
    want = brute(rows)
    same = sum(a == b for a, b in zip(got, want))
    assert len(got) == len(want)
    # The buckets reach 0.999 of the pairs that lie right at the threshold, so a rare one may be missing.
    assert same >= 0.99 * len(want)
    assert sum(g[1] for g in got) >= 0.999 * sum(w[1] for w in want)
    assert all(g[1] <= w[1] for g, w in zip(got, want))


def test_bounds_keep_every_close_pair():
    rng = np.random.default_rng(3)
    x = rng.standard_normal((300, 64))
    y = np.vstack([x[:150] + 0.4 * rng.standard_normal((150, 64)), rng.standard_normal((150, 64))])
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
    assert list(zip(*el.close_pairs(x, y, 0.9))) == list(zip(*np.nonzero(x @ y.T >= 0.9)))


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert el.near_duplicate_vectors(spark, df).count() == 0
