"""Held-out accuracy of the quality model, and its behaviour on odd input."""

import os
import random
import zlib

import numpy as np

from stationkit.llm import quality
from stationkit.sources.readings import read_table


def made_up_texts(n, seed=0):
    """Invented texts: plain sentences (label 1) and three kinds of junk (label 0)."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmno", k=rng.randint(2, 9))) for _ in range(800)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(20, 400))]
        good = rng.random() < 0.7
        if not good:
            text = [[w + "***" for w in text], ["|".join(text)], [text[0]] * len(text)][i % 3]
        rows.append((i, " ".join(text), int(good)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up_texts(1500)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 3], "doc_id bigint, quality int")
    model = quality.fit_quality_model(spark, docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", model.score(docs.text).alias("s")).collect()}
    right = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows if i % 3 == 0]
    assert np.mean(right) > 0.95
    kept = quality.good_documents(spark, docs.withColumn("score", docs.doc_id), labels)
    assert kept.columns == ["doc_id", "text", "score"] and 900 < kept.count() < 1200


def test_query_covers_every_document(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = quality.scored_documents(spark, d).collect()
    assert len(got) == read_table(spark, d, "documents").count()
    for r in got:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0)


def test_without_both_classes_the_share_of_good_labels_is_the_score(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (None, "")], "doc_id bigint, text string")
    for labels, want in (([], 0.5), ([(1, 1), (2, None), (None, 0)], 1.0)):
        model = quality.fit_quality_model(spark, docs, spark.createDataFrame(labels, "doc_id bigint, quality int"))
        assert {r.s for r in docs.select(model.score(docs.text).alias("s")).collect()} == {want}
    assert quality.good_documents(spark, docs.limit(0), spark.createDataFrame([], "doc_id bigint, quality int")).count() == 0


def test_almost_separable_classes_are_fitted():
    rng = np.random.default_rng(0)
    for n in range(20):
        d = np.concatenate([rng.normal(0.08, 0.02, 3000), rng.normal(-0.1, 0.05, 2000)])
        r = np.concatenate([rng.normal(0.45, 0.02, 3000), rng.normal(0.3, 0.25, 2000)])
        r[:5] += 3  # a few short texts that hardly compress
        x, y = np.column_stack([d, r, d * d, r * r, d * r]), np.repeat([1.0, 0.0], [3000, 2000])
        w = np.array(quality.fit_curve(x, y, np.where(y == 1, 1.4, 0.3)))
        assert np.isfinite(w).all()
        assert (((np.column_stack([np.ones(len(x)), x]) @ w) > 0) == (y == 1)).mean() > 0.97
