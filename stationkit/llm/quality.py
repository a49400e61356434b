"""Text quality by compression: how much better does a text compress with a dictionary made
from good texts than with one made from bad texts?

The difference of the compressed sizes over their sum, and the compression ratio itself
(which gives away endless repetition), become a probability through a logistic curve fitted
on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.session import written
from stationkit.sources.readings import read_table

#: Bytes compressed at a time.  A dictionary helps most at the start, so texts go in blocks.
BLOCK_BYTES = 2000
DICTIONARY_BYTES = 112_640
FEATURES = ["difference", "ratio", "difference_2", "ratio_2", "product"]


def make_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary of the samples; the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve that turns compressed sizes into a score."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()
    prior: float = 0.5

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        out = []
        for data in (self.good, self.bad):
            d = zstandard.ZstdCompressionDict(data)
            d.precompute_compress(level=3)
            out.append(zstandard.ZstdCompressor(dict_data=d, **plain))
        return out

    def features(self) -> "callable":
        """Function from a list of texts to a matrix with the columns ``FEATURES``."""
        good, bad = self._compressors()

        def measure(texts: list[str | None]) -> np.ndarray:
            rows = np.empty((len(texts), 2))
            for n, text in enumerate(texts):
                data = (text or "").encode()
                g = b = 0
                for i in range(0, max(1, len(data)), BLOCK_BYTES):
                    block = data[i : i + BLOCK_BYTES]
                    g += len(good.compress(block))
                    b += len(bad.compress(block))
                rows[n] = (b - g) / (b + g), (b + g) / 2 / (len(data) + 20)
            d, r = rows.T
            return np.column_stack([d, r, d * d, r * r, d * r])

        return measure

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that a text is good.  NULL counts as an empty text."""

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            measure = self.features() if self.weights else None
            for texts in batches:
                if measure is None:
                    yield pd.Series(self.prior, index=texts.index)
                else:
                    x = measure(texts.tolist())
                    yield pd.Series(_logistic(np.column_stack([np.ones(len(x)), x]) @ np.array(self.weights)))

        return scores(text)


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0, steps: int = 100) -> tuple[float, ...]:
    """Weights (constant first) of a logistic regression, by Newton's method.

    Almost separable classes make a full step overshoot, so a step is halved until it lowers
    the loss."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    side = np.where(y == 1, -1.0, 1.0)

    def loss(w: np.ndarray) -> float:
        return weight @ np.logaddexp(0, side * (z @ w)) + ridge / 2 * w @ w

    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = _logistic(z @ w)
        slope = (z.T * (weight * p * (1 - p))) @ z + ridge * np.eye(len(w))
        step = np.linalg.solve(slope, z.T @ (weight * (y - p)) - ridge * w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-8:
            step = step / 2
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    w[1:] /= spread
    w[0] -= w[1:] @ mean
    return tuple(w.tolist())


def fit_quality_model(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_per_class: int = 4000) -> QualityModel:
    """Fit a model on documents labelled 1 (good) or 0 (bad) in ``labels`` (``doc_id``, ``quality``).

    At most ``sample_per_class`` documents of each class are used, chosen by a hash of their id:
    a quarter for the dictionaries (one block of each text), the rest to fit the curve, weighted
    so that the classes count as often as they occur.  NULL labels and NULL ids are ignored; a
    document with both labels counts for either.  If a class is missing, every score is the share
    of good labels (0.5 without any).
    """
    known = labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label")).distinct()
    seen = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    total = sum(seen.values())
    prior = seen.get(1, 0) / total if total else 0.5
    order = F.xxhash64("doc_id", F.lit(7))
    picks = [known.filter(F.col("label") == c).orderBy(order, "doc_id").limit(sample_per_class) for c in (0, 1)]
    # The picked ids are few by definition, so they can go to every task.
    picked = F.broadcast(picks[0].unionByName(picks[1]))
    sample = docs.select("doc_id", "text").join(picked, "doc_id").filter("text is not null")
    sample = written(spark, sample.withColumn("teaches", F.pmod(order, F.lit(4)) == 0), "quality-sample")

    start = F.pmod(F.xxhash64("doc_id", F.lit(8)), F.greatest(F.lit(1), F.length("text") - BLOCK_BYTES)).cast("int") + 1
    blocks = sample.filter("teaches").select("label", F.substr("text", start, F.lit(BLOCK_BYTES)).alias("block")).toPandas()
    by_class = [[t.encode()[:BLOCK_BYTES] for t in sorted(blocks.block[blocks.label == c]) if t] for c in (0, 1)]
    if not all(by_class):
        return QualityModel(b"", b"", prior=prior)
    model = QualityModel(make_dictionary(by_class[1]), make_dictionary(by_class[0]), prior=prior)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        measure = model.features()
        for batch in batches:
            yield pd.DataFrame(measure(batch["text"].tolist()), columns=FEATURES).assign(label=batch["label"].to_numpy())

    schema = ", ".join(f"{f} double" for f in FEATURES) + ", label int"
    rows = sample.filter("not teaches").select("text", "label").mapInPandas(measured, schema).toPandas()
    if rows.label.nunique() < 2:
        return QualityModel(b"", b"", prior=prior)
    rows = rows.sort_values(list(rows.columns))
    y = rows.label.to_numpy(float)
    share = np.where(y == 1, prior / y.mean(), (1 - prior) / (1 - y.mean()))
    return QualityModel(model.good, model.bad, fit_curve(rows[FEATURES].to_numpy(), y, share), prior)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether its fold was held out of the training.

    A fifth of the ids, those whose CRC-32 divides by five, never teach the model."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_quality_model(spark, docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def good_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with their columns as they are."""
    model = fit_quality_model(spark, docs, labels)
    return docs.filter(model.score(F.col("text")) >= threshold)
