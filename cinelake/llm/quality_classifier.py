"""Text quality from document statistics: kernel ridge regression by random features, calibrated.

Random Fourier features turn a Gaussian kernel over the statistics into a linear model. Its normal
equations are sums over rows, formed per partition and added up by Spark; only their totals, whose
size is fixed, reach the driver. An isotonic curve turns raw scores into chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.language_model import held_out_fold
from cinelake.llm.words import hash_words, in_slices, text_buffer, window_hashes
from cinelake.session import run_dir

STATISTICS = (
    "log_words", "bytes_a_word", "capitals", "digits", "symbols", "exclamations", "lines",
    "repeated_neighbours", "repeated_windows", "distinct_words",
)
FEATURES = 256
RIDGE = 1e-3
CALIBRATION_BINS = 500
SHORT = 10  # words added to each denominator, so that few words say little

_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>@^~{}[]\\=+_", b"!?", b"\n")


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text, over the whole text; an empty or null text is all zeros."""
    data, at = text_buffer(texts)
    words, first = hash_words(texts)
    n = np.diff(first).astype(float)
    out = np.zeros((len(n), len(STATISTICS)))
    size = np.diff(at)
    out[:, 0] = np.log1p(n)
    out[:, 1] = size / (n + SHORT)
    for column, kind in enumerate(_KINDS, 2):
        flags = np.zeros(256, bool)
        flags[list(kind)] = True
        places = np.flatnonzero(flags[data])
        counts = np.diff(np.searchsorted(places, at))
        out[:, column] = counts / (n + SHORT)
    for row in np.flatnonzero(n > 1):
        own = words[first[row] : first[row + 1]]
        windows = window_hashes(own, 3)
        span = own[:200]
        scale = n[row] + SHORT
        out[row, 7] = np.count_nonzero(own[1:] == own[:-1]) / scale
        out[row, 8] = (len(windows) - len(np.unique(windows))) / scale
        out[row, 9] = sum(len(np.unique(own[i : i + len(span)])) for i in range(0, len(own), len(span))) / scale
    return out


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        rng = np.random.Generator(np.random.PCG64(11))
        directions = rng.normal(0, 1 / np.sqrt(len(STATISTICS)), (len(STATISTICS), FEATURES))
        phases = rng.uniform(0, 2 * np.pi, FEATURES)
        z = np.clip((x - self.mean) / self.spread, -8, 8)
        return np.hstack([np.ones((len(x), 1)), np.cos(z @ directions + phases) * np.sqrt(2 / FEATURES)])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.knots, self.chances)


def isotonic(knots: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best non-decreasing fit to label sums over sorted knots, by pooling neighbours out of order."""
    pools: list[list[float]] = []
    for knot, positive, n in zip(knots, labels, counts, strict=True):
        pools.append([knot * n, positive, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    x, y, n = np.array(pools).T
    return x / n, y / n


def describe(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, x)`` with the statistics of each text, stored in a scratch table: one scan of the texts."""
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            x = statistics(batch.column(1))
            rows = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["id", "x"])

    path = run_dir(docs.sparkSession, "text-statistics")
    kind = texts.schema["id"].dataType.simpleString()
    texts.mapInArrow(part, f"id {kind}, x array<double>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def fit(described: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` (``id``, ``label`` 0 or 1); repeated and null labels count once or not.

    A fifth of the labelled rows sets the calibration, the others the weights. Without any labels
    every score is 0.5.
    """
    labels = labels.where("id IS NOT NULL AND label IS NOT NULL").groupBy("id").agg(F.min("label").alias("label"))
    rows = described.join(labels, "id").select("x", "label", (F.pmod(F.xxhash64("id"), F.lit(5)) == 0).alias("calibrates"))
    rows = rows.checkpoint()
    moments = [f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS))]
    known = rows.agg(*moments).first()
    if known[0] is None:
        zero = np.zeros(len(STATISTICS))
        return QualityModel(zero, zero + 1, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    mean, spread = np.array(known, float).reshape(2, -1)
    model = QualityModel(mean, np.maximum(spread, 1e-6), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                f = model.features(np.stack(batch["x"]))
                total += f.T @ np.column_stack([f, batch["label"]])
        yield pd.DataFrame({"row": range(FEATURES + 1), "sums": list(total)})

    def added(batches: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": batches["row"][:1], "sums": [np.sum(np.stack(batches["sums"]), axis=0)]})

    schema = "row int, sums array<double>"
    sums = rows.where("NOT calibrates").mapInPandas(equations, schema).groupBy("row").applyInPandas(added, schema)
    system = np.stack(sums.orderBy("row").toPandas()["sums"])
    gram, target = system[:, :-1], system[:, -1]
    scale = max(gram[0, 0], 1.0)
    model.weights = np.linalg.solve(gram / scale + RIDGE / FEATURES * np.eye(len(gram)), target / scale)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                bins = np.floor(np.clip(model.raw(np.stack(batch["x"])), -0.5, 1.5) * CALIBRATION_BINS / 2)
                yield pd.DataFrame({"bin": bins.astype(int), "label": batch["label"]})

    curve = (
        rows.where("calibrates").mapInPandas(scored, "bin int, label int")
        .groupBy("bin").agg(F.sum("label").alias("positive"), F.count("*").alias("n")).orderBy("bin").toPandas()
    )
    if len(curve):
        middle = (curve["bin"] + 0.5) * 2 / CALIBRATION_BINS
        model.knots, model.chances = isotonic(middle, curve["positive"].astype(float), curve["n"].astype(float))
    return model


def score(described: DataFrame, model: QualityModel) -> DataFrame:
    """``(id, score)`` for each described row: the chance of label 1."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(x))], ["id", "score"])

    return described.mapInArrow(part, f"id {described.schema['id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: QualityModel, from_score: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores ``from_score`` or more; no row leaves its partition."""
    text_at = docs.columns.index("text")

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            yield batch.filter(pa.array(model.score(statistics(batch.column(text_at))) >= from_score))

    return docs.mapInArrow(good, docs.schema)


def classify(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """``(doc_id, score)`` of each document; labels are used only where ``learn_from`` holds."""
    described = describe(docs)
    labels = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = fit(described, labels if learn_from is None else labels.where(learn_from))
    return score(described, model).withColumnRenamed("id", "doc_id")


def score_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quality of every document; labels of one fold of ids are never learned from."""
    docs, labels = (spark.read.parquet(f"{raw_dir}/{t}.parquet") for t in ("documents", "labels"))
    scores = classify(docs, labels, ~held_out_fold(F.col("id"), 4, 2))
    return scores.select(
        "doc_id", held_out_fold(F.col("doc_id"), 4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
