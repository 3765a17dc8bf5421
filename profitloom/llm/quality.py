"""Quality of whole texts by Bradley-Terry ranking of preference pairs.

Every pair sets a text labelled good against one labelled bad.  A text's strength is a
weighted sum of its features, the chance that one text beats another is the
logistic function of the difference of their strengths, and the weights are
learned from the pairs.  A quantile of the learned strengths is the bar for good.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.llm.language_id import held_out
from profitloom.llm.storage import tidy, with_text

KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "space": b" \t", "line": b"\n\r", "stop": b".?", "comma": b",;:", "bang": b"!", "bar": b"|", "star": b"*",
    "mark": b"#$%&@^~_+=", "bracket": b"()[]{}<>", "slash": b"/\\", "quote": b"\"'`-", "wide": bytes(range(128, 256)),
}
KIND_OF = np.full(256, len(KINDS), np.int64)
for _k, _members in enumerate(KINDS.values()):
    KIND_OF[list(_members)] = _k


def features(text: str | None) -> np.ndarray:
    """Features of a whole text; a null text counts as empty.

    Square roots of the shares of each kind of character, the length on a log scale, mean word
    length, the share of different words, of different lines, and of words next to their equal."""
    data = (text or "").encode()
    counts = np.bincount(KIND_OF[np.frombuffer(data, np.uint8)], minlength=len(KINDS) + 1)
    words, lines = data.split(), data.split(b"\n")
    n = max(len(words), 1)
    repeats = sum(map(bytes.__eq__, words, words[1:])) / n
    different = len(set(words)) / n**0.9
    return np.array([
        *np.sqrt(counts / max(len(data), 1)), np.log1p(len(data)) / 10, min(len(data) / n, 40) / 10, different,
        len(set(lines)) / len(lines), repeats, float(not words), float(n < 6),
    ])


class PreferenceRanker:
    """Strength of a feature vector, its squares included, and the bar between bad and good."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray, bar: float):
        self.mean, self.scale, self.weights, self.bar = mean, scale, weights, bar

    @staticmethod
    def expand(rows: np.ndarray) -> np.ndarray:
        return np.concatenate([rows, rows**2], axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; 0.5 is the bar."""
        strength = (self.expand(rows) - self.mean) / self.scale @ self.weights
        return 1 / (1 + np.exp(np.clip(self.bar - strength, -30, 30)))

    @classmethod
    def fit(cls, rows: np.ndarray, good: np.ndarray, pairs: int = 200_000, steps: int = 300, rate: float = 0.3,
            decay: float = 1e-4, seed: int = 0) -> PreferenceRanker:
        """Learn from ``pairs`` random pairs of a good and a bad row.

        The bar is the strength quantile at the share of bad rows.  With no pair to learn from,
        every score is the same: above the bar unless all rows are bad."""
        x = cls.expand(rows)
        mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(1), np.ones(1))
        if good.all() or not good.any():
            return cls(mean, scale, np.zeros(x.shape[1]), -1.0 if good.all() else 1.0)
        x = (x - mean) / scale
        rng = np.random.default_rng(seed)
        gap = x[rng.choice(np.flatnonzero(good), pairs)] - x[rng.choice(np.flatnonzero(~good), pairs)]
        weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
        for part in np.resize(np.arange(0, pairs, 4096), steps * 10):
            some = gap[part : part + 4096]
            lost = 1 / (1 + np.exp(np.clip(some @ weights, -30, 30)))
            speed = 0.9 * speed + 0.1 * (some.T @ lost / len(some) - decay * weights)
            weights = weights + rate * speed
        strength = x @ weights
        return cls(mean, scale, weights, float(np.quantile(strength, 1 - good.mean())))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> PreferenceRanker:
    """Learn from the ``text`` of ``docs`` whose doc_id has a ``quality`` (1 good, 0 bad) in ``labels``.

    At most ``sample_rows`` labels, those with the smallest doc_id hashes outside the held-out third, bound what is
    broadcast and what reaches the driver: the features of those whole texts, equal ones once."""
    picked = (
        labels.where(F.col("quality").isin(0, 1) & ~held_out("doc_id", 3, 1))
        .select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_q")).distinct()
        .orderBy(F.xxhash64("_id"), "_id", "_q").limit(sample_rows)
    )

    def measure(batches):
        import pyarrow as pa

        for batch in batches:
            made = [features(x.as_py()).tolist() for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(made, pa.list_(pa.float64()))], ["q", "x"])

    found = (
        docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select("text", "_q")
        .mapInArrow(tidy(measure), "q int, x array<double>").toPandas()
    )
    rows = np.array([[q, *x] for q, x in zip(found["q"], found["x"])]).reshape(-1, 1 + len(features("")))
    rows = np.unique(rows, axis=0)  # also an order that does not depend on arrival
    return PreferenceRanker.fit(rows[:, 1:], rows[:, 0] == 1)


def score_quality(docs: DataFrame, model: PreferenceRanker, columns: list[str]) -> DataFrame:
    """``columns`` of every row with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for its whole ``text``.

    Null and empty texts are scored like any other, by the features of an empty text."""
    from pyspark.sql.types import StructType

    rows, place = with_text(docs, columns)
    schema = StructType([*docs.select(*columns).schema, *StructType.fromDDL("score double, predicted int")])

    def score(batches):
        import pyarrow as pa

        for batch in batches:
            measured = np.array([features(x.as_py()) for x in batch.column(place)])
            scores = model.scores(measured) if len(measured) else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(columns)], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                schema.names,
            )

    return rows.mapInArrow(tidy(score), schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every row of ``documents``, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs.withColumn("held_out", held_out("doc_id", 3, 1)), model, ["doc_id", "held_out"])
