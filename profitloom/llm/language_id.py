"""Language of whole texts by a bidirectional gated recurrent network over bytes.

The network reads a text's lower-cased UTF-8 bytes in windows, once forwards and
once backwards, labels every byte with language probabilities, and a document's
probabilities are the mean over all of its bytes.
"""

from __future__ import annotations


import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.llm.storage import slices, tidy, with_text

WINDOW = 96
HIDDEN = 8
NO_LANGUAGE = "und"


class ByteGru:
    """Weights of one direction: a row of gate inputs per byte, and recurrent weights.

    Arrays are laid out (units, texts).  Gates use tanh for the logistic function:
    s(x) = (1 + tanh(x / 2)) / 2."""

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.params = {
            "table": rng.normal(0, 0.5, (3 * hidden, 257)).astype(np.float32),
            "gates": rng.normal(0, hidden**-0.5, (2 * hidden, hidden)).astype(np.float32),
            "new": rng.normal(0, hidden**-0.5, (hidden, hidden)).astype(np.float32),
        }
        self.hidden = hidden

    def run(self, codes: np.ndarray, keep: bool = False):
        """States after each byte, (steps, hidden, texts), for codes (steps, texts); 256 is padding."""
        n, p = self.hidden, self.params
        steps, width = codes.shape
        states = np.empty((steps, n, width), np.float32)
        h = np.zeros((n, width), np.float32)
        x, g = np.empty((3 * n, width), np.float32), np.empty((2 * n, width), np.float32)
        c = np.empty((n, width), np.float32)
        kept = []
        for t in range(steps):
            np.take(p["table"], codes[t], axis=1, out=x, mode="clip")
            np.matmul(p["gates"], h, out=g)
            g += x[: 2 * n]
            g *= 0.5
            np.tanh(g, out=g)
            g += 1
            g *= 0.5
            np.matmul(p["new"], h, out=c)
            if keep:
                inner = c.copy()
            c *= g[n:]
            c += x[2 * n :]
            np.tanh(c, out=c)
            if keep:
                kept.append((h, g.copy(), c.copy(), inner))
            new = states[t]
            np.subtract(h, c, out=new)
            new *= g[:n]
            new += c
            h = new
        return (states, kept) if keep else states

    def gradients(self, codes: np.ndarray, kept: list, d_states: np.ndarray) -> dict[str, np.ndarray]:
        """Back-propagation through time of the loss gradient at each state."""
        n, p = self.hidden, self.params
        grads = {k: np.zeros_like(v) for k, v in p.items()}
        carry = np.zeros_like(d_states[0])
        inputs = np.empty((len(codes), 3 * n, codes.shape[1]), np.float32)
        for t in reversed(range(len(codes))):
            h, g, c, inner = kept[t]
            update, reset = g[:n], g[n:]
            d = d_states[t] + carry
            d_new = d * (1 - update) * (1 - c * c)
            d_gates = np.concatenate([d * (h - c), d_new * inner]) * g * (1 - g)
            inputs[t, : 2 * n], inputs[t, 2 * n :] = d_gates, d_new
            grads["gates"] += d_gates @ h.T
            grads["new"] += (d_new * reset) @ h.T
            carry = d * update + p["gates"].T @ d_gates + p["new"].T @ (d_new * reset)
        seen = codes.ravel()
        for k, row in enumerate(grads["table"]):
            row[:] = np.bincount(seen, inputs[:, k].ravel(), 257)
        return grads


class LanguageModel:
    """Two byte networks and a softmax layer over the languages."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.sides = [ByteGru(rng, hidden), ByteGru(rng, hidden)]
        self.out = {f"out{i}": np.zeros((len(languages), hidden), np.float32) for i in range(2)}
        self.out["bias"] = np.zeros((len(languages), 1), np.float32)

    def _label(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        """Language probabilities (steps, languages, texts) of every byte."""
        scores = self.out["out0"] @ forward
        scores += self.out["out1"] @ backward
        scores += self.out["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def position_probabilities(self, codes: np.ndarray) -> np.ndarray:
        return self._label(self.sides[0].run(codes), self.sides[1].run(codes[::-1])[::-1])

    def fit(self, codes: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 256, rate: float = 0.01,
            seed: int = 0) -> None:
        """Adam on the cross entropy of every byte's label; codes (texts, window), labels 0..languages-1."""
        rng = np.random.default_rng(seed)
        groups = [*(side.params for side in self.sides), self.out]
        moments = [{k: (np.zeros_like(v), np.zeros_like(v)) for k, v in g.items()} for g in groups]
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(codes), batch)
            x, y = np.ascontiguousarray(codes[pick].T), labels[pick]
            (f, kept_f), (b, kept_b) = self.sides[0].run(x, True), self.sides[1].run(x[::-1], True)
            b = b[::-1]
            d = self._label(f, b)
            d[:, y, np.arange(batch)] -= 1
            d *= (x != 256)[:, None] / max(1, (x != 256).sum())
            grads = [
                self.sides[0].gradients(x, kept_f, self.out["out0"].T @ d),
                self.sides[1].gradients(x[::-1], kept_b, (self.out["out1"].T @ d)[::-1]),
                {"out0": np.einsum("tkn,thn->kh", d, f, optimize=True), "bias": d.sum(axis=(0, 2))[:, None],
                 "out1": np.einsum("tkn,thn->kh", d, b, optimize=True)},
            ]
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for group, moment, grad in zip(groups, moments, grads):
                for k, g in grad.items():
                    m, v = moment[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    group[k] -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def document_probabilities(self, texts: list[bytes], width: int = 1024) -> np.ndarray:
        """Mean of all byte labels of each text (texts, languages); every byte is read once."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        windows = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(texts)), windows)
        sums = np.zeros((len(texts), len(self.languages)))
        joined = np.frombuffer(b"".join(texts), np.uint8)
        first = np.concatenate([[0], np.cumsum(sizes)])
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        start = first[owner] + nth * WINDOW
        left = np.minimum(first[owner + 1] - start, WINDOW)
        order = np.argsort(left, kind="stable")
        for at in range(0, len(order), width):
            part = order[at : at + width]
            steps = int(left[part].max())
            offsets = np.arange(steps)[:, None]
            inside = offsets < left[part]
            codes = np.where(inside, joined[np.minimum(start[part] + offsets, len(joined) - 1)], 256)
            labels = self.position_probabilities(codes)
            if not inside.all():
                labels *= inside[:, None]
            np.add.at(sums, owner[part], labels.sum(axis=0).T)
        return sums / np.maximum(sizes, 1)[:, None]


def as_bytes(text: str | None) -> bytes:
    """Bytes the network reads: empty for a text without letters."""
    return text.lower().encode() if text and any(map(str.isalpha, text)) else b""


def train_language_model(labelled: DataFrame, sample_rows: int = 8000, steps: int = 600) -> LanguageModel:
    """Fit a model to ``text`` and non-null ``lang`` of at most ``sample_rows`` rows.

    The sample is the documented bound on what reaches the driver: one window from a
    hashed place in each text, equal windows once, those with the smallest hashes."""
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))).cast("int")
    rows = (
        labelled.where("lang is not null and text rlike '\\\\p{L}'")
        .select("lang", F.substring("text", place + 1, F.lit(WINDOW)).alias("text")).distinct()
        .orderBy(F.xxhash64("text", "lang"), "text", "lang").limit(sample_rows).toPandas()
    )
    languages = sorted(rows["lang"].unique()) or [NO_LANGUAGE]
    model = LanguageModel(languages)
    texts = [x.lower().encode()[:WINDOW] for x in rows["text"]]
    if texts:
        codes = np.full((len(texts), WINDOW), 256)
        for i, x in enumerate(texts):
            codes[i, : len(x)] = np.frombuffer(x, np.uint8)
        model.fit(codes, np.searchsorted(languages, rows["lang"].to_numpy(str)), steps)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, columns: list[str]) -> DataFrame:
    """``columns`` of every row of ``docs`` with ``lang_pred`` and ``score`` for its ``text``.

    A null text, or one without a letter, is ``und`` with score 0."""
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    rows, place = with_text(docs, columns)
    schema = StructType([*docs.select(*columns).schema, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])

    def label(batches):
        import pyarrow as pa

        for batch in (some for whole in batches for some in slices(whole)):
            texts = [as_bytes(x) for x in batch.column(place).to_pylist()]
            odds = model.document_probabilities(texts)
            best = odds.argmax(axis=1)
            names = [model.languages[k] if x else NO_LANGUAGE for k, x in zip(best, texts)]
            scores = np.where([bool(x) for x in texts], np.clip(odds.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(columns)], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*columns, "lang_pred", "score"],
            )

    return rows.mapInArrow(tidy(label), schema)


def held_out(id_col: str, folds: int, fold: int):
    """Whether a row belongs to the fold that training never sees."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every row of ``documents``, learned from four fifths of the labelled rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", held_out("doc_id", 5, 0))
    model = train_language_model(docs.where("not held_out"))
    return identify_languages(docs, model, ["doc_id", "held_out"])
