"""A text quality classifier: random-indexing word vectors and a small network.

Each word gets a random sparse index vector; its word vector is the sum of the
index vectors of its neighbours in the training texts. A document is the mean of
its words' vectors, which a two-layer network turns into a probability. A
temperature fitted on rows kept aside makes the probabilities match how often
they are right. Fitting uses a bounded sample of labelled rows; scoring runs
over all documents in all tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chillgrid.llm.bpe import slices

#: Labelled documents used for fitting, words with a vector, and characters of text read in all; the bounds of the model.
MOST_LABELLED, MOST_WORDS, MOST_TRAINING_CHARS = 8_000, 20_000, 40_000_000
#: Size of word vectors, neighbours on each side, and entries of an index vector that are not zero.
SIZE, NEAR, ENTRIES = 96, 2, 6
HIDDEN, STEPS, RATE = 32, 1500, 0.01
ACCEPT = 0.7
CLASSES = ((re.compile(r"[^\W\d_a-z]*[a-zß-ÿ]+"), "a"), (re.compile(r"[A-ZÀ-Þ]+"), "A"), (re.compile(r"\d+"), "0"))


def shape(word: str) -> str:
    """What a word looks like: letters, capitals and digits as one sign each, repeated signs once."""
    for pattern, sign in CLASSES:
        word = pattern.sub(sign, word)
    return re.sub(r"(.)\1+", r"\1\1", word)[:12]


def repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip()]
    return len(lines) - len(set(lines))


@dataclass
class QualityModel:
    """Word vectors by word or word shape, the network's weights and its temperature."""

    vectors: dict[str, int]
    table: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def __post_init__(self):
        self._rows: dict[str, int] = {}

    def _row(self, word: str) -> int:
        row = self._rows.get(word)
        if row is None:
            if len(self._rows) > 500_000:
                self._rows.clear()
            row = self._rows[word] = self.vectors.get(word, self.vectors.get(shape(word), 0))
        return row

    def pooled(self, text: str) -> np.ndarray:
        """The mean of the words' vectors, with the logarithms of the numbers of words and of repeated lines."""
        words = text.split()
        rows = np.fromiter(map(self._row, words), np.int64, len(words))
        counts = np.bincount(rows, minlength=len(self.table)) if len(rows) > len(self.table) else None
        mean = self.table[rows].mean(axis=0) if counts is None and len(rows) else np.zeros(SIZE) if counts is None else counts @ self.table / len(rows)
        return np.concatenate([mean, [np.log1p(len(words)), np.log1p(repeated_lines(text))]])

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        mean, spread, w1, b1, w2, b2 = self.layers
        return np.tanh(np.clip((pooled - mean) / spread, -8, 8) @ w1 + b1) @ w2 + b2

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of good quality for each text, empty ones too."""
        pooled = np.array([self.pooled(t) for t in texts]).reshape(len(texts), SIZE + 2)
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def word_vectors(texts: list[str], rng: np.random.Generator) -> tuple[dict[str, int], np.ndarray]:
    """Random-indexing vectors of the words and shapes that occur in several texts; row 0 is for all others."""
    spread = Counter()
    for text in texts:
        words = set(text.split())
        spread.update(words | {shape(w) for w in words})
    known = [w for w, n in spread.most_common(MOST_WORDS) if n >= max(3, len(texts) // 200)]
    number = {w: i + 1 for i, w in enumerate(known)}
    index = np.zeros((len(known) + 1, SIZE), np.float32)
    for row in index:
        row[rng.choice(SIZE, ENTRIES, replace=False)] = rng.choice([-1.0, 1.0], ENTRIES)
    table = index.copy()  # a word counts as its own neighbour too
    memo: dict[str, int] = {}
    for text in texts:
        words = text.split()
        for w in words:
            if w not in memo:
                memo[w] = number.get(w, number.get(shape(w), 0))
        rows = np.fromiter(map(memo.__getitem__, words), np.int64, len(words))
        for k in range(1, NEAR + 1):
            np.add.at(table, rows[k:], index[rows[:-k]])
            np.add.at(table, rows[:-k], index[rows[k:]])
    return number, table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-6)


def fit(texts: list[str], labels: list[int], seed: int = 7) -> QualityModel:
    """A model fitted on texts with labels 0 and 1; with labels of one kind only, it gives their share."""
    rng = np.random.default_rng(seed)
    vectors, table = word_vectors(texts, rng)
    model = QualityModel(vectors, table, ())
    x, y = np.array([model.pooled(t) for t in texts]).reshape(len(texts), SIZE + 2), np.array(labels, float)
    aside = rng.random(len(y)) < 0.2 if len(y) >= 50 else np.zeros(len(y), bool)
    mean, spread = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(y) else (np.zeros(SIZE + 2), np.ones(SIZE + 2))
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    weights = [rng.normal(0, (SIZE + 2) ** -0.5, (SIZE + 2, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.log(share / (1 - share))]
    z, t = np.clip((x[~aside] - mean) / spread, -8, 8), y[~aside]
    if 0 < share and len(set(labels)) == 2:
        weights[2] = rng.normal(0, HIDDEN**-0.5, HIDDEN)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in map(np.asarray, weights)]
        for step in range(1, STEPS + 1):
            rows = rng.integers(0, len(t), min(256, len(t)))
            hidden = np.tanh(z[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-(hidden @ weights[2] + weights[3]))) - t[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - hidden**2)
            slopes = [z[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2], error.sum()]
            for i, slope in enumerate(slopes):
                m, v = 0.9 * moments[i][0] + 0.1 * slope, 0.999 * moments[i][1] + 0.001 * slope**2
                moments[i] = (m, v)
                weights[i] = weights[i] - RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model.layers = (mean, spread, *weights)
    if aside.any():
        logits, truth = model.logits(x[aside]), y[aside]
        loss = lambda T: np.logaddexp(0, np.where(truth == 1, -logits, logits) / T).mean()
        model.temperature = float(min(np.geomspace(0.5, 8, 40), key=loss))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on at most MOST_LABELLED labelled rows of ``docs`` (a fixed random choice by id)."""
    marked = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality").distinct()
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(MOST_LABELLED)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
    texts, marks, chars = [], [], 0
    for r in rows.orderBy(F.xxhash64("doc_id"), "doc_id", "text").toLocalIterator():
        chars += len(r["text"])
        if texts and chars > MOST_TRAINING_CHARS:
            break
        texts.append(r["text"])
        marks.append(r["quality"])
    return fit(texts, marks)


def _scorer(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = model.scores(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], [*batch.schema.names[:-1], "score"])

    return run


def held_out(id_col: str = "doc_id"):
    """Rows never used for fitting: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score (0 to 1) and predicted (1 from ACCEPT on).

    Null texts count as empty; repeated rows each get a result.
    """
    model = fit_quality(docs, labels.where(~held_out()))
    texts = docs.select("doc_id", held_out().alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    scored = texts.mapInArrow(_scorer(model), "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, reject_below: float = 0.5) -> DataFrame:
    """``docs`` without the documents that are more likely bad than good."""
    model = fit_quality(docs, labels.where(~held_out()))

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(model.scores(texts.tolist()), index=texts.index)

    return docs.where(score(F.coalesce("text", F.lit(""))) >= reject_below)
