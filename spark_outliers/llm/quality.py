"""Score text quality with a generalised additive model with pairwise interactions.

Each feature of a text falls into one of a few bins.  The model holds one lookup table per
feature and one per chosen pair of features, learned by cyclic boosting: every round fits a
shallow tree to the current error along one table after the other and adds a small part of
it.  A score is the sigmoid of the sum of the looked-up values, so each table shows what its
feature contributes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_outliers.llm.words import BLANKS, Splitter, map_batches, raw_texts, read
from spark_outliers.session import ship_package

WORDS = Splitter(BLANKS, fold_case=True)
LINES = Splitter(b"\n", fold_case=False)
MAX_TRAINING_ROWS = 20_000
ACCEPT = 0.3

# Shares of a text's bytes: capitals, small letters, digits, blanks, line ends, sentence
# marks, exclamation and question marks, brackets and quotes, other symbols, non-ASCII.
_CLASSES = [bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b" \t", b"\n\r", b".,;:", b"!?", b"()[]{}<>\"'", b"#$%&*+-/=@\\^_`|~", bytes(range(128, 256))]
_CLASS_OF = np.zeros((256, len(_CLASSES)))
for _k, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members), _k] = 1.0
FEATURES = ["capitals", "small_letters", "digits", "blanks", "line_ends", "sentence_marks", "exclamations", "brackets", "symbols", "non_ascii", "log_length", "word_length", "distinct_words", "top_word", "distinct_lines", "line_words"]


def text_features(texts: pa.Array) -> np.ndarray:
    """The ``FEATURES`` of each text, one per row."""
    found = zip(raw_texts(texts), WORDS.texts(texts), LINES.texts(texts))
    return np.array([_features(raw, words, lines) for raw, (words,), (lines,) in found]).reshape(-1, len(FEATURES))


def _features(raw: np.ndarray, words: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Features of one text from its bytes, words and lines; all 0 without words."""
    if not len(words):
        return np.zeros(len(FEATURES))
    counts = np.unique(words, return_counts=True)[1]
    shares = np.bincount(raw, minlength=256) @ _CLASS_OF / len(raw)
    n = len(words)
    return np.append(shares, [np.log(len(raw)), len(raw) / n, len(counts) / n, counts.max() / n, len(np.unique(lines)) / max(1, len(lines)), np.log(n / max(1, len(lines)))])


@dataclass
class AdditiveModel:
    """Bin edges per feature, tables per feature and per pair of features, and a start value."""

    edges: list[np.ndarray]
    start: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        total = np.full(len(x), self.start)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (a, b), table in self.pairs.items():
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Newton step of a leaf, held back where little data supports it."""
    return gradient / (weight + 1.0)


def _step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of two splits over ordered bins: cut once, then cut the side that gains more."""
    def cut(lo: int, hi: int) -> tuple[float, int]:
        g, w = np.cumsum(gradient[lo:hi]), np.cumsum(weight[lo:hi])
        gains = g * _leaf(g, w) + (g[-1] - g) * _leaf(g[-1] - g, w[-1] - w) - g[-1] * _leaf(g[-1], w[-1])
        at = int(np.argmax(gains[:-1])) if hi - lo > 1 else 0
        return (float(gains[at]), lo + at + 1) if hi - lo > 1 else (0.0, hi)

    n = len(gradient)
    first = cut(0, n)[1]
    second = max(cut(0, first), cut(first, n))[1]
    marks = sorted({0, first, second, n})
    out = np.zeros(n)
    for lo, hi in zip(marks[:-1], marks[1:]):
        out[lo:hi] = _leaf(gradient[lo:hi].sum(), weight[lo:hi].sum())
    return out


def _quarters(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts two features once each; its gain and its table."""
    def sums(x: np.ndarray) -> np.ndarray:
        low = x.cumsum(0).cumsum(1)
        return np.stack([low, low[-1:, :] - low, low[:, -1:] - low, low[-1, -1] - low[-1:, :] - low[:, -1:] + low])

    g, w = sums(gradient), sums(weight)
    gains = (g * _leaf(g, w)).sum(0)
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    out, leaves = np.empty(gradient.shape), _leaf(g[:, i, j], w[:, i, j])
    out[: i + 1, : j + 1], out[i + 1 :, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, j + 1 :] = leaves
    return float(gains[i, j]), out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 200, pair_count: int = 6, rate: float = 0.15, max_bins: int = 32) -> AdditiveModel:
    """Learn the tables from rows ``x`` and 0/1 labels ``y``.

    Without rows every score is 0.5; with one label only, scores stay near that label.
    """
    edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, max_bins + 1)[1:-1])) if len(x) else np.empty(0) for k in range(x.shape[1])]
    model = AdditiveModel(edges, float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))), [np.zeros(len(e) + 1) for e in edges])
    if not len(x):
        return model
    bins, total = model.bins(x), np.full(len(x), model.start)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    def grid(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        shape = (len(edges[a]) + 1, len(edges[b]) + 1)
        cell = bins[:, a] * shape[1] + bins[:, b]
        return tuple(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in errors())

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            gradient, weight = (np.bincount(bins[:, k], v, len(table)) for v in errors())
            change = rate * _step(gradient, weight)
            table += change
            total += change[bins[:, k]]
    # Pairs are ranked by what one tree over both features still gains.
    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda ab: -_quarters(*grid(*ab))[0])
    model.pairs = {ab: np.zeros((len(edges[ab[0]]) + 1, len(edges[ab[1]]) + 1)) for ab in ranked[:pair_count]}
    for _ in range(rounds // 4):
        for (a, b), table in model.pairs.items():
            change = rate * _quarters(*grid(a, b))[1]
            table += change
            total += change[bins[:, a], bins[:, b]]
    return model


def is_held_out(doc_id) -> F.Column:
    """Every fifth document by checksum; its label is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit the model on at most ``max_rows`` labelled documents, chosen by hash of their id.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad).  Rows with a null id or
    label and held-out documents are left out.  The bound keeps the sample small enough to
    broadcast its ids and to learn from it in one process.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    sample = known.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = pa.array(text_features(batch.column("text")).tolist(), pa.list_(pa.float64()))
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "quality": batch.column("quality"), "x": x})

    rows = map_batches(chosen, features, "doc_id long, quality int, x array<double>").toArrow().to_pandas().sort_values("doc_id", kind="stable")
    rows = rows.drop_duplicates("doc_id")
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(x, rows["quality"].to_numpy(float))


def score_text(spark: SparkSession, model: AdditiveModel):
    """A column function giving each text's score from 0 to 1; null counts as empty."""
    ship_package(spark)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(text)))

    return score


def keep_good(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The documents whose score is at least ``accept``, columns and repeated rows kept."""
    score = score_text(docs.sparkSession, train(docs, labels))
    return docs.where(score(docs["text"]) >= accept)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it passes."""
    docs = read(spark, data_dir, "documents")
    score = score_text(spark, train(docs, read(spark, data_dir, "labels")))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
