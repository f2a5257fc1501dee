"""Document quality by a generalised additive model with pairwise interactions.

Boosting cycles over the features one at a time; every round fits a shallow tree on one
feature's histogram and adds it to that feature's lookup table.  The pairs of features that
explain most of what is left get two-dimensional tables in the same way.  A score is a sum of
looked-up values, passed through the logistic function.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from citeweave.llm.language_id import held_out
from citeweave.operators.frames import RoundStore

FEATURES = ("log_words", "distinct_words", "repeated_next", "distinct_lines", "word_length", "short_words",
            "upper", "digits", "punctuation", "symbols", "non_ascii", "sentence_ends")
SAMPLE_ROWS = 20_000      # labelled documents used for training, on average
BINS, PAIR_BINS, PAIRS = 32, 8, 6

_CLASS = np.zeros(256, np.intp)            # upper, digits, punctuation, symbols, other bytes over 127, sentence ends
_CLASS[ord("A"): ord("Z") + 1] = 1
_CLASS[ord("0"): ord("9") + 1] = 2
_CLASS[list(b",;:'\"()-")] = 3
_CLASS[list(b"#$%&*+<=>@[]\\^_`{|}~/!?")] = 4
_CLASS[128:] = 5
_CLASS[ord(".")] = 6


def text_features(text: str | None) -> list[float]:
    """The features of one whole text; an empty text gives zeros."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = raw.split(b"\n")
    bytes_ = np.bincount(_CLASS, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), 7) / len(raw)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    return [np.log1p(len(words)), len(set(words)) / len(words), repeated / len(words), len(set(lines)) / len(lines),
            min(lengths.mean(), 50.0), float((lengths <= 3).mean()), *bytes_[1:]]


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables: one per feature and one per chosen pair of features."""

    base: float
    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for k, edges in enumerate(self.edges):
            total += self.tables[k][np.searchsorted(edges, x[:, k], side="right")]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[np.searchsorted(self.coarse[i], x[:, i], side="right"),
                           np.searchsorted(self.coarse[j], x[:, j], side="right")]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _step(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The best cut of a histogram into two leaves: its gain and position."""
    g, h = gradient.cumsum()[:-1], weight.cumsum()[:-1]
    gain = g**2 / (h + 1) + (gradient.sum() - g)**2 / (weight.sum() - h + 1)
    return float(gain.max()), int(gain.argmax()) + 1


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values per bin of a shallow tree on one histogram."""
    if depth == 0 or len(gradient) < 2:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + 1))
    _, cut = _step(gradient, weight)
    return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree on a two-dimensional histogram that cuts rows, then each side's columns."""
    _, cut = _step(gradient.sum(axis=1), weight.sum(axis=1))
    out = np.empty_like(gradient)
    for part in (slice(0, cut), slice(cut, None)):
        out[part] = _tree(gradient[part].sum(axis=0), weight[part].sum(axis=0), 1)
    return out, float((out * gradient).sum())


def train_model(x: np.ndarray, y: np.ndarray, rounds: int = 200, rate: float = 0.1) -> AdditiveModel:
    """Fit the single features first, then the pairs on what remains."""
    prior = np.clip(y.mean(), 0.01, 0.99)
    model = AdditiveModel(float(np.log(prior / (1 - prior))), [_edges(c, BINS) for c in x.T], [_edges(c, PAIR_BINS) for c in x.T],
                          np.zeros((x.shape[1], BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    bins = [np.searchsorted(e, c, side="right") for e, c in zip(model.edges, x.T)]
    total = np.full(len(x), model.base)
    for _ in range(rounds):
        for k, at in enumerate(bins):
            p = 1 / (1 + np.exp(-total))
            leaf = rate * _tree(np.bincount(at, y - p, BINS), np.bincount(at, p * (1 - p), BINS))
            model.tables[k] += leaf
            total += leaf[at]
    coarse = [np.searchsorted(e, c, side="right") for e, c in zip(model.coarse, x.T)]
    cells = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i in range(len(bins)) for j in range(len(bins)) if i < j}

    def fit(at: np.ndarray):
        p = 1 / (1 + np.exp(-total))
        shape = (PAIR_BINS, PAIR_BINS)
        return _pair_tree(np.bincount(at, y - p, PAIR_BINS**2).reshape(shape),
                          np.bincount(at, p * (1 - p), PAIR_BINS**2).reshape(shape))

    model.pairs = sorted(cells, key=lambda pair: -fit(cells[pair])[1])[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(rounds // 4):
        for k, pair in enumerate(model.pairs):
            leaf = rate * fit(cells[pair])[0]
            model.pair_tables[k] += leaf
            total += leaf.ravel()[cells[pair]]
    return model


def _measure(batches):
    for batch in batches:
        yield batch.drop(columns="text").astype({"doc_id": "Int64"}).assign(features=[text_features(t) for t in batch["text"]])


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every whole text; a higher score makes label 1 likelier.

    ``labels`` has doc_id and quality (0 or 1); of repeated labels the larger counts, nulls are
    ignored.  About SAMPLE_ROWS labelled documents that aren't held out train the model; repeated
    rows count once.  Returns one row per input row: doc_id, held_out, score (0 to 1) and predicted.  Null and
    empty texts have all-zero features; without any label every score is 0.5.
    """
    store = RoundStore(spark, "quality")
    measured = store.put(docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text")
                         .mapInPandas(_measure, "doc_id long, held_out boolean, features array<double>"), pin=True)
    marks = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # every task draws its rows alone, by a hash, so only the sample leaves the tasks
    marked = store.put(measured.where(~F.col("held_out")).join(marks, "doc_id").select("doc_id", "features", "quality").distinct(), pin=True)
    order = F.xxhash64("doc_id", "features")
    sample = (marked.where(F.pmod(order, F.lit(2**30)) / 2**30 < SAMPLE_ROWS / max(1, marked.count()))
              .select(order.alias("order"), "features", "quality").toPandas().sort_values("order"))
    model = train_model(np.array(sample["features"].tolist()), sample["quality"].to_numpy(float)) if len(sample) else None

    def score(batches):
        for batch in batches:
            if not len(batch):
                continue
            x = np.array(batch["features"].tolist())
            yield batch.drop(columns="features").astype({"doc_id": "Int64"}).assign(score=model.score(x) if model else 0.5)

    scored = measured.mapInPandas(score, "doc_id long, held_out boolean, score double")
    return store.finish(scored.withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, learned from the labels table."""
    return score_quality(spark, spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
