"""Language identification by a small byte convolutional network trained here.

Filters of several widths slide over fixed windows of UTF-8 bytes, each filter's largest value
in a window feeds a softmax over the languages, and a document's answer is the mean over all its
windows, weighted by their bytes.  Training and scoring are plain numpy; the training windows
are a bounded sample of labelled documents, and every document is scored in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

WINDOW = 256                  # bytes
FILTERS = {2: 16, 3: 16}      # filters by width
SAMPLE_PER_LANGUAGE = 1500    # training windows of each language, on average
UNDETERMINED = "und"


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fourth document by a checksum of its id stays out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


@dataclass
class ByteNetwork:
    """tables[width][offset, byte, filter], plus the bias of each filter and the output layer."""

    languages: list[str]
    tables: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def _pool(self, windows: np.ndarray):
        """Largest filter responses (rows x filters) and where they occur."""
        best, where = [], []
        for width, table in self.tables.items():
            last = windows.shape[1] - width + 1
            response = table[0][windows[:, :last]]
            for k in range(1, width):
                response += table[k][windows[:, k: last + k]]
            at = response.argmax(axis=1)
            where.append(at)
            best.append(np.take_along_axis(response, at[:, None, :], axis=1)[:, 0])
        return np.concatenate(best, axis=1) + self.bias, where

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        scores = np.empty((len(windows), len(self.languages)), np.float32)
        for at in range(0, len(windows), 128):
            best = []
            part = windows[at: at + 128]
            for width, table in self.tables.items():
                last = part.shape[1] - width + 1
                response = table[0][part[:, :last]]
                for k in range(1, width):
                    response += table[k][part[:, k: last + k]]
                best.append(response.max(axis=1))
            hidden = np.maximum(np.concatenate(best, axis=1) + self.bias, 0)
            scores[at: at + 128] = hidden @ self.out + self.out_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 8,
                  rate: float = 0.05, seed: int = 5) -> ByteNetwork:
    """Fit the network by stochastic gradient descent; gradients reach only the winning bytes."""
    rng = np.random.default_rng(seed)
    total = sum(FILTERS.values())
    net = ByteNetwork(languages, {w: rng.normal(0, 0.3, (w, 256, n)).astype(np.float32) for w, n in FILTERS.items()},
                      np.zeros(total, np.float32), rng.normal(0, 0.3, (total, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 32)):
            x = windows[rows]
            pooled, where = net._pool(x)
            hidden = np.maximum(pooled, 0)
            scores = hidden @ net.out + net.out_bias
            error = np.exp(scores - scores.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            back = (error @ net.out.T) * (pooled > 0)
            net.out -= step * hidden.T @ error / len(rows)
            net.out_bias -= step * error.mean(axis=0)
            net.bias -= step * back.mean(axis=0)
            first = 0
            for (width, table), at in zip(net.tables.items(), where):
                part = back[:, first: first + table.shape[2]] * step
                first += table.shape[2]
                for k in range(width):
                    np.subtract.at(table[k], (np.take_along_axis(x, at + k, axis=1), np.arange(table.shape[2])), part)
    return net


def _windows(text: str) -> np.ndarray:
    raw = text.encode("utf-8", "replace").lower()
    return np.frombuffer(raw.ljust(-(-len(raw) // WINDOW) * WINDOW, b"\0"), np.uint8).reshape(-1, WINDOW)


def training_windows(docs: DataFrame) -> tuple[np.ndarray, list[str]]:
    """About SAMPLE_PER_LANGUAGE windows of labelled documents per language, one a document,
    taken from anywhere in its text.

    Each document is drawn by a hash, with the same chance for all of its language, so tasks choose
    their rows alone and only the sample leaves them.  Repeated rows count once.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    chance = labelled.groupBy("lang").agg((SAMPLE_PER_LANGUAGE / F.count(F.lit(1))).alias("chance"))
    order = F.xxhash64("doc_id", "text")
    start = F.pmod(order, F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    drawn = F.pmod(F.xxhash64(order), F.lit(2**30)) / 2**30 < F.col("chance")
    # one row per language, and the network has an output for each of them
    sample = (labelled.join(F.broadcast(chance), "lang").where(drawn & F.col("text").rlike(r"\p{L}"))
              .select("lang", F.substring(F.col("text"), start, F.lit(WINDOW)).alias("piece")).distinct().toPandas())
    sample = sample.sort_values(["lang", "piece"])
    windows = [_windows(piece)[:1] for piece in sample["piece"]]
    return (np.concatenate(windows) if windows else np.zeros((0, WINDOW), np.uint8)), sample["lang"].tolist()


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every whole text with a network trained on ``docs``' own labels.

    Returns one row per input row: doc_id, text_id (a hash of the text), held_out, lang_pred,
    score (0 to 1), has_letter and agrees (the prediction is the document's label; null without one).
    Texts that are null or have no Unicode letter, and all texts if nothing is labelled, get ``und`` and 0;
    an empty table gives an empty result.  Training reads text and lang of documents that aren't held out; a
    prediction depends on the text alone.
    """
    windows, langs = training_windows(docs)
    languages = sorted(set(langs))
    net = train_network(windows, np.searchsorted(languages, langs), languages) if languages else None

    def predict(batches):
        for batch in batches:
            langs, scores, lettered = [], [], []
            for text in batch["text"]:
                lettered.append(any(map(str.isalpha, text or "")))
                if net is None or not lettered[-1]:
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                rows = _windows(text)
                mean = np.average(net.probabilities(rows), axis=0, weights=(rows != 0).sum(axis=1) + 1e-9)
                langs.append(net.languages[int(mean.argmax())])
                scores.append(min(1.0, float(mean.max())))
            yield (batch.drop(columns="text").astype({"doc_id": "Int64"})
                   .assign(lang_pred=pd.array(langs, "string"), score=scores, has_letter=lettered))

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), held_out().alias("held_out"), "lang", "text")
            .mapInPandas(predict, "doc_id long, text_id long, held_out boolean, lang string, lang_pred string, score double, has_letter boolean")
            .withColumn("agrees", F.col("lang") == F.col("lang_pred")).drop("lang"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document."""
    found = identify_languages(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "held_out", "lang_pred", "score")
