"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Labelled clean text is not needed: unlabelled text is a mixture whose toxic
share is the class prior.  The classifier minimises the non-negative
positive-unlabelled risk ``prior * R+(positive) + max(0, R-(unlabelled) -
prior * R-(positive))``, which corrects for the toxic documents hidden in the
unlabelled ones and keeps a flexible model from driving that term below zero.

A document is the set of its hashed five-byte character sequences, which also
catch inflected and compounded words.  Only sequences whose frequency differs
clearly between the two samples enter the linear model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 5
BITS = 18
# The model is fitted on at most this many documents of each kind; scoring reads every text whole.
POSITIVES = 2_000
UNLABELLED = 6_000
# Standard errors by which a sequence's frequency must differ between the samples.
CLEAR = 5.0
_PIECE = 1 << 20


@dataclass(frozen=True)
class Model:
    """A linear model over hashed character sequences."""

    weights: np.ndarray
    bias: float


def _hashes(text: str):
    """Hashed character sequences of the whole lower-cased text, in pieces of bounded size."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    for start in range(0, max(1, len(raw) - WIDTH + 1), _PIECE):
        piece = raw[start:start + _PIECE + WIDTH - 1].astype(np.uint64)
        n = len(piece) - WIDTH + 1
        if n <= 0:
            return
        value = piece[:n].copy()
        for i in range(1, WIDTH):
            value |= piece[i:i + n] << np.uint64(8 * i)
        value *= np.uint64(0x9E3779B97F4A7C15)
        yield (value >> np.uint64(64 - BITS)).astype(np.uint32)


def features(text: str | None) -> np.ndarray:
    """The set of hashed character sequences of a text."""
    parts = [np.unique(x) for x in _hashes(text or "")]
    return np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint32)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
        steps: int = 200, rate: float = 0.05, decay: float = 1e-4) -> Model:
    """Minimises the non-negative risk under the logistic loss with adaptive gradient steps."""
    size = 1 << BITS
    if not positive or not unlabelled:
        return Model(np.zeros(size, np.float32), -30.0)
    in_p = np.bincount(np.concatenate(positive), minlength=size)
    in_u = np.bincount(np.concatenate(unlabelled), minlength=size)
    n_p, n_u = len(positive), len(unlabelled)
    share = (in_p + in_u + 1) / (n_p + n_u + 2)
    error = np.sqrt(share * (1 - share) * (1 / n_p + 1 / n_u))
    chosen = np.flatnonzero(np.abs(in_p / n_p - in_u / n_u) > CLEAR * error)
    column = np.zeros(size, np.int64)
    column[chosen] = np.arange(1, len(chosen) + 1)  # column 0 is the bias
    docs = [np.append(0, (c := column[x])[c > 0]) for x in (*positive, *unlabelled)]
    lengths = np.array([len(x) for x in docs])
    flat, starts = np.concatenate(docs), np.append(0, np.cumsum(lengths)[:-1])

    weights = np.zeros(len(chosen) + 1)
    weights[0] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        value = np.clip(np.add.reduceat(weights[flat], starts), -30, 30)
        chance, as_clean = _logistic(value), np.log1p(np.exp(value))
        slope = np.empty(len(value))
        if as_clean[n_p:].mean() >= prior * as_clean[:n_p].mean():
            slope[:n_p], slope[n_p:] = -prior / n_p, chance[n_p:] / n_u
        else:  # step back from fitting the unlabelled sample below what its clean part can cost
            slope[:n_p], slope[n_p:] = prior * chance[:n_p] / n_p, -chance[n_p:] / n_u
        gradient = np.bincount(flat, np.repeat(slope, lengths), len(weights)) + decay * weights
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        weights -= (rate * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)) * mean / (np.sqrt(square) + 1e-9)
    table = np.zeros(size, np.float32)
    table[chosen] = weights[1:]
    return Model(table, float(weights[0]))


def _sample_features(documents: DataFrame, keys: DataFrame) -> list[np.ndarray]:
    """Feature sets of the documents with these (bounded) keys, one per key."""
    def extract(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "features": [features(t).tobytes() for t in batch["text"]]})

    rows = (documents.select("doc_id", "text").join(F.broadcast(keys), "doc_id", "left_semi")
            .mapInPandas(extract, "doc_id BIGINT, features BINARY").toPandas())
    rows = rows.sort_values(["doc_id", "features"]).drop_duplicates("doc_id")
    return [np.frombuffer(x, np.uint32) for x in rows["features"]]


def train(documents: DataFrame, labels: DataFrame, positives: int = POSITIVES,
          unlabelled: int = UNLABELLED) -> Model:
    """Learns from ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Only labels of 1 are used as examples; the class prior is their share of
    all labels given.  Both samples are the rows first in a hashed order, at
    most ``positives`` and ``unlabelled``.  Without examples every score is 0.
    """
    def first(ids: DataFrame, limit: int) -> DataFrame:
        return (ids.select(F.col("doc_id").cast("bigint")).where("doc_id IS NOT NULL")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).distinct())

    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    prior = labels.select(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    toxic = _sample_features(documents, first(labels.where("toxic = 1"), positives))
    mixed = _sample_features(documents, first(documents, unlabelled))
    return fit(toxic, mixed, min(max(prior, 0.001), 0.9))


def score(documents: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``doc_id`` and the chance in 0 to 1 that the whole text is toxic; one row per input row.

    NULL and empty texts have no evidence and get the model's score for it.
    """
    def run(batches):
        for batch in batches:
            values = np.empty(len(batch))
            for i, text in enumerate(batch["text"]):
                found = [x[model.weights[x] != 0] for x in _hashes(text or "")]
                known = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint32)
                values[i] = model.weights[known].sum(dtype=float) + model.bias
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), name: _logistic(values)})

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        run, f"doc_id BIGINT, {name} DOUBLE")
