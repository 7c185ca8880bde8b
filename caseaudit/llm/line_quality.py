"""Document quality from its lines, each judged in the light of its neighbours.

A linear-chain conditional random field calls every line good or bad.  What
counts for a line is how its characters alternate (letters, digits, blanks,
punctuation, symbols), its length, words said twice in a row and whether it
repeats an earlier line, and the same of the lines before and after it; a
further weight rewards or punishes a change from good to bad.  The forward-backward pass gives each
line's chance of being good, and their mean, weighted by length, is the
document's quality.

Only whole documents have labels.  Every line starts with its document's
label; then lines in low-quality documents that the fitted model takes for
good are relabelled, and the model is fitted again.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The model is fitted on at most this many documents of each label, none with more lines than this.
EXAMPLES = 1_500
EXAMPLE_LINES = 200
_PIECE = 1 << 22
_GROUP_BYTES = 1 << 22

# Kinds of byte: small letter, capital, digit, blank, sentence punctuation, symbol, part of a non-ASCII letter.
_KINDS = 7
_KIND = np.full(256, 5, np.uint8)
_KIND[128:] = 6
for _n, _characters in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                  b" \t\n\v\f\r", b".,;:!?'\"()-")):
    _KIND[list(_characters)] = _n
FEATURES = _KINDS ** 2 + 5


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per line of all texts its features and its length in bytes; and the number of lines of each text."""
    repeated, stuttered, sizes = [], [], []
    for text in texts:
        seen: set[str] = set()
        lines = text.split("\n")
        sizes.append(len(lines))
        for line in lines:
            repeated.append(line in seen)
            seen.add(line)
            words = line.split()
            stuttered.append(sum(map(eq, words, islice(words, 1, None))) / (len(words) or 1))
    raw = np.frombuffer("\n".join(texts).encode("utf-8", "replace"), np.uint8)
    ends = np.append(np.flatnonzero(raw == 10), len(raw))
    starts = np.append(0, ends[:-1] + 1)
    length = ends - starts
    pairs = np.zeros((len(ends), _KINDS ** 2))
    for begin in range(0, len(raw) - 1, _PIECE):
        piece = raw[begin:begin + _PIECE + 1]
        kind = _KIND[piece].astype(np.int64)
        line = np.cumsum(piece[:-1] == 10)
        inside = (piece[:-1] != 10) & (piece[1:] != 10)
        first = int(np.searchsorted(ends, begin))
        code = (line * _KINDS ** 2 + kind[:-1] * _KINDS + kind[1:])[inside]
        count = np.bincount(code, minlength=(int(line[-1]) + 1) * _KINDS ** 2).reshape(-1, _KINDS ** 2)
        pairs[first:first + len(count)] += count
    spaces = pairs.reshape(-1, _KINDS, _KINDS)[:, 3, :].sum(axis=1)
    out = np.empty((len(ends), FEATURES), np.float32)
    out[:, :-5] = np.sqrt(pairs / np.maximum(length - 1, 1)[:, None])
    out[:, -5] = stuttered
    out[:, -4] = np.log1p(length) / 8
    out[:, -3] = np.log1p(length / (spaces + 1)) / 4
    out[:, -2] = repeated
    out[:, -1] = length == 0
    return out, length, np.array(sizes)


class _Chains:
    """Lines of several documents, laid out so that the n-th lines of all documents are handled together."""

    def __init__(self, sizes: np.ndarray):
        self.order = np.argsort(-sizes, kind="stable")
        self.starts = (np.cumsum(sizes) - sizes)[self.order]
        falling = -sizes[self.order]
        self.active = np.searchsorted(falling, -np.arange(1, (sizes.max() if len(sizes) else 0) + 1), "right")
        self.first = np.zeros(int(sizes.sum()), bool)
        self.first[self.starts] = True
        self.last = np.append(self.first[1:], True)

    def odds(self, unary: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of a good line given the lines up to it, and given those after it."""
        (bb, bg), (gb, gg) = change
        forward, backward = unary.copy(), np.zeros_like(unary)
        for n in range(1, len(self.active)):
            at = self.starts[:self.active[n]] + n
            before = forward[at - 1]
            forward[at] += np.logaddexp(bg, gg + before) - np.logaddexp(bb, gb + before)
        for n in range(len(self.active) - 2, -1, -1):
            at = self.starts[:self.active[n + 1]] + n
            after = unary[at + 1] + backward[at + 1]
            backward[at] = np.logaddexp(gb, gg + after) - np.logaddexp(bb, bg + after)
        return forward, backward

    def unary(self, x: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
        """Each line's own log-odds: its features and those of the lines before and after it, weighted."""
        own, before, after = (x @ weights.reshape(3, -1).T.astype(x.dtype)).astype(float).T
        return own + np.where(self.first, 0, np.roll(before, 1)) + np.where(self.last, 0, np.roll(after, -1)) + bias

    def slopes(self, x: np.ndarray, error: np.ndarray) -> np.ndarray:
        """How ``error``, summed over all lines, falls with each weight of ``unary``."""
        sides = [error, np.roll(np.where(self.first, 0, error), -1), np.roll(np.where(self.last, 0, error), 1)]
        return (x.T @ np.stack(sides, axis=1).astype(x.dtype)).T.astype(float).ravel()


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class Model:
    """Weights of a line and its neighbours, of a change between lines, and of the documents' mean."""

    weights: np.ndarray
    bias: float
    change: np.ndarray
    slope: float
    level: float

    def good_lines(self, x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each line's chance of being good, given all lines of its document."""
        chains = _Chains(sizes)
        forward, backward = chains.odds(chains.unary(x, self.weights, self.bias), self.change)
        return _logistic(forward + backward)

    def score(self, good: np.ndarray, length: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each document's chance of being of high quality."""
        return _logistic(self.slope * _mean_by_length(good, length, sizes) + self.level)


def _mean_by_length(good: np.ndarray, length: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    starts = np.cumsum(sizes) - sizes
    weight = length + 1.0  # so that a text of empty lines has a mean too
    return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)


class _Adam:
    """Adaptive gradient steps."""

    def __init__(self, size: int, rate: float):
        self.mean, self.square, self.rate, self.n = np.zeros(size), np.zeros(size), rate, 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.n += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient ** 2 - self.square)
        return self.rate * self.mean / (1 - 0.9 ** self.n) / (np.sqrt(self.square / (1 - 0.99 ** self.n)) + 1e-9)


def _fit_chain(x: np.ndarray, chains: _Chains, good: np.ndarray, start: np.ndarray, steps: int, decay: float):
    """Raises the likelihood of the line labels ``good``; the vector holds line weights, bias and changes."""
    theta, adam = start.copy(), _Adam(len(start), 0.05)
    follows = np.flatnonzero(~chains.first)
    seen = np.bincount(2 * good[follows - 1].astype(int) + good[follows].astype(int), minlength=4)
    for _ in range(steps):
        change = theta[-4:].reshape(2, 2)
        unary = chains.unary(x, theta[:-5], theta[-5])
        forward, backward = chains.odds(unary, change)
        error = good - _logistic(forward + backward)
        left, right = forward[follows - 1], (unary + backward)[follows]
        joint = np.stack([np.zeros_like(left), right, left, left + right]) + theta[-4:, None]
        joint = np.exp(joint - joint.max(axis=0))
        expected = (joint / joint.sum(axis=0)).sum(axis=1)
        gradient = np.concatenate([chains.slopes(x, error), [error.sum()], seen - expected]) / len(x) - decay * theta
        theta += adam.step(gradient)
    return theta


def fit(x: np.ndarray, length: np.ndarray, sizes: np.ndarray, labels: np.ndarray, share: float,
        rounds: int = 3, steps: int = 80, decay: float = 1e-4) -> Model:
    """Fits a model to documents with ``labels`` of 1 (high quality) or 0; ``share`` is that of 1 among all."""
    if not len(labels) or labels.min() == labels.max():
        level = 30.0 if not len(labels) or labels[0] else -30.0
        return Model(np.zeros(3 * FEATURES), 0.0, np.zeros((2, 2)), 0.0, level)
    chains = _Chains(sizes)
    document = np.repeat(np.arange(len(sizes)), sizes)
    good, theta = labels[document].astype(float), np.zeros(3 * FEATURES + 5)
    for _ in range(rounds):
        theta = _fit_chain(x, chains, good, theta, steps, decay)
        model = Model(theta[:-5], theta[-5], theta[-4:].reshape(2, 2), 0.0, 0.0)
        chance = model.good_lines(x, sizes)
        # A low-quality document keeps its worst line as a bad one.
        worst = np.minimum.reduceat(chance, np.cumsum(sizes) - sizes)[document]
        good = np.where(labels[document] == 1, 1.0, (chance > 0.5) & (chance > worst))
    mean = _mean_by_length(chance, length, sizes)
    weight = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    line, adam = np.zeros(2), _Adam(2, 0.1)
    for _ in range(400):
        error = weight * (labels - _logistic(line[0] * mean + line[1]))
        line += adam.step(np.array([error @ mean, error.sum()]) / len(mean) - 1e-4 * line)
    return Model(model.weights, model.bias, model.change, *map(float, line))


def train(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES,
          example_lines: int = EXAMPLE_LINES) -> Model:
    """Learns from ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Examples are the documents first in a hashed order, at most ``examples``
    of each label; documents of more than ``example_lines`` lines are not
    used for fitting.  Without labels every score is 1, and with labels of one
    kind every score is that label.
    """
    labels = labels.select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int")).where(
        "doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = labels.select(F.avg("quality")).first()[0] or 0.0
    short = F.size(F.split(F.coalesce("text", F.lit("")), "\n")) <= example_lines
    usable = (documents.select(F.col("doc_id").cast("bigint"), "text").where(short)
              .join(labels, "doc_id").select("doc_id", "quality"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = usable.where("quality = 0").orderBy(*order).limit(examples).union(
        usable.where("quality = 1").orderBy(*order).limit(examples)).distinct()

    def extract(batches):
        for batch in batches:
            found = [line_features([text or ""])[:2] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "x": [x.tobytes() for x, _ in found],
                                "length": [n.astype(np.int64).tobytes() for _, n in found]})

    rows = (documents.select(F.col("doc_id").cast("bigint"), "text").where(short)
            .join(F.broadcast(chosen), "doc_id")  # at most 2 * examples rows
            .mapInPandas(extract, "doc_id BIGINT, quality INT, x BINARY, length BINARY").toPandas())
    rows = rows.sort_values(["doc_id", "x"]).drop_duplicates("doc_id")
    lengths = [np.frombuffer(n, np.int64) for n in rows["length"]]
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, FEATURES)
    return fit(x, np.concatenate([*lengths, np.zeros(0, np.int64)]), np.array([len(n) for n in lengths], int),
               rows["quality"].to_numpy(), share)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` and ``good_lines``, the chance of each line to be good; one row per input row.

    ``score`` is the chance, 0 to 1, that the whole text is of high quality.
    A NULL text counts as an empty one, which is a single empty line.
    """
    def judged(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        x, length, sizes = line_features(texts)
        good = model.good_lines(x, sizes)
        return model.score(good, length, sizes), np.split(good, np.cumsum(sizes)[:-1])

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            # Groups of bounded size, so that memory follows the longest text, not the batch.
            group = np.cumsum([len(t) for t in texts]) // _GROUP_BYTES
            for _, rows in batch.groupby(group, sort=False):
                scores, lines = judged([t or "" for t in rows["text"]])
                yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64").array, "score": scores,
                                    "good_lines": lines})

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        run, "doc_id BIGINT, score DOUBLE, good_lines ARRAY<DOUBLE>")
