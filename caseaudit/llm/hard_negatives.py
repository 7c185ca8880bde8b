"""Hard negatives for contrastive training, found by threshold joins.

For an anchor's positive with score ``p``, the useful negatives score a little
less: within a window below ``p``.  Only the best few of a window are wanted,
so each search starts with a threshold near the window's top, where a normal
distribution of the anchor's scores would hold about as many rows as wanted.
Windows that do not fill are searched again with lower thresholds, down to
their lower end.

A search keeps, per block of rows, an inverted index by groups of dimensions.
A row's first dimensions are left out as long as their norm is too small to
reach the threshold alone.  Partial scores are summed over the indexed groups;
a pair is dropped as soon as its remaining norms cannot lift it over the
threshold, and the pairs left are completed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseaudit.llm.common import stage, staging

POSITIVES, NEGATIVES = 5, 10
# The window of a negative's score, in hundredths of the positive's.
LOWEST, HIGHEST = 30, 90
# Anchors searched for in one pass over the rows; they are broadcast, a few hundred bytes each.
BLOCK_ANCHORS = 20_000
# Rows indexed together and anchors compared with them at once.
BLOCK_ROWS, GROUP = 4096, 256
# Rows expected above the first threshold per row wanted, and by what each further round multiplies them.
FIRST, WIDER = 16, 16
_DIMENSIONS = 8

RESULT = ("anchor_id BIGINT, positive_id BIGINT, rank INT, negative_id BIGINT, positive_score BIGINT, "
          "negative_score BIGINT")
_FOUND = "search BIGINT, id BIGINT, score BIGINT"
_LEAST, _MOST = -2 ** 62, 2 ** 62

_GRID = np.linspace(-9, 9, 3601)
_BELOW = np.array([NormalDist().cdf(-abs(z)) for z in _GRID])
_ABOVE = np.where(_GRID > 0, _BELOW, 1 - _BELOW)


def _prefix_norms(x: np.ndarray) -> np.ndarray:
    """Norm of each vector's first 0, 8, 16, ... entries."""
    squares = np.add.reduceat(x * x, np.arange(0, x.shape[1], _DIMENSIONS), axis=1)
    return np.sqrt(np.concatenate([np.zeros((len(x), 1)), np.cumsum(squares, axis=1)], axis=1))


def pairs_above(rows: np.ndarray, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs whose product reaches the anchor's threshold ``least``: row, anchor and product."""
    if not len(rows) or not len(anchors):
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    row_norms, anchor_norms = _prefix_norms(rows), _prefix_norms(anchors)
    # What a row of norm 1 must reach; the least of the group decides what the index may leave out.
    needed = (least / np.maximum(anchor_norms[:, -1], 1e-9)).min()
    omitted = np.maximum((row_norms < needed * (1 - 1e-9)).sum(axis=1) - 1, 0)
    found = []
    for start in np.unique(omitted):
        mine = np.flatnonzero(omitted == start)
        if start == row_norms.shape[1] - 1:
            continue  # the whole row is too short
        at = start * _DIMENSIONS
        partial = rows[mine, at:] @ anchors[:, at:].T
        rest = np.outer(row_norms[mine, start], anchor_norms[:, start])
        row, anchor = np.nonzero(partial + rest * (1 + 1e-9) >= least)
        value = partial[row, anchor]
        for group in range(start - 1, -1, -1):
            part = slice(group * _DIMENSIONS, (group + 1) * _DIMENSIONS)
            value += np.einsum("ij,ij->i", rows[mine[row], part], anchors[anchor, part])
            rest = row_norms[mine[row], group] * anchor_norms[anchor, group]
            alive = value + rest * (1 + 1e-9) >= least[anchor]
            row, anchor, value = row[alive], anchor[alive], value[alive]
        found.append((mine[row], anchor, value))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else pairs_above(rows[:0], anchors, least)


def _best(found: pd.DataFrame, wanted: int) -> pd.DataFrame:
    """The best ``wanted`` rows of each search: by score, ties by smaller id."""
    found = found.sort_values(["search", "score", "id"], ascending=[True, False, True], kind="stable")
    return found[found.groupby("search").cumcount() < wanted]


def _search(rows: DataFrame, anchors: dict[str, np.ndarray], searches: pd.DataFrame, same: bool,
            wanted: int) -> DataFrame:
    """Per search its best rows within ``low`` to ``high``, the best of each task first.

    ``searches`` has ``search``, ``anchor`` (a place in ``anchors``), ``low``
    and ``high``.  ``same`` asks for rows of the anchor's label, else of others.
    """
    spark = rows.sparkSession
    searches = searches.sort_values("anchor").reset_index(drop=True)
    places = searches["anchor"].unique()
    least = searches.groupby("anchor")["low"].min().to_numpy().astype(float)
    # Anchors of like thresholds are compared together, so that the index can leave out more.
    norms = np.linalg.norm(anchors["x"][places], axis=1)
    order = np.argsort(least / np.maximum(norms, 1e-9), kind="stable")
    shared = spark.sparkContext.broadcast((
        anchors["x"][places[order]], anchors["id"][places[order]], anchors["label"][places[order]], least[order],
        searches.assign(anchor=np.argsort(order)[np.searchsorted(places, searches["anchor"])])))

    def run(batches):
        x, ids, labels, least, searches = shared.value
        for batch in (b.slice(at, BLOCK_ROWS) for b in batches for at in range(0, b.num_rows, BLOCK_ROWS)):
            vectors = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1).astype(float)
            row_ids, row_labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            parts = []
            for begin in range(0, len(x), GROUP):
                group = slice(begin, begin + GROUP)
                row, anchor, value = pairs_above(vectors, x[group], least[group])
                anchor = anchor + begin
                fits = (row_labels[row] == labels[anchor]) == same
                if same:
                    fits &= row_ids[row] != ids[anchor]
                pairs = pd.DataFrame({"anchor": anchor[fits], "id": row_ids[row[fits]],
                                      "score": value[fits].astype(np.int64)})
                mine = searches[(searches["anchor"] >= begin) & (searches["anchor"] < begin + GROUP)]
                pairs = pairs.merge(mine, on="anchor")
                pairs = pairs[(pairs["score"] >= pairs["low"]) & (pairs["score"] <= pairs["high"])]
                parts.append(_best(pairs[["search", "id", "score"]], wanted))
            yield pa.RecordBatch.from_pandas(pd.concat(parts).astype("int64"), preserve_index=False)

    best = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(run, _FOUND).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= wanted))


def _until_full(rows: DataFrame, n: int, anchors: dict, moments: tuple[np.ndarray, np.ndarray],
                searches: pd.DataFrame, same: bool, wanted: int, put) -> list[DataFrame]:
    """Searches with falling thresholds until each has ``wanted`` rows or has reached its ``low``."""
    if searches.empty:
        return []
    mean, covariance = moments
    x = anchors["x"][searches["anchor"]]
    centre, spread = x @ mean, np.sqrt(np.maximum(np.einsum("ij,ij->i", x @ covariance, x), 1e-9))
    over = np.interp((searches["high"] - centre) / spread, _GRID, _ABOVE)
    out, expected = [], FIRST * wanted
    while len(searches):
        share = over + expected / n
        start = np.floor(centre + spread * np.interp(-share, -_ABOVE, _GRID))
        last = (share > 0.5) | (start <= searches["low"])
        found = put(_search(rows, anchors, searches.assign(
            low=np.where(last, searches["low"], start).astype(np.int64)), same, wanted), "found")
        counts = found.groupBy("search").count().toPandas().set_index("search")["count"]  # one row per search
        done = last | (searches["search"].map(counts).fillna(0) >= wanted)
        finished = found.sparkSession.createDataFrame(searches.loc[done, ["search"]], "search BIGINT")
        out.append(found.join(F.broadcast(finished), "search"))  # at most one row per search of the block
        searches, centre, spread, over = (v[~done.to_numpy()] for v in (searches, centre, spread, over))
        expected *= WIDER
    return out


def _moments(rows: DataFrame) -> tuple[int, tuple[np.ndarray, np.ndarray]]:
    """Number of rows, and mean and covariance of their vectors."""
    def add(batches):
        total = None
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1).astype(float)
            part = np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": total})

    sums = (rows.select("x").mapInArrow(add, "at BIGINT, value DOUBLE").groupBy("at").agg(F.sum("value").alias("value"))
            .orderBy("at").toPandas()["value"].to_numpy())  # dimensions squared, at any number of rows
    if not len(sums):
        return 0, (sums, sums)
    size = int((np.sqrt(4 * len(sums) - 3) - 1) / 2)
    mean = sums[1:size + 1] / sums[0]
    return int(sums[0]), (mean, sums[size + 1:].reshape(size, size) / sums[0] - np.outer(mean, mean))


def _anchor_blocks(anchors: DataFrame) -> Iterator[dict[str, np.ndarray]]:
    """Anchors as arrays, at most ``BLOCK_ANCHORS`` at a time."""
    rows = anchors.toLocalIterator()
    while held := list(islice(rows, BLOCK_ANCHORS)):
        yield {"id": np.array([r["id"] for r in held]), "label": np.array([r["label"] for r in held]),
               "x": np.array([r["x"] for r in held], float)}


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """The best negatives for each anchor and positive.

    ``vectors`` has ``id``, ``label`` and ``x``, an array of whole numbers;
    ``is_anchor`` is a condition on its columns.  An anchor's positives are
    the ``positives`` other rows of its label with the highest inner product;
    negatives are the ``negatives`` best rows of other labels whose product
    lies between ``lowest`` and ``highest`` hundredths of the positive's.
    Ties go to the smaller id.

    Rows with a NULL anywhere take no part.  An anchor that is repeated counts
    once, and rows that share its id are never its positives; other repeated
    rows count as often as they occur.  Without anchors, or without rows of
    another label, the result is empty.  All vectors need the same length, and
    products must stay below 2**53.
    """
    spark = vectors.sparkSession
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("x") > 0)
              & F.forall("x", lambda c: c.isNotNull()))
    results = []
    with staging(spark) as put:
        rows = put(vectors.where(usable).select(
            F.col("id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
            F.col("x").cast("array<int>").alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")), "rows")
        n, moments = _moments(rows)
        anchors = put(rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "x")).alias("first"))
                      .select("id", "first.*"), "anchors")
        for block in _anchor_blocks(anchors):
            every = np.arange(len(block["id"]))
            near = reduce(DataFrame.union, _until_full(rows, n, block, moments, pd.DataFrame(
                {"search": every, "anchor": every, "low": _LEAST, "high": _MOST}), True, positives, put)).toPandas()
            windows = pd.DataFrame({"search": np.arange(len(near)), "anchor": near["search"],
                                    "low": -(-near["score"] * lowest // 100), "high": near["score"] * highest // 100})
            known = spark.createDataFrame(pd.DataFrame({
                "search": windows["search"], "anchor_id": block["id"][near["search"]], "positive_id": near["id"],
                "positive_score": near["score"]}), "search BIGINT, anchor_id BIGINT, positive_id BIGINT, "
                                                   "positive_score BIGINT")
            windows = windows[windows["low"] <= windows["high"]]
            for found in _until_full(rows, n, block, moments, windows, False, negatives, put):
                results.append(stage(found.join(F.broadcast(known), "search").select(  # bounded by the block
                    "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")), "hard-negatives")[0])
    return reduce(DataFrame.union, results) if results else spark.createDataFrame([], RESULT)
