"""Packing documents into training sequences by a configuration linear program.

A configuration is a multiset of piece lengths that fits one sequence.  The
program asks how many sequences of each configuration hold all pieces with
the fewest sequences; it sees the pieces only as a histogram over lengths,
which has at most ``capacity`` entries at any corpus size, so it is solved on
the driver.  Multiplicative weights make lengths that lag behind dearer, a
knapsack dynamic program prices the best configurations under those weights,
and the fractional counts are rounded; what rounding leaves over is packed
best-fit.  Spark tokenises the documents, counts the histogram and gives each
piece its place.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseaudit.llm.common import stage
from caseaudit.llm.tokens import cut, default_vocabulary, document_ids

CAPACITY = 1024
# Pieces of one length that one task ranks together.
RANK_GROUP = 100_000

PIECES = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"


def token_pieces(documents: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """One row per piece of each document: its place in the document, length and checksum of ids."""
    path = vocabulary or default_vocabulary()

    def tokenise(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = document_ids(text, path)
                for piece, start, length in cut(len(ids), capacity):
                    rows.append((doc_id, piece, start, length,
                                 zlib.crc32(ids[start:start + length].tobytes())))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(tokenise, PIECES)


def _price(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack by dynamic programming: per capacity the best value and the length taken last (0: none)."""
    lengths = np.flatnonzero(prices)
    worth = prices[lengths]
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for size in range(1, capacity + 1):
        n = np.searchsorted(lengths, size, "right")
        best[size] = best[size - 1]
        if n:
            values = best[size - lengths[:n]] + worth[:n]
            i = int(values.argmax())
            if values[i] > best[size]:
                best[size], taken[size] = values[i], lengths[i]
    return best, taken


def _fill(size: int, taken: np.ndarray) -> list[int]:
    """The lengths behind the knapsack's best value at ``size``."""
    out = []
    while size:
        if taken[size]:
            out.append(int(taken[size]))
            size -= taken[size]
        else:
            size -= 1
    return out


def solve_configurations(counts: np.ndarray, capacity: int, rounds: int = 300, step: float = 0.25,
                         greed: float = 0.02, convexity: float = 1.05) -> Counter:
    """Fractional use of each configuration; together they use no length more often than it occurs.

    Each round prices every length by its size times a weight that grows
    exponentially with the share of its pieces not yet placed, and takes the
    dearest full configurations that have no length in common.  Prices grow a
    little faster than sizes, so few long pieces are preferred to many short
    ones, which are kept to fill later gaps.
    """
    left = counts.astype(float)
    use: Counter = Counter()
    sizes = (np.arange(capacity + 1) / capacity) ** convexity
    for _ in range(rounds):
        lag = np.divide(left, counts, out=np.zeros_like(left), where=counts > 0)
        prices = np.where(left >= 1, sizes * np.exp(greed * (lag - lag.max())), 0)
        if not prices.any():
            break
        best, taken = _price(prices, capacity)
        open_lengths = np.flatnonzero(prices)
        value = prices[open_lengths] + best[capacity - open_lengths]
        busy: set[int] = set()
        for i in np.flatnonzero(value >= 0.9 * value.max())[::-1]:
            length = int(open_lengths[i])
            if length in busy:
                continue
            config = Counter([length, *_fill(capacity - length, taken)])
            if busy & config.keys() or sum(x * n for x, n in config.items()) < capacity:
                continue
            busy |= config.keys()
            amount = min(min(left[x] / n, max(1.0, step * counts[x] / n)) for x, n in config.items())
            use[tuple(sorted(config.elements(), reverse=True))] += amount
            for x, n in config.items():
                left[x] -= amount * n
        if not busy:
            break
    return use


def _best_fit(counts: np.ndarray, capacity: int) -> Counter:
    """Best-fit decreasing over a histogram: equal sequences are filled together."""
    open_at: dict[int, Counter] = defaultdict(Counter)
    for length in range(capacity, 0, -1):
        n = int(counts[length])
        while n:
            room = next((r for r in range(length, capacity) if open_at.get(r)), capacity)
            if room == capacity:
                each = capacity // length
                copies, config = (n // each, (length,) * each) if n >= each else (1, (length,) * n)
                n -= copies * len(config)
            else:
                config, there = next(iter(open_at[room].items()))
                copies = min(n, there)
                open_at[room][config] -= copies
                if not open_at[room][config]:
                    del open_at[room][config]
                config = (*config, length)
                n -= copies
            open_at[capacity - sum(config)][config] += copies
    total: Counter = Counter()
    for group in open_at.values():
        total.update(group)
    return total


def plan_sequences(counts: np.ndarray, capacity: int) -> Counter:
    """How many sequences to fill with each configuration so that every piece has a place.

    ``counts[l]`` is the number of pieces of length ``l``.
    """
    plan: Counter = Counter()
    left = counts.astype(np.int64).copy()
    left[capacity] = 0
    use = solve_configurations(left, capacity)
    for config, amount in use.items():
        if whole := int(amount + 1e-9):
            plan[config] += whole
            for length in config:
                left[length] -= whole
    for config, amount in sorted(use.items(), key=lambda x: (int(x[1]) - x[1], x[0])):
        need = Counter(config)
        if amount % 1 >= 0.5 and sum(config) == capacity and all(left[x] >= n for x, n in need.items()):
            plan[config] += 1
            for x, n in need.items():
                left[x] -= n
    plan.update(_best_fit(left, capacity))
    if counts[capacity]:
        plan[(capacity,)] += int(counts[capacity])
    return plan


def _slots(plan: Counter) -> dict[int, np.ndarray]:
    """Per length the runs of places its pieces take: first rank, first sequence, offset."""
    runs: dict[int, list] = defaultdict(list)
    ranks: Counter = Counter()
    sequence = 0
    for config, copies in plan.items():
        offset = 0
        for length in config:
            runs[length].append((ranks[length], sequence, offset))
            ranks[length] += copies
            offset += length
        sequence += copies
    return {length: np.array(rows, dtype=np.int64) for length, rows in runs.items()}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a table of pieces (``doc_id``, ``piece``, ``length`` and more).

    Every piece gets a place; places in a sequence follow each other without
    gaps from 0.  Repeated rows are separate pieces.  An empty table gives an
    empty result.  ``pieces`` is read several times and must be a written
    table.  Ranks within a length are counted in groups of bounded size, so a
    length that many pieces share is spread over many tasks.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        counts[row["length"]] = row["count"]
    slots = _slots(plan_sequences(counts, capacity))
    groups = F.array(*[F.lit(int(1 + n // RANK_GROUP)) for n in counts])
    names = pieces.columns
    grouped = pieces.withColumn("_group", F.pmod(
        F.xxhash64("doc_id", "piece", "ids_crc32"), F.element_at(groups, F.col("length").cast("int") + 1)))
    before = (grouped.groupBy("length", "_group").count()
              .withColumn("_before", F.sum("count").over(
                  Window.partitionBy("length").orderBy("_group")) - F.col("count"))
              .drop("count"))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (grouped.withColumn("_rank", F.row_number().over(order) - 1)
              .join(before, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))

    @F.pandas_udf("sequence_id BIGINT, offset BIGINT")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        out = np.zeros((len(rank), 2), np.int64)
        for value in np.unique(length):
            mine, runs = np.flatnonzero(length == value), slots[int(value)]
            run = runs[np.searchsorted(runs[:, 0], rank[mine], "right") - 1]
            out[mine, 0] = run[:, 1] + rank[mine] - run[:, 0]
            out[mine, 1] = run[:, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(*names, "_place.sequence_id", "_place.offset"))


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """Tokenises ``documents`` (``doc_id``, ``text``) and packs the pieces.

    NULL and empty texts are documents of one end token.  Other columns are
    not looked at.
    """
    pieces, _ = stage(token_pieces(documents, capacity, vocabulary), "token-pieces")
    return pack(pieces, capacity)
