"""Finding benchmark items inside training documents.

An item is a few dozen words, a document up to a book, so their similarity as
wholes says nothing.  Items are therefore partitioned by size, and each
partition searches the documents through overlapping windows a few times as
long as its items.  An item and a window share a MinHash value with a chance
equal to their Jaccard similarity, which the partition's sizes keep above a
fifth, so that 64 hash functions miss next to none; of items with a single
shingle, which have the smallest similarity to a window, fewer than one in a
hundred is missed.  Every candidate is verified on the words themselves: the
share of the item's distinct shingles that the whole document contains.

An item shorter than a shingle is one shingle of its own length and is looked
up exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINED = 0.8
HASHES = 64
# Documents are searched for items of together this many words at a time.
BLOCK_WORDS = 1_000_000
_BASE = 8
_GROUP_WORDS = 200_000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 2 ** 63, HASHES, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(0, 2 ** 63, HASHES, dtype=np.uint64)

MATCH = "doc_id BIGINT, item_id BIGINT, containment DOUBLE"


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().split()


def _shingles(words: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    each = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(np.uint64)
    value = each[:n].copy()
    for i in range(1, size):
        value = value * np.uint64(0x9E3779B97F4A7C15) + each[i:i + n]
    return value ^ (value >> np.uint64(31))


def _text_shingles(words: list[bytes]) -> set[tuple]:
    return set(zip(*(words[i:] for i in range(SHINGLE_WORDS))))


class Items:
    """A bounded block of items: their words, and MinHash values by size partition."""

    def __init__(self, rows: list[tuple[int, list[bytes]]]):
        self.rows = rows
        self.by_size: dict[int, list[dict[int, list[int]]]] = {}
        self.maybe: dict[int, np.ndarray] = {}
        self.short: dict[int, dict[int, list[int]]] = {}
        for n, (_, words) in enumerate(rows):
            if len(words) < SHINGLE_WORDS:
                self.short.setdefault(len(words), {}).setdefault(int(_shingles(words, len(words))[0]), []).append(n)
                continue
            marks = _shingles(words)
            # Blocks as long as the partition's longest item, so that two blocks in a row hold it.
            size = max(_BASE, 1 << (len(marks) - 1).bit_length())
            tables = self.by_size.setdefault(size, [{} for _ in range(HASHES)])
            maybe = self.maybe.setdefault(size, np.zeros((HASHES, 1 << 16), bool))
            for i in range(HASHES):
                least = int((marks * _FACTORS[i] + _SHIFTS[i]).min())
                tables[i].setdefault(least, []).append(n)
                maybe[i, least & 0xFFFF] = True

    def short_items(self, words: list[bytes]) -> Iterator[int]:
        """Items of fewer words than a shingle that occur in ``words``."""
        for size, items in self.short.items():
            marks = _shingles(words, size)
            for at in np.flatnonzero(np.isin(marks, np.fromiter(items, np.uint64, len(items)))):
                yield from (n for n in items[int(marks[at])] if self.rows[n][1] == words[at:at + size])

    def candidates(self, marks: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(document, item) pairs that share a MinHash value.

        ``marks`` are the shingles of several documents, each padded to a
        multiple of ``_BASE``; ``bounds`` are their ends in blocks of that size.
        """
        found: set[tuple[int, int]] = set()
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        within = np.arange(len(owner)) - bounds[owner]
        for i in range(HASHES):
            base = (marks * _FACTORS[i] + _SHIFTS[i]).reshape(-1, _BASE).min(axis=1)
            for size, tables in self.by_size.items():
                firsts = np.flatnonzero(within % (size // _BASE) == 0)
                least, whose = np.minimum.reduceat(base, firsts), owner[firsts]
                # A window is two blocks in a row of one document, with the least value of either.
                for at in np.flatnonzero(self.maybe[size][i, (least & np.uint64(0xFFFF)).astype(np.int64)]):
                    value = int(least[at])
                    if value in tables[i] and self._is_window_minimum(least, whose, at):
                        found.update((int(whose[at]), n) for n in tables[i][value])
        return found

    @staticmethod
    def _is_window_minimum(least: np.ndarray, whose: np.ndarray, at: int) -> bool:
        sides = [k for k in (at - 1, at + 1) if 0 <= k < len(least) and whose[k] == whose[at]]
        return not sides or any(least[at] <= least[k] for k in sides)


def item_blocks(rows: Iterable, limit: int = BLOCK_WORDS) -> Iterator[Items]:
    """Blocks of items of at most ``limit`` words together (one longer item is a block of its own)."""
    block, held = [], 0
    for item_id, text in rows:
        words = _words(text)
        if not words:
            continue
        if block and held + len(words) > limit:
            yield Items(block)
            block, held = [], 0
        block.append((item_id, words))
        held += len(words)
    if block:
        yield Items(block)


def _search(documents: DataFrame, items, threshold: float) -> DataFrame:
    def verified(texts: list[list[bytes]], keys: list, block: Items) -> list[tuple]:
        marks = [_shingles(words) for words in texts]
        # Padding repeats a document's last shingle, which changes no minimum.
        padded = [np.pad(m, (0, -len(m) % _BASE), mode="edge") if len(m) else m for m in marks]
        bounds = np.cumsum([0, *(len(m) // _BASE for m in padded)])
        out = [(key, block.rows[n][0], 1.0) for key, words in zip(keys, texts) for n in sorted(set(block.short_items(words)))]
        if not bounds[-1] or not block.by_size:
            return out
        pairs: dict[int, list[int]] = {}
        for doc, item in block.candidates(np.concatenate(padded), bounds):
            pairs.setdefault(doc, []).append(item)
        for doc, found in sorted(pairs.items()):
            has = _text_shingles(texts[doc])
            for item in sorted(found):
                item_id, words = block.rows[item]
                wanted = _text_shingles(words)
                share = len(wanted & has) / len(wanted)
                if share >= threshold:
                    out.append((keys[doc], item_id, share))
        return out

    def run(batches):
        block = items.value
        for batch in batches:
            out, texts, keys, held = [], [], [], 0
            for key, text in zip(batch["doc_id"].astype(object), batch["text"]):
                words = _words(text)
                texts.append(words)
                keys.append(None if pd.isna(key) else int(key))
                held += len(words)
                if held >= _GROUP_WORDS:
                    out += verified(texts, keys, block)
                    texts, keys, held = [], [], 0
            out += verified(texts, keys, block)
            if out:
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "containment"]).astype(
                    {"doc_id": "Int64", "item_id": "Int64"})

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(run, MATCH)


def contained_items(documents: DataFrame, benchmark: DataFrame, threshold: float = CONTAINED) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` of every item that a document contains.

    ``benchmark`` has ``item_id`` and ``text``.  Letter case is ignored and
    words lie between white space.  Items without words are never reported.
    Repeated documents and items are reported as often as they occur.  Items
    come to the driver and the tasks in blocks of bounded size, each searched
    in one pass over the documents without a shuffle; a benchmark of many
    million words takes as many passes.
    """
    context = documents.sparkSession.sparkContext
    rows = benchmark.select(F.col("item_id").cast("bigint"), "text").toLocalIterator()
    found = [_search(documents, context.broadcast(block), threshold) for block in item_blocks(rows)]
    if not found:
        return documents.sparkSession.createDataFrame([], MATCH)
    return reduce(DataFrame.union, found)
