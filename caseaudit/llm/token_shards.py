"""Packed token matrices: what a training loop reads, without padding between documents.

Every task packs the pieces of its own part of the corpus in blocks of
bounded size, so nothing is shuffled.  Pieces are placed longest first, each
into the fullest sequence that still has room; a segment tree over the free
places finds it in logarithmic time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseaudit.llm.tokens import cut, default_vocabulary, document_ids, encoding

CAPACITY = 1024
# Ids packed together; larger blocks fill sequences better and need more memory.
BLOCK_IDS = 4_000_000

SHARD = ("sequence_id BIGINT, doc_ids ARRAY<BIGINT>, starts ARRAY<BIGINT>, cu_seqlens ARRAY<INT>, "
         "input_ids BINARY, position_ids BINARY")


class RoomTree:
    """Open sequences by free places; finds the least room that is enough.

    A segment tree whose leaves stand for 0 to ``capacity`` free places and
    whose nodes count the open sequences below them.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The sequence with the least room of at least ``length``, and its room; taken out."""
        node = self.leaves + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.open[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of positions in ``lengths``."""
    tree, sequences = RoomTree(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found = len(sequences), capacity
            sequences.append([])
        sequence, room = found
        sequences[sequence].append(i)
        if room > lengths[i]:
            tree.put(sequence, room - lengths[i])
    return sequences


def packed_sequences(documents: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None,
                     block_ids: int = BLOCK_IDS) -> DataFrame:
    """Packs whole ``documents`` (``doc_id``, ``text``) into rows of ``capacity`` ids.

    Each row is one sequence.  ``input_ids`` and ``position_ids`` hold
    ``capacity`` little-endian unsigned 16-bit numbers, so rows stacked are a
    matrix.  ``cu_seqlens`` are cumulative segment lengths from 0; ids after
    the last are zero padding.  ``doc_ids`` and ``starts`` say which document
    each segment comes from and how many of its ids precede it.  Positions
    start again at 0 with every segment.

    A document over ``capacity`` is cut without loss; NULL and empty texts
    are one end token; repeated rows are packed as often as they occur.  A
    vocabulary of more than 65,536 ids is an error.
    """
    path = vocabulary or default_vocabulary()

    def block(pieces: list, first: int) -> pd.DataFrame:
        rows = []
        for n, members in enumerate(best_fit_decreasing([len(ids) for _, _, ids in pieces], capacity), first):
            segments = [pieces[i] for i in members]
            ends = np.cumsum([0, *(len(ids) for _, _, ids in segments)], dtype=np.int32)
            matrix = np.zeros((2, capacity), "<u2")
            matrix[0, :ends[-1]] = np.concatenate([ids for _, _, ids in segments])
            matrix[1, :ends[-1]] = np.arange(ends[-1]) - np.repeat(ends[:-1], np.diff(ends))
            rows.append((n, [d for d, _, _ in segments], [s for _, s, _ in segments], ends,
                         matrix[0].tobytes(), matrix[1].tobytes()))
        return pd.DataFrame(rows, columns=["sequence_id", "doc_ids", "starts", "cu_seqlens",
                                           "input_ids", "position_ids"])

    def pack(batches):
        next_id = TaskContext.get().partitionId() << 40
        pieces, held = [], 0
        if encoding(path).max_token_value >= 1 << 16:
            raise ValueError(f"{path} has ids that do not fit 16 bits")
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = document_ids(text, path).astype("<u2")
                for _, start, length in cut(len(ids), capacity):
                    pieces.append((None if pd.isna(doc_id) else int(doc_id), start, ids[start:start + length]))
                    held += length
                    if held >= block_ids:
                        out = block(pieces, next_id)
                        yield out
                        next_id += len(out)
                        pieces, held = [], 0
        if pieces:
            yield block(pieces, next_id)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(pack, SHARD)
