"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared exactly.  Equal fingerprints are merged first.
The rest are grouped by the population counts of their four 16-bit quarters:
two fingerprints differ in at least as many bits as these counts do in sum,
so only groups within the radius are compared.  Groups are cut into tiles of
bounded size and numpy compares a pair of tiles at once, by exclusive or and
bit counts.  A pair of tiles returns a spanning forest of its links, not every
link, so a large group of copies stays small; connected components follow.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseaudit.llm.common import stage, staging

SHINGLE_WORDS = 3
MAX_BITS = 2
TILE = 2_048
_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased and words lie between ASCII white space.  A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - width + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], _SEED) for a, b in spans]), ">u8").astype("<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _CHUNK):
        bits = np.unpackbits(hashes[i:i + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of every row of ``documents``."""
    def run(batches):
        for batch in batches:
            marks = np.array([fingerprint(t, width) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": marks})

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        run, "doc_id BIGINT, fingerprint BIGINT")


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the same connected components as the links a-b, at most one per value."""
    values, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(values))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            child = np.flatnonzero(label != np.arange(len(values)))
            return values[child], values[label[child]]
        label = new


def links(marks: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct fingerprints within ``max_bits`` differing bits."""
    def group(quarters) -> F.Column:
        code = F.lit(0)
        for q in quarters:
            code = code * 17 + q
        return code

    quarters = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF)))
                for i in range(4)]
    coded = marks.select("fingerprint", *[q.alias(f"q{i}") for i, q in enumerate(quarters)])
    names = [f"q{i}" for i in range(4)]
    sizes = coded.groupBy(names).agg(F.ceil(F.count("*") / tile).alias("tiles"))  # at most 17 ** 4 rows
    tiles = (coded.join(F.broadcast(sizes), names)
             .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), "tiles"))
             .groupBy(*names, "tile").agg(F.collect_list("fingerprint").alias("members")))
    # Half of the neighbouring groups: each pair of groups is met from one side only.
    steps = [s for s in product(range(-max_bits, max_bits + 1), repeat=4)
             if sum(map(abs, s)) <= max_bits and s >= (0, 0, 0, 0)]
    left = (tiles.withColumn("step", F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps])))
            .select(group(F.col(n) + F.col("step")[i] for i, n in enumerate(names)).alias("group"),
                    F.forall("step", lambda x: x == 0).alias("same"),
                    *[(F.col(n) + F.col("step")[i]).alias(n) for i, n in enumerate(names)],
                    F.col("tile").alias("left_tile"), F.col("members").alias("left")))
    right = tiles.select(group(F.col(n) for n in names).alias("group"), "tile", F.col("members").alias("right"))
    inside = F.lit(True)
    for n in names:
        inside &= F.col(n).between(0, 16)
    pairs = (left.where(inside).join(right, "group")
             .where(~F.col("same") | (F.col("left_tile") <= F.col("tile"))).select("left", "right"))

    def compare(batches):
        for batch in batches:
            found_a, found_b = [], []
            for a, b in zip(batch["left"], batch["right"]):
                a, b = np.asarray(a, np.int64), np.asarray(b, np.int64)
                i, j = np.nonzero(np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= max_bits)
                other = a[i] != b[j]
                if other.any():
                    x, y = _forest(a[i[other]], b[j[other]])
                    found_a.append(x)
                    found_b.append(y)
            if found_a:
                yield pd.DataFrame({"a": np.concatenate(found_a), "b": np.concatenate(found_b)})

    # Little data but much work: spread by row, as adaptive execution would merge small partitions.
    spread = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(spread).mapInPandas(compare, "a BIGINT, b BIGINT")


def components(edges: DataFrame, put) -> DataFrame:
    """``node`` and ``root`` for every node of the links ``a``-``b``; connected nodes share a root.

    Each round every root that a link joins to a smaller root adopts the
    least of them, until no link joins two roots.  ``put`` writes a table and
    reads it back, which cuts the lineage.
    """
    edges = put(edges.distinct(), "links")
    roots = put(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                .withColumn("root", F.col("node")), "roots")
    while True:
        ends = (edges.join(roots.toDF("a", "root_a"), "a").join(roots.toDF("b", "root_b"), "b")
                .where("root_a <> root_b"))
        adopted = put(ends.groupBy(F.greatest("root_a", "root_b").alias("root"))
                      .agg(F.min(F.least("root_a", "root_b")).alias("next")), "adopted")
        if adopted.isEmpty():
            return roots
        further = adopted.toDF("next", "last")
        adopted = put(adopted.join(further, "next", "left")
                      .select("root", F.coalesce("last", "next").alias("next")), "adopted")
        roots = put(roots.join(adopted, "root", "left")
                    .select("node", F.coalesce("next", "root").alias("root")), "roots")


def near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row of ``documents`` with its ``fingerprint`` (hexadecimal) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the least ``doc_id`` reachable over links.
    Documents without words have fingerprint zero and are linked like others.
    A group whose rows all lack a ``doc_id`` has no ``component_id``.
    """
    marks, _ = stage(fingerprints(documents, width), "fingerprints")
    with staging(documents.sparkSession) as put:
        distinct = put(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
        roots = components(links(distinct, max_bits), put)
        linked = distinct.join(roots, distinct.fingerprint == roots.node)
        least = linked.groupBy("root").agg(F.min("first").alias("least"))
        merged = linked.join(least, "root").select("fingerprint", "least")
        groups, _ = stage(
            distinct.join(merged, "fingerprint", "left")
            .select("fingerprint", F.coalesce("least", "first").alias("component_id")), "components")
    return marks.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
