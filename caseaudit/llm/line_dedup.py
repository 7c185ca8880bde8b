"""Removal of lines that repeat an earlier line, word for word or nearly.

An exact set-similarity join on each line's distinct words.  Words are put in
order of rarity over the whole corpus.  Two similar lines must then share one
of their first, rarest words, so only those few are joined on.  The lines'
lengths, the word's place and 128 parity bits of each line's words discard
nearly all other pairs inside the join, before the word sets are compared.

Removal needs one earlier match per line, not all pairs.  So where very many
lines share a rare word, they are first compared with the earliest of them;
only lines this leaves unmatched meet the other earlier ones.  A large family
of variants of one line is settled in the first step, without all of its pairs.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseaudit.llm.common import BLANKS, let, split_words, stage, staging

SIMILARITY = 0.8
# Word frequencies are counted in this many hashed groups (a power of 2), which bounds what the order needs.
_GROUP_BITS = 18
_LEVEL_BITS = 7
# Lines that share a word first meet the earliest of them alone if they are more than this.
CROWD = 500
# Lines of more distinct words are told apart by 128 parity bits, others by 64.
LONG = 64
# The words are joined on in so many parts, one after the other, which divides the disk that the join needs.
PASSES = 2
_PLACE = ["doc", "version", "line"]


def _level(count: Column) -> Column:
    return F.floor(2 * F.log2(1 + count))


def _rarity_levels(documents: DataFrame) -> Column:
    """Per hashed group of words a small number, the higher the more frequent they are, as a constant array."""
    half = _GROUP_BITS // 2
    group = F.shiftrightunsigned(F.xxhash64("word"), 64 - _GROUP_BITS).alias("id")
    counts = documents.select(F.explode(split_words("text")).alias("word")).groupBy(group).count()
    level = F.least(F.lit((1 << (_LEVEL_BITS - 1)) - 1), _level(F.coalesce("count", F.lit(0))))
    every = documents.sparkSession.range(1 << _GROUP_BITS).join(counts, "id", "left")
    parts = (every.groupBy(F.shiftright("id", half).alias("part"))
             .agg(F.array_sort(F.collect_list(F.struct("id", F.lpad(F.hex(level), 2, "0").alias("x")))).alias("all"))
             .select("part", F.array_join(F.col("all.x"), "").alias("levels")).collect())
    levels = bytes.fromhex("".join(r["levels"] for r in sorted(parts)))
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<bigint>")


def _identity() -> tuple[Column, Column]:
    """``doc`` and ``version`` tell rows apart, also those that share a ``doc_id`` or have none."""
    return (F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2 ** 63)).alias("doc"),
            F.xxhash64("text").alias("version"))


def _split(text: Column) -> Column:
    """Like ``split_words``, but texts whose only blanks are spaces are not searched for each of the others."""
    return F.when(text.rlike(r"[\t\n\x0B\f\r]"), split_words(text)).otherwise(F.split(text, " "))


def _hashes(line: Column) -> Column:
    """The distinct words of a line as hashes."""
    hashes = F.transform(_split(line), lambda word: F.xxhash64(word))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def _by_rarity(line: Column, levels: Column) -> Column:
    """The distinct words of a line, rarest first, as hashes whose leading bits are replaced by the word's level."""
    rest = 64 - _LEVEL_BITS

    def ranked(h: Column) -> Column:
        level = F.get(levels, F.shiftrightunsigned(h, 64 - _GROUP_BITS).cast("int"))
        # Never NULL, which lets the array be sorted as plain numbers.
        return (F.shiftleft(F.coalesce(level, F.lit(0).cast("bigint")), rest)
                .bitwiseOR(h.bitwiseAND(F.lit((1 << rest) - 1))))

    ids = F.transform(F.transform(_split(line), lambda word: F.xxhash64(word)), ranked)
    return F.array_remove(F.array_distinct(F.sort_array(ids)), ranked(F.xxhash64(F.lit(""))))


def _parity(ids: Column | str) -> Column:
    """64 bits, each telling whether an odd number of the words fall on it."""
    one = F.lit(1).cast("bigint")
    return F.aggregate(ids, F.lit(0).cast("bigint"), lambda bits, x: bits.bitwiseXOR(
        F.call_function("shiftleft", one, x.bitwiseAND(F.lit(63)).cast("int"))))


def _half(ids: Column | str) -> Column:
    """About half of the words, the same in every line."""
    return F.filter(ids, lambda x: x.bitwiseAND(F.lit(64)) == 64)


def _overlap_needed(a: Column, b: Column, similarity: float) -> Column:
    """Common words that two lines of ``a`` and ``b`` words need."""
    return F.ceil(similarity / (1 + similarity) * (a + b) - 1e-9)


def _possible(similarity: float) -> Column:
    """Whether line ``a`` can be similar to the earlier line ``b``, given a word at ``at`` in both.

    If that is the first word they share, all other common words follow it.
    Parity bits differ in at most as many places as the lines have words that
    are not common.
    """
    n, m = F.abs("a.n"), F.abs("b.n")
    needed = _overlap_needed(n, m, similarity)
    every, half = (F.col(f"a.{bits}").bitwiseXOR(F.col(f"b.{bits}")) for bits in ("every", "half"))
    # The bits of the other half of the words are those of all without those of the half.
    differing = (F.when((n > LONG) & (m > LONG), F.bit_count(half) + F.bit_count(every.bitwiseXOR(half)))
                 .otherwise(F.bit_count(every)))
    # One condition on both lines: one on ``a`` alone would make the join's sides differ.
    earlier = F.when(F.col("a.id") > F.col("b.id"), F.col("a.n") > 0).otherwise(F.lit(False))
    return (earlier & (m >= similarity * n - 1e-9) & (n >= similarity * m - 1e-9)
            & (differing <= n + m - 2 * needed)
            & (F.least(n - F.col("a.at"), m - F.col("b.at")) >= needed))


def _verified(pairs: DataFrame, classes: DataFrame, keyed: DataFrame, similarity: float, put) -> DataFrame:
    """The ``id`` of each pair (``id``, ``other_id``) whose word sets are similar enough."""
    with staging(keyed.sparkSession) as put_briefly:
        pairs = put_briefly(pairs.distinct(), "line-pairs")
        ids = pairs.select(F.explode(F.array("id", "other_id")).alias("id")).distinct()
        wanted = put_briefly(ids.join(classes, "id").groupBy("first.doc", "first.version").agg(
            F.collect_list(F.struct("id", "first.line")).alias("wanted")), "line-places")
        found = let(F.split("text", "\n"), lambda lines: F.transform("wanted", lambda w: F.struct(
            w["id"].alias("id"), _hashes(F.get(lines, w["line"])).alias("words"))))
        sets = put_briefly(keyed.join(wanted, ["doc", "version"]).select(F.inline(found)).dropDuplicates(["id"]),
                           "line-words")
        both = pairs.join(sets, "id").join(sets.toDF("other_id", "other_words"), "other_id")
        common = F.size(F.array_intersect("words", "other_words"))
        needed = _overlap_needed(F.size("words"), F.size("other_words"), similarity)
        return put(both.where(common >= needed).select("id").distinct(), "matched-lines")


def repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc``, ``version`` and the numbers of the ``removed`` lines, for documents that have any.

    A line goes if an earlier one, by ``doc_id`` and place in the text, has a
    Jaccard similarity of at least ``similarity`` to it.
    """
    keyed = documents.select(*_identity(), "text")
    levels = _rarity_levels(documents)
    n = F.size("ids")
    prefix = F.slice("ids", 1, (n - F.ceil(similarity * n - 1e-9) + 1).cast("int"))
    pair = [F.col("a.id").alias("id"), F.col("b.id").alias("other_id")]
    possible = _possible(similarity)
    with staging(documents.sparkSession) as put:
        with staging(documents.sparkSession) as put_briefly:
            hashed = put_briefly(
                keyed.select("doc", "version", F.posexplode(F.split("text", "\n")).alias("line", "text"))
                # A condition on the hashes would be moved before them and hash every word twice.
                .where(F.btrim("text", F.lit(BLANKS)) != "").select(*_PLACE, _by_rarity(F.col("text"), levels).alias("ids"))
                .select(*_PLACE, F.struct(F.xxhash64("ids"), F.xxhash64(F.lit(1), "ids")).alias("key"), n.alias("n"),
                        prefix.alias("prefix"), _parity("ids").alias("every"),
                        F.when(n > LONG, _parity(_half("ids"))).otherwise(F.lit(0)).alias("half")),
                "hashed-lines")
            lines = put(hashed.select(*_PLACE, "key"), "lines")
            # Lines with equal word sets are one class, represented by the earliest; ids follow the lines' order.
            same = [F.first(c).alias(c) for c in ("n", "prefix", "every", "half")]
            classes = put(
                hashed.groupBy("key").agg(F.min(F.struct(*_PLACE)).alias("first"), F.count("*").alias("lines"), *same)
                .orderBy("first").withColumn("id", F.monotonically_increasing_id()), "line-classes")
        entry = ["id", "n", "every", "half"]

        def rare_words(of: DataFrame) -> DataFrame:
            return of.select(*entry, F.posexplode("prefix").alias("at", "word"))

        # Words that many lines share: each of their lines first meets the earliest one only.  A word's level tells
        # that it cannot be one of them if its whole group of words is rarer.
        frequent = F.col("word") >= F.shiftleft(_level(F.lit(CROWD)), 64 - _LEVEL_BITS)
        crowds = put(rare_words(classes).where(frequent).groupBy("word")
                     .agg(F.min("id").alias("leader"), F.count("*").alias("sharing"))
                     .where(F.col("sharing") > CROWD).select("word", "leader"), "crowds")
        crowded = put(rare_words(classes).where(frequent).join(crowds, "word"), "crowded-words")
        leaders = crowded.where("id = leader")
        matched = _verified(crowded.alias("a").join(leaders.alias("b"), (F.col("a.word") == F.col("b.word")) & possible)
                            .select(*pair), classes, keyed, similarity, put)

        # What is left meets every earlier line that shares a rare word and is of a possible length: the shorter line
        # goes to its own length class and those up to its longest possible partner, given the word's place.
        def length_class(length: Column) -> Column:
            return F.floor(F.log(length) / (-2 * log(similarity))).cast("int")

        size = F.abs("n")
        longest = (size - F.col("at")) * ((1 + similarity) / similarity) - size
        reached = F.sequence(length_class(size), length_class(F.greatest(longest, size) + 1e-6))

        # Both sides of the join are the same rows, so that they are shuffled once; the sign of ``n`` marks the lines
        # that have a match already.
        settled = matched.withColumn("settled", F.lit(True))
        marked = put(classes.join(settled, "id", "left").select(
            "id", F.when(F.col("settled"), -F.col("n")).otherwise(F.col("n")).alias("n"), "every", "half", "prefix"),
            "marked-lines")
        rest = []
        for part in range(PASSES):
            words = (rare_words(marked).where(F.pmod("word", F.lit(PASSES)) == part)
                     .select("*", F.explode(reached).alias("class")))
            rest.append(put(words.alias("a").join(words.alias("b"), (F.col("a.word") == F.col("b.word"))
                                                  & (F.col("a.class") == F.col("b.class")) & possible)
                            .select(*pair), "line-pairs"))
        matched = (matched.union(_verified(reduce(DataFrame.union, rest), classes, keyed, similarity, put))
                   .withColumn("near", F.lit(True)))
        repeated = (classes.join(matched, "id", "left").where("near OR lines > 1")
                    .select("key", "first", F.coalesce("near", F.lit(False)).alias("near")))
        removed, _ = stage(
            lines.join(repeated, "key").where(F.col("near") | (F.struct(*_PLACE) > F.col("first")))
            .groupBy("doc", "version").agg(F.collect_set("line").alias("removed")), "removed-lines")
    return removed


def without_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY,
                           count: str | None = "removed_lines") -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and their number as ``count``, unless that is None.

    Lines without words stay.  A document whose every line appeared before
    keeps its row, with what is left of its text; NULL texts stay NULL.  Rows
    equal in ``doc_id`` and ``text`` are one document and lose the same
    lines.  Other columns are passed through, but one named ``count`` is replaced.
    """
    removed = repeated_lines(documents, similarity)
    names = [c for c in documents.columns if c != count]
    rows = documents.select(F.struct(*names).alias("row"), *_identity())
    joined = rows.join(removed, ["doc", "version"], "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("removed", i)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(kept)
    removed_lines = [] if count is None else [F.coalesce(F.size("removed"), F.lit(0)).alias(count)]
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in names], *removed_lines)
