"""Readable quality rules learned from labelled documents.

Text statistics are plain column expressions.  Sequential covering learns an
ordered list of rules for low quality: a rule grows by the threshold that
gains most information on one part of the labelled rows, is pruned on the
rest, and the rows it covers are set aside before the next one is learned.
The list becomes one conditional expression.  Spark counts everything; the
driver sees a few hundred counts per step.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseaudit.llm.common import let, stage, staging, words

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"

# Ratios the rules test, by name.
RATIOS = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "capitals_per_char": "n_capitals / word_chars",
    "digits_per_char": "n_digits / word_chars",
    "distinct_words": "n_distinct_words / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "duplicate_lines": "n_dup_lines / n_lines",
}
_BINS = 32


def _ratio(name: str) -> Column:
    """A ratio by name; 0 where its divisor is 0."""
    part, whole = RATIOS[name].split(" / ")
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def _repeated_words(word_list: Column) -> Column:
    """Words inside a window of ``WINDOW`` words that occurs twice or more in the text."""
    def covered(hashes):
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda s: F.filter(s, lambda x, i: (
            ((i > 0) & (F.get(s, i - 1)["h"] == x["h"])) |
            F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))))
        places = F.array_sort(F.transform(again, lambda x: x["i"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("n"))
        return F.aggregate(places, start, lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")), lambda a: a["n"])

    def of_windows(ws):
        return F.transform(F.sequence(F.lit(1), F.size(ws) - WINDOW + 1),
                           lambda i: F.xxhash64(F.slice(ws, i, WINDOW)))

    none = F.lit(0).cast("bigint")
    return let(word_list, lambda ws: F.when(F.size(ws) <= WINDOW, none).otherwise(
        let(of_windows(ws), lambda hs: F.when(
            F.size(F.array_distinct(hs)) == F.size(hs), none).otherwise(covered(hs)))))


def _removed(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts over each whole text, one row per row of ``documents`` (``doc_id``, ``text``).

    NULL texts count as empty.  Words lie between ASCII white space;
    characters are code points.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\f\r"))) > 0)
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("words", words("text")).withColumn("lines", lines)
            .select("doc_id",
                    F.size("words").cast("bigint").alias("n_words"),
                    F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("bigint").alias("word_chars"),
                    _removed(text, SYMBOLS).cast("bigint").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
                    _repeated_words(F.col("words")).alias("n_repeat_words"),
                    F.size("lines").cast("bigint").alias("n_lines"),
                    F.size(F.array_distinct("words")).cast("bigint").alias("n_distinct_words"),
                    _removed(text, "!?").cast("bigint").alias("n_marks"),
                    _removed(text, "0123456789").cast("bigint").alias("n_digits"),
                    _removed(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("bigint").alias("n_capitals")))


def base_failed() -> Column:
    """Too short, or too much of the text repeats itself."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


@dataclass(frozen=True)
class Test:
    """One threshold: the ratio is above it, or at most it."""

    ratio: str
    threshold: float
    above: bool

    def column(self) -> Column:
        value = _ratio(self.ratio)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.above else '<='} {self.threshold:.4g}"


def _all(tests) -> Column:
    out = F.lit(True)
    for test in tests:
        out &= test.column()
    return out


def _gain(low: int, high: int, low_before: int, high_before: int) -> float:
    """Information gained per low-quality row when a rule covers fewer rows (FOIL)."""
    if not low:
        return 0.0
    return low * (log2(low / (low + high)) - log2(low_before / (low_before + high_before)))


def learn(labelled: DataFrame, precision: float = 0.9, min_share: float = 0.005, max_rules: int = 12,
          max_tests: int = 3) -> list[tuple[Test, ...]]:
    """Ordered rules for low quality, from text statistics with a 0/1 column ``quality``.

    A rule stays if at least ``precision`` of the rows it covers in the
    pruning part are of low quality, and it covers at least ``min_share`` of
    the low ones.  Rows without a label are left out.  Without low-quality
    labels there are no rules.
    """
    ratios = {name: _ratio(name) for name in RATIOS}
    known = labelled.where("quality IS NOT NULL")
    with staging(labelled.sparkSession) as put:
        rows = put(known.withColumn("low", (F.col("quality") == 0).cast("int"))
                   .withColumn("grow", F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0), "labelled")
        cuts = rows.select(*[F.percentile_approx(c, [i / _BINS for i in range(1, _BINS)], 10_000).alias(n)
                             for n, c in ratios.items()],
                           *[F.percentile_approx(F.when(F.col("low") == 1, c),
                                                 [i / _BINS for i in range(1, _BINS)], 10_000).alias(f"low_{n}")
                             for n, c in ratios.items()], F.sum("low").alias("total")).first()
        if not cuts["total"]:
            return []
        cuts_of = {n: sorted({*cuts[n], *cuts[f"low_{n}"]}) for n in RATIOS}

        def interval(name: str) -> Column:
            """The number of thresholds that the ratio is above."""
            return F.aggregate(F.array(*map(F.lit, cuts_of[name])), F.lit(0),
                               lambda n, threshold: n + (ratios[name] > threshold).cast("int"))

        def counts(where: Column) -> dict[str, list[list[int]]]:
            """Per ratio and interval between thresholds, the rows of high and low quality."""
            pairs = F.array(*[F.struct(F.lit(n).alias("name"), interval(n).alias("bin")) for n in ratios])
            out = {n: [[0, 0] for _ in range(len(cuts_of[n]) + 1)] for n in RATIOS}
            for r in (rows.where(where).select("low", F.inline(pairs))
                      .groupBy("name", "bin", "low").count().collect()):
                out[r["name"]][r["bin"]][r["low"]] = r["count"]
            return out

        rules: list[tuple[Test, ...]] = []
        while len(rules) < max_rules:
            free = F.lit(True)
            for rule in rules:
                free &= ~_all(rule)
            tests: list[Test] = []
            while len(tests) < max_tests:
                table = counts(F.col("grow") & free & _all(tests))
                high, low = (sum(x[i] for x in next(iter(table.values()))) for i in (0, 1))
                if not low or not high:
                    break
                best = (0.0, None)
                for name, bins in table.items():
                    below = [0, 0]
                    for threshold, (h, l) in zip(cuts_of[name], bins):
                        below = [below[0] + h, below[1] + l]
                        best = max(best, (_gain(below[1], below[0], low, high), Test(name, threshold, False)),
                                   (_gain(low - below[1], high - below[0], low, high), Test(name, threshold, True)),
                                   key=lambda x: x[0])
                if best[1] is None:
                    break
                tests.append(best[1])
            if not tests:
                break
            shorter = [tuple(tests[:n]) for n in range(1, len(tests) + 1)]
            seen = rows.where(~F.col("grow") & free).select(*[
                F.struct(F.count_if(_all(t)).alias("all"), F.count_if(_all(t) & (F.col("low") == 1)).alias("low"))
                for t in shorter]).first()
            worth, rule = max(zip(((2 * s["low"] - s["all"]) / max(1, s["all"]) for s in seen), shorter),
                              key=lambda x: x[0])
            covered = seen[shorter.index(rule)]["low"]
            if worth < 2 * precision - 1 or covered < min_share * cuts["total"] / 3:
                break
            rules.append(rule)
        return rules


def low_quality(rules: list[tuple[Test, ...]]) -> Column:
    """The number of the first rule that fits, from 1; NULL if none does."""
    out = F.lit(None).cast("int")
    for n, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(_all(rule), F.lit(n)).otherwise(out)
    return out


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Text statistics of every document with ``base_failed``, ``rule`` and ``kept``.

    ``labels`` (``doc_id``, ``quality``) teach the rules.  A document that
    fails the base test is not kept, whatever the rules say.
    """
    statistics, _ = stage(text_statistics(documents), "text-statistics")
    rules = learn(statistics.join(labels.select("doc_id", "quality"), "doc_id"))
    return (statistics.withColumn("base_failed", base_failed()).withColumn("rule", low_quality(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
