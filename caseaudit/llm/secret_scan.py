"""Secrets in documents, found through a trigram index.

Every rule is a regular expression.  From its literal parts a Boolean trigram
query follows: any text it matches contains all trigrams of at least one
alternative.  The index lists, per trigram that some rule asks for, the
documents containing it; intersecting the postings leaves the candidates, and
only their texts meet the regular expression.  A rule without a literal of
three characters has no mandatory trigram and scans every text.
"""

from __future__ import annotations

import re._constants as _ops
import re._parser as _parser
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseaudit.llm.common import let, stage


@dataclass(frozen=True)
class Rule:
    """One kind of secret.

    ``minimum`` is the least length of group ``group`` for a match to count;
    matches that fail it still use up their text.
    """

    kind: str
    pattern: str
    ignore_case: bool = False
    group: int = 0
    minimum: int = 0


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         ignore_case=True, group=2, minimum=6),
    Rule("access", r"AKIA[A-Z0-9]+", minimum=20),
    # Runs of at least 24 are the runs of any length that pass a minimum of 24, and cheaper to find.
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

_MAX_ALTERNATIVES = 64
# Marks the ends of matches inside a text; the texts' own marks are blanked first, character for character.
_MARK, _BLANK = "\x01", "\x02"
# An even number, so that every group begins outside a match.
_GROUP = 256


def _literals(tree) -> list[list[str]]:
    """Alternatives of a parsed pattern, each the literal strings that a match must contain.

    A string is closed wherever anything may stand between two literals.
    """
    open_end = [[""]]
    for op, value in tree:
        if op is _ops.LITERAL:
            parts = [[chr(value)]]
        elif op is _ops.SUBPATTERN:
            parts = _literals(value[3])
        elif op is _ops.BRANCH:
            parts = [a for branch in value[1] for a in _literals(branch)]
        elif op is _ops.IN and all(o is _ops.LITERAL for o, _ in value) and len(value) <= 8:
            parts = [[chr(v)] for _, v in value]
        elif op is _ops.MAX_REPEAT and value[0] == 0 and value[1] == 1:
            parts = [[""], *_literals(value[2])]
        else:
            parts = [["", ""]]
        if len(open_end) * len(parts) > _MAX_ALTERNATIVES:
            parts = [["", ""]]
        open_end = [[*a[:-1], a[-1] + b[0], *b[1:]] for a, b in product(open_end, parts)]
    return open_end


def trigram_query(rule: Rule) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a match contains all of at least one set.  Empty: scan fully."""
    sets = {frozenset(s.lower()[i:i + 3] for s in alternative for i in range(len(s) - 2))
            for alternative in _literals(_parser.parse(rule.pattern))}
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: ``trigram`` and ``doc_id`` for each document containing it, in any letter case."""
    found = let(F.lower("text"), lambda lower: F.filter(
        F.array(*map(F.lit, trigrams)), lambda trigram: F.contains(lower, trigram)))
    return documents.select("doc_id", F.explode(found).alias("trigram"))


def candidates(documents: DataFrame, rules=RULES) -> DataFrame:
    """``doc_id`` and the ``kinds`` of rule whose trigram query the document satisfies.

    Postings are intersected by counting, per document, those of each
    alternative.
    """
    wanted = [(r.kind, n, t, len(s)) for r in rules for n, s in enumerate(trigram_query(r)) for t in s]
    query = documents.sparkSession.createDataFrame(wanted, "kind STRING, choice INT, trigram STRING, size INT")
    index = postings(documents, sorted({t for _, _, t, _ in wanted}))
    return (index.join(F.broadcast(query), "trigram")  # as long as the rules' own literals
            .groupBy("doc_id", "kind", "choice", "size").agg(F.count_distinct("trigram").alias("found"))
            .where("found = size").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _placed(pieces: Column) -> Column:
    """Every second piece with its start and end.

    Running sums copy what they have gathered at every step, so they are
    taken over groups of pieces, and over the groups' lengths.
    """
    groups = F.transform(F.sequence(F.lit(0), F.floor(F.size(pieces) / _GROUP).cast("int")),
                         lambda n: F.slice(pieces, n * _GROUP + 1, _GROUP))
    lengths = F.transform(groups, lambda g: F.aggregate(g, F.lit(0), lambda total, p: total + F.length(p)))
    starts = F.aggregate(lengths, F.array(F.lit(0)), lambda found, n: F.array_append(found, F.element_at(found, -1) + n))

    def matches(group, start):
        state = F.struct(start.alias("at"), F.lit(False).alias("inside"),
                         F.array().cast("array<struct<start:int,end:int,text:string>>").alias("found"))

        def step(state, piece):
            end = state["at"] + F.length(piece)
            match = F.struct(state["at"].alias("start"), end.alias("end"), piece.alias("text"))
            return F.struct(end.alias("at"), (~state["inside"]).alias("inside"),
                            F.when(state["inside"], F.array_append(state["found"], match))
                            .otherwise(state["found"]).alias("found"))

        return F.aggregate(group, state, step, lambda state: state["found"])

    return F.flatten(let(groups, lambda g: F.zip_with(g, F.slice(starts, 1, F.size(g)), matches)))


def _matches(rule: Rule, text: Column) -> Column:
    """Every match of a rule as (start, end, kind) in code points, leftmost first, without overlap."""
    pattern = f"(?i){rule.pattern}" if rule.ignore_case else rule.pattern
    pieces = F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK)
    found = let(pieces, _placed)
    if rule.minimum:
        found = F.filter(found, lambda m: F.length(
            F.regexp_extract(m["text"], pattern, rule.group)) >= rule.minimum)
    return F.transform(found, lambda m: F.struct(m["start"], m["end"], F.lit(rule.kind).alias("kind")))


def scan(documents: DataFrame, rules=RULES) -> DataFrame:
    """``doc_id`` and ``found``, an array of (start, end, kind), for every row of ``documents``.

    Matches are ordered by start, then by the order of ``rules``.  Ends are
    exclusive; both count code points.  NULL and empty texts hold nothing.
    Rows that repeat a ``doc_id`` are each scanned.
    """
    rows = documents.select("doc_id", F.translate(F.coalesce("text", F.lit("")), _MARK, _BLANK).alias("text"))
    listed, _ = stage(candidates(rows, rules), "secret-candidates")
    rows = rows.join(listed.withColumnRenamed("doc_id", "_key"), F.col("doc_id").eqNullSafe(F.col("_key")), "left")
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    found = F.concat(*[
        _matches(r, F.col("text")) if not trigram_query(r)
        else F.when(F.array_contains("kinds", r.kind), _matches(r, F.col("text"))).otherwise(none) for r in rules])
    order = F.create_map(*[F.lit(x) for n, r in enumerate(rules) for x in (r.kind, n)])
    placed = F.array_sort(F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), order[m["kind"]].alias("order"), m["end"].alias("end"), m["kind"].alias("kind"))))
    return rows.select("doc_id", F.transform(placed, lambda m: F.struct(m["start"], m["end"], m["kind"])).alias("found"))


def spans(found: Column) -> Column:
    """Matches as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")
