"""Case-level exclusion rules.

A rule names a ``cases`` column, a kind of test and one or more values.  A
case row is dropped when any rule matches it, and also when a ruled column is
NULL: under SQL's three-valued logic an unknown comparison never passes.

Kinds:

* ``equals``      -- the value, ignoring case and trailing U+0020 spaces;
* ``contains``    -- the value as a substring of the raw text, ignoring case;
* ``starts_with`` -- the raw text starts with the value, ignoring case.

All rules become one filter expression, evaluated in the scan stage, so
applying any number of rules costs one pass and no shuffle.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseaudit.functions.text import contains_any, equals_any, fold, fold_literal, starts_with_any

KINDS = ("equals", "contains", "starts_with")

# Longer value lists are tested against one constant array instead of a chain of conditions.
_LONG_LIST = 100


@dataclass(frozen=True)
class Rule:
    """Drop a case row when ``column`` passes the ``kind`` test for any of ``values``."""

    column: str
    kind: str
    values: tuple[str, ...]

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown rule kind {self.kind!r}; expected one of {KINDS}")
        if isinstance(self.values, str):
            object.__setattr__(self, "values", (self.values,))
        if not self.values:
            raise ValueError("a rule needs at least one value")

    @property
    def value_text(self) -> str:
        """The rule's values joined by '|', in their order."""
        return "|".join(self.values)

    def labels(self) -> list[str]:
        """One label per value: '<column> <kind> <value>'."""
        return [f"{self.column} {self.kind} {v}" for v in self.values]

    def matches(self, case_sensitive: bool = False) -> Column:
        """True when the rule matches, NULL when the column is NULL."""
        return value_test(F.col(self.column), self.kind, self.values, case_sensitive)


def value_test(c: Column, kind: str, values: Sequence[str], case_sensitive: bool = False) -> Column:
    if kind == "equals":
        return equals_any(c, values, case_sensitive)
    if kind == "contains":
        return contains_any(c, values, case_sensitive)
    if kind == "starts_with":
        return starts_with_any(c, values, case_sensitive)
    raise ValueError(f"unknown rule kind {kind!r}")


# The building-case audit's exclusion rules, in the order the audit lists them:
# closed cases, template and one excluded case-number series, test, notice,
# numbering, archive, access-request, local-plan and BBR cases, the four
# test-case titles (one rule) and the one excluded case worker.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("state", "equals", ("Afsluttet",)),
    Rule("case_no", "contains", ("skabelon",)),
    Rule("case_no", "contains", ("S2023-24573",)),
    Rule("title", "contains", ("Meddelelser om arrangementer 2023",)),
    Rule("title", "starts_with", ("TESTSAG",)),
    Rule("title", "starts_with", ("TEST -",)),
    Rule("title", "starts_with", ("TEST ",)),
    Rule("title", "starts_with", ("TEST,",)),
    Rule("title", "starts_with", ("Lokalplan X",)),
    Rule("title", "contains", ("Husnummerering",)),
    Rule("title", "contains", ("filarkiv",)),
    Rule("title", "contains", ("aktindsigt",)),
    Rule("title", "equals", ("Dummy case 1", "Dummy case 2", "Dummy case 3", "Dummy case 4")),
    Rule("title", "starts_with", ("BBR",)),
    Rule("worker", "equals", ("Excluded Worker",)),
)


def select_rules(rules: Sequence[Rule], columns: Sequence[str] | None = None,
                 kinds: Sequence[str] | None = None) -> tuple[Rule, ...]:
    """The rules on the given columns and of the given kinds."""
    return tuple(r for r in rules
                 if (columns is None or r.column in columns) and (kinds is None or r.kind in kinds))


def passes(rules: Sequence[Rule], case_sensitive: bool = False) -> Column:
    """True when no rule matches; false or NULL (never true) when a ruled column is NULL.

    The rules are grouped by column, and each column's text is folded once
    and tested against all of its rules (Spark does not share a repeated
    ``lower(title)`` between the conjuncts of a filter).  Explicit
    ``IS NOT NULL`` tests on the ruled columns reach the Parquet reader.
    """
    if not rules:
        return F.lit(True)
    by_column = _by_column(rules)
    tests = [F.col(c).isNotNull() for c in by_column]
    tests += [~column_matches(c, rs, case_sensitive) for c, rs in by_column.items()]
    return functools.reduce(operator.and_, tests)


def column_matches(column: str, rules: Sequence[Rule], case_sensitive: bool = False) -> Column:
    """Whether any of ``rules`` (all on ``column``) matches; NULL when the column is NULL.

    The folded text is bound once to a lambda variable, so every test of
    the column reads the same folded value.
    """
    def any_rule(folded: Column) -> Column:
        return functools.reduce(operator.or_, [
            _folded_test(folded, r.kind, r.values, case_sensitive) for r in rules])
    return F.exists(F.array(fold(F.col(column), case_sensitive)), any_rule)


def _folded_test(folded: Column, kind: str, values: Sequence[str], case_sensitive: bool) -> Column:
    literals = [fold_literal(v, case_sensitive) for v in values]
    if kind == "equals":
        return F.rtrim(folded).isin([F.rtrim(v) for v in literals])
    if len(literals) > _LONG_LIST and kind in KINDS:
        test = Column.contains if kind == "contains" else Column.startswith
        return F.exists(F.array(*literals), lambda value: test(folded, value))
    if kind == "contains":
        return functools.reduce(operator.or_, [folded.contains(v) for v in literals])
    if kind == "starts_with":
        return functools.reduce(operator.or_, [folded.startswith(v) for v in literals])
    raise ValueError(f"unknown rule kind {kind!r}")


def apply_rules(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES,
                case_sensitive: bool = False) -> DataFrame:
    """Keep the rows that pass every rule, unchanged and with repeats kept."""
    _check_columns(df, rules)
    return df.where(passes(rules, case_sensitive))


def excluded_rows(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES,
                  case_sensitive: bool = False) -> DataFrame:
    """The rows that fail the rules, with ``reasons``: the sorted distinct labels of each failure.

    A matching rule value gives '<column> <kind> <value>'; a NULL in a ruled
    column gives '<column> is null'.  Together with ``apply_rules`` this
    splits the table exactly.  Each column is folded once per row.
    """
    _check_columns(df, rules)
    labels = []
    for column, on_column in _by_column(rules).items():
        labels.append(_column_labels(column, on_column, case_sensitive))
        labels.append(F.array(F.when(F.col(column).isNull(), F.lit(f"{column} is null"))))
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.concat(*labels))))
    failed = ~F.coalesce(passes(rules, case_sensitive), F.lit(False))
    return df.where(failed).withColumn("reasons", reasons)


def rule_hit_counts(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES,
                    case_sensitive: bool = False, key: str = "case_id") -> DataFrame:
    """Per rule: rows it matches, rows where its column is NULL, and distinct matched keys.

    One pass over the table: each row emits a (rule, key) event only for the
    rules it matches or has a NULL for, the events are pre-aggregated per
    (rule, key) -- which spreads a hot key over many tasks -- and then per rule.
    """
    _check_columns(df, rules)
    spark = df.sparkSession
    numbered = list(enumerate(rules))
    events = []
    for column in _by_column(rules):
        on_column = [(i, r) for i, r in numbered if r.column == column]
        nulls = F.array(*[F.struct(F.lit(i).alias("rule"), F.lit(False).alias("matched"),
                                   F.lit(True).alias("is_null")) for i, _ in on_column])
        hits = F.transform(F.array(fold(F.col(column), case_sensitive)),
                           _hit_events(on_column, case_sensitive))
        events.append(F.when(F.col(column).isNull(), nulls).otherwise(F.flatten(hits)))
    per_key = (df.select(F.col(key).alias("key"), F.explode(F.array_compact(F.concat(*events))).alias("e"))
               .groupBy(F.col("e.rule").alias("rule"), "key")
               .agg(F.count_if(F.col("e.matched")).alias("matched_rows"),
                    F.count_if(F.col("e.is_null")).alias("null_rows")))
    per_rule = (per_key.groupBy("rule")
                .agg(F.sum("matched_rows").alias("matched_rows"),
                     F.sum("null_rows").alias("null_rows"),
                     F.count_if((F.col("matched_rows") > 0) & F.col("key").isNotNull())
                     .alias("matched_cases")))
    catalog = spark.createDataFrame(
        [(i, r.column, r.kind, r.value_text) for i, r in numbered],
        "rule INT, rule_column STRING, rule_kind STRING, rule_value STRING")
    # Both sides have at most one row per rule.
    return (catalog.join(F.broadcast(per_rule), "rule", "left")
            .select("rule_column", "rule_kind", "rule_value",
                    F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"),
                    F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows"),
                    F.coalesce("matched_cases", F.lit(0)).cast("bigint").alias("matched_cases"))
            .orderBy("rule"))


def _hit_events(numbered_rules, case_sensitive: bool):
    """A one-argument function of the folded text: an event per matching rule, NULL otherwise."""
    def hits(folded: Column) -> Column:
        return F.array(*[F.when(_folded_test(folded, r.kind, r.values, case_sensitive),
                                F.struct(F.lit(i).alias("rule"), F.lit(True).alias("matched"),
                                         F.lit(False).alias("is_null")))
                         for i, r in numbered_rules])
    return hits


def _by_column(rules: Sequence[Rule]) -> dict[str, list[Rule]]:
    out: dict[str, list[Rule]] = {}
    for r in rules:
        out.setdefault(r.column, []).append(r)
    return out


def _column_labels(column: str, rules: Sequence[Rule], case_sensitive: bool) -> Column:
    """Labels of the rule values that match ``column``, folding it once; NULLs for misses."""
    def labels(folded: Column) -> Column:
        return F.array(*[F.when(_folded_test(folded, r.kind, [v], case_sensitive), F.lit(label))
                         for r in rules for v, label in zip(r.values, r.labels())])
    return F.flatten(F.transform(F.array(fold(F.col(column), case_sensitive)), labels))


def rules_from_table(rule_table: DataFrame, case_sensitive: bool = False,
                     target_columns: Sequence[str] | None = None) -> tuple[Rule, ...]:
    """Read the rules in force from a rule table (column_name, kind, value, enabled).

    A rule is in force when ``enabled`` is true and ``value`` is not NULL.
    Repeats under other ids, or differing only in letter case when matching
    ignores case, are folded together on the cluster before the rule list, a
    small table kept by hand, reaches the driver.  A rule in force that names a column not in
    ``target_columns`` or an unknown kind raises ``ValueError``.
    """
    value = F.col("value") if case_sensitive else F.lower("value")
    in_force = (rule_table.where(F.col("enabled") & F.col("value").isNotNull())
                .groupBy("column_name", "kind", value.alias("folded"))
                .agg(F.min("value").alias("value")))
    rows = in_force.orderBy("column_name", "kind", "folded").collect()
    rules = []
    for row in rows:
        if row["kind"] not in KINDS:
            raise ValueError(f"rule on {row['column_name']!r} has unknown kind {row['kind']!r}")
        if target_columns is not None and row["column_name"] not in target_columns:
            raise ValueError(f"rule names column {row['column_name']!r}, which the table lacks")
        rules.append(Rule(row["column_name"], row["kind"], (row["value"],)))
    return tuple(rules)


def apply_rule_table(df: DataFrame, rule_table: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Keep the rows of ``df`` that pass the rules in force in ``rule_table``."""
    rules = rules_from_table(rule_table, case_sensitive, target_columns=df.columns)
    values: dict[tuple[str, str], list[str]] = {}
    for rule in rules:
        values.setdefault((rule.column, rule.kind), []).extend(rule.values)
    merged = [Rule(column, kind, tuple(v)) for (column, kind), v in values.items()]
    return apply_rules(df, merged, case_sensitive)


def _check_columns(df: DataFrame, rules: Sequence[Rule]) -> None:
    missing = sorted({r.column for r in rules} - set(df.columns))
    if missing:
        raise ValueError(f"rules name columns the table lacks: {missing}")
