"""Data-quality audits of the case tables.

These explain why a case is missing from a report (no detail row, no
case, conflicting rows) and let the rule and predicate texts be reviewed
against the spellings that actually occur.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseaudit.functions.tasks import is_active, is_time_registration
from caseaudit.functions.text import equals_any, trim_spaces
from caseaudit.operators.relations import orphans
from caseaudit.operators.rules import DEFAULT_RULES, Rule, select_rules
from caseaudit.schemas import KEY

# Relative standard deviation asked of the distinct-count sketch: 1%, so an
# estimate off by 5% is five deviations out.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: ranks within n/10000 of the target.
QUANTILE_ACCURACY = 10000
TASK_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def orphan_tasks(tasks: DataFrame, cases: DataFrame) -> DataFrame:
    """Task rows whose case key is NULL or names no case; they can never reach a report."""
    return orphans(tasks, cases)


def cases_without_info(cases: DataFrame, info: DataFrame) -> DataFrame:
    """Case rows whose key is NULL or has no detail row; they vanish from every report."""
    return orphans(cases, info)


def duplicate_case_rows(cases: DataFrame) -> DataFrame:
    """Keys held by two or more case rows, with how many of those rows differ.

    ``distinct_rows`` counts distinct full rows (NULL equal to NULL): 1 means
    exact repeats only.  Full rows are grouped first, then keys.
    """
    full = cases.where(F.col(KEY).isNotNull()).groupBy(*cases.columns).agg(F.count(F.lit(1)).alias("n"))
    return (full.groupBy(KEY)
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") >= 2))


def conflicting_case_info(info: DataFrame) -> DataFrame:
    """Keys with more than one detail row, and how many of those rows are still open."""
    return (info.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("info_rows"),
                 F.count_if(F.col("closed_date").isNull()).alias("open_rows"))
            .where(F.col("info_rows") >= 2))


def task_status_values(tasks: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Each raw status spelling, its task count, and whether it counts as in progress."""
    return (tasks.groupBy("status").agg(F.count(F.lit(1)).alias("tasks"))
            .withColumn("is_active", is_active(F.col("status"), case_sensitive)))


def task_title_values(tasks: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Each raw task title, its task and active-task counts, and whether it is time registration."""
    return (tasks.groupBy("title")
            .agg(F.count(F.lit(1)).alias("tasks"),
                 F.count_if(is_active(F.col("status"), case_sensitive)).alias("active_tasks"))
            .withColumn("is_time_registration",
                        F.coalesce(is_time_registration(F.col("title"), case_sensitive), F.lit(False))))


def case_state_values(cases: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES,
                      case_sensitive: bool = False) -> DataFrame:
    """Each raw case state, its row count, and whether the state rules drop it (NULL always does)."""
    state_values = [v for r in select_rules(rules, ["state"], ["equals"]) for v in r.values]
    excludes = F.coalesce(equals_any(F.col("state"), state_values, case_sensitive), F.lit(True))
    return (cases.groupBy("state").agg(F.count(F.lit(1)).alias("cases_rows"))
            .withColumn("excludes", excludes))


def approx_tasks_per_case_quantiles(tasks: DataFrame, quantiles=TASK_QUANTILES,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quantiles of the number of task rows per case, from a mergeable quantile sketch."""
    per_case = tasks.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    qs = [float(q) for q in quantiles]
    estimate = per_case.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return (estimate.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                                   F.col("v").alias("tasks"))).alias("z"))
            .select(F.col("z.q").alias("q"), F.col("z.tasks").cast("bigint").alias("tasks")))


def approx_distinct_workers_by_case_type(cases: DataFrame, info: DataFrame,
                                         rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct case workers per kind of case, over pairs of case and detail rows.

    Worker and case type are trimmed of U+0020 spaces; groups are exact, the
    counts come from a HyperLogLog++ sketch merged across partitions.  Each
    side is reduced to distinct (key, value) pairs before the join, which
    keeps the join from multiplying repeated rows.
    """
    workers = cases.where(F.col(KEY).isNotNull()).select(
        KEY, trim_spaces(F.col("worker")).alias("worker")).distinct()
    types = info.where(F.col(KEY).isNotNull()).select(
        KEY, trim_spaces(F.col("case_type")).alias("case_type")).distinct()
    return (types.join(workers, KEY).groupBy("case_type")
            .agg(F.approx_count_distinct("worker", rsd).alias("workers")))

