"""How the backlog and its processing times develop.

Both reports start from ``case_lifetimes``: one aggregation over case and
detail rows.  Counts are then taken per month or per number of days, which
bounds what is accumulated in order, however many cases there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseaudit.functions.text import trim_spaces
from caseaudit.operators.rules import DEFAULT_RULES, Rule, apply_rules
from caseaudit.schemas import KEY


def case_lifetimes(cases: DataFrame, info: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES,
                   case_sensitive: bool = False) -> DataFrame:
    """Per case when it was registered, decided and closed, and its ``case_types``.

    A case needs a detail row and a registration date on a case row that
    passes the rules.  The rules on ``state`` are left out, since closed cases
    belong to the history too.  ``closed`` is NULL while any detail row is
    open, and never before ``registered``; ``decided`` is the earliest
    decision.  ``case_types`` holds each kind once, a NULL one included.
    """
    lasting = [r for r in rules if r.column != "state"]
    registrations = apply_rules(cases, lasting, case_sensitive).select(KEY, F.col("case_date").alias("registered"))
    details = info.select(KEY, "decision_date", "closed_date", F.struct(
        trim_spaces(F.col("case_type")).alias("case_type")).alias("type"))
    c = F.col
    per_case = (registrations.unionByName(details, allowMissingColumns=True).where(c(KEY).isNotNull()).groupBy(KEY)
                .agg(F.min("registered").alias("registered"), F.min("decision_date").alias("decided"),
                     F.max("closed_date").alias("_closed"),
                     F.count_if(c("type").isNotNull() & c("closed_date").isNull()).alias("_open"),
                     F.collect_set("type").alias("_types")))
    return per_case.where(c("registered").isNotNull() & (F.size("_types") > 0)).select(
        KEY, "registered", "decided",
        F.when(c("_open") == 0, F.greatest("_closed", "registered")).alias("closed"),
        c("_types.case_type").alias("case_types"))


def _month(moment: str) -> Column:
    return F.trunc(F.col(moment).cast("date"), "month")


def backlog_by_month(lifetimes: DataFrame) -> DataFrame:
    """Per kind of case and month: cases registered, cases closed, and those open at the month's end.

    Months without either have no row.
    """
    typed = lifetimes.withColumn("case_type", F.explode("case_types"))
    one, none = F.lit(1).alias("registered_cases"), F.lit(0).alias("registered_cases")
    events = typed.select("case_type", _month("registered").alias("month"), one, F.lit(0).alias("closed_cases")).union(
        typed.where("closed IS NOT NULL").select("case_type", _month("closed"), none, F.lit(1)))
    months = events.groupBy("case_type", "month").agg(
        F.sum("registered_cases").alias("registered_cases"), F.sum("closed_cases").alias("closed_cases"))
    so_far = Window.partitionBy("case_type").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("open_cases", F.sum(F.col("registered_cases") - F.col("closed_cases")).over(so_far))


def processing_times(lifetimes: DataFrame) -> DataFrame:
    """Per kind of case and year of decision: exact median and 90th percentile of days to the decision.

    Cases decided on a day before their registration are left out.
    """
    days = F.datediff(F.col("decided").cast("date"), F.col("registered").cast("date"))
    per_day = (lifetimes.withColumn("days", days).where("days >= 0")
               .select(F.explode("case_types").alias("case_type"), F.year("decided").alias("decision_year"), "days")
               .groupBy("case_type", "decision_year", "days").count())
    group = Window.partitionBy("case_type", "decision_year")
    upto = group.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_day.withColumn("upto", F.sum("count").over(upto)).withColumn("all", F.sum("count").over(group))

    def least(share: str) -> Column:
        return F.min(F.when(F.expr(share), F.col("days")))

    return ranked.groupBy("case_type", "decision_year").agg(
        F.sum("count").alias("decided_cases"), least("2 * upto >= all").alias("median_days"),
        least("10 * upto >= 9 * all").alias("p90_days"))


def waiting_time_curve(lifetimes: DataFrame, run_date) -> DataFrame:
    """Per kind of case: the share of applicants still waiting after so many days, as of ``run_date``.

    This is the Kaplan-Meier estimate: undecided cases count for as long as
    they were followed, to their closing or to ``run_date``.  Cases decided on
    a day before their registration are left out.
    """
    today = F.lit(run_date).cast("date")
    registered, decided, closed = (F.col(c).cast("date") for c in ("registered", "decided", "closed"))
    decided = F.when(decided <= today, decided)
    followed = (lifetimes.where(registered <= today)
                .select(F.explode("case_types").alias("case_type"), decided.isNotNull().alias("decided"),
                        F.datediff(F.coalesce(decided, F.least(closed, today)), registered).alias("days"))
                .where("days >= 0"))
    per_day = followed.groupBy("case_type", "days").agg(
        F.count("*").alias("cases"), F.count_if("decided").alias("decided_cases"))
    kind = Window.partitionBy("case_type").orderBy("days")
    waiting = F.sum("cases").over(kind.rowsBetween(0, Window.unboundedFollowing))
    return (per_day.withColumn("waiting_cases", waiting).where("decided_cases > 0")
            .select("case_type", "days", "waiting_cases", "decided_cases", F.product(
                1 - F.col("decided_cases") / F.col("waiting_cases")).over(
                    kind.rowsBetween(Window.unboundedPreceding, 0)).alias("waiting_share")))
