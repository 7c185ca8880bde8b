"""A current tasks table, and past states of cases, from a feed of task changes.

Changes arrive late, out of order and more than once.  The same change
delivered again differs only in ``change_id`` and ``received_at`` and counts
once, under its smallest ``change_id``.  A task's order of changes is that of
``changed_at``, then ``change_id``.

``apply_changes`` keeps the table up to date run by run.  Beside the current
tasks it stores each task's latest changes, deletions included, so that an
older change arriving later has no effect and several runs end like one run
over the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseaudit.functions.tasks import is_active, is_time_registration
from caseaudit.schemas import KEY, TASK_CHANGES
from caseaudit.sources.files import complete_subfolders

CURRENT_COLUMNS = ("task_id", KEY, "status", "title", "finished_date", "due_date", "start_date", "changed_at")
_CHANGE = [c for c in TASK_CHANGES.fieldNames() if c not in ("change_id", "received_at")]


def unusable_changes(changes: DataFrame) -> DataFrame:
    """Changes that name no task or no moment, with the ``reason``."""
    reason = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(f"{c} is NULL")) for c in ("task_id", "changed_at")])
    return changes.withColumn("reason", reason).where("reason <> ''")


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Usable changes, each delivery of the same one only once; dealt out by task, for steps that follow."""
    return (changes.where("task_id IS NOT NULL AND changed_at IS NOT NULL").repartition("task_id")
            .groupBy(*_CHANGE).agg(F.min("change_id").alias("change_id")))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Each task's changes at the moment of its latest one.

    All of that moment are kept, since a change delivered again can only be
    told apart from a new one beside them.
    """
    task = Window.partitionBy("task_id")
    return (distinct_changes(changes).withColumn("_latest", F.max("changed_at").over(task))
            .where("changed_at = _latest").drop("_latest"))


def current_tasks(latest: DataFrame) -> DataFrame:
    """The tasks as their latest change left them, without deleted ones."""
    last = latest.groupBy("task_id").agg(F.max_by(F.struct("operation", *CURRENT_COLUMNS[1:]), "change_id").alias("last"))
    return (last.where(~F.col("last.operation").eqNullSafe("delete"))
            .select("task_id", *[f"last.{c}" for c in CURRENT_COLUMNS[1:]]))


def apply_changes(changes: DataFrame, root: str) -> int:
    """Bring the tables under ``root`` up to date with ``changes``; returns the new version's number.

    A version has ``tasks`` (the current ones; the reports can read them),
    ``latest`` (what the next run needs) and ``unusable`` (this run's, with
    reasons).  ``tasks`` is written last: a stopped run leaves no complete
    version, and the next one takes its place.  Changes that were applied
    before have no effect.  Earlier versions stay.
    """
    spark, root = changes.sparkSession, root.rstrip("/")
    before = current_version(spark, root)
    new = 1 if before is None else before + 1
    known = changes.select(*TASK_CHANGES.fieldNames())
    unusable_changes(known).write.mode("overwrite").parquet(_folder(root, "unusable", new))
    if before is not None:
        known = known.unionByName(spark.read.parquet(_folder(root, "latest", before)), allowMissingColumns=True)
    latest_changes(known).write.mode("overwrite").parquet(_folder(root, "latest", new))
    current_tasks(spark.read.parquet(_folder(root, "latest", new))).write.mode("overwrite").parquet(
        _folder(root, "tasks", new))
    return new


def current_version(spark: SparkSession, root: str) -> int | None:
    """The latest complete version under ``root``; None before the first run."""
    return max(map(int, complete_subfolders(spark, f"{root.rstrip('/')}/tasks", "version")), default=None)


def read_version(spark: SparkSession, root: str, version: int, table: str = "tasks") -> DataFrame:
    """One table of a version: ``tasks``, ``latest`` or ``unusable``."""
    return spark.read.parquet(_folder(root.rstrip("/"), table, version))


def _folder(root: str, table: str, version: int) -> str:
    return f"{root}/{table}/version={version}"


def _last_of_moment(changes: DataFrame) -> DataFrame:
    """Of a task's changes at one moment only the last."""
    moment = Window.partitionBy("task_id", "changed_at")
    return distinct_changes(changes).withColumn("_last", F.max("change_id").over(moment)).where("change_id = _last")


def time_registration_periods(changes: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """When each case had tasks in progress and all of them were time registration.

    One row per unbroken period; ``to_time`` is NULL while it lasts.  Each
    task's changes become intervals, and their ends changes of two counts per
    case: tasks in progress, and those that are time registration.  Counts are
    accumulated within a case's day; the days' totals give each day its
    opening counts.  So a case with a large share of all changes is spread
    over many tasks.
    """
    task = Window.partitionBy("task_id").orderBy("changed_at")
    active = is_active(F.col("status"), case_sensitive) & ~F.col("operation").eqNullSafe("delete")
    states = (_last_of_moment(changes).withColumn("until", F.lead("changed_at").over(task)).where(active & F.col(KEY).isNotNull())
              .select(KEY, "changed_at", "until", F.coalesce(
                  is_time_registration(F.col("title"), case_sensitive), F.lit(False)).cast("int").alias("registering")))
    moments = (states.select(KEY, F.col("changed_at").alias("at"), F.lit(1).alias("active"), "registering")
               .union(states.where("until IS NOT NULL").select(KEY, "until", F.lit(-1), -F.col("registering")))
               .groupBy(KEY, "at").agg(F.sum("active").alias("active"), F.sum("registering").alias("registering"))
               .withColumn("day", F.to_date("at")))
    earlier = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(KEY, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counts = ("active", "registering")
    opening = moments.groupBy(KEY, "day").agg(*[F.sum(c).alias(c) for c in counts]).select(
        KEY, "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"opening_{c}") for c in counts])
    after = moments.join(opening, [KEY, "day"]).select(
        KEY, "at", *counts, *[(F.col(f"opening_{c}") + F.sum(c).over(within)).alias(f"{c}_after") for c in counts])
    now = F.expr("active_after > 0 AND active_after = registering_after")
    before = F.expr("active_after > active AND active_after - active = registering_after - registering")
    turns = after.select(KEY, "at", now.alias("now"), before.alias("before")).where("now <> before")
    return (turns.withColumn("to_time", F.lead("at").over(Window.partitionBy(KEY).orderBy("at"))).where("now")
            .select(KEY, F.col("at").alias("from_time"), "to_time"))


def stage_times(changes: DataFrame) -> DataFrame:
    """How often tasks went from one stage to the next, and the median of hours they stayed before.

    A task's stage is its status without spaces and letter case ('' for
    NULL), or ``deleted``.  ``to_stage`` is NULL for the stage a task is still
    in; that stay lasts until the latest delivery of the feed.  Stays are
    counted per number of hours first, so a step that very many tasks take is
    no burden for one window.
    """
    task = Window.partitionBy("task_id").orderBy("changed_at")
    stage = F.when(F.col("operation").eqNullSafe("delete"), "deleted").otherwise(
        F.coalesce(F.lower(F.replace("status", F.lit(" "), F.lit(""))), F.lit("")))
    latest = changes.agg(F.max("received_at")).scalar()
    stays = (_last_of_moment(changes).select("task_id", "changed_at", stage.alias("from_stage"))
             .withColumn("_before", F.lag("from_stage").over(task)).where(~F.col("_before").eqNullSafe(F.col("from_stage")))
             .select("from_stage", F.lead("from_stage").over(task).alias("to_stage"), "changed_at",
                     F.lead("changed_at").over(task).alias("until")))
    length = F.coalesce("until", F.greatest(latest, "changed_at")) - F.col("changed_at")
    step = Window.partitionBy("from_stage", "to_stage")
    upto = step.orderBy("hours").rowsBetween(Window.unboundedPreceding, 0)
    per_hour = (stays.withColumn("length", length)
                .withColumn("hours", F.expr("extract(DAY FROM length) * 24L + extract(HOUR FROM length)"))
                .groupBy("from_stage", "to_stage", "hours").count())
    return (per_hour.withColumn("upto", F.sum("count").over(upto)).withColumn("all", F.sum("count").over(step))
            .groupBy("from_stage", "to_stage").agg(
                F.sum("count").alias("stays"), F.min(F.when(F.expr("2 * upto >= all"), F.col("hours"))).alias("median_hours")))
