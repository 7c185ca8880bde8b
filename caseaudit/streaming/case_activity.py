"""Weekly activity per case, counted from a stream of task changes.

The same change can be delivered again, in any order and in a later batch, and
must count once.  Remembering delivered changes in the stream's state would
either grow without end or, with a watermark, drop rows for arriving after
others.  The stream therefore keeps no state: each micro-batch is written
down, and repeats are removed where a result is read.  Equal changes share
their week, so a reader can take single weeks.

Whether a row is in time depends on its own two moments only.  Rows that are
not, and rows without a case, task or moment, go to a table of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseaudit.functions.tasks import is_time_registration
from caseaudit.schemas import KEY, TASK_CHANGES
from caseaudit.sources.files import complete_subfolders

LATEST_DAYS = 7
_CHANGE = [c for c in TASK_CHANGES.fieldNames() if c not in ("change_id", "received_at")]


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Task changes as a stream from Parquet files arriving under ``path``."""
    reader = spark.readStream.schema(TASK_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def set_aside_reason(latest_days: int = LATEST_DAYS) -> Column:
    """Why a change is not counted; NULL for one that is."""
    late = F.col("received_at") > F.col("changed_at") + F.expr(f"INTERVAL {24 * latest_days} HOURS")
    reason = F.when(F.col("received_at").isNull(), F.lit("received_at is NULL"))
    for column in ("changed_at", "task_id", KEY):
        reason = reason.when(F.col(column).isNull(), F.lit(f"{column} is NULL"))
    return (reason.when(F.col("changed_at") > F.col("received_at"), F.lit("dated after its delivery"))
            .when(late, F.lit(f"more than {latest_days} days old")))


def start_case_activity(changes: DataFrame, sink: str, checkpoint: str, latest_days: int = LATEST_DAYS,
                        available_now: bool = True) -> StreamingQuery:
    """Write counted changes and those set aside under ``sink``, one folder per micro-batch.

    A batch replayed after a restart overwrites its own folders.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        judged = batch.withColumn("reason", set_aside_reason(latest_days))
        judged.where("reason IS NOT NULL").write.mode("overwrite").parquet(_folder(sink, "set_aside", batch_id))
        counted = judged.where("reason IS NULL").select(*_CHANGE).distinct()
        counted.write.mode("overwrite").parquet(_folder(sink, "counted", batch_id))

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def case_activity(spark: SparkSession, sink: str, case_sensitive: bool = False) -> DataFrame:
    """Per case and week (its Monday): changes so far, and those of time-registration tasks."""
    changes = _read(spark, sink, "counted", [TASK_CHANGES[c] for c in _CHANGE]).distinct()
    registering = is_time_registration(F.col("title"), case_sensitive)
    return changes.groupBy(KEY, F.trunc(F.to_date("changed_at"), "week").alias("week_start")).agg(
        F.count("*").alias("changes"), F.count_if(registering).alias("time_registration_changes"))


def changes_set_aside(spark: SparkSession, sink: str) -> DataFrame:
    """The changes that were not counted, with the ``reason``."""
    return _read(spark, sink, "set_aside", [*TASK_CHANGES, "reason STRING"])


def _read(spark: SparkSession, sink: str, table: str, fields: list) -> DataFrame:
    schema = ", ".join(f if isinstance(f, str) else f"{f.name} {f.dataType.simpleString()}" for f in fields)
    # A batch is complete once its last table is.
    batches = complete_subfolders(spark, f"{sink.rstrip('/')}/counted", "batch")
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[_folder(sink, table, b) for b in batches])


def _folder(sink: str, table: str, batch_id: int | str) -> str:
    return f"{sink.rstrip('/')}/{table}/batch={batch_id}"
