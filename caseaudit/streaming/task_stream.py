"""Streaming task summary and flagship report.

Task rows arrive as a stream in any order; they carry no event time, so
there is no watermark and no late-data cut-off.  A stateful streaming
aggregation keeps the running counts of ``task_summary`` per case key in
the state store.  Each micro-batch emits the keys it changed (update mode)
and ``foreachBatch`` writes them to ``<sink>/batch_id=<n>``, overwriting that
folder, so a batch replayed after a restart rewrites the same output: the
checkpoint makes source offsets and state exactly-once, and the sink is
idempotent.  The current summary is, per key, the row of the latest complete
batch; ``compact_task_summary`` writes it down now and then, so readers of a
long-running stream read one compaction plus the batches after it.  Counts are pre-aggregated within each micro-batch before the state
update, so a case holding a tenth of all tasks adds one row per batch.

The flagship report is derived on read: the eligible keys (cases and
case_info, read as tables) joined with the current summary.  A case leaves
the report the moment a non-time-registration task in progress arrives, so
the report is recomputed from the summary rather than appended to.

Large state belongs in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), set on the session before
the first start of a query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseaudit.operators.relations import SUMMARY_COUNTS, task_summary_columns
from caseaudit.operators.rules import DEFAULT_RULES, Rule
from caseaudit.plans.backlog import (
    case_status, eligible_cases, report_keys, report_rows, sort_report)
from caseaudit.schemas import KEY, TASKS
from caseaudit.sources.files import complete_subfolders

_BATCH = "batch_id"
_COMPACTED = "_compacted"


def read_task_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Task rows as a stream from Parquet files arriving in ``folder`` (declared schema).

    ``file_glob`` restricts the files taken, such as ``tasks*.parquet`` in a
    folder shared with other tables.
    """
    reader = spark.readStream.schema(TASKS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_task_summary(task_stream: DataFrame, sink: str, checkpoint: str,
                       case_sensitive: bool = False, available_now: bool = True,
                       query_name: str | None = None) -> StreamingQuery:
    """Start the streaming task summary; ``checkpoint`` makes restarts resume exactly once."""
    counts = (task_stream.where(F.col(KEY).isNotNull())
              .groupBy(KEY).agg(*task_summary_columns(case_sensitive)))
    base = sink.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/{_BATCH}={batch_id}")

    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_task_summary(spark: SparkSession, sink: str) -> DataFrame:
    """The summary as of the latest complete micro-batch: one row per key with its counts.

    Reads the latest complete compaction (see ``compact_task_summary``), if
    any, and the complete batches after it, and keeps per key the row of the
    latest batch.  Batch rows carry running totals, so a row seen both in a
    compaction and in a later batch resolves to the same counts.
    """
    return _summary(spark, sink.rstrip("/"))


def compact_task_summary(spark: SparkSession, sink: str) -> int | None:
    """Write the current summary once, so later reads skip the batches it covers.

    The compaction goes to ``<sink>/_compacted/upto=<n>``, ``n`` being the
    latest complete batch; it may run while the stream runs.  Batch folders
    are left in place.  Returns ``n``, or None when there is nothing to compact.
    """
    base = sink.rstrip("/")
    batches = _complete_batches(spark, base)
    if not batches:
        return None
    upto = batches[-1]
    prior = _latest_compaction(spark, base)
    if prior is not None and prior >= upto:
        return prior
    _summary(spark, base, upto).write.mode("overwrite").parquet(f"{base}/{_COMPACTED}/upto={upto}")
    return upto


def _summary(spark: SparkSession, base: str, upto: int | None = None) -> DataFrame:
    schema = f"{KEY} STRING, " + ", ".join(f"{c} BIGINT" for c in SUMMARY_COUNTS)
    compacted = _latest_compaction(spark, base)
    if upto is not None and compacted is not None and compacted > upto:
        compacted = None
    batches = [b for b in _complete_batches(spark, base)
               if (compacted is None or b > compacted) and (upto is None or b <= upto)]
    parts = []
    if compacted is not None:
        parts.append(spark.read.schema(schema).parquet(f"{base}/{_COMPACTED}/upto={compacted}")
                     .withColumn(_BATCH, F.lit(compacted).cast("bigint")))
    if batches:
        paths = [f"{base}/{_BATCH}={b}" for b in batches]
        parts.append(spark.read.option("basePath", base)
                     .schema(f"{schema}, {_BATCH} BIGINT").parquet(*paths))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = rows.groupBy(KEY).agg(
        F.max_by(F.struct(*SUMMARY_COUNTS), F.col(_BATCH)).alias("s"))
    return latest.select(KEY, *[F.col(f"s.{c}").alias(c) for c in SUMMARY_COUNTS])


def current_time_registration_only(spark: SparkSession, cases: DataFrame, info: DataFrame,
                                   sink: str, rules: Sequence[Rule] = DEFAULT_RULES,
                                   case_sensitive: bool = False) -> DataFrame:
    """The flagship report over the tasks streamed so far, sorted."""
    status = case_status(eligible_cases(cases, info, rules, case_sensitive),
                         current_task_summary(spark, sink))
    return sort_report(report_rows(cases, info, report_keys(status, "time_registration_only")))


def _complete_batches(spark: SparkSession, sink: str) -> list[int]:
    return sorted(int(b) for b in complete_subfolders(spark, sink, _BATCH))


def _latest_compaction(spark: SparkSession, sink: str) -> int | None:
    done = sorted(int(b) for b in complete_subfolders(spark, f"{sink}/{_COMPACTED}", "upto"))
    return done[-1] if done else None
