"""Streaming task summary and flagship report: arrival order, batch sizes and restarts."""

import pytest
from pyspark.sql import functions as F

from caseaudit.operators.relations import task_summary
from caseaudit.plans.backlog import time_registration_only
from caseaudit.schemas import TASKS
from caseaudit.sources.tables import read_case_tables
from caseaudit.streaming import task_stream as S
from tests.conftest import bag


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_case_tables(spark, f"{data_root}/odd")


def _write_parts(tasks, folder, parts, seed):
    """Split the task rows into files arriving in shuffled order."""
    shuffled = tasks.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/part={p}")
    return [f"{folder}/part={p}" for p in range(parts)]


def test_stream_summary_survives_restart(spark, tables, out_dir):
    tasks = tables["tasks"]
    incoming = f"{out_dir}/incoming"
    staged = _write_parts(tasks, f"{out_dir}/staged", 4, seed=7)
    sink, ckpt = f"{out_dir}/sink", f"{out_dir}/ckpt"

    def arrive(path, n):
        spark.read.schema(TASKS).parquet(path).coalesce(1).write.mode("overwrite").parquet(f"{incoming}/f{n}")

    arrive(staged[0], 0)
    arrive(staged[1], 1)
    stream = S.read_task_stream(spark, incoming + "/*", max_files_per_trigger=1)
    S.start_task_summary(stream, sink, ckpt).awaitTermination()
    partial = S.current_task_summary(spark, sink)
    first_two = spark.read.schema(TASKS).parquet(staged[0], staged[1])
    assert bag(partial.collect()) == bag(task_summary(first_two).collect())

    # Restart after a stop: later and late rows arrive, the same checkpoint resumes.
    arrive(staged[2], 2)
    arrive(staged[3], 3)
    stream = S.read_task_stream(spark, incoming + "/*", max_files_per_trigger=1)
    S.start_task_summary(stream, sink, ckpt).awaitTermination()
    final = S.current_task_summary(spark, sink)
    assert bag(final.collect()) == bag(task_summary(tasks).collect())

    # A restart with nothing new changes nothing.
    stream = S.read_task_stream(spark, incoming + "/*")
    S.start_task_summary(stream, sink, ckpt).awaitTermination()
    assert bag(S.current_task_summary(spark, sink).collect()) == bag(task_summary(tasks).collect())


def test_replayed_batch_is_not_double_counted(spark, tables, out_dir):
    tasks = tables["tasks"]
    incoming = f"{out_dir}/incoming"
    tasks.coalesce(1).write.parquet(f"{incoming}/f0")
    sink, ckpt = f"{out_dir}/sink", f"{out_dir}/ckpt"
    S.start_task_summary(S.read_task_stream(spark, incoming + "/*"), sink, ckpt).awaitTermination()
    # Rewrite batch 0's output as a replay would; the summary is unchanged.
    S.current_task_summary(spark, sink).write.mode("overwrite").parquet(f"{sink}/batch_id=0")
    assert bag(S.current_task_summary(spark, sink).collect()) == bag(task_summary(tasks).collect())


def test_stream_report_equals_batch_report(spark, tables, out_dir):
    cases, info, tasks = tables["cases"], tables["case_info"], tables["tasks"]
    incoming = f"{out_dir}/incoming"
    _write_parts(tasks, incoming, 3, seed=11)
    sink, ckpt = f"{out_dir}/sink", f"{out_dir}/ckpt"
    S.start_task_summary(S.read_task_stream(spark, incoming + "/*", max_files_per_trigger=2),
                         sink, ckpt).awaitTermination()
    got = S.current_time_registration_only(spark, cases, info, sink).collect()
    assert got == time_registration_only(cases, info, tasks).collect()


def test_compaction_keeps_the_summary(spark, tables, out_dir):
    tasks = tables["tasks"]
    incoming = f"{out_dir}/incoming"
    staged = _write_parts(tasks, f"{out_dir}/staged", 4, seed=3)
    sink, ckpt = f"{out_dir}/sink", f"{out_dir}/ckpt"
    for n, path in enumerate(staged[:2]):
        spark.read.schema(TASKS).parquet(path).write.parquet(f"{incoming}/f{n}")
    S.start_task_summary(S.read_task_stream(spark, incoming + "/*", max_files_per_trigger=1),
                         sink, ckpt).awaitTermination()
    upto = S.compact_task_summary(spark, sink)
    assert upto is not None and S.compact_task_summary(spark, sink) == upto
    for n, path in enumerate(staged[2:], start=2):
        spark.read.schema(TASKS).parquet(path).write.parquet(f"{incoming}/f{n}")
    S.start_task_summary(S.read_task_stream(spark, incoming + "/*", max_files_per_trigger=1),
                         sink, ckpt).awaitTermination()
    assert bag(S.current_task_summary(spark, sink).collect()) == bag(task_summary(tasks).collect())
    assert S.compact_task_summary(spark, sink) > upto
    assert bag(S.current_task_summary(spark, sink).collect()) == bag(task_summary(tasks).collect())
