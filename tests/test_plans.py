"""Plan shape of every job: no Python in the hot path, no pairwise products, pruned scans."""

import inspect

import pytest

from caseaudit import jobs

WRITING_JOBS = {"report_batch", "stored_report_batch", "report_snapshot", "report_csv_snapshot", "excluded_cases",
                "stream_case_task_summary", "stream_time_registration_only", "worker_report_split"}
ALL_JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in WRITING_JOBS)


# Spark has no function for composed letters, so addresses go through one vectorised function.
VECTORISED_JOBS = {"shared_address_cases"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ALL_JOBS)
def test_no_python_udf_or_pairwise_product(spark, data_root, name):
    text = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                      "CartesianProduct", "BroadcastNestedLoopJoin"):
        if forbidden == "ArrowEvalPython" and name in VECTORISED_JOBS:
            continue
        assert forbidden not in text, f"{name} plan has {forbidden}"


def test_flagship_scans_only_needed_columns(spark, data_root):
    text = _plan(jobs.time_registration_only(spark, f"{data_root}/sf0.001"))
    task_scans = [line for line in text.splitlines() if "tasks.parquet" in line]
    assert task_scans and all("start_date" not in line for line in task_scans)
    assert len(task_scans) == 1


def test_flagship_scans_tasks_once(spark, data_root):
    df = jobs.time_registration_only(spark, f"{data_root}/sf0.001")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("tasks.parquet") == 1


def test_hot_key_join_is_split(spark):
    """A case holding a third of all task rows: the join is split by adaptive execution, results exact."""
    from pyspark.sql import functions as F
    from caseaudit.operators.relations import join_case_tasks, left_join_undated, orphans
    from caseaudit.plans.backlog import unstarted_open_tasks
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        n = 30000
        tasks = spark.range(n).select(
            F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise((F.col("id") % 997).cast("string")).alias("case_id"),
            F.lit("Igang").alias("status"), F.lit("Tidsregistrering").alias("title"),
            F.lit(None).cast("timestamp_ntz").alias("finished_date"),
            F.lit(None).cast("timestamp_ntz").alias("due_date"),
            F.lit(None).cast("timestamp_ntz").alias("start_date"))
        keys = spark.range(997).select(F.col("id").cast("string").alias("case_id"))
        cases = keys.unionByName(spark.createDataFrame([("HOT",)], "case_id string")).select(
            "case_id", F.lit("S-1").alias("case_no"), F.lit(None).cast("timestamp_ntz").alias("case_date"),
            F.lit("t").alias("title"), F.lit("s").alias("state"), F.lit("w").alias("worker"))
        eligible = cases.groupBy("case_id").agg(F.max("title")).select("case_id")
        strangers = cases.withColumn("case_id", F.concat(F.lit("other "), "case_id"))
        for df in (join_case_tasks(cases, tasks), left_join_undated(cases, tasks),
                   orphans(tasks, strangers), unstarted_open_tasks(tasks, eligible)):
            assert len(df.collect()) == n
            final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
            assert "skew=true" in final, final
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["time_registration_only", "report_membership", "backlog_by_worker",
                                  "backlog_by_case_type", "unstarted_open_tasks", "left_join_undated",
                                  "orphan_tasks", "approx_distinct_workers_by_case_type"])
def test_no_broadcast_is_forced(spark, data_root, name):
    """With broadcasting switched off, the plans shuffle instead: no job forces a broadcast of data."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert "BroadcastExchange" not in final and "BroadcastHashJoin" not in final
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
