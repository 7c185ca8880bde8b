"""Reports over case tables derived from an order/line-item star schema, with BIGINT keys.

Orders stand in for cases and line items for tasks; the derivations place
every rule target, NULL and near miss in the data by key arithmetic.  The
expected row counts were worked out independently of this library.
"""

import pytest
from pyspark.sql import functions as F

from caseaudit.plans import backlog as B
from caseaudit.schemas import CASE_INFO, CASES, TASKS

CASES_SQL = """
SELECT o_orderkey AS case_id,
  CASE o_orderkey % 97 WHEN 1 THEN NULL WHEN 2 THEN concat('Skabelon-', o_orderkey)
       WHEN 3 THEN concat('S2023-24573-', o_orderkey)
       ELSE concat(' S', year(o_orderdate), '-', o_orderkey, ' ') END AS case_no,
  o_orderdate AS case_date,
  CASE o_orderkey % 59 WHEN 1 THEN NULL WHEN 2 THEN 'TESTSAG 1' WHEN 3 THEN 'TEST - a'
       WHEN 4 THEN 'test b' WHEN 5 THEN 'TEST,c' WHEN 6 THEN 'Lokalplan X1' WHEN 7 THEN 'Ny Husnummerering'
       WHEN 8 THEN 'Til filarkiv' WHEN 9 THEN 'Aktindsigt 2' WHEN 10 THEN 'BBR-ret'
       WHEN 11 THEN 'Om Meddelelser om arrangementer 2023' WHEN 12 THEN 'Dummy case 1'
       WHEN 13 THEN ' TEST d' WHEN 14 THEN 'Testamente' ELSE concat('Carport ', o_orderpriority) END AS title,
  CASE WHEN o_orderkey % 89 = 1 THEN NULL WHEN o_orderstatus = 'F' THEN 'Afsluttet'
       WHEN o_orderstatus = 'P' THEN 'Afgjort ' ELSE 'Oplyst' END AS state,
  CASE o_custkey % 31 WHEN 1 THEN NULL WHEN 2 THEN 'Excluded Worker'
       ELSE concat('Worker ', o_custkey % 31) END AS worker
FROM orders
"""

CASE_INFO_SQL = """
SELECT o_orderkey AS case_id,
  CASE WHEN o_orderstatus <> 'O' THEN o_orderdate + INTERVAL 30 DAY END AS decision_date,
  CASE WHEN o_orderkey % 11 = 1 THEN o_orderdate + INTERVAL 90 DAY END AS closed_date,
  concat(' Åvej ', o_custkey, ' ') AS address,
  o_orderpriority AS case_type
FROM orders WHERE o_orderkey % 83 <> 1
"""

TASKS_SQL = """
SELECT l_orderkey AS case_id,
  CASE WHEN l_linestatus = 'F' THEN 'Afsluttet' WHEN l_returnflag = 'A' THEN 'Igang'
       WHEN l_returnflag = 'N' THEN 'I gang' ELSE 'Planlagt' END AS status,
  CASE l_partkey % 10 WHEN 0 THEN NULL WHEN 1 THEN 'Tilsyn' WHEN 2 THEN 'Høring'
       WHEN 3 THEN 'Intern tidsreg.' ELSE 'Tidsregistrering' END AS title,
  CASE WHEN l_linestatus = 'F' THEN l_shipdate END AS finished_date,
  CASE WHEN l_suppkey % 2 = 0 THEN l_shipdate + INTERVAL 14 DAY END AS due_date,
  CASE WHEN l_linenumber <> 1 THEN l_shipdate - INTERVAL 7 DAY END AS start_date
FROM lineitem
"""

# folder: (cases, case_info, tasks, flagship, flagship case-sensitive, idle_or_deadline_only, open_without_start)
EXPECTED = {
    "sf0.001": (1500, 1481, 6000, 192, 160, 231, 160),
    "sf0.01": (15000, 14819, 60000, 1858, 1532, 2440, 1631),
}


def _view(spark, sql, schema):
    df = spark.sql(sql)
    return df.select(*[F.col(f.name).cast("bigint" if f.name == "case_id" else f.dataType).alias(f.name)
                       for f in schema.fields])


@pytest.mark.parametrize("folder", sorted(EXPECTED))
def test_counts_on_derived_tables(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    spark.read.parquet(f"{base}/orders.parquet").createOrReplaceTempView("orders")
    spark.read.parquet(f"{base}/lineitem.parquet").createOrReplaceTempView("lineitem")
    cases, info, tasks = (_view(spark, CASES_SQL, CASES), _view(spark, CASE_INFO_SQL, CASE_INFO),
                          _view(spark, TASKS_SQL, TASKS))
    n_cases, n_info, n_tasks, r1, r1cs, r2, r3 = EXPECTED[folder]
    assert (cases.count(), info.count(), tasks.count()) == (n_cases, n_info, n_tasks)
    assert B.backlog_report(cases, info, tasks, "time_registration_only").count() == r1
    assert B.backlog_report(cases, info, tasks, "time_registration_only", case_sensitive=True).count() == r1cs
    assert B.backlog_report(cases, info, tasks, "idle_or_deadline_only").count() == r2
    assert B.backlog_report(cases, info, tasks, "open_without_start").count() == r3
