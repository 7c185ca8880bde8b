"""Command line: run the report batch over a folder of Parquet tables or over a database.

    python -m caseaudit --tables /data/extract --out /shared/reports [--run-date 2024-03-05]
    python -m caseaudit --database jdbc:sqlserver://host --database-tables db.dbo.cases db.dbo.info db.dbo.tasks
                        --database-option user=reader --out /shared/reports
                        [--quarantine] [--csv] [--case-sensitive] [--rules RULES.parquet]
                        [--collation da] [--shuffle-partitions auto|N]

Tables of a database are first copied to a dated extract under <out>/extracts,
so that all reports read the same rows.  Prints one line per report with its row count.  On a cluster, submit this
module with spark-submit; the session's settings (shuffle partitions,
adaptive execution, ``spark.checkpoint.dir``) come from the cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from caseaudit.operators.rules import DEFAULT_RULES, rules_from_table
from caseaudit.plans.backlog import DANISH_HEADINGS
from caseaudit.plans.batch import run_reports
from caseaudit.schemas import AUDIT_RULES
from caseaudit.session import input_bytes, shuffle_partitions_for
from caseaudit.sources.extracts import CASE_TABLES, write_extract
from caseaudit.sources.snapshots import read_snapshots, write_csv_snapshot
from caseaudit.sources.tables import Database, read_case_tables, read_database, read_parquet


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="caseaudit", description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding cases, case_info and tasks Parquet")
    source.add_argument("--database", help="JDBC address of the database holding the tables")
    parser.add_argument("--database-tables", nargs=3, metavar=("CASES", "CASE_INFO", "TASKS"),
                        help="the tables' names in the database, of two or three parts")
    parser.add_argument("--database-option", action="append", default=[], metavar="NAME=VALUE",
                        help="connection property, such as user=reader; may be repeated")
    parser.add_argument("--out", required=True, help="root folder of the dated report snapshots")
    parser.add_argument("--run-date", default=None, help="run date, yyyy-MM-dd or yyyyMMdd; default today")
    parser.add_argument("--quarantine", action="store_true", help="also save the excluded case rows")
    parser.add_argument("--case-sensitive", action="store_true", help="compare text with letter case")
    parser.add_argument("--rules", default=None,
                        help="Parquet rule table (rule_id, column_name, kind, value, enabled) to use "
                             "instead of the built-in exclusion rules")
    parser.add_argument("--collation", default=None, help="sort text under this collation, such as da")
    parser.add_argument("--csv", action="store_true",
                        help="also save each report as UTF-8 text under <out>/text, with Danish headings")
    parser.add_argument("--shuffle-partitions", default="auto",
                        help="shuffle partitions, or 'auto' to size them from the input (default)")
    args = parser.parse_args(argv)
    if args.database and not args.database_tables:
        parser.error("--database needs --database-tables")
    spark = SparkSession.builder.appName("caseaudit").getOrCreate()
    if args.database:
        database = Database(args.database, dict(zip(CASE_TABLES, args.database_tables)),
                            dict(o.split("=", 1) for o in args.database_option))
        args.tables = write_extract(spark, read_database(spark, database), f"{args.out.rstrip('/')}/extracts",
                                    args.run_date)
    if args.shuffle_partitions == "auto":
        base = args.tables.rstrip("/")
        size = input_bytes(spark, [f"{base}/{n}.parquet" for n in ("cases", "case_info", "tasks")])
        partitions = shuffle_partitions_for(size)
    else:
        partitions = int(args.shuffle_partitions)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    t = read_case_tables(spark, args.tables)
    rules = DEFAULT_RULES
    if args.rules:
        rule_table = read_parquet(spark, args.rules, AUDIT_RULES)
        rules = rules_from_table(rule_table, args.case_sensitive, target_columns=t["cases"].columns)
    counts = run_reports(spark, t["cases"], t["case_info"], t["tasks"], args.out, args.run_date,
                         rules=rules, case_sensitive=args.case_sensitive, quarantine=args.quarantine,
                         collation=args.collation)
    rows = counts.collect()
    if args.csv:
        for row in rows:
            report = read_snapshots(spark, args.out, row["report"], row["run_date"]).drop("run_date")
            write_csv_snapshot(report, f"{args.out.rstrip('/')}/text", row["report"], row["run_date"],
                               headings=DANISH_HEADINGS)
    for row in rows:
        print(f"{row['report']}\t{row['run_date']}\t{row['rows']}")


if __name__ == "__main__":
    main()
