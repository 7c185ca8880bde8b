"""The command line runs the batch end to end."""

from caseaudit.__main__ import main
from caseaudit.plans.backlog import REPORTS, backlog_report
from caseaudit.sources.snapshots import read_csv_snapshot, read_snapshots
from caseaudit.operators.rules import rules_from_table
from caseaudit.schemas import AUDIT_RULES
from caseaudit.sources.tables import read_case_tables, read_parquet


def test_batch_from_the_command_line(spark, data_root, out_dir, capsys):
    tables = f"{data_root}/odd"
    main(["--tables", tables, "--out", out_dir, "--run-date", "2024-03-05", "--quarantine", "--csv",
          "--rules", f"{tables}/audit_rules.parquet", "--collation", "da", "--shuffle-partitions", "8"])
    printed = dict(line.split("\t")[0::2] for line in capsys.readouterr().out.strip().splitlines())
    t = read_case_tables(spark, tables)
    rule_table = read_parquet(spark, f"{tables}/audit_rules.parquet", AUDIT_RULES)
    rules = rules_from_table(rule_table, target_columns=t["cases"].columns)
    for report in REPORTS:
        expected = backlog_report(t["cases"], t["case_info"], t["tasks"], report, rules=rules,
                                  collation="da").collect()
        snap = read_snapshots(spark, out_dir, report, "20240305").drop("run_date").collect()
        assert snap == expected
        assert int(printed[report]) == len(expected)
        assert read_csv_snapshot(spark, f"{out_dir}/text", report, "20240305").count() == len(expected)
    assert read_snapshots(spark, out_dir, "excluded_cases", "20240305").count() > 0
