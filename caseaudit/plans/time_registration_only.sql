-- Open, non-excluded building cases whose tasks in progress are all time
-- registration, as Spark SQL over the tables cases, case_info and tasks.
-- Text tests ignore letter case; equality also ignores trailing spaces.
--
-- Rule-passing case rows, open detail rows and all task rows are tagged and
-- grouped by case once, so eligibility and the task counts cost one shuffle.
WITH tagged AS (
  SELECT case_id, 0 AS source, CAST(NULL AS STRING) AS status, CAST(NULL AS STRING) AS title,
         CAST(NULL AS TIMESTAMP_NTZ) AS finished_date, CAST(NULL AS TIMESTAMP_NTZ) AS due_date
  FROM cases
  WHERE NOT (rtrim(lower(state)) = 'afsluttet')
    AND NOT contains(lower(case_no), 'skabelon')
    AND NOT contains(lower(case_no), 's2023-24573')
    AND NOT contains(lower(title), 'meddelelser om arrangementer 2023')
    AND NOT startswith(lower(title), 'testsag')
    AND NOT startswith(lower(title), 'test -')
    AND NOT startswith(lower(title), 'test ')
    AND NOT startswith(lower(title), 'test,')
    AND NOT startswith(lower(title), 'lokalplan x')
    AND NOT contains(lower(title), 'husnummerering')
    AND NOT contains(lower(title), 'filarkiv')
    AND NOT contains(lower(title), 'aktindsigt')
    AND NOT (rtrim(lower(title)) IN ('dummy case 1', 'dummy case 2', 'dummy case 3', 'dummy case 4'))
    AND NOT startswith(lower(title), 'bbr')
    AND NOT (rtrim(lower(worker)) = 'excluded worker')
  UNION ALL
  SELECT case_id, 1, NULL, NULL, NULL, NULL FROM case_info WHERE closed_date IS NULL
  UNION ALL
  SELECT case_id, 2, status, title, finished_date, due_date FROM tasks
),
per_case AS (
  SELECT case_id,
         count_if(source = 0) AS passing_rows,
         count_if(source = 1) AS open_rows,
         count_if(source = 2 AND lower(rtrim(status)) IN ('igang', 'i gang')) AS active_tasks,
         count_if(source = 2 AND lower(rtrim(status)) IN ('igang', 'i gang')
                  AND contains(lower(title), 'tidsreg')) AS time_registration_tasks,
         count_if(source = 2 AND finished_date IS NULL AND due_date IS NULL) AS undated_tasks
  FROM tagged
  WHERE case_id IS NOT NULL
  GROUP BY case_id
),
report_keys AS (
  SELECT case_id FROM per_case
  WHERE passing_rows > 0 AND open_rows > 0
    AND undated_tasks > 0 AND active_tasks > 0 AND active_tasks = time_registration_tasks
)
SELECT trim(c.case_no) AS case_no,
       CAST(c.case_date AS DATE) AS case_date,
       CAST(i.decision_date AS DATE) AS decision_date,
       CAST(i.closed_date AS DATE) AS closed_date,
       trim(i.address) AS address,
       trim(c.title) AS title,
       trim(i.case_type) AS case_type,
       trim(c.worker) AS worker,
       trim(c.state) AS state
FROM cases c
LEFT SEMI JOIN report_keys k ON k.case_id = c.case_id
JOIN case_info i ON i.case_id = c.case_id
ORDER BY case_no, case_date, decision_date, closed_date, address, title, case_type, worker, state
