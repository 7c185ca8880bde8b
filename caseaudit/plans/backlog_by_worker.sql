-- Each case worker's eligible cases and how many fall in each backlog report,
-- as Spark SQL over the tables cases, case_info and tasks.
WITH passing AS (
  SELECT case_id, trim(worker) AS worker
  FROM cases
  WHERE case_id IS NOT NULL
    AND rtrim(lower(state)) <> 'afsluttet'
    AND NOT lower(case_no) RLIKE 'skabelon|s2023-24573'
    AND NOT lower(title) RLIKE 'meddelelser om arrangementer 2023|husnummerering|filarkiv|aktindsigt'
    AND NOT lower(title) RLIKE '^(testsag|test -|test |test,|lokalplan x|bbr)'
    AND rtrim(lower(title)) NOT IN ('dummy case 1', 'dummy case 2', 'dummy case 3', 'dummy case 4')
    AND rtrim(lower(worker)) <> 'excluded worker'
),
counts AS (
  SELECT case_id,
         count_if(lower(rtrim(status)) IN ('igang', 'i gang')) AS active,
         count_if(lower(rtrim(status)) IN ('igang', 'i gang') AND contains(lower(title), 'tidsreg')) AS registering,
         count_if(finished_date IS NULL AND due_date IS NULL) AS undated,
         count_if(finished_date IS NULL AND start_date IS NULL) AS unstarted
  FROM tasks
  GROUP BY case_id
)
SELECT p.worker,
       count(*) AS eligible_cases,
       count_if(t.undated > 0 AND t.active > 0 AND t.active = t.registering) AS time_registration_only,
       count_if(coalesce(t.undated, 0) = 0) AS idle_or_deadline_only,
       count_if(t.unstarted > 0) AS open_without_start
FROM (SELECT DISTINCT case_id, worker FROM passing) p
LEFT SEMI JOIN (SELECT case_id FROM case_info WHERE closed_date IS NULL) o ON o.case_id = p.case_id
LEFT JOIN counts t ON t.case_id = p.case_id
GROUP BY p.worker
