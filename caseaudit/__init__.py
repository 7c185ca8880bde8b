"""Case-backlog audits on Spark.

``caseaudit`` finds open cases that look stalled in a reporting database of
cases, case details and tasks: cases with nothing in progress but time
registration, cases with no activity or only time-limited activities, and
cases with open tasks that never started.  Every step is a DataFrame
operation, so the same code runs on a laptop and on a large cluster.

Sub-packages:

* ``functions``  -- column expressions: text folding, dates, task predicates.
* ``operators``  -- reusable relational building blocks: exclusion rules,
  per-case task summaries, some/none/all tests, joins and profiles.
* ``plans``      -- the backlog reports and data-quality audits composed
  from the operators, plus the batch that writes dated snapshots.
* ``sources``    -- reading the tables (Parquet or JDBC) with declared
  schemas, running stored SQL files, and writing/reading report snapshots.
* ``streaming``  -- keeping the task summary and the flagship report current
  while task rows arrive as a stream.
* ``jobs``       -- one ready-made job per report or audit, taking a Spark
  session and a folder of Parquet tables.
"""

__version__ = "0.1.0"
