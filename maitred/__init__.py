"""maitred: restaurant and venue operations analytics on Apache Spark.

The package turns the raw operational tables of a restaurant group (people and
their roles, dining tables, lounges, booking requests, bills, orders, order
lines, sign-ups and settlements) into validated tables, running bill totals,
booking decisions and reports.  Every job is a Spark DataFrame plan: the work
is partitioned and shuffled by Spark, and nothing passes whole through the
driver.

Layout:

* ``maitred.schema``     declared schemas, keys, references and length bounds
* ``maitred.sources``    reading raw tables, message de-duplication, a
  versioned table store for the jobs that write
* ``maitred.functions``  column expressions shared by the jobs
* ``maitred.operators``  validation, key assignment, booking admission, bill
  accrual, registration and purge operators
* ``maitred.plans``      the reports and batch jobs, one function per job
* ``maitred.streaming``  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
