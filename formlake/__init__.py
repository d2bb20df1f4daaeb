"""formlake: survey and web-form analytics on Apache Spark.

The package turns landed survey API pages (form listings, form definitions and
response pages) into four relational warehouse tables, keeps them current with
idempotent batch or Structured Streaming loads, checks their integrity, and
reports Net Promoter Score, conversion, abandonment and completion time.

Layout:

* ``formlake.sources``   - the survey API, landed pages and stored tables, the
  versioned warehouse store, catalog tables, JDBC export.
* ``formlake.functions`` - column expressions: keys, wall-clock timestamps,
  JSON value text, NPS buckets, weeks.
* ``formlake.operators`` - DataFrame-to-DataFrame transforms: flattening,
  loading, data quality.
* ``formlake.plans``     - report plans (NPS, conversion) and whole jobs
  (sync, snapshot, materialise).
* ``formlake.streaming`` - Structured Streaming loads and running reports.
* ``formlake.jobs``      - one function per named job, taking
  ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
