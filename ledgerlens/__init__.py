"""ledgerlens: banking data cleaning, transaction-risk scoring and reporting on Spark.

The library is a set of DataFrame-to-DataFrame functions:

* ``ledgerlens.functions``  column rules (missing tokens, text, title case, dates, numbers)
* ``ledgerlens.sources``    declared schemas, raw-table readers and table/CSV/JDBC sinks
* ``ledgerlens.operators``  reusable relational operators (first row per key, orphan flags,
  quality profiles, risk rules, burst windows, quantiles, connected components)
* ``ledgerlens.plans``      the cleaning jobs, reporting views, KPIs, measures and batch jobs
* ``ledgerlens.streaming``  Structured Streaming versions of ingest and alerting
* ``ledgerlens.queries``    one ``(spark, data_dir) -> DataFrame`` function per named query
"""

__version__ = "0.1.0"
