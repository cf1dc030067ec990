"""strata: a Spark-native medallion warehouse for CRM/ERP extracts.

Raw extracts land in a *bronze* layer unchanged, are cleaned into a *silver*
layer (deduplication, code standardisation, key alignment, date parsing,
measure repair, validity windows) and modelled as a *gold* star schema with
gap-free surrogate keys.  Data-quality checks and profiling probes audit every
stage.

Layout:

``functions``  Column -> Column cleansing expressions (built-in Spark only).
``operators``  DataFrame -> DataFrame building blocks: deduplication, history,
               numbering, joins, quality checks and profiles.
``sources``    Schemas, table readers, CSV and raw-line loaders, and the layered
               warehouse store with all-or-nothing commits.
``plans``      The warehouse itself: silver and gold builds, check suites,
               reports, incremental merges and the full refresh job.
``streaming``  Structured Streaming versions of the extract and sales loads.
``jobs``       One callable per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
