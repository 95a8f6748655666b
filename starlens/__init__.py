"""starlens: adjusted product ratings from shop pages and customer reviews, on Spark.

The package turns saved shop pages and stored reviews into per-SKU ratings:

* ``sources``   – declared-schema readers and writers for input and stage tables.
* ``functions`` – reusable Column expressions (white space, URLs, dates, labels).
* ``operators`` – DataFrame-to-DataFrame jobs (extraction, cleaning, smoothing, scoring,
  analytics, approximate summaries).
* ``plans``     – multi-stage runs that write every stage and resume after a stop.
* ``streaming`` – Structured Streaming jobs over the review feed and page snapshots.
* ``jobs``      – one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
