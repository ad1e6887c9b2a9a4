"""riskmart: banking analytics marts, dashboard queries, data checks, profiling,
compute-cost analytics and access audits as Spark DataFrame jobs.

Layout:

* ``sources``   -- explicit schemas of the raw tables, readers and table writers.
* ``functions`` -- column-level helpers (surrogate keys, UTC dates, exact means).
* ``operators`` -- DataFrame -> DataFrame transformations, one module per area.
* ``plans``     -- end-to-end jobs that read a source folder, run operators and
  write or return results; each takes ``(spark, source_dir)``.
* ``streaming`` -- Structured Streaming jobs that keep marts current.
"""

__version__ = "0.1.0"
