"""tardy: Spark jobs for school-bus delay reports.

The package turns raw incident exports, feed lines, rendered report files and
throughput logs into typed Spark DataFrames.  Everything is expressed with the
DataFrame API so Catalyst can push filters into the Parquet scan, combine
aggregates before each shuffle and keep the work inside whole-stage codegen.

Layout:

* ``functions`` -- column expressions (event times, labels, delay text).
* ``sources``   -- table readers, CSV record assembly, feed-line codecs,
  throughput-log parsing and the text/JSON sinks.
* ``operators`` -- DataFrame to DataFrame building blocks (cleaning, windows,
  bands, ranking, report reconciliation, metric series).
* ``plans``     -- end-to-end jobs; each public job takes ``(spark, data_dir)``
  and returns the result DataFrame.
* ``streaming`` -- lateness rules of a zero-lateness replay and the
  Structured Streaming versions of the two report jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
