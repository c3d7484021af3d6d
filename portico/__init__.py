"""Fleet analytics for automatic doors, written as Spark DataFrame and MLlib jobs.

The package loads and validates door telemetry, incidents and maintenance records,
derives per-door usage, health and point-in-time features, ranks anomalous doors,
estimates failure risk and days to the next failure, groups doors by behaviour and
writes the results back as tables.

Layout:
  sources/    reading raw tables with declared schemas, CSV and table sinks
  functions/  column expressions (text cleaning, flags, rounding, bands)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs that compose operators and write tables
  streaming/  Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
