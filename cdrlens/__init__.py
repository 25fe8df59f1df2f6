"""cdrlens: call detail record (CDR) analytics on Apache Spark.

The package checks landed CDR deliveries against data quality rules, gates bad
deliveries, builds per-caller voice billing and per-tower network health reports
in batch and over event-time windows on a stream, and computes run metrics.

Layout:

- ``functions``: column expressions for the text rules (integer text, timestamp
  text, phone format) shared by every job.
- ``sources``: readers and writers (landed tables, CSV landing folders, the event
  topic, report folders, synthetic records).
- ``operators``: DataFrame-to-DataFrame building blocks (typed records, reports,
  quality checks, event decoding, windowed aggregates).
- ``plans``: whole jobs (the gated batch run, output verification, the quality
  report history) and the job functions over a folder of landed tables.
- ``streaming``: the Structured Streaming consumer and producer.
"""

__version__ = "0.1.0"
