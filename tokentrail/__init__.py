"""Apache Spark analytics for coding-assistant usage telemetry.

``functions``  column expressions: lenient casts, strict JSON, CSV fields, UTC timestamps
``sources``    readers and writers: text lines, tables, exports, shared scratch space
``operators``  DataFrame-to-DataFrame transformations and reports
``jobs``       batch jobs that update stored tables: load, append, merge, summarise
``forecast``   token regression: features, training, model persistence, scoring
``streaming``  Structured Streaming jobs over log files and the live feed
``plans``      predefined runs of all the above over a directory of tables
``llm``        optional: filtering, deduplicating, tokenising and packing training data
"""

__version__ = "0.1.0"
