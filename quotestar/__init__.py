"""quotestar: a PySpark library that turns landed market-listing snapshots into a star schema.

Layers:

* ``sources``   – scans and sinks: listing payloads, CSV exports, holiday pages, the lake.
* ``functions`` – column expressions: calendar parts, HTML cell text, Thai dates, batch names.
* ``operators`` – reusable relational building blocks: skew-safe sequence neighbours,
  type-2 history, dense surrogate keys, size-checked lookup joins.
* ``plans``     – the models and jobs: staging views, dimensions, the price fact,
  ingestion, holiday loads and the star refresh.
* ``streaming`` – Structured Streaming versions of ingestion, loading and history.
"""

__version__ = "0.1.0"
