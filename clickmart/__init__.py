"""clickmart: a Spark-native clickstream warehouse.

The package turns a topic of JSON storefront events into a star schema:

* ``functions``  column expressions: payload schema, key-derived labels, calendar parts.
* ``sources``    readers and writers for the topic, the raw event table and JDBC.
* ``operators``  reusable table operators: first row per key, insert-if-absent,
  type-2 history, interval joins, data-quality checks.
* ``plans``      the warehouse models (staging, fact, dimensions), analytics over the
  fact, topic reports and the quality-gated refresh.
* ``streaming``  Structured Streaming ingest and streaming aggregates.
* ``jobs``       one function per named query, taking a session and a table folder.
"""

__version__ = "0.1.0"
