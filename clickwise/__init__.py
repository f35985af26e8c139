"""clickwise: clickstream analytics for an online shop on Spark.

The package turns shop click events into a validated message stream, a
bronze/silver/gold warehouse with a star schema, a feature history with a
latest-value snapshot, a purchase-probability model, and data-quality and
service telemetry reports. Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions so the same code serves batch jobs
and Structured Streaming micro-batches.

Subpackages:

* ``functions`` - column expressions (time parsing, hashing, categories, tiers).
* ``sources``   - readers and writers (tables, lake files, topics, change feed).
* ``operators`` - relational building blocks (validation, warehouse, features,
  quality, model, telemetry).
* ``plans``     - end-to-end jobs that wire sources and operators together.
* ``streaming`` - Structured Streaming versions of the continuous jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
