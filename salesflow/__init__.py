"""salesflow: retail sales data work on stock Apache Spark.

The package generates dirty raw order data, types and repairs it, applies
quality rules, builds a denormalized fact table incrementally with
Structured Streaming, answers sales and data-quality questions, and profiles
tables for drift and prediction quality.  Everything is expressed with
DataFrame operations so that Catalyst plans it and executors run it.

Subpackages:

* ``functions``  Column -> Column expressions (text repair, typing, time).
* ``sources``    Reading, seeding and appending tables; captured app orders.
* ``operators``  Reusable DataFrame operators (quality rules, joins, sketches,
                 hashing load, drift statistics).
* ``plans``      The retail-specific transformations and queries.
* ``streaming``  Incremental refresh of the derived tables and streaming
                 aggregates.
* ``jobs``       Runnable entry points taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
