"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``: ``bronze_order_lines``,
``bronze_customers``, ``bronze_products``, ``app_orders`` and
``app_order_requests``.  Jobs that write tables do so below the session's
shared checkpoint folder (``spark.checkpoint.dir``).
"""
